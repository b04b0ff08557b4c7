"""Toxicity: undo disguises of words as a noisy channel, then score the restored text.

``1d10t``, ``stuuupid`` and ``m o r o n`` hide a word by look-alike characters,
repetition and spacing.  Each character of a disguised word may stand for several letters
or none, and a space may end a word or mean nothing.  A Viterbi search picks the
likeliest reading under a character trigram model, counted over all texts.

Which restored words and word beginnings mark a toxic text is learned from labelled documents.
Each counts by the number of different words before it, so that copies of one
document count once.  A logistic curve turns a text's summed evidence into a probability.

Only what could be read as a known toxic word is searched.  To tell, look-alikes are folded
into one character and repeats dropped: a disguised word and its plain form fold alike.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import add_from_text, slices, table, written

#: Labelled documents that the model learns from, at most (about).
TRAINING_DOCUMENTS = 8_000
#: A toxic word: so many times likelier in toxic texts, in so many contexts, that far from chance (standard deviations).
LEAST_RATIO, LEAST_CONTEXTS, LEAST_DEVIATION = 8.0, 4, 4.0
LEXICON_SIZE = 5000
#: Lengths of word beginnings that are looked at besides the whole word.
BEGINNINGS = (4, 6)
#: Score from which a text counts as toxic.
THRESHOLD = 0.3
#: Tokens that a task remembers, and the longest of them.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 500_000, 60
#: Letters that the character model tells apart: the most frequent ones of the texts.  All others count as one.
MODEL_LETTERS = 60

#: Letters that a character can stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou", "#": "aeiou", "%": "aeiou", "€": "e", "£": "l",
}
#: Costs, as negative logarithms: a look-alike, a dropped character of each sort, a letter kept behind its double,
#: a space that ends a word.
SWAPPED, DROPPED_MARK, DROPPED_REPEAT, DROPPED_SPACE, KEPT_REPEAT, KEPT_SPACE = 1.0, 0.5, 0.3, 0.3, 2.0, 2.0

_EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "«»“”„‘’…–—¿¡"
#: "$" and "@" in front may stand for a letter.
_OPENING = _EDGES.translate({ord("$"): None, ord("@"): None})
_ODD_INSIDE = re.compile(r"[^\W\d_]*(?:[\d_]|[^\w\s]|([^\W\d_])\1\1)", re.S)
_LONG_REPEAT = re.compile(r"(.)\1{2,}", re.S)
_REPEAT = re.compile(r"(.)\1+", re.S)


class _Folds(dict):
    """For ``str.translate``: characters that can stand for one another become one, marks disappear."""

    def __init__(self):
        fold = {c: c for c in string.ascii_lowercase}
        for letters in LOOK_ALIKES.values():
            same = {fold[x] for x in letters}
            fold = {c: min(same) if f in same else f for c, f in fold.items()}
        super().__init__({ord(c): f for c, f in fold.items()} | {ord(c): fold[x[0]] for c, x in LOOK_ALIKES.items()})

    def __missing__(self, code: int) -> str | None:
        return chr(code) if chr(code).isalpha() else None


_FOLDS = _Folds()


def folded(word: str) -> str:
    """What all disguises of a word in lower case have in common."""
    return _REPEAT.sub(r"\1", word.translate(_FOLDS))


def bare(token: str) -> str:
    """A token in lower case, without marks at its edges."""
    return token.lower().rstrip(_EDGES).lstrip(_OPENING)


def readings(text: str) -> Iterator[list[tuple[str, float]]]:
    """For each character, what it may stand for and at which cost."""
    before, spaced = "", False
    for c in text:
        if c == " ":
            spaced = True
            yield [(" ", KEPT_SPACE), ("", DROPPED_SPACE)]
            continue
        if not c.isalpha():
            yield [(x, SWAPPED) for x in LOOK_ALIKES.get(c, "")] or [("", DROPPED_MARK)]
        elif c == before:  # behind a space it may as well begin a word
            yield [(c, 0.0 if spaced else KEPT_REPEAT), ("", DROPPED_REPEAT)]
        else:
            yield [(c, 0.0)]
        before, spaced = c, False


class CharacterModel(NamedTuple):
    letters: str
    #: Logarithms of the chance of a character behind two others.  0: no letter, then ``letters``, then all other letters.
    logs: np.ndarray

    @property
    def size(self) -> int:
        return len(self.letters) + 2

    def code(self, c: str) -> int:
        return self.letters.find(c) + 1 or (self.size - 1 if c.isalpha() else 0)


class Disguises:
    """Restores disguised words under a character model."""

    def __init__(self, model: CharacterModel):
        self.code, self.logs = lru_cache(10_000)(model.code), model.logs.tolist()
        self.remembered = lru_cache(100_000)(self.likeliest)

    def likeliest(self, text: str) -> str:
        """The likeliest reading of words in lower case; time grows with their length alone."""
        logs, code = self.logs, self.code
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for options in readings(text):
            new: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, path) in paths.items():
                for x, price in options:
                    if x:
                        k = code(x)
                        state, total = (b, k), cost + price - logs[a][b][k]
                    else:
                        state, total = (a, b), cost + price
                    if state not in new or total < new[state][0]:
                        new[state] = (total, (path, x) if x else path)
            paths = new
        path = min((cost - logs[a][b][0], n, path) for n, ((a, b), (cost, path)) in enumerate(paths.items()))[2]
        letters = []
        while path:
            path, x = path
            letters.append(x)
        return "".join(reversed(letters))

    def restored(self, text: str) -> str:
        """The likeliest reading; no letter stands there more than twice in a row."""
        text = _LONG_REPEAT.sub(r"\1\1", text)
        return self.remembered(text) if len(text) <= REMEMBERED_LENGTH else self.likeliest(text)

    def plain(self, word: str) -> str:
        """One bare word, restored if it looks disguised."""
        return self.restored(word) if _ODD_INSIDE.match(word) and any(c.isalpha() for c in word) else word


def _summed(docs: DataFrame, count, size: int) -> np.ndarray:
    """``count`` gives ``size`` sums for a string in lower case; added up over the whole texts of all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, 0, rows=500):
                text = "  ".join(["", *(t or "" for t in part.column(0).to_pylist()), ""]).lower()
                total += count(np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), 0xFFFF))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["k", "n"])

    total = np.zeros(size, dtype=np.int64)
    for row in docs.select("text").mapInArrow(run, "k long, n long").groupBy("k").agg(F.sum("n").alias("n")).collect():
        total[row.k] = row.n  # ``size`` rows at most
    return total


def count_characters(docs: DataFrame) -> CharacterModel:
    """The character model of all rows' whole texts."""
    seen = _summed(docs, lambda codes: np.bincount(codes, minlength=0x10000), 0x10000)
    frequent = [chr(k) for k in np.argsort(-seen, kind="stable") if seen[k] and chr(k).isalpha()][:MODEL_LETTERS]
    letters = "".join(sorted({*frequent, *string.ascii_lowercase}))
    model = CharacterModel(letters, np.zeros(0))
    size = model.size
    code = np.array([model.code(chr(k)) for k in range(0x10000)])

    def trigrams(codes: np.ndarray) -> np.ndarray:
        k = code[codes]
        return np.bincount((k[:-2] * size + k[1:-1]) * size + k[2:], minlength=size**3)

    counts = (_summed(docs, trigrams, size**3) + 0.1).reshape(size, size, size)
    return model._replace(logs=np.log(counts / counts.sum(axis=2, keepdims=True)))


def marks(word: str) -> list[str]:
    """What a word can be known by: itself, and its first letters with a star."""
    return [word, *(word[:k] + "*" for k in BEGINNINGS if len(word) > k)]


class ToxicWords:
    """Finds the words of a lexicon in texts, disguised or not."""

    def __init__(self, characters: CharacterModel, lexicon: dict[str, float]):
        self.disguises, self.lexicon = Disguises(characters), lexicon
        self.words = {folded(m) for m in lexicon if m[-1] != "*"}
        self.beginnings = {folded(m[:-1]) for m in lexicon if m[-1] == "*"}
        self.openings = {f[:k] for f in self.words for k in range(1, len(f) + 1)}
        self.lengths = sorted({len(f) for f in self.beginnings})
        #: A token between others adds a letter, unless it repeats the one before.
        self.most_tokens = 2 * max(map(len, lexicon), default=0)
        self.known: dict[str, tuple[str | None, str | None]] = {}

    def possible(self, fold: str) -> bool:
        return fold in self.words or any(fold[:k] in self.beginnings for k in self.lengths)

    def strongest(self, word: str) -> str | None:
        return max((m for m in marks(word) if m in self.lexicon), key=self.lexicon.get, default=None)

    def look_up(self, token: str) -> tuple[str | None, str | None]:
        """The toxic word that a token is, and else its fold if one may begin with it and go on behind a space."""
        word = bare(token)
        fold = folded(word)
        toxic = self.strongest(self.disguises.plain(word)) if self.possible(fold) else None
        return toxic, fold if not toxic and fold in self.openings else None

    def spaced(self, tokens: list[str], at: int, fold: str) -> str | None:
        """The toxic word that begins with the token at ``at`` and has spaces inside; only whole words count here."""
        joined = 1
        for end in range(at + 1, len(tokens)):
            more = folded(bare(tokens[end]))
            if not more:
                continue
            fold += more[1:] if more[0] == fold[-1] else more
            joined += 1
            if fold in self.words:
                word = self.disguises.restored(bare(" ".join(tokens[at : end + 1])))
                if word in self.lexicon:
                    return word
            if fold not in self.openings or joined > self.most_tokens:
                break
        return None

    def found(self, text: str) -> set[str]:
        """The text's different toxic words."""
        tokens = text.split()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        out, openings = set(), {}
        for t in set(tokens):
            entry = self.known.get(t)
            if entry is None:
                entry = self.look_up(t)
                if len(t) <= REMEMBERED_LENGTH:
                    self.known[t] = entry
            if entry[0]:
                out.add(entry[0])
            if entry[1]:
                openings[t] = entry[1]
        if openings:
            # of a token repeated in a row, two are enough
            tokens = [t for a, b, t in zip(["", "", *tokens], ["", *tokens], tokens) if not a == b == t]
            for at, t in enumerate(tokens):
                if t in openings:
                    out.add(self.spaced(tokens, at, openings[t]))
        return out - {None}


class ToxicityModel(NamedTuple):
    characters: CharacterModel
    #: Evidence of each toxic word or word beginning.
    lexicon: dict[str, float]
    #: Of the logistic curve: without any toxic word, for having one, for the logarithm of the evidence.
    curve: tuple[float, float, float]

    def evidence(self):
        """A function from texts to the summed evidence of their different toxic words; remembers tokens."""
        words = ToxicWords(self.characters, self.lexicon)
        return lambda texts: [sum(self.lexicon[w] for w in sorted(words.found(t))) for t in texts]

    def score(self, evidence: float) -> float:
        none, some, more = self.curve
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, none + (some + more * math.log1p(evidence) if evidence else 0.0)))))


def _lexicon(sample: DataFrame, characters: CharacterModel) -> dict[str, float]:
    """Words that mark toxic texts, with the logarithm of how much likelier they are there."""

    def make():
        disguises = Disguises(characters)

        def contexts(text: str) -> list[dict]:
            words = [disguises.plain(bare(t)) for t in text.split()]
            pairs = {(m, zlib.crc32(b.encode())) for b, w in zip(["", *words], words) if 2 < len(w) < 40 for m in marks(w)}
            return [{"word": w, "before": b} for w, b in pairs]

        return lambda texts: [[contexts(t) for t in texts]]

    pairs = add_from_text(sample, "pairs array<struct<word:string,before:long>>", make, keep=["toxic"])
    pairs = pairs.select("toxic", F.inline("pairs")).distinct()
    counts = written(
        sample.sparkSession,
        pairs.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")),
        "toxicity-words",
    )
    total = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    if not total.bad or not total.good:
        return {}
    share = total.bad / (total.bad + total.good)
    expected = (F.col("bad") + F.col("good")) * share
    ratio = (F.col("bad") + 0.5) / total.bad / ((F.col("good") + 0.5) / total.good)
    deviation = F.sqrt(2 * (F.col("bad") * F.log(F.col("bad") / expected) - (F.col("bad") - expected)))
    marked = (
        counts.where(F.col("bad") >= LEAST_CONTEXTS)
        .select("word", ratio.alias("ratio"), deviation.alias("deviation"))
        .where((F.col("ratio") >= LEAST_RATIO) & (F.col("deviation") >= LEAST_DEVIATION))
    )
    return {r.word: math.log(r.ratio) for r in marked.orderBy(F.desc("deviation"), "word").limit(LEXICON_SIZE).collect()}


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from the rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1; others are ignored) and the texts they name.

    Labels beyond about ``TRAINING_DOCUMENTS`` are left out at random.  The
    character model comes from all of ``docs``.  Without labels of both kinds every text scores alike.
    """
    characters = count_characters(docs)
    usable = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # the labels are bounded by the sample size
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    sample = written(docs.sparkSession, sample, "toxicity-sample")
    model = ToxicityModel(characters, _lexicon(sample, characters), (0.0, 0.0, 0.0))
    scored = add_from_text(sample, "evidence double", lambda: _listed(model.evidence()), keep=["toxic"]).collect()
    found = np.array([r.evidence for r in scored])
    truth = np.array([r.toxic for r in scored], dtype=float)
    if not 0 < truth.sum() < len(truth):
        return model._replace(lexicon={}, curve=(-5.0 if not truth.sum() else 5.0, 0.0, 0.0))
    x = np.stack([np.ones(len(found)), found > 0, np.log1p(found)])
    weights = np.zeros(3)
    for _ in range(30):  # Newton's method with a weak pull to zero
        p = 1 / (1 + np.exp(-np.clip(weights @ x, -30, 30)))
        weights -= np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 0.05 * np.eye(3), x @ (p - truth) + 0.05 * weights)
    return model._replace(curve=tuple(weights.tolist()))


def _listed(function):
    return lambda texts: [function(texts)]


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Adds ``toxicity`` (0 to 1) of every row's whole ``text``; an empty or missing text scores as one without toxic words.

    Repeated rows all stay, with equal scores.  A column called ``toxicity`` is replaced.
    """

    def make():
        evidence = model.evidence()
        return lambda texts: [[model.score(e) for e in evidence(texts)]]

    return add_from_text(docs, "toxicity double", make, keep)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a fixed quarter."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = train_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_toxicity(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
