"""Secret scan: fixed patterns, and a small character network for what they miss.

Assignments to a secret-like name, access key ids and long hexadecimal strings are always
findings.  Every other long run of letters and digits is a candidate.  A
convolutional network reads its characters with those around it and gives a
calibrated probability.  It is trained at the start of a scan on labelled
findings: what the patterns find and leave in a sample of the texts, and
made-up keys and harmless strings put into contexts from that sample.  The
threshold is the highest that still finds the demanded share of held-out keys.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import add_from_text, table

#: Patterns in the order in which findings at one place are listed; the least length of the group that counts.
PATTERNS = [
    ("assign", re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]
KINDS = [name for name, *_ in PATTERNS] + ["network"]
#: Parts of the names in the first pattern, for a quick look whether it can match.
_NAMES = ("passw", "secret", "token", "api")
_LONG_HEX = re.compile(r"[0-9a-f]{32,}")
#: What the network looks at: long runs that hold a letter.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.-]{16,}=*")
_LETTER = re.compile("[A-Za-z]")

#: Documents whose findings train the network, at most.
SAMPLE_DOCUMENTS = 10_000
#: Findings and leftovers from the sample, at most, and made-up strings of each label.
SAMPLE_FINDINGS, MADE_UP = 3000, 3000
#: Training examples of each label from one document, and documents that lend contexts to made-up strings, at most.
FINDINGS_OF_ONE, CONTEXTS = 20, 500
#: Share of held-out keys that the threshold must let through.
LEAST_RECALL = 0.98

#: Characters read before a run, of it, and behind it; those of one filter; filters.
BEFORE, INSIDE, BEHIND, WIDTH, FILTERS = 20, 44, 12, 5, 24
#: Where filters begin to reach into the run, and behind the place for it.
_CUT, _END = BEFORE - WIDTH + 1, BEFORE + INSIDE - WIDTH + 1
_GROUPS = ["abcdef", "aeiou", string.ascii_lowercase, "ABCDEF", string.ascii_uppercase, string.digits, " \n\t", "\"'`", "=", ":", ".", "/", "+", "-_", "@"]
_CLASS = np.full(256, len(_GROUPS), dtype=np.int64)
for _k, _group in reversed(list(enumerate(_GROUPS))):
    _CLASS[[ord(c) for c in _group]] = _k
_CLASS[0] = len(_GROUPS) + 1  # beyond the text
CLASSES = len(_GROUPS) + 2


class Finding(NamedTuple):
    start: int
    kind: int
    end: int


def pattern_findings(text: str) -> list[Finding]:
    """What the patterns find, by start, then kind; offsets count code points, the end is exclusive."""
    found = []
    lower = text.lower()
    possible = (any(n in lower for n in _NAMES), "AKIA" in text, _LONG_HEX.search(text))
    for kind, (_, pattern, group, least) in enumerate(PATTERNS):
        if possible[kind]:
            found += [Finding(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def candidates(text: str, found: list[Finding]) -> list[tuple[int, int]]:
    """Long runs of letters and digits, without the findings in them; long pieces that remain count by themselves."""
    spans = []
    for m in _CANDIDATE.finditer(text):
        at, end = m.span()
        if _LETTER.search(text, at, end):
            for f in found:
                if f.start < end and at < f.end:
                    spans.append((at, f.start))
                    at = f.end
            spans.append((at, end))
    return [(a, b) for a, b in spans if a < b and _CANDIDATE.fullmatch(text, a, b) and _LETTER.search(text, a, b)]


def window(text: str, start: int, end: int) -> str:
    """The characters that the network reads for a run that ends at ``end``, or a piece of it, from ``start``."""
    before, stop = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0"), min(end, start + INSIDE)
    return before + text[start:stop].ljust(INSIDE, "\0") + text[stop : stop + BEHIND].ljust(BEHIND, "\0")


def window_starts(start: int, end: int) -> list[int]:
    """Where windows over a run begin: each overlaps the next by half, and the last one ends with the run."""
    last = max(start, end - INSIDE)
    return [*range(start, last, INSIDE // 2), last]


class CharacterNetwork:
    """One convolution over character classes, pooled before, inside and behind the run, and a logistic output."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.15, (WIDTH * CLASSES, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.output = rng.normal(0, 0.1, 4 * FILTERS).astype(np.float32)
        self.offset = np.zeros(1, np.float32)
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _forward(self, windows: list[str]):
        codes = np.frombuffer("".join(windows).encode("utf-32-le"), "<u4").reshape(len(windows), -1)
        one_hot = np.eye(CLASSES, dtype=np.float32)[_CLASS[np.minimum(codes, 255)]]
        seen = sliding_window_view(one_hot, WIDTH, axis=1).reshape(len(windows), -1, WIDTH * CLASSES)
        active = np.maximum(seen @ self.filters + self.bias, 0)
        inside = active[:, _CUT:_END]
        pooled = np.concatenate([active[:, :_CUT].max(1), inside.max(1), active[:, _END:].max(1), inside.mean(1)], axis=1)
        return seen, active, pooled, pooled @ self.output + self.offset

    def logits(self, windows: list[str]) -> np.ndarray:
        return np.concatenate([self._forward(windows[i : i + 256])[3] for i in range(0, len(windows), 256)])

    def fit(self, windows: list[str], labels: np.ndarray, epochs: int = 16, batch: int = 64, seed: int = 5) -> None:
        """Adam on the logistic loss."""
        rng = np.random.default_rng(seed)
        weights = [self.filters, self.bias, self.output, self.offset]
        mean, square, steps = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                seen, active, pooled, logit = self._forward([windows[i] for i in rows])
                error = ((1 / (1 + np.exp(-logit)) - labels[rows]) / len(rows)).astype(np.float32)
                back = error[:, None] * self.output
                grad = np.zeros_like(active)
                each, filters = np.arange(len(rows))[:, None], np.arange(FILTERS)
                for k, (a, b) in enumerate([(0, _CUT), (_CUT, _END), (_END, active.shape[1])]):
                    grad[each, a + active[:, a:b].argmax(1), filters] += back[:, k * FILTERS : (k + 1) * FILTERS]
                grad[:, _CUT:_END] += back[:, None, 3 * FILTERS :] / (_END - _CUT)
                grad *= active > 0
                flat = grad.reshape(-1, FILTERS)
                grads = [seen.reshape(len(flat), -1).T @ flat, flat.sum(0), pooled.T @ error, error.sum(keepdims=True)]
                steps += 1
                for w, g, m, s in zip(weights, grads, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= 0.004 * (m / (1 - 0.9**steps)) / (np.sqrt(s / (1 - 0.999**steps)) + 1e-7)

    def calibrate(self, windows: list[str], labels: np.ndarray, least_recall: float) -> None:
        """Turns outputs into probabilities, and sets the highest threshold that keeps ``least_recall``."""
        logit = self.logits(windows).astype(float)
        x, w = np.stack([logit, np.ones(len(logit))]), np.array([1.0, 0.0])
        for _ in range(20):  # Newton's method, held near the raw outputs
            p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
            w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + np.eye(2), x @ (p - labels) + (w - [1.0, 0.0]))
        self.scale, self.shift = w
        keys = np.sort(self.probabilities(windows)[labels == 1])
        self.threshold = float(keys[int((1 - least_recall) * len(keys))])

    def probabilities(self, windows: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(windows).astype(float) + self.shift, -30, 30)))


def made_up(contexts: list[str], n: int, seed: int = 3) -> list[tuple[str, int]]:
    """Windows with invented keys (1) and invented harmless strings (0) in given contexts."""
    rng = random.Random(seed)
    letters = string.ascii_letters + string.digits
    syllable = lambda: rng.choice("bcdfghklmnprstvwz") + rng.choice("aeiou") + rng.choice(["", "", "n", "r", "s", "t"])
    invented = lambda: "".join(syllable() for _ in range(rng.randint(1, 3)))
    seen = sorted({w.lower() for c in contexts for w in re.findall(r"[A-Za-z]{3,9}", c)})
    word = lambda: rng.choice(seen) if seen and rng.random() < 0.5 else invented()
    number = lambda k: "".join(rng.choices(string.digits, k=k))
    keys = [
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice([20, 24, 28, 31]))),
        lambda: "".join(rng.choices(letters, k=rng.randint(16, 64))),
        lambda: "".join(rng.choices(string.ascii_letters, k=rng.randint(20, 64))),
        lambda: "".join(f"{word()}/" for _ in range(rng.randint(1, 8))) + "".join(rng.choices(letters, k=rng.randint(16, 40))),
        lambda: "".join(rng.choices(letters + "+/", k=rng.choice([38, 42, 63]))) + "==",
        lambda: rng.choice(["ghp_", "sk_live_", "xoxb-", "glpat-", "pk."]) + "".join(rng.choices(letters, k=rng.randint(20, 40))),
        lambda: "".join(rng.choices(string.ascii_uppercase + string.digits, k=rng.randint(18, 32))),
    ]
    harmless = [
        lambda: f"{rng.choice(['www', 'mail' + number(1), word()])}.{word()}{number(1)}.{rng.choice(['com', 'org', 'net'])}",
        lambda: f"{word()}/{word()}/{number(5)}/{word()}-{word()}.html",
        lambda: f"{word()}_{number(4)}_{number(2)}_{number(2)}.{rng.choice(['jpg', 'csv', 'txt'])}",
        lambda: f"{word()}-{word()}-{word()}-{number(2)}",
        lambda: f"20{number(2)}-{number(2)}-{number(2)}T{number(2)}.{number(2)}.{number(2)}Z",
        lambda: "".join(word() for _ in range(rng.randint(3, 9))),
        lambda: "".join(word().capitalize() for _ in range(rng.randint(3, 9))),
        lambda: rng.choice("._-/").join(word() for _ in range(rng.randint(3, 9))),
        lambda: "_".join(word() for _ in range(rng.randint(3, 7))).upper(),
        lambda: rng.choice([word()[:2], rng.choice(string.ascii_letters), "-", "."]) * rng.randint(16, 40),
        lambda: f"v{number(1)}.{number(2)}.{number(1)}-{word()}.{number(3)}",
    ]
    out = []
    for label, kinds in ((1, keys), (0, harmless)):
        for _ in range(n):
            text = rng.choice(contexts) if contexts and rng.random() < 0.7 else " ".join(invented() for _ in range(12))
            at = rng.choice([i + 1 for i, c in enumerate(text) if c == " "] or [0])
            run = rng.choice(kinds)()
            out.append((window(f"{text[:at]}{run} {text[at:]}", window_starts(at, at + len(run))[-1], at + len(run)), label))
    return out


def somewhere(text: str) -> str:
    """Some 200 characters from a place in the text that its checksum picks."""
    at = zlib.crc32(text.encode("utf-8", "replace")) % max(1, len(text) - 199)
    return text[at : at + 200]


def train_network(docs: DataFrame, least_recall: float = LEAST_RECALL) -> CharacterNetwork:
    """A network trained on a sample of at most about ``SAMPLE_DOCUMENTS`` of ``docs``.

    Without documents it learns from the made-up strings alone.
    """

    def make():
        def compute(texts: list[str]) -> list[list]:
            found = [pattern_findings(t) for t in texts]
            keys = [[window(t, f.start, f.end) for f in fs if f.kind][:FINDINGS_OF_ONE] for t, fs in zip(texts, found)]
            # what borders on a finding may well be the rest of a key, so it is no example of harmless text
            alone = lambda a, b, fs: not any(f.start <= b and a <= f.end for f in fs)
            left = [[window(t, a, b) for a, b in candidates(t, fs) if alone(a, b, fs)][:FINDINGS_OF_ONE] for t, fs in zip(texts, found)]
            return [keys, left, [somewhere(t) for t in texts]]

        return compute

    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    fields = "found array<string>, unfound array<string>, context string"
    sample = add_from_text(docs.select("text").sample(share, seed=1), fields, make, keep=["text"]).drop("text")
    rows = sample.where("size(found) + size(unfound) > 0").limit(SAMPLE_FINDINGS).collect()
    contexts = [r.context for r in sample.select("context").limit(CONTEXTS).collect()]
    labelled = [(w, y) for r in rows for y, ws in ((1, r.found), (0, r.unfound)) for w in ws][: 2 * SAMPLE_FINDINGS]
    labelled = sorted(set(labelled)) + made_up(contexts, MADE_UP)
    random.Random(2).shuffle(labelled)
    windows, labels = [w for w, _ in labelled], np.array([y for _, y in labelled], float)
    held = len(windows) // 4
    network = CharacterNetwork()
    network.fit(windows[held:], labels[held:])
    network.calibrate(windows[:held], labels[:held], least_recall)
    return network


def find_secrets(docs: DataFrame, network: CharacterNetwork, keep: list[str] | None = None, redact: str | None = None) -> DataFrame:
    """Adds ``findings``, an array of (start, kind, end) by start, then kind, over every row's whole ``text``.

    Offsets count code points, ends are exclusive.  A missing or empty text has none.  With ``redact``,
    that string also takes the place of each finding in ``text`` (of findings that overlap, once).
    Other columns stay as they are; one called ``findings`` is replaced.
    """

    def make():
        def compute(texts: list[str]) -> list[list]:
            found = [pattern_findings(t) for t in texts]
            pieces = [(i, a, b, at) for i, t in enumerate(texts) for a, b in candidates(t, found[i]) for at in window_starts(a, b)]
            if pieces:
                sure = network.probabilities([window(texts[i], at, b) for i, _, b, at in pieces]) >= network.threshold
                for i, a, b in sorted({p[:3] for p, yes in zip(pieces, sure) if yes}):
                    found[i] = sorted([*found[i], Finding(a, len(PATTERNS), b)])
            named = [[{"start": f.start, "kind": KINDS[f.kind], "end": f.end} for f in fs] for fs in found]
            return [named] if redact is None else [named, [_without(t, fs, redact) for t, fs in zip(texts, found)]]

        return compute

    fields = "findings array<struct<start:long,kind:string,end:long>>"
    if redact is None:
        return add_from_text(docs, fields, make, keep)
    was_null = next(name for k in range(len(docs.columns) + 1) if (name := f"was_null{k}") not in docs.columns)
    out = add_from_text(docs.withColumn(was_null, F.col("text").isNull()), f"{fields}, text string", make)
    kept = [c for c in docs.columns if c != "findings"]
    return out.withColumn("text", F.when(~F.col(was_null), F.col("text"))).select(*kept, "findings")


def _without(text: str, found: list[Finding], mark: str) -> str:
    out, at = [], 0
    for f in found:
        if f.start >= at:
            out += [text[at : f.start], mark]
        at = max(at, f.end)
    return "".join([*out, text[at:]])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of pattern findings in every document, their digest, and all findings with the network's."""
    docs = table(spark, tables_dir, "documents")
    found = find_secrets(docs, train_network(docs), keep=["doc_id"])
    listed = lambda f: F.array_join(F.transform(f, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("findings", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select(
        "doc_id",
        *[count(k) for k in KINDS[:-1]],
        F.sha2(listed(F.filter("findings", lambda s: s["kind"] != KINDS[-1])), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
        count(KINDS[-1]),
    )
