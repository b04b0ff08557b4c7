"""Byte-level BPE encoding by speculation and verification, and decoding.

A greedy longest match proposes the tokens of a word.  The proposal equals the
result of merging if no two neighbouring tokens could have been joined by a
merge that fires across their border before the tokens themselves were
complete, so one vectorised check over all adjacent pairs accepts most words.
Only the words that fail it are merged pair by pair.

Words are encoded once per task and batch and then looked up; a document's ids
are the concatenation of its words' ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_arrow, read_text_file, slices, table, tokenizer_file

#: How byte-level vocabularies of this kind split a text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Words that a task remembers before it starts anew, and the characters up to which a word is remembered.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 400_000, 60
#: Bytes of text that are encoded at a time.
SLICE_BYTES = 1_000_000
#: Bytes from which a word is merged by itself.
LONG_WORD = 100
_NEVER = np.int64(1) << 40
_WORD_END = b"\xff"  # a byte that no UTF-8 text holds


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(spec: dict) -> list[bytes]:
    """The bytes that each id of a tokenizer file stands for."""
    symbols = byte_symbols()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocab = {i: bytes(symbols[c] for c in s) for s, i in spec["model"]["vocab"].items() if s not in special}
    vocab |= {i: s.encode() for s, i in special.items()}
    return [vocab.get(i, b"") for i in range(max(vocab) + 1)]


class BpeVocabulary:
    """Tokens, merges and special tokens of one byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        symbols = byte_symbols()
        as_bytes = lambda s: bytes(symbols[c] for c in s)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {as_bytes(s): i for s, i in spec["model"]["vocab"].items() if s not in self.special}
        self.bytes_of = token_bytes(spec)
        self.size = len(self.bytes_of)
        self.byte_id = [vocab[bytes([b])] for b in range(256)]
        self._byte_ids = np.array(self.byte_id)
        self.length = np.array([len(b) for b in self.bytes_of])

        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        parts = np.array([[vocab[as_bytes(a)], vocab[as_bytes(b)]] for a, b in merges], dtype=np.int64)
        made = np.array([vocab[as_bytes(a) + as_bytes(b)] for a, b in merges])
        self._made = made
        if len(set(made.tolist())) != len(made):
            raise ValueError("two merges make the same token")
        self.merge = {(a, b): (rank, int(t)) for rank, ((a, b), t) in enumerate(zip(parts.tolist(), made))}
        # rank: when a token comes into being (-1: a single byte); left, right: what it is made of
        self.rank = np.full(self.size, -1, dtype=np.int64)
        self.left = np.arange(self.size)
        self.right = np.arange(self.size)
        self.rank[made] = np.arange(len(made))
        self.left[made], self.right[made] = parts[:, 0], parts[:, 1]
        keys = parts[:, 0] * self.size + parts[:, 1]
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

        # a token takes part in the greedy match only if merging its own bytes gives it back
        stays = np.ones(self.size, dtype=bool)
        limit = self.rank[made]
        stays[made] = self.compatible(parts[:, 0], parts[:, 1], limit, limit - 1)
        for t in made:  # in order of rank: the parts come first
            stays[t] &= stays[self.left[t]] and stays[self.right[t]]
        self.tokens = ahocorasick.Automaton()
        for b, i in vocab.items():
            if stays[i] and b != _WORD_END:
                self.tokens.add_word(b.decode("latin-1"), i)
        self.tokens.make_automaton()

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._by_key[at], _NEVER)

    def compatible(
        self, a: np.ndarray, b: np.ndarray, until_a: np.ndarray | None = None, until_b: np.ndarray | None = None
    ) -> np.ndarray:
        """For each pair of tokens: whether merging the bytes of both leaves exactly these two tokens.

        Walks back through the merges that made the two tokens, newest first.
        ``a`` and ``b`` are then what stood at the border, and ``until`` is the
        merge that took each away.  A merge of the two that comes before
        that would have joined them.  Equal merges fire from left to right.
        """
        a, b = a.copy(), b.copy()
        until_a = np.full(len(a), _NEVER - 1) if until_a is None else until_a.copy()
        until_b = np.full(len(a), _NEVER - 1) if until_b is None else until_b.copy()
        good = np.ones(len(a), dtype=bool)
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            joined = self._merge_rank(x, y)
            bad = (joined < until_a[open_]) & (joined <= until_b[open_])
            good[open_[bad]] = False
            undo_a = self.rank[x] > self.rank[y]
            more = ~bad & (np.maximum(self.rank[x], self.rank[y]) >= 0)
            i, j = open_[more & undo_a], open_[more & ~undo_a]
            until_a[i], a[i] = self.rank[a[i]], self.right[a[i]]
            until_b[j], b[j] = self.rank[b[j]], self.left[b[j]]
            open_ = open_[more]
        return good

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word by exact merging, as little-endian unsigned 32-bit integers.

        All short words take one merge at a time together.  A long one takes all merges of one kind at once.
        """
        out = [np.array(self.merged(w), dtype="<u4").tobytes() if len(w) > LONG_WORD else b"" for w in words]
        short = [k for k, w in enumerate(words) if len(w) <= LONG_WORD]
        ids = self._byte_ids[np.frombuffer(b"".join([words[k] for k in short]), np.uint8)]
        word = np.repeat(np.array(short, dtype=np.int64), [len(words[k]) for k in short])
        never = len(self.merge)

        def ranks(at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(ids) - 1)
            inside = (word[at] == word[after]) & (after > at)
            return np.where(inside, np.minimum(self._merge_rank(ids[at], ids[after]), never), never)

        rank = ranks(np.arange(len(ids)))
        while len(ids):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat((rank << 40) + np.arange(len(ids)), first)
            ends = np.r_[first[1:], len(ids)]
            done = best >> 40 == never
            data = ids.astype("<u4").tobytes()
            for k, a, b in zip(word[first[done]].tolist(), (4 * first[done]).tolist(), (4 * ends[done]).tolist()):
                out[k] = data[a:b]
            at = best[~done] & ((1 << 40) - 1)
            ids[at] = self._made[rank[at]]
            stay = np.repeat(~done, ends - first)
            stay[at + 1] = False
            now = np.cumsum(stay) - 1
            ids, word, rank = ids[stay], word[stay], rank[stay]
            if len(at):
                changed = now[at]
                changed = np.r_[changed, changed[changed > 0] - 1]
                rank[changed] = ranks(changed)
        return out

    def merged(self, word: bytes) -> list[int]:
        """One word's tokens by merging: always the earliest merge, leftmost first."""
        ids = [self.byte_id[b] for b in word]
        while len(ids) > 1:
            rank, token = min((self.merge.get(p, (_NEVER, 0)) for p in zip(ids, ids[1:])))
            if rank == _NEVER:
                break
            out, i, pair = [], 0, (self.left[token], self.right[token])
            while i < len(ids):
                if i + 1 < len(ids) and ids[i] == pair[0] and ids[i + 1] == pair[1]:
                    out.append(token)
                    i += 2
                else:
                    out.append(ids[i])
                    i += 1
            ids = out
        return ids

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each non-empty word as little-endian unsigned 32-bit integers."""
        out, part, size = [], [], 0
        for word in words:
            part.append(word.encode())
            size += len(part[-1])
            if size > SLICE_BYTES:
                out += self._encode_words(part)
                part, size = [], 0
        return out + self._encode_words(part) if part else out

    def _encode_words(self, raw: list[bytes]) -> list[bytes]:
        matches = self.tokens.iter_long(_WORD_END.join(raw).decode("latin-1"))
        found = np.fromiter(chain.from_iterable(matches), dtype=np.int64).reshape(-1, 2)
        ends, ids = found[:, 0], found[:, 1]
        first = np.ones(len(ids), dtype=bool)  # of its word
        first[1:] = ends[1:] - self.length[ids[1:]] != ends[:-1]
        word = np.cumsum(first) - 1
        pair = np.flatnonzero(~first)
        keys, where = np.unique(ids[pair - 1] * self.size + ids[pair], return_inverse=True)
        good = self.compatible(keys // self.size, keys % self.size)[where]
        starts = [*(np.flatnonzero(first) * 4).tolist(), len(ids) * 4]
        data = ids.astype("<u4").tobytes()
        out = [data[a:b] for a, b in zip(starts, starts[1:])]
        failed = np.unique(word[pair[~good]]).tolist()
        for k, merged in zip(failed, self.merge_words([raw[k] for k in failed])):
            out[k] = merged
        return out


class BpeEncoder:
    """Encodes whole texts; remembers the words it has seen."""

    def __init__(self, vocabulary: BpeVocabulary):
        self.vocabulary = vocabulary
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _pieces(text: str) -> list[str] | None:
        """The text cut before each single space and around each single line feed.

        A piece that starts with NUL has no space before it.  None if white
        space stands beside white space, where a cut could part what belongs
        together.
        """
        if "\0" in text or "  " in text or "\n\n" in text or " \n" in text or "\n " in text:
            return None
        return ("\0" + text.replace("\n", " \n \0")).split(" ")

    def _learn(self, pieces: list[str]) -> None:
        """Encodes pieces that are not known yet; a piece with other white space at an edge gets None."""
        words, spans, own = [], [], []
        for p in pieces:
            text = p[1:] if p[:1] == "\0" else p if p == "\n" else " " + p
            if p != "\n" and p.strip("\0") != p.strip("\0").strip():
                self.known[p] = None
                continue
            found = WORDS.findall(text)
            own.append(p)
            spans.append(len(found))
            words += found
        unique = list(dict.fromkeys(words))
        ids = dict(zip(unique, self.vocabulary.encode_words(unique)))
        at = 0
        for p, n in zip(own, spans):
            self.known[p] = ids[words[at]] if n == 1 else b"".join([ids[w] for w in words[at : at + n]])
            at += n

    def _plain(self, text: str) -> bytes:
        words = WORDS.findall(text)
        unique = list(dict.fromkeys(words))
        ids = dict(zip(unique, self.vocabulary.encode_words(unique)))
        return b"".join([ids[w] for w in words])

    def _whole(self, text: str) -> bytes:
        """Any text: special tokens keep their own ids, what lies between is encoded by itself."""
        out, at = [], 0
        for m in self.special.finditer(text):
            out += [self._plain(text[at : m.start()]), np.uint32(self.vocabulary.special[m[0]]).tobytes()]
            at = m.end()
        return b"".join([*out, self._plain(text[at:])])

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a missing text is an empty one."""
        texts = [t or "" for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        cut = [None if self.special.search(t) else self._pieces(t) for t in texts]
        new: set[str] = set()
        for pieces in cut:
            if pieces:
                new.update(pieces)
        self._learn([p for p in new if p not in self.known])
        out = []
        for text, pieces in zip(texts, cut):
            ids = [None] if pieces is None else list(map(self.known.__getitem__, pieces))
            out.append(self._whole(text) if None in ids else b"".join(ids))
        for piece in new:
            if len(piece) > REMEMBERED_LENGTH:
                self.known.pop(piece, None)
        return out


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every row's whole ``text``.

    One row out for each row in, repeated rows too.  A missing or empty text has
    no tokens.  Other columns are left out, whatever their names.
    """

    def make():
        encoder = BpeEncoder(BpeVocabulary(tokenizer_json))

        def step(batch: pa.RecordBatch):
            for part in slices(batch, 1, SLICE_BYTES):
                ids = encoder.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "n_tokens", "ids"],
                )

        return step

    return map_arrow(docs.select("doc_id", "text"), "doc_id long, n_tokens long, ids binary", make)


def decode_ids(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Adds ``decoded``, the text that the ``ids`` stand for, special tokens included.

    Bytes that are no valid UTF-8 become replacement characters.  Missing ids give an empty text.
    """

    def make():
        bytes_of = token_bytes(json.loads(tokenizer_json))

        def text(ids: bytes | None) -> str:
            return b"".join([bytes_of[i] for i in np.frombuffer(ids or b"", "<u4").tolist()]).decode("utf-8", "replace")

        def step(batch: pa.RecordBatch):
            for part in slices(batch, 2, SLICE_BYTES):
                decoded = [text(x.as_py()) for x in part.column(2)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.string())], [*part.schema.names, "decoded"])

        return step

    rows = encoded.select("doc_id", "n_tokens", "ids")
    return map_arrow(rows, "doc_id long, n_tokens long, ids binary, decoded string", make)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text decoded from them."""
    vocabulary = read_text_file(tokenizer_file("byte_bpe_50k.json"))
    decoded = decode_ids(encode_texts(table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
