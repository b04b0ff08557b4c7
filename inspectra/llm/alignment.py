"""Aligns the tokens of two tokenizers over the same text, and counts which tokens meet.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, a group ends.  The tokens
of any range of bytes form a fragment: an open start up to the first such border, the closed groups behind
it, and an open rest.  Two neighbouring fragments join into one, and it does not matter which
neighbours are joined first.  So a very long text is cut into chunks that different tasks encode, and their
fragments are joined as a tree.

The number of documents that hold a pair of tokens is counted over the whole corpus.  Documents
are bundled in slices: each slice asks for the counts of its distinct pairs once, however many
of its documents hold them.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import WORDS, byte_symbols
from .common import map_arrow, read_text_file, slices, table, tokenizer_file, written

#: Characters of a chunk.  Longer texts are cut; shorter ones are one chunk.
CHUNK = 60_000
#: Fragments that one step of the tree joins.
FAN_IN = 16
#: Bytes of text whose documents share a slice.
SLICE_BYTES = 8_000_000
#: A letter before a space and a letter, or before a sign: the first tokenizer always cuts behind it.
_CUT = regex.compile(r"\p{L}(?= \p{L}|[^\s\p{L}\p{N}'])")

_FRAGMENT = """whole boolean, border boolean, first array<long>, last array<long>, groups string,
    n_a long, n_b long, n_groups long, pairs array<long>, times array<long>"""
_ALIGNED = """doc_id long, slice long, n_a long, n_b long, n_groups long, n_links long,
    groups_sha256 string, pairs array<long>, times array<long>"""
_NONE = np.zeros(0, dtype=np.int64)


class TokenizerPair:
    """A byte-level BPE (``a``) and a sentence-piece model (``b``), with the bytes of all their tokens."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        spec, symbols = json.loads(tokenizer_json), byte_symbols()
        special = {t["content"] for t in spec["added_tokens"]}
        vocab = {bytes(symbols[c] for c in s): i for s, i in spec["model"]["vocab"].items() if s not in special}
        self.a = tiktoken.Encoding("a", pat_str=WORDS.pattern, mergeable_ranks=vocab, special_tokens={})
        self.a_length = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
        for token, i in vocab.items():
            self.a_length[i] = len(token)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_length = np.array([len(x) for x in self.b_bytes])
        self.lead = self.b.encode("\n")
        if b"".join(map(self.b_bytes.__getitem__, self.lead)) != b" \n" or any("\n" in p for p in pieces):
            raise ValueError("the model must keep line feeds as tokens of their own")
        self.neighbours = {p[k : k + 2].replace("▁", " ") for p in pieces for k in range(len(p) - 1)}
        self.names = [f"{i}{end}" for i in range(max(len(self.a_length), len(pieces))) for end in ",|;"]

    def cut_after(self, text: str, at: int) -> int:
        """The first place from ``at`` on where both tokenizers cut, whatever stands around it."""
        for m in _CUT.finditer(text, max(at - 1, 0)):
            if text[m.start() : m.start() + 2] not in self.neighbours:
                return m.end()
        return len(text)

    def cut_before(self, text: str, at: int) -> int:
        """The last such place up to ``at``."""
        reach = 1000
        while True:
            low = max(0, at - reach)
            found = [m.end() for m in _CUT.finditer(text, low, at + 1) if text[m.start() : m.start() + 2] not in self.neighbours]
            found = [x for x in found if x <= at]
            if found or not low:
                return found[-1] if found else 0
            reach *= 4

    def tokens(self, text: str, start: int = 0) -> np.ndarray | None:
        """Rows side (0 or 1), id and end of all tokens; None if the pieces are not the text's own bytes."""
        # the model adds a space in front: a line feed keeps it apart from the text, which brings its own
        raw, b = text.encode(), self.b.encode("\n" + text)[len(self.lead) :]
        if b"".join(map(self.b_bytes.__getitem__, b)) != raw:
            return None
        a, b = self.a.encode_to_numpy(text, disallowed_special=()).astype(np.int64), np.array(b, dtype=np.int64)
        ends = np.concatenate([np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])]) + start
        return np.stack([np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a, b]), ends])

    def close(self, tokens: np.ndarray) -> Fragment:
        """Groups and links of tokens that begin and end at a border."""
        (a, a_end), (b, b_end) = (tokens[1:, tokens[0] == side] for side in (0, 1))
        ends = np.union1d(a_end, b_end)
        met = a[np.searchsorted(a_end, ends)] * len(self.b_bytes) + b[np.searchsorted(b_end, ends)]
        pairs, times = np.unique(met, return_counts=True)
        a_last, b_last = np.isin(a_end, b_end, assume_unique=True), np.isin(b_end, a_end, assume_unique=True)
        # in the written form, the tokens of the second side follow those of the first, group by group
        a_before, b_before = (np.concatenate([[0], np.flatnonzero(x) + 1]) for x in (a_last, b_last))
        code = np.empty(len(a) + len(b), dtype=np.int64)
        code[np.arange(len(a)) + b_before[np.cumsum(a_last) - a_last]] = 3 * a + a_last
        code[np.arange(len(b)) + a_before[np.cumsum(b_last) - b_last + 1]] = 3 * b + 2 * b_last
        groups = "".join(map(self.names.__getitem__, code.tolist()))
        return Fragment(True, True, _NONE, _NONE, groups, len(a), len(b), int(a_last.sum()), pairs, times)

    def fragment(self, tokens: np.ndarray, starts_at_border: bool) -> Fragment:
        """The fragment of all tokens that end in a range of bytes."""
        side, _, end = tokens
        borders = np.intersect1d(end[side == 0], end[side == 1], assume_unique=True)
        if not len(borders):
            return Fragment(True, starts_at_border, *((_NONE, tokens) if starts_at_border else (tokens, _NONE)))
        low = -1 if starts_at_border else borders[0]
        inside = self.close(tokens[:, (end > low) & (end <= borders[-1])])
        inside.first, inside.last = tokens[:, end <= low], tokens[:, end > borders[-1]]
        return inside

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges."""
        if not (left.whole and right.whole):
            return Fragment(False, True)
        both = lambda x, y: np.concatenate([x.reshape(3, -1), y.reshape(3, -1)], axis=1)
        if not right.border:
            return left.but(last=both(left.last, right.first)) if left.border else left.but(first=both(left.first, right.first))
        if not left.border:
            return right.but(first=both(left.first, right.first))
        middle = self.close(both(left.last, right.first))
        parts = [left, middle, right]
        pairs, where = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
        times = np.bincount(where, np.concatenate([p.times for p in parts]), len(pairs)).astype(np.int64)
        sums = [sum(getattr(p, n) for p in parts) for n in ("n_a", "n_b", "n_groups")]
        return Fragment(True, True, left.first, right.last, "".join(p.groups for p in parts), *sums, pairs, times)


@dataclass
class Fragment:
    """What is known of a range of bytes.

    ``first`` are the tokens up to the first border, all tokens if there is no ``border``; ``last`` those behind
    the last one.  The other fields describe the closed groups between them.  A range is not ``whole`` if a
    tokenizer changed its text, and nothing joined with it is.
    """

    whole: bool
    border: bool
    first: np.ndarray = field(default_factory=_NONE.copy)
    last: np.ndarray = field(default_factory=_NONE.copy)
    groups: str = ""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    pairs: np.ndarray = field(default_factory=_NONE.copy)
    times: np.ndarray = field(default_factory=_NONE.copy)

    def but(self, **changed) -> Fragment:
        return Fragment(**{**self.__dict__, **changed})

    def finished(self) -> list:
        """Measures of a whole text, in the order of the result's columns."""
        if not (self.whole and self.groups):
            return [0, 0, 0, 0, "", _NONE, _NONE]
        digest = hashlib.sha256(self.groups[:-1].encode()).hexdigest()
        return [self.n_a, self.n_b, self.n_groups, int(self.times.sum()), digest, self.pairs, self.times]


@functools.lru_cache(1)
def _tokenizers(tokenizer_json: str, piece_model: bytes) -> TokenizerPair:
    return TokenizerPair(tokenizer_json, piece_model)


def chunks(pair: TokenizerPair, text: str, size: int) -> Iterator[tuple[str, int, int, int]]:
    """Ranges of about ``size`` characters: the text to encode, the byte where it starts, and the range's first and last byte.

    What is encoded reaches beyond the range, to the next places where both tokenizers cut anyway.
    """
    at = low = 0  # characters and bytes before the range
    while at < len(text):
        end = min(at + size, len(text))
        until = pair.cut_after(text, end)
        if until - end > size:  # a long run without a cut is encoded only once
            end = until
        since = pair.cut_before(text, at)
        high = low + len(text[at:end].encode())
        yield text[since:until], low - len(text[since:at].encode()), low, high
        at, low = end, high


def _short_texts(docs: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    def make():
        pair, seen, first = _tokenizers(*files), [0], TaskContext.get().partitionId() << 32

        def measure(text: str | None) -> list:
            tokens = pair.tokens(" " + text) if text else None
            return (pair.fragment(tokens, True) if tokens is not None else Fragment(False, True)).finished()

        def step(batch: pa.RecordBatch):
            for part in slices(batch, 1):
                place = first + seen[0] // SLICE_BYTES
                seen[0] += part.column(1).nbytes
                rows = [measure(t) for t in part.column(1).to_pylist()]
                yield _batch(_ALIGNED, [part.column(0).to_pylist(), [place] * len(rows), *zip(*rows)])

        return step

    return map_arrow(docs, _ALIGNED, make)


def _long_texts(docs: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """The same for texts of more than one chunk: every chunk is a row, and any task can take it."""
    spark = docs.sparkSession

    def make_cut():
        pair, seen, first = _tokenizers(*files), [0], TaskContext.get().partitionId() << 32

        def step(batch: pa.RecordBatch):
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                seen[0] += 1
                for k, (part, start, low, high) in enumerate(chunks(pair, " " + text, CHUNK)):
                    yield _batch(cut, [[doc_id], [first + seen[0]], [k], [part], [start], [low], [high]])

        return step

    cut = "doc_id long, row long, chunk long, part string, start long, low long, high long"
    parts = written(spark, map_arrow(docs, cut, make_cut), "chunks")
    deepest = parts.agg(F.max("chunk")).first()[0]

    def make_fragments():
        pair = _tokenizers(*files)

        def step(batch: pa.RecordBatch):
            for doc_id, row, chunk, part, start, low, high in zip(*(c.to_pylist() for c in batch.columns)):
                tokens, found = pair.tokens(part, start), Fragment(False, True)
                if tokens is not None:
                    found = pair.fragment(tokens[:, (tokens[2] > low) & (tokens[2] <= high)], low == 0)
                yield _batch(fields, [[doc_id], [row], [chunk], *([_flat(x)] for x in found.__dict__.values())])

        return step

    fields = f"doc_id long, row long, chunk long, {_FRAGMENT}"
    # rows are few and heavy: hashes spread them over all tasks
    fragments = map_arrow(parts.repartition("row", "chunk"), fields, make_fragments)

    def join(key: tuple, rows: pa.Table) -> pa.Table:
        pair = _tokenizers(*files)
        columns = rows.sort_by("chunk").to_pydict()
        found = [Fragment(*(np.array(x, dtype=np.int64) if isinstance(x, list) else x for x in r)) for r in zip(*list(columns.values())[3:])]
        joined = functools.reduce(pair.join, found)
        return pa.Table.from_batches([_batch(fields, [columns["doc_id"][:1], columns["row"][:1], [key[1].as_py()], *([_flat(x)] for x in joined.__dict__.values())])])

    while deepest:
        deepest //= FAN_IN
        fragments = fragments.groupBy("row", F.floor(F.col("chunk") / FAN_IN).alias("next")).applyInArrow(join, fields)

    def make_finish():
        def step(batch: pa.RecordBatch):
            for doc_id, row, _, *fragment in zip(*(c.to_pylist() for c in batch.columns)):
                done = Fragment(*(np.array(x, dtype=np.int64) if isinstance(x, list) else x for x in fragment)).finished()
                yield _batch(_ALIGNED, [[doc_id], [-row], *([x] for x in done)])

        return step

    return map_arrow(fragments, _ALIGNED, make_finish)


def _flat(value):
    return value.ravel() if isinstance(value, np.ndarray) else value


def _batch(ddl: str, columns: list) -> pa.RecordBatch:
    """Columns of plain values as a batch of the declared types."""
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    fields = [f.split() for f in ddl.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [n for n, _ in fields])


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Aligns both tokenizers' tokens of every row's whole ``text``, and weighs each link by the documents that hold it.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (pairs of tokens that share a byte),
    ``n_best`` (links that no other partner of their first token exceeds), ``count_sum`` and
    ``groups_sha256``, one row for each row in.  A row counts as one document, also where ids repeat or are missing.
    Missing and empty texts, and those that a tokenizer changes, have zeros and an empty digest.
    Other columns are left out, whatever their names.
    """
    files = tokenizer_json, piece_model
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    long = F.coalesce(F.length("text") > CHUNK, F.lit(False))
    aligned = _short_texts(texts.where(~long), files).unionByName(_long_texts(texts.where(long), files))
    aligned = written(docs.sparkSession, aligned, "aligned")

    held = aligned.select("slice", F.explode("pairs").alias("pair")).groupBy("slice", "pair").agg(F.count("*").alias("n"))
    held = written(docs.sparkSession, held, "pairs")
    counts = held.groupBy("pair").agg(F.sum("n").alias("n"))
    size = _tokenizers(*files).b.get_piece_size()
    first = F.floor(F.col("pair") / size)
    best = counts.groupBy(first.alias("a")).agg(F.max("n").alias("highest"))
    counts = counts.withColumn("a", first).join(best, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    asked = held.select("slice", "pair").join(counts, "pair")

    def weigh(documents: pa.Table, known: pa.Table) -> pa.Table:
        lists, times = (documents.column(c).combine_chunks() for c in ("pairs", "times"))
        pair, n, best = (known.column(c).to_numpy() for c in ("pair", "n", "best"))
        order = np.argsort(pair)
        at = order[np.searchsorted(pair, lists.flatten().to_numpy(), sorter=order)] if len(pair) else _NONE
        times = times.flatten().to_numpy()
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        total = lambda x: pa.array(_sums(row, x, len(lists)))
        kept = documents.drop_columns(["slice", "pairs", "times"])
        return kept.append_column("n_best", total(times * best[at])).append_column("count_sum", total(times * n[at]))

    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    weighed = aligned.groupBy("slice").cogroup(asked.groupBy("slice")).applyInArrow(weigh, columns)
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _sums(row: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Exact sums of whole numbers by row."""
    out = np.zeros(n, dtype=np.int64)
    np.add.at(out, row, values)
    return out


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return align_tokens(table(spark, tables_dir, "documents"), read_text_file(tokenizer_file("byte_bpe_50k.json")), model)
