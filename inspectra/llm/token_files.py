"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

The documents are put in order of ``doc_id``, encoded and written as blocks of
whole documents.  A block holds

* ``vocabulary``: its distinct ids, the most frequent first,
* ``control``: two bits for each token, the number of bytes of its rank less one,
* ``data``: the bytes of the ranks, little-endian, without leading zero bytes,
* ``doc_ids`` and ``lengths``: whose tokens these are, in order,
* ``part`` and ``part_start``: the writing task and the tokens it wrote before.

The 256 frequent ids take one byte each.  A reader turns each control byte
into the places of four ranks with one table lookup, for all tokens at once.
Each block can be read by itself, and tasks need to hold only one.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .bpe import byte_symbols
from .common import read_text_file, table, tokenizer_file
from ..sources.store import work_folder

#: Tokens after which a block ends, with the document that reaches it.
BLOCK_TOKENS = 2_000_000
#: Appended to each document.
END_ID = 1
#: Plain words that a Python worker remembers before it starts anew, and other pieces of text.
REMEMBERED_WORDS = 800_000
REMEMBERED_PIECES = 500_000
#: Text that is cut into words at once; a longer text is cut alone.
BYTES_AT_ONCE = 16 << 20
#: Ids below this are counted in a table, larger ones by sorting.
SMALL_ID = 1 << 20

BLOCK_SCHEMA = (
    "part long, part_start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "vocabulary binary, control binary, data binary"
)
_BYTES = np.array([[1 + (c >> 2 * k & 3) for k in range(4)] for c in range(256)])
#: For each control byte: which of 16 bytes (four ranks of four bytes) the data holds.
_PLACES = (np.arange(4) < _BYTES[:, :, None]).reshape(256, 16)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``vocabulary``, ``control`` and ``data`` of unsigned 32-bit ids.  Equally frequent ids: the smaller first."""
    if ids.max(initial=0) < SMALL_ID:
        where, table_counts = ids, np.bincount(ids)
        distinct = np.flatnonzero(table_counts)
        places, counts = distinct, table_counts[distinct]
    else:
        distinct, where, counts = np.unique(ids, return_inverse=True, return_counts=True)
        places = np.arange(len(distinct))
    order = np.argsort(-counts, kind="stable")
    rank = np.zeros(places[-1] + 1 if len(places) else 0, dtype="<u4")
    rank[places[order]] = np.arange(len(order))
    ranks = np.zeros(-(-len(ids) // 4) * 4, dtype="<u4")
    ranks[: len(ids)] = rank[where]
    extra = ((ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).reshape(-1, 4)
    control = extra[:, 0] | extra[:, 1] << 2 | extra[:, 2] << 4 | extra[:, 3] << 6
    data = ranks.view(np.uint8).reshape(-1, 16)[_PLACES[control]]
    return distinct[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(vocabulary: bytes, control: bytes, data: bytes, n_tokens: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    places = _PLACES[np.frombuffer(control, np.uint8)]
    ranks = np.zeros(places.shape, dtype=np.uint8)
    ranks[places] = np.frombuffer(data, np.uint8)
    return np.frombuffer(vocabulary, "<u4")[ranks.reshape(-1).view("<u4")[:n_tokens]]


class WordIds(dict):
    """Ids of pieces of text without white space, as a tokenizer with word ends gives them.

    The tokenizer drops white space and starts a new word at it, so a text's
    ids are those of its pieces.  A piece of plain letters with punctuation
    behind it is put together from the ids of its word in lower case and of its
    punctuation, which the tokenizer's model gives; any other piece goes through
    the whole tokenizer.  Texts are cut and put together in Arrow, so that Python
    sees each different word of a batch once, not each time it is written.
    """

    PLAIN = re.compile(r"(?P<word>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[!-/:-@\[-`{-~]*)")

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if any(self.PLAIN.fullmatch(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()):
            raise ValueError("a special token looks like a plain word")
        self.model = self.tokenizer.model
        self.symbols = {b: s for s, b in byte_symbols().items()}
        self.words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        """Ids of lower-case letters alone, or of punctuation alone."""
        out = self.words.get(word)
        if out is None:
            shown = word if word.isascii() else "".join([self.symbols[b] for b in word.encode()])
            ids = [t.id for t in self.model.tokenize(shown)]
            self.words[word] = out = struct.pack(f"<{len(ids)}I", *ids)
        return out

    def __missing__(self, piece: str) -> bytes:
        ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = out = struct.pack(f"<{len(ids)}I", *ids)
        return out

    def _words(self, words: pa.Array) -> pa.Array:
        different = words.dictionary_encode()
        strings = different.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        return pa.array(map(self._word, strings), pa.binary()).take(different.indices)

    def _pieces(self, pieces: pa.Array) -> pa.Array:
        plain = pc.extract_regex(pieces, f"^{self.PLAIN.pattern}$")  # null where it does not match
        word, marks = (pc.struct_field(plain, part) for part in ("word", "marks"))
        ids = pc.binary_join_element_wise(self._words(pc.utf8_lower(word)), self._words(marks), b"")
        others = pieces.filter(ids.is_null()).to_pylist()
        return pc.replace_with_mask(ids, ids.is_null(), pa.array(map(self.__getitem__, others), pa.binary()))

    def _texts(self, texts: pa.Array) -> pa.Array:
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        pieces = pc.ascii_split_whitespace(texts)
        different = pieces.flatten().dictionary_encode()
        ids = self._pieces(different.dictionary).take(different.indices)
        return pc.binary_join(pa.ListArray.from_arrays(pieces.offsets, ids), b"")

    def of_each(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers; none for a missing text."""
        texts = texts.fill_null("")
        share = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // BYTES_AT_ONCE
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(texts)]):
            yield from self._texts(texts[start:end]).to_pylist()

    def of(self, text: str | None) -> bytes:
        """Ids of one text."""
        return next(self.of_each(pa.array([text], pa.string())))


@lru_cache(maxsize=1)
def remembered_words(tokenizer_json: str) -> WordIds:
    """The words of a Python worker, which its later tasks find again."""
    return WordIds(tokenizer_json)


def write_token_files(
    docs: DataFrame, tokenizer_json: str, path: str, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Encodes every row's whole ``text``, appends ``end_id`` and writes the blocks to ``path``.

    Rows are in ascending order of ``doc_id`` over all files.  Rows without an
    id come first, rows of one id are in order of their text.  A missing or empty text is ``end_id``
    alone.  Other columns are left out.  No rows: a folder with a schema and no blocks.
    """
    end = np.uint32(end_id).tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = remembered_words(tokenizer_json)
        part = TaskContext.get().partitionId()
        written, held, doc_ids, pieces = 0, 0, [], []

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(pieces), "<u4")
            lengths = [len(p) // 4 for p in pieces]
            row = [part, written, len(ids), doc_ids, lengths, *pack(ids)]
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.binary()] * 3
            names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.of_each(batch.column(1))):
                pieces.append(ids + end)
                doc_ids.append(doc_id)
                held += len(pieces[-1]) // 4
                if held >= block_tokens:
                    yield block()
                    written, held, doc_ids, pieces = written + held, 0, [], []
        if pieces:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).

    One row for each document written, from the files alone.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # one row for each writing task
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("offset"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ids = unpack(b["vocabulary"], b["control"], b["data"], b["n_tokens"]).astype("<u4")
                lengths = np.array(b["lengths"])
                ends = np.cumsum(lengths)
                starts = ends - lengths
                for at in range(0, len(lengths), 5000):
                    some = slice(at, at + 5000)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(b["doc_ids"][some], pa.int64()),
                            pa.array(starts[some] + b["offset"] + b["part_start"], pa.int64()),
                            pa.array(lengths[some], pa.int64()),
                            pa.array([ids[s:e].tobytes() for s, e in zip(starts[some], ends[some])], pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    return blocks.join(offsets, "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to token files and lists, from the files, where each document's ids are, with their CRC-32."""
    path = work_folder(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), read_text_file(tokenizer_file("word_bpe_49k.json")), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
