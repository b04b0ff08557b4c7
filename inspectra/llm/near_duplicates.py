"""Near-duplicate groups: every pair of similar texts is found, every link confirmed on full sets.

A document's set is its distinct runs of five words; texts with the same words are one node.
A quick pass joins most of each large group.  It keys a few tables by pairs of short minhash
bands, sorts the texts of one key by further minhashes and compares each with its next neighbours.

The second pass misses nothing.  In any order of hashes that holds for all texts, two sets of 75 %
similarity share one of the first quarter.  The rarest come first, so lines and passages that many
texts hold are not among them.  Each text is listed under its first quarter.  Under every hash
that different groups share, all texts are compared, and pairs are made only between different
groups.  A hash with very many texts is dealt out in blocks, and each two blocks meet in a cell.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import add_from_text, map_arrow, slices, table, written

SHINGLE_WORDS = 5
#: Least similarity of linked texts, in hundredths.
LEAST_SIMILARITY = 75
#: Bands in each of the two collections, minhashes in a band, minhashes to sort by.
BANDS, BAND_HASHES, SORT_HASHES = 10, 2, 16
#: The quick pass: number of tables, and of following texts that each one is compared with under one key.
TABLES, REACH = 12, 2
#: Texts under one hash from which they are dealt out in blocks of about this size.
BLOCK_ROWS = 4096
#: Numbers of 64 bits that hold the parities of a set's 1024 parts, and those that the quick pass makes of them.
PARITY_WORDS, FOLDED_WORDS = 16, 4
#: Counters that tell rare hashes from common ones: 2 to the power of this, at any size of the corpus; and their slices.
COUNTER_BITS, SLICES = 22, 64
#: Words that a task remembers, and the bytes up to which a word is remembered at all.
REMEMBERED_WORDS, REMEMBERED_BYTES = 500_000, 100
#: Ids up to which a list of documents is sent to all tasks; beyond, both sides are shuffled.
BROADCAST_ROWS = 500_000
#: Turns in which pairs are checked; the last one takes all that are left.
TURNS = 3

_random = np.random.default_rng(20)
_ODD = lambda n: _random.integers(1, 2**63, n, dtype=np.uint64) | np.uint64(1)
_PLACE, _HASHES, _MIX = _ODD(SHINGLE_WORDS), _ODD(2 * BANDS * BAND_HASHES + SORT_HASHES), _ODD(4)


def _mixed(x: np.ndarray) -> np.ndarray:
    for k, shift in enumerate((31, 29, 32)):
        x = (x ^ (x >> np.uint64(shift))) * _MIX[k]
    return x ^ (x >> np.uint64(30))


class Shingles(dict):
    """Hashes of words; sets of whole texts."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= REMEMBERED_BYTES:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        """Sorted distinct hashes of all runs of five words, of all words together if there are fewer."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if not words:
            return np.zeros(0, np.uint64)
        hashes = np.array(list(map(self.__getitem__, words)), dtype=np.uint64)
        n = max(1, len(words) - SHINGLE_WORDS + 1)
        return np.unique(_mixed(sum(hashes[k : k + n] * _PLACE[k] for k in range(min(SHINGLE_WORDS, len(words))))))


def split_words(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A to Z in lower case."""
    return text.encode().lower().split()


def _commonness(docs: DataFrame) -> np.ndarray:
    """How many texts hold the hashes of each counter, over the whole corpus, as eight steps for each doubling.

    Hashes that share a counter are counted together, which may only change the order in which texts are listed.
    """
    shift, size = np.uint64(64 - COUNTER_BITS), 2**COUNTER_BITS // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts, waiting, held = Shingles(), np.zeros(2**COUNTER_BITS, np.int64), [], 0

        def add():
            np.add(counts, np.bincount(np.concatenate(waiting), minlength=len(counts)), out=counts)
            waiting.clear()

        for batch in batches:
            for part in slices(batch, 0):
                for text in part.column(0):
                    waiting.append((shingles.of(split_words(text.as_py() or "")) >> shift).astype(np.int32))
                    held += len(waiting[-1])
                    if held > 4_000_000:
                        held = add() or 0
        if waiting:
            add()
        for k, part in enumerate(counts.reshape(SLICES, size)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([zlib.compress(part.tobytes(), 1)])], ["slice", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[k] = sums.get(k, 0) + np.frombuffer(zlib.decompress(part.as_py()), np.int64)
        levels = [np.minimum(8 * np.log2(part + 1), 255).astype(np.uint8).tobytes() for part in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(levels, pa.binary())], ["slice", "counts"])

    schema = "slice long, counts binary"
    levels = np.zeros((SLICES, size), np.uint8)
    for k, part in docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(total, schema).collect():
        levels[k] = np.frombuffer(part, np.uint8)
    return levels.ravel()


def _sketches(docs: DataFrame) -> DataFrame:
    """Per row: ``digest`` of its words (null without any), ``n_shingles``, ``parity``, ``bands``, ``order`` and ``first``.

    ``first`` are the rarest hashes, so many that similar sets share one of them.  Each shingle flips one of the bits of
    ``parity``, so two sets differ in at least as many shingles as bits.
    """
    commonness, counter = _commonness(docs), np.uint64(64 - COUNTER_BITS)

    def make():
        shingles = Shingles()

        def sketch(text: str) -> tuple:
            words = split_words(text)
            found = shingles.of(words)
            if not words:
                return None, 0, None, None, None, None
            low = np.full(len(_HASHES), 2**64 - 1, dtype=np.uint64)
            for at in range(0, len(found), 20_000):
                each = found[at : at + 20_000, None] * _HASHES
                low = np.minimum(low, (each ^ (each >> np.uint64(32))).min(axis=0))
            low = _mixed(low)
            bands = (low[:-SORT_HASHES].reshape(-1, BAND_HASHES) * _HASHES[:BAND_HASHES]).sum(axis=1, dtype=np.uint64)
            digest = hashlib.blake2b(b" ".join(words), digest_size=16).digest()
            flips = np.bincount((found >> np.uint64(54)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
            parity = np.packbits(flips.astype(np.uint8)).view(np.int64)
            order = (low[-SORT_HASHES:] >> np.uint64(56)).astype(np.int64)
            # similar sets share at least LEAST_SIMILARITY % of the larger one
            rarest = np.argsort(commonness[found >> counter], kind="stable")
            first = found[rarest[: len(found) * (100 - LEAST_SIMILARITY) // 100 + 1]]
            return digest, len(found), parity, bands.view(np.int64), order, first.view(np.int64)

        return lambda texts: [list(c) for c in zip(*map(sketch, texts))] or [[]] * 6

    fields = "digest binary, n_shingles long, parity array<long>, bands array<long>, order array<long>, first array<long>"
    return add_from_text(docs, fields, make, keep=["doc_id"])


def _may_link(size_a: np.ndarray, size_b: np.ndarray, parity_a: np.ndarray, parity_b: np.ndarray) -> np.ndarray:
    """Whether numbers of shingles and parities (the last axis) leave it possible that two sets are similar."""
    flips = np.bitwise_count(parity_a ^ parity_b).sum(axis=-1, dtype=np.int64)
    apart = np.maximum(abs(size_a - size_b), flips)  # the least number of shingles that only one of the two has
    both = size_a + size_b
    return 100 * (both - apart) >= LEAST_SIMILARITY * (both + apart)


def _near_pairs(nodes: DataFrame, tables: int, reach: int) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of nodes that are at most ``reach`` rows apart under one of the first ``tables`` keys.

    Leaves out those whose ``n_shingles`` and ``parity`` rule out a link.
    """

    def entry(i: Column) -> Column:
        t = i * (BANDS + 1) % (BANDS * BANDS)  # the first tables share no band
        key = F.xxhash64(t, F.get("bands", (t / BANDS).cast("int")), F.get("bands", t % BANDS + BANDS))
        # a byte of each of eight minhashes: the more alike two texts are, the longer their common start
        parts = [F.shiftleft(F.get("order", (t * 7 + k * 5) % SORT_HASHES), 56 - 8 * k) for k in range(8)]
        return F.struct(key.alias("key"), reduce(Column.bitwiseOR, parts).alias("order"))

    columns = ["node", "n_shingles", *_parities(FOLDED_WORDS)]
    entries = nodes.select(*columns, F.inline(F.transform(F.sequence(F.lit(0), F.lit(tables - 1)), entry)))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.zeros((3 + FOLDED_WORDS, 0), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate([before, [c.to_numpy() for c in batch.columns]], axis=1)
            (key, node, size), parity = rows[:3], np.ascontiguousarray(rows[3:].T).view(np.uint64)
            left, right = [], []
            for k in range(1, reach + 1):
                # the rows before this batch have already met
                at = np.arange(max(0, before.shape[1] - k), rows.shape[1] - k)
                at = at[key[at] == key[at + k]]
                at = at[_may_link(size[at], size[at + k], parity[at], parity[at + k])]
                left.append(np.minimum(node[at], node[at + k]))
                right.append(np.maximum(node[at], node[at + k]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])
            before = rows[:, -reach:]

    ordered = entries.repartitionByRange("key", "order").sortWithinPartitions("key", "order")
    return ordered.select("key", *[c for c in entries.columns if c not in ("key", "order")]).mapInArrow(neighbours, "a long, b long").where("a < b").distinct()


def _parities(words: int = PARITY_WORDS) -> list[Column]:
    """The parities of a set's parts, or of as many larger parts as fit ``words`` numbers."""
    parts = [[F.get("parity", F.lit(k)) for k in range(at, PARITY_WORDS, words)] for at in range(words)]
    return [reduce(Column.bitwiseXOR, of).alias(f"parity{k}") for k, of in enumerate(parts)]


def _pairs_between_groups(nodes: DataFrame) -> DataFrame:
    """All distinct pairs ``a`` < ``b`` of nodes of different ``group`` that can be linked.

    Leaves out only pairs whose ``n_shingles`` and ``parity`` rule out a link.
    """
    listed = nodes.select("group", F.explode("first").alias("key"))
    shared = listed.groupBy("key").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    shared = written(nodes.sparkSession, shared.where("low < high").select("key", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")), "shared-hashes")

    # only ids travel to where shared hashes are known, in the same way at every size; all else is added to the rows that stay
    spark = nodes.sparkSession
    entries = nodes.select("node", F.posexplode("first").alias("place", "key")).join(shared.hint("merge"), "key")
    entries = written(spark, entries, "shared-entries")
    needed = _up_to_a_limit(entries.select("node").distinct())
    details = nodes.select("node", "group", "n_shingles", *_parities()).join(needed, "node", "left_semi")
    block = F.pmod(F.xxhash64("node"), "blocks")
    cell = lambda other: F.xxhash64("key", F.least(block, other), F.greatest(block, other))
    cells = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), cell)).alias("cell")
    columns = ["node", "group", F.col("place").cast("long"), "n_shingles", *[f"parity{k}" for k in range(PARITY_WORDS)]]
    cells = entries.join(details, "node").select(cells, *columns)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: np.ndarray) -> pa.RecordBatch:
            """Of rows that hold whole cells."""
            starts = np.flatnonzero(np.diff(rows[0], prepend=rows[0, :1] - 1))
            ends = np.append(starts[1:], rows.shape[1])
            mixed = np.minimum.reduceat(rows[2], starts) < np.maximum.reduceat(rows[2], starts)
            (_, node, group, place, size), parity = rows[:5], np.ascontiguousarray(rows[5:].T).view(np.uint64)
            found = [np.zeros((2, 0), dtype=np.int64)]
            for start, end in zip(starts[mixed].tolist(), ends[mixed].tolist()):
                for i in range(start, end - 1):
                    at = np.arange(i + 1, end)
                    at = at[group[at] != group[i]]
                    # under the first hash that two texts share, all hashes before it differ
                    apart, both = place[at] + place[i], size[at] + size[i]
                    at = at[100 * (both - apart) >= LEAST_SIMILARITY * (both + apart)]
                    at = at[_may_link(size[at], size[i], parity[at], parity[i])]
                    found.append(np.stack([np.minimum(node[at], node[i]), np.maximum(node[at], node[i])]))
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        waiting: list[np.ndarray] = []
        for batch in batches:
            rows = np.array([c.to_numpy() for c in batch.columns])
            if not rows.shape[1]:
                continue
            last = int(np.searchsorted(rows[0], rows[0, -1]))  # the last cell may go on in the next batch
            if last or waiting and waiting[-1][0, -1] != rows[0, 0]:
                yield pairs(np.concatenate([*waiting, rows[:, :last]], axis=1))
                waiting = []
            waiting.append(rows[:, last:])
        if waiting:
            yield pairs(np.concatenate(waiting, axis=1))

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(meet, "a long, b long").distinct()


def _up_to_a_limit(ids: DataFrame) -> DataFrame:
    """``ids``, marked to be sent to all tasks if they are few enough."""
    return F.broadcast(ids) if ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else ids


def _links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough.

    Texts travel to where a pair is checked, and their sets are built there: a text is shorter than its hashes.
    """

    def make():
        shingles = Shingles()

        def similar(a: str, b: str) -> bool:
            a, b = shingles.of(split_words(a)), shingles.of(split_words(b))
            if 100 * min(len(a), len(b)) < LEAST_SIMILARITY * max(len(a), len(b)):
                return False
            both = np.sort(np.concatenate([a, b]))
            shared = int((both[1:] == both[:-1]).sum())
            return 100 * shared >= LEAST_SIMILARITY * (len(both) - shared)

        def step(batch: pa.RecordBatch):
            for part in slices(batch, 2):
                good = [similar(x.as_py(), y.as_py()) for x, y in zip(part.column(2), part.column(3))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], ["a", "b"]).filter(pa.array(good, pa.bool_()))

        return step

    def texts(side: str) -> DataFrame:
        needed = _up_to_a_limit(pairs.select(F.col(side).alias("doc_id")).distinct())
        return docs.select("doc_id", "text").join(needed, "doc_id", "left_semi").select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text"))

    both = pairs.select("a", "b").join(texts("a"), "a").join(texts("b"), "b")
    return map_arrow(both.select("a", "b", "a_text", "b_text"), "a long, b long", make)


def _joined_groups(docs: DataFrame, pairs: DataFrame, ties: DataFrame | None = None) -> DataFrame:
    """``node`` and ``component`` of all nodes that are tied or linked by similar ``pairs``.

    Works in turns.  At first each text is compared with only one other, which joins most of every large group.  Pairs
    within a group need no comparison any more.
    """
    as_ties = lambda groups: groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = components(ties) if ties is not None else None
    for turn in range(TURNS):
        if groups is not None:
            of = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group"))
            pairs = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
            apart = F.coalesce("a_group", "a") != F.coalesce("b_group", "b")
            pairs = written(docs.sparkSession, pairs.where(apart).select("a", "b"), "pairs")
        last = turn == TURNS - 1
        chosen = pairs if last else pairs.groupBy("b").agg(F.min("a").alias("a"))
        links = _links(docs, chosen)
        groups = components(links if groups is None else links.unionByName(as_ties(groups)))
        if not last:
            pairs = pairs.join(chosen, ["a", "b"], "left_anti")
    return groups


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: hang the larger neighbours of a node, then the smaller
    ones and the node itself, below its smallest neighbour.  Each round is a written table.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    edges, last = written(spark, edges, "components"), None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum")).first()
        if state == last:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        last = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = written(spark, smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "components")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id of its group) of every row.

    Texts without words, and missing ones, are groups of their own.  Rows that share an id
    are one document.  Rows without an id are compared with nothing and have no group.  Other columns are left out.
    """
    spark = docs.sparkSession
    sketches = written(spark, _sketches(docs), "sketches")
    known = sketches.where("doc_id is not null and digest is not null")
    least = known.groupBy("digest").agg(F.min("doc_id").alias("node"))
    copies = written(spark, known.select("doc_id", "digest").join(least, "digest").where("doc_id != node"), "copies")
    nodes = known.join(_up_to_a_limit(copies.select("doc_id", "digest").distinct()), ["doc_id", "digest"], "left_anti")
    nodes = nodes.withColumnRenamed("doc_id", "node")

    checked = written(spark, _near_pairs(nodes, TABLES, REACH), "pairs")
    groups = _joined_groups(docs, checked)
    grouped = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    pairs = written(spark, _pairs_between_groups(grouped).join(checked, ["a", "b"], "left_anti"), "pairs")
    # copies belong to their text, and so do rows of one id with different texts
    ties = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = _joined_groups(docs, pairs, ties.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("node").alias("b"))))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the smallest id of each group is kept."""
    groups = group_near_duplicates(table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
