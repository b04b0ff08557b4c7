"""Shards of nearly equal bytes by histogram sort.

Every row gets a sort key from its text and id, so equal texts lie side by
side and no key holds many rows.  The borders of the shards are found by counting:
each pass sums the exact bytes of all rows per bin of keys and looks closer into the
bins that hold a border, until cutting at a bin's edge is close enough.  Only then the
texts move, once.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import table, written
from ..sources.store import work_folder

SHARDS = 40
#: Bytes that a row takes besides its text.
ROW_BYTES = 16
#: How far a border may lie from its place, as a share of a shard.
TOLERANCE = 0.005
#: A key has 38 bits from the text and 24 from the id; each pass looks at 10 more.
KEY_BITS, ID_BITS, PASS_BITS = 62, 24, 10


def row_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def sort_key() -> Column:
    from_text = F.shiftrightunsigned(F.xxhash64("text"), 64 - KEY_BITS + ID_BITS)
    return F.shiftleft(from_text, ID_BITS) + F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS)


def find_borders(sizes: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys at which shards 1, 2, ... begin, from rows of ``key`` and ``size``."""
    total = sizes.agg(F.sum("size")).first()[0] or 0
    targets = {k: total * k / shards for k in range(1, shards)}
    # per open target: the first key of its bin and the bytes before it
    open_, borders, shift = {k: (0, 0) for k in targets}, {}, KEY_BITS
    while open_:
        starts = sorted({start for start, _ in open_.values()})
        rows = sizes if shift == KEY_BITS else sizes.where(F.shiftright("key", shift).isin([s >> shift for s in starts]))
        wider, shift = shift, max(0, shift - PASS_BITS)
        counted = rows.groupBy(F.shiftright("key", shift).alias("bin")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        bins: dict[int, list] = {}
        for r in counted.orderBy("bin").collect():  # at most 2 ** PASS_BITS for each border
            bins.setdefault(r.bin << shift >> wider, []).append(r)
        for k, (start, below) in list(open_.items()):
            for r in bins.get(start >> wider, []):
                if below + r["size"] >= targets[k]:
                    break
                below += r["size"]
            else:  # no rows
                borders[k] = start
                del open_[k]
                continue
            before, behind = targets[k] - below, below + r["size"] - targets[k]
            if min(before, behind) <= tolerance * total / shards or r["n"] == 1 or shift == 0:
                borders[k] = (r["bin"] + (behind < before)) << shift
                del open_[k]
            else:
                open_[k] = (r["bin"] << shift, below)
    return [borders[k] for k in sorted(borders)]


def shard_rows(docs: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Writes ``docs`` to ``path`` in order of shards and returns the rows written, with ``shard`` and ``slot``.

    ``slot`` counts the rows of a shard from 0.  Shards differ by little more than
    ``TOLERANCE`` or by one row, whichever is larger.  Equal texts stay together
    except where a border must part them.  Columns called ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    borders = find_borders(written(spark, docs.select(sort_key().alias("key"), row_size(F.col("text")).alias("size")), "shard-sizes"), shards)
    shard = reduce(add, [(F.col("_key") >= b).cast("int") for b in borders], F.lit(0))
    ordered = docs.withColumn("_key", sort_key()).repartitionByRange("_key").sortWithinPartitions("_key", "doc_id")
    # the id of a row is that of its partition, then its place there
    ordered.select(*docs.columns, shard.alias("shard"), F.monotonically_increasing_id().alias("_at")).write.option(
        "compression", "zstd"
    ).parquet(path)
    rows = spark.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    # one row for each partition, and one more for each border
    parts = rows.groupBy("shard", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("shard", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    placed = rows.join(F.broadcast(starts), ["shard", "_part"])
    return placed.select(*docs.columns, "shard", (F.col("_at") + F.col("_offset")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Puts all documents into shards of nearly equal bytes and lists where each one lies."""
    rows = shard_rows(table(spark, tables_dir, "documents"), work_folder(spark, "shards"))
    return rows.select(
        "doc_id",
        row_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
