"""Structured Streaming of the change feeds into staged tables, the lot entity and conformance counts.

Feeds are read as unbounded file streams.  Each micro-batch adds its latest row per key
to a staged table kept in a ``TableStore`` and writes nothing else of it; readers take
the latest row per key among all that were added (stamp text first, then the other
columns, exactly as batch staging does).  Choosing the latest row is associative,
so arrival order and batch boundaries do not change the result.

Every state version is named by its micro-batch id.  A batch replayed after a
failure rebuilds its version from the previous batch's version, so the
streaming checkpoint plus these versions give exactly-once results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.quality import in_spec
from ..operators.dedup import latest_per_key, trim_strings
from ..operators.merge import merge_upsert
from ..sources.feeds import CHANGE_COLUMN, FEED_KEYS, FEED_SCHEMAS, table_path
from ..sources.store import TableStore
from ..plans import entities, staging
from ..plans.params import RUN_TS
from ..plans.schemas import LOT_BUSINESS_COLUMNS

# What a micro-batch takes of a backlog, in bytes of feed files: progress is kept at least this often.
BATCH_BYTES = 8 * 1024**3
# A staged table that was added to this often is written anew, with only the latest row per key.
MOST_ADDITIONS = 50


def feed_stream(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """A feed read as an unbounded stream of Parquet files with its declared schema.

    The path is matched as a pattern, so a feed delivered as one file or as a
    folder of files (new files arriving over time) streams the same way.
    """
    return (
        spark.readStream.schema(FEED_SCHEMAS[feed])
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(table_path(tables_dir, feed) + "*")
    )


def _version(store: TableStore, table: str, batch_id: int) -> str:
    return f"{table}@{batch_id:012d}"


def _previous_location(store: TableStore, table: str, batch_id: int) -> str | None:
    done = {int(name.split("@", 1)[1]): place for name, place in store.committed().items() if name.startswith(f"{table}@")}
    earlier = [batch for batch in done if batch < batch_id]
    return done[max(earlier)] if earlier else None


def previous_version(store: TableStore, table: str, batch_id: int) -> DataFrame | None:
    """The state of ``table`` as left by the latest batch before ``batch_id`` (None before the first)."""
    location = _previous_location(store, table, batch_id)
    return None if location is None else store.load(location)


def rows_of_keys(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        part = F.col(f"r.{k}").eqNullSafe(F.col(f"k.{k}"))
        cond = part if cond is None else cond & part
    return rows.alias("r").join(keys_df.alias("k"), cond, "left_semi")


def add_latest(store: TableStore, table: str, batch_id: int, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the latest row per key of a batch of change rows to a staged table; returns the table with all rows added so far."""
    fresh = latest_per_key(trim_strings(batch), keys, CHANGE_COLUMN)
    earlier, name = _previous_location(store, table, batch_id), _version(store, table, batch_id)
    if earlier is None:
        return store.publish(fresh, name)
    if earlier.count("\n") < MOST_ADDITIONS:
        return store.append(fresh, name, earlier)
    return store.publish(latest_per_key(store.load(earlier).unionByName(fresh), keys, CHANGE_COLUMN), name)


def staged_rows(store: TableStore, table: str, keys: Sequence[str]) -> DataFrame:
    """A staged table as it stands: the latest row per key."""
    location = _previous_location(store, table, 1 << 40)
    rows = store.load(location)
    return latest_per_key(rows, keys, CHANGE_COLUMN) if "\n" in location else rows


def run_stream(
    stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]
) -> None:
    """Process everything available in micro-batches, checkpointing progress, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _with_staging_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        *rows.columns, F.lit("sap").alias("source_system"), staging.change_stamp(CHANGE_COLUMN).alias("sync_datetime")
    )


def stream_staged_results(spark: SparkSession, tables_dir: str, store: TableStore) -> DataFrame:
    """Land the result feed continuously into a table holding the latest row per lot and characteristic."""
    keys = list(FEED_KEYS["sap_qamr"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_latest(store, "staged_results", batch_id, batch, keys)

    run_stream(feed_stream(spark, tables_dir, "sap_qamr"), f"{store.root}/_stream_checkpoint", handle)
    return _with_staging_columns(staged_rows(store, "staged_results", keys))


def _verdict_counts(rows: DataFrame, sign: int) -> DataFrame:
    verdict = in_spec("mittelwert", "toleranzun", "toleranzob")
    return rows.groupBy(F.col("merknr").alias("characteristic_code")).agg(
        (F.count(F.lit(1)) * sign).alias("results"),
        (F.count_if(verdict) * sign).alias("in_spec"),
        (F.count_if(~verdict) * sign).alias("out_of_spec"),
        (F.count_if(verdict.isNull()) * sign).alias("unjudged"),
    )


COUNT_COLUMNS = ("results", "in_spec", "out_of_spec", "unjudged")


def stream_result_conformance(spark: SparkSession, tables_dir: str, store: TableStore) -> DataFrame:
    """Running in-spec counts per characteristic, revised when re-measurements replace earlier rows.

    Each batch adds the contributions of its keys' new latest rows and
    subtracts those of the rows they replace, so the counts are maintained
    from deltas instead of recounting the whole state.
    """
    keys = list(FEED_KEYS["sap_qamr"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = previous_version(store, "staged_results", batch_id)
        counts = previous_version(store, "conformance", batch_id)
        if before is None:
            delta = _verdict_counts(add_latest(store, "staged_results", batch_id, batch, keys), 1)
        else:
            touched = store.write(trim_strings(batch).select(*keys).distinct(), "touched_keys")[0]
            after = add_latest(store, "staged_results", batch_id, batch, keys)
            old, new = (latest_per_key(rows_of_keys(rows, touched, keys), keys, CHANGE_COLUMN) for rows in (before, after))
            delta = _verdict_counts(new, 1).unionByName(_verdict_counts(old, -1))
        if counts is not None:
            delta = delta.unionByName(counts)
        new_counts = (
            delta.groupBy("characteristic_code")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])
            .filter(F.col("results") > 0)
        )
        store.publish(new_counts, _version(store, "conformance", batch_id))

    run_stream(feed_stream(spark, tables_dir, "sap_qamr"), f"{store.root}/_stream_checkpoint", handle)
    return previous_version(store, "conformance", 1 << 40)


LOT_FEED_COLUMNS = [f.name for f in FEED_SCHEMAS["sap_qals"].fields]
DECISION_FEED_COLUMNS = [f.name for f in FEED_SCHEMAS["sap_qave"].fields]


def _tagged(stream: DataFrame, feed: str, own: list[str], other: list[str]) -> DataFrame:
    fields = {**{f.name: f.dataType for f in FEED_SCHEMAS["sap_qals"].fields}, **{f.name: f.dataType for f in FEED_SCHEMAS["sap_qave"].fields}}
    every = list(dict.fromkeys([*LOT_FEED_COLUMNS, *DECISION_FEED_COLUMNS]))
    return stream.select(
        F.lit(feed).alias("_feed"),
        *[(F.col(c) if c in own else F.lit(None).cast(fields[c])).alias(c) for c in every],
    )


def stream_inspection_lot_upsert(
    spark: SparkSession, tables_dir: str, store: TableStore, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Upsert the lot entity from the lot and decision feeds read as one tagged stream.

    The staged rows of each feed are kept; every batch rebuilds
    the lots it touched from the latest of both (a decision may arrive before its
    lot) and upserts them into the target.
    """
    lots = _tagged(feed_stream(spark, tables_dir, "sap_qals"), "lots", LOT_FEED_COLUMNS, DECISION_FEED_COLUMNS)
    decisions = _tagged(feed_stream(spark, tables_dir, "sap_qave"), "decisions", DECISION_FEED_COLUMNS, LOT_FEED_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lot_rows = batch.filter(F.col("_feed") == "lots").select(*LOT_FEED_COLUMNS)
        dec_rows = batch.filter(F.col("_feed") == "decisions").select(*DECISION_FEED_COLUMNS)
        touched = lot_rows.select(F.trim("prueflos").alias("prueflos")).union(dec_rows.select(F.trim("prueflos"))).distinct()
        lots, decisions = (
            latest_per_key(add_latest(store, table, batch_id, rows, ["prueflos"]).join(touched, "prueflos", "left_semi"), ["prueflos"], CHANGE_COLUMN)
            for table, rows in (("lot_state", lot_rows), ("decision_state", dec_rows))
        )
        rebuilt = entities.inspection_lot(
            _with_staging_columns(lots), _with_staging_columns(decisions), run_ts
        ).select(*LOT_BUSINESS_COLUMNS)
        target = previous_version(store, "inspection_lot", batch_id)
        merged = rebuilt if target is None else merge_upsert(target, rebuilt, ["inspection_lot_number"])
        store.publish(merged, _version(store, "inspection_lot", batch_id))

    run_stream(lots.unionByName(decisions), f"{store.root}/_stream_checkpoint", handle)
    return previous_version(store, "inspection_lot", 1 << 40)
