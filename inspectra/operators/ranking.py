"""Global ranking with running totals (Pareto analysis), without a single-task window.

A window without ``partitionBy`` moves every row into one task.  Here the
groups are range-partitioned by the ranking order instead; each partition
ranks and accumulates its own rows, and a tiny table of per-partition counts
and sums (one row per partition, so its size is bounded by the partition
count) supplies the offsets of all earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import ensure_checkpoint_dir


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    rank_col: str = "rank",
    running_col: str = "_running",
    total_col: str = "_total",
) -> DataFrame:
    """Add a dense, gap-free 1-based ``rank_col`` in ``order``, the running sum of ``value`` and its total.

    ``order`` must be a total order (break ties by the key) so ranks are
    distinct and deterministic.  The ranked partitions are checkpointed to
    the session's reliable checkpoint folder so that partition ids and
    offsets come from one and the same computation, also after a lost
    executor.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (
        df.repartitionByRange(n_parts, *order)
        .withColumn("_part", F.spark_partition_id())
    )
    w = Window.partitionBy("_part").orderBy(*order)
    local = ranked.select(
        *df.columns,
        "_part",
        F.row_number().over(w).alias("_local_rank"),
        F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_local_running"),
    ).checkpoint(eager=True)
    per_part = local.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum(value), F.lit(0)).alias("_s")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before"),
        F.sum("_s").over(before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_s_all"),
    )
    out = local.join(F.broadcast(offsets), "_part")
    return out.select(
        *df.columns,
        (F.col("_local_rank") + F.col("_n_before")).alias(rank_col),
        (F.col("_local_running") + F.col("_s_before")).alias(running_col),
        F.col("_s_all").alias(total_col),
    )


def pareto(grouped: DataFrame, keys: Sequence[str], quantity: str = "quantity", rank_type: str = "int") -> DataFrame:
    """Rank groups by ``quantity`` (largest first, ties by key ascending, NULL key first).

    Adds ``rank``, ``share`` (quantity / total) and ``cumulative_share`` (the
    running quantity / total, so the last row is exactly 1); both shares are
    NULL when the total is 0.
    """
    order = [F.col(quantity).desc()] + [F.col(k).asc_nulls_first() for k in keys]
    ranked = global_rank(grouped, order, quantity)
    positive = F.col("_total") > 0
    return ranked.select(
        *keys,
        F.col(quantity),
        F.col("rank").cast(rank_type).alias("rank"),
        F.when(positive, F.col(quantity) / F.col("_total")).alias("share"),
        F.when(positive, F.col("_running") / F.col("_total")).alias("cumulative_share"),
    )
