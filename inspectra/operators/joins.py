"""The as-of (point-in-time) join, and left joins on keys that are often NULL.

Spark has no as-of join in its DataFrame API.  ``asof_join`` expresses it as
an equi-join on the entity key plus a half-open validity range.  No broadcast
is forced: the planner broadcasts the versioned side when its estimated size
is below ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution
re-checks with the measured size of the shuffled side and converts the join
then; beyond the threshold it stays a sort-merge join whose skewed
partitions (a characteristic measured on every lot) AQE splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spread_nulls(key: str, own_key: str) -> Column:
    """``key``, with a value of the row's own in place of NULL, to left-join on.

    NULL keys match nothing, yet a shuffle would send all of them to one task.  Add
    ``key IS NOT NULL`` to the join's condition, so that a made-up value never matches.
    """
    return F.coalesce(F.col(key), F.concat(F.lit("no key "), F.col(own_key)))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    right_cols: Sequence[str],
    prefer_desc: Sequence[str] = (),
) -> DataFrame:
    """For each left row, the right row of the same key with the greatest time not after it.

    Left rows without a match keep NULL right columns.  Right rows with the
    same key and time are reduced to one, preferring the greatest
    ``prefer_desc`` values (for example the highest version).  Right rows
    only need a start time: each is valid until the next start of its key,
    so an expired version still matches in a gap.

    Plan: one small window over the right side to form ``[start, next_start)``
    intervals, then a left equi-join on the key with a range condition.
    """
    order = [F.col(c).desc_nulls_last() for c in prefer_desc]
    by_start = Window.partitionBy(right_key, right_time).orderBy(*order) if order else None
    r = right.filter(F.col(right_key).isNotNull() & F.col(right_time).isNotNull())
    if by_start is not None:
        r = r.withColumn("_pick", F.row_number().over(by_start)).filter("_pick = 1").drop("_pick")
    else:
        r = r.dropDuplicates([right_key, right_time])
    next_start = F.lead(right_time).over(Window.partitionBy(right_key).orderBy(right_time))
    intervals = r.select(
        F.col(right_key).alias("_asof_key"),
        F.col(right_time).alias("_asof_from"),
        next_start.alias("_asof_to"),
        *[F.col(c).alias(f"_asof_{c}") for c in right_cols],
    )
    t = F.col(left_time)
    cond = (
        (F.col(left_key) == F.col("_asof_key"))
        & (t >= F.col("_asof_from"))
        & (F.col("_asof_to").isNull() | (t < F.col("_asof_to")))
    )
    joined = left.join(intervals, cond, "left")
    return joined.select(
        *[F.col(c) for c in left.columns],
        *[F.col(f"_asof_{c}").alias(c) for c in right_cols],
    )
