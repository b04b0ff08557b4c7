"""Warn-level monitors: volume anomalies, schema drift and source freshness.

Monitors report, they never fail a build.  Each first reduces its input to
one row per build, load or feed, so the windows that follow run over a
small, bounded table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import change_stamp, ts_ntz

# A build is compared with up to this many earlier builds, once at least MIN_BUILDS exist.
BASELINE_BUILDS = 14
MIN_BUILDS = 7
SIGMAS = 3.0
# Freshness thresholds in hours.
WARN_AFTER_HOURS = 12.0
ERROR_AFTER_HOURS = 24.0


def judge_volumes(
    counts: DataFrame,
    build_col: str = "build_date",
    count_col: str = "row_count",
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Every build with the mean and deviation of the builds before it and ``is_anomaly``.

    Over the previous up to 14 builds: flag when ``|count - mean| > 3 * stddev``
    (sample), or, with zero deviation, when the count differs from the mean.
    With fewer than 7 earlier builds there is no baseline and no anomaly.
    ``counts`` holds one row per build (and ``partition_by`` value).
    """
    w = Window.partitionBy(*partition_by).orderBy(build_col).rowsBetween(-BASELINE_BUILDS, -1)
    c = F.col(count_col)
    stats = counts.select(
        *partition_by,
        build_col,
        count_col,
        F.count(c).over(w).alias("_n"),
        F.avg(c).over(w).alias("baseline_mean"),
        F.stddev_samp(c).over(w).alias("baseline_stddev"),
    )
    enough = F.col("_n") >= MIN_BUILDS
    mean, sd = F.when(enough, F.col("baseline_mean")), F.when(enough, F.col("baseline_stddev"))
    departs = F.when(sd == 0, c != mean).otherwise(F.abs(c - mean) > F.lit(SIGMAS) * sd)
    return stats.select(
        *partition_by,
        build_col,
        F.col(count_col).cast("bigint").alias(count_col),
        mean.alias("baseline_mean"),
        sd.alias("baseline_stddev"),
        F.coalesce(departs, F.lit(False)).alias("is_anomaly"),
    )


def volume_anomalies(counts: DataFrame) -> DataFrame:
    """Only the builds whose row count departs from the builds before them."""
    return judge_volumes(counts).filter("is_anomaly").drop("is_anomaly")


def schema_drift(log: DataFrame) -> DataFrame:
    """Columns added, removed or retyped per feed between each load and the latest earlier load.

    ``log`` has one row per (feed_name, load_date, column_name) with its
    ``data_type``; repeated copies are collapsed.  Ordinal changes are not drift.
    """
    cols = log.select("feed_name", "load_date", "column_name", "data_type").dropDuplicates(
        ["feed_name", "load_date", "column_name"]
    )
    loads = cols.select("feed_name", "load_date").distinct()
    paired = loads.select(
        "feed_name",
        "load_date",
        F.lag("load_date").over(Window.partitionBy("feed_name").orderBy("load_date")).alias("prev_load"),
    ).filter(F.col("prev_load").isNotNull())
    now = paired.join(cols, ["feed_name", "load_date"]).select(
        "feed_name", "load_date", "column_name", F.col("data_type").alias("new_type")
    )
    before = paired.join(
        cols.select(
            "feed_name", F.col("load_date").alias("prev_load"), "column_name", F.col("data_type").alias("old_type")
        ),
        ["feed_name", "prev_load"],
    ).select("feed_name", "load_date", "column_name", "old_type")
    j = now.join(before, ["feed_name", "load_date", "column_name"], "full_outer")
    change = (
        F.when(F.col("old_type").isNull(), "added")
        .when(F.col("new_type").isNull(), "removed")
        .when(F.col("old_type") != F.col("new_type"), "retyped")
    )
    return j.select("feed_name", "load_date", "column_name", change.alias("change"), "old_type", "new_type").filter(
        F.col("change").isNotNull()
    )


def source_freshness(feeds: Mapping[str, DataFrame], now: dt.datetime, stamp_col: str = "glchangetime") -> DataFrame:
    """Age of the newest parseable change per feed, with 'pass', 'warn' and 'error' status."""
    newest = None
    for name, df in feeds.items():
        one = df.agg(F.max(change_stamp(stamp_col)).alias("newest_change")).select(
            F.lit(name).alias("feed"), "newest_change"
        )
        newest = one if newest is None else newest.unionByName(one)
    micros = F.timestamp_diff("MICROSECOND", F.col("newest_change"), ts_ntz(now))
    age = micros.cast("double") / F.lit(3_600_000_000.0)
    status = (
        F.when(F.col("newest_change").isNull(), "error")
        .when(F.col("age_hours") > ERROR_AFTER_HOURS, "error")
        .when(F.col("age_hours") > WARN_AFTER_HOURS, "warn")
        .otherwise("pass")
    )
    return newest.select("feed", "newest_change", age.alias("age_hours")).select(
        "feed", "newest_change", "age_hours", status.alias("status")
    )
