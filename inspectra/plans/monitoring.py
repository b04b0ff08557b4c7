"""Monitors of the quality feeds and builds: change volume, table volume, schema drift and freshness."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import change_stamp, date_lit, feed_date, ts_ntz
from ..operators import monitors
from ..operators.dedup import latest_per_key, trim_strings
from ..sources.feeds import CHANGE_COLUMN, Sources
from ..sources.store import TableStore
from .params import FINAL_INSPECTION, PERIMETER_MONTHS

STAMPED_FEEDS = (
    "sap_qals",
    "sap_qave",
    "sap_qamr",
    "sap_qmel",
    "sap_qmfe",
    "sap_qpct",
    "qm_characteristic",
)
# Freshness is judged at this time by default: the morning after the usual nightly load.
FRESHNESS_NOW = dt.datetime(2026, 7, 1, 6, 0, 0)


def daily_change_volume(feed: DataFrame) -> DataFrame:
    """Rows per change day (only days with parseable stamps are loads): build_date, row_count."""
    ts = change_stamp("glchangetime")
    return (
        feed.select(F.to_date(ts).alias("build_date"))
        .filter(F.col("build_date").isNotNull())
        .groupBy("build_date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )


def result_volume_anomalies(src: Sources) -> DataFrame:
    """Days whose result-feed change volume departs from the previous fourteen load days."""
    return monitors.volume_anomalies(daily_change_volume(src["sap_qamr"]))


def _result_fact_changes(src: Sources, days: list[dt.date]) -> DataFrame:
    """By how much the result fact grows or shrinks from build to build: ``at`` (number of the build), ``change``.

    A result is in the fact from the first build that sees a row of it, as long as its lot is in the perimeter.  A lot's
    latest row decides that for all builds until the next row arrives.  So each result counts +1 where it comes in
    and -1 where it leaves, and no build is made.
    """
    limits = [f"{day + dt.timedelta(days=1):%Y%m%d}" for day in days]
    builds_up_to = lambda bounds, value: reduce(Column.__add__, [(bound <= value).cast("int") for bound in bounds])
    first_build = lambda stamp: builds_up_to([F.lit(limit) for limit in limits], F.col(stamp))

    lots = trim_strings(src["sap_qals"]).where(F.col(CHANGE_COLUMN).isNotNull()).withColumn("seen", first_build(CHANGE_COLUMN))
    lots = latest_per_key(lots.where(F.col("seen") < len(days)), ["prueflos", "seen"], CHANGE_COLUMN)
    replaced = F.lead("seen", 1, len(days)).over(Window.partitionBy("prueflos").orderBy("seen"))
    starts = [F.add_months(date_lit(day), -PERIMETER_MONTHS) for day in days]
    inside = F.coalesce(builds_up_to(starts, feed_date("entstehdat")), F.lit(0))  # builds whose perimeter holds the creation date
    lots = lots.withColumn("replaced", replaced).where(F.col("art") == FINAL_INSPECTION)
    stays = lots.select("prueflos", F.col("seen").alias("enters"), F.least("replaced", inside).alias("leaves"))
    stays = stays.where("enters < leaves")

    rows = trim_strings(src["sap_qamr"].select("prueflos", "merknr", CHANGE_COLUMN)).where(F.col(CHANGE_COLUMN).isNotNull())
    results = rows.groupBy("prueflos", "merknr").agg(F.min(CHANGE_COLUMN).alias("first"))
    results = results.groupBy("prueflos", first_build("first").alias("seen")).agg(F.count("*").alias("results"))
    inside = results.join(stays, "prueflos").withColumn("enters", F.greatest("seen", "enters")).where("enters < leaves")
    steps = F.array(F.struct(F.col("enters").alias("at"), F.col("results").alias("change")), F.struct(F.col("leaves").alias("at"), (-F.col("results")).alias("change")))
    return inside.select(F.inline(steps))


def build_row_counts(src: Sources, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Rows of the result fact and of the two consumed products in one build per day: ``table_name``, ``build_date``, ``row_count``.

    The build of a day sees the change rows and orders up to the end of that day.  All builds are counted in one pass.
    """
    days = [first_day + dt.timedelta(days=k) for k in range((last_day - first_day).days + 1)]
    order_seen = reduce(Column.__add__, [(F.col("last_changed") >= ts_ntz(str(day + dt.timedelta(days=1)))).cast("int") for day in days])
    changes = {
        "fct_inspection_result": _result_fact_changes(src, days),
        "production_order": src["production_order"].groupBy(order_seen.alias("at")).agg(F.count("*").alias("change")),
        "calendar_day": src["calendar_day"].agg(F.lit(0).alias("at"), F.count("*").alias("change")),
    }
    builds = src.spark.range(len(days)).select(F.date_add(date_lit(first_day), F.col("id").cast("int")).alias("build_date"), "id")
    counts = []
    for name, steps in changes.items():
        totals = F.broadcast(steps.groupBy("at").agg(F.sum("change").alias("change")))  # one row per build at most
        each = builds.join(totals, F.col("at") <= F.col("id"), "left").groupBy("build_date").agg(F.coalesce(F.sum("change"), F.lit(0)).alias("row_count"))
        counts.append(each.select(F.lit(name).alias("table_name"), "build_date", "row_count"))
    return reduce(DataFrame.unionByName, counts)


def build_volume_anomalies(src: Sources, store: TableStore, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every build with the row counts of earlier builds, flagged where it departs from them; the counts are stored."""
    counts = store.publish(build_row_counts(src, first_day, last_day), "build_row_counts")
    return monitors.judge_volumes(counts, partition_by=("table_name",))


def published_volume_anomalies(store: TableStore) -> DataFrame:
    """The same for the tables that a store's nightly builds really published, by the runs in its commit log."""
    latest = store.row_counts().groupBy("table_name", "run").agg(F.max_by("row_count", "committed_at").alias("row_count"))
    return monitors.judge_volumes(latest, build_col="run", partition_by=("table_name",))


def feed_schema_drift(src: Sources) -> DataFrame:
    return monitors.schema_drift(src["feed_schema_log"])


def feed_freshness(src: Sources, now: dt.datetime = FRESHNESS_NOW) -> DataFrame:
    return monitors.source_freshness({name: src[name] for name in STAMPED_FEEDS}, now)
