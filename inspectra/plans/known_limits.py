"""Specification history on two time axes: the day that limits hold for, and the day they were known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import change_stamp, date_lit
from ..operators.dedup import trim_strings
from ..sources.feeds import CHANGE_COLUMN

LIMITS = ["target_value", "lower_spec_limit", "upper_spec_limit"]


def dated_versions(history: DataFrame, raw_master: DataFrame) -> DataFrame:
    """Each specification version once, with ``known``: the day the master first had its target and limits.

    A version that the master never had counts as known from the day it took force.
    """
    versions = trim_strings(history).select("characteristic_code", "version", "valid_from", *LIMITS).where("valid_from is not null").distinct()
    changes = trim_strings(raw_master).select(
        F.col("merknr").alias("_code"), F.to_date(change_stamp(CHANGE_COLUMN)).alias("_day"), *[F.col(c).alias(f"_{n}") for c, n in zip(("sollwert", "toleranzun", "toleranzob"), LIMITS)]
    )
    same = F.col("characteristic_code") == F.col("_code")
    for c in LIMITS:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    known = F.coalesce(F.min("_day"), F.col("valid_from")).alias("known")
    return versions.join(changes, same, "left").groupBy(*versions.columns).agg(known)


def limits_by_known_day(versions: DataFrame) -> DataFrame:
    """Per version, for which days it held (``valid_from`` to ``valid_to``) by what was known from ``known_from`` to ``known_to``.

    All days are inclusive, an open end is NULL.  On any day, the known version that took force last holds, the highest
    one if several did that day.  A version has several rows if one that became known later cut it short.
    Versions of a characteristic are compared with the days on which one became known: a few dozen of each.
    """
    code = Window.partitionBy("characteristic_code")
    days = versions.select("characteristic_code", F.col("known").alias("since")).distinct()
    days = days.withColumn("until", F.lead("since").over(code.orderBy("since")))
    seen = versions.join(days, "characteristic_code").where("known <= since")
    # of several versions from one day only the highest counts; limits settle rows that share even the number
    highest = Window.partitionBy("characteristic_code", "since", "valid_from").orderBy(*[F.col(c).desc_nulls_last() for c in ("version", *LIMITS)])
    seen = seen.withColumn("_rank", F.row_number().over(highest)).where("_rank = 1")
    line = Window.partitionBy("characteristic_code", "since").orderBy("valid_from")
    seen = seen.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(line), 1))
    ended = F.count("until") == F.count("*")
    return seen.groupBy("characteristic_code", "version", "valid_from", "valid_to", *LIMITS).agg(
        F.min("since").alias("known_from"), F.when(ended, F.date_sub(F.max("until"), 1)).alias("known_to")
    )


def limits_known_on(limits: DataFrame, known_day: dt.date, valid_day: dt.date) -> DataFrame:
    """The limits of every characteristic for ``valid_day`` as they were known on ``known_day``."""
    within = lambda day, start, end: (F.col(start) <= date_lit(day)) & F.coalesce(F.col(end) >= date_lit(day), F.lit(True))
    return limits.where(within(known_day, "known_from", "known_to") & within(valid_day, "valid_from", "valid_to"))
