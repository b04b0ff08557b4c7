"""Semantic metrics over the lot lifecycle fact.

A metric is a named aggregate, grouped by any subset of the fact's
dimensions (``created_date``, ``lot_status``, ``material_number``) at a
time grain of a day or coarser.  Ratio metrics divide aggregates after
aggregation, never per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.quality import ratio

GRAINS = ("day", "week", "month", "quarter", "year")


def time_bucket(date_col: str, grain: str) -> Column:
    """The first day of the period of ``grain`` containing the date (NULL stays NULL)."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    if grain == "day":
        return F.col(date_col)
    return F.date_trunc(grain, F.col(date_col)).cast("date")


MEASURES = ("accepted_lots", "decided_lots", "total_defect_quantity")


def measure(name: str) -> Column:
    """The aggregate expression of a named measure of the lifecycle fact."""
    if name == "accepted_lots":
        return F.count_if(F.col("is_accepted"))
    if name == "decided_lots":
        return F.count_if(F.col("is_accepted") | F.col("is_rejected"))
    if name == "total_defect_quantity":
        return F.sum("total_defect_quantity")
    raise ValueError(f"unknown measure {name}; known: {MEASURES}")


def metric(
    fact: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    grain: str = "day",
    time_alias: str | None = None,
) -> DataFrame:
    """Aggregate named measures of the lifecycle fact by dimensions and time grain.

    ``by`` may contain ``created_date``; it is bucketed to ``grain`` and
    named ``time_alias`` (default ``created_date`` or ``created_month``...).
    NULL values form their own groups.
    """
    groups = []
    for d in by:
        if d == "created_date":
            alias = time_alias or ("created_date" if grain == "day" else f"created_{grain}")
            groups.append(time_bucket("created_date", grain).alias(alias))
        else:
            groups.append(F.col(d))
    aggs = [measure(m).cast("bigint").alias(m) for m in measures]
    return fact.groupBy(*groups).agg(*aggs) if groups else fact.agg(*aggs)


def metrics_by_any_dimensions(fact: DataFrame) -> DataFrame:
    """All metrics for every choice of time grain (or none), split by lot status or not, and by material or not.

    The fact is summed once by day, status and material; every choice adds up those sums.
    """
    finest = metric(fact, MEASURES, by=["created_date", "lot_status", "material_number"])
    choices = [
        F.struct(
            F.lit(grain).alias("time_grain"),
            (F.lit(None).cast("date") if grain == "none" else time_bucket("created_date", grain)).alias("period_start"),
            F.lit(by_status).alias("by_lot_status"),
            (F.col("lot_status") if by_status else F.lit(None).cast("string")).alias("lot_status"),
            F.lit(by_material).alias("by_material"),
            (F.col("material_number") if by_material else F.lit(None).cast("string")).alias("material_number"),
        )
        for grain in ("none", *GRAINS)
        for by_status in (False, True)
        for by_material in (False, True)
    ]
    rows = finest.select(F.inline(F.array(*choices)), *MEASURES)
    dimensions = [c for c in rows.columns if c not in MEASURES]
    sums = rows.groupBy(*dimensions).agg(*[F.sum(m).alias(m) for m in MEASURES])
    return sums.select(
        *dimensions,
        "accepted_lots",
        "decided_lots",
        ratio("accepted_lots", "decided_lots").alias("first_pass_yield"),
        "total_defect_quantity",
    )


def metric_accepted_lots(fact: DataFrame) -> DataFrame:
    """Accepted lots per creation day."""
    return metric(fact, ["accepted_lots"], by=["created_date"], grain="day")


def metric_decided_lots(fact: DataFrame) -> DataFrame:
    """Lots accepted or rejected per creation month and status (an UNKNOWN code is not decided)."""
    return metric(fact, ["decided_lots"], by=["created_date", "lot_status"], grain="month")


def metric_defect_quantity(fact: DataFrame) -> DataFrame:
    """Total defect quantity per material and creation month."""
    return metric(fact, ["total_defect_quantity"], by=["material_number", "created_date"], grain="month")


def metric_first_pass_yield(fact: DataFrame) -> DataFrame:
    """Accepted over decided lots per material and creation month, divided after aggregation."""
    base = metric(fact, ["accepted_lots", "decided_lots"], by=["material_number", "created_date"], grain="month")
    return base.select(
        "material_number",
        "created_month",
        "accepted_lots",
        "decided_lots",
        ratio("accepted_lots", "decided_lots").alias("first_pass_yield"),
    )
