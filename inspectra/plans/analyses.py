"""Analyses behind the quality dashboard: Pareto, trends, cycle time, specification impact.

Each analysis aggregates a published fact first and only then joins or ranks,
so the amount of data after the first shuffle is bounded by the number of
groups (codes, orders, materials, months), not by the number of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.quality import ratio
from ..functions.times import date_lit
from ..operators.ranking import pareto
from .dimensions import time_spine
from .metrics import time_bucket

# Reporting window of the monthly trend: 2024-01 up to and including 2026-12.
TREND_START = dt.date(2024, 1, 1)
TREND_END_EXCLUSIVE = dt.date(2027, 1, 1)
# Rank accuracy of approximate percentiles (relative rank error 1 / accuracy).
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of approximate distinct counts.
DISTINCT_RSD = 0.01


def _defect_quantity_by(fact: DataFrame, keys: list[str]) -> DataFrame:
    return fact.groupBy(*keys).agg(F.coalesce(F.sum("defect_quantity"), F.lit(0)).cast("bigint").alias("quantity"))


def defect_pareto_by_code(fct_defect: DataFrame) -> DataFrame:
    """Defect quantity per (code group, code) as stored, ranked with share and cumulative share."""
    keys = ["code_group", "defect_code"]
    return pareto(_defect_quantity_by(fct_defect, keys), keys, rank_type="int")


def defect_pareto_by_group(fct_defect: DataFrame) -> DataFrame:
    """Defect quantity per code group as stored (case-sensitive), ranked."""
    keys = ["code_group"]
    return pareto(_defect_quantity_by(fct_defect, keys), keys, rank_type="int")


def defect_pareto_by_order(fct_defect: DataFrame) -> DataFrame:
    """Defect quantity per production order key over all orders, ranked; the number of orders
    grows with the data, so the ranking is distributed."""
    keys = ["production_order_sid"]
    return pareto(_defect_quantity_by(fct_defect, keys), keys, rank_type="bigint")


def defect_pareto_by_material(fct_defect: DataFrame, dim_lot: DataFrame) -> DataFrame:
    """Defect quantity per material of the defect's lot, ranked over all materials.

    Defects are summed per lot before the lot dimension is joined, so the
    join carries one row per lot with defects and a material holding most
    lots is absorbed by partial aggregation.  The number of materials grows
    with the data, so the ranking is distributed.
    """
    per_lot = fct_defect.groupBy("inspection_lot_sid").agg(F.sum("defect_quantity").alias("_qty"))
    lots = dim_lot.select(F.col("inspection_lot_sid").alias("_sid"), "material_number")
    per_material = (
        per_lot.join(lots, F.col("inspection_lot_sid") == F.col("_sid"))
        .groupBy("material_number")
        .agg(F.coalesce(F.sum("_qty"), F.lit(0)).cast("bigint").alias("quantity"))
    )
    return pareto(per_material, ["material_number"], rank_type="bigint")


def characteristic_capability(fct_result: DataFrame) -> DataFrame:
    """Process capability of every characteristic against today's limits.

    Over the in-perimeter results with a measured value: count, mean and
    sample standard deviation, the current limits, Cp = (USL - LSL) / 6s and
    Cpk = min(USL - mean, mean - LSL) / 3s.  With one limit only, Cpk uses
    that side and Cp is NULL; both are NULL without a positive deviation.
    The current limits are the same on every row of a characteristic, so
    they are carried through the aggregation with ``max``.
    """
    v = F.col("measured_value")
    stats = (
        fct_result.filter(v.isNotNull())
        .groupBy("characteristic_code")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("results"),
            F.avg(v).alias("mean_value"),
            F.stddev_samp(v).alias("stddev_value"),
            F.max("current_lower_spec_limit").alias("lower_spec_limit"),
            F.max("current_upper_spec_limit").alias("upper_spec_limit"),
        )
    )
    mean, sd = F.col("mean_value"), F.col("stddev_value")
    lsl, usl = F.col("lower_spec_limit"), F.col("upper_spec_limit")
    spread = sd.isNotNull() & (sd > 0)
    upper_side = (usl - mean) / (F.lit(3.0) * sd)
    lower_side = (mean - lsl) / (F.lit(3.0) * sd)
    cpk = (
        F.when(~spread, F.lit(None).cast("double"))
        .when(lsl.isNotNull() & usl.isNotNull(), F.least(upper_side, lower_side))
        .when(usl.isNotNull(), upper_side)
        .when(lsl.isNotNull(), lower_side)
    )
    cp = F.when(spread & lsl.isNotNull() & usl.isNotNull(), (usl - lsl) / (F.lit(6.0) * sd))
    return stats.select(
        "characteristic_code", "results", "mean_value", "stddev_value", "lower_spec_limit", "upper_spec_limit",
        cp.alias("cp"), cpk.alias("cpk"),
    )


def characteristic_drift_monthly(judged: DataFrame) -> DataFrame:
    """Mean measured value per characteristic and month, beside the mean target and limits in force.

    The month is that of the lot's creation.  ``mean_position`` is where the values lie between the
    limits: 0 is the lower one, 1 the upper one; only rows with both limits, in order, count there.
    """
    value, target = F.col("measured_value"), F.col("effective_target_value")
    low, high = F.col("effective_lower_spec_limit"), F.col("effective_upper_spec_limit")
    month = F.trunc("inspection_date", "month").alias("month")
    return (
        judged.filter(value.isNotNull())
        .groupBy("characteristic_code", month)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("measurements"),
            F.avg(value).alias("mean_measured_value"),
            F.avg(target).alias("mean_target_value"),
            F.avg(low).alias("mean_lower_spec_limit"),
            F.avg(high).alias("mean_upper_spec_limit"),
            F.avg(F.when(high > low, (value - low) / (high - low))).alias("mean_position"),
        )
    )


def inspection_backlog_daily(dim_lot: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Lots awaiting a decision at the end of each day per plant, with their quantity and greatest age.

    A lot is open from its creation until the day of its decision; a decided lot without
    that date is never open.  Lots are summed to changes per plant and day, and a running total over
    the days of a plant gives the open lots, so no lot is repeated for each day that it is open.
    For the age, the creation days of a plant are taken in order: each is the oldest open one from the day
    on which all earlier lots are decided until its own last lot is.
    """
    created, decided = F.col("lot_creation_date"), F.when(F.col("is_decision_made"), F.col("usage_decision_date"))
    until = F.when(F.col("is_decision_made"), decided).otherwise(date_lit("9999-12-31"))
    quantity = F.coalesce(F.col("lot_quantity"), F.lit(0))
    lots = dim_lot.select(
        "plant", created.alias("created"), decided.alias("decided"), F.when(until > created, until).alias("until"), quantity.alias("quantity")
    )
    open_once = F.when(F.col("until").isNotNull(), 1).otherwise(0)

    def change(day: Column, was_created: int, was_decided: int, sign: int) -> Column:
        return F.struct(
            F.greatest(day, F.date_sub(date_lit(first_day), 1)).alias("day"),  # earlier days only matter as a sum
            F.lit(was_created).alias("created_lots"),
            F.lit(was_decided).alias("decided_lots"),
            (open_once * sign).alias("lots"),
            (open_once * sign * F.col("quantity")).alias("quantity"),
        )

    no_date = F.lit(None).cast("date")
    entry = F.when(F.col("created").isNotNull(), change(F.col("created"), 1, 0, 1))
    leaving = F.when(F.col("decided").isNotNull(), change(F.col("decided"), 0, 1, -1))
    changes = (
        lots.select("plant", F.explode(F.array_compact(F.array(entry, leaving))).alias("change"))
        .select("plant", "change.*")
        .filter(F.col("day") <= date_lit(last_day))
        .withColumn("oldest", no_date)
    )

    by_creation = lots.filter("until is not null").groupBy("plant", "created").agg(F.max("until").alias("until"))
    earlier = Window.partitionBy("plant").orderBy("created").rowsBetween(Window.unboundedPreceding, -1)
    since = F.greatest("created", F.max("until").over(earlier), date_lit(first_day))
    oldest = (
        by_creation.select("plant", "created", since.alias("since"), F.least(F.date_sub("until", 1), date_lit(last_day)).alias("last"))
        .filter("since <= last")
        .select("plant", F.explode(F.sequence("since", "last")).alias("day"), F.col("created").alias("oldest"))
    )
    every_day = lots.select("plant").distinct().select("plant", F.explode(F.sequence(date_lit(first_day), date_lit(last_day))).alias("day"))
    per_day = (
        changes.unionByName(oldest, allowMissingColumns=True)
        .unionByName(every_day, allowMissingColumns=True)
        .groupBy("plant", "day")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("created_lots", "decided_lots", "lots", "quantity")], F.min("oldest").alias("oldest"))
    )
    so_far = Window.partitionBy("plant").orderBy("day")
    return per_day.select(
        "plant",
        "day",
        "created_lots",
        "decided_lots",
        F.sum("lots").over(so_far).alias("open_lots"),
        F.sum("quantity").over(so_far).alias("open_quantity"),
        F.datediff("day", "oldest").alias("oldest_open_days"),
    ).filter(F.col("day") >= date_lit(first_day))


def out_of_spec_defect_links(fct_result: DataFrame, fct_defect: DataFrame) -> DataFrame:
    """How much more often a defect code occurs on lots that are out of spec on a characteristic.

    One row per characteristic and defect found together on some out-of-spec lot, counted in distinct lots.
    ``lift`` is the defect's share among the out-of-spec lots over its share among all lots judged.  The facts
    are joined once: every judged lot counts under each of its defects and once more, without one, for the totals.
    """
    judged = (
        fct_result.filter(F.col("is_in_spec").isNotNull())
        .groupBy("characteristic_code", "inspection_lot_sid")
        .agg(F.bool_or(~F.col("is_in_spec")).alias("is_out"))
    )
    defect = F.struct(F.lit(True).alias("is_defect"), "code_group", "defect_code")
    found = fct_defect.groupBy("inspection_lot_sid").agg(F.collect_set(defect).alias("found"))
    any_lot = F.array(F.struct(F.lit(False).alias("is_defect"), F.lit(None).cast("string").alias("code_group"), F.lit(None).cast("string").alias("defect_code")))
    counts = (
        judged.join(found, "inspection_lot_sid", "left")
        .select("characteristic_code", "is_out", F.explode(F.concat(any_lot, F.coalesce("found", F.array_except(any_lot, any_lot)))).alias("defect"))
        .groupBy("characteristic_code", "defect.is_defect", "defect.code_group", "defect.defect_code")
        .agg(F.count(F.lit(1)).alias("lots"), F.count_if("is_out").alias("out_lots"))
    )
    of_characteristic = Window.partitionBy("characteristic_code")
    total = lambda c: F.max(F.when(~F.col("is_defect"), F.col(c))).over(of_characteristic)
    return (
        counts.select(
            "characteristic_code",
            "code_group",
            "defect_code",
            "is_defect",
            total("lots").alias("judged_lots"),
            total("out_lots").alias("out_of_spec_lots"),
            F.col("lots").alias("defect_lots"),
            F.col("out_lots").alias("shared_lots"),
        )
        .filter("is_defect and shared_lots > 0")
        .drop("is_defect")
        .withColumn("lift", (F.col("shared_lots") / F.col("out_of_spec_lots")) / (F.col("defect_lots") / F.col("judged_lots")))
    )


def _period_of(day: dt.date, grain: str) -> dt.date:
    """First day of the period of ``grain`` (weeks from Monday) containing ``day``."""
    if grain == "day":
        return day
    if grain == "week":
        return day - dt.timedelta(days=day.weekday())
    if grain == "month":
        return day.replace(day=1)
    if grain == "quarter":
        return day.replace(month=3 * ((day.month - 1) // 3) + 1, day=1)
    return day.replace(month=1, day=1)


def quality_trend(
    spark: SparkSession,
    lifecycle: DataFrame,
    grain: str = "month",
    start: dt.date = TREND_START,
    end_exclusive: dt.date = TREND_END_EXCLUSIVE,
) -> DataFrame:
    """Yield and defect PPM per period of the spine, keeping periods without lots.

    ``lifecycle`` rows need ``lot_quantity`` next to the fact columns.  Lots
    in periods outside the spine are ignored.  The fact is aggregated per
    period and kept to the spine's periods first, so the broadcast side holds
    at most one row per period of the spine.
    """
    periods = (
        time_spine(spark, start, end_exclusive)
        .select(time_bucket("date_day", grain).alias("period"))
        .distinct()
    )
    per_period = lifecycle.groupBy(time_bucket("created_date", grain).alias("_period")).agg(
        F.count(F.lit(1)).alias("_lots"),
        F.count_if("is_accepted").alias("_accepted"),
        F.count_if(F.col("is_accepted") | F.col("is_rejected")).alias("_decided"),
        F.sum("total_defect_quantity").alias("_defects"),
        F.sum("lot_quantity").alias("_inspected"),
    )
    first, last = _period_of(start, grain), _period_of(end_exclusive - dt.timedelta(days=1), grain)
    per_period = per_period.filter(F.col("_period").between(F.lit(first), F.lit(last)))
    j = periods.join(F.broadcast(per_period), F.col("period") == F.col("_period"), "left")
    zero = F.lit(0).cast("bigint")
    accepted = F.coalesce(F.col("_accepted"), zero).cast("bigint")
    decided = F.coalesce(F.col("_decided"), zero).cast("bigint")
    defects = F.coalesce(F.col("_defects"), zero).cast("bigint")
    inspected = F.coalesce(F.col("_inspected"), zero).cast("bigint")
    return j.select(
        F.col("period").alias(grain),
        F.coalesce(F.col("_lots"), zero).cast("bigint").alias("lots"),
        accepted.alias("accepted_lots"),
        decided.alias("decided_lots"),
        ratio(accepted, decided).alias("first_pass_yield"),
        defects.alias("defect_quantity"),
        inspected.alias("inspected_quantity"),
        F.when(inspected > 0, defects.cast("double") * F.lit(1_000_000.0) / inspected.cast("double")).alias(
            "defect_ppm"
        ),
    )


def cycle_time_by_material(lifecycle: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum days from creation to decision per material."""
    days = F.col("days_to_decision")
    return lifecycle.groupBy("material_number").agg(
        F.count(days).cast("bigint").alias("decided_count"),
        F.avg(days).cast("double").alias("avg_days_to_decision"),
        F.min(days).cast("int").alias("min_days_to_decision"),
        F.max(days).cast("int").alias("max_days_to_decision"),
    )


def notification_lead_time(defects: DataFrame, dim_lot: DataFrame) -> DataFrame:
    """Per code group: days from a lot's creation to its quality notification.

    A notification counts once per group, however many of its items fall in it.
    Those without a date are counted but have no lead time.
    """
    lots = dim_lot.select("inspection_lot_number", "lot_creation_date")
    once = (
        defects.join(lots, "inspection_lot_number")
        .groupBy("code_group", "notification_number")
        .agg(F.min(F.datediff("notification_date", "lot_creation_date")).alias("days"), F.count("notification_date").alias("dated"))
    )
    return once.groupBy("code_group").agg(
        F.count("notification_number").alias("notifications"),
        F.count_if(F.col("dated") > 0).alias("dated_notifications"),
        F.avg("days").alias("avg_lead_days"),
        F.min("days").alias("min_lead_days"),
        F.max("days").alias("max_lead_days"),
    )


def spec_revision_impact(fct_result: DataFrame) -> DataFrame:
    """Per characteristic: verdicts then and now, and verdicts flipped each way by spec revisions."""
    then, now = F.col("is_in_spec"), F.col("is_in_spec_current")
    return fct_result.groupBy("characteristic_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("results"),
        F.count_if(then).cast("bigint").alias("in_spec_then"),
        F.count_if(now).cast("bigint").alias("in_spec_now"),
        F.count_if(then & ~now).cast("bigint").alias("became_out_of_spec"),
        F.count_if(~then & now).cast("bigint").alias("became_in_spec"),
        F.count_if(then.isNull()).cast("bigint").alias("unjudged_then"),
    )


def allocate_measure(
    bridge: DataFrame, dim_lot: DataFrame, dim_code: DataFrame, measure: str = "lot_quantity"
) -> DataFrame:
    """Spread a lot-grain measure over defect codes by allocation factor, without double counting.

    Bridge rows with a NULL factor or a NULL measure contribute nothing.
    The code attributes come from the code dimension (NULL for uncatalogued
    codes); the result is aggregated per code key before that lookup.
    """
    lots = dim_lot.select("inspection_lot_sid", F.col(measure).alias("_measure"))
    j = bridge.join(lots, "inspection_lot_sid", "left")
    share = F.col("_measure") * F.col("allocation_factor")
    per_code = j.groupBy("defect_code_sid").agg(
        F.count(F.lit(1)).cast("bigint").alias("lots"),
        F.coalesce(F.sum(share), F.lit(0.0)).cast("double").alias(f"allocated_{measure}"),
    )
    codes = dim_code.groupBy(F.col("defect_code_sid").alias("_sid")).agg(
        F.min(F.struct("defect_code", "code_group")).alias("_c")
    )
    out = per_code.join(codes, F.col("defect_code_sid") == F.col("_sid"), "left")
    return out.select(
        "defect_code_sid",
        F.col("_c.defect_code").alias("defect_code"),
        F.col("_c.code_group").alias("code_group"),
        "lots",
        f"allocated_{measure}",
    )


def top_defect_code_by_material(fct_defect: DataFrame, dim_lot: DataFrame) -> DataFrame:
    """Per material, the defect code with the greatest summed quantity (ties to the smaller code)."""
    lots = dim_lot.select("inspection_lot_sid", "material_number")
    per_code = (
        fct_defect.filter(F.col("defect_code").isNotNull())
        .join(lots, "inspection_lot_sid")
        .groupBy("material_number", "defect_code")
        .agg(F.sum("defect_quantity").alias("_qty"))
    )
    w = Window.partitionBy("material_number").orderBy(F.col("_qty").desc_nulls_last(), F.col("defect_code").asc())
    return (
        per_code.withColumn("_pick", F.row_number().over(w))
        .filter("_pick = 1")
        .select(
            "material_number",
            F.col("defect_code").alias("top_defect_code"),
            F.col("_qty").cast("bigint").alias("top_defect_quantity"),
        )
    )


def material_quality_scorecard(
    kpi: DataFrame, cycle_time: DataFrame, fct_defect: DataFrame, dim_lot: DataFrame
) -> DataFrame:
    """One row per KPI material with cycle time and its worst defect code (NULL-safe material match)."""
    ct = cycle_time.select(F.col("material_number").alias("_m_ct"), "avg_days_to_decision")
    top = top_defect_code_by_material(fct_defect, dim_lot).withColumnRenamed("material_number", "_m_top")
    j = kpi.join(ct, kpi["material_number"].eqNullSafe(F.col("_m_ct")), "left").join(
        top, F.col("material_number").eqNullSafe(F.col("_m_top")), "left"
    )
    return j.select(
        "material_number",
        "first_pass_yield",
        "defect_ppm",
        "in_spec_rate",
        "avg_days_to_decision",
        "top_defect_code",
        "top_defect_quantity",
    )


def approx_cycle_time_quantiles(lifecycle: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of days to decision per material (mergeable sketch)."""
    days = F.col("days_to_decision")
    q = F.percentile_approx(days, [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        lifecycle.filter(days.isNotNull())
        .groupBy("material_number")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
        .select("material_number", "n", F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days"))
    )


def approx_measurement_quantiles(results: DataFrame) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of measured value per characteristic."""
    v = F.col("measured_value")
    q = F.percentile_approx(v, [0.01, 0.5, 0.99], PERCENTILE_ACCURACY)
    return (
        results.filter(v.isNotNull())
        .groupBy("characteristic_code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
        .select(
            "characteristic_code",
            "n",
            F.col("_q")[0].alias("p01"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_lots_per_characteristic(raw_results: DataFrame) -> DataFrame:
    """Approximate distinct lots per characteristic in the raw feed (HyperLogLog++)."""
    lot = F.trim(F.col("prueflos"))
    return raw_results.groupBy(F.trim(F.col("merknr")).alias("merknr")).agg(
        F.approx_count_distinct(lot, DISTINCT_RSD).cast("bigint").alias("lots_estimate")
    )


def daily_cycle_times(lifecycle: DataFrame) -> DataFrame:
    """How many lots of each material took how many days, per decision day: summaries that add up for any period."""
    decided = lifecycle.where("days_to_decision is not null")
    return decided.groupBy("material_number", "decision_date", "days_to_decision").agg(F.count("*").alias("lots"))


def cycle_time_quantiles_by_period(daily: DataFrame) -> DataFrame:
    """Median and 90th percentile of days to decision per material and month, quarter and year, from daily summaries.

    Days are few whole numbers, so the summed counts give the exact value of each rank.
    """
    periods = F.array(
        *[
            F.struct(F.lit(kind).alias("period_type"), F.date_trunc(kind, "decision_date").cast("date").alias("period_start"))
            for kind in ("month", "quarter", "year")
        ]
    )
    group = ["period_type", "period_start", "material_number"]
    counts = daily.select("material_number", "days_to_decision", "lots", F.inline(periods))
    counts = counts.groupBy(*group, "days_to_decision").agg(F.sum("lots").alias("lots"))
    up_to = F.sum("lots").over(Window.partitionBy(*group).orderBy("days_to_decision"))
    ranked = counts.withColumn("up_to", up_to).withColumn("n", F.sum("lots").over(Window.partitionBy(*group)))
    at = lambda percent: F.min(F.when(100 * F.col("up_to") >= percent * F.col("n"), F.col("days_to_decision")))
    return ranked.groupBy(*group).agg(F.first("n").alias("n"), at(50).alias("p50_days"), at(90).alias("p90_days"))
