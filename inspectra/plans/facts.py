"""Facts, the lot/defect-code bridge and the per-material KPI table.

Every fact inherits the lot perimeter by an inner join with the lot
dimension on the lot number.  Joins on the lot number are between tables that
grow with the data, so they shuffle on that key; master data (specifications,
current characteristics, the defect catalog) is broadcast when the planner's
size estimate, or AQE's measured size after the shuffle, is below the
broadcast threshold.  Aggregations run before joins wherever the grain allows, so partial
aggregation absorbs hot materials and codes before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import surrogate_key
from ..functions.quality import in_spec, rounded_ratio, ppm
from ..functions.times import date_lit
from ..operators.joins import asof_join, spread_nulls
from .dimensions import in_perimeter
from .params import AS_OF


def _perimeter_lots(dim_lot: DataFrame, *cols: str) -> DataFrame:
    return dim_lot.select("inspection_lot_number", *cols)


def judged_results(
    results: DataFrame, dim_lot: DataFrame, dim_history: DataFrame, dim_char: DataFrame
) -> DataFrame:
    """Result fact rows plus ``effective_target_value`` (used by the drift analysis).

    Each in-perimeter measurement is judged against the limits of its lot's creation date and today's.

    The effective limits come from an as-of join on the specification
    history (greatest ``valid_from`` not after the inspection date, highest
    version on ties, ``valid_to`` ignored); the current limits from the
    characteristic dimension.  ``verdict_differs`` is NULL when either verdict is.
    """
    lots = _perimeter_lots(dim_lot, "inspection_lot_sid", F.col("lot_creation_date").alias("inspection_date"))
    r = results.select(
        "inspection_lot_number", "characteristic_code", "measured_value"
    ).join(lots, "inspection_lot_number")
    spec = dim_history.select(
        F.col("characteristic_code").alias("_code"),
        "valid_from",
        "version",
        F.col("lower_spec_limit").alias("effective_lower_spec_limit"),
        F.col("upper_spec_limit").alias("effective_upper_spec_limit"),
        F.col("target_value").alias("effective_target_value"),
    )
    eff = asof_join(
        r,
        spec,
        left_key="characteristic_code",
        right_key="_code",
        left_time="inspection_date",
        right_time="valid_from",
        right_cols=["effective_lower_spec_limit", "effective_upper_spec_limit", "effective_target_value"],
        prefer_desc=["version"],
    )
    current = dim_char.select(
        F.col("characteristic_code").alias("_ccode"),
        F.col("lower_spec_limit").alias("current_lower_spec_limit"),
        F.col("upper_spec_limit").alias("current_upper_spec_limit"),
    )
    j = eff.join(current, F.col("characteristic_code") == F.col("_ccode"), "left")
    then = in_spec("measured_value", "effective_lower_spec_limit", "effective_upper_spec_limit")
    now = in_spec("measured_value", "current_lower_spec_limit", "current_upper_spec_limit")
    return j.select(
        "inspection_lot_sid",
        surrogate_key("characteristic_code").alias("characteristic_sid"),
        "inspection_lot_number",
        "characteristic_code",
        "inspection_date",
        "measured_value",
        "effective_lower_spec_limit",
        "effective_upper_spec_limit",
        "current_lower_spec_limit",
        "current_upper_spec_limit",
        then.alias("is_in_spec"),
        now.alias("is_in_spec_current"),
        (then != now).alias("verdict_differs"),
        "effective_target_value",
    )


def fct_inspection_result(
    results: DataFrame, dim_lot: DataFrame, dim_history: DataFrame, dim_char: DataFrame
) -> DataFrame:
    """In-perimeter measurements with verdicts under the limits of their day and under today's."""
    return judged_results(results, dim_lot, dim_history, dim_char).drop("effective_target_value")


def lifecycle_rows(
    lots: DataFrame, defects: DataFrame, dim_order: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """Lifecycle fact rows plus ``lot_quantity`` (used by period trends).

    The perimeter predicate is the lot dimension's own, applied to the lot
    entity, so no self-join with the dimension is needed.  Defect totals are
    aggregated per lot before the join; an order delivered k times yields k
    rows for each of its lots.
    """
    perimeter = lots.filter(in_perimeter(lots, as_of))
    totals = defects.groupBy("inspection_lot_number").agg(
        F.sum("defect_quantity").alias("_qty"), F.count(F.lit(1)).alias("_lines")
    )
    orders = dim_order.select(F.col("production_order_number").alias("_order"), "production_order_sid")
    has_order = F.col("production_order_number").isNotNull()
    j = perimeter.join(totals, "inspection_lot_number", "left").join(
        orders, has_order & (spread_nulls("production_order_number", "inspection_lot_number") == F.col("_order")), "left"
    )
    return j.select(
        surrogate_key("inspection_lot_number").alias("inspection_lot_sid"),
        "production_order_sid",
        "inspection_lot_number",
        "material_number",
        "lot_status",
        F.col("lot_creation_date").alias("created_date"),
        F.col("usage_decision_date").alias("decision_date"),
        F.datediff("usage_decision_date", "lot_creation_date").alias("days_to_decision"),
        F.datediff(date_lit(as_of), "lot_creation_date").alias("lot_age_days"),
        "is_accepted",
        "is_rejected",
        F.coalesce(F.col("_qty"), F.lit(0)).cast("bigint").alias("total_defect_quantity"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("defect_line_count"),
        F.col("sync_datetime").alias("lot_sync_datetime"),
        "lot_quantity",
    )


def fct_inspection_lot_lifecycle(
    lots: DataFrame, defects: DataFrame, dim_order: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """Accumulating snapshot per in-perimeter lot: milestones, days to decision, age, defect totals."""
    return lifecycle_rows(lots, defects, dim_order, as_of).drop("lot_quantity")


def fct_quality_defect(
    defects: DataFrame, dim_lot: DataFrame, dim_code: DataFrame, dim_order: DataFrame
) -> DataFrame:
    """Defect items of in-perimeter lots with lot, code and (the notification's) order keys."""
    d = defects.join(_perimeter_lots(dim_lot, "inspection_lot_sid"), "inspection_lot_number")
    codes = dim_code.select(F.col("code_group").alias("_grp"), F.col("defect_code").alias("_code"), "defect_code_sid")
    d = d.join(
        codes, (F.col("code_group") == F.col("_grp")) & (F.col("defect_code") == F.col("_code")), "left"
    )
    orders = dim_order.select(F.col("production_order_number").alias("_order"), "production_order_sid")
    has_order = F.col("production_order_number").isNotNull()
    d = d.join(orders, has_order & (spread_nulls("production_order_number", "notification_number") == F.col("_order")), "left")
    return d.select(
        "inspection_lot_sid",
        "defect_code_sid",
        "production_order_sid",
        "notification_number",
        "defect_item_number",
        "defect_code",
        "code_group",
        "defect_description",
        "defect_quantity",
        "notification_date",
    )


def bridge_lot_defect_code(defects: DataFrame, dim_lot: DataFrame) -> DataFrame:
    """Each defect code's share of its lot's defect quantity.

    Code keys are computed even for uncatalogued codes and ignore case.
    Grouping and the per-lot window both key on the lot number, which the
    join already partitioned by, so no further shuffle is needed.
    """
    d = defects.join(_perimeter_lots(dim_lot), "inspection_lot_number")
    per_code = d.groupBy("inspection_lot_number", surrogate_key("code_group", "defect_code").alias("defect_code_sid")).agg(
        F.sum("defect_quantity").alias("defect_quantity")
    )
    lot_total = F.sum("defect_quantity").over(Window.partitionBy("inspection_lot_number"))
    factor = F.when(lot_total != 0, F.col("defect_quantity").cast("double") / lot_total.cast("double"))
    return per_code.select(
        surrogate_key("inspection_lot_number").alias("inspection_lot_sid"),
        "defect_code_sid",
        F.col("defect_quantity").cast("bigint").alias("defect_quantity"),
        factor.alias("allocation_factor"),
    )


# Columns of a lot that add up to the KPIs of its material.
KPI_SUMS = (
    "lots_total",
    "lots_decided",
    "lots_accepted",
    "lots_rejected",
    "inspected_quantity",
    "known_quantities",
    "defect_quantity",
    "results_total",
    "in_spec_results",
)


def lot_measures(dim_lot: DataFrame, results: DataFrame, defects: DataFrame) -> DataFrame:
    """Per lot, its material, creation date and what it adds to each of ``KPI_SUMS``.

    Results and defects are first reduced to one row per lot (partial
    aggregation, one shuffle each on the lot number) and joined to a single
    pass over the lot dimension on that same key, so the lots are computed
    once and the joins need no further exchange.  Results and defects of lots
    without a material count 0, as with per-material totals joined on an equality key.
    """
    result_stats = results.groupBy("inspection_lot_number").agg(
        F.count(F.lit(1)).alias("_results"), F.count_if("is_in_spec").alias("_in_spec")
    )
    defect_stats = defects.groupBy("inspection_lot_number").agg(F.sum("defect_quantity").alias("_defects"))
    per_lot = dim_lot.join(result_stats, "inspection_lot_number", "left").join(defect_stats, "inspection_lot_number", "left")
    number = lambda c: F.coalesce(c.cast("bigint"), F.lit(0).cast("bigint"))
    of_material = lambda c: number(F.when(F.col("material_number").isNotNull(), F.col(c)))
    return per_lot.select(
        "inspection_lot_number",
        "material_number",
        "lot_creation_date",
        F.lit(1).cast("bigint").alias("lots_total"),
        number(F.col("is_decision_made")).alias("lots_decided"),
        number(F.col("is_accepted")).alias("lots_accepted"),
        number(F.col("is_rejected")).alias("lots_rejected"),
        number(F.col("lot_quantity")).alias("inspected_quantity"),
        number(F.col("lot_quantity").isNotNull()).alias("known_quantities"),
        of_material("_defects").alias("defect_quantity"),
        of_material("_results").alias("results_total"),
        of_material("_in_spec").alias("in_spec_results"),
    )


def kpi_sums(measures: DataFrame) -> DataFrame:
    """``KPI_SUMS`` per material; the rows may be lots, earlier sums, or either with the sign turned."""
    return measures.groupBy("material_number").agg(*[F.sum(c).alias(c) for c in KPI_SUMS])


def kpi_rates(sums: DataFrame, *also: str) -> DataFrame:
    """The KPI table from the sums per material, with the columns ``also`` behind.  Rates are rounded exactly, half up."""
    sums = sums.withColumn("inspected_quantity", F.when(F.col("known_quantities") > 0, F.col("inspected_quantity")))
    return sums.select(
        "material_number",
        "lots_total",
        "lots_decided",
        "lots_accepted",
        "lots_rejected",
        rounded_ratio("lots_accepted", "lots_decided", 4).alias("first_pass_yield"),
        rounded_ratio("lots_rejected", "lots_decided", 4).alias("reject_rate"),
        "inspected_quantity",
        "defect_quantity",
        ppm("defect_quantity", "inspected_quantity").alias("defect_ppm"),
        "results_total",
        "in_spec_results",
        rounded_ratio("in_spec_results", "results_total", 4).alias("in_spec_rate"),
        *also,
    )


def agg_quality_kpi(dim_lot: DataFrame, results: DataFrame, defects: DataFrame) -> DataFrame:
    """Per material: first-pass yield, reject rate, defect PPM and in-spec rate."""
    return kpi_rates(kpi_sums(lot_measures(dim_lot, results, defects)))
