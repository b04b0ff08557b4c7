"""Dimensions of the quality star schema.

Dimension keys are computed from natural keys (``surrogate_key``), never
looked up, so facts key themselves without joining the dimension.  The lot
dimension defines the reporting perimeter that every fact inherits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import surrogate_key
from ..functions.times import date_lit
from .params import AS_OF, FINAL_INSPECTION, PERIMETER_MONTHS

PROFILE_COLUMNS = (
    "inspection_type",
    "lot_status",
    "usage_decision_code",
    "is_decision_made",
    "is_accepted",
    "is_rejected",
)

# Readable label and triage priority per defect code group (other groups: the group itself, priority 9).
CODE_GROUP_LABELS = {"VIS": "Visuel", "DIM": "Dimensionnel", "FUN": "Fonctionnel"}
CODE_GROUP_PRIORITY = {"FUN": 1, "DIM": 2, "VIS": 3}
OTHER_GROUP_PRIORITY = 9


def in_perimeter(lots: DataFrame, as_of: dt.date = AS_OF) -> Column:
    """Final inspections created on or after ``as_of`` minus three years; no upper bound."""
    start = F.add_months(date_lit(as_of), -PERIMETER_MONTHS)
    return (F.col("inspection_type") == FINAL_INSPECTION) & (F.col("lot_creation_date") >= start)


def lot_profile_key() -> Column:
    return surrogate_key(*PROFILE_COLUMNS)


def dim_inspection_lot(lots: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Lots of the perimeter with their own, material and profile keys (no joins)."""
    return lots.filter(in_perimeter(lots, as_of)).select(
        surrogate_key("inspection_lot_number").alias("inspection_lot_sid"),
        "inspection_lot_number",
        "material_number",
        "plant",
        "production_order_number",
        "inspection_type",
        "lot_quantity",
        "lot_creation_date",
        "usage_decision_code",
        "usage_decision_date",
        "lot_status",
        "is_accepted",
        "is_rejected",
        "is_decision_made",
        surrogate_key("material_number").alias("material_sid"),
        lot_profile_key().alias("lot_profile_sid"),
    )


def dim_inspection_lot_v1(dim_lot: DataFrame) -> DataFrame:
    """The older interface of the lot dimension: without material and profile keys."""
    return dim_lot.drop("material_sid", "lot_profile_sid")


def dim_lot_profile(lots: DataFrame) -> DataFrame:
    """Junk dimension of the observed attribute combinations of all lots (no perimeter)."""
    status = F.col("lot_status")
    label = F.when(
        F.col("usage_decision_code").isNotNull(),
        F.concat(status, F.lit(" ("), F.col("usage_decision_code"), F.lit(")")),
    ).otherwise(status)
    return lots.select(*PROFILE_COLUMNS).distinct().select(
        lot_profile_key().alias("lot_profile_sid"), *PROFILE_COLUMNS, label.alias("profile_label")
    )


def dim_material(material: DataFrame) -> DataFrame:
    return material.select(
        surrogate_key("material_number").alias("material_sid"),
        "material_number",
        "product_family",
        "plant_count",
        "first_lot_date",
        "latest_lot_date",
    )


def dim_characteristic(characteristic: DataFrame) -> DataFrame:
    """Type 1 dimension: current target and limits per characteristic."""
    return characteristic.select(
        surrogate_key("characteristic_code").alias("characteristic_sid"),
        "characteristic_code",
        "characteristic_name",
        "target_value",
        "lower_spec_limit",
        "upper_spec_limit",
        "unit",
    )


def dim_characteristic_history(history: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Type 2 dimension: version key, durable key and whether the version is in force at ``as_of``."""
    current = F.coalesce(date_lit(as_of).between(F.col("valid_from"), F.col("valid_to")), F.lit(False))
    return history.select(
        surrogate_key("characteristic_code", "version").alias("characteristic_version_sid"),
        surrogate_key("characteristic_code").alias("characteristic_sid"),
        "characteristic_code",
        "version",
        "valid_from",
        "valid_to",
        current.alias("is_current"),
        "target_value",
        "lower_spec_limit",
        "upper_spec_limit",
        "unit",
    )


def dim_defect_code(stg_codes: DataFrame) -> DataFrame:
    """Defect codes with group label, triage priority and visual/critical flags (exact, case-sensitive)."""
    group = F.col("codegruppe")
    label = F.coalesce(
        *[F.when(group == g, F.lit(text)) for g, text in CODE_GROUP_LABELS.items()], group
    )
    priority = F.coalesce(
        *[F.when(group == g, F.lit(p)) for g, p in CODE_GROUP_PRIORITY.items()], F.lit(OTHER_GROUP_PRIORITY)
    )
    return stg_codes.select(
        surrogate_key("codegruppe", "code").alias("defect_code_sid"),
        F.col("code").alias("defect_code"),
        group.alias("code_group"),
        F.col("kurztext").alias("defect_description"),
        label.alias("code_group_label"),
        priority.cast("int").alias("code_group_priority"),
        F.coalesce(group == "VIS", F.lit(False)).alias("is_visual_defect"),
        F.coalesce(group == "FUN", F.lit(False)).alias("is_critical_defect"),
    )


def dim_production_order(stg_orders: DataFrame) -> DataFrame:
    """Keyed consumed orders; an order delivered several times keeps several rows with one key."""
    return stg_orders.select(
        surrogate_key("production_order_number").alias("production_order_sid"),
        "production_order_number",
        "material_number",
        "product_family",
        "plant",
        "creation_date",
        "order_quantity",
    )


def dim_calendar(calendar: DataFrame) -> DataFrame:
    return calendar.select("date_day", "calendar_year", "calendar_month", "iso_year", "iso_week", "year_month")


def time_spine(spark: SparkSession, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """One ``date_day`` per day from ``start`` up to, not including, ``end_exclusive``."""
    days = F.sequence(date_lit(start), F.date_sub(date_lit(end_exclusive), 1))
    return spark.range(1).select(F.explode(days).alias("date_day"))
