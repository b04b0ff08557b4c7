"""Staging: the latest trimmed change row per business key of each feed.

Each staged feed keeps the input columns (strings trimmed), then adds
``source_system`` and ``sync_datetime`` (the decoded change stamp).  Dedup
orders by the trimmed stamp *text*, so a malformed stamp can win and yield a
NULL sync time; NULL stamps always lose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import change_stamp
from ..operators.dedup import latest_per_key, trim_strings
from ..sources.feeds import CHANGE_COLUMN, FEED_KEYS


def stage_changes(
    df: DataFrame, keys: Sequence[str], change_col: str = CHANGE_COLUMN, source_system: str = "sap"
) -> DataFrame:
    """Trim every string, keep the latest row per key, add source and sync time."""
    latest = latest_per_key(trim_strings(df), keys, change_col)
    return latest.select(
        *df.columns,
        F.lit(source_system).alias("source_system"),
        change_stamp(change_col).alias("sync_datetime"),
    )


def stg_inspection_lot(qals: DataFrame) -> DataFrame:
    return stage_changes(qals, FEED_KEYS["sap_qals"])


def stg_usage_decision(qave: DataFrame) -> DataFrame:
    return stage_changes(qave, FEED_KEYS["sap_qave"])


def stg_inspection_result(qamr: DataFrame) -> DataFrame:
    return stage_changes(qamr, FEED_KEYS["sap_qamr"])


def stg_notification(qmel: DataFrame) -> DataFrame:
    return stage_changes(qmel, FEED_KEYS["sap_qmel"])


def stg_defect_item(qmfe: DataFrame) -> DataFrame:
    return stage_changes(qmfe, FEED_KEYS["sap_qmfe"])


def stg_defect_code(qpct: DataFrame) -> DataFrame:
    return stage_changes(qpct, FEED_KEYS["sap_qpct"])


def stg_characteristic(master: DataFrame) -> DataFrame:
    return stage_changes(master, FEED_KEYS["qm_characteristic"])


def stg_production_order(orders: DataFrame) -> DataFrame:
    """Consumed orders as delivered (no trim, no dedup), tagged with their source."""
    return orders.select(
        "production_order_number",
        "material_number",
        "product_family",
        "plant",
        "creation_date",
        "order_quantity",
        F.lit("production_management").alias("source_system"),
        F.col("last_changed").cast("timestamp_ntz").alias("sync_datetime"),
    )


def decode_feed_times(qals: DataFrame) -> DataFrame:
    """Every lot-feed row with its creation date and change stamp decoded (bad values NULL)."""
    from ..functions.times import feed_date

    return qals.select(
        "prueflos",
        feed_date("entstehdat").alias("lot_creation_date"),
        change_stamp("glchangetime").alias("change_datetime"),
    )
