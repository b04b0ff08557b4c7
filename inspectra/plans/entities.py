"""Business entities: one table per business object, with audit columns.

Entities are built from the staged feeds and carry business names.  Joins are
on exact (case-sensitive) keys; the staged inputs are already one row per key,
so lots and decisions are hash-partitioned by lot number and their join needs
no further shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.quality import in_spec
from ..functions.times import feed_date, ts_ntz
from ..operators.audit import add_audit_columns
from .params import EPOCH_SYNC, RUN_TS


def later_sync(*syncs: Column) -> Column:
    """The later of several sync times, a NULL one counting as 1900-01-01."""
    epoch = ts_ntz(EPOCH_SYNC)
    return F.greatest(*[F.coalesce(s, epoch) for s in syncs])


def lot_status(code: Column) -> Column:
    return (
        F.when(code.isNull(), "IN_INSPECTION")
        .when(code == "A", "ACCEPTED")
        .when(code == "R", "REJECTED")
        .otherwise("UNKNOWN")
    )


def inspection_lot(stg_lots: DataFrame, stg_decisions: DataFrame, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """One row per staged lot with its latest usage decision, flags and status."""
    lots = stg_lots.alias("l")
    dec = stg_decisions.alias("d")
    code = F.col("d.vcode")
    joined = lots.join(dec, F.col("l.prueflos") == F.col("d.prueflos"), "left")
    business = joined.select(
        F.col("l.prueflos").alias("inspection_lot_number"),
        F.col("l.matnr").alias("material_number"),
        F.col("l.werks").alias("plant"),
        F.col("l.aufnr").alias("production_order_number"),
        F.col("l.art").alias("inspection_type"),
        F.col("l.losmenge").alias("lot_quantity"),
        feed_date(F.col("l.entstehdat")).alias("lot_creation_date"),
        code.alias("usage_decision_code"),
        F.col("d.vmenge").alias("accepted_quantity"),
        feed_date(F.col("d.vdatum")).alias("usage_decision_date"),
        code.isNotNull().alias("is_decision_made"),
        F.coalesce(code == "A", F.lit(False)).alias("is_accepted"),
        F.coalesce(code == "R", F.lit(False)).alias("is_rejected"),
        lot_status(code).alias("lot_status"),
        later_sync(F.col("l.sync_datetime"), F.col("d.sync_datetime")).alias("_sync"),
    )
    return add_audit_columns(
        business,
        ["inspection_lot_number", "usage_decision_code", "lot_status", "accepted_quantity"],
        sync=F.col("_sync"),
        run_ts=run_ts,
    ).drop("_sync")


def inspection_result(stg_results: DataFrame, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """One row per staged (lot, characteristic) with deviation and in-spec verdict."""
    business = stg_results.select(
        F.col("prueflos").alias("inspection_lot_number"),
        F.col("merknr").alias("characteristic_code"),
        F.col("mittelwert").alias("measured_value"),
        F.col("sollwert").alias("target_value"),
        F.col("toleranzun").alias("lower_spec_limit"),
        F.col("toleranzob").alias("upper_spec_limit"),
        F.round(F.col("mittelwert") - F.col("sollwert"), 4).alias("deviation_from_target"),
        in_spec("mittelwert", "toleranzun", "toleranzob").alias("is_in_spec"),
        F.col("sync_datetime").alias("_sync"),
    )
    return add_audit_columns(
        business,
        ["inspection_lot_number", "characteristic_code", "measured_value"],
        sync=F.col("_sync"),
        run_ts=run_ts,
    ).drop("_sync")


def defect(
    stg_items: DataFrame, stg_notifications: DataFrame, stg_codes: DataFrame, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """One row per defect item with its notification's lot, order, date and the catalog text.

    The catalog is master data of a few dozen rows; AQE turns its join into a
    broadcast at run time once the staged size is known.
    """
    i = stg_items.alias("i")
    n = stg_notifications.alias("n")
    c = stg_codes.alias("c")
    joined = i.join(n, F.col("i.qmnum") == F.col("n.qmnum"), "left").join(
        c,
        (F.col("i.fegrp") == F.col("c.codegruppe")) & (F.col("i.fecod") == F.col("c.code")),
        "left",
    )
    business = joined.select(
        F.col("i.qmnum").alias("notification_number"),
        F.col("i.fenum").alias("defect_item_number"),
        F.col("n.prueflos").alias("inspection_lot_number"),
        F.col("n.aufnr").alias("production_order_number"),
        feed_date(F.col("n.erdat")).alias("notification_date"),
        F.col("i.fecod").alias("defect_code"),
        F.col("i.fegrp").alias("code_group"),
        F.col("c.kurztext").alias("defect_description"),
        F.col("i.anzfehler").alias("defect_quantity"),
        later_sync(F.col("i.sync_datetime"), F.col("n.sync_datetime")).alias("_sync"),
    )
    return add_audit_columns(
        business,
        ["notification_number", "defect_item_number", "defect_code", "defect_quantity"],
        sync=F.col("_sync"),
        run_ts=run_ts,
    ).drop("_sync")


def material(lots: DataFrame, orders: DataFrame) -> DataFrame:
    """Material master derived from all lots, with product family from the orders.

    Aggregated before the join (partial aggregation absorbs a hot material).
    A material with several families gives one row per family; none or a
    NULL family gives 'UNASSIGNED'.  The NULL material never matches.
    """
    per_material = lots.groupBy("material_number").agg(
        F.countDistinct("plant").alias("plant_count"),
        F.min("lot_creation_date").alias("first_lot_date"),
        F.max("lot_creation_date").alias("latest_lot_date"),
        F.count(F.lit(1)).alias("lots_seen"),
    )
    families = orders.select(
        F.col("material_number").alias("_m"), F.col("product_family").alias("_f")
    ).distinct()
    joined = per_material.join(families, F.col("material_number") == F.col("_m"), "left")
    return joined.select(
        "material_number",
        F.coalesce(F.col("_f"), F.lit("UNASSIGNED")).alias("product_family"),
        "plant_count",
        "first_lot_date",
        "latest_lot_date",
        "lots_seen",
    )


def characteristic(stg_master: DataFrame, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Current target and limits per characteristic code."""
    business = stg_master.select(
        F.col("merknr").alias("characteristic_code"),
        F.col("kurztext").alias("characteristic_name"),
        F.col("sollwert").alias("target_value"),
        F.col("toleranzun").alias("lower_spec_limit"),
        F.col("toleranzob").alias("upper_spec_limit"),
        F.col("unit"),
        F.col("sync_datetime").alias("_sync"),
    )
    return add_audit_columns(
        business,
        ["characteristic_code", "target_value", "lower_spec_limit", "upper_spec_limit"],
        sync=F.col("_sync"),
        run_ts=run_ts,
    ).drop("_sync")


def characteristic_history(raw_history: DataFrame) -> DataFrame:
    """Effective-dated specification versions as delivered (no trim, no dedup)."""
    return raw_history.select(
        F.col("merknr").alias("characteristic_code"),
        "version",
        "valid_from",
        "valid_to",
        F.col("sollwert").alias("target_value"),
        F.col("toleranzun").alias("lower_spec_limit"),
        F.col("toleranzob").alias("upper_spec_limit"),
        "unit",
    )
