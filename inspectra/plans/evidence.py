"""Where feed rows end up, and what was known when lots were decided."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.quality import in_spec
from ..functions.times import change_stamp, date_lit
from ..operators.dedup import trim_strings
from ..operators.joins import spread_nulls
from ..sources.feeds import CHANGE_COLUMN
from ..sources.store import TableStore
from .params import FINAL_INSPECTION, PERIMETER_MONTHS
from .star import StarSchema

#: Feeds whose rows belong to lots, with their staged tables.
LOT_FEEDS = {
    "sap_qals": "stg_inspection_lot",
    "sap_qave": "stg_usage_decision",
    "sap_qamr": "stg_inspection_result",
    "sap_qmel": "stg_notification",
    "sap_qmfe": "stg_defect_item",
}


def staged_row_outcomes(star: StarSchema) -> DataFrame:
    """``feed``, ``outcome`` and, for rows without a lot, the whole ``row`` as JSON, of every row that staging keeps."""
    start = F.add_months(date_lit(star.as_of), -PERIMETER_MONTHS)
    created = F.col("lot_creation_date")
    outcome = (
        F.when(~F.coalesce(F.col("inspection_type") == FINAL_INSPECTION, F.lit(False)), "other_type")
        .when(created.isNull(), "no_date")
        .when(created < start, "too_old")
        .otherwise("used")
    )
    lots = star.inspection_lot.select(F.col("inspection_lot_number").alias("_lot"), outcome.alias("outcome")).where("_lot is not null")
    feeds = []
    for feed, table in LOT_FEEDS.items():
        staged = star.product(table)
        row = F.to_json(F.struct(*staged.columns)).alias("row")
        if feed == "sap_qmfe":  # a defect item has the lot of its notification
            staged = staged.join(star.stg_notification.select("qmnum", "prueflos"), "qmnum", "left")
        number = F.col("prueflos") if feed in ("sap_qals", "sap_qave", "sap_qamr") else spread_nulls("prueflos", "qmnum")
        found = staged.join(lots, F.col("prueflos").isNotNull() & (number == F.col("_lot")), "left").withColumn("outcome", F.coalesce("outcome", F.lit("no_lot")))
        feeds.append(found.select(F.lit(feed).alias("feed"), "outcome", F.when(F.col("outcome") == "no_lot", row).alias("row")))
    return reduce(DataFrame.unionByName, feeds)


def feed_row_reconciliation(star: StarSchema, store: TableStore) -> DataFrame:
    """How many rows of each feed were superseded, have no lot, lie outside the perimeter or are used.

    The rows without a lot stay in the stored table ``feed_row_outcomes``.
    """
    star.publish_shared(store, ("stg_inspection_lot", "stg_notification", "inspection_lot"))
    kept = store.publish(staged_row_outcomes(star), "feed_row_outcomes").groupBy("feed", "outcome").agg(F.count("*").alias("row_count"))
    delivered = [star.sources[feed].agg(F.lit(feed).alias("feed"), F.count("*").alias("delivered")) for feed in LOT_FEEDS]
    totals = kept.groupBy("feed").agg(F.sum("row_count").alias("kept"))
    superseded = reduce(DataFrame.unionByName, delivered).join(totals, "feed").where("delivered > kept")
    return kept.unionByName(superseded.select("feed", F.lit("superseded").alias("outcome"), (F.col("delivered") - F.col("kept")).alias("row_count")))


def decision_evidence(star: StarSchema) -> DataFrame:
    """Per decided lot of the perimeter: results and out-of-spec results known at the decision, and known now.

    The latest change row of a measurement wins, once among the rows stamped up to the decision and once among all.
    """
    decisions = star.stg_usage_decision.select(F.col("prueflos").alias("inspection_lot_number"), F.col("sync_datetime").alias("decided_at"))
    decided = star.dim_inspection_lot.where("is_decision_made").select("inspection_lot_number", "is_accepted")
    decided = decided.join(decisions, "inspection_lot_number", "left")

    rows = trim_strings(star.sources["sap_qamr"]).withColumnRenamed("prueflos", "inspection_lot_number")
    rows = rows.join(decided.select("inspection_lot_number", "decided_at"), "inspection_lot_number")
    version = F.struct(CHANGE_COLUMN, "mittelwert", "sollwert", "toleranzun", "toleranzob")
    known = change_stamp(CHANGE_COLUMN) <= F.col("decided_at")
    measured = rows.groupBy("inspection_lot_number", "merknr").agg(F.max(version).alias("now"), F.max(F.when(known, version)).alias("then"))
    verdict = lambda at: in_spec(f"{at}.mittelwert", f"{at}.toleranzun", f"{at}.toleranzob")
    counts = measured.groupBy("inspection_lot_number").agg(
        F.count("then").alias("known_results"),
        F.count_if(~verdict("then")).alias("known_out_of_spec"),
        F.count("now").alias("final_results"),
        F.count_if(~verdict("now")).alias("final_out_of_spec"),
        F.count_if(F.col("then").isNotNull() & ~verdict("then").eqNullSafe(verdict("now"))).alias("changed_verdicts"),
    )
    total = lambda c: F.coalesce(c, F.lit(0).cast("bigint"))
    if_dated = lambda c: F.when(F.col("decided_at").isNotNull(), total(c)).alias(c)
    return decided.join(counts, "inspection_lot_number", "left").select(
        "inspection_lot_number",
        "is_accepted",
        "decided_at",
        if_dated("known_results"),
        if_dated("known_out_of_spec"),
        total("final_results").alias("final_results"),
        total("final_out_of_spec").alias("final_out_of_spec"),
        if_dated("changed_verdicts"),
    )
