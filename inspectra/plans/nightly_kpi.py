"""The per-material KPI table kept up from what changed, night by night.

Two tables are stored after each night: what every lot adds to the KPIs of its material, and
the KPI table.  The next night works out anew only the lots that the
delivered rows touch, and writes only these, beside the files of the nights before.  It takes from the
sums what these lots counted before, and what lots that leave the perimeter counted, and adds what they count now.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import date_lit, stamp_text_before
from ..operators.dedup import latest_per_key
from ..sources.feeds import CHANGE_COLUMN, Sources
from ..sources.store import TableStore
from .facts import KPI_SUMS, kpi_rates, kpi_sums, lot_measures
from .incremental import LOT_KEYS, delivered_before, run_time
from .params import PERIMETER_MONTHS
from .star import StarSchema

FEEDS = ("sap_qals", "sap_qave", "sap_qamr", "sap_qmel", "sap_qmfe")
ONE_DAY = dt.timedelta(days=1)
# Lot numbers that are sent to all tasks, at most (some 200 MB there); more are joined by a shuffle.
MOST_SENT = 2_000_000


def perimeter_start(day: dt.date) -> Column:
    return F.add_months(date_lit(day), -PERIMETER_MONTHS)


def touched_lots(src: Sources, day: dt.date) -> DataFrame:
    """``lot``: numbers of all lots that rows delivered on ``day`` may change; one may be NULL.

    A changed notification or defect item touches every lot that any version of its notification names,
    so a notification that moves to another lot is taken from the one and added to the other.
    """
    new = {feed: src[feed].where(~stamp_text_before(CHANGE_COLUMN, day)) for feed in FEEDS}
    numbers = [new[feed].select(F.trim("qmnum").alias("qmnum")) for feed in ("sap_qmel", "sap_qmfe")]
    notified = src["sap_qmel"].select(F.trim("qmnum").alias("qmnum"), F.trim("prueflos").alias("lot"))
    notified = notified.join(numbers[0].union(numbers[1]).distinct(), "qmnum", "left_semi").select("lot")
    lots = [new[feed].select(F.trim("prueflos").alias("lot")) for feed in ("sap_qals", "sap_qave", "sap_qamr")]
    return reduce(DataFrame.union, lots, notified).distinct()


def rows_of_lots(src: Sources, lots: DataFrame) -> Sources:
    """The inputs with only the rows that measures of ``lots`` depend on."""
    of_lots = lambda feed: src[feed].join(lots, F.trim("prueflos") == F.col("lot"), "left_semi")
    numbers = of_lots("sap_qmel").select(F.trim("qmnum").alias("number")).distinct()
    of_numbers = lambda feed: src[feed].join(numbers, F.trim("qmnum") == F.col("number"), "left_semi")
    headers = src["sap_qals"].join(lots, F.trim("prueflos").eqNullSafe(F.col("lot")), "left_semi")
    return src.replace(
        sap_qals=headers, sap_qave=of_lots("sap_qave"), sap_qamr=of_lots("sap_qamr"), sap_qmel=of_numbers("sap_qmel"), sap_qmfe=of_numbers("sap_qmfe")
    )


def measured(src: Sources, day: dt.date) -> DataFrame:
    star = StarSchema(src, as_of=day, run_ts=run_time(day))
    items = star.stg_defect_item.join(star.stg_notification.select("qmnum", "prueflos"), "qmnum")
    defects = items.select(F.col("prueflos").alias("inspection_lot_number"), F.col("anzfehler").alias("defect_quantity"))
    return lot_measures(star.dim_inspection_lot, star.inspection_result, defects)


def delivered_by(src: Sources, day: dt.date) -> Sources:
    """The inputs as delivered by the end of ``day``."""
    return src.replace(**{feed: delivered_before(src[feed], day + ONE_DAY, valid_only=False) for feed in FEEDS})


def rows_that_change(store: TableStore, src: Sources, first_day: dt.date, last_day: dt.date) -> Sources:
    """The inputs with only the rows that the nights from ``first_day`` to ``last_day`` need: those of all lots they touch.

    They are written to ``store``, so that the whole feeds are read once and not again every night.
    """
    delivered = delivered_by(src, last_day)
    lots = store.write(touched_lots(delivered, first_day), "changing_lots")[0]
    rows = rows_of_lots(delivered, F.broadcast(lots) if lots.count() <= MOST_SENT else lots)
    return src.replace(**{feed: store.write(rows[feed], f"changing_{feed}")[0] for feed in FEEDS})


def next_night(
    store: TableStore, src: Sources, day: dt.date, first_day: dt.date, lots_before: str, kpi_before: DataFrame
) -> DataFrame:
    """The sums per material after ``day``, from the state of the night before; the lot measures are stored.

    ``src`` holds what had been delivered by the end of ``day``, at least of the lots that ``day`` touches.
    Measures stored after ``first_day`` replace earlier ones of the same lot.
    """
    lots = store.write(touched_lots(src, day), "touched_lots")[0]
    fresh = measured(rows_of_lots(src, lots), day).alias("f")
    # A touched lot outside the perimeter stays as a row without date that counts 0, so that nothing need be deleted.
    zero = F.lit(0).cast("bigint")
    batch = lots.join(fresh, F.col("lot").eqNullSafe(F.col("f.inspection_lot_number")), "left").select(
        F.col("lot").alias("inspection_lot_number"), "material_number", "lot_creation_date", *[F.coalesce(c, zero).alias(c) for c in KPI_SUMS]
    )
    now = store.append(batch.withColumn("night", date_lit(day)), f"kpi_lots@{day}", lots_before)

    inside, created, touched = perimeter_start(day), F.col("lot_creation_date"), F.col("touched").isNotNull()
    counted = created >= perimeter_start(day - ONE_DAY)
    marked = lots.select("lot", F.lit(True).alias("touched"))
    stored = store.load(lots_before).join(marked, F.col("inspection_lot_number").eqNullSafe(F.col("lot")), "left").drop("lot")
    concerned = stored.where(touched | (counted & (created < inside)) | (F.col("night") > date_lit(first_day)))
    gone = latest_per_key(concerned, LOT_KEYS, "night").where(counted & (touched | (created < inside)))
    gone = gone.select("material_number", *[(-F.col(c)).alias(c) for c in KPI_SUMS])
    added = now.where((F.col("night") == date_lit(day)) & (created >= inside)).select("material_number", *KPI_SUMS)
    before = kpi_before.select("material_number", *[F.coalesce(c, zero).alias(c) for c in KPI_SUMS])
    return kpi_sums(before.unionByName(gone).unionByName(added)).where("lots_total > 0")


def quality_kpi_nightly(store: TableStore, src: Sources, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """``build_date`` and the KPI table as it stood after each night from ``first_day`` to ``last_day``.

    The first night builds it in full.  Nights that ``store`` already holds are not run again,
    so a stopped run can be called again and repeating a night changes nothing.
    """
    done, nights, changing = store.committed(), [], None
    for k in range((last_day - first_day).days + 1):
        day, before = first_day + k * ONE_DAY, first_day + (k - 1) * ONE_DAY
        name = f"quality_kpi@{day}"
        if name in done:
            nights.append(store.load(done[name]))
            continue
        if k == 0:
            lots = measured(delivered_by(src, day), day).withColumn("night", date_lit(day))
            sums = kpi_sums(store.publish(lots, f"kpi_lots@{day}"))
        else:
            changing = changing or rows_that_change(store, src, day, last_day)
            sums = next_night(store, delivered_by(changing, day), day, first_day, store.location(f"kpi_lots@{before}"), nights[-1])
        table = kpi_rates(sums, "known_quantities").select(date_lit(day).alias("build_date"), "*")
        nights.append(store.publish(table, name))
    return reduce(DataFrame.unionByName, nights).drop("known_quantities")
