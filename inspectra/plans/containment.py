"""What an out-of-spec measurement puts under suspicion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROCESS = ["material_number", "plant"]


def suspect_lots(fact: DataFrame, dim_lot: DataFrame) -> DataFrame:
    """Per out-of-spec result, the lots made since the same process last measured good.

    A process is one characteristic of a material in a plant.  Suspect are the lots of that material and
    plant created after its last good day and up to the day of the result, measured or not, without those
    that measured good.  Without a known material or plant, only the result's own lot is.

    Lots and verdicts are first added up per day, so that windows hold one row per day however many lots a
    material has.  A result is dated by its lot's creation, so lots that measured good after the last good day are all of
    the result's own day, and the rest is the difference of two running totals.
    """
    quantity = F.coalesce("lot_quantity", F.lit(0))
    lots = dim_lot.select("inspection_lot_number", *PROCESS, quantity.alias("quantity"), F.col("lot_creation_date").alias("day"))
    so_far = Window.partitionBy(*PROCESS).orderBy("day")
    days = lots.dropna(subset=PROCESS).groupBy(*PROCESS, "day").agg(F.count("*").alias("lots"), F.sum("quantity").alias("quantity"))
    totals = days.select(*PROCESS, "day", F.struct(F.sum("lots").over(so_far).alias("lots"), F.sum("quantity").over(so_far).alias("quantity")).alias("total"))

    verdicts = fact.where("is_in_spec is not null").select("inspection_lot_number", "characteristic_code", "is_in_spec")
    verdicts = verdicts.join(lots, "inspection_lot_number")
    process = [*PROCESS, "characteristic_code"]
    good = F.col("is_in_spec")
    by_day = verdicts.dropna(subset=process).groupBy(*process, "day").agg(
        F.count_if(good).alias("good_lots"), F.coalesce(F.sum(F.when(good, F.col("quantity"))), F.lit(0)).alias("good_quantity"), F.count_if(~good).alias("bad")
    )
    earlier = Window.partitionBy(*process).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = by_day.withColumn("last_good_date", F.max(F.when(F.col("good_lots") > 0, F.col("day"))).over(earlier)).where("bad > 0")
    before = totals.select(*PROCESS, F.col("day").alias("last_good_date"), F.col("total").alias("before"))
    by_day = by_day.join(totals, [*PROCESS, "day"]).join(before, [*PROCESS, "last_good_date"], "left")
    since = lambda c: F.col(f"total.{c}") - F.coalesce(f"before.{c}", F.lit(0)) - F.col(f"good_{c}")
    by_day = by_day.select(*process, "day", "last_good_date", since("lots").alias("suspect_lots"), since("quantity").alias("suspect_quantity"))

    return verdicts.where(~good).join(by_day, [*process, "day"], "left").select(
        "inspection_lot_number",
        "characteristic_code",
        *PROCESS,
        F.col("day").alias("inspection_date"),
        "last_good_date",
        F.coalesce("suspect_lots", F.lit(1)).cast("bigint").alias("suspect_lots"),
        F.coalesce("suspect_quantity", "quantity").cast("bigint").alias("suspect_quantity"),
    )
