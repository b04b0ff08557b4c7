"""Distributed global ranking equals a single-partition window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from inspectra.operators.ranking import global_rank, pareto


def test_global_rank_matches_single_window(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("k"), (F.col("id") % 13).alias("q")
    ).groupBy("k").agg(F.sum("q").alias("quantity"))
    order = [F.col("quantity").desc(), F.col("k").asc_nulls_first()]
    got = {r.k: (r.rank, r._running) for r in global_rank(df, order, "quantity").collect()}
    w = Window.orderBy(*order)
    want = {
        r.k: (r.rank, r.run)
        for r in df.select("k", F.row_number().over(w).alias("rank"), F.sum("quantity").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run")).collect()
    }
    assert got == want


def test_pareto_shares_and_null_key_first(spark):
    df = spark.createDataFrame([(None, 5), ("a", 5), ("b", 10), ("c", 0)], "k string, quantity long")
    rows = sorted(pareto(df, ["k"]).collect(), key=lambda r: r["rank"])
    assert [r.k for r in rows] == ["b", None, "a", "c"]
    assert rows[-1].cumulative_share == 1.0
    assert [r.share for r in rows] == [0.5, 0.25, 0.25, 0.0]


def test_pareto_zero_total_gives_null_shares(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0)], "k string, quantity long")
    rows = pareto(df, ["k"]).collect()
    assert all(r.share is None and r.cumulative_share is None for r in rows)
    assert sorted(r["rank"] for r in rows) == [1, 2]
