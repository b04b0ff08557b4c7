"""Column functions: surrogate keys, stamp and date decoding, exact rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from inspectra.functions.keys import surrogate_key
from inspectra.functions.quality import in_spec, ppm, rounded_ratio
from inspectra.functions.times import change_stamp, feed_date, feed_datetime


def test_surrogate_key_vectors(spark):
    df = spark.range(1).select(
        surrogate_key(F.lit(" abc ")).alias("a"),
        surrogate_key(F.lit(None).cast("string")).alias("b"),
        surrogate_key(F.lit("a"), F.lit(None).cast("string")).alias("c"),
        surrogate_key(F.lit("100000001")).alias("d"),
        surrogate_key(F.lit("C10"), F.lit(1)).alias("e"),
        surrogate_key(F.lit("DIM"), F.lit("D100")).alias("f"),
        surrogate_key(F.lit("04"), F.lit("ACCEPTED"), F.lit("A"), F.lit(True), F.lit(True), F.lit(False)).alias("g"),
        surrogate_key(F.lit("a1")).alias("lower"),
        surrogate_key(F.lit(" A1")).alias("upper"),
    )
    r = df.first()
    assert int(r.a) == 10389731577991990351
    assert int(r.b) == 4693966493933314948
    assert int(r.c) == 2508938876013237617
    assert int(r.d) == 15464573877851163886
    assert int(r.e) == 9906596014402422619
    assert int(r.f) == 11792220464521540012
    assert int(r.g) == 16918068413776495917
    assert r.lower == r.upper


def test_change_stamp_decoding(spark):
    cases = [
        ("20250320093000.123456789", dt.datetime(2025, 3, 20, 9, 30, 0, 123456)),
        ("20250320093000", None),
        ("bad", None),
        (None, None),
        (" 20250320093000.123456789", None),
        ("20250230093000.000000000", None),
        ("20250320250000.000000000", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = dict(df.select("s", change_stamp("s").alias("t")).collect())
    for text, want in cases:
        assert got[text] == want, text


def test_feed_dates(spark):
    df = spark.createDataFrame([("20250230",), ("00000000",), ("20250301",), (None,), (" 20250301",), ("2025031",)], "s string")
    got = dict(df.select("s", feed_date("s").alias("d")).collect())
    assert got["20250301"] == dt.date(2025, 3, 1)
    assert got["20250230"] is None and got["00000000"] is None and got[None] is None
    assert got[" 20250301"] is None and got["2025031"] is None


def test_feed_datetime_pads_time(spark):
    df = spark.createDataFrame([("20250320", "93000"), ("20250320", None), ("20250230", "93000")], "d string, t string")
    got = [r.x for r in df.select(feed_datetime("d", "t").alias("x")).collect()]
    assert got == [dt.datetime(2025, 3, 20, 9, 30), dt.datetime(2025, 3, 20), None]


def test_exact_half_up_rounding(spark):
    df = spark.createDataFrame([(57, 800), (1, 3), (2, 3), (0, 0), (5, -1), (10, 200000)], "n long, d long")
    got = [r.x for r in df.select(rounded_ratio("n", "d", 4).alias("x")).collect()]
    assert got == [0.0713, 0.3333, 0.6667, None, None, 0.0001]
    assert df.select(ppm(F.lit(19), F.lit(420)).alias("p")).first().p == 45238.1


def test_in_spec_three_valued(spark):
    df = spark.createDataFrame([(2.0, 1.0, 2.0), (None, 1.0, 2.0), (3.0, None, 2.0), (1.5, None, 2.0)], "v double, lo double, hi double")
    got = [r.x for r in df.select(in_spec("v", "lo", "hi").alias("x")).collect()]
    assert got == [True, None, False, None]


def test_period_bounds_agree_with_spark_buckets(spark):
    import datetime as dt

    from inspectra.plans.analyses import _period_of
    from inspectra.plans.metrics import GRAINS, time_bucket

    days = [dt.date(2024, 1, 1), dt.date(2024, 2, 29), dt.date(2025, 12, 31), dt.date(2026, 6, 30), dt.date(2027, 1, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for grain in GRAINS:
        got = [r[0] for r in df.select(time_bucket("d", grain)).collect()]
        assert got == [_period_of(d, grain) for d in days], grain
