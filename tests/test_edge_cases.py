"""Semantics that are easy to get wrong, each on a few made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from inspectra.functions.keys import surrogate_key
from inspectra.plans import dimensions, entities, facts, staging
from inspectra.sources.feeds import ALL_SCHEMAS


def _df(spark, name, rows):
    return spark.createDataFrame(rows, ALL_SCHEMAS[name])


def test_dedup_stamp_text_order_nulls_and_ties(spark):
    # Made-up change rows for one lot each: a NULL stamp loses, the ninth digit decides,
    # a malformed stamp that sorts last as text wins and decodes to NULL, padded keys merge.
    rows = [
        ("L1", "M", "P", 1, "04", "20250101", None, "20250101093000.000000001"),
        ("L1 ", "M", "P", 2, "04", "20250101", None, "20250101093000.000000002"),
        ("L1", "M", "P", 3, "04", "20250101", None, None),
        ("L2", "M", "P", 1, "04", "20250101", None, "20250101093000.000000000"),
        ("L2", "M", "P", 9, "04", "20250101", None, "bad"),
        ("L3", "M", "P", 5, "04", "20250101", None, "20250101093000.000000000"),
        ("L3", "M", "P", 5, "04", "20250101", None, "20250101093000.000000000"),
        ("L3", "M", "P", 7, "04", "20250101", None, "20250101093000.000000000"),
    ]
    got = {r.prueflos: r for r in staging.stg_inspection_lot(_df(spark, "sap_qals", rows)).collect()}
    assert got["L1"].losmenge == 2 and got["L1"].sync_datetime == dt.datetime(2025, 1, 1, 9, 30)
    assert got["L2"].losmenge == 9 and got["L2"].sync_datetime is None
    assert got["L3"].losmenge == 7
    assert len(got) == 3


def _lots(spark, lots, decisions):
    return entities.inspection_lot(
        staging.stg_inspection_lot(_df(spark, "sap_qals", lots)),
        staging.stg_usage_decision(_df(spark, "sap_qave", decisions)),
    )


def test_status_flags_and_perimeter_bounds(spark):
    s = "20250101093000.000000000"
    lots = [
        ("A", "M", "P", 1, "04", "20230630", None, s),  # exactly three years before the as-of date
        ("B", "M", "P", 1, "04", "20230629", None, s),  # one day earlier
        ("C", "M", "P", 1, "04", "00000000", None, s),
        ("D", "M", "P", 1, "04", "20260701", None, s),  # after the as-of date: kept
        ("E", "M", "P", 1, "4", "20250101", None, s),
    ]
    decisions = [("A", "X", 1, "20250101", s), ("D", "A", 1, "20260702", s)]
    lot = _lots(spark, lots, decisions)
    flags = {r.inspection_lot_number: (r.lot_status, r.is_decision_made, r.is_accepted, r.is_rejected) for r in lot.collect()}
    assert flags["A"] == ("UNKNOWN", True, False, False)
    assert flags["B"] == ("IN_INSPECTION", False, False, False)
    dim = dimensions.dim_inspection_lot(lot, dt.date(2026, 6, 30))
    assert sorted(r.inspection_lot_number for r in dim.collect()) == ["A", "D"]


def test_uncatalogued_code_and_zero_totals(spark):
    s = "20250101093000.000000000"
    lot = _lots(spark, [("L", "M", "P", 10, "04", "20250101", None, s), ("Z", "M", "P", 10, "04", "20250101", None, s)], [])
    dim = dimensions.dim_inspection_lot(lot)
    items = _df(spark, "sap_qmfe", [("N1", 1, "Z999", "VIS", 4, s), ("N1", 2, "D1", "vis", 1, s), ("N2", 1, "D1", "VIS", 0, s)])
    notes = _df(spark, "sap_qmel", [("N1", "L", None, "Q", "20250101", s), ("N2", "Z", None, "Q", "20250101", s)])
    codes = _df(spark, "sap_qpct", [("VIS", "D1", "Scratch", s)])
    stg_codes = staging.stg_defect_code(codes)
    d = entities.defect(staging.stg_defect_item(items), staging.stg_notification(notes), stg_codes)
    orders = dimensions.dim_production_order(staging.stg_production_order(_df(spark, "production_order", [])))
    fct = facts.fct_quality_defect(d, dim, dimensions.dim_defect_code(stg_codes), orders).collect()
    keyed = {(r.code_group, r.defect_code): r.defect_code_sid for r in fct}
    assert keyed[("VIS", "Z999")] is None and keyed[("vis", "D1")] is None and keyed[("VIS", "D1")] is not None
    bridge = facts.bridge_lot_defect_code(d, dim).collect()
    orphan = spark.range(1).select(surrogate_key(F.lit("VIS"), F.lit("Z999")).alias("k")).first().k
    assert orphan in {r.defect_code_sid for r in bridge}
    assert {r.allocation_factor for r in bridge if r.defect_quantity == 0} == {None}
    assert len({r.defect_code_sid for r in bridge if r.defect_code_sid != orphan}) == 1  # 'vis' and 'VIS' share a key


def test_two_families_and_none(spark):
    s = "20250101093000.000000000"
    lot = _lots(spark, [("L1", "M1", "P", 1, "04", "20250101", None, s), ("L2", "M2", "P", 1, "04", "20250101", None, s), ("L3", None, "P", 1, "04", "20250101", None, s)], [])
    orders = _df(
        spark,
        "production_order",
        [("O1", "M1", "F1", "P", None, 1, dt.datetime(2025, 1, 1)), ("O2", "M1", "F2", "P", None, 1, dt.datetime(2025, 1, 1)), ("O3", None, "F9", "P", None, 1, dt.datetime(2025, 1, 1))],
    )
    got = sorted((r.material_number or "", r.product_family) for r in entities.material(lot, staging.stg_production_order(orders)).collect())
    assert got == [("", "UNASSIGNED"), ("M1", "F1"), ("M1", "F2"), ("M2", "UNASSIGNED")]


def test_time_spine_has_1096_days(spark):
    spine = dimensions.time_spine(spark, dt.date(2024, 1, 1), dt.date(2027, 1, 1))
    assert spine.count() == 1096


def test_capability_one_sided_limits_and_no_spread(spark):
    from inspectra.plans.analyses import characteristic_capability

    # Made-up measurements; expected values worked out by hand.
    rows = [
        ("A", 1.0, 0.0, 6.0), ("A", 2.0, 0.0, 6.0), ("A", 3.0, 0.0, 6.0), ("A", None, 0.0, 6.0),
        ("B", 5.0, 0.0, 10.0), ("B", 5.0, 0.0, 10.0),
        ("C", 1.0, None, 5.0), ("C", 3.0, None, 5.0),
        ("D", 4.0, 1.0, None),
        ("E", None, 1.0, 2.0),
    ]
    df = spark.createDataFrame(
        rows,
        "characteristic_code string, measured_value double, current_lower_spec_limit double, "
        "current_upper_spec_limit double",
    )
    got = {r.characteristic_code: r for r in characteristic_capability(df).collect()}
    assert sorted(got) == ["A", "B", "C", "D"]
    a = got["A"]
    assert (a.results, a.mean_value, a.stddev_value) == (3, 2.0, 1.0)
    assert a.cp == 1.0 and abs(a.cpk - 2.0 / 3.0) < 1e-12
    assert got["B"].stddev_value == 0.0 and got["B"].cp is None and got["B"].cpk is None
    c = got["C"]
    assert c.cp is None and abs(c.cpk - 3.0 / (3.0 * 2.0**0.5)) < 1e-12
    assert got["D"].stddev_value is None and got["D"].cpk is None


def test_missing_orders_are_spread_and_match_nothing(spark):
    from inspectra.operators.joins import spread_nulls

    rows = spark.createDataFrame([(None, "1"), (None, "2"), (None, None), ("A", "3"), ("B", "4")], "k string, own string")
    # made-up orders, one named like a filled-in key
    orders = spark.createDataFrame([("A",), ("no key 1",), (None,)], "o string")
    got = rows.join(orders, rows.k.isNotNull() & (spread_nulls("k", "own") == orders.o), "left").collect()
    assert sorted((r.own or "", r.o) for r in got) == [("", None), ("1", None), ("2", None), ("3", "A"), ("4", None)]


def test_one_busy_date_fills_several_files(spark, tmp_path):
    from inspectra.sources.store import TableStore

    df = spark.range(20_000).select(F.lit("2026-01-05").alias("day"), F.col("id").cast("string").alias("lot"))
    table = TableStore(spark, str(tmp_path)).publish(df, "t", layout_by=["day", "lot"], partitions=4)
    assert table.count() == 20_000 and len(table.inputFiles()) > 1
