"""Change sets between builds, publish gates and source freshness, checked against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from inspectra.operators.checks import enforce_contract
from inspectra.operators.monitors import source_freshness
from inspectra.plans import comparisons
from inspectra.plans.schemas import LOT_BUSINESS_COLUMNS
from inspectra.sources.feeds import Sources


def test_lot_changes_match_a_key_by_key_comparison(spark, small):
    before, after = comparisons.baseline_and_current(Sources(spark, small), dt.date(2026, 4, 1), dt.date(2026, 3, 31))
    got = sorted(
        (tuple(r) for r in comparisons.lot_changes(before.inspection_lot, after.inspection_lot).collect()),
        key=repr,
    )
    cols = ["inspection_lot_number", *[c for c in LOT_BUSINESS_COLUMNS if c != "inspection_lot_number"], "lot_status"]
    old = [r.asDict() for r in before.inspection_lot.select(*dict.fromkeys(cols)).collect()]
    new = [r.asDict() for r in after.inspection_lot.select(*dict.fromkeys(cols)).collect()]
    old_by_key = {r["inspection_lot_number"]: r for r in old if r["inspection_lot_number"] is not None}
    new_by_key = {r["inspection_lot_number"]: r for r in new if r["inspection_lot_number"] is not None}
    business = list(LOT_BUSINESS_COLUMNS)
    want = []
    for key, row in new_by_key.items():
        if key not in old_by_key:
            want.append((key, "insert", None, row["lot_status"]))
        elif any(row[c] != old_by_key[key][c] for c in business):
            want.append((key, "update", old_by_key[key]["lot_status"], row["lot_status"]))
    want += [(k, "delete", r["lot_status"], None) for k, r in old_by_key.items() if k not in new_by_key]
    # A NULL key never matches, so such rows are an insert (after) or a delete (before).
    want += [(None, "insert", None, r["lot_status"]) for r in new if r["inspection_lot_number"] is None]
    want += [(None, "delete", r["lot_status"], None) for r in old if r["inspection_lot_number"] is None]
    assert got == sorted(want, key=repr)
    assert any(t == "update" for _, t, _, _ in got)


def test_contract_gate_reports_schema_and_null_rules(spark):
    declared = T.StructType([T.StructField("k", T.StringType()), T.StructField("q", T.LongType())])
    # Made-up rows: two NULL keys and a quantity typed as int instead of bigint.
    df = spark.createDataFrame([("a", 1), (None, 2), (None, None)], "k string, q int")
    got = sorted(tuple(r) for r in enforce_contract(df, declared, ["k", "q"]).collect())
    assert got == [("not_null:k", 2), ("not_null:q", 1), ("schema", 0)]
    ok = spark.createDataFrame([("a", 1)], "k string, q bigint")
    assert enforce_contract(ok, declared, ["k", "q"]).collect() == []


def test_freshness_status_by_age(spark):
    now = dt.datetime(2026, 7, 1, 6, 0, 0)

    def feed(*stamps):
        return spark.createDataFrame([(s,) for s in stamps], "glchangetime string")

    # Made-up change stamps: 6 h, 18 h and 54 h old, and one feed with no parseable stamp.
    feeds = {
        "fresh": feed("20260630120000.000000000", "20260701000000.000000000", None),
        "late": feed("20260630120000.000000000"),
        "stale": feed("20260629000000.000000000", "2026-06-30"),
        "broken": feed("junk", None),
    }
    got = {r.feed: (r.age_hours, r.status) for r in source_freshness(feeds, now).collect()}
    assert got["fresh"] == (pytest.approx(6.0), "pass")
    assert got["late"] == (pytest.approx(18.0), "warn")
    assert got["stale"] == (pytest.approx(54.0), "error")
    assert got["broken"] == (None, "error")


@pytest.mark.parametrize("name", ["sap_qals", "sap_qave", "sap_qamr", "sap_qmel", "sap_qmfe", "sap_qpct", "qm_characteristic"])
def test_csv_feed_round_trip(spark, odd, tmp_path, name):
    from inspectra.sources.feeds import load_feed, read_table

    table = read_table(spark, odd, name)
    path = str(tmp_path / name)
    (
        table.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    loaded = load_feed(spark, path, name)
    assert loaded.schema.simpleString() == table.schema.simpleString()
    assert loaded.count() == table.count()
    assert loaded.exceptAll(table).count() == 0 and table.exceptAll(loaded).count() == 0


def test_suite_report_matches_stored_and_recomputed_failures(spark, odd, tmp_path):
    from inspectra.plans import quality_checks as qc
    from inspectra.plans.star import StarSchema
    from inspectra.sources.store import TableStore

    suite = qc.declared_suite(StarSchema(Sources(spark, odd)))
    report = {r.check_name: r for r in qc.run_suite(TableStore(spark, str(tmp_path / "suite")), suite).collect()}
    assert sorted(report) == sorted(c.name for c in suite)
    assert any(r.failing_rows > 0 for r in report.values())
    for check in suite:
        row = report[check.name]
        assert (row.table_name, row.severity) == (check.table, check.severity)
        assert spark.read.parquet(row.failures_location).count() == row.failing_rows
        assert check.failures.count() == row.failing_rows
        expected = "pass" if row.failing_rows == 0 else ("warn" if check.severity == "warn" else "fail")
        assert row.status == expected, check.name
