"""Products are written, checked and read back; tables of two nights are compared as stored."""

from __future__ import annotations

import datetime as dt

from inspectra import jobs
from inspectra.plans import build
from inspectra.plans.comparisons import published_diffs
from inspectra.plans.schemas import declared
from inspectra.sources.store import TableStore, work_folder

from conftest import rows_of


def kpi_rows(spark, *materials):
    """One row per (material, decided, accepted, rejected); other columns are NULL."""
    schema = declared("agg_quality_kpi")
    given = ("material_number", "lots_decided", "lots_accepted", "lots_rejected")
    return spark.createDataFrame([tuple(dict(zip(given, m)).get(c) for c in schema.names) for m in materials], schema)


def test_kpi_gate(spark):
    store = TableStore(spark, work_folder(spark, "t-gate"))
    good = kpi_rows(spark, ("M1", 3, 2, 1))
    written, rules = build.publish_product(store, "agg_quality_kpi", good)
    assert rules is None and rows_of(store.read("agg_quality_kpi").collect()) == rows_of(written.collect())
    bad = kpi_rows(spark, ("M1", 3, 2, 1), (None, 1, 1, 0), ("M2", 5, 2, 1))
    written, rules = build.publish_product(store, "agg_quality_kpi", bad)
    assert written.count() == 3
    assert {(r.rule, r.failing_rows) for r in rules.collect()} == {("not_null:material_number", 1), ("decision_totals", 1)}
    assert store.read("agg_quality_kpi").count() == 1  # the version before stays


def test_diff_of_stored_builds(spark):
    store = TableStore(spark, work_folder(spark, "t-diff"))
    store.run = build.run_name(dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 23))
    first = store.run
    build.publish_product(store, "agg_quality_kpi", kpi_rows(spark, ("M1", 3, 2, 1), ("M1", 3, 2, 1), ("M2", 1, 1, 0)))
    store.run = build.run_name(dt.date(2026, 1, 2), dt.datetime(2026, 1, 2, 23))
    build.publish_product(store, "agg_quality_kpi", kpi_rows(spark, ("M1", 3, 2, 1), (None, 1, 1, 0)))
    (row,) = published_diffs(store, first, store.run, ["agg_quality_kpi"]).collect()
    assert tuple(row) == ("agg_quality_kpi", "changed", 3, 2, 1, 1, -1)


def test_busy_fact_is_read_from_its_published_files(spark, small):
    fact = jobs.fct_inspection_result(spark, small)
    assert fact.inputFiles() and all("/fct_inspection_result/v-" in f for f in fact.inputFiles())
    assert fact.schema.simpleString() == declared("fct_inspection_result").simpleString()
