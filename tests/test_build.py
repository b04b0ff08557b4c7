"""The nightly build: a build stopped midway and resumed publishes the same tables."""

from __future__ import annotations

import datetime as dt

from inspectra.plans import build, entities
from inspectra.plans.star import StarSchema
from inspectra.sources.feeds import Sources
from inspectra.sources.store import TableStore, work_folder

from conftest import rows_of


def test_restarted_build_equals_uninterrupted_build(spark, small):
    whole_store = TableStore(spark, work_folder(spark, "t-build"))
    whole = build.nightly_build(spark, small, whole_store)
    store = TableStore(spark, work_folder(spark, "t-build-restart"))
    try:
        build.nightly_build(spark, small, store, stop_after="fct_inspection_result", half_write=True)
        raise AssertionError("the build should have stopped")
    except build.StepFailed:
        pass
    assert "fct_inspection_result" not in store.committed()
    resumed = build.nightly_build(spark, small, store)
    assert rows_of(resumed.kpi.collect()) == rows_of(whole.kpi.collect())
    a, b = whole_store.committed(), store.committed()
    assert set(a) == set(b)
    for name in a:
        if name.startswith("check__") or name == "check_report":
            continue
        left = spark.read.parquet(a[name])
        right = spark.read.parquet(b[name])
        assert rows_of(left.collect()) == rows_of(right.collect()), name


def test_next_night_merges_the_staged_results_without_the_feed(spark):
    columns = (
        "prueflos string, merknr string, mittelwert double, sollwert double, toleranzun double, toleranzob double, "
        "glchangetime string, source_system string, sync_datetime timestamp_ntz"
    )

    def staged(*rows):
        return spark.createDataFrame([(lot, "10", value, 1.0, 0.0, 2.0, None, "sap", day) for lot, value, day in rows], columns)

    may, june = dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 1)
    first = entities.inspection_result(staged(("A", 1.0, may), ("B", 1.0, may), ("C", 1.0, dt.datetime(2026, 1, 1))), may)
    star = StarSchema(Sources(spark, "/no/such/folder"), run_ts=june)
    star.use("stg_inspection_result", staged(("A", 3.0, june), ("B", 1.0, None), ("C", 9.0, dt.datetime(2026, 1, 1)), (None, 1.0, june)))
    got = {r.inspection_lot_number: r for r in build._next_state("inspection_result", {"inspection_result": first}, star).collect()}
    assert {lot: r.measured_value for lot, r in got.items()} == {"A": 3.0, "B": 1.0, "C": 1.0, None: 1.0}
    assert {lot: (r.creation_datetime, r.update_datetime) for lot, r in got.items()} == {
        "A": (may, june), "B": (may, may), "C": (may, may), None: (june, june),
    }


def test_steps_side_by_side_do_not_read_each_other():
    groups = build.independent_groups(build.STEPS, alone="fct_inspection_result")
    assert [name for group in groups for name, _ in group] == [name for name, *_ in build.STEPS]
    assert ["fct_inspection_result"] in [[name for name, _ in group] for group in groups]
    assert len(groups[0]) == 8
    for group in groups:
        assert not {name for name, _ in group} & {read for _, reads in group for read in reads}
