"""Row counts of builds over time against full builds, and what counts as an anomaly."""

from __future__ import annotations

import datetime as dt

import pytest

from inspectra.operators.monitors import judge_volumes
from inspectra.plans import monitoring
from inspectra.sources.store import TableStore, work_folder


def test_a_build_is_judged_by_the_builds_before_it(spark):
    counts = [10] * 7 + [11, 10] + [10, 12] * 4 + [40]
    df = spark.createDataFrame([("t", k, n) for k, n in enumerate(counts)], "table_name string, build int, row_count long")
    got = sorted(judge_volumes(df, build_col="build", partition_by=("table_name",)).collect(), key=lambda r: r.build)
    assert [r.baseline_mean for r in got[:7]] == [None] * 7
    assert (got[7].baseline_mean, got[7].baseline_stddev, got[7].is_anomaly) == (10.0, 0.0, True)
    assert [r.build for r in got if r.is_anomaly] == [7, 10, len(counts) - 1]


def test_published_tables_are_judged_by_run(spark):
    store = TableStore(spark, work_folder(spark, "t-volumes"))
    for k in range(8):
        store.run = f"2026-06-{k + 1:02}"
        store.publish(spark.range(5 if k < 7 else 50), "t")
    got = {r.run: r.is_anomaly for r in monitoring.published_volume_anomalies(store).collect()}
    assert [run for run, odd in got.items() if odd] == ["2026-06-08"]
