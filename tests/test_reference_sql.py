"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from inspectra import jobs
from inspectra.plans.oracle import oracle_queries

from conftest import assert_same_rows

QUERIES = sorted(oracle_queries())


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def duck_small(small):
    return _duck(small)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return _duck(odd)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, small, duck_small, name):
    df = getattr(jobs, name)(spark, small)
    want = duck_small.execute(oracle_queries()[name])
    assert df.columns == [d[0] for d in want.description]
    assert_same_rows(df.collect(), want.fetchall())


ODD_QUERIES = [
    "stg_inspection_lot", "stg_inspection_result", "inspection_lot", "defect", "material",
    "dim_inspection_lot", "fct_inspection_result", "fct_inspection_lot_lifecycle", "bridge_lot_defect_code",
    "agg_quality_kpi", "defect_pareto_by_order", "material_quality_scorecard", "check_decision_totals",
    "quality_trend_weekly", "defect_pareto_by_material", "characteristic_capability",
    "characteristic_drift_monthly", "inspection_backlog_daily", "out_of_spec_defect_links",
    "metrics_by_any_dimensions", "decision_evidence", "cycle_time_quantiles_by_period", "feed_row_reconciliation",
    "suspect_lots",
]
