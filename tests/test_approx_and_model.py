"""Approximate statistics stay within their error bounds; the rejection model ranks lots well."""

from __future__ import annotations

from pyspark.sql import functions as F

from inspectra import jobs
from inspectra.plans.star import StarSchema
from inspectra.sources.feeds import Sources


def _within_rank(values: list, value, q: float, slack: float) -> bool:
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(n * (q - slack) <= r <= n * (q + slack) + 1 for r in ranks)


def test_distinct_lots_estimate_within_five_percent(spark, medium):
    got = {r.merknr: r.lots_estimate for r in jobs.approx_lots_per_characteristic(spark, medium).collect()}
    raw = Sources(spark, medium)["sap_qamr"]
    exact = {
        r.m: r.n
        for r in raw.groupBy(F.trim("merknr").alias("m")).agg(F.count_distinct(F.trim("prueflos")).alias("n")).collect()
    }
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, k


def test_measurement_quantiles_within_rank_error(spark, medium):
    got = jobs.approx_measurement_quantiles(spark, medium).collect()
    res = StarSchema(Sources(spark, medium)).inspection_result.filter("measured_value is not null")
    values = {}
    for r in res.select("characteristic_code", "measured_value").collect():
        values.setdefault(r.characteristic_code, []).append(r.measured_value)
    for r in got:
        vs = sorted(values[r.characteristic_code])
        assert r.n == len(vs)
        for q, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            assert _within_rank(vs, v, q, 0.005), (r.characteristic_code, q)


def test_cycle_time_quantiles_within_rank_error(spark, medium):
    got = jobs.approx_cycle_time_quantiles(spark, medium).collect()
    fact = StarSchema(Sources(spark, medium)).fct_inspection_lot_lifecycle.filter("days_to_decision is not null")
    values = {}
    for r in fact.select("material_number", "days_to_decision").collect():
        values.setdefault(r.material_number, []).append(r.days_to_decision)
    assert {r.material_number for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.material_number])
        assert r.n == len(vs)
        assert _within_rank(vs, r.p50_days, 0.5, 0.01) and _within_rank(vs, r.p90_days, 0.9, 0.01)


def test_rejection_model_scores_later_lots_with_auc_above_075(spark, medium):
    scores = jobs.lot_rejection_model(spark, medium)
    dim = StarSchema(Sources(spark, medium)).dim_inspection_lot
    population = dim.filter((F.col("is_accepted") | F.col("is_rejected")) & (F.col("lot_creation_date") >= F.lit("2026-01-01").cast("date")))
    labelled = scores.join(population.select("inspection_lot_number", "is_rejected"), "inspection_lot_number").collect()
    assert len(labelled) == scores.count() == population.count()
    assert all(0.0 <= r.reject_probability <= 1.0 for r in labelled)
    pos = [r.reject_probability for r in labelled if r.is_rejected]
    neg = [r.reject_probability for r in labelled if not r.is_rejected]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.75
