"""A small hand-checked scenario: eight lots of three materials, built from literal feed rows.

The rows are made up for the test.  Expected values are worked out by hand
from the definitions (as-of date 2026-06-30).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inspectra.plans import analyses
from inspectra.plans.star import StarSchema
from inspectra.sources.feeds import ALL_SCHEMAS, Sources

LOTS = [
    # lot, material, plant, quantity, type, order, created, decision, decided, C10, C20, C30
    (1, "MAT-BAG-01", "FR01", 100, "04", 1, "20250320", "A", "20250325", 302.5, 8.1, 0.8),
    (2, "MAT-BAG-02", "FR01", 60, "04", 2, "20250425", "A", "20250430", 299.6, 7.8, 1.2),
    (3, "MAT-BAG-01", "FR01", 200, "04", 3, "20260115", "R", "20260120", 304.2, 8.4, 1.1),
    (4, "MAT-WALLET-01", "TN01", 150, "04", 4, "20251201", "A", "20251205", 300.1, 8.0, 0.5),
    (5, "MAT-BAG-01", "FR01", 120, "04", 10, "20260225", "A", "20260228", 301.0, 7.6, 1.5),
    (6, "MAT-WALLET-01", "TN01", 90, "04", 11, "20260310", "R", "20260314", 299.0, 8.2, 3.5),
    (7, "MAT-BAG-01", "FR01", 100, "03", 1, "20250318", "A", "20250319", 300.2, 8.0, 0.9),
    (8, "MAT-BAG-02", "FR01", 60, "03", 2, "20250422", "A", "20250423", 300.5, 7.9, 1.0),
]
SPECS = {"C10": (300.0, 298.0, 302.0), "C20": (8.0, 7.0, 9.0), "C30": (0.0, 0.0, 2.0)}


def _stamp(day: str, plus_days: int = 0) -> str:
    d = dt.datetime.strptime(day, "%Y%m%d").date() + dt.timedelta(days=plus_days)
    return f"{d:%Y%m%d}093000.000000000"


def _lot(n: int) -> str:
    return f"10000000{n}"


def _order(m: int) -> str:
    return str(1_000_000_000 + m)


@pytest.fixture(scope="module")
def star(spark):
    frames = {}
    frames["sap_qals"] = [(_lot(n), m, p, q, t, _order(o), c, None) for n, m, p, q, t, o, c, *_ in LOTS]
    frames["sap_qals"] = [(r[0], r[1], r[2], r[3], r[4], r[6], r[5], _stamp(r[6])) for r in frames["sap_qals"]]
    frames["sap_qave"] = [(_lot(n), code, q if code == "A" else 0, dd, _stamp(dd)) for n, _, _, q, _, _, _, code, dd, *_ in LOTS]
    results = []
    for n, _, _, _, _, _, created, _, _, c10, c20, c30 in LOTS:
        stamp = _stamp(created, 2 if n <= 6 else 0)
        for code, value in (("C10", c10), ("C20", c20), ("C30", c30)):
            target, lo, hi = SPECS[code]
            results.append((_lot(n), code, value, target, lo, hi, stamp))
    frames["sap_qamr"] = results
    frames["sap_qmel"] = [
        ("N0001", _lot(3), _order(3), "Q2", "20260119", _stamp("20260119")),
        ("N0002", _lot(6), _order(11), "Q2", "20260313", _stamp("20260313")),
        ("N0003", _lot(1), _order(1), "Q2", "20250324", _stamp("20250324")),
    ]
    frames["sap_qmfe"] = [
        ("N0001", 1, "D100", "DIM", 12, _stamp("20260119")),
        ("N0001", 2, "D210", "VIS", 5, _stamp("20260119")),
        ("N0002", 1, "D220", "VIS", 8, _stamp("20260313")),
        ("N0002", 2, "D210", "VIS", 3, _stamp("20260313")),
        ("N0003", 1, "D200", "VIS", 2, _stamp("20250324")),
    ]
    cat_stamp = "20240101080000.000000000"
    frames["sap_qpct"] = [
        ("DIM", "D100", "Dimension out of tolerance", cat_stamp),
        ("VIS", "D200", "Scratch", cat_stamp),
        ("VIS", "D210", "Stain", cat_stamp),
        ("VIS", "D220", "Color deviation", cat_stamp),
        ("FUN", "D300", "Zipper failure", cat_stamp),
    ]
    frames["qm_characteristic"] = [(c, c.lower(), t, lo, hi, "mm", cat_stamp) for c, (t, lo, hi) in SPECS.items()]
    open_end = dt.date(9999, 12, 31)
    frames["qm_characteristic_history"] = [
        ("C10", 1, dt.date(2024, 1, 1), dt.date(2025, 6, 30), 300.0, 298.0, 303.0, "mm"),
        ("C10", 2, dt.date(2025, 7, 1), open_end, 300.0, 298.0, 302.0, "mm"),
        ("C20", 1, dt.date(2024, 1, 1), open_end, 8.0, 7.0, 9.0, "mm"),
        ("C30", 1, dt.date(2024, 1, 1), open_end, 0.0, 0.0, 2.0, "mm"),
    ]
    families = {"MAT-BAG-01": "BAGS", "MAT-BAG-02": "BAGS", "MAT-WALLET-01": "WALLETS"}
    orders = {}
    for _, m, p, q, _, o, c, *_ in LOTS:
        orders.setdefault(o, (_order(o), m, families[m], p, dt.datetime.strptime(c, "%Y%m%d").date(), q, dt.datetime(2025, 1, 1, 6)))
    frames["production_order"] = list(orders.values())
    frames["calendar_day"] = []
    dfs = {name: spark.createDataFrame(rows, ALL_SCHEMAS[name]) for name, rows in frames.items()}
    src = Sources(spark, "unused").replace(**dfs)
    return StarSchema(src)


def test_kpi_table(star):
    got = {r.material_number: r for r in star.agg_quality_kpi.collect()}
    bag1, bag2, wallet = got["MAT-BAG-01"], got["MAT-BAG-02"], got["MAT-WALLET-01"]
    assert (bag1.lots_total, bag1.lots_decided, bag1.lots_accepted, bag1.lots_rejected) == (3, 3, 2, 1)
    assert (bag1.first_pass_yield, bag1.reject_rate, bag1.inspected_quantity) == (0.6667, 0.3333, 420)
    assert (bag1.defect_quantity, bag1.defect_ppm, bag1.results_total, bag1.in_spec_results, bag1.in_spec_rate) == (19, 45238.1, 9, 7, 0.7778)
    assert (bag2.first_pass_yield, bag2.reject_rate, bag2.defect_ppm, bag2.in_spec_rate) == (1.0, 0.0, 0.0, 1.0)
    assert (wallet.inspected_quantity, wallet.defect_quantity, wallet.defect_ppm, wallet.in_spec_rate) == (240, 11, 45833.33, 0.8333)


def test_result_fact_verdicts(star):
    rows = star.fct_inspection_result.collect()
    assert len(rows) == 18
    assert sum(bool(r.is_in_spec) for r in rows) == 16
    assert sum(bool(r.is_in_spec_current) for r in rows) == 15
    flips = [r for r in rows if r.verdict_differs]
    assert [(r.inspection_lot_number, r.characteristic_code) for r in flips] == [(_lot(1), "C10")]
    assert flips[0].effective_upper_spec_limit == 303.0 and flips[0].current_upper_spec_limit == 302.0


def test_lifecycle_and_bridge(star):
    life = {r.inspection_lot_number: r for r in star.fct_inspection_lot_lifecycle.collect()}
    want = {1: (5, 467, 2, 1), 2: (5, 431, 0, 0), 3: (5, 166, 17, 2), 4: (4, 211, 0, 0), 5: (3, 125, 0, 0), 6: (4, 112, 11, 2)}
    assert set(life) == {_lot(n) for n in want}
    for n, (days, age, qty, lines) in want.items():
        r = life[_lot(n)]
        assert (r.days_to_decision, r.lot_age_days, r.total_defect_quantity, r.defect_line_count) == (days, age, qty, lines)
    bridge = star.bridge_lot_defect_code.collect()
    factors = sorted(round(r.allocation_factor, 6) for r in bridge)
    assert factors == sorted(round(x, 6) for x in (1.0, 12 / 17, 5 / 17, 8 / 11, 3 / 11))


def test_dimension_sizes(star):
    assert star.dim_inspection_lot.count() == 6
    assert star.dim_lot_profile.count() == 3
    hist = star.dim_characteristic_history.collect()
    assert len(hist) == 4 and sum(r.is_current for r in hist) == 3
    assert star.fct_quality_defect.count() == 5
    mats = {r.material_number: r for r in star.dim_material.collect()}
    assert len(mats) == 3 and mats["MAT-BAG-01"].first_lot_date == dt.date(2025, 3, 18)


def test_metrics_and_pareto(star):
    fact = star.fct_inspection_lot_lifecycle
    totals = fact.agg(
        F.count_if("is_accepted").alias("acc"),
        F.count_if(F.col("is_accepted") | F.col("is_rejected")).alias("dec"),
        F.sum("total_defect_quantity").alias("qty"),
    ).first()
    assert (totals.acc, totals.dec, totals.qty) == (4, 6, 30)
    by_code = {r.defect_code: r.quantity for r in analyses.defect_pareto_by_code(star.fct_quality_defect).collect()}
    assert by_code == {"D100": 12, "D210": 8, "D220": 8, "D200": 2}
    by_group = {r.code_group: (r.quantity, r["rank"]) for r in analyses.defect_pareto_by_group(star.fct_quality_defect).collect()}
    assert by_group == {"VIS": (18, 1), "DIM": (12, 2)}
    ranks = {r.defect_code: r["rank"] for r in analyses.defect_pareto_by_code(star.fct_quality_defect).collect()}
    assert ranks == {"D100": 1, "D210": 2, "D220": 3, "D200": 4}
