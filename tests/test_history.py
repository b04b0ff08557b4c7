"""Snapshots: the one-pass replays equal running the snapshot operators night by night."""

from __future__ import annotations

import datetime as dt
from inspectra.sources.feeds import FEED_SCHEMAS, CONSUMED_SCHEMAS, Sources


def _made_up_master(spark):
    # Made-up specification changes for the test: a limit change, a name-only change, repeats and bad stamps.
    rows = [
        ("C1", "len", 10.0, 9.0, 11.0, "mm", "20250101080000.000000000"),
        ("C1", "len", 10.0, 9.0, 11.0, "mm", "20250101080000.000000000"),
        ("C1", "length", 10.0, 9.0, 11.0, "mm", "20250103080000.000000000"),
        ("C1", "length", 10.0, 9.5, 11.0, "mm", "20250105080000.000000000"),
        ("C1", "length", 10.0, 9.0, 11.0, "mm", "20250105090000.000000000"),
        (" C2", "wid", 5.0, None, 6.0, "mm", "20250102080000.000000000"),
        ("C2", "wid", 5.0, 4.0, 6.0, "mm", "20250104080000.000000000"),
        ("C2", "wid", 5.0, 4.0, 6.0, "cm", "20250106080000.000000000"),
        ("C3", "x", 1.0, 0.0, 2.0, "g", "bad"),
        ("C3", "x", 1.0, 0.0, 2.0, "g", None),
        ("C4", "y", 1.0, 0.0, 2.0, "g", "20250106080000.000000001"),
        ("C4", "y", 1.0, 0.0, 3.0, "g", "20250106080000.000000000"),
    ]
    return spark.createDataFrame(rows, FEED_SCHEMAS["qm_characteristic"])


def _made_up_orders(spark):
    # Made-up order changes for the test: two changes on one day, identical repeats, a later correction.
    t = lambda s: dt.datetime.fromisoformat(s)
    rows = [
        ("PO1", "M1", "F1", "P1", dt.date(2025, 1, 1), 10, t("2025-01-01 08:00:00")),
        ("PO1", "M1", "F1", "P1", dt.date(2025, 1, 1), 10, t("2025-01-01 08:00:00")),
        ("PO1", "M1", "F1", "P1", dt.date(2025, 1, 1), 12, t("2025-01-01 17:00:00")),
        ("PO1", "M1", "F1", "P1", dt.date(2025, 1, 1), 15, t("2025-01-04 09:00:00")),
        ("PO2", "M2", None, "P1", dt.date(2025, 1, 2), 7, t("2025-01-02 10:00:00")),
        ("PO2", "M2", "F2", "P1", dt.date(2025, 1, 2), 7, t("2025-01-05 10:00:00")),
        (" PO3", "M3", "F3", "P2", dt.date(2025, 1, 3), 1, t("2025-01-03 10:00:00")),
    ]
    return spark.createDataFrame(rows, CONSUMED_SCHEMAS["production_order"])


def test_mart_diff_counts_match_a_row_by_row_comparison(spark, small, tmp_path):
    from inspectra.plans import comparisons
    from inspectra.plans.params import AS_OF
    from inspectra.sources.store import TableStore

    boundary, baseline_as_of = dt.date(2026, 3, 1), dt.date(2026, 2, 28)
    src = Sources(spark, small)
    before, after = comparisons.baseline_and_current(src, boundary, baseline_as_of)
    got = {r.model: r for r in comparisons.mart_diffs(before, after, TableStore(spark, str(tmp_path / "store"))).collect()}
    assert list(got) == list(comparisons.PUBLISHED_MARTS)
    # Rebuild both sides lazily and compare whole rows by membership.
    fresh_before, fresh_after = comparisons.baseline_and_current(src, boundary, baseline_as_of, AS_OF)
    for mart in ("dim_defect_code", "fct_quality_defect", "agg_quality_kpi", "fct_inspection_lot_lifecycle"):
        old = [tuple(r) for r in fresh_before.product(mart).collect()]
        new = [tuple(r) for r in fresh_after.product(mart).collect()]
        old_set, new_set = set(old), set(new)
        row = got[mart]
        assert (row.rows_before, row.rows_after) == (len(old), len(new))
        assert row.added_or_changed == sum(1 for r in new if r not in old_set)
        assert row.removed_or_changed == sum(1 for r in old if r not in new_set)
