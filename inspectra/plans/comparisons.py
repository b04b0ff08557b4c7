"""Comparisons between two builds: lot change sets, whole-row diffs and the pull-request diff."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame

from ..operators.compare import table_changes, table_diff
from ..sources.feeds import Sources
from ..sources.store import TableStore
from .build import HELD_BACK
from .incremental import run_time, sources_before
from .params import AS_OF
from .schemas import LOT_BUSINESS_COLUMNS
from .star import StarSchema

# Marts compared by the pull-request diff, in publishing order.
PUBLISHED_MARTS = (
    "dim_inspection_lot",
    "dim_lot_profile",
    "dim_material",
    "dim_characteristic",
    "dim_characteristic_history",
    "dim_defect_code",
    "dim_production_order",
    "fct_inspection_result",
    "fct_inspection_lot_lifecycle",
    "fct_quality_defect",
    "bridge_lot_defect_code",
    "agg_quality_kpi",
)


def lot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Inserted, updated and deleted lots between two builds, with the status on each side."""
    out = table_changes(before, after, ["inspection_lot_number"], LOT_BUSINESS_COLUMNS, carry=["lot_status"])
    return out.select("inspection_lot_number", "change_type", "lot_status_before", "lot_status_after")


def lot_table_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keyless comparison of two lot builds on their business columns."""
    return table_diff("inspection_lot", after, before, LOT_BUSINESS_COLUMNS)


def baseline_and_current(
    src: Sources, boundary: dt.date, baseline_as_of: dt.date, as_of: dt.date = AS_OF
) -> tuple[StarSchema, StarSchema]:
    """The build over the inputs delivered before ``boundary`` and the build over all inputs."""
    base = StarSchema(
        sources_before(src, boundary, valid_only=False), as_of=baseline_as_of, run_ts=run_time(baseline_as_of)
    )
    cur = StarSchema(src, as_of=as_of, run_ts=run_time(as_of))
    return base, cur


def published_diffs(store: TableStore, before_run: str, after_run: str, marts=PUBLISHED_MARTS) -> DataFrame:
    """One whole-row diff per mart between two builds that ``store`` holds, read from their stored tables.

    A table that a gate held back is compared as it was worked out.
    """

    def stored(run: str) -> dict[str, DataFrame]:
        found = store.committed(run=run)
        return {m: store.spark.read.parquet(found.get(m) or found[f"{m}{HELD_BACK}"]) for m in marts}

    before, after = stored(before_run), stored(after_run)
    return reduce(DataFrame.unionByName, [table_diff(m, after[m], before[m]) for m in marts])


def mart_diffs(baseline: StarSchema, current: StarSchema, store: TableStore, marts=PUBLISHED_MARTS) -> DataFrame:
    """One whole-row diff per mart between two builds, over all of the mart's columns.

    The entities every mart reads are first written to ``store`` for each
    build, so the twelve diffs read them instead of each rebuilding them
    from the raw feeds.  Both builds write side by side.
    """
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda build, prefix: build.publish_shared(store, prefix=prefix), (baseline, current), ("baseline_", "current_")))
    return reduce(DataFrame.unionByName, [table_diff(m, current.product(m), baseline.product(m)) for m in marts])
