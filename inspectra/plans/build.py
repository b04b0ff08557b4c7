"""The nightly build: raw feeds to the published, checked star schema, restartable.

Steps run in dependency order, those that do not read each other side by side.  Each publishes one table atomically through
the build's ``TableStore`` and is then read back, so later steps read the
published table rather than recompute its lineage.  A restarted build skips
every step the commit log shows as finished and redoes a half-written one
(its version folder was never committed), so no table is duplicated or
merged twice.  A later night on the same store carries on from the tables of the
night before: lots, results and lifecycle are merged into them and the snapshots extended.  Gated tables are published only when their declared schema
and required keys hold; a blocked table also blocks the steps that read it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.checks import enforce_contract
from ..sources.feeds import FEED_SCHEMAS, Sources
from ..sources.store import TableStore
from . import history, incremental, quality_checks
from .params import AS_OF, RUN_TS
from .schemas import declared
from .star import StarSchema

# Raw inputs landed unchanged at the start of a build.
LANDED_INPUTS = (*FEED_SCHEMAS, "production_order", "calendar_day")

# (table, tables it reads, clustering columns); entity and mart order follows the lineage.
STEPS: tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...] = (
    ("stg_inspection_lot", (), ()),
    ("stg_usage_decision", (), ()),
    ("stg_inspection_result", (), ()),
    ("stg_notification", (), ()),
    ("stg_defect_item", (), ()),
    ("stg_defect_code", (), ()),
    ("stg_characteristic", (), ()),
    ("stg_production_order", (), ()),
    ("inspection_lot", ("stg_inspection_lot", "stg_usage_decision"), ()),
    ("inspection_result", ("stg_inspection_result",), ()),
    ("defect", ("stg_defect_item", "stg_notification", "stg_defect_code"), ()),
    ("material", ("inspection_lot", "stg_production_order"), ()),
    ("characteristic", ("stg_characteristic",), ()),
    ("characteristic_history", (), ()),
    ("dim_inspection_lot", ("inspection_lot",), ()),
    ("dim_inspection_lot_v1", ("dim_inspection_lot",), ()),
    ("dim_lot_profile", ("inspection_lot",), ()),
    ("dim_material", ("material",), ()),
    ("dim_characteristic", ("characteristic",), ()),
    ("dim_characteristic_history", ("characteristic_history",), ()),
    ("dim_defect_code", ("stg_defect_code",), ()),
    ("dim_production_order", ("stg_production_order",), ()),
    ("dim_calendar", (), ()),
    (
        "fct_inspection_result",
        ("inspection_result", "dim_inspection_lot", "dim_characteristic_history", "dim_characteristic"),
        ("inspection_date", "inspection_lot_number"),
    ),
    (
        "fct_inspection_lot_lifecycle",
        ("inspection_lot", "defect", "dim_production_order"),
        ("created_date", "inspection_lot_number"),
    ),
    ("fct_quality_defect", ("defect", "dim_inspection_lot", "dim_defect_code", "dim_production_order"), ()),
    ("bridge_lot_defect_code", ("defect", "dim_inspection_lot"), ()),
    ("agg_quality_kpi", ("dim_inspection_lot", "inspection_result", "defect"), ()),
)

# Publish gates: tables whose declared schema and required keys are enforced.
GATED: dict[str, tuple[str, ...]] = {
    "dim_inspection_lot": ("inspection_lot_sid", "inspection_lot_number"),
    "dim_inspection_lot_v1": ("inspection_lot_sid", "inspection_lot_number"),
    "dim_material": ("material_sid",),
    "fct_inspection_result": ("inspection_lot_sid", "characteristic_sid"),
    "bridge_lot_defect_code": ("inspection_lot_sid", "defect_code_sid"),
    "agg_quality_kpi": ("material_number",),
}

# Tables written at a time: small ones use the cores that the last tasks of a large one leave idle.
SIDE_BY_SIDE = 4

LAYOUTS = {name: layout for name, _, layout in STEPS}
# Added to the name of a table that its gate did not let through.
HELD_BACK = "@held_back"

# Tables that a later night merges into, and all that it carries on from.
MERGED = ("inspection_lot", "inspection_result", "fct_inspection_lot_lifecycle")
CARRIED_ON = (*MERGED, "characteristic_snapshot", "production_order_snapshot")


class StepFailed(RuntimeError):
    """Raised to stop a build after a step (used to exercise restarts)."""


@dataclass
class BuildResult:
    """What a build produced: the KPI rows, gate outcomes and the check report."""

    kpi: DataFrame
    store: TableStore
    blocked: dict[str, DataFrame] = field(default_factory=dict)
    checks: DataFrame | None = None


def _next_state(name: str, earlier: dict[str, DataFrame], star: StarSchema) -> DataFrame:
    """A table of this night: built anew, or merged into the earlier night's."""
    return _merged(name, earlier[name], star) if name in earlier and name in MERGED else star.product(name)


def _merged(name: str, earlier: DataFrame, star: StarSchema) -> DataFrame:
    """The earlier night's table with what has changed since."""
    if name == "inspection_lot":
        return incremental.upsert_lots(earlier, star)
    if name == "inspection_result":
        return incremental.upsert_staged_results(earlier, star.stg_inspection_result, star.run_ts)
    return incremental.upsert_lifecycle(earlier, star.product(name))


def _gate(df: DataFrame, name: str) -> DataFrame | None:
    """The violated rules of a gated table, or None when it may be published."""
    if name not in GATED:
        return None
    rules = enforce_contract(df, declared(name), GATED[name])
    if name == "agg_quality_kpi":
        rules = rules.unionByName(
            quality_checks.undivided_decisions(df).agg(F.count("*").alias("failing_rows")).where("failing_rows > 0").withColumn("rule", F.lit("decision_totals"))
        )
    return rules if rules.limit(1).count() > 0 else None


def publish_product(store: TableStore, name: str, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Write a product in its layout, check what was written and publish it.

    Returns the written table and the rules it breaks, if any.  A table that breaks a rule is kept under
    ``<name>@held_back``, with the rules under ``<name>@broken_rules``; the version published before stays the latest.
    """
    written, location = store.write(df, name, layout_by=LAYOUTS.get(name, ()))
    rules = _gate(written, name)
    if rules is None:
        store.commit(name, location, written)
        return written, None
    store.commit(f"{name}{HELD_BACK}", location, written)
    return written, store.publish(rules, f"{name}@broken_rules")


def independent_groups(
    steps: Sequence[tuple[str, tuple[str, ...], tuple[str, ...]]], alone: str | None = None
) -> list[list[tuple[str, tuple[str, ...]]]]:
    """The steps (table, tables it reads) in order, cut wherever one reads a table of its own group, and around ``alone``."""
    groups: list[list[tuple[str, tuple[str, ...]]]] = [[]]
    for name, reads, _ in steps:
        group = {other for other, _ in groups[-1]}
        if group & {alone, *reads} or (group and name == alone):
            groups.append([])
        groups[-1].append((name, reads))
    return groups


def run_name(as_of: dt.date, run_ts: dt.datetime) -> str:
    """What the commits of one night's build are marked with; later nights sort later."""
    return f"{as_of} {run_ts}"


def nightly_build(
    spark,
    tables_dir: str,
    store: TableStore,
    as_of: dt.date = AS_OF,
    run_ts: dt.datetime = RUN_TS,
    stop_after: str | None = None,
    half_write: bool = False,
    sources: Sources | None = None,
) -> BuildResult:
    """Run (or resume) the full build into ``store`` and return its KPI table.

    ``stop_after`` stops the build once that step is done (or, with
    ``half_write``, after writing that step's files without committing them),
    the way a lost driver would; calling again with the same store, date and time resumes.
    ``sources`` replaces the inputs of ``tables_dir``.
    """
    store.run = run_name(as_of, run_ts)
    done, before = store.committed(run=store.run), store.committed(before=store.run)
    earlier = {name: spark.read.parquet(before[name]) for name in CARRIED_ON if name in before}
    raw = sources or Sources(spark, tables_dir)

    def land(name: str) -> DataFrame:
        key = f"raw__{name}"
        return spark.read.parquet(done[key]) if key in done else store.publish(raw[name], key)

    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        landed = dict(zip(LANDED_INPUTS, pool.map(land, LANDED_INPUTS)))
    src = raw.replace(**landed)
    star = StarSchema(src, as_of=as_of, run_ts=run_ts)
    blocked: dict[str, DataFrame] = {}
    for group in independent_groups(STEPS, alone=stop_after):
        products = {}
        for name, reads in group:
            if name in done:
                star.use(name, spark.read.parquet(done[name]))
            elif any(r in blocked for r in reads):
                blocked[name] = blocked[next(r for r in reads if r in blocked)]
            else:
                products[name] = _next_state(name, earlier, star)
        if half_write and stop_after in products:
            products[stop_after].write.parquet(f"{store.root}/{stop_after}/v-unfinished-{uuid.uuid4().hex[:12]}")
            raise StepFailed(f"stopped while publishing {stop_after}")
        with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
            outcomes = list(pool.map(lambda item: publish_product(store, *item), products.items()))
        for name, (written, rules) in zip(products, outcomes):
            star.use(name, written)
            if rules is not None:
                blocked[name] = rules
        if stop_after in products and stop_after not in blocked:
            raise StepFailed(f"stopped after {stop_after}")
    for name, snapshot in (
        ("characteristic_snapshot", _characteristic_snapshot_step(star, run_ts, earlier.get("characteristic_snapshot"))),
        ("production_order_snapshot", _order_snapshot_step(star, run_ts, earlier.get("production_order_snapshot"))),
    ):
        if name not in done:
            store.publish(snapshot, name)
    report_name = "check_report"
    if report_name in done:
        report = spark.read.parquet(done[report_name])
    else:
        report = store.publish(quality_checks.run_suite(store, quality_checks.declared_suite(star)), report_name)
    kpi = star.agg_quality_kpi
    return BuildResult(kpi=kpi, store=store, blocked=blocked, checks=report)


def _empty(spark, columns: list[str], like: DataFrame) -> DataFrame:
    fields = {f.name: f for f in like.schema.fields}
    schema = T.StructType([T.StructField(c, fields[c].dataType if c in fields else T.TimestampNTZType()) for c in columns])
    return spark.createDataFrame([], schema)


def _characteristic_snapshot_step(star: StarSchema, run_ts: dt.datetime, earlier: DataFrame | None) -> DataFrame:
    current = star.characteristic
    so_far = earlier if earlier is not None else _empty(star.spark, history.CHARACTERISTIC_SNAPSHOT_COLUMNS, current)
    return history.characteristic_snapshot_run(so_far, star.stg_characteristic, run_ts)


def _order_snapshot_step(star: StarSchema, run_ts: dt.datetime, earlier: DataFrame | None) -> DataFrame:
    current = star.stg_production_order
    so_far = earlier if earlier is not None else _empty(star.spark, history.ORDER_SNAPSHOT_COLUMNS, current)
    return history.production_order_snapshot_run(so_far, current, run_ts)
