"""One entry point per published query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is the delivery folder holding one Parquet table per input
(``sap_qals.parquet``, ``production_order.parquet``, ...).  Every job reads
its inputs there with their declared schemas, builds its product lazily and
returns the DataFrame without collecting it; jobs that must persist
intermediate runs write them under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.keys import surrogate_key
from .functions.times import is_valid_change_stamp
from .operators.checks import enforce_contract
from .plans import analyses, build, comparisons, containment, evidence, history, known_limits, metrics, model, monitoring, nightly_kpi, staging
from .plans import incremental as inc
from .plans import quality_checks as qc
from .plans.build import GATED
from .plans.params import AS_OF, RUN_TS
from .plans.schemas import declared
from .plans.star import StarSchema
from .sources.feeds import CHANGE_COLUMN, FEED_KEYS, FEED_SCHEMAS, Sources
from .sources.store import TableStore, work_folder
from .streaming import staged as streams


def _star(spark: SparkSession, tables_dir: str) -> StarSchema:
    return StarSchema(Sources(spark, tables_dir))


def _published(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Build one product, publish it and return the table read back, also where its gate holds it back."""
    store = TableStore(spark, work_folder(spark, name))
    return build.publish_product(store, name, _star(spark, tables_dir).product(name))[0]


# staging and decoding


def stg_inspection_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest trimmed change row per inspection lot."""
    return _published(spark, tables_dir, "stg_inspection_lot")


def stg_usage_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest trimmed usage decision per lot; earlier verdicts are discarded."""
    return _published(spark, tables_dir, "stg_usage_decision")


def stg_inspection_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest trimmed measurement per lot and characteristic."""
    return _published(spark, tables_dir, "stg_inspection_result")


def stg_notification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest trimmed change row per notification header."""
    return _published(spark, tables_dir, "stg_notification")


def stg_defect_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest trimmed change row per defect item."""
    return _published(spark, tables_dir, "stg_defect_item")


def stg_defect_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest trimmed catalog entry per code group and code."""
    return _published(spark, tables_dir, "stg_defect_code")


def stg_characteristic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest trimmed master row per characteristic."""
    return _published(spark, tables_dir, "stg_characteristic")


def stg_production_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumed production orders with source tag and sync time, as delivered."""
    return _published(spark, tables_dir, "stg_production_order")


def decode_feed_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lot-feed row with creation date and change stamp decoded; bad values become NULL."""
    return staging.decode_feed_times(Sources(spark, tables_dir)["sap_qals"])


def lot_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate key of every distinct raw lot number in the lot feed."""
    lots = Sources(spark, tables_dir)["sap_qals"].select("prueflos").distinct()
    return lots.select("prueflos", surrogate_key("prueflos").alias("inspection_lot_sid"))


# entities


def inspection_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lot with its latest decision, flags, status and audit columns."""
    return _published(spark, tables_dir, "inspection_lot")


def inspection_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lot and characteristic with deviation and in-spec verdict."""
    return _published(spark, tables_dir, "inspection_result")


def defect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per defect item with its notification's lot, order, date and catalog text."""
    return _published(spark, tables_dir, "defect")


def material(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material master derived from lots, with product family from production orders."""
    return _published(spark, tables_dir, "material")


def characteristic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current target and limits per characteristic."""
    return _published(spark, tables_dir, "characteristic")


def characteristic_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective-dated specification versions as delivered."""
    return _published(spark, tables_dir, "characteristic_history")


# dimensions


def dim_inspection_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot dimension: the rolling three-year perimeter of final inspections."""
    return _published(spark, tables_dir, "dim_inspection_lot")


def dim_inspection_lot_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older lot-dimension interface without material and profile keys."""
    return _published(spark, tables_dir, "dim_inspection_lot_v1")


def dim_lot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Junk dimension of observed lot attribute combinations."""
    return _published(spark, tables_dir, "dim_lot_profile")


def dim_material(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed material dimension."""
    return _published(spark, tables_dir, "dim_material")


def dim_characteristic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 1 characteristic dimension."""
    return _published(spark, tables_dir, "dim_characteristic")


def dim_characteristic_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 specification dimension."""
    return _published(spark, tables_dir, "dim_characteristic_history")


def dim_defect_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect code dimension with label, priority and flags."""
    return _published(spark, tables_dir, "dim_defect_code")


def dim_production_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed consumed production orders, repeats included."""
    return _published(spark, tables_dir, "dim_production_order")


def dim_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared calendar republished as the date dimension."""
    return _published(spark, tables_dir, "dim_calendar")


# facts, bridge, KPIs


def fct_inspection_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements judged against the limits of their day and today's."""
    return _published(spark, tables_dir, "fct_inspection_result")


def fct_inspection_lot_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accumulating snapshot per in-perimeter lot."""
    return _published(spark, tables_dir, "fct_inspection_lot_lifecycle")


def fct_quality_defect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect items of in-perimeter lots with looked-up keys."""
    return _published(spark, tables_dir, "fct_quality_defect")


def bridge_lot_defect_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each defect code's share of its lot's defect quantity."""
    return _published(spark, tables_dir, "bridge_lot_defect_code")


def agg_quality_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-material first-pass yield, reject rate, defect PPM and in-spec rate."""
    return _published(spark, tables_dir, "agg_quality_kpi")


# metrics


def metric_accepted_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lots per creation day."""
    return _star(spark, tables_dir).metric_accepted_lots


def metric_decided_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted or rejected lots per creation month and status."""
    return _star(spark, tables_dir).metric_decided_lots


def metric_defect_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total defect quantity per material and creation month."""
    return _star(spark, tables_dir).metric_defect_quantity


def metric_first_pass_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-pass yield per material and creation month."""
    return _star(spark, tables_dir).metric_first_pass_yield


# analyses


def defect_pareto_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pareto of defect quantity by code group and code."""
    return analyses.defect_pareto_by_code(_star(spark, tables_dir).fct_quality_defect)


def defect_pareto_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pareto of defect quantity by code group."""
    return analyses.defect_pareto_by_group(_star(spark, tables_dir).fct_quality_defect)


def defect_pareto_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pareto of defect quantity over all production orders."""
    return analyses.defect_pareto_by_order(_star(spark, tables_dir).fct_quality_defect)


def quality_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-pass yield and defect PPM per month of 2024 to 2026, empty months kept."""
    return _star(spark, tables_dir).quality_trend_monthly


def quality_trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-pass yield and defect PPM per ISO week (from Monday) of 2024 to 2026, empty weeks kept."""
    return _star(spark, tables_dir).quality_trend_weekly


def defect_pareto_by_material(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pareto of defect quantity over all materials, to find the products behind most defects."""
    return _star(spark, tables_dir).defect_pareto_by_material


def characteristic_capability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, spread, Cp and Cpk of every characteristic's measurements against today's limits."""
    return _star(spark, tables_dir).characteristic_capability


def notification_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from a lot's creation to its quality notification, per code group."""
    star = _star(spark, tables_dir)
    return analyses.notification_lead_time(star.defect, star.dim_inspection_lot)


def characteristic_drift_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean measured value per characteristic and month, beside the target and limits in force."""
    return analyses.characteristic_drift_monthly(_star(spark, tables_dir).judged_results)


def inspection_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots awaiting a usage decision at the end of each day since 2024, per plant."""
    return analyses.inspection_backlog_daily(_star(spark, tables_dir).dim_inspection_lot, analyses.TREND_START, AS_OF)


def out_of_spec_defect_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect codes that go together with measurements out of spec on the same lots."""
    star = _star(spark, tables_dir)
    star.publish_shared(TableStore(spark, work_folder(spark, "defect-links")), ["inspection_lot"])
    return analyses.out_of_spec_defect_links(star.fct_inspection_result, star.fct_quality_defect)


def cycle_time_by_material(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision cycle time per material."""
    return _star(spark, tables_dir).cycle_time_by_material


def spec_revision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts changed by specification revisions, per characteristic."""
    return _star(spark, tables_dir).spec_revision_impact


def allocate_lot_quantity_to_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot quantity spread over defect codes by allocation factor."""
    return _star(spark, tables_dir).allocate_lot_quantity_to_codes


def material_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scorecard row per material: KPIs, cycle time, worst defect code."""
    star = _star(spark, tables_dir)
    star.publish_shared(TableStore(spark, work_folder(spark, "scorecard")))
    return star.material_quality_scorecard


def approx_lots_per_characteristic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct lots per characteristic in the raw result feed."""
    return analyses.approx_lots_per_characteristic(Sources(spark, tables_dir)["sap_qamr"])


def approx_cycle_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days to decision per material."""
    return analyses.approx_cycle_time_quantiles(_star(spark, tables_dir).fct_inspection_lot_lifecycle)


def approx_measurement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of measured value per characteristic."""
    return analyses.approx_measurement_quantiles(_star(spark, tables_dir).inspection_result)


def lot_rejection_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejection probability of decided lots created in 2026, from a model trained on earlier lots."""
    star = _star(spark, tables_dir)
    return model.lot_rejection_scores(star.dim_inspection_lot, star.inspection_result)


# loading


def load_raw_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and land the eight raw feeds unchanged, then report rows, keys and bad stamps per feed."""
    src = Sources(spark, tables_dir)
    store = TableStore(spark, work_folder(spark, "raw-feeds"))
    reports = []
    for name in FEED_SCHEMAS:
        landed = store.publish(src[name], f"raw__{name}")
        keys = F.struct(*[F.trim(F.col(k)) if k != "version" else F.col(k) for k in FEED_KEYS[name]])
        has_stamp = CHANGE_COLUMN in landed.columns
        bad = F.count_if(~is_valid_change_stamp(CHANGE_COLUMN)) if has_stamp else F.lit(0)
        reports.append(
            landed.agg(
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                F.count_distinct(keys).cast("bigint").alias("key_count"),
                bad.cast("bigint").alias("bad_stamp_rows"),
            ).select(F.lit(name).alias("feed"), "row_count", "key_count", "bad_stamp_rows")
        )
    return reduce(DataFrame.unionByName, reports)


# data checks: each stores its failing rows and returns them


def _stored_check(spark: SparkSession, name: str, failures: DataFrame) -> DataFrame:
    return TableStore(spark, work_folder(spark, "checks")).publish(failures, name)


def metrics_by_any_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared quality metrics for every choice of dimensions and time grain."""
    return metrics.metrics_by_any_dimensions(_star(spark, tables_dir).fct_inspection_lot_lifecycle)


def cycle_time_quantiles_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of days to decision per material for every month, quarter and year."""
    store = TableStore(spark, work_folder(spark, "cycle-times"))
    daily = store.publish(analyses.daily_cycle_times(_star(spark, tables_dir).fct_inspection_lot_lifecycle), "daily_cycle_times")
    return analyses.cycle_time_quantiles_by_period(daily)


def decision_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was measured when each lot was decided, against what is known now."""
    return evidence.decision_evidence(_star(spark, tables_dir))


def check_result_lot_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged results without a lot number."""
    return _stored_check(spark, "check_result_lot_not_null", qc.check_result_lot_not_null(_star(spark, tables_dir)))


def check_defect_quantity_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect entity rows without a defect quantity."""
    return _stored_check(
        spark, "check_defect_quantity_not_null", qc.check_defect_quantity_not_null(_star(spark, tables_dir))
    )


def check_inspection_type_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lots with an inspection type outside 01, 03, 04."""
    return _stored_check(
        spark, "check_inspection_type_values", qc.check_inspection_type_values(_star(spark, tables_dir))
    )


def check_decision_code_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged usage decisions with a code other than A or R."""
    return _stored_check(spark, "check_decision_code_values", qc.check_decision_code_values(_star(spark, tables_dir)))


def check_production_order_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production order numbers delivered more than once."""
    return _stored_check(
        spark, "check_production_order_unique", qc.check_production_order_unique(_star(spark, tables_dir))
    )


def check_spec_version_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characteristic and version pairs repeated in the specification history."""
    return _stored_check(spark, "check_spec_version_unique", qc.check_spec_version_unique(_star(spark, tables_dir)))


def check_result_characteristic_relationship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result facts whose characteristic key is missing from the characteristic dimension."""
    return _stored_check(
        spark,
        "check_result_characteristic_relationship",
        qc.check_result_characteristic_relationship(_star(spark, tables_dir)),
    )


def check_lot_quantity_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-perimeter lots with negative quantity."""
    return _stored_check(spark, "check_lot_quantity_range", qc.check_lot_quantity_range(_star(spark, tables_dir)))


def check_lot_creation_not_in_future(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-perimeter lots created after the as-of date."""
    return _stored_check(
        spark, "check_lot_creation_not_in_future", qc.check_lot_creation_not_in_future(_star(spark, tables_dir))
    )


def check_allocation_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots whose allocation factors do not sum to one."""
    return _stored_check(spark, "check_allocation_sums", qc.check_allocation_sums(_star(spark, tables_dir)))


def check_verdict_flip_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One failure row unless some measurement flips verdict between its day's limits and today's."""
    return _stored_check(spark, "check_verdict_flip_exists", qc.check_verdict_flip_exists(_star(spark, tables_dir)))


def check_status_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifecycle rows whose status contradicts the accept and reject flags."""
    return _stored_check(spark, "check_status_consistency", qc.check_status_consistency(_star(spark, tables_dir)))


def check_decision_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI rows whose decided lots differ from accepted plus rejected."""
    return _stored_check(spark, "check_decision_totals", qc.check_decision_totals(_star(spark, tables_dir)))


def enforce_dim_lot_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate the lot dimension: violated schema and key rules; publishes the dimension only when none fail."""
    store = TableStore(spark, work_folder(spark, "gated"))
    written, rules = build.publish_product(store, "dim_inspection_lot", _star(spark, tables_dir).dim_inspection_lot)
    if rules is None:
        rules = enforce_contract(written, declared("dim_inspection_lot"), GATED["dim_inspection_lot"])
    return store.publish(rules, "enforce_dim_lot_contract")


def data_test_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every table once, run every declared check on them, store its failing rows, and report counts and status."""
    store = TableStore(spark, work_folder(spark, "test-suite"))
    star = _star(spark, tables_dir)
    star.publish_shared(store, [name for name, *_ in build.STEPS])
    return qc.run_suite(store, qc.declared_suite(star))


# incremental runs and history


RUN1_DAY = dt.date(2026, 4, 1)
RUN1_AS_OF = dt.date(2026, 3, 31)


def inspection_lot_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second nightly run of the lot entity over a first run that saw the feeds before April 2026."""
    src = Sources(spark, tables_dir)
    store = TableStore(spark, work_folder(spark, "lot-incremental"))
    run1 = StarSchema(inc.sources_before(src, RUN1_DAY), run_ts=inc.run_time(RUN1_AS_OF))
    target = store.publish_parts(run1.inspection_lot, "inspection_lot@run1", inc.LOT_KEYS)
    batch = inc.changed_lots(target, StarSchema(inc.changed_lots_only(src, target, "sync_datetime")))
    return store.merge_parts("inspection_lot@run2", store.location("inspection_lot@run1"), batch, inc.LOT_KEYS, inc.merge_lots)


def inspection_result_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second nightly run of the result entity: upsert results stamped within the lookback."""
    src = Sources(spark, tables_dir)
    store = TableStore(spark, work_folder(spark, "result-incremental"))
    run1 = StarSchema(inc.sources_before(src, RUN1_DAY), run_ts=inc.run_time(RUN1_AS_OF))
    target = store.publish(run1.inspection_result, "inspection_result@run1")
    return store.publish(inc.upsert_results(target, src["sap_qamr"], RUN_TS), "inspection_result@run2")


def lot_lifecycle_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second run of the lifecycle fact: only lots whose own sync time is recent are recomputed."""
    src = Sources(spark, tables_dir)
    store = TableStore(spark, work_folder(spark, "lifecycle-incremental"))
    run1 = StarSchema(inc.sources_before(src, RUN1_DAY), as_of=RUN1_AS_OF, run_ts=inc.run_time(RUN1_AS_OF))
    target = store.publish(run1.fct_inspection_lot_lifecycle, "fct_inspection_lot_lifecycle@run1", layout_by=["created_date", "inspection_lot_number"])
    changed = StarSchema(inc.changed_lots_only(src, target, "lot_sync_datetime")).fct_inspection_lot_lifecycle
    merged = inc.upsert_lifecycle(target, store.publish(changed, "changed_lots"))
    return store.publish(merged, "fct_inspection_lot_lifecycle@run2", layout_by=["created_date", "inspection_lot_number"])


def daily_incremental_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full result load at the end of May 2026, then thirty nightly incremental loads through June."""
    store = TableStore(spark, work_folder(spark, "daily-results"))
    return inc.daily_result_loads(store, Sources(spark, tables_dir), dt.date(2026, 6, 1), dt.date(2026, 6, 30))


def quality_kpi_nightly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-material KPI table after each night of June 2026, kept up from what changed."""
    store = TableStore(spark, work_folder(spark, "kpi-nightly"))
    return nightly_kpi.quality_kpi_nightly(store, Sources(spark, tables_dir), dt.date(2026, 6, 1), dt.date(2026, 6, 30))


def characteristic_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history of characteristic specifications, one nightly run per change day."""
    versions = history.characteristic_snapshot(Sources(spark, tables_dir)["qm_characteristic"])
    return TableStore(spark, work_folder(spark, "snapshots")).publish(versions, "characteristic_snapshot")


def specification_limits_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which specification limits were known on which days, for which days."""
    star = _star(spark, tables_dir)
    versions = known_limits.dated_versions(star.characteristic_history, star.sources["qm_characteristic"])
    return known_limits.limits_by_known_day(versions)


def production_order_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history of consumed production orders, a version per advance of the sync time."""
    versions = history.production_order_snapshot(Sources(spark, tables_dir)["production_order"])
    return TableStore(spark, work_folder(spark, "snapshots")).publish(versions, "production_order_snapshot")


def inspection_lot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots inserted, updated or deleted between the March and the June build of the lot entity."""
    before, after = comparisons.baseline_and_current(Sources(spark, tables_dir), RUN1_DAY, RUN1_AS_OF)
    return comparisons.lot_changes(before.inspection_lot, after.inspection_lot)


def table_diff_inspection_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyless whole-row diff of the March and the June build of the lot entity."""
    before, after = comparisons.baseline_and_current(Sources(spark, tables_dir), RUN1_DAY, RUN1_AS_OF)
    return comparisons.lot_table_diff(before.inspection_lot, after.inspection_lot)


def pr_data_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row diff of every published mart between a baseline build and the current build."""
    before, after = comparisons.baseline_and_current(Sources(spark, tables_dir), RUN1_DAY, RUN1_AS_OF)
    return comparisons.mart_diffs(before, after, TableStore(spark, work_folder(spark, "mart-diff")))


# monitors


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose result-feed change volume departs from the previous fourteen load days."""
    return monitoring.result_volume_anomalies(Sources(spark, tables_dir))


def build_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the nightly builds of June 2026, flagged where one departs from the builds before it."""
    store = TableStore(spark, work_folder(spark, "build-volumes"))
    return monitoring.build_volume_anomalies(Sources(spark, tables_dir), store, dt.date(2026, 6, 1), dt.date(2026, 6, 30))


def feed_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every raw feed row ends up: superseded, without a lot, outside the perimeter or used."""
    return evidence.feed_row_reconciliation(_star(spark, tables_dir), TableStore(spark, work_folder(spark, "feed-rows")))


def suspect_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each out-of-spec result, how many lots were made since the same process last measured good."""
    star, store = _star(spark, tables_dir), TableStore(spark, work_folder(spark, "suspect-lots"))
    star.publish_shared(store, ("dim_inspection_lot", "fct_inspection_result"))
    return containment.suspect_lots(star.fct_inspection_result, star.dim_inspection_lot)


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns added, removed or retyped per feed between consecutive observed loads."""
    return monitoring.feed_schema_drift(Sources(spark, tables_dir))


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the newest change per quality feed with warn and error status."""
    return monitoring.feed_freshness(Sources(spark, tables_dir))


# builds


def nightly_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full nightly build into a new store; returns the per-material KPI table."""
    store = TableStore(spark, work_folder(spark, "nightly-build"))
    return build.nightly_build(spark, tables_dir, store).kpi


def _two_nights(spark: SparkSession, tables_dir: str) -> build.BuildResult:
    store = TableStore(spark, work_folder(spark, "nightly-build"))
    first = inc.sources_before(Sources(spark, tables_dir), RUN1_DAY, valid_only=False)
    build.nightly_build(spark, tables_dir, store, as_of=RUN1_AS_OF, run_ts=inc.run_time(RUN1_AS_OF), sources=first)
    return build.nightly_build(spark, tables_dir, store)


def nightly_build_next_night(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A build at the end of June on the tables of one at the end of March, which saw the feeds up to then."""
    return _two_nights(spark, tables_dir).kpi


def published_build_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row diff of every mart between the stored tables of two nights' builds."""
    nights = build.run_name(RUN1_AS_OF, inc.run_time(RUN1_AS_OF)), build.run_name(AS_OF, RUN_TS)
    return comparisons.published_diffs(_two_nights(spark, tables_dir).store, *nights)


def nightly_build_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A nightly build stopped while writing the result fact, then resumed on the same store."""
    store = TableStore(spark, work_folder(spark, "nightly-build"))
    try:
        build.nightly_build(spark, tables_dir, store, stop_after="fct_inspection_result", half_write=True)
    except build.StepFailed:
        pass
    return build.nightly_build(spark, tables_dir, store).kpi


# streams


def stream_staged_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result feed streamed into a deduplicated staging table."""
    store = TableStore(spark, work_folder(spark, "stream-staged-results"))
    return streams.stream_staged_results(spark, tables_dir, store)


def stream_result_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running conformance counts per characteristic from the streamed result feed."""
    store = TableStore(spark, work_folder(spark, "stream-conformance"))
    return streams.stream_result_conformance(spark, tables_dir, store)


def stream_inspection_lot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lot entity's business columns upserted from the lot and decision feeds read as streams."""
    store = TableStore(spark, work_folder(spark, "stream-lot-upsert"))
    return streams.stream_inspection_lot_upsert(spark, tables_dir, store)
