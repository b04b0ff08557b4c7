"""Declared output schemas of the published products, as Spark DDL.

Gated tables are checked against these before publishing, and the tests check
every job's output against them.  Column order is part of the declaration.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LOT_DIM_COLUMNS = (
    "inspection_lot_sid decimal(38,0), inspection_lot_number string, material_number string, plant string, "
    "production_order_number string, inspection_type string, lot_quantity bigint, lot_creation_date date, "
    "usage_decision_code string, usage_decision_date date, lot_status string, is_accepted boolean, "
    "is_rejected boolean, is_decision_made boolean"
)
_AUDIT = (
    "is_active boolean, sync_datetime timestamp_ntz, source_system string, "
    "source_system_creation_datetime timestamp_ntz, source_system_update_datetime timestamp_ntz, "
    "raw_hash decimal(38,0), creation_datetime timestamp_ntz, update_datetime timestamp_ntz"
)
_LOT_BUSINESS = (
    "inspection_lot_number string, material_number string, plant string, production_order_number string, "
    "inspection_type string, lot_quantity bigint, lot_creation_date date, usage_decision_code string, "
    "accepted_quantity bigint, usage_decision_date date, is_decision_made boolean, is_accepted boolean, "
    "is_rejected boolean, lot_status string"
)
_RESULT_BUSINESS = (
    "inspection_lot_number string, characteristic_code string, measured_value double, target_value double, "
    "lower_spec_limit double, upper_spec_limit double, deviation_from_target double, is_in_spec boolean"
)
_LIFECYCLE = (
    "inspection_lot_sid decimal(38,0), production_order_sid decimal(38,0), inspection_lot_number string, "
    "material_number string, lot_status string, created_date date, decision_date date, days_to_decision int, "
    "lot_age_days int, is_accepted boolean, is_rejected boolean, total_defect_quantity bigint, "
    "defect_line_count bigint, lot_sync_datetime timestamp_ntz"
)
_KPI = (
    "material_number string, lots_total bigint, lots_decided bigint, lots_accepted bigint, lots_rejected bigint, "
    "first_pass_yield double, reject_rate double, inspected_quantity bigint, defect_quantity bigint, "
    "defect_ppm double, results_total bigint, in_spec_results bigint, in_spec_rate double"
)
_DIFF = (
    "model string, status string, rows_before bigint, rows_after bigint, added_or_changed bigint, "
    "removed_or_changed bigint, row_delta bigint"
)
_STAGED_SUFFIX = "glchangetime string, source_system string, sync_datetime timestamp_ntz"

DDL: dict[str, str] = {
    # staging
    "stg_inspection_lot": "prueflos string, matnr string, werks string, losmenge bigint, art string, "
    "entstehdat string, aufnr string, " + _STAGED_SUFFIX,
    "stg_usage_decision": "prueflos string, vcode string, vmenge bigint, vdatum string, " + _STAGED_SUFFIX,
    "stg_inspection_result": "prueflos string, merknr string, mittelwert double, sollwert double, "
    "toleranzun double, toleranzob double, " + _STAGED_SUFFIX,
    "stg_notification": "qmnum string, prueflos string, aufnr string, qmart string, erdat string, " + _STAGED_SUFFIX,
    "stg_defect_item": "qmnum string, fenum bigint, fecod string, fegrp string, anzfehler bigint, " + _STAGED_SUFFIX,
    "stg_defect_code": "codegruppe string, code string, kurztext string, " + _STAGED_SUFFIX,
    "stg_characteristic": "merknr string, kurztext string, sollwert double, toleranzun double, toleranzob double, "
    "unit string, " + _STAGED_SUFFIX,
    "stg_production_order": "production_order_number string, material_number string, product_family string, "
    "plant string, creation_date date, order_quantity bigint, source_system string, sync_datetime timestamp_ntz",
    "load_raw_feeds": "feed string, row_count bigint, key_count bigint, bad_stamp_rows bigint",
    "decode_feed_times": "prueflos string, lot_creation_date date, change_datetime timestamp_ntz",
    "lot_surrogate_keys": "prueflos string, inspection_lot_sid decimal(38,0)",
    # entities
    "inspection_lot": _LOT_BUSINESS + ", " + _AUDIT,
    "inspection_result": _RESULT_BUSINESS + ", " + _AUDIT,
    "defect": "notification_number string, defect_item_number bigint, inspection_lot_number string, "
    "production_order_number string, notification_date date, defect_code string, code_group string, "
    "defect_description string, defect_quantity bigint, " + _AUDIT,
    "material": "material_number string, product_family string, plant_count bigint, first_lot_date date, "
    "latest_lot_date date, lots_seen bigint",
    "characteristic": "characteristic_code string, characteristic_name string, target_value double, "
    "lower_spec_limit double, upper_spec_limit double, unit string, " + _AUDIT,
    "characteristic_history": "characteristic_code string, version bigint, valid_from date, valid_to date, "
    "target_value double, lower_spec_limit double, upper_spec_limit double, unit string",
    # dimensions
    "dim_inspection_lot": _LOT_DIM_COLUMNS + ", material_sid decimal(38,0), lot_profile_sid decimal(38,0)",
    "dim_inspection_lot_v1": _LOT_DIM_COLUMNS,
    "dim_lot_profile": "lot_profile_sid decimal(38,0), inspection_type string, lot_status string, "
    "usage_decision_code string, is_decision_made boolean, is_accepted boolean, is_rejected boolean, "
    "profile_label string",
    "dim_material": "material_sid decimal(38,0), material_number string, product_family string, "
    "plant_count bigint, first_lot_date date, latest_lot_date date",
    "dim_characteristic": "characteristic_sid decimal(38,0), characteristic_code string, "
    "characteristic_name string, target_value double, lower_spec_limit double, upper_spec_limit double, "
    "unit string",
    "dim_characteristic_history": "characteristic_version_sid decimal(38,0), characteristic_sid decimal(38,0), "
    "characteristic_code string, version bigint, valid_from date, valid_to date, is_current boolean, "
    "target_value double, lower_spec_limit double, upper_spec_limit double, unit string",
    "dim_defect_code": "defect_code_sid decimal(38,0), defect_code string, code_group string, "
    "defect_description string, code_group_label string, code_group_priority int, is_visual_defect boolean, "
    "is_critical_defect boolean",
    "dim_production_order": "production_order_sid decimal(38,0), production_order_number string, "
    "material_number string, product_family string, plant string, creation_date date, order_quantity bigint",
    "dim_calendar": "date_day date, calendar_year int, calendar_month int, iso_year int, iso_week int, "
    "year_month string",
    # facts, bridge, aggregate
    "fct_inspection_result": "inspection_lot_sid decimal(38,0), characteristic_sid decimal(38,0), "
    "inspection_lot_number string, characteristic_code string, inspection_date date, measured_value double, "
    "effective_lower_spec_limit double, effective_upper_spec_limit double, current_lower_spec_limit double, "
    "current_upper_spec_limit double, is_in_spec boolean, is_in_spec_current boolean, verdict_differs boolean",
    "fct_inspection_lot_lifecycle": _LIFECYCLE,
    "fct_quality_defect": "inspection_lot_sid decimal(38,0), defect_code_sid decimal(38,0), "
    "production_order_sid decimal(38,0), notification_number string, defect_item_number bigint, "
    "defect_code string, code_group string, defect_description string, defect_quantity bigint, "
    "notification_date date",
    "bridge_lot_defect_code": "inspection_lot_sid decimal(38,0), defect_code_sid decimal(38,0), "
    "defect_quantity bigint, allocation_factor double",
    "agg_quality_kpi": _KPI,
    "suspect_lots": "inspection_lot_number string, characteristic_code string, material_number string, plant string, "
    "inspection_date date, last_good_date date, suspect_lots bigint, suspect_quantity bigint",
    "specification_limits_known": "characteristic_code string, version bigint, valid_from date, valid_to date, "
    "target_value double, lower_spec_limit double, upper_spec_limit double, known_from date, known_to date",
    "quality_kpi_nightly": "build_date date, " + _KPI,
    # metrics
    "metric_accepted_lots": "created_date date, accepted_lots bigint",
    "metric_decided_lots": "created_month date, lot_status string, decided_lots bigint",
    "metric_defect_quantity": "material_number string, created_month date, total_defect_quantity bigint",
    "metric_first_pass_yield": "material_number string, created_month date, accepted_lots bigint, "
    "decided_lots bigint, first_pass_yield double",
    # analyses
    "defect_pareto_by_code": "code_group string, defect_code string, quantity bigint, rank int, share double, "
    "cumulative_share double",
    "defect_pareto_by_group": "code_group string, quantity bigint, rank int, share double, cumulative_share double",
    "defect_pareto_by_order": "production_order_sid decimal(38,0), quantity bigint, rank bigint, share double, "
    "cumulative_share double",
    "quality_trend_monthly": "month date, lots bigint, accepted_lots bigint, decided_lots bigint, "
    "first_pass_yield double, defect_quantity bigint, inspected_quantity bigint, defect_ppm double",
    "quality_trend_weekly": "week date, lots bigint, accepted_lots bigint, decided_lots bigint, "
    "first_pass_yield double, defect_quantity bigint, inspected_quantity bigint, defect_ppm double",
    "defect_pareto_by_material": "material_number string, quantity bigint, rank bigint, share double, "
    "cumulative_share double",
    "characteristic_capability": "characteristic_code string, results bigint, mean_value double, "
    "stddev_value double, lower_spec_limit double, upper_spec_limit double, cp double, cpk double",
    "cycle_time_by_material": "material_number string, decided_count bigint, avg_days_to_decision double, "
    "min_days_to_decision int, max_days_to_decision int",
    "notification_lead_time": "code_group string, notifications bigint, dated_notifications bigint, "
    "avg_lead_days double, min_lead_days int, max_lead_days int",
    "spec_revision_impact": "characteristic_code string, results bigint, in_spec_then bigint, in_spec_now bigint, "
    "became_out_of_spec bigint, became_in_spec bigint, unjudged_then bigint",
    "allocate_lot_quantity_to_codes": "defect_code_sid decimal(38,0), defect_code string, code_group string, "
    "lots bigint, allocated_lot_quantity double",
    "material_quality_scorecard": "material_number string, first_pass_yield double, defect_ppm double, "
    "in_spec_rate double, avg_days_to_decision double, top_defect_code string, top_defect_quantity bigint",
    "approx_lots_per_characteristic": "merknr string, lots_estimate bigint",
    "approx_cycle_time_quantiles": "material_number string, n bigint, p50_days int, p90_days int",
    "approx_measurement_quantiles": "characteristic_code string, n bigint, p01 double, p50 double, p99 double",
    "lot_rejection_model": "inspection_lot_number string, reject_probability double",
    "metrics_by_any_dimensions": "time_grain string, period_start date, by_lot_status boolean, lot_status string, "
    "by_material boolean, material_number string, accepted_lots bigint, decided_lots bigint, first_pass_yield double, "
    "total_defect_quantity bigint",
    "characteristic_drift_monthly": "characteristic_code string, month date, measurements bigint, "
    "mean_measured_value double, mean_target_value double, mean_lower_spec_limit double, "
    "mean_upper_spec_limit double, mean_position double",
    "inspection_backlog_daily": "plant string, day date, created_lots bigint, decided_lots bigint, open_lots bigint, "
    "open_quantity bigint, oldest_open_days int",
    "out_of_spec_defect_links": "characteristic_code string, code_group string, defect_code string, "
    "judged_lots bigint, out_of_spec_lots bigint, defect_lots bigint, shared_lots bigint, lift double",
    "cycle_time_quantiles_by_period": "period_type string, period_start date, material_number string, n bigint, "
    "p50_days int, p90_days int",
    "decision_evidence": "inspection_lot_number string, is_accepted boolean, decided_at timestamp_ntz, "
    "known_results bigint, known_out_of_spec bigint, final_results bigint, final_out_of_spec bigint, "
    "changed_verdicts bigint",
    # checks
    "check_result_lot_not_null": "merknr string, mittelwert double, glchangetime string, "
    "sync_datetime timestamp_ntz",
    "check_defect_quantity_not_null": "notification_number string, defect_item_number bigint, "
    "defect_code string, code_group string",
    "check_inspection_type_values": "value string, n_records bigint",
    "check_decision_code_values": "value string, n_records bigint",
    "check_production_order_unique": "value string, n_records bigint",
    "check_spec_version_unique": "characteristic_code string, version bigint, n_records bigint",
    "check_result_characteristic_relationship": "inspection_lot_number string, characteristic_code string, "
    "characteristic_sid decimal(38,0)",
    "check_lot_quantity_range": "inspection_lot_number string, lot_quantity bigint",
    "check_lot_creation_not_in_future": "inspection_lot_number string, offending_value date",
    "check_allocation_sums": "inspection_lot_sid decimal(38,0), factor_sum double",
    "check_verdict_flip_exists": "failure string",
    "check_status_consistency": "inspection_lot_sid decimal(38,0), lot_status string, is_accepted boolean, "
    "is_rejected boolean",
    "check_decision_totals": "material_number string, lots_decided bigint, lots_accepted bigint, "
    "lots_rejected bigint",
    "enforce_dim_lot_contract": "rule string, failing_rows bigint",
    # incremental processing and history
    "inspection_lot_incremental": _LOT_BUSINESS + ", " + _AUDIT,
    "inspection_result_incremental": _RESULT_BUSINESS + ", " + _AUDIT,
    "daily_incremental_results": _RESULT_BUSINESS + ", " + _AUDIT,
    "lot_lifecycle_incremental": _LIFECYCLE,
    "characteristic_snapshot": "characteristic_code string, characteristic_name string, target_value double, "
    "lower_spec_limit double, upper_spec_limit double, unit string, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz",
    "production_order_snapshot": "production_order_number string, material_number string, "
    "product_family string, plant string, creation_date date, order_quantity bigint, "
    "sync_datetime timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz",
    "inspection_lot_changes": "inspection_lot_number string, change_type string, lot_status_before string, "
    "lot_status_after string",
    "table_diff_inspection_lot": _DIFF,
    "pr_data_diff": _DIFF,
    "published_build_diff": _DIFF,
    # monitors
    "volume_anomalies": "build_date date, row_count bigint, baseline_mean double, baseline_stddev double",
    "build_volume_anomalies": "table_name string, build_date date, row_count bigint, baseline_mean double, "
    "baseline_stddev double, is_anomaly boolean",
    "feed_row_reconciliation": "feed string, outcome string, row_count bigint",
    "schema_drift": "feed_name string, load_date date, column_name string, change string, old_type string, "
    "new_type string",
    "source_freshness": "feed string, newest_change timestamp_ntz, age_hours double, status string",
    # builds and streams
    "nightly_build": _KPI,
    "nightly_build_restart": _KPI,
    "nightly_build_next_night": _KPI,
    "stream_inspection_lot_upsert": _LOT_BUSINESS,
    "stream_staged_results": "prueflos string, merknr string, mittelwert double, sollwert double, "
    "toleranzun double, toleranzob double, " + _STAGED_SUFFIX,
    "stream_result_conformance": "characteristic_code string, results bigint, in_spec bigint, "
    "out_of_spec bigint, unjudged bigint",
}


def declared(name: str) -> T.StructType:
    """The declared schema of a product as a StructType (every column nullable).

    Parsing DDL needs an active Spark session.
    """
    return T.DataType.fromDDL(DDL[name])


def columns(name: str) -> list[str]:
    return [c for c, _ in _ddl_shape(DDL[name])]




def shape(schema: T.StructType) -> list[tuple[str, str]]:
    """Column names and types in order, ignoring nullability (Parquet reads are always nullable)."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def matches_declared(schema: T.StructType, name: str) -> bool:
    return shape(schema) == [(c, t) for c, t in _ddl_shape(DDL[name])]


def _ddl_shape(ddl: str) -> list[tuple[str, str]]:
    out, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            name, typ = ddl[start:i].strip().split(None, 1)
            out.append((name, typ.strip()))
            start = i + 1
    return out


LOT_BUSINESS_COLUMNS = tuple(c for c, _ in _ddl_shape(_LOT_BUSINESS))
RESULT_BUSINESS_COLUMNS = tuple(c for c, _ in _ddl_shape(_RESULT_BUSINESS))
