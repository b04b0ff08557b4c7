"""The declared data-quality suite of the star schema, and the named checks it is made of.

Each function returns the failing rows of one check over one product of a
``StarSchema``; ``declared_suite`` lists every check with its table and
severity, and ``run_suite`` stores each check's failures and reports counts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import checks as C
from ..sources.store import TableStore
from .star import StarSchema

INSPECTION_TYPES = ("01", "03", "04")
DECISION_CODES = ("A", "R")
LOT_STATUSES = ("IN_INSPECTION", "ACCEPTED", "REJECTED")
PROFILE_STATUSES = ("IN_INSPECTION", "ACCEPTED", "REJECTED", "UNKNOWN")
FACT_CODE_GROUPS = ("VIS", "DIM", "FUN")
ALLOCATION_TOLERANCE = 1e-4
VERDICT_FLIP_MESSAGE = "no verdict flip found"


def check_result_lot_not_null(s: StarSchema) -> DataFrame:
    return C.check_not_null(
        s.stg_inspection_result, "prueflos", ["merknr", "mittelwert", "glchangetime", "sync_datetime"]
    )


def check_defect_quantity_not_null(s: StarSchema) -> DataFrame:
    return C.check_not_null(
        s.defect, "defect_quantity", ["notification_number", "defect_item_number", "defect_code", "code_group"]
    )


def check_inspection_type_values(s: StarSchema) -> DataFrame:
    return C.check_accepted_values(s.stg_inspection_lot, "art", INSPECTION_TYPES)


def check_decision_code_values(s: StarSchema) -> DataFrame:
    return C.check_accepted_values(s.stg_usage_decision, "vcode", DECISION_CODES)


def check_production_order_unique(s: StarSchema) -> DataFrame:
    return C.check_unique(s.stg_production_order, "production_order_number")


def check_spec_version_unique(s: StarSchema) -> DataFrame:
    return C.check_unique_combination(s.dim_characteristic_history, ["characteristic_code", "version"])


def check_result_characteristic_relationship(s: StarSchema) -> DataFrame:
    return C.check_relationship(
        s.fct_inspection_result,
        "characteristic_sid",
        s.dim_characteristic,
        "characteristic_sid",
        ["inspection_lot_number", "characteristic_code", "characteristic_sid"],
    )


def check_lot_quantity_range(s: StarSchema) -> DataFrame:
    return C.check_range(s.dim_inspection_lot, "lot_quantity", lo=0, report=["inspection_lot_number", "lot_quantity"])


def check_lot_creation_not_in_future(s: StarSchema) -> DataFrame:
    return C.check_not_in_future(s.dim_inspection_lot, "lot_creation_date", s.as_of, ["inspection_lot_number"])


def check_allocation_sums(s: StarSchema) -> DataFrame:
    return C.check_sums_to_one(s.bridge_lot_defect_code, "inspection_lot_sid", "allocation_factor", ALLOCATION_TOLERANCE)


def check_verdict_flip_exists(s: StarSchema) -> DataFrame:
    flip = F.col("is_in_spec") & ~F.col("is_in_spec_current")
    return C.check_row_exists(s.fct_inspection_result, flip, VERDICT_FLIP_MESSAGE)


def check_status_consistency(s: StarSchema) -> DataFrame:
    status, acc, rej = F.col("lot_status"), F.col("is_accepted"), F.col("is_rejected")
    bad = (
        ((status == "ACCEPTED") & ~F.coalesce(acc, F.lit(False)))
        | ((status == "REJECTED") & ~F.coalesce(rej, F.lit(False)))
        | (F.coalesce(acc, F.lit(False)) & F.coalesce(rej, F.lit(False)))
    )
    return s.fct_inspection_lot_lifecycle.filter(bad).select("inspection_lot_sid", "lot_status", "is_accepted", "is_rejected")


def check_decision_totals(s: StarSchema) -> DataFrame:
    return undivided_decisions(s.agg_quality_kpi)


def undivided_decisions(kpi: DataFrame) -> DataFrame:
    """KPI rows whose decided lots are not all accepted or rejected."""
    return kpi.filter(F.col("lots_decided") != F.col("lots_accepted") + F.col("lots_rejected")).select(
        "material_number", "lots_decided", "lots_accepted", "lots_rejected"
    )


def _key(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    return C.check_not_null(df, col), C.check_unique(df, col)


def declared_suite(s: StarSchema) -> list[C.Check]:
    """Every declared check of the schema, in build order."""
    out: list[C.Check] = []

    def key(name: str, table: str, df: DataFrame, col: str) -> None:
        nn, uq = _key(df, col)
        out.append(C.Check(f"{name}_not_null", table, nn))
        out.append(C.Check(f"{name}_unique", table, uq))

    key("stg_lot_prueflos", "stg_inspection_lot", s.stg_inspection_lot, "prueflos")
    out.append(C.Check("stg_lot_art_values", "stg_inspection_lot", check_inspection_type_values(s)))
    key("stg_decision_prueflos", "stg_usage_decision", s.stg_usage_decision, "prueflos")
    out.append(C.Check("stg_decision_vcode_values", "stg_usage_decision", check_decision_code_values(s)))
    out.append(C.Check("stg_result_prueflos_not_null", "stg_inspection_result", check_result_lot_not_null(s)))
    out.append(C.Check("stg_defect_code_not_null", "stg_defect_code", C.check_not_null(s.stg_defect_code, "code")))
    key("stg_order_number", "stg_production_order", s.stg_production_order, "production_order_number")
    key("lot_number", "inspection_lot", s.inspection_lot, "inspection_lot_number")
    out.append(C.Check("lot_status_values", "inspection_lot", C.check_accepted_values(s.inspection_lot, "lot_status", LOT_STATUSES)))
    out.append(C.Check("lot_raw_hash_not_null", "inspection_lot", C.check_not_null(s.inspection_lot, "raw_hash")))
    out.append(C.Check("result_in_spec_not_null", "inspection_result", C.check_not_null(s.inspection_result, "is_in_spec")))
    out.append(
        C.Check(
            "result_lot_characteristic_unique",
            "inspection_result",
            C.check_unique_combination(s.inspection_result, ["inspection_lot_number", "characteristic_code"]),
        )
    )
    out.append(C.Check("defect_quantity_not_null", "defect", check_defect_quantity_not_null(s)))
    key("characteristic_code", "characteristic", s.characteristic, "characteristic_code")
    for table in ("dim_inspection_lot", "dim_inspection_lot_v1"):
        dim = s.product(table)
        out.append(C.Check(f"{table}_sid_unique", table, C.check_unique(dim, "inspection_lot_sid")))
        key(f"{table}_number", table, dim, "inspection_lot_number")
        out.append(C.Check(f"{table}_type_values", table, C.check_accepted_values(dim, "inspection_type", ("04",))))
        out.append(C.Check(f"{table}_quantity_range", table, check_lot_quantity_range(s) if table == "dim_inspection_lot" else C.check_range(dim, "lot_quantity", lo=0)))
        out.append(C.Check(f"{table}_created_not_in_future", table, C.check_not_in_future(dim, "lot_creation_date", s.as_of, ["inspection_lot_number"])))
    out.append(C.Check("dim_lot_material_relationship", "dim_inspection_lot", C.check_relationship(s.dim_inspection_lot, "material_sid", s.dim_material, "material_sid", ["inspection_lot_number", "material_sid"])))
    out.append(C.Check("dim_lot_profile_relationship", "dim_inspection_lot", C.check_relationship(s.dim_inspection_lot, "lot_profile_sid", s.dim_lot_profile, "lot_profile_sid", ["inspection_lot_number", "lot_profile_sid"])))
    out.append(C.Check("dim_material_sid_unique", "dim_material", C.check_unique(s.dim_material, "material_sid")))
    key("dim_material_number", "dim_material", s.dim_material, "material_number")
    out.append(C.Check("dim_material_family_not_null", "dim_material", C.check_not_null(s.dim_material, "product_family")))
    key("dim_lot_profile_sid", "dim_lot_profile", s.dim_lot_profile, "lot_profile_sid")
    out.append(C.Check("dim_lot_profile_status_values", "dim_lot_profile", C.check_accepted_values(s.dim_lot_profile, "lot_status", PROFILE_STATUSES)))
    bridge = s.bridge_lot_defect_code
    out.append(C.Check("bridge_lot_relationship", "bridge_lot_defect_code", C.check_relationship(bridge, "inspection_lot_sid", s.dim_inspection_lot, "inspection_lot_sid", ["inspection_lot_sid", "defect_code_sid"])))
    out.append(C.Check("bridge_code_relationship", "bridge_lot_defect_code", C.check_relationship(bridge, "defect_code_sid", s.dim_defect_code, "defect_code_sid", ["inspection_lot_sid", "defect_code_sid"])))
    out.append(C.Check("bridge_quantity_range", "bridge_lot_defect_code", C.check_range(bridge, "defect_quantity", lo=0)))
    out.append(C.Check("bridge_factor_range", "bridge_lot_defect_code", C.check_range(bridge, "allocation_factor", lo=0, hi=1)))
    out.append(C.Check("bridge_allocation_sums", "bridge_lot_defect_code", check_allocation_sums(s)))
    fr = s.fct_inspection_result
    out.append(C.Check("fct_result_lot_relationship", "fct_inspection_result", C.check_relationship(fr, "inspection_lot_sid", s.dim_inspection_lot, "inspection_lot_sid", ["inspection_lot_number", "characteristic_code"])))
    out.append(C.Check("fct_result_characteristic_relationship", "fct_inspection_result", check_result_characteristic_relationship(s)))
    out.append(C.Check("fct_result_date_not_in_future", "fct_inspection_result", C.check_not_in_future(fr, "inspection_date", s.as_of, ["inspection_lot_number", "characteristic_code"])))
    out.append(C.Check("fct_result_value_range", "fct_inspection_result", C.check_range(fr, "measured_value", lo=0), severity="warn"))
    out.append(C.Check("fct_result_in_spec_not_null", "fct_inspection_result", C.check_not_null(fr, "is_in_spec", ["inspection_lot_number", "characteristic_code"])))
    out.append(C.Check("fct_result_verdict_flip_exists", "fct_inspection_result", check_verdict_flip_exists(s)))
    lc = s.fct_inspection_lot_lifecycle
    key("fct_lifecycle_sid", "fct_inspection_lot_lifecycle", lc, "inspection_lot_sid")
    out.append(C.Check("fct_lifecycle_days_range", "fct_inspection_lot_lifecycle", C.check_range(lc, "days_to_decision", lo=0, report=["inspection_lot_sid", "days_to_decision"])))
    out.append(C.Check("fct_lifecycle_status_consistency", "fct_inspection_lot_lifecycle", check_status_consistency(s)))
    kpi = s.agg_quality_kpi
    key("kpi_material", "agg_quality_kpi", kpi, "material_number")
    for rate in ("first_pass_yield", "reject_rate", "in_spec_rate"):
        out.append(C.Check(f"kpi_{rate}_range", "agg_quality_kpi", C.check_range(kpi, rate, lo=0, hi=1)))
    out.append(C.Check("kpi_ppm_range", "agg_quality_kpi", C.check_range(kpi, "defect_ppm", lo=0)))
    out.append(C.Check("kpi_decision_totals", "agg_quality_kpi", check_decision_totals(s)))
    for table, col in (
        ("dim_characteristic", "characteristic_sid"),
        ("dim_defect_code", "defect_code_sid"),
        ("dim_calendar", "date_day"),
    ):
        key(f"{table}_{col}", table, s.product(table), col)
    out.append(C.Check("dim_production_order_sid_not_null", "dim_production_order", C.check_not_null(s.dim_production_order, "production_order_sid")))
    out.append(C.Check("dim_history_is_current_not_null", "dim_characteristic_history", C.check_not_null(s.dim_characteristic_history, "is_current")))
    out.append(C.Check("dim_history_code_version_unique", "dim_characteristic_history", check_spec_version_unique(s)))
    fd = s.fct_quality_defect
    out.append(C.Check("fct_defect_lot_relationship", "fct_quality_defect", C.check_relationship(fd, "inspection_lot_sid", s.dim_inspection_lot, "inspection_lot_sid", ["notification_number", "defect_item_number"])))
    out.append(C.Check("fct_defect_quantity_not_null", "fct_quality_defect", C.check_not_null(fd, "defect_quantity", ["notification_number", "defect_item_number"])))
    out.append(C.Check("fct_defect_quantity_range", "fct_quality_defect", C.check_range(fd, "defect_quantity", lo=0, report=["notification_number", "defect_item_number", "defect_quantity"])))
    out.append(C.Check("fct_defect_date_not_in_future", "fct_quality_defect", C.check_not_in_future(fd, "notification_date", s.as_of, ["notification_number", "defect_item_number"])))
    out.append(C.Check("fct_defect_group_values", "fct_quality_defect", C.check_accepted_values(fd, "code_group", FACT_CODE_GROUPS)))
    return out


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failing_rows", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("failures_location", T.StringType()),
    ]
)


def run_suite(store: TableStore, suite: list[C.Check], parallelism: int = 8) -> DataFrame:
    """Store each check's failing rows as a table ``check__<name>`` and report counts and status.

    A failing 'warn' check reports 'warn'; a failing 'error' check 'fail'.
    Checks are independent Spark jobs, submitted from a few threads so the
    scheduler can run them side by side.  The report is a small table of
    counts (one row per check).
    """
    spark = store.spark

    def run(check: C.Check) -> tuple:
        store.publish(check.failures, f"check__{check.name}")
        n = store.rows_published(f"check__{check.name}")
        status = "pass" if n == 0 else ("warn" if check.severity == "warn" else "fail")
        return (check.name, check.table, check.severity, n, status, store.location(f"check__{check.name}"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(run, suite))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
