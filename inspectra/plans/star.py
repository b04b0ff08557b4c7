"""The quality star schema as one lazily built graph of DataFrames.

``StarSchema`` names every staged feed, entity, dimension, fact and
aggregate of one build.  Each is a DataFrame built on first use from the
tables it depends on, so a query asks for the products it needs and Catalyst
plans only those.  A build that publishes tables replaces an attribute with
the table read back from storage (``use``), so later products read the
published table instead of recomputing its lineage.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from ..sources.feeds import Sources
from . import analyses, dimensions, entities, facts, metrics, staging
from .params import AS_OF, RUN_TS


# Products read by most marts of a build.
SHARED_PRODUCTS = ("inspection_lot", "inspection_result", "defect", "dim_inspection_lot")


class StarSchema:
    """All products of one build over one set of inputs, for one ``as_of`` date and run time."""

    def __init__(self, sources: Sources, as_of: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS):
        self.sources = sources
        self.spark = sources.spark
        self.as_of = as_of
        self.run_ts = run_ts

    def use(self, name: str, df: DataFrame) -> DataFrame:
        """Make ``df`` (for example a published copy) the product ``name`` for everything built later."""
        self.__dict__[name] = df
        return df

    def product(self, name: str) -> DataFrame:
        return getattr(self, name)

    def publish_shared(self, store, names=SHARED_PRODUCTS, prefix: str = "") -> None:
        """Write the products that many others read to ``store`` once and read them from there.

        Used when one job reads many products of the same build: each shared
        product is computed once, and the written table cuts its lineage, so
        a lost executor costs a re-read rather than a rebuild from the feeds.
        """
        for name in names:
            self.use(name, store.publish(self.product(name), f"{prefix}{name}"))

    # staging
    @cached_property
    def stg_inspection_lot(self) -> DataFrame:
        return staging.stg_inspection_lot(self.sources["sap_qals"])

    @cached_property
    def stg_usage_decision(self) -> DataFrame:
        return staging.stg_usage_decision(self.sources["sap_qave"])

    @cached_property
    def stg_inspection_result(self) -> DataFrame:
        return staging.stg_inspection_result(self.sources["sap_qamr"])

    @cached_property
    def stg_notification(self) -> DataFrame:
        return staging.stg_notification(self.sources["sap_qmel"])

    @cached_property
    def stg_defect_item(self) -> DataFrame:
        return staging.stg_defect_item(self.sources["sap_qmfe"])

    @cached_property
    def stg_defect_code(self) -> DataFrame:
        return staging.stg_defect_code(self.sources["sap_qpct"])

    @cached_property
    def stg_characteristic(self) -> DataFrame:
        return staging.stg_characteristic(self.sources["qm_characteristic"])

    @cached_property
    def stg_production_order(self) -> DataFrame:
        return staging.stg_production_order(self.sources["production_order"])

    # entities
    @cached_property
    def inspection_lot(self) -> DataFrame:
        return entities.inspection_lot(self.stg_inspection_lot, self.stg_usage_decision, self.run_ts)

    @cached_property
    def inspection_result(self) -> DataFrame:
        return entities.inspection_result(self.stg_inspection_result, self.run_ts)

    @cached_property
    def defect(self) -> DataFrame:
        return entities.defect(self.stg_defect_item, self.stg_notification, self.stg_defect_code, self.run_ts)

    @cached_property
    def material(self) -> DataFrame:
        return entities.material(self.inspection_lot, self.stg_production_order)

    @cached_property
    def characteristic(self) -> DataFrame:
        return entities.characteristic(self.stg_characteristic, self.run_ts)

    @cached_property
    def characteristic_history(self) -> DataFrame:
        return entities.characteristic_history(self.sources["qm_characteristic_history"])

    # dimensions
    @cached_property
    def dim_inspection_lot(self) -> DataFrame:
        return dimensions.dim_inspection_lot(self.inspection_lot, self.as_of)

    @cached_property
    def dim_inspection_lot_v1(self) -> DataFrame:
        return dimensions.dim_inspection_lot_v1(self.dim_inspection_lot)

    @cached_property
    def dim_lot_profile(self) -> DataFrame:
        return dimensions.dim_lot_profile(self.inspection_lot)

    @cached_property
    def dim_material(self) -> DataFrame:
        return dimensions.dim_material(self.material)

    @cached_property
    def dim_characteristic(self) -> DataFrame:
        return dimensions.dim_characteristic(self.characteristic)

    @cached_property
    def dim_characteristic_history(self) -> DataFrame:
        return dimensions.dim_characteristic_history(self.characteristic_history, self.as_of)

    @cached_property
    def dim_defect_code(self) -> DataFrame:
        return dimensions.dim_defect_code(self.stg_defect_code)

    @cached_property
    def dim_production_order(self) -> DataFrame:
        return dimensions.dim_production_order(self.stg_production_order)

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return dimensions.dim_calendar(self.sources["calendar_day"])

    # facts, bridge, aggregate
    @cached_property
    def judged_results(self) -> DataFrame:
        return facts.judged_results(
            self.inspection_result, self.dim_inspection_lot, self.dim_characteristic_history, self.dim_characteristic
        )

    @cached_property
    def fct_inspection_result(self) -> DataFrame:
        return self.judged_results.drop("effective_target_value")

    @cached_property
    def lifecycle_rows(self) -> DataFrame:
        return facts.lifecycle_rows(self.inspection_lot, self.defect, self.dim_production_order, self.as_of)

    @cached_property
    def fct_inspection_lot_lifecycle(self) -> DataFrame:
        return self.lifecycle_rows.drop("lot_quantity")

    @cached_property
    def fct_quality_defect(self) -> DataFrame:
        return facts.fct_quality_defect(
            self.defect, self.dim_inspection_lot, self.dim_defect_code, self.dim_production_order
        )

    @cached_property
    def bridge_lot_defect_code(self) -> DataFrame:
        return facts.bridge_lot_defect_code(self.defect, self.dim_inspection_lot)

    @cached_property
    def agg_quality_kpi(self) -> DataFrame:
        return facts.agg_quality_kpi(self.dim_inspection_lot, self.inspection_result, self.defect)

    # metrics and analyses
    @cached_property
    def metric_accepted_lots(self) -> DataFrame:
        return metrics.metric_accepted_lots(self.fct_inspection_lot_lifecycle)

    @cached_property
    def metric_decided_lots(self) -> DataFrame:
        return metrics.metric_decided_lots(self.fct_inspection_lot_lifecycle)

    @cached_property
    def metric_defect_quantity(self) -> DataFrame:
        return metrics.metric_defect_quantity(self.fct_inspection_lot_lifecycle)

    @cached_property
    def metric_first_pass_yield(self) -> DataFrame:
        return metrics.metric_first_pass_yield(self.fct_inspection_lot_lifecycle)

    @cached_property
    def cycle_time_by_material(self) -> DataFrame:
        return analyses.cycle_time_by_material(self.fct_inspection_lot_lifecycle)

    @cached_property
    def quality_trend_monthly(self) -> DataFrame:
        return analyses.quality_trend(self.spark, self.lifecycle_rows, "month")

    @cached_property
    def quality_trend_weekly(self) -> DataFrame:
        return analyses.quality_trend(self.spark, self.lifecycle_rows, "week")

    @cached_property
    def defect_pareto_by_material(self) -> DataFrame:
        return analyses.defect_pareto_by_material(self.fct_quality_defect, self.dim_inspection_lot)

    @cached_property
    def characteristic_capability(self) -> DataFrame:
        return analyses.characteristic_capability(self.fct_inspection_result)

    @cached_property
    def spec_revision_impact(self) -> DataFrame:
        return analyses.spec_revision_impact(self.fct_inspection_result)

    @cached_property
    def allocate_lot_quantity_to_codes(self) -> DataFrame:
        return analyses.allocate_measure(
            self.bridge_lot_defect_code, self.dim_inspection_lot, self.dim_defect_code, "lot_quantity"
        )

    @cached_property
    def material_quality_scorecard(self) -> DataFrame:
        return analyses.material_quality_scorecard(
            self.agg_quality_kpi, self.cycle_time_by_material, self.fct_quality_defect, self.dim_inspection_lot
        )
