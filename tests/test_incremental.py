"""Incremental runs: upsert semantics, marks, and resumable daily loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inspectra import jobs
from inspectra.plans.schemas import LOT_BUSINESS_COLUMNS, RESULT_BUSINESS_COLUMNS
from inspectra.plans.star import StarSchema
from inspectra.sources.feeds import FEED_SCHEMAS, Sources

from conftest import rows_of


def test_lot_incremental_matches_rebuild_when_changes_are_recent(spark, small):
    merged = jobs.inspection_lot_incremental(spark, small)
    full = StarSchema(Sources(spark, small)).inspection_lot
    changed_mark = merged.agg(F.max("sync_datetime")).first()[0]
    assert changed_mark is not None
    assert merged.count() == merged.select("inspection_lot_number").distinct().count()
    # Lots whose latest change is recent are rebuilt from the full feeds.
    recent = full.filter(F.col("sync_datetime") >= F.lit("2026-03-28").cast("timestamp_ntz")).select(*LOT_BUSINESS_COLUMNS)
    got = merged.join(recent.select("inspection_lot_number"), "inspection_lot_number", "left_semi").select(*LOT_BUSINESS_COLUMNS)
    assert rows_of(got.collect()) == rows_of(recent.collect())
    # Replaced rows keep the first run's creation time.
    kept = merged.filter(F.col("creation_datetime") == F.lit("2026-03-31 23:00:00").cast("timestamp_ntz")).count()
    assert kept > 0


def test_result_incremental_misses_only_old_changes(spark, small):
    merged = jobs.inspection_result_incremental(spark, small).select(*RESULT_BUSINESS_COLUMNS)
    full = StarSchema(Sources(spark, small)).inspection_result
    recent = full.filter(F.col("sync_datetime") >= F.lit("2026-03-28").cast("timestamp_ntz")).select(*RESULT_BUSINESS_COLUMNS)
    keys = ["inspection_lot_number", "characteristic_code"]
    got = merged.alias("m").join(recent.select(*keys).alias("r"), [F.col(f"m.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys], "left_semi")
    assert rows_of(got.collect()) == rows_of(recent.collect())


def _results(spark, rows):
    return spark.createDataFrame([(lot, "C1", value, 1.0, 0.0, 2.0, stamp) for lot, value, stamp in rows], FEED_SCHEMAS["sap_qamr"])
