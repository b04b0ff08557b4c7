"""Streams deliver the same tables as the batch jobs, whatever the file order and batch size."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from inspectra import jobs
from inspectra.plans.schemas import LOT_BUSINESS_COLUMNS
from inspectra.sources.feeds import FEED_SCHEMAS, Sources
from inspectra.sources.store import TableStore, work_folder
from inspectra.streaming import staged as streams

from conftest import rows_of


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)


def _split_feeds(spark, folder: str, feeds, parts: int = 5) -> str:
    """Copy feeds into a new folder, each as several files of randomly assigned rows."""
    out = tempfile.mkdtemp(prefix="run-stream-")
    src = Sources(spark, folder)
    for feed in feeds:
        chunk = (F.rand(seed=7) * parts).cast("int")
        src[feed].withColumn("_chunk", chunk).repartition(parts, "_chunk").drop("_chunk").write.parquet(
            f"{out}/{feed}.parquet"
        )
    return out


def test_streamed_staging_equals_batch_staging(spark, small):
    folder = _split_feeds(spark, small, ["sap_qamr"])
    reread = spark.read.parquet(f"{folder}/sap_qamr.parquet")
    assert reread.count() == Sources(spark, small)["sap_qamr"].count()
    got = streams.stream_staged_results(spark, folder, TableStore(spark, work_folder(spark, "t-stream")))
    assert rows_of(got.collect()) == rows_of(jobs.stg_inspection_result(spark, small).collect())


def test_streamed_conformance_equals_batch_counts(spark, small):
    folder = _split_feeds(spark, small, ["sap_qamr"])
    got = streams.stream_result_conformance(spark, folder, TableStore(spark, work_folder(spark, "t-conf")))
    res = jobs.inspection_result(spark, small)
    v = F.col("is_in_spec")
    want = res.groupBy("characteristic_code").agg(
        F.count(F.lit(1)).alias("results"), F.count_if(v).alias("in_spec"), F.count_if(~v).alias("out_of_spec"), F.count_if(v.isNull()).alias("unjudged")
    )
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_streamed_lot_upsert_equals_batch_lots(spark, small):
    folder = _split_feeds(spark, small, ["sap_qals", "sap_qave"], parts=3)
    got = streams.stream_inspection_lot_upsert(spark, folder, TableStore(spark, work_folder(spark, "t-lots")))
    want = jobs.inspection_lot(spark, small).select(*LOT_BUSINESS_COLUMNS)
    assert rows_of(got.collect()) == rows_of(want.collect())


def _measurements(spark, nights) -> str:
    """A result feed with one file per night, of rows (lot, measured value, day of June)."""
    out = tempfile.mkdtemp(prefix="run-stream-")
    for rows in nights:
        feed = [(lot, "C1", value, 1.0, 0.0, 2.0, f"202606{day:02d}120000.000000000") for lot, value, day in rows]
        spark.createDataFrame(feed, FEED_SCHEMAS["sap_qamr"]).coalesce(1).write.mode("append").parquet(f"{out}/sap_qamr.parquet")
    return out


NIGHTS = [[("L1", 1.0, 1), ("L2", 5.0, 1), (None, 1.0, 1)], [("L1 ", 9.0, 2), ("L3", 1.0, 2)], [("L1", 1.5, 1), (None, 9.0, 3)]]


def test_conformance_follows_remeasurements_over_batches(spark):
    store = TableStore(spark, work_folder(spark, "t-revised"))
    got = streams.stream_result_conformance(spark, _measurements(spark, NIGHTS), store)
    assert [tuple(r) for r in got.collect()] == [("C1", 4, 1, 3, 0)]


@pytest.mark.parametrize("most", [50, 1])
def test_batches_add_only_their_rows_to_the_staged_table(spark, monkeypatch, most):
    monkeypatch.setattr(streams, "MOST_ADDITIONS", most)
    store = TableStore(spark, work_folder(spark, "t-added"))
    got = streams.stream_staged_results(spark, _measurements(spark, NIGHTS), store)
    assert rows_of(got.select("prueflos", "mittelwert").collect()) == rows_of([("L1", 9.0), ("L2", 5.0), ("L3", 1.0), (None, 9.0)])
    versions = [place.split("\n") for _, place in sorted(store.committed().items())]
    assert versions[0] == versions[1][:1] and len(versions[1]) == 2
    assert versions[2][:2] == versions[1] if most == 50 else len(versions[2]) == 1


def test_many_small_files_are_one_batch(spark, monkeypatch):
    monkeypatch.undo()
    store = TableStore(spark, work_folder(spark, "t-small-files"))
    assert streams.stream_staged_results(spark, _measurements(spark, NIGHTS), store).count() == 4
    assert len(store.committed()) == 1


@pytest.mark.parametrize("batch_bytes, batches", [(1, 3), (streams.BATCH_BYTES, 1)])
def test_lots_are_upserted_from_rows_in_any_order(spark, monkeypatch, batch_bytes, batches):
    """A decision comes before its lot, an older change of the lot after the latest one."""
    monkeypatch.setattr(streams, "BATCH_BYTES", batch_bytes)
    out = tempfile.mkdtemp(prefix="run-stream-")
    stamp = "202606{:02d}120000.000000000".format
    files = [
        ("sap_qals", [("L2", "M1", "P1", 5, "04", "20260601", "O1", stamp(1))]),
        ("sap_qals", [("L1", "M2", "P1", 7, "04", "20260601", "O1", stamp(3))]),
        ("sap_qals", [("L1 ", "M1", "P1", 6, "04", "20260601", "O1", stamp(2))]),
        ("sap_qave", [("L1", "A", 7, "20260602", stamp(2))]),
    ]
    for feed, rows in files:
        spark.createDataFrame(rows, FEED_SCHEMAS[feed]).coalesce(1).write.mode("append").parquet(f"{out}/{feed}.parquet")
    store = TableStore(spark, work_folder(spark, "t-lot-order"))
    got = streams.stream_inspection_lot_upsert(spark, out, store).select("inspection_lot_number", "material_number", "lot_quantity", "lot_status")
    assert rows_of(got.collect()) == rows_of([("L1", "M2", 7, "ACCEPTED"), ("L2", "M1", 5, "IN_INSPECTION")])
    assert sum(name.startswith("inspection_lot@") for name in store.committed()) == batches
