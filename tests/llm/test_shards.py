"""Shards: nearly equal bytes, every row once, slots without gaps."""

from __future__ import annotations

from collections import Counter, defaultdict

from inspectra.llm import shards as s
from inspectra.sources.store import work_folder


def test_small_table(spark, medium):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    rows = s.document_shards(spark, medium).collect()
    assert Counter(r.doc_id for r in rows) == Counter(docs.keys())
    size, slots, of_text = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len(docs[r.doc_id].encode()) + 16
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        of_text[docs[r.doc_id]].add(r.shard)
    assert set(size) <= set(range(40))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    mean, longest = sum(size.values()) / 40, max(r["size"] for r in rows)
    assert all(abs(size[k] - mean) <= longest + 0.01 * mean for k in range(40))
    assert sum(len(x) - 1 for x in of_text.values()) <= 39


def test_one_text_in_most_rows_and_odd_columns(spark):
    rows = [(i, "same" * 5 if i % 3 else f"text {i}", "x", 1) for i in range(4000)] + [(None, None, None, 2), (7, "same" * 5, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, bin int").repartition(7)
    out = s.shard_rows(docs, work_folder(spark, "test-shards"), 8)
    assert out.columns == ["doc_id", "text", "bin", "shard", "slot"]
    got = out.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((i, t) for i, t, *_ in rows)
    size = Counter()
    for r in got:
        size[r.shard] += len(r.text or "") + 16
    assert max(size.values()) - min(size.values()) <= 0.02 * sum(size.values()) / 8 + 80


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert s.shard_rows(docs, work_folder(spark, "test-shards")).count() == 0
