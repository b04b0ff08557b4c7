"""The corpus pipeline: each stage's decisions take effect and clean documents stay."""

from __future__ import annotations

import corpus_pipeline as cp
import pytest


def test_stages_one_by_one(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").cache()
    held = docs.count()
    for name, stage in cp.STAGES[:-1]:
        out = stage(spark, docs, medium)
        assert out.columns == docs.columns and out.schema == docs.schema, name
        rows = out.collect()
        assert 0.7 * held < len(rows) <= held, name
        docs, held = spark.createDataFrame(rows, docs.schema).cache(), len(rows)
    assert docs.where("text rlike 'AKIA[A-Z0-9]{12,}|[0-9a-f]{32,}'").count() == 0
    last = cp.STAGES[-1][1](spark, docs, medium)
    assert last.count() == held


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_run(spark, request, folder):
    rows = cp.run(spark, request.getfixturevalue(folder)).collect()
    assert rows and all(len(r.ids) == 4 * r.n_tokens for r in rows)
