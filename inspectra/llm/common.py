"""Shared pieces of the text operators: reading tables, mapping texts in Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ..sources.store import work_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the delivery folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_text_file(path: str) -> str:
    """A vocabulary file's content, read where the job starts and sent along to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: later uses do not recompute it."""
    path = work_folder(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_arrow(
    df: DataFrame, schema: str | T.StructType, make: Callable[[], Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]]
) -> DataFrame:
    """``mapInArrow`` with state per task: ``make()`` runs once in each task and returns the batch function."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            yield from step(batch)

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, text: int, size: int = 4_000_000, rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most ``rows`` rows and about ``size`` bytes of the column at place ``text``.

    Only a single text that is larger makes a larger part.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = done = 0
    while at < batch.num_rows:
        to = min(at + rows, max(at + 1, int(np.searchsorted(ends, done + size, side="right"))))
        yield batch.slice(at, to - at)
        at, done = to, int(ends[to - 1])


def add_from_text(
    docs: DataFrame, fields: str, make: Callable[[], Callable[[list[str]], list[list]]], keep: list[str] | None = None
) -> DataFrame:
    """Adds columns that Python computes from ``text``.

    ``make()`` runs once in each task and returns a function from texts (missing
    ones as empty) to one list for each of ``fields``.  ``keep`` names the columns to
    carry along (default: all); one that is also in ``fields`` is replaced.
    """
    added = T.StructType.fromDDL(fields)
    kept = [c for c in (keep or docs.columns) if c not in added.names]
    row = docs.select(F.struct(*[docs[c] for c in kept]).alias("row"), docs["text"].alias("text"))
    schema = T.StructType([row.schema["row"], *added.fields])

    def make_step():
        compute = make()

        def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for part in slices(batch, 1):
                columns = compute([t or "" for t in part.column(1).to_pylist()])
                arrays = [pa.array(c, k) for c, k in zip(columns, [to_arrow_type(f.dataType) for f in added.fields])]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], schema.names)

        return step

    return map_arrow(row, schema, make_step).select("row.*", *added.names)
