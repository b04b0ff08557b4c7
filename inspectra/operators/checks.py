"""Data checks: each returns the failing rows, so an empty result means the check passes.

Checks are lazy DataFrames like any other product; only storing their
failures (``TableStore.publish``) or counting them runs a job.  Grouping
checks aggregate map-side before they shuffle, so a hot value costs one row
per task, not one row per occurrence.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import date_lit


@dataclass(frozen=True)
class Check:
    """A named check over one table; ``severity`` is 'error' or 'warn' (warnings never block)."""

    name: str
    table: str
    failures: DataFrame
    severity: str = "error"


def check_not_null(df: DataFrame, col: str, report: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull()).select(*(report or df.columns))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once: ``value``, ``n_records``."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Combinations of ``cols`` occurring more than once (NULLs group together), with ``n_records``."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Values of ``col`` outside ``values`` (exact; NULL passes): ``value``, ``n_records``."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
    )


def check_relationship(
    child: DataFrame, col: str, parent: DataFrame, key: str, report: Sequence[str] | None = None
) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no parent row with that ``key``."""
    parents = parent.select(F.col(key).alias("_parent_key")).distinct()
    orphans = child.filter(F.col(col).isNotNull()).join(
        parents, F.col(col) == F.col("_parent_key"), "left_anti"
    )
    return orphans.select(*(report or child.columns))


def check_range(
    df: DataFrame,
    col: str,
    lo: float | None = None,
    hi: float | None = None,
    report: Sequence[str] | None = None,
) -> DataFrame:
    """Rows with ``col`` outside the inclusive bounds ``[lo, hi]``; NULL passes."""
    c = F.col(col)
    outside = F.lit(False)
    if lo is not None:
        outside = outside | (c < F.lit(lo))
    if hi is not None:
        outside = outside | (c > F.lit(hi))
    return df.filter(outside).select(*(report or df.columns))


def check_not_in_future(df: DataFrame, col: str, as_of: dt.date, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` lies after ``as_of``: the keys and ``offending_value``; NULL passes."""
    return df.filter(F.col(col) > date_lit(as_of)).select(*keys, F.col(col).alias("offending_value"))


def check_row_exists(df: DataFrame, predicate: Column, message: str) -> DataFrame:
    """One ``failure`` row with ``message`` when no row satisfies ``predicate``, else no row.

    Stops at the first matching row (``limit(1)``) and never collects.
    """
    found = df.filter(predicate).limit(1).agg(F.count(F.lit(1)).alias("_found"))
    return found.filter(F.col("_found") == 0).select(F.lit(message).alias("failure"))


def check_sums_to_one(
    df: DataFrame, group: str, value: str, tolerance: float = 1e-4, sum_alias: str = "factor_sum"
) -> DataFrame:
    """Groups whose non-NULL ``value`` sum misses 1.0 by more than ``tolerance``; all-NULL groups pass."""
    sums = df.groupBy(group).agg(F.sum(value).alias(sum_alias))
    return sums.filter(F.abs(F.col(sum_alias) - F.lit(1.0)) > F.lit(tolerance))


def enforce_contract(df: DataFrame, declared: T.StructType, required: Sequence[str] = ()) -> DataFrame:
    """Violated rules of a publish gate: rule, failing_rows.

    'schema' (failing_rows 0) when column names, order or types differ from
    ``declared`` (nullability is not compared: Parquet reads are always
    nullable), and 'not_null:<col>' with the count of NULLs in each required
    column when positive.  NULL counts take one aggregation pass.
    """
    spark = df.sparkSession
    have = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    schema = T.StructType([T.StructField("rule", T.StringType()), T.StructField("failing_rows", T.LongType())])
    rules = [spark.createDataFrame([("schema", 0)], schema)] if have != want else []
    present = [c for c in required if c in df.columns]
    if present:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in present])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(f"not_null:{c}").alias("rule"), F.col(c).alias("failing_rows")) for c in present])
            ).alias("_r")
        ).select("_r.rule", "_r.failing_rows")
        rules.append(stacked.filter(F.col("failing_rows") > 0))
    if not rules:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, rules)
