"""Lineage and change-detection columns appended to every entity table."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import row_hash
from ..functions.times import ts_ntz

AUDIT_COLUMNS = (
    "is_active",
    "sync_datetime",
    "source_system",
    "source_system_creation_datetime",
    "source_system_update_datetime",
    "raw_hash",
    "creation_datetime",
    "update_datetime",
)


def add_audit_columns(
    df: DataFrame,
    hash_cols: Sequence[str],
    sync: Column,
    run_ts: _dt.datetime,
    source_system: str = "sap",
    created: Column | None = None,
    updated: Column | None = None,
) -> DataFrame:
    """Append the eight audit columns.

    ``raw_hash`` covers only ``hash_cols``; it documents a change but gates
    nothing (a change outside those columns must still be written).
    ``creation_datetime`` and ``update_datetime`` are the run time.
    """
    sync_col = sync.cast("timestamp_ntz")
    run = ts_ntz(run_ts)
    return df.select(
        *df.columns,
        F.lit(True).alias("is_active"),
        sync_col.alias("sync_datetime"),
        F.lit(source_system).alias("source_system"),
        (created if created is not None else F.lit(None).cast("timestamp_ntz")).alias(
            "source_system_creation_datetime"
        ),
        (updated if updated is not None else sync_col).alias("source_system_update_datetime"),
        row_hash(*hash_cols).alias("raw_hash"),
        run.alias("creation_datetime"),
        run.alias("update_datetime"),
    )
