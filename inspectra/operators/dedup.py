"""Latest row per business key from a change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces of every string column; case and inner spaces stay."""
    return df.select(
        *[
            F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep one row per key: the greatest ``order_col``, NULLs losing.

    Remaining ties go to the row greatest in the other columns in schema order
    (descending, NULLs last), so exact repeats collapse to one row and the
    result does not depend on input order.  A NULL key forms one group.

    Planned as ``row_number() == 1``: Spark inserts a partial per-partition
    top-1 (``WindowGroupLimit``) before the shuffle, so a hot key sends at most
    one row per map task across the network.
    """
    keys = list(keys)
    tie = [c for c in df.columns if c not in keys and c != order_col]
    order = [F.col(order_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
