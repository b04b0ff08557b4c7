"""Shared fixtures: one local Spark session and the folder of delivered test tables."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("inspectra-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = data_root / "odd"
    if not path.exists():
        pytest.skip("no odd tables next to the scale folders")
    return str(path)


def rows_of(df, ndigits: int = 6) -> list[tuple]:
    """Rows as sorted tuples, floats rounded and decimals as ints, for order-free comparison."""
    import decimal

    def norm(v):
        if isinstance(v, float):
            return round(v, ndigits)
        if isinstance(v, decimal.Decimal):
            return int(v)
        return v

    out = [tuple(norm(v) for v in r) for r in df]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v) for v in r))


def assert_same_rows(got, want, rel: float = 1e-9) -> None:
    """Order-free row comparison; floats agree to a relative ``rel`` (summation order may differ)."""
    import decimal
    import math

    def norm(v):
        return int(v) if isinstance(v, decimal.Decimal) else v

    def key(r):
        return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v) for v in r)

    a = sorted((tuple(norm(v) for v in r) for r in got), key=key)
    b = sorted((tuple(norm(v) for v in r) for r in want), key=key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=1e-12), (ra, rb)
            else:
                assert va == vb, (ra, rb)
