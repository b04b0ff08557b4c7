"""Specification limits by valid day and known day, against a search through all versions."""

from __future__ import annotations

import datetime as dt
import random

from inspectra import jobs
from inspectra.plans.known_limits import dated_versions, limits_by_known_day, limits_known_on

START = dt.date(2026, 1, 1)
VERSION = "characteristic_code string, version bigint, valid_from date, target_value double, lower_spec_limit double, upper_spec_limit double"


def test_limits_of_any_day_as_known_on_any_day(spark):
    rng = random.Random(3)
    day = lambda: START + dt.timedelta(days=rng.randrange(12))
    rows = [(code, n, day(), float(n), None, rng.random(), day()) for code in "abcd" for n in range(rng.choice([1, 4, 9]))]
    limits = limits_by_known_day(spark.createDataFrame(rows, VERSION + ", known date")).persist()
    for known in range(-1, 13, 2):
        for valid in range(-1, 13, 3):
            x, y = START + dt.timedelta(days=known), START + dt.timedelta(days=valid)
            want = {}
            for code, n, valid_from, *_, since in rows:
                if since <= x and valid_from <= y:
                    want[code] = max(want.get(code, (START, -1)), (valid_from, n))
            got = limits_known_on(limits, x, y).collect()
            assert sorted((r.characteristic_code, r.valid_from, r.version) for r in got) == sorted((c, *v) for c, v in want.items())


def test_version_is_known_when_the_master_had_its_limits(spark):
    history = spark.createDataFrame([("a", 1, START, 1.0, None, 2.0), (" a", 2, START, 1.0, 0.5, 2.0), ("a", 2, START, 1.0, 0.5, 2.0)], VERSION)
    stamps = ["20260301080000.000000000", "20260205080000.000000000", None]
    master = spark.createDataFrame([("a ", 1.0, None, 2.0, s) for s in stamps], "merknr string, sollwert double, toleranzun double, toleranzob double, glchangetime string")
    got = {r.version: r.known for r in dated_versions(history, master).collect()}
    assert got == {1: dt.date(2026, 2, 5), 2: START}


def test_latest_knowledge_gives_one_version_per_day(spark, small):
    limits = jobs.specification_limits_known(spark, small)
    now = limits_known_on(limits, dt.date(2026, 6, 30), dt.date(2026, 6, 30))
    assert 0 < now.count() == now.select("characteristic_code").distinct().count()
