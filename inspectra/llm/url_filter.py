"""URL allow and block rules by a sort-merge range join.

A rule names a host and the start of a path.  It fits the host and all its
subdomains.  With the labels of hosts reversed (``com.example.www.``), all hosts that a
rule fits lie in one interval of keys, and two intervals are nested or apart.
Pages and rules are dealt to ranges of keys, a rule to every range that its
interval meets, and sorted.  One sweep over a range keeps the stack of the
rules whose interval is open.  Ranges are cut by host, path and page, so one host's pages
spread over many tasks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table

RULES_SCHEMA = "host string, path string, verdict string"
#: (host, path, verdict)
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Keys per range that the borders are estimated from.
KEYS_PER_RANGE = 60
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LAST = "\U0010ffff"


def reversed_host(host: Column) -> Column:
    """``com.example.www.`` for ``www.example.com``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", ranges: int | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row's ``url``.

    The rule with the longest host and path together decides, of equally long ones that with the longer
    host, and ``block`` of two verdicts on one rule.  Without a rule (a missing url or one without
    ``://`` has none) ``rule`` is null and the verdict is ``otherwise``.  Rules
    with a missing value are no rules.  Other columns are left out.
    """
    spark = pages.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = lambda k: F.coalesce(F.regexp_extract("url", _URL, k), F.lit(""))
    urls = pages.select("page_id", F.translate(part(1), _UPPER, _LOWER).alias("host"), part(2).alias("path"))
    # a page's key goes on behind its host's, so that equal hosts, and equal urls, can be parted
    urls = urls.withColumn(
        "key", F.concat(reversed_host(F.col("host")), F.lit("\0"), "path", F.lit("\0"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    )
    total = max(1, pages.count())
    sample = urls.select("key").sample(min(1.0, n * KEYS_PER_RANGE / total), seed=7).limit(2 * n * KEYS_PER_RANGE)
    keys = sorted(r.key for r in sample.collect())
    borders = keys[KEYS_PER_RANGE // 2 :: KEYS_PER_RANGE]

    def in_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges_ = [bisect_right(borders, k.as_py()) for k in batch.column("key")]
            yield pa.RecordBatch.from_arrays([pa.array(ranges_, pa.int32()), *batch.columns], ["range", *batch.schema.names])

    def open_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = [
                (at, i)
                for i, k in enumerate(batch.column("key").to_pylist())
                for at in range(bisect_right(borders, k), bisect_right(borders, k + _LAST) + 1)
            ]
            rows = batch.take(pa.array([i for _, i in met], pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([at for at, _ in met], pa.int32()), *rows.columns], ["range", *batch.schema.names])

    kept = rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    kept = kept.select("host", "path", reversed_host(F.col("host")).alias("key"), "verdict")
    fields = "host string, path string, key string"
    events = (
        urls.mapInArrow(in_range, f"range int, page_id long, {fields}")
        .withColumn("verdict", F.lit(None).cast("string"))
        .unionByName(kept.mapInArrow(open_in, f"range int, {fields}, verdict string").withColumn("page_id", F.lit(None).cast("long")))
        .select("range", "key", "page_id", "host", "path", "verdict")
    )

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, open_rules = None, []  # key, host and the host's rules by path, outermost first
        for batch in batches:
            out = []
            for range_, key, page_id, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                if range_ != at:
                    at, open_rules = range_, []
                while open_rules and not key.startswith(open_rules[-1][0]):
                    open_rules.pop()
                if verdict is not None:
                    if not open_rules or open_rules[-1][0] != key:
                        open_rules.append((key, host, {}))
                    open_rules[-1][2][path] = verdict
                    continue
                found = (-1, -1, None, otherwise)
                for _, rule_host, paths in open_rules:
                    for size in {len(p) for p in paths}:
                        if (start := path[:size]) in paths and len(start) == size:
                            found = max(found, (len(rule_host) + size, len(rule_host), rule_host + start, paths[start]), key=lambda f: f[:2])
                out.append((page_id, host, path, found[2], found[3]))
            columns = list(zip(*out)) or [[]] * 5
            kinds = [pa.int64()] + [pa.string()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["page_id", "host", "path", "rule", "verdict"]
            )

    ordered = events.repartition(n, "range").sortWithinPartitions("range", "key")
    return ordered.mapInArrow(sweep, "page_id long, host string, path string, rule string, verdict string")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the site's rules on every page's url."""
    return judge_urls(table(spark, tables_dir, "pages"), spark.createDataFrame(RULES, RULES_SCHEMA))
