"""Quality rules as a ledger of bits.

Each text is measured once.  Every rule sets one bit in ``failed`` if the text
fails it.  A policy is a set of rules, so deciding by another policy, or asking what a
rule costs, reads the ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table

_SPACE = r"[\x20\x09-\x0D]+"

#: Rules in the order of their bits: a text fails if the condition on its measurements holds.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 40 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "exclamations": "100 * n_exclaimed > 40 * n_words",
}
BASE_RULES = ["few_words", "repeated_phrases"]
#: Rules of each version of the policy.
POLICIES = {1: BASE_RULES, 2: list(RULES)}


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of three found twice or more, from an array of words.

    Runs are compared by 64-bit hashes and brought together by sorting, so long texts stay cheap.
    """

    def covered(runs: Column) -> Column:
        same = lambda run, i: F.coalesce(F.get(runs, i)["run"] == run["run"], F.lit(False))
        found = F.filter(runs, lambda run, i: same(run, i + 1) | (F.when(i > 0, same(run, i - 1)).otherwise(F.lit(False))))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        grow = lambda so_far, at: F.struct(
            (so_far["n"] + at + 3 - F.greatest(at, so_far["end"])).alias("n"), (at + 3).alias("end")
        )
        return F.aggregate(F.array_sort(F.transform(found, lambda run: run["at"])), start, grow, lambda so_far: so_far["n"])

    def runs(hashes: Column) -> Column:
        run = lambda at: F.struct(F.xxhash64(F.get(hashes, at), F.get(hashes, at + 1), F.get(hashes, at + 2)).alias("run"), at.alias("at"))
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(hashes) - 3), run))

    counted = with_value(F.transform(words, lambda w: F.xxhash64(w)), lambda h: with_value(runs(h), covered))
    return F.when(F.size(words) < 3, 0).otherwise(counted).cast("long")


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements of every row's whole ``text`` and the bits of the rules it fails.

    A missing text has no words and no lines.  Other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    sums = with_value(
        words,
        lambda ws: F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            repeated_words(ws).alias("n_repeat_words"),
            F.size(F.filter(ws, lambda w: w.endswith("!"))).cast("long").alias("n_exclaimed"),
        ),
    )
    line_sums = with_value(
        lines,
        lambda ls: F.struct(F.size(ls).cast("long").alias("n_lines"), (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines")),
    )
    symbols = F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")
    measured = docs.select("doc_id", sums.alias("w"), line_sums.alias("l"), symbols.alias("n_symbols")).select("doc_id", "w.*", "l.*", "n_symbols")
    bits = [F.when(F.expr(rule), 1 << k).otherwise(0) for k, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", reduce(add, bits).cast("long"))


def mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << k for k, name in enumerate(RULES) if name in rules)


def passes(version: int) -> Column:
    """Whether a ledger row passes a version of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[version]))) == 0


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """For each ``rule`` of a policy: rows that fail it, and rows that would pass without it, in one pass."""
    policy = POLICIES[version]
    failed = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    counts = ledger.agg(
        *[F.count_if(failed.bitwiseAND(F.lit(mask([r]))) != 0).alias(f"{r}_failed") for r in policy],
        *[F.count_if(failed == mask([r])).alias(f"{r}_alone") for r in policy],
    )
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"{r}_failed").alias("n_failed"), F.col(f"{r}_alone").alias("n_alone")) for r in policy])
    return counts.select(F.inline(rows))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of every document and whether the newest policy keeps it."""
    ledger = quality_ledger(table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("failed").bitwiseAND(F.lit(mask(BASE_RULES))) != 0).alias("base_failed"),
        passes(max(POLICIES)).alias("kept"),
        "failed",
    )
