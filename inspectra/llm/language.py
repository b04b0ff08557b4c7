"""Language identification with bit-sliced Bloom filters of character n-grams.

Training counts the four-letter runs of every labelled text.  A run belongs to each language in
which it is frequent enough, so one run can belong to several.  All languages share one filter: each of
its slots is a row of bits, one bit for each language, and the rows of a run's slots, joined by AND, name
all its languages at once.

A text's language is the one that holds most of its runs.  Counts are first corrected for runs that a
filter seems to hold by chance.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import add_from_text, map_arrow, slices, table, written

GRAM = 4
#: Least share of a language's runs that a run must have.  At most one over this many runs can reach it.
LEAST_SHARE = 2e-6
#: A run belongs to a language if it is at least this frequent there, compared with where it is most frequent.
LEAST_OF_HIGHEST = 0.5
#: Slots for each run of the largest language, and slots that a run takes.  Both give one chance hit in about 100.
SLOTS_PER_RUN, SLOTS = 10, 5
UNKNOWN = "und"
#: Characters of text, and distinct runs, that a task handles at once.
CHARACTERS, RUNS = 1_000_000, 500_000
_SPACE, _EDGE = 32, 0
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


@functools.cache
def _letters() -> np.ndarray:
    """For each code point: its lower-case letter, or a space if it is no letter."""
    out = np.full(0x110000, _SPACE, dtype=np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            out[code] = ord(low) if len(low) == 1 else code
    return out


def gram_hashes(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all runs of four letters, and the place in ``texts`` of the text that each comes from.

    Runs of other characters count as one space, and so do both ends of a text.  Only texts without a letter have no runs.
    """
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    codes = _letters()[np.frombuffer((" " + " \0 ".join(texts) + " \0").encode("utf-32-le"), dtype=np.uint32)]
    edges = np.cumsum(lengths + 3) - 1
    codes[edges] = _EDGE
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)
    text = np.cumsum(codes == _EDGE, dtype=np.int32)[keep]
    codes = codes[keep].astype(np.uint64)
    for at in range(0, len(codes) - GRAM + 1, CHARACTERS):
        part = codes[at : at + CHARACTERS + GRAM - 1]
        n = len(part) - GRAM + 1
        inside = np.ones(n, dtype=bool)
        hashes = np.zeros(n, dtype=np.uint64)
        for k in range(GRAM):
            if k < GRAM - 1:  # the end of a text may close a run: one letter and its two spaces are three characters
                inside &= part[k : k + n] != _EDGE
            hashes = (hashes ^ part[k : k + n]) * _MIX[0]
            hashes ^= hashes >> np.uint64(29)
        yield hashes[inside], text[at : at + n][inside]


@dataclass
class LanguageFilters:
    """All languages' filters as one table: ``slots[i]`` holds a bit for each language that uses slot i."""

    languages: list[str]
    slots: np.ndarray

    @staticmethod
    def places(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
        step = (hashes * _MIX[1]) >> np.uint64(32) | np.uint64(1)
        for k in range(SLOTS):
            yield ((hashes + np.uint64(k) * step) * _MIX[2] >> np.uint64(24)) % np.uint64(size)

    @classmethod
    def of(cls, languages: list[str], runs: np.ndarray, masks: np.ndarray) -> LanguageFilters:
        """``masks``: for each run the bits of its languages, one row of bytes."""
        largest = int(np.unpackbits(masks, axis=1).sum(axis=0, dtype=np.int64).max(initial=1))
        slots = np.zeros((largest * SLOTS_PER_RUN, masks.shape[1]), dtype=np.uint8)
        for place in cls.places(runs, len(slots)):
            np.bitwise_or.at(slots, place, masks)
        return cls(languages, slots)

    def chance(self) -> np.ndarray:
        """For each language, how often a run that it lacks seems to be in its filter."""
        return np.unpackbits(self.slots, axis=1, count=len(self.languages)).mean(axis=0) ** SLOTS

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language of each text, and the share of its runs that belong to it."""
        held = np.zeros((len(texts), len(self.languages)))
        total = np.zeros(len(texts), dtype=np.int64)
        for hashes, text in gram_hashes(texts) if texts else ():
            found = np.bitwise_and.reduce([self.slots[p] for p in self.places(hashes, len(self.slots))])
            total += np.bincount(text, minlength=len(texts))
            bits = np.unpackbits(found, axis=1, count=len(self.languages))
            for k in range(len(self.languages)):
                held[:, k] += np.bincount(text, weights=bits[:, k], minlength=len(texts))
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        chance = self.chance()
        share = (held / np.maximum(total, 1)[:, None] - chance) / (1 - chance)
        best = share.argmax(axis=1)
        score = np.where(total > 0, np.clip(share.max(axis=1), 0, 1), 0)
        return [self.languages[k] if n else UNKNOWN for k, n in zip(best.tolist(), total.tolist())], score.tolist()


def count_runs(labelled: DataFrame) -> DataFrame:
    """``lang``, ``run`` (a hash) and ``n``: how often each run of letters occurs in the texts of each language."""

    def make():
        def step(batch: pa.RecordBatch):
            for part in slices(batch, 1, 4 * CHARACTERS):
                langs = part.column(0).dictionary_encode()
                texts = [t or "" for t in part.column(1).to_pylist()]
                of_text = langs.indices.to_numpy()
                for hashes, text in gram_hashes(texts):
                    for k in np.unique(of_text[text]).tolist():
                        runs, n = np.unique(hashes[of_text[text] == k], return_counts=True)
                        lang = pa.array([langs.dictionary[k].as_py()] * len(runs), pa.string())
                        yield pa.RecordBatch.from_arrays([lang, pa.array(runs.view(np.int64)), pa.array(n)], ["lang", "run", "n"])

        return step

    counts = map_arrow(labelled.select("lang", "text"), "lang string, run long, n long", make)
    return counts.groupBy("lang", "run").agg(F.sum("n").alias("n"))


def train_languages(labelled: DataFrame) -> LanguageFilters:
    """Filters for every language of ``labelled`` (``text``, ``lang``), from all its texts.

    Rows without a language are left out, missing and empty texts add nothing, repeated rows count
    each time.  Without any rows there are no languages, and every text is unknown.
    """
    counts = written(labelled.sparkSession, count_runs(labelled.where("lang is not null and text is not null")), "runs")
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals, key=lambda k: (-totals[k], k))  # of languages that are equally likely, the larger one is chosen
    if not languages:
        return LanguageFilters([], np.zeros((1, 1), dtype=np.uint8))
    place = F.create_map(*[F.lit(x) for k, lang in enumerate(languages) for x in (lang, k)])
    total = F.create_map(*[F.lit(x) for lang in languages for x in (lang, float(totals[lang]))])
    share = counts.select("run", place[F.col("lang")].alias("k"), (F.col("n") / total[F.col("lang")]).alias("share"))
    by_run = share.groupBy("run").agg(F.max("share").alias("highest"), F.collect_list(F.struct("k", "share")).alias("found"))
    kept = by_run.select("run", F.filter("found", lambda x: (x["share"] >= LEAST_SHARE) & (x["share"] >= LEAST_OF_HIGHEST * F.col("highest"))).alias("found"))
    rows = kept.where(F.size("found") > 0).select("run", F.transform("found", lambda x: x["k"]).alias("languages")).toArrow()
    lists = rows.column("languages").combine_chunks()
    of_run = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
    member = lists.flatten().to_numpy()
    masks = np.zeros((len(rows), -(-len(languages) // 8)), dtype=np.uint8)
    np.bitwise_or.at(masks, (of_run, member // 8), (128 >> (member % 8)).astype(np.uint8))
    return LanguageFilters.of(languages, rows.column("run").to_numpy().view(np.uint64), masks)


def identify_languages(docs: DataFrame, filters: LanguageFilters, keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``lang_score`` (0 to 1) to every row, from its whole ``text``.

    A missing text, or one without a letter, is ``und`` with a score of 0.  One row out for each row in,
    repeated rows too.  Columns of these two names are replaced, all others are kept.
    """
    return add_from_text(docs, "lang_pred string, lang_score double", lambda: lambda texts: list(filters.predict(texts)), keep)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed quarter."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    filters = train_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, filters, keep=["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
