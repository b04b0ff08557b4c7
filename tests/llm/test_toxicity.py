"""Toxicity: restored disguises and accuracy on held-out labels.  Insults and disguises are made up for the test."""

from __future__ import annotations

import itertools
import random

import pytest

from inspectra.llm import toxicity as t


@pytest.fixture(scope="module")
def model(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{n}.parquet") for n in ("documents", "labels"))
    return t.train_toxicity(docs, labels.where(~t.held_out(labels.doc_id)))


def test_held_out_labels(spark, medium, model):
    rows = t.document_toxicity(spark, medium).collect()
    assert len(rows) == spark.read.parquet(f"{medium}/documents.parquet").count()
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{medium}/labels.parquet").collect()}
    held = [(r, truth[r.doc_id]) for r in rows if r.held_out and r.doc_id in truth]
    bad, good = [r for r, y in held if y], [r for r, y in held if not y]
    assert sum(r.predicted for r in bad) >= 0.8 * len(bad)
    assert sum(r.predicted for r in good) <= 0.04 * len(good)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_disguised_words_score_as_plain_ones(spark, model):
    clean = "and the tion of this ones with from that ".split()
    rng = random.Random(1)
    say = lambda w: " ".join(rng.sample(clean, 6) + [w] + rng.sample(clean, 6))
    words = ["idiot", "1d10t", "i d i o t", "IDIOT!!", "moron", "mooooron", "m.o.r.o.n", "m0r0n", "$tup1d", "stuuupid", "i d i o t.", "a m o r o n", "i d i o t m o r o n", "mo ron", "m" + "o" * 40 + "ron", "m" + " o" * 40 + " r o n", "1 d 1 0 t", "id-iot"]
    rows = [(i, say(w), "x") for i, w in enumerate(words)] + [(90, say("the"), "x"), (91, "", None), (92, None, None), (93, "a " * 50_000, None), (94, "l i " * 50_000, None), (95, "i0" * 200_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    scores = {r.doc_id: r.toxicity for r in t.score_toxicity(docs, model).collect()}
    missed = [w for i, w in enumerate(words) if scores[i] < t.THRESHOLD]
    assert not missed
    assert all(scores[i] < t.THRESHOLD for i in (90, 91, 92, 93, 94, 95))


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = t.train_toxicity(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert [r.toxicity < 0.3 for r in t.score_toxicity(docs, model).collect()] == [True, True]
    assert t.score_toxicity(docs.limit(0), model).count() == 0


def test_likeliest_reading_is_the_best_of_all(model):
    disguises, chars = t.Disguises(model.characters), model.characters

    def cost(reading):
        text = "".join(x for x, _ in reading)
        codes = [0, 0, *map(chars.code, text), 0]
        return sum(price for _, price in reading) - sum(chars.logs[codes[i], codes[i + 1], codes[i + 2]] for i in range(len(text) + 1))

    for word in ["1d10t", "m o r o n", "mo  ron", "a m0r*n", "ss tt", "a.b!", "é1 ée", "h*ll0 w0rld"]:
        best = min(itertools.product(*t.readings(word)), key=cost)
        assert disguises.likeliest(word) == "".join(x for x, _ in best)
