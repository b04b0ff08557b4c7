"""Language identification: runs against a plain version, filters against exact sets, accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np

from inspectra.llm import language as l


def plain_runs(text: str) -> list[str]:
    """The runs of one text, character by character."""
    letters = "".join(c.lower() if c.isalpha() and len(c.lower()) == 1 else c if c.isalpha() else " " for c in text)
    words = letters.split()
    padded = " " + " ".join(words) + " " + "\0" if words else ""
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def test_runs_equal_a_plain_version(monkeypatch):
    monkeypatch.setattr(l, "CHARACTERS", 7)  # texts then reach over several parts
    texts = ["", "a", "  Ab, c ", "12 \0 !", "über\nStraße", "x" * 30, "\0a\0b", "日本語 text", "İstanbul ﬁn", "one two one two"]
    found: dict[int, list[int]] = {k: [] for k in range(len(texts))}
    for hashes, text in l.gram_hashes(texts):
        for h, t in zip(hashes.tolist(), text.tolist()):
            found[t].append(h)
    name: dict[int, str] = {}
    for k, t in enumerate(texts):
        want = plain_runs(t)
        assert len(found[k]) == len(want), t
        for h, run in zip(found[k], want):
            assert name.setdefault(h, run) == run
    assert len(set(name.values())) == len(name)


def test_filters_name_all_languages_of_a_run():
    rng = np.random.default_rng(5)
    runs = rng.integers(0, 2**63, 5000, dtype=np.uint64)
    member = rng.random((5000, 11)) < 0.3  # eleven made-up languages take two bytes
    filters = l.LanguageFilters.of([f"l{k}" for k in range(11)], runs, np.packbits(member, axis=1))
    look = lambda h: np.unpackbits(np.bitwise_and.reduce([filters.slots[p] for p in filters.places(h, len(filters.slots))]), axis=1, count=11).astype(bool)
    assert (look(runs) | ~member).all()  # none is missed
    others = look(rng.integers(0, 2**63, 50_000, dtype=np.uint64)).mean(axis=0)
    assert np.allclose(others, filters.chance(), atol=0.002) and others.max() < 0.02


def test_held_out_texts(spark, medium):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    rows = l.document_languages(spark, medium).collect()
    assert sorted(r.doc_id for r in rows) == sorted(truth)
    held = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out and truth[r.doc_id]]
    assert np.mean(held) >= 0.98


def test_odd_rows(spark):
    rng = random.Random(2)
    say = lambda words, n: " ".join(rng.choices(words, k=n))
    one, two = "the house was very old and small".split(), "das haus war sehr alt und klein".split()  # made-up corpora
    rows = [(k, say(one if k % 2 else two, 30), "en" if k % 2 else "de", k) for k in range(40)]
    rows += [(50, None, "en", 0), (51, "", None, 0), (52, "the old house", None, 0), (52, "the old house", None, 0), (None, "das alte haus", None, 0)]
    rows += [(53, "12 3!", "xx", 0), (54, "und das haus " * 200_000, None, 0), (55, "привет", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred int")
    got = l.identify_languages(docs, l.train_languages(docs)).orderBy("doc_id").collect()
    assert len(got) == len(rows) and set(got[0].asDict()) == {"doc_id", "text", "lang", "lang_pred", "lang_score"}
    found = [(r.doc_id, r.lang_pred) for r in got if r.doc_id is None or r.doc_id >= 50]
    assert found[:-1] == [(None, "de"), (50, "und"), (51, "und"), (52, "en"), (52, "en"), (53, "und"), (54, "de")]
    assert found[-1][1] in ("de", "en") and got[-1].lang_score == 0
    none = l.train_languages(docs.limit(0))
    assert {r.lang_pred for r in l.identify_languages(docs, none).collect()} == {"und"}
    assert l.identify_languages(docs.limit(0), none).count() == 0
