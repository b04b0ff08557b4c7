"""Secret scan.  All keys and passwords here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from inspectra.llm import secrets as s

NAMES = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))


def plain(text: str) -> list[tuple[int, int, int]]:
    """The three patterns as stated, without shortcuts."""
    found = []
    for kind, (pattern, group, least) in enumerate(
        [(rf"""({NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8), ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32)]
    ):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def test_patterns_on_random_texts():
    rng = random.Random(2)
    parts = ["password", "PassWd", "secret", "toKen", "api_key", "apikey", "ſecret", "toKen", "AKIA", "=", ":", " ", '"', "'", "ab12", "ABCDEF123456", "deadbeef01234567", "x", "é", "\n"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert [tuple(f) for f in s.pattern_findings(text)] == plain(text), repr(text)


@pytest.fixture(scope="module")
def network(spark):
    return s.train_network(spark.createDataFrame([(0, None)], "doc_id long, text string"))


def test_held_out_recall_and_precision(network):
    rows = s.made_up(["the quick brown fox jumps over", "Set this in the config file before use"], 800, seed=99)
    truth = np.array([y for _, y in rows])
    yes = network.probabilities([w for w, _ in rows]) >= network.threshold
    assert yes[truth == 1].mean() >= 0.95
    assert yes[truth == 0].mean() <= 0.02


def test_keys_of_letters_only(network):
    rng = random.Random(4)
    keys = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", k=40)) for _ in range(200)]
    harmless = ["internationalization", "Donaudampfschifffahrtsgesellschaft", "anticonstitutionnellement", "src/main/resources/templates",
                "getElementsByClassName", "state-of-the-art-solutions", "MAXIMUM_NUMBER_OF_ROWS", "-" * 20 + "a", "a" * 50]
    found = lambda run: (network.probabilities([s.window(f"use {run} here", at, 4 + len(run)) for at in s.window_starts(4, 4 + len(run))]) >= network.threshold).any()
    assert all(s.candidates(f"use {k} here", []) == [(4, 4 + len(k))] for k in [*keys, *harmless])
    assert sum(map(found, keys)) >= 0.95 * len(keys)
    assert sum(map(found, harmless)) <= 1


def test_key_at_the_end_of_a_long_path(spark, network):
    path = "reports/archive/monthly/summary/documents/"
    key = "a8Kd02LmQzX7pR4t"
    docs = spark.createDataFrame([(0, f"see {path}{key} there")], "doc_id long, text string")
    assert s.find_secrets(docs, network, redact="[SECRET]").first().text == "see [SECRET] there"
    for n in range(16, 200):
        starts = s.window_starts(5, 5 + n)
        assert starts[0] == 5 and max(starts) + s.INSIDE >= 5 + n
        assert all(b - a <= s.INSIDE // 2 for a, b in zip(starts, starts[1:]))


def test_rest_of_a_key_beside_a_pattern_finding(spark, network):
    text = f"id {'0123456789abcdef' * 2}.a8Kd02LmQzX7pR4t ok"
    assert s.candidates(text, s.pattern_findings(text)) == [(35, 52)]
    docs = spark.createDataFrame([(0, text)], "doc_id long, text string")
    assert s.find_secrets(docs, network, redact="[SECRET]").first().text == "id [SECRET][SECRET] ok"


def test_findings_and_redaction_over_spark(spark, network):
    key = "ghp_" + "a8Kd02LmQz" * 3
    texts = ["", None, "nothing here at all", "password=hunter2hunter2 end", f"use {key} to log in", "0f" * 40, "word " * 20_000 + f"token: {'ab12' * 3}"]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], "doc_id long, text string, findings string, lang string")
    rows = {r.doc_id: r for r in s.find_secrets(docs.withColumnRenamed("findings", "kind"), network, redact="[SECRET]").collect()}
    assert rows[0].text == "" and rows[1].text is None and rows[2].text == texts[2] and rows[2].kind == "x"
    assert rows[3].text == "[SECRET] end" and rows[4].text == "use [SECRET] to log in" and rows[5].text == "[SECRET]"
    assert rows[6].text == "word " * 20_000 + "[SECRET]"
    assert [f.kind for f in rows[4].findings] == ["network"]
    assert s.find_secrets(docs, network).columns == ["doc_id", "text", "lang", "findings"]
    assert s.find_secrets(docs.limit(0), network).count() == 0


def test_query_on_the_small_table(spark, small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = s.document_secrets(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain(texts[r.doc_id])
        listed = ",".join(f"{s.KINDS[k]}:{a}:{b}" for a, k, b in want)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == i for _, k, _ in want) for i in range(3)]
        assert set(listed.split(",")) <= set(r.spans.split(","))
