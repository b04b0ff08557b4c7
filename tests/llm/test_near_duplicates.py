"""Near-duplicate groups against comparing all pairs of full sets."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from inspectra.llm import near_duplicates as nd


def brute(rows):
    """component of each id; n_shingles of each row"""
    sets, parent = [], {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for _, text in rows:
        ws = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")) if w]
        sets.append({tuple(ws[i : i + 5]) for i in range(max(1, len(ws) - 4))} if ws else set())
    having = defaultdict(set)
    for i, s in enumerate(sets):
        for x in s:
            having[x].add(i)
    for i, s in enumerate(sets):
        for j in {j for x in s for j in having[x] if j > i}:
            shared = len(s & sets[j])
            if 100 * shared >= 75 * (len(s) + len(sets[j]) - shared):
                a, b = sorted((root(rows[i][0]), root(rows[j][0])))
                parent[b] = a
    return [(i, len(s), root(i)) for (i, _), s in zip(rows, sets)]


def test_made_up_groups(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    texts = ["", None, " \n", "one", "One ", "one two three", "a b c d e", "a b c d e f"]
    for _ in range(40):  # copies with growing changes
        words = [word() for _ in range(rng.choice([8, 40, 120]))]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = word()
    passage = [word() for _ in range(60)]
    texts += [" ".join([word() for _ in range(20)] + passage + [word() for _ in range(20)]) for _ in range(60)]
    crowd = [word() for _ in range(80)]
    texts += [" ".join(crowd[:k] + ["new", word()] + crowd[k:]) for k in range(80)] + [" ".join(crowd)] * 50 + ["x y " * 20_000]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-3))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows] + [(None, "one", "x", 0)], "doc_id long, text string, digest string, node int")
    got = sorted(tuple(r) for r in nd.group_near_duplicates(docs.repartition(5)).collect() if r.doc_id is not None)
    assert got == sorted(brute(rows))
    assert nd.group_near_duplicates(docs.limit(0)).count() == 0


def test_links_between_far_members_of_a_crowd(spark, monkeypatch):
    """Made-up variants of one text, most of them just too different to be linked."""
    monkeypatch.setattr(nd, "BLOCK_ROWS", 200)
    rng = random.Random(4)
    base = [f"w{k}" for k in range(100)]
    rows = []
    for i in range(400):
        words = list(base)
        for at in rng.sample(range(100), 3):
            words[at] = f"{rng.choice('abcdef')}{at}"
        rows.append((i, " ".join(words)))
    got = nd.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    want = sorted(brute(rows))
    assert len({c for _, _, c in want}) > 20
    assert sorted(tuple(r) for r in got) == want


def test_components_of_a_long_chain(spark):
    ids = list(range(1, 300))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(1000, 1001), (1001, 1000)], "a long, b long")
    got = {r.node: r.component for r in nd.components(links).collect()}
    assert got == {i: 1 for i in ids} | {1000: 1000, 1001: 1000}


def test_medium_table(spark, medium):
    rows = [tuple(r) for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()]
    got = nd.document_groups(spark, medium).collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(brute(rows))
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
