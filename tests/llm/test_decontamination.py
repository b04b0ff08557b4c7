"""Benchmark overlap against comparing every window with every place in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

from inspectra.llm.decontamination import document_contamination, find_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def overlap(docs, items):
    windows: dict[tuple, set] = {}
    for item_id, text in items:
        ws = words(text)
        for at in range(max(1, len(ws) - 9) if ws and item_id is not None else 0):
            windows.setdefault(tuple(ws[at : at + 10]), set()).add(str(item_id))
    for doc_id, text in docs:
        ws, hit, ids = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(ws) - size + 1):
                if found := windows.get(tuple(ws[at : at + size])):
                    hit.update(range(at, at + size))
                    ids |= found
        yield doc_id, len(ws), len(hit), sorted(ids)


def test_random_texts(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice(["a", "b", "The", "é", "x1"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 9, 10, 11, 25]))) for i in range(3, 40)] + [(3, text(12)), (None, text(12)), (50, None), (51, "..."), (52, "b " * 30)]
    docs = [(i, text(rng.choice([0, 1, 5, 12, 40]))) for i in range(150)] + [(900, None), (901, "b " * 3000)]
    docs += [(i + 1000, f"zz {t} yy") for i, t in items if i and t] + [(5, f"q {items[9][1]}"), (5, f"q {items[9][1]}"), (5, "other"), (None, items[0][1])]
    got = find_overlap(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, word string").repartition(5),
        spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, doc_id int"),
    ).collect()
    want = sorted(overlap(docs, items), key=str)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=str) == want
    assert all(set(r.item_ids) <= set(r.near_item_ids) for r in got)


def test_near_matches_with_changed_and_absent_words(spark):
    rng = random.Random(5)
    common, rare = [f"c{k}" for k in range(6)], [f"r{k}" for k in range(300)]
    items = [(k, [rng.choice(common if rng.random() < 0.6 else rare) for _ in range(rng.choice([7, 8, 9, 10, 14]))]) for k in range(40)]
    docs = []
    for k in range(200):
        passage = list(rng.choice(items)[1])
        for at in rng.sample(range(len(passage)), rng.choice([0, 1, 2, 2, 3])):
            passage[at] = rng.choice(["absent", *common])
        docs.append((k, [*rng.choices(common, k=rng.randint(0, 3)), *passage[rng.choice([0, 0, 1]) :]]))

    def near(doc, item):
        size = min(10, len(item))
        for shift in range(-len(item), len(doc)):
            same = [0 <= i + shift < len(doc) and doc[i + shift] == w for i, w in enumerate(item)]
            if any(sum(same[a : a + size]) >= min(8, size) for a in range(len(item) - size + 1)):
                return True
        return False

    frame = lambda rows, name: spark.createDataFrame([(k, " ".join(ws)) for k, ws in rows], f"{name} long, text string")
    got = {r.doc_id: r.near_item_ids for r in find_overlap(frame(docs, "doc_id"), frame(items, "item_id")).collect()}
    assert got == {k: sorted(str(i) for i, item in items if near(doc, item)) for k, doc in docs}


def test_near_match_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so one two three OTHER five six seven eight nine ten"), (2, "one two"), (3, "four four four")], "doc_id long, text string")
    assert [(r.n_hit, r.near_item_ids) for r in find_overlap(docs, items).orderBy("doc_id").collect()] == [(0, ["1"]), (0, []), (0, [])]
    assert find_overlap(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in find_overlap(docs, items.limit(0)).collect()] == [0, 0, 0]


def test_small_table(spark, medium):
    docs = [tuple(r) for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{medium}/benchmark.parquet").select("item_id", "text").collect()]
    want = {d: (n, h, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), h > 0) for d, n, h, ids in overlap(docs, items)}
    rows = document_contamination(spark, medium).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == want and len(rows) == len(docs)
    assert any(r.contaminated for r in rows)
