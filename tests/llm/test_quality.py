"""Quality measurements against plain Python, policies and ablations against the ledger."""

from __future__ import annotations

import random
import re
from collections import Counter

from inspectra.llm import quality as q


def measured(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def check(rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        n_words, *_, repeated = want = measured(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(texts[r.doc_id])
        base = n_words < 50 or 100 * repeated > 50 * n_words
        assert r.base_failed == base and not (base and r.kept)


def test_small_table(spark, medium):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    rows = q.document_quality(spark, medium).collect()
    check(rows, texts)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{medium}/labels.parquet").collect()}
    good = [r.kept for r in rows if labels.get(r.doc_id) == 1 and not r.base_failed]
    assert sum(good) >= 0.99 * len(good)


def test_random_and_odd_texts(spark, tmp_path):
    rng = random.Random(3)
    texts = ["".join(rng.choices("aab  \n\t#é!", k=rng.randint(0, 80))) for _ in range(600)]
    texts += [None, "", " ", "\n\n", "a", "a b", "a b c", "a b c a b c", "a a a a", "x\x1fy z\x85w", "😀 | é", "a b c " * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    check(q.document_quality(spark, str(tmp_path)).collect(), dict(enumerate(texts)))
    ledger = q.quality_ledger(docs)
    failed = [r.failed for r in ledger.collect()]
    for r in q.ablation(ledger, 2).collect():
        bit = q.mask([r.rule])
        assert (r.n_failed, r.n_alone) == (sum(f & bit > 0 for f in failed), failed.count(bit))
    assert q.quality_ledger(docs.limit(0)).count() == 0
