"""Unigram token counts against the tokenizers library with the same pieces and scores."""

from __future__ import annotations

import random

from tokenizers import Tokenizer, models

from inspectra.llm.common import tokenizer_file
from inspectra.llm.token_counts import SPACE, PieceCounter, UnigramVocabulary, count_tokens, unigram_token_counts, zipf_vocabulary


def library(v: UnigramVocabulary) -> Tokenizer:
    rows = [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256)), *zip(*v)]
    worst = min(v.scores)
    return Tokenizer(models.Unigram([(p, s if i > 256 else worst) for i, (p, s) in enumerate(rows)], 0, True))


def pieces(t: Tokenizer, text: str | None) -> int:
    return len(t.encode(SPACE + text.replace(" ", SPACE)).ids) if text else 0


def test_ties_follow_the_library():
    v = UnigramVocabulary([SPACE, "a", "b", "ab", "ba", "aab", SPACE + "a"], [-1.0, -1.0, -1.0, -2.0, -2.0, -3.0, -2.0])
    t, counter, rng = library(v), PieceCounter(v), random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices("aab  c\né", k=rng.randint(1, 14)))
        assert counter.of(text) == pieces(t, text), repr(text)


def test_real_vocabulary_over_spark(spark, small):
    v = zipf_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    t = library(v)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = unigram_token_counts(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.n_tokens == pieces(t, texts[r.doc_id])
    odd = [(1, None, 0), (2, "", 0), (3, "  x  日本 \n\n", 0), (3, "  x  日本 \n\n", 1), (None, "word " * 9000, 2)]
    got = count_tokens(spark.createDataFrame(odd, "doc_id long, text string, n_tokens int"), v).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == sorted((i or 0, pieces(t, x)) for i, x, _ in odd)
