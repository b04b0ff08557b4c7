"""Byte-level BPE against the tokenizers library, on ordinary and on odd texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from inspectra.llm.bpe import BpeEncoder, BpeVocabulary, bpe_round_trip, decode_ids, encode_texts
from inspectra.llm.common import read_text_file, tokenizer_file

ODD = [
    "", " ", "  ", "a", " a", "a ", "a  b", "a\n\nb", "a \n b", "x\n", "\nx", "\t tab\t", "a b", "a  b", "a  b",
    "it's we'll I'M 'tis", "<|endoftext|>", "a<|endoftext|> b", "<|endoftext", "\0a b", "a\0b \0", "\x1c\x1d a\x1fb", "a\x85 b",
    "naïve café ÀÉ ñandú", "日本語 テキスト", "👩‍👩‍👧 emoji 🎉🎉", "é combining", "aaaaaaaaaaaaaaaaaaaaaaa", "........!!!!!",
    "12345678901234567890", "word" * 3000, "the " * 5000, "​ zero ﻿ width",
]


@pytest.fixture(scope="module")
def vocabulary_json() -> str:
    return read_text_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library(vocabulary_json):
    return Tokenizer.from_str(vocabulary_json)


def test_equals_the_library_on_odd_and_random_texts(vocabulary_json, library):
    rng = random.Random(5)
    alphabet = "aaeeiotnshrdlu  \n\t.,'!$0123ABCéñß <|>_-日"
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randint(1, 200))) for _ in range(3000)]
    got = BpeEncoder(BpeVocabulary(vocabulary_json)).encode(texts)
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_every_pair_check_agrees_with_merging(vocabulary_json):
    v = BpeVocabulary(vocabulary_json)
    rng = np.random.default_rng(3)
    tokens = np.array([i for _, i in v.tokens.items()])
    a, b = rng.choice(tokens, 5000), rng.choice(tokens, 5000)
    good = v.compatible(a, b)
    for x, y, g in zip(a.tolist(), b.tolist(), good.tolist()):
        assert (v.merged(v.bytes_of[x] + v.bytes_of[y]) == [x, y]) == g


def test_round_trip_over_spark_with_nulls_repeats_and_extra_columns(spark, vocabulary_json, library):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None])] + [(1, "again", "y"), (1, "again", "y"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    out = decode_ids(encode_texts(docs, vocabulary_json), vocabulary_json).collect()
    assert sorted((r.doc_id or -1, r.decoded) for r in out) == sorted((i or -1, t or "") for i, t, _ in rows)
    assert all(r.n_tokens * 4 == len(r.ids) for r in out)
    assert encode_texts(docs.limit(0), vocabulary_json).count() == 0


def test_query_equals_the_library_on_the_small_table(spark, small, library):
    import hashlib

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = bpe_round_trip(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
