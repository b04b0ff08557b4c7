"""Token files: exact round trips, and the ids against the tokenizers library."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from inspectra.llm import token_files as tf
from inspectra.llm.common import read_text_file, tokenizer_file
from inspectra.sources.store import work_folder

ODD = [
    "", " ", "Hello, World!", "it's WE'LL o'clock", "a  b\n\nc\td", "ÀÉÎ naïve Straße", "İstanbul ΣΟΦΟΣ", "é ́x Å",
    "<|endoftext|> <|EndOfText|> a<|startoftext|>b", "12 345 a1b2", "...!!! $$$ word$$$ word.", "日本語 テキスト", "\x1c a\x85b\xa0c",
    "word" * 2000, "ß ÿ × ÷ a×b", None,
]


@pytest.fixture(scope="module")
def vocabulary_json() -> str:
    return read_text_file(tokenizer_file("word_bpe_49k.json"))


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=300))
@settings(max_examples=200, deadline=None)
def test_packing_round_trip(ids):
    given_ids = np.array(ids, dtype="<u4")
    assert tf.unpack(*tf.pack(given_ids), len(ids)).tolist() == ids


def test_ranks_of_every_width_round_trip():
    ids = np.concatenate([np.arange(70_000, dtype="<u4"), np.zeros(9, "<u4")])
    vocabulary, control, data = tf.pack(ids)
    assert np.frombuffer(vocabulary, "<u4")[0] == 0
    assert len(data) == 256 + 9 + 2 * (65536 - 256) + 3 * (70_000 - 65536) + (-len(ids)) % 4
    assert (tf.unpack(vocabulary, control, data, len(ids)) == ids).all()


def test_word_ids_equal_the_library(vocabulary_json):
    library, words = Tokenizer.from_str(vocabulary_json), tf.WordIds(vocabulary_json)
    for text in ODD:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(words.of(text), "<u4").tolist() == want, repr((text or "")[:60])


def test_words_are_encoded_once_whatever_their_case_and_punctuation(vocabulary_json, monkeypatch):
    library, words = Tokenizer.from_str(vocabulary_json), tf.remembered_words(vocabulary_json)
    assert tf.remembered_words(str(vocabulary_json)) is words
    words.clear(), words.words.clear()
    words.of("Zebra zebra, ZEBRA. (zebra)")
    assert sorted(words.words) == ["", ",", ".", "zebra"]
    monkeypatch.setattr(tf, "REMEMBERED_WORDS", 3)
    monkeypatch.setattr(tf, "REMEMBERED_PIECES", 2)
    for text in ODD * 2:
        assert np.frombuffer(words.of(text), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_a_word_is_looked_up_once_for_many_texts(vocabulary_json, monkeypatch):
    library, words = Tokenizer.from_str(vocabulary_json), tf.WordIds(vocabulary_json)
    looked_up, word = [], words._word
    monkeypatch.setattr(words, "_word", lambda w: looked_up.append(w) or word(w))
    assert len({*words.of_each(pa.array(["Zebra, zebra\tzebra.", "ZEBRA zebra,"] * 50))}) == 2
    assert sorted(looked_up) == ["", ",", ".", "zebra"]
    monkeypatch.setattr(tf, "BYTES_AT_ONCE", 40)
    for ids, text in zip(words.of_each(pa.array(ODD)), ODD, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
    assert not list(words.of_each(pa.array([], pa.string())))


def test_files_in_order_with_small_blocks(spark, vocabulary_json):
    library = Tokenizer.from_str(vocabulary_json)
    rows = [(i * 7 % 101, ODD[i % len(ODD)], i) for i in range(101)] + [(3, "twice", 0), (3, "twice", 0), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part long").repartition(5)
    path = work_folder(spark, "test-token-files")
    tf.write_token_files(docs, vocabulary_json, path, block_tokens=20)
    at = 0
    got = tf.read_token_files(spark, path).orderBy("start").collect()
    for r, (doc_id, text, _) in zip(got, sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "")), strict=True):
        want = [*library.encode(text or "", add_special_tokens=False).ids, tf.END_ID]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, at, len(want))
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        at += len(want)


def test_no_rows(spark, vocabulary_json):
    path = work_folder(spark, "test-token-files")
    tf.write_token_files(spark.createDataFrame([], "doc_id long, text string"), vocabulary_json, path)
    assert tf.read_token_files(spark, path).count() == 0


def test_index_of_the_small_table(spark, small, vocabulary_json):
    library = Tokenizer.from_str(vocabulary_json)
    docs = spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").collect()
    rows = tf.token_file_index(spark, small).orderBy("doc_id").collect()
    at = 0
    for d, r in zip(docs, rows, strict=True):
        ids = [*library.encode(d.text or "", add_special_tokens=False).ids, tf.END_ID]
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (d.doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
