"""Token alignment against a plain version that walks over bytes, with texts cut in chunks or whole."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from inspectra.llm import alignment as al
from inspectra.llm.bpe import byte_symbols
from inspectra.llm.common import read_text_file, tokenizer_file

TEXTS = [
    "Hello world, don't stop!", "", None, " two  spaces and\n\nlines \t", "naïve café Größe ﬁn ½", "日本語のテキスト。漢字、かな。", "a" * 700, "<s> </s> <|endoftext|> <0x41>",
    "x y z\u0085 ▁w", "the same text", "the same text", "\x00\x01 12345.678", "word " * 300, "emoji 👩‍👩‍👧 ok", " ",
    " ".join(f"Sentence {k} of a rather long and made-up text, isn't it?" for k in range(120)), "，".join(["長い文"] * 90), "7" * 500 + " tail words here",
]


@pytest.fixture(scope="module")
def files():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return read_text_file(tokenizer_file("byte_bpe_50k.json")), f.read()


def plain(texts: list[str | None]) -> list[tuple]:
    """All columns after the id, worked out token by token with the tokenizers' own encoders."""
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    symbols = byte_symbols()
    links, digests = [], []
    for text in texts:
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_raw = [bytes(symbols[c] for c in a.id_to_token(i)) for i in a_ids]
        b_raw = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or not b"".join(a_raw) == b"".join(b_raw) == (" " + text).encode():
            links.append([]), digests.append((0, 0, 0, ""))
            continue
        a_at = [k for k, t in enumerate(a_raw) for _ in t]  # for each byte the token that holds it
        b_at = [k for k, t in enumerate(b_raw) for _ in t]
        links.append([(a_ids[x], b_ids[y]) for x, y in dict.fromkeys(zip(a_at, b_at))])
        ends = [k for k in range(len(a_at)) if k + 1 == len(a_at) or (a_at[k] != a_at[k + 1] and b_at[k] != b_at[k + 1])]
        groups, start = [], 0
        for end in ends:
            group = [dict.fromkeys(at[start : end + 1]) for at in (a_at, b_at)]
            groups.append("|".join(",".join(str(ids[k]) for k in g) for g, ids in zip(group, (a_ids, b_ids))))
            start = end + 1
        digests.append((len(a_ids), len(b_ids), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    held = Counter(pair for doc in links for pair in set(doc))
    highest = Counter()
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    return [
        (*d[:3], len(doc), sum(held[p] == highest[p[0]] for p in doc), sum(held[p] for p in doc), d[3]) for doc, d in zip(links, digests)
    ]


@pytest.mark.parametrize("chunk, fan_in", [(60_000, 16), (40, 2), (300, 3)])
def test_equals_a_plain_version(spark, files, monkeypatch, chunk, fan_in):
    monkeypatch.setattr(al, "CHUNK", chunk)
    monkeypatch.setattr(al, "FAN_IN", fan_in)
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, slice long")
    got = sorted(tuple(r) for r in al.align_tokens(docs, *files).collect())
    assert [r[1:] for r in got] == plain(TEXTS)


def test_joining_in_any_order_gives_the_same(files):
    pair = al.TokenizerPair(*files)
    text = " " + TEXTS[15]
    tokens, size = pair.tokens(text), len(text.encode())
    borders = [0, 3, 4, 90, 91, 500, 501, 502, 2000, size]
    parts = [pair.fragment(tokens[:, (tokens[2] > low) & (tokens[2] <= high)], low == 0) for low, high in zip(borders, borders[1:])]
    left = parts[0]
    for p in parts[1:]:
        left = pair.join(left, p)
    right = parts[-1]
    for p in parts[-2::-1]:
        right = pair.join(p, right)
    assert repr(left.finished()) == repr(right.finished()) == repr(pair.fragment(tokens, True).finished())


def test_odd_rows(spark, files):
    rows = [(None, "some words", "x"), (1, "some words", None), (1, "some words", None), (2, None, None), (3, "a" * 200_000, None), (4, " " * 200_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string")
    got = al.align_tokens(docs, *files).collect()
    assert len(got) == 6
    assert [r.count_sum for r in got if r.doc_id in (None, 1)] == [6, 6, 6]  # two links, each held by three rows
    assert all(r.n_a > 0 for r in got if r.doc_id in (3, 4)) and al.align_tokens(docs.limit(0), *files).count() == 0
