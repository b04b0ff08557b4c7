"""Token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character.  Dynamic programming carries the best score and the number of pieces
that reach it.  Among equal scores the piece that starts first wins, as in
the tokenizer.  Pieces never hold a space behind another character, nor a line
feed, so words are counted one by one and remembered.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from .common import map_arrow, table, tokenizer_file

SPACE = "▁"
#: How much less than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Words that a task remembers before it starts anew.
REMEMBERED_WORDS = 1_500_000
_WORDS = re.compile(rf"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")


class UnigramVocabulary(NamedTuple):
    """Pieces with the logarithms of their probabilities; an unknown character becomes its bytes."""

    pieces: list[str]
    scores: list[float]


def zipf_vocabulary(model_file: str) -> UnigramVocabulary:
    """The pieces of a sentencepiece model file whose scores are negated ranks.

    A rank is turned into a probability by Zipf's law: in proportion to 1 / (1 + rank).
    """
    model = SentencePieceProcessor(model_file=model_file)
    text = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    weights = [1 / (1 - model.get_score(i)) for i in text]
    total = sum(weights)
    return UnigramVocabulary([model.id_to_piece(i) for i in text], [math.log(w / total) for w in weights])


class PieceCounter(dict):
    """Number of pieces of each word, by Viterbi over the vocabulary's matches."""

    def __init__(self, vocabulary: UnigramVocabulary):
        super().__init__()
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in vocabulary.pieces):
            raise ValueError("a piece spans words, so words can't be counted by themselves")
        self.matches = ahocorasick.Automaton()
        for piece, score in zip(*vocabulary):
            self.matches.add_word(piece, (len(piece), score, 1))
        self.matches.make_automaton()
        self.single = {p for p in vocabulary.pieces if len(p) == 1}
        self.unknown = min(vocabulary.scores) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        found = self.matches.iter(word)  # by end, the longest first
        if not self.single.issuperset(word):
            unknown = [(i, (1, self.unknown, len(c.encode()))) for i, c in enumerate(word) if c not in self.single]
            found = sorted([*found, *unknown], key=lambda m: m[0])
        best, count = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        for end, (length, score, pieces) in found:
            start = end + 1 - length
            if (total := best[start] + score) > best[end + 1]:
                best[end + 1], count[end + 1] = total, count[start] + pieces
        self[word] = count[-1]
        return count[-1]

    def of(self, text: str | None) -> int:
        """Number of tokens of a whole text; 0 for an empty or missing one."""
        if not text:
            return 0
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return sum(map(self.__getitem__, _WORDS.findall(SPACE + text.replace(" ", SPACE))))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row's whole ``text``; other columns are left out."""

    def make():
        counter = PieceCounter(vocabulary)

        def step(batch: pa.RecordBatch):
            counts = [counter.of(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

        return step

    return map_arrow(docs.select("doc_id", "text"), "doc_id long, n_tokens long", make)


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram token count of every document."""
    return count_tokens(table(spark, tables_dir, "documents"), zipf_vocabulary(tokenizer_file("piece_bpe_32k.model")))
