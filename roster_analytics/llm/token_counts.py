"""Token counts of a unigram tokenizer, without making the tokens.

Words start at spaces, and no piece crosses a word's start. In each different word an Aho-Corasick
automaton finds all vocabulary pieces; dynamic programming over their ends keeps the best score and
its number of pieces. Of equal scores the longer last piece wins, and a character that is no piece
itself may stand for its bytes at the vocabulary's lowest score less 10, as in the ``tokenizers`` library.

Nulls: a null or empty text has 0 tokens. Repeated rows are counted alike. An empty table gives no rows.
"""

from __future__ import annotations

import os
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.sources.tables import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED = 400_000  # word counts that a task keeps
SHORT = 40  # characters of the longest words whose counts are remembered


def read_pieces(path: str) -> tuple[tuple[str, float], ...]:
    """(piece, score) of a ``sentencepiece`` model file, in id order."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return tuple((model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size()))


class TokenCounter:
    """Counts the pieces of the best segmentation of texts."""

    def __init__(self, pieces: tuple[tuple[str, float], ...]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        scores, counts = [0.0], [0]
        matches = self.automaton.iter(word)
        end, match = next(matches, (len(word), None))
        for at, char in enumerate(word):
            best, pieces, start, single = None, 0, at, False
            while end == at:
                length, score = match
                first = at + 1 - length
                score += scores[first]
                if best is None or score > best or score == best and first < start:
                    best, pieces, start = score, counts[first] + 1, first
                single = single or length == 1
                end, match = next(matches, (len(word), None))
            if not single and (best is None or scores[at] + self.unknown > best):
                best, pieces = scores[at] + self.unknown, counts[at] + len(char.encode())
            scores.append(best)
            counts.append(pieces)
        return counts[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        known, total = self.known, 0
        if text[0] in f" {SPACE}":
            text = text[1:]
        for word in text.replace(SPACE, " ").split(" "):
            found = known.get(word)
            if found is None:
                found = self.count_word(SPACE + word)
                if len(word) <= SHORT:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = found
            total += found
        return total


@lru_cache(maxsize=1)
def _counter(pieces: tuple[tuple[str, float], ...]) -> TokenCounter:
    return TokenCounter(pieces)


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with n_tokens, by the pieces and scores of the ``sentencepiece`` model file ``model``."""
    pieces = read_pieces(model)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        counter = _counter(pieces)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return docs.withColumn("n_tokens", counted("text"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram tokens of every whole document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).select("doc_id", "n_tokens")
