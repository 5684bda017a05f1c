"""Language identification by compression.

Each language has a zstandard dictionary of raw text from labelled documents. The words of a text
are encoded with every dictionary, and the language that gives the fewest bytes is predicted. Case,
punctuation and repeats say nothing about the language, so they are left out first. The score is the
share of bytes saved against the second best; a text whose score is too small is rejected.

Nulls: a null text, or one without letters, has language ``und``, score 0, and is rejected; rows
without a language or text teach nothing. Ties go to the language with more labelled documents.
Repeated rows are predicted alike. Without any labelled row every text is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster_analytics.llm.common import ROW, keyed
from roster_analytics.sources.scratch import stored
from roster_analytics.sources.tables import read_table

UNKNOWN = "und"
LEAST_SCORE = 0.002
WORDS = re.compile(r"[^\W\d_]+")  # letters, and signs such as ½ or ² that count as numbers


def words_of(text: str) -> bytes:
    """The different words of ``text`` in lower case, in the order of their first use."""
    words = dict.fromkeys(WORDS.findall(text.lower()))
    return f" {' '.join(w if w.isalpha() else ''.join(filter(str.isalpha, w)) for w in words)} ".encode()


def learn(docs: DataFrame, passages: int = 400, length: int = 500) -> dict[str, bytes]:
    """Dictionary text of each ``lang``, most common first: up to ``passages`` passages of ``length`` characters.

    They come from the documents with the smallest hashes, at random places, so that the sample is
    bounded and the same on every run. An id that many rows share gives one passage per language.
    """
    draw = F.xxhash64("doc_id", F.lit(7))
    ranked = Window.partitionBy("lang").orderBy("_draw", "doc_id")
    chosen = (
        docs.where("lang is not null and text is not null").select("lang", "doc_id", draw.alias("_draw"))
        .withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") <= passages).select("doc_id").distinct()
    )
    place = F.pmod(F.xxhash64("doc_id", F.lit(8)), F.greatest(F.length("text") - length, F.lit(1))).cast("int") + 1
    sample = (
        docs.where("lang is not null and text is not null").join(F.broadcast(chosen), "doc_id", "left_semi")
        .groupBy("lang", "doc_id").agg(F.min(F.substring("text", place, F.lit(length))).alias("passage")).collect()
    )
    common = docs.where("lang is not null and text is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    texts: dict[str, list[str]] = {row["lang"]: [] for row in common}
    for row in sorted(sample, key=lambda r: (str(r["doc_id"]), r["passage"])):
        texts[row["lang"]].append(row["passage"])
    return {lang: b"".join(map(words_of, parts[:passages])) for lang, parts in texts.items()}


class Identifier:
    """Compressors of all languages, made once in each task."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.languages = list(dictionaries)
        self.encoders = []
        for words in dictionaries.values():
            raw = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=3)
            self.encoders.append(zstandard.ZstdCompressor(level=3, dict_data=raw, write_content_size=False))

    def predict(self, text: str | None) -> tuple[str, float]:
        words = words_of(text or "")
        if not self.languages or not words.strip():
            return UNKNOWN, 0.0
        sizes = [len(encoder.compress(words)) for encoder in self.encoders]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        second = min(sizes[:best] + sizes[best + 1 :], default=0)
        return self.languages[best], 1 - sizes[best] / second if second else 1.0


def predictor(dictionaries: dict[str, bytes]) -> Callable[[str], Column]:
    """A function from a text column to the struct (lang, score)."""

    @F.arrow_udf("lang string, score double")
    def predicted(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        identifier = Identifier(dictionaries)
        for texts in parts:
            found = [identifier.predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return predicted


def identify(docs: DataFrame, dictionaries: dict[str, bytes], least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and rejected: whether the best language is not clearly ahead.

    Columns of these names are replaced; :func:`keep_known` leaves every column as it is.
    """
    return (
        docs.withColumn("_found", predictor(dictionaries)("text"))
        .withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score"), "rejected": F.col("_found.score") < least_score})
        .drop("_found")
    )


def keep_known(docs: DataFrame, dictionaries: dict[str, bytes], least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without the rows that :func:`identify` rejects.

    Only ids and texts pass through the prediction, so that no task holds whole rows for it.
    """
    docs = keyed(docs)
    found = docs.select(ROW, predictor(dictionaries)("text")["score"].alias("_score"))
    rejected = stored(found.where(F.col("_score") < least_score).select(ROW), "rejected")
    return docs.join(rejected, ROW, "left_anti").drop(ROW)


def held_out() -> F.Column:
    """Whether a document is kept from learning, by its id: about a third are."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = learn(docs.where(~F.coalesce(held_out(), F.lit(False))))
    found = identify(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")
