"""Fill-in-the-middle examples by counted regular expressions.

A text is a row of units: runs of ASCII letters, and single other characters. Two draws from the
document's id say after how many units the prefix and the middle end. The row's own pattern asks for
exactly that many units in two possessive groups, so one match without backtracking captures prefix,
middle and suffix, and its replacement puts them in the order of the training example.

Nulls: a null text is an empty one; a null id draws like an empty one. Empty texts and texts that
hold one of the marks stay plain. Rows with the same id and text give the same example, and an empty
table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.sources.tables import read_table

UNIT = "[A-Za-z]++|[^A-Za-z]"
# Where each form puts the prefix ($1), the middle ($2) and the suffix ($3) of the match.
ORDERS = {"psm": "<P>$1<S>$3<M>$2", "spm": "<S>$3<P>$1<M>$2"}


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers that depend on the id and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, into: str = "infilling", seed: int = 1, plain_share: int = 10, spm_share: int = 20) -> DataFrame:
    """``docs`` with the struct column ``into``: n (units), form, prefix_chars, middle_chars and output.

    ``plain_share`` percent of the texts stay as they are; ``spm_share`` percent of the others start
    with the suffix. A column that is already named ``into`` is replaced; all others stay.
    """
    text, step = F.coalesce("text", F.lit("")), F.col(into)
    docs = docs.withColumn(into, F.struct(F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"), F.array(*_draws(F.col("doc_id"), seed)).alias("draws")))
    ends = [step["draws"][k] % (step["n"] + 1) for k in range(2)]
    form = (
        F.when((step["n"] == 0) | text.rlike("<[PSM]>") | (step["draws"][2] % 100 >= 100 - plain_share), "plain")
        .when(step["draws"][3] % 100 < spm_share, "spm").otherwise("psm"))
    docs = docs.withColumn(into, F.struct(step["n"].alias("n"), form.alias("form"), F.least(*ends).alias("low"), F.greatest(*ends).alias("high")))
    pattern = F.format_string(rf"(?s)\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)\z", step["low"], step["high"] - step["low"])
    order = F.when(step["form"] == "spm", ORDERS["spm"]).otherwise(ORDERS["psm"])
    output = F.when(step["form"] == "plain", text).otherwise(F.regexp_replace(text, pattern, order))
    docs = docs.withColumn(into, F.struct(step["n"].alias("n"), step["form"].alias("form"), output.alias("output")))
    place = {mark: F.instr(step["output"], f"<{mark}>") for mark in "PSM"}
    prefix = F.when(step["form"] == "psm", place["S"] - 4).when(step["form"] == "spm", place["M"] - place["P"] - 3)
    middle = F.when(step["form"] != "plain", F.length(step["output"]) - place["M"] - 2)
    return docs.withColumn(into, F.struct(
        step["n"].alias("n"), step["form"].alias("form"), prefix.cast("long").alias("prefix_chars"), middle.cast("long").alias("middle_chars"),
        step["output"].alias("output")))


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    return (
        F.when(form == "psm", F.regexp_replace(output, r"(?s)\A<P>(.*)<S>(.*)<M>(.*)\z", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, r"(?s)\A<S>(.*)<P>(.*)<M>(.*)\z", "$2$3$1"))
        .otherwise(output))


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, lengths and digests of the fill-in-the-middle example of every document."""
    made = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    example = F.col("infilling")
    return made.select(
        "doc_id", *(example[c].alias(c) for c in ("n", "form", "prefix_chars", "middle_chars")),
        F.sha2(example["output"], 256).alias("output_sha256"), F.sha2(restored(example["output"], example["form"]), 256).alias("restored_sha256"))
