"""Quality rules for texts as a short-circuit cascade, with DataFrame functions only.

A rule is a condition that rejects a text. Each is first run alone on a sample, which shows how long it takes and
how much it rejects. The rules then run in the order of rejections per second, and a text that one of
them rejects is spared the rest. The order changes the cost and which rule is named, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import saved
from tillroll.sources.tables import read_source

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
SAMPLE_DOCUMENTS = 1000


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    return rate(read_source(spark, f"{folder}/documents.parquet")).drop("text")


def rate(documents: DataFrame) -> DataFrame:
    """Measure each text and decide whether to keep it.

    Returns one row per input row: doc_id, text, n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines with a word that repeat an earlier one), n_repeat_words (words in runs of three that the text has
    twice or more), base_failed (under 50 words, or over half of them repeated), kept and rejected_by (the rule
    that rejected the text; null if none or if base_failed). A null text has no words.
    """
    measured = measure(documents)
    count = documents.count()
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count // SAMPLE_DOCUMENTS + 1)) == 0
    sample = measure(saved(documents.where(chosen).select("doc_id", "text"), "quality-sample"))
    order = cheapest_first(saved(sample.where("NOT base_failed"), "measured-sample"), rejections())
    verdict = F.when(F.col("base_failed"), F.lit(None))
    for name, rejects in order.items():
        verdict = verdict.when(rejects, F.lit(name))
    rated = measured.withColumn("rejected_by", verdict.cast("string"))
    columns = ["doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return rated.select(*columns, (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"), "rejected_by")


def rejections() -> dict[str, Column]:
    """The rules by name; each is true for texts to reject and may use the measures."""
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    capitals = F.length(F.regexp_replace("text", r"\P{Lu}+", ""))
    return {
        "symbols": F.col("n_symbols") > 0.1 * F.col("n_words"),
        "repeated lines": F.col("n_dup_lines") > 0.4 * F.size(F.split("text", "\n")),
        "word length": ~(F.col("word_chars") / F.col("n_words")).between(3, 10),
        "exclamations": F.length("text") - F.length(F.translate("text", "!?", "")) > 0.3 * F.col("n_words"),
        "capitals": capitals > 0.5 * letters,
        "few letters": letters < 0.5 * F.col("word_chars"),
    }


def cheapest_first(sample: DataFrame, rules: dict[str, Column]) -> dict[str, Column]:
    """Order rules by the share of the sample that each rejects, over the time that it takes."""
    gain = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        gain[name] = rejected / (time.perf_counter() - began)
    return dict(sorted(rules.items(), key=lambda rule: -gain[rule[0]]))


def measure(documents: DataFrame) -> DataFrame:
    """doc_id and text with the measures that all rules share."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, " \t\n\x0b\f\r", "") != "")
    worded = documents.select(
        "doc_id",
        "text",
        F.transform(F.filter(F.split(text, f"{SPACE}+"), lambda word: word != ""), lambda word: F.xxhash64(word)).alias("words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    size = F.size("words")
    second, third = F.slice("words", 2, F.greatest(size, F.lit(1))), F.slice("words", 3, F.greatest(size, F.lit(1)))
    runs = F.zip_with(F.zip_with("words", second, lambda a, b: F.xxhash64(a, b)), third, lambda a, b: F.xxhash64(a, b))
    runs = worded.withColumn("runs", F.slice(runs, 1, F.greatest(size - 2, F.lit(0))))
    placed = F.transform("runs", lambda run, place: F.struct(run.alias("run"), place.alias("place")))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    ordered = runs.withColumn("ordered", F.when(repeats, F.sort_array(placed)))
    equal = F.zip_with(
        "ordered",
        F.slice("ordered", 2, F.greatest(F.size("ordered"), F.lit(1))),
        lambda a, b: F.when(a.run == b.run, F.array(a.place, b.place)).otherwise(F.array().cast("array<int>")),
    )
    covered = F.aggregate(
        F.array_sort(F.array_distinct(F.flatten(equal))),
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda seen, place: F.struct((seen.words + F.least(F.lit(3), place - seen.last)).alias("words"), place.alias("last")),
        lambda seen: seen.words,
    )
    measured = ordered.select(
        "doc_id",
        "text",
        size.cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("ordered").isNotNull(), covered).otherwise(0).cast("long").alias("n_repeat_words"),
    )
    return measured.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
