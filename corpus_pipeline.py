"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with their own columns; the last
returns token sequences. `run` writes each stage's result to the shared folder and gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language_id, mixing, near_duplicates, packing, repeated_strings
from tillroll.llm.storage import saved
from tillroll.sources.tables import read_source


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without any language, and fill in the language where it is missing.

    If no document has a language to learn from, all texts are kept.
    """
    classifier = language_id.fit(docs)
    if not classifier.languages:
        return docs
    found = language_id.identify_languages(docs, classifier).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first text of each group of near-duplicates.

    The first one is that with the smallest doc_id. Different texts that share a doc_id are judged each on its own,
    and of equal ones one row stays. Rows without doc_id are all kept.
    """
    # Texts go by their doc_id, so that copies are held against the first document. Only different texts that share
    # one need numbers of their own.
    text_hash = F.xxhash64("text")
    by_id = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(text_hash).alias("least"), F.max(text_hash).alias("greatest"))
    shared = saved(by_id.where("least <> greatest").select(F.col("doc_id").alias("shared_doc_id")), "shared-ids")
    own_number = -F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 62)) - 1
    key = F.when(F.col("shared_doc_id").isNull(), F.col("doc_id")).otherwise(own_number)
    keyed = docs.join(shared, docs.doc_id == shared.shared_doc_id, "left").withColumn("near_duplicate_key", key)

    texts = keyed.where("doc_id IS NOT NULL").select("doc_id", F.col("near_duplicate_key").alias("key"), "text")
    groups = near_duplicates.near_duplicates(texts.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    rows = texts.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))
    member = rows.join(groups.distinct(), "key").withColumn("place", F.struct("doc_id", "key"))
    first = member.groupBy("component_id").agg(F.min("place").alias("first"))
    judged = member.join(first, "component_id").select("key", (F.col("place") == F.col("first")).alias("stays"), "rows")
    judged = saved(judged.where("NOT stays OR rows > 1"), "judged-texts")

    single = keyed.join(judged, keyed.near_duplicate_key == judged.key, "left_anti")
    repeated = keyed.join(judged.where("stays"), keyed.near_duplicate_key == judged.key, "left_semi").dropDuplicates(["near_duplicate_key"])
    return single.union(repeated).select(*docs.columns)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 50 bytes or more that an earlier document has; a null text becomes an empty one."""
    cut = repeated_strings.remove_repeated_strings(docs, whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    return mixing.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and cut them into sequences of power-of-two lengths."""
    return packing.pack(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicates", one_of_each_group),
    ("repeated strings", without_repeated_strings),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the whole documents table."""
    docs = read_source(spark, f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
