"""Mixing of sources to target weights, with DataFrame functions only.

Each source has a target number of words. A document is repeated by its source's rate, target over size:
floor(rate) times, and once more by a draw whose probability is the rest. The draw is a hash of the document,
so it is the same in every run. It wins below a limit, which lies about where the rest says, and for each
source just where the winners' words add up to what the target still lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import Steps, saved
from tillroll.sources.tables import read_source

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS, MOST_REPEATS = (5.0, 2.0, 1.0), 3
#: Draws are whole numbers below DRAWS. To find a source's limit, they are first added up in so many equal parts.
DRAWS, PARTS = 1 << 40, 1 << 12


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document."""
    shares = repetitions(read_source(spark, f"{folder}/documents.parquet"))
    return shares.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def repetitions(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add size, source_size, target and repeats to each row.

    size is the number of words, 0 for a null text. Sources in code point order, null last, weigh 5, 2, 1, 5, ... and
    share all words by weight, each up to three times its own size; what exceeds that goes to the others by weight.
    A source without words has a target of 0 and its documents are taken once. Rows with equal doc_id and text
    draw alike. Columns of the input with one of these names are replaced.
    """
    sized = documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)).cast("long"), F.lit(0).cast("long")))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(DRAWS))
    limits = _limits(sized.select("source", "size", draw.alias("draw")))
    names = [name for name in sized.columns if name not in ("source_size", "target", "repeats")]
    joined = sized.select(*names, draw.alias("_draw")).join(limits, F.col("source").eqNullSafe(F.col("_source")))
    repeats = F.col("_times") + F.when(F.col("_draw") <= F.col("_limit"), 1).otherwise(0)
    return joined.select(*names, "source_size", "target", repeats.cast("long").alias("repeats"))


def mix(documents: DataFrame) -> DataFrame:
    """The documents' own columns, each row as often as the mix takes it."""
    repeated = repetitions(documents.select(F.struct("*").alias("row"), "doc_id", "text", "source"))
    return repeated.select("row", F.explode(F.array_repeat(F.lit(True), F.col("repeats").cast("int")))).select("row.*")


def _limits(draws: DataFrame) -> DataFrame:
    """For each source its target, how often all its documents are taken, and the limit of draws that win once more.

    Draws are added up from the least to the greatest. The limit is the last one whose middle word is still wanted,
    so a source misses its target by half of one document at most. Only the part of a source's draws that
    holds the limit is sorted.
    """
    steps = Steps(draws.sparkSession)
    part = F.floor(F.col("draw") / (DRAWS // PARTS))
    parts = steps.save(draws.groupBy("source", part.alias("part")).agg(F.sum("size").alias("size")), "words-by-draw")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = targets.withColumn("_times", F.floor(rate)).withColumn("wanted", F.col("target") - F.col("_times") * F.col("source_size"))
    targets = steps.save(targets.withColumnRenamed("source", "_source"), "source-targets")

    same = F.col("source").eqNullSafe(F.col("_source"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("part")) - F.col("size")
    reached = parts.withColumn("before", before).join(targets, same).where("wanted > before AND wanted <= before + size")
    reached = steps.save(reached.select("_source", F.col("part").alias("_part"), "before", "wanted"), "parts-with-limits")
    inside = draws.join(reached, same & (part == F.col("_part"))).groupBy("_source", "_part", "before", "wanted", "draw").agg(F.sum("size").alias("size"))
    middle = F.col("before") + F.sum("size").over(Window.partitionBy("_source").orderBy("draw")) - F.col("size") / 2
    last = F.max(F.when(F.col("middle") < F.col("wanted"), F.col("draw")))
    limits = inside.withColumn("middle", middle).groupBy("_source", "_part").agg(last.alias("last"))
    limits = limits.select(F.col("_source").alias("limited"), F.coalesce("last", F.col("_part") * (DRAWS // PARTS) - 1).alias("_limit"))
    found = targets.join(limits, F.col("_source").eqNullSafe(F.col("limited")), "left")
    found = saved(found.select("_source", "source_size", "target", "_times", F.coalesce("_limit", F.lit(-1)).alias("_limit")), "source-limits")
    steps.drop_all()
    return found


def source_targets(sources: DataFrame) -> DataFrame:
    """Add `target` to a table with one row per source (source, source_size)."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    weighted = saved(sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(MOST_REPEATS)), "source-weights")
    level, full = None, None
    while True:  # words for each unit of weight; sources below their share are full, which raises it for the rest
        is_full = F.lit(False) if level is None else F.col("most") <= F.col("weight") * level
        state = weighted.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_full, F.col("most")).otherwise(0.0)).alias("given"),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))).alias("weight"),
            F.count_if(is_full).alias("full"),
        ).first()
        if state.full == full or not state.weight:
            break
        full, level = state.full, (state.words - state.given) / state.weight
    return weighted.select("source", "source_size", F.least(F.col("most"), F.col("weight") * float(level or 0)).alias("target"))
