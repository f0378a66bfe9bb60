"""Near-duplicate documents by b-bit MinHash.

Documents are compared as sets of five-word shingles. 128 minima of each set give 32 bands
of four, and documents that share a band become candidates. A set with 75% of its shingles in
common with another one misses all its bands with a probability of 0.000005. Of each minimum
only four bits are kept besides, packed into eight 64-bit integers. Counting equal groups of
bits and correcting for chance hits estimates a candidate pair's similarity, which sorts out
most false candidates; the full sets then decide about the rest.

A band that n documents share never becomes n * n pairs. Two rounds compare each document with
one pivot of the band. A third round compares only what is still in different components, and
leaves out the pairs within the band's largest component. It estimates by one bit of 2,048 minima,
so that few pairs are left for the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import hashing
from tillroll.llm.components import connected_components
from tillroll.llm.shared_seeds import long_lists
from tillroll.llm.storage import Steps, saved
from tillroll.sources.tables import read_source

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BAND_ROWS = 4


class Signature(NamedTuple):
    """Number of minima, bits kept of each (4 or 1), and the least estimate for a pair to be compared in full.

    That estimate lies four standard deviations below the similarity that counts.
    """

    minima: int
    bits: int
    least: float


COARSE, FINE = Signature(128, 4, 0.59), Signature(2048, 1, 0.69)

_FACTORS = np.random.default_rng(5).integers(0, 2**63, FINE.minima, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(read_source(spark, f"{folder}/documents.parquet"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose shingle sets overlap by at least 75%.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id
    that links lead to) and kept (whether that is the document itself). Case of A-Z doesn't
    count. A text of fewer than five words is one shingle; a null text or one without words
    has none and is linked with nothing. Rows that share a doc_id count as one document with
    several texts; a null doc_id is linked with nothing and kept.
    """
    texts = documents.select("doc_id", "text")
    steps = Steps(texts.sparkSession)
    marked = steps.save(texts.mapInArrow(_signatures, _SIGNATURE), "signatures")
    sets = steps.save(
        marked.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("set_id"), F.any_value("bands").alias("bands"), F.any_value("bits").alias("bits")),
        "shingle-sets",
    )
    copies = marked.join(sets.select("set_key", "set_id"), "set_key").select(F.col("doc_id").alias("a"), F.col("set_id").alias("b"))

    tested = links = None
    for name, order in (("first-pivots", F.col("set_id")), ("second-pivots", F.xxhash64("set_id"))):
        pairs = _pivot_pairs(sets, order)
        pairs = pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti")
        verified = steps.save(_verify(pairs, texts), name)
        links = verified if links is None else links.union(verified)
        tested = verified.select("a", "b") if tested is None else tested.union(verified.select("a", "b"))
    components = connected_components(links.where("similar").select("a", "b"))
    rest = _verify(_open_pairs(steps, sets, components, texts).join(tested, ["a", "b"], "left_anti"), texts)
    links = links.union(steps.save(rest, "open-pairs")).where("similar").select("a", "b")

    components = connected_components(links.union(copies))
    groups = (
        marked.join(components, marked.doc_id == components.node, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
    groups = saved(groups, "near-duplicates")
    steps.drop_all()
    return groups


def _banded(sets: DataFrame, *columns: str) -> DataFrame:
    return sets.select("set_id", *columns, F.explode("bands").alias("band"))


def _pivot_pairs(sets: DataFrame, order: Column) -> DataFrame:
    """Each set with the first of each band it is in, if their estimate is high enough."""
    pivots = _banded(sets).groupBy("band").agg(F.min_by("set_id", order).alias("pivot"), F.count("*").alias("size")).where("size > 1")
    pairs = (
        _banded(sets)
        .join(pivots, "band")
        .where("set_id <> pivot")
        .select(F.greatest("set_id", "pivot").alias("a"), F.least("set_id", "pivot").alias("b"))
        .distinct()
    )
    left = sets.select(F.col("set_id").alias("a"), F.col("bits").alias("a_bits"))
    right = sets.select(F.col("set_id").alias("b"), F.col("bits").alias("b_bits"))
    return pairs.join(left, "a").join(right, "b").where(_alike("a_bits", "b_bits", COARSE)).select("a", "b")


def _open_pairs(steps: Steps, sets: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of a band that are in different components, if their estimate is high enough.

    A pair with several bands in common comes from the first of them only.
    """
    labelled = sets.join(components, sets.set_id == components.node, "left").withColumn("label", F.coalesce("component", "set_id"))
    labelled = steps.save(labelled.select("set_id", "bands", "bits", "label"), "labelled-sets")
    largest = (
        _banded(labelled, "label").groupBy("band", "label").count()
        .groupBy("band").agg(F.max_by("label", "count").alias("main"), F.count("*").alias("labels")).where("labels > 1")
    )
    placed = labelled.select("set_id", "label", F.posexplode("bands").alias("place", "band"))
    members = steps.save(placed.join(largest, "band").drop("labels"), "open-bands")
    fine = texts.join(members.select(F.col("set_id").alias("doc_id")).distinct(), "doc_id").mapInArrow(_fine_bits, "set_id long, fine array<long>")
    members = members.join(labelled.select("set_id", "bands", "bits"), "set_id").join(steps.save(fine, "fine-signatures"), "set_id")
    left, right = members.where("label <> main").alias("l"), members.alias("r")
    return (
        left.join(
            right,
            (F.col("l.band") == F.col("r.band"))
            & (F.col("l.label") != F.col("r.label"))
            & ((F.col("r.label") == F.col("r.main")) | (F.col("l.set_id") > F.col("r.set_id")))
            & _alike("l.bits", "r.bits", COARSE)
            & _alike("l.fine", "r.fine", FINE)
            & ~F.arrays_overlap(F.slice("l.bands", 1, F.col("l.place")), F.slice("r.bands", 1, F.col("r.place"))),
        )
        .select(F.greatest("l.set_id", "r.set_id").alias("a"), F.least("l.set_id", "r.set_id").alias("b"))
        .distinct()
    )


def _alike(left: str, right: str, signature: Signature) -> Column:
    """Whether the estimated similarity is high enough.

    The estimate is the share of minima with equal bits, less what chance makes equal.
    """
    unequal = F.lit(0)
    for k in range(signature.minima * signature.bits // 64):
        differ = F.col(left)[k].bitwiseXOR(F.col(right)[k])
        if signature.bits == 4:
            differ = differ.bitwiseOR(F.shiftrightunsigned(differ, 2))
            differ = differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(0x1111111111111111))
        unequal = unequal + F.bit_count(differ)
    chance = 2.0**-signature.bits
    return (1 - unequal / signature.minima - chance) / (1 - chance) >= signature.least


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the full shingle sets of each pair."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(_compare, "a long, b long, similar boolean")


def _shingles(text: np.ndarray) -> np.ndarray:
    """Distinct hashes of the text's shingles."""
    words = hashing.word_hashes(hashing.LOWER_ASCII.take(text))
    return np.unique(hashing.window_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = []
        for a, b in zip(hashing.text_bytes(batch["a_text"]), hashing.text_bytes(batch["b_text"]), strict=True):
            a, b = _shingles(a), _shingles(b)
            common = len(a) + len(b) - len(np.union1d(a, b))
            similar.append(bool(100 * common >= SIMILAR_PERCENT * (len(a) + len(b) - common) > 0))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(similar, pa.bool_())], ["a", "b", "similar"])


_SIGNATURE = "doc_id long, n_shingles long, set_key string, bands array<long>, bits array<long>"


def _minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """The least value of each of `count` hash functions over a set that isn't empty."""
    parts = np.array_split(shingles, len(shingles) // 2048 + 1)
    least = np.min([np.multiply.outer(_FACTORS[:count], part).min(axis=1) for part in parts], axis=0)
    return hashing.mix(least + np.arange(count, dtype=np.uint64))


def _pack(minima: np.ndarray, signature: Signature) -> np.ndarray:
    """The kept bits of all minima in 64-bit integers."""
    kept = (minima >> np.uint64(20)).astype(np.uint8)
    if signature.bits == 1:
        return np.packbits(kept & 1).view(np.uint64)
    return (kept[::2] & 15 | kept[1::2] << 4).view(np.uint64)


def _fine_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [_pack(_minima(_shingles(text), FINE.minima), FINE) for text in hashing.text_bytes(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], long_lists(bits)], ["set_id", "fine"])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands, bits = [], [], [], []
        for text in hashing.text_bytes(batch["text"]):
            shingles = _shingles(text)
            minima = _minima(shingles, COARSE.minima) if len(shingles) else shingles
            sizes.append(len(shingles))
            keys.append(f"{hashing.mix(shingles).sum():016x}{(shingles * shingles).sum():016x}{len(shingles):x}" if len(shingles) else None)
            bands.append(hashing.mix((minima.reshape(-1, BAND_ROWS) * _FACTORS[:BAND_ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(len(minima) // BAND_ROWS, dtype=np.uint64)))
            bits.append(_pack(minima, COARSE))
        columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.string()), long_lists(bands), long_lists(bits)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_shingles", "set_key", "bands", "bits"])
