"""Language of whole texts, by string kernels.

A text stands for the set of its one-, two- and three-byte strings (a blended spectrum), hashed into
32,768 slots, and two texts are alike by the share of slots they have in common. Nyström landmarks turn this kernel into
features, and one ridge regression for each language, against all others, is fitted on them. Because the
features are linear in a text's set, the landmarks fold into one weight for each string and language, so
a batch of texts is scored by one sparse matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import hashing
from tillroll.sources.tables import read_source

UNKNOWN = "und"
STRING_BITS = 15
LANDMARKS, RIDGE = 300, 1e-2
#: The classifier is fitted on about so many labelled documents, as many for each language as there are.
TRAINING_DOCUMENTS = 3000
BATCH_TEXTS = 256


class Classifier(NamedTuple):
    """Languages, and each string's weight for each of them."""

    languages: list[str]
    weights: np.ndarray


def documents_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; those whose crc32(doc_id) leaves 2 when divided by 4 are held out of training."""
    documents = with_held_out(read_source(spark, f"{folder}/documents.parquet"))
    return identify_languages(documents, fit(documents.where("NOT held_out"))).select("doc_id", "held_out", "lang_pred", "score")


def with_held_out(documents: DataFrame) -> DataFrame:
    """The documents' id, text and language, and whether each is held out of training."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return documents.select("doc_id", "text", "lang", (F.crc32(key.cast("binary")) % 4 == 2).alias("held_out"))


def fit(labelled: DataFrame) -> Classifier:
    """Learn from rows with text and lang; other rows are ignored, and copies of a text count once."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {row.lang: row["count"] for row in labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not sizes:
        return Classifier([], np.zeros((1 << STRING_BITS, 0), np.float32))
    share = TRAINING_DOCUMENTS / len(sizes)
    step = F.create_map([F.lit(item) for lang, size in sizes.items() for item in (lang, max(size / share, 1.0))])[F.col("lang")]
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.where(place * step < 1).distinct().limit(2 * TRAINING_DOCUMENTS).mapInArrow(_packed_sets, "lang string, strings binary").toPandas()
    sample = sample.sample(frac=1, random_state=1).sort_values("lang", kind="stable", ignore_index=True)

    sets = np.stack([np.frombuffer(packed, np.uint8) for packed in sample["strings"]])
    marks = np.unique(np.linspace(0, len(sets) - 1, LANDMARKS).astype(int))
    landmarks = _unit_rows(sets[marks])
    kernel = np.concatenate([_unit_rows(sets[k : k + 200]) @ landmarks.T for k in range(0, len(sets), 200)]).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[marks])
    vectors = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    features = kernel @ vectors
    languages = sorted(sizes)
    wanted = np.where(sample["lang"].to_numpy()[:, None] == np.array(languages, object), 1.0, -1.0)
    balance = 1 / np.maximum((wanted > 0).sum(axis=0), 1)[(wanted > 0).argmax(axis=1)]
    balance *= len(balance) / balance.sum()
    weighted = features.T * balance
    solved = np.linalg.solve(weighted @ features + RIDGE * np.eye(features.shape[1]), weighted @ wanted)
    return Classifier(languages, landmarks.T @ (vectors @ solved).astype(np.float32))


def identify_languages(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """Add lang_pred and score to each row by its text alone.

    lang_pred is a learned language, or `und` with a score of 0 if the text is null or has no letter, or if
    nothing was learned. score lies between 0 and 1. Columns of the input with one of these names are replaced.
    """
    kept = F.struct(*(name for name in documents.columns if name not in ("lang_pred", "score"))).alias("row")
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    rows = documents.select(kept, lettered)
    schema = T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(lambda batches: _classify(batches, classifier), schema).select("row.*", "lang_pred", "score")


def _strings(text: np.ndarray) -> np.ndarray:
    """Ascending codes of the distinct strings of one to three bytes."""
    one = hashing.LOWER_ASCII.take(text).astype(np.uint32) + np.uint32(1)
    two = one[:-1] * np.uint32(257) + one[1:]
    three = two[:-1] * np.uint32(257) + one[2:]
    present = np.zeros(1 << STRING_BITS, bool)
    for codes in (one, two, three):
        present[codes * np.uint32(0x9E3779B1) >> np.uint32(32 - STRING_BITS)] = True
    return np.flatnonzero(present)


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for text in hashing.text_bytes(batch["text"]):
            present = np.zeros(1 << STRING_BITS, bool)
            present[_strings(text)] = True
            packed.append(np.packbits(present).tobytes())
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(packed, pa.binary())], ["lang", "strings"])


def _unit_rows(packed: np.ndarray) -> np.ndarray:
    rows = np.unpackbits(packed, axis=1).astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def _classify(batches: Iterator[pa.RecordBatch], classifier: Classifier) -> Iterator[pa.RecordBatch]:
    languages = np.array([*classifier.languages, UNKNOWN], object)
    for batch in batches:
        lettered = batch["lettered"].to_numpy(zero_copy_only=False) & (len(classifier.languages) > 0)
        best, score = np.full(len(batch), len(classifier.languages)), np.zeros(len(batch))
        if lettered.any():
            texts = [text for text, known in zip(hashing.text_bytes(batch["row"].field("text")), lettered.tolist(), strict=True) if known]
            values = np.concatenate([_scores(texts[k : k + BATCH_TEXTS], classifier.weights) for k in range(0, len(texts), BATCH_TEXTS)])
            likely = np.exp(4 * (values - values.max(axis=1, keepdims=True)))
            best[lettered] = values.argmax(axis=1)
            score[lettered] = 1 / likely.sum(axis=1)
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(languages[best], pa.string()), pa.array(score)], ["row", "lang_pred", "score"])


def _scores(texts: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Product of the texts' set matrix, which is sparse, with the weights."""
    sets = [_strings(text) for text in texts]
    sizes = np.array([len(strings) for strings in sets])
    return np.add.reduceat(weights.take(np.concatenate(sets), axis=0), np.cumsum(sizes) - sizes) / np.sqrt(sizes)[:, None]
