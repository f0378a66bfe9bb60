"""Removal of word passages that an earlier document holds already, by seeds and window hashes.

Documents meet on winnowed seeds: of every 13 words, the five-word run with the least hash. Around
each seed that documents share, every run of 13 words is hashed. A run whose hash an earlier
document has too is a repeat, and overlapping repeats join into one maximal repeat. A passage that n documents share costs n rows for
each of its windows, since each document is compared with the first holder, not with every other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import hashing
from tillroll.llm.shared_seeds import changes, list_rows, long_lists, member, shared_seeds
from tillroll.llm.storage import Steps, saved
from tillroll.sources.tables import read_source

LEAST_WORDS, SEED_WORDS = 13, 5


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digest of each document's words that no earlier document repeats."""
    cleaned = remove_repeated_passages(read_source(spark, f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"), "repeats")


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove each run of 13 words or more that also occurs in a document with a smaller doc_id.

    Returns one row per input row: doc_id, n_words, n_removed, text (the words left, joined by
    one space) and repeats (first word and number of words of each maximal removed run). Words are
    compared as written. A null text has no words. A row without doc_id keeps all its words and
    takes none from others; rows that share a doc_id take none from each other. Bytes that are no valid UTF-8
    become U+FFFD.
    """
    texts = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    steps = Steps(texts.sparkSession)
    near = texts.join(shared_seeds(steps, texts, _seeds), "doc_id")
    windows = steps.save(near.mapInArrow(_extend, "doc_id long, windows array<long>"), "windows").select("doc_id", F.explode("windows").alias("window"))
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeated = windows.join(first, "window").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("window").alias("windows"))
    repeated = saved(repeated, "repeated-windows")
    steps.drop_all()
    return texts.join(repeated, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, text string, repeats array<struct<start: long, words: long>>"
    )


def _seeds(text: np.ndarray) -> np.ndarray:
    return _word_seeds(hashing.word_hashes(text))


def _word_seeds(words: np.ndarray) -> np.ndarray:
    return hashing.sliding_minimum(hashing.window_hashes(words, SEED_WORDS), LEAST_WORDS - SEED_WORDS + 1)


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the 13-word runs around each shared seed."""
    for batch in batches:
        found = []
        for text, seeds in zip(hashing.text_bytes(batch["text"]), list_rows(batch["seeds"]), strict=True):
            words = hashing.word_hashes(text)
            found.append(changes(hashing.window_hashes(words, LEAST_WORDS)[member(_word_seeds(words), seeds)]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], long_lists(found)], ["doc_id", "windows"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, texts, repeats = [], [], [], []
        for text, windows in zip(hashing.text_bytes(batch["text"]), list_rows(batch["windows"]), strict=True):
            words, spans = text.tobytes().split(), []
            sizes.append(len(words))
            if len(windows):
                starts = np.flatnonzero(member(hashing.window_hashes(hashing.word_hashes(text), LEAST_WORDS), windows))
                spans = covered_spans(starts, LEAST_WORDS)
                keep = np.ones(len(words), bool)
                for start, length in spans:
                    keep[start : start + length] = False
                words = list(compress(words, keep.tolist()))
            removed.append(sizes[-1] - len(words))
            texts.append(b" ".join(words))
            repeats.append([{"start": start, "words": length} for start, length in spans])
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(sizes, pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(texts, pa.binary()).cast(pa.string()),
                pa.array(repeats, pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())]))),
            ],
            ["doc_id", "n_words", "n_removed", "text", "repeats"],
        )


def covered_spans(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Start and length of each run that windows of one width cover; starts ascend."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(starts[1:] > starts[:-1] + width)
    begins = starts[np.concatenate(([0], breaks + 1))]
    ends = starts[np.concatenate((breaks, [len(starts) - 1]))] + width
    return list(zip(begins.tolist(), (ends - begins).tolist(), strict=True))
