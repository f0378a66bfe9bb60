"""Seeds that several documents share: the places where a repeated passage can lie.

A seed is the hash of a short run inside a longer window, chosen by content alone (the least
hash in the window). Equal windows therefore have equal seeds, and a window whose seed occurs in
no other document is unique. Only about one seed per half window has to be shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import hashing
from tillroll.llm.storage import Steps


def shared_seeds(steps: Steps, documents: DataFrame, window_seeds: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Map each doc_id to the seeds that it shares with other ones (doc_id, seeds).

    `window_seeds` gives the seed of each window of a text's bytes. Documents that share
    nothing, and those without a doc_id, don't appear.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [changes(window_seeds(text)) for text in hashing.text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], long_lists(found)], ["doc_id", "seeds"])

    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    seeds = texts.mapInArrow(find, "doc_id long, seeds array<long>").select("doc_id", F.explode("seeds").alias("seed"))
    held = seeds.groupBy("seed").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = steps.save(held.where("first < last").select("seed"), "shared-seeds")
    found = steps.save(seeds.join(shared, "seed").groupBy("doc_id").agg(F.collect_set("seed").alias("seeds")), "document-seeds")
    steps.drop("shared-seeds")
    return found


def changes(values: np.ndarray) -> np.ndarray:
    """The values without those that equal the one before."""
    return values[np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))] if len(values) else values


def long_lists(rows: list[np.ndarray]) -> pa.ListArray:
    """An Arrow column of lists of 64-bit integers."""
    ends = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(row) for row in rows], out=ends[1:])
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.uint64), *rows]).view(np.int64))


def list_rows(column: pa.ListArray) -> Iterator[np.ndarray]:
    """Each row of a column of 64-bit lists, as unsigned integers; a null gives none."""
    values = column.values.to_numpy(zero_copy_only=False).view(np.uint64) if len(column.values) else np.empty(0, np.uint64)
    ends = column.offsets.to_numpy().tolist()
    for start, end, null in zip(ends[:-1], ends[1:], column.is_null().to_pylist(), strict=True):
        yield values[:0] if null else values[start:end]


def member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the values are among the known ones."""
    return in_ascending(values, np.sort(known))


def in_ascending(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the values are among the known ones, which ascend."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
