"""Texts rearranged for training a model to fill in their middle.

A text is cut into prefix, middle and suffix at two characters. To find these in UTF-8 bytes without decoding
them, a batch's texts are read as 64-bit words. Arithmetic on whole words marks the last byte of each character,
bits are counted word by word, a search in the running counts finds the word of a cut, and a multiplication
finds the byte within the word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_source

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of texts that are rearranged, and of these, the percentage with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
SEED = 1

_EACH_BYTE, _TOP_BITS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
_CUTS = "struct<n: long, prefix_chars: long, middle_chars: long, prefix_bytes: long, middle_bytes: long>"


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents rearranged, and of the texts restored from them."""
    found = fill_in_middle(read_source(spark, f"{folder}/documents.parquet"))
    restored = original_text(F.col("text"), F.col("form"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )


def fill_in_middle(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """Move the middle of most texts to their end, behind markers, so that a model learns to fill it in.

    `documents` has doc_id and text; other columns are ignored. Returns one row per input row: doc_id, n (its
    characters, counted as code points), form, prefix_chars and middle_chars (null if plain), and text:

    * plain: the text as it is. These are one in ten texts, and all that are empty or hold a marker.
    * psm: <P>prefix<S>suffix<M>middle
    * spm: <S>suffix<P>prefix<M>middle, for one in five of the texts that are rearranged

    A hash of seed and doc_id decides form and cuts, so reruns agree and repeated rows come out alike. A null text
    counts as empty, and bytes that are no valid UTF-8 as U+FFFD.
    """
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)]
    cut = documents.select("doc_id", text.alias("text"), F.array(*draws).alias("draws"))
    cut = cut.withColumn("cut", F.arrow_udf(_cuts, _CUTS)("text", F.col("draws")[0], F.col("draws")[1]))

    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("cut.n") == 0) | marked | (F.col("draws")[2] % 100 >= REARRANGED)
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    data, first, middle_bytes = F.col("text").cast("binary"), F.col("cut.prefix_bytes"), F.col("cut.middle_bytes")
    prefix = F.substring(data, F.lit(1), first.cast("int"))
    middle = F.substring(data, (first + 1).cast("int"), middle_bytes.cast("int"))
    suffix = F.substring(data, (first + middle_bytes + 1).cast("int"), F.octet_length("text"))
    marks = {name: F.lit(name).cast("binary") for name in (PREFIX, SUFFIX, MIDDLE)}
    output = (
        F.when(F.col("form") == "plain", data)
        .when(F.col("form") == "psm", F.concat(marks[PREFIX], prefix, marks[SUFFIX], suffix, marks[MIDDLE], middle))
        .otherwise(F.concat(marks[SUFFIX], suffix, marks[PREFIX], prefix, marks[MIDDLE], middle))
    )
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id",
        F.col("cut.n").alias("n"),
        "form",
        F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle_chars")).alias("middle_chars"),
        output.cast("string").alias("text"),
    )


def original_text(text: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` got, from what it gave and its form.

    No part holds a marker, so the first one of each kind is the one that was put in.
    """
    head, middle = F.split_part(text, F.lit(MIDDLE), F.lit(1)), F.split_part(text, F.lit(MIDDLE), F.lit(2))
    suffix_last = F.split_part(head, F.lit(SUFFIX), F.lit(2))
    prefix_first = F.substr(F.split_part(head, F.lit(SUFFIX), F.lit(1)), F.lit(len(PREFIX) + 1))
    prefix_last = F.split_part(head, F.lit(PREFIX), F.lit(2))
    suffix_first = F.substr(F.split_part(head, F.lit(PREFIX), F.lit(1)), F.lit(len(SUFFIX) + 1))
    return F.when(form == "psm", F.concat(prefix_first, middle, suffix_last)).when(form == "spm", F.concat(prefix_last, middle, suffix_first)).otherwise(text)


class CharacterEnds:
    """The last bytes of the characters in UTF-8 data, marked in 64-bit words."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros(len(data) // 8 * 8 + 16, np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8").astype(np.uint64, copy=False)
        # A byte continues a character if its two highest bits are 10. Each byte's lowest bit says whether it starts one.
        starts = ~((words >> np.uint64(7)) & ~(words >> np.uint64(6))) & _EACH_BYTE
        # A character ends before the start of the next; zeros after the data count as starts.
        self.ends = starts >> np.uint64(8)
        self.ends[:-1] |= starts[1:] << np.uint64(56)
        self.up_to = np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)

    def before(self, places: np.ndarray) -> np.ndarray:
        """Number of characters that end before each byte place."""
        word, inside = np.divmod(places, 8)
        mask = (np.uint64(1) << (inside * 8).astype(np.uint64)) - np.uint64(1)
        counts = np.bitwise_count(self.ends[word] & mask)
        return np.where(word > 0, self.up_to[word - 1], 0) + counts

    def after(self, characters: np.ndarray) -> np.ndarray:
        """The byte place right after each of the characters, which are counted from 1."""
        word = np.searchsorted(self.up_to, characters)
        rank = (characters - np.where(word > 0, self.up_to[word - 1], 0)).astype(np.uint64)
        # The product's bytes count the marks up to each byte; those that reach the rank keep their top bit.
        counted = self.ends[word] * _EACH_BYTE
        reached = ((counted | _TOP_BITS) - rank * _EACH_BYTE) & _TOP_BITS
        return word * 8 + 9 - np.bitwise_count(reached).astype(np.int64)


def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Each text's characters, and where two draws cut it, in characters and bytes."""
    column = text.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    base = bounds[0] if len(column) else 0
    held = np.frombuffer(data, np.uint8)[base : bounds[-1]] if data is not None and len(column) else np.zeros(0, np.uint8)
    ends = CharacterEnds(held)
    start, stop = (bounds[:-1] - base, bounds[1:] - base) if len(column) else (np.zeros(0, np.int64),) * 2
    before = ends.before(start)
    n = ends.before(stop) - before
    draws = np.sort([draw.to_numpy() % (n + 1) for draw in (first, second)], axis=0)
    places = [np.where(draw > 0, ends.after(np.maximum(before + draw, 1)), start) - start for draw in draws]
    values = [n, draws[0], draws[1] - draws[0], places[0], places[1] - places[0]]
    names = ["n", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes"]
    return pa.StructArray.from_arrays([pa.array(value, pa.int64()) for value in values], names)
