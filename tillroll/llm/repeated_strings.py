"""Removal of byte strings that an earlier document holds already, by enhanced suffix arrays.

Only text around seeds that several documents share can repeat. It is cut into pieces by content,
one for each seed and the 50-byte windows that have it, so equal windows always meet in one group.
Each group's suffixes are sorted, and a stack scan over the common prefixes of neighbours walks the
tree of prefix intervals. An interval whose occurrences have different bytes on their left is a maximal
repeat. It is reported with all its occurrences, so each can be held against the earliest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import hashing
from tillroll.llm.repeated_passages import covered_spans
from tillroll.llm.shared_seeds import list_rows, long_lists, member, shared_seeds
from tillroll.llm.storage import Steps, saved
from tillroll.sources.tables import read_source

LEAST_BYTES, SEED_BYTES = 50, 16
#: A piece has at most so many windows; a text repeating a few bytes over and over is cut.
PIECE_WINDOWS = 62
#: Pieces sorted together, and pieces of one seed beyond which each of its windows is a key of its own.
GROUP_PIECES, CROWDED_PIECES = 8_000, 15_000


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digest of each document's bytes that no earlier document repeats."""
    cleaned = remove_repeated_strings(read_source(spark, f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_strings(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Remove each run of 50 bytes or more that also occurs in a document with a smaller doc_id.

    Returns each row with n_bytes, n_removed, n_spans (removed runs) and kept (the bytes left) in place of its
    text and of columns with these names. With `whole_characters`, a run's ends move inwards to whole characters, so
    that `kept` is valid text. A null text has no bytes. A row without doc_id keeps all its bytes and
    takes none from others; rows that share a doc_id take none from each other.
    """
    texts = documents.select("doc_id", "text")
    steps = Steps(texts.sparkSession)
    near = texts.join(shared_seeds(steps, texts, _seeds), "doc_id")
    cut = steps.save(near.mapInArrow(_cut, "doc_id long, seeds array<long>, piece_keys array<long>"), "pieces")
    steps.drop("document-seeds")
    pieces = cut.select("doc_id", F.explode(F.arrays_zip("seeds", "piece_keys")).alias("piece"))
    pieces = pieces.select("doc_id", F.col("piece.seeds").alias("seed"), F.col("piece.piece_keys").alias("piece_key"))
    holders = steps.save(pieces.groupBy("seed", "piece_key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "distinct-pieces")
    # Saved on its own, so that the texts of pieces are gone before all pieces are shuffled again.
    partly = steps.save(_repeats_of_different_pieces(steps, holders, texts), "partial-repeats")
    steps.drop("contested-keys", "contested-pieces")
    several = holders.where("first < last").select("seed", "piece_key", "first")
    copied = pieces.join(several, ["seed", "piece_key"]).where("doc_id > first").select("doc_id", "piece_key", F.lit(-1).cast("long").alias("windows"))
    repeated = copied.union(partly)
    repeated = repeated.groupBy("doc_id", "piece_key").agg(F.bit_or("windows").alias("windows"))
    repeated = repeated.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("piece_key", "windows"))).alias("found"))
    repeated = saved(repeated.select("doc_id", "found.piece_key", "found.windows"), "repeated-pieces")
    steps.drop_all()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _remove(batches, whole_characters)

    others = F.struct(*(name for name in documents.columns if name not in ("text", "n_bytes", "n_removed", "n_spans", "kept"))).alias("row")
    rows = documents.select(others, "doc_id", "text").join(repeated, "doc_id", "left")
    added = [T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    schema = T.StructType([rows.schema["row"], *added, T.StructField("kept", T.BinaryType())])
    return rows.mapInArrow(remove, schema).select("row.*", "n_bytes", "n_removed", "n_spans", "kept")


def _repeats_of_different_pieces(steps: Steps, holders: DataFrame, texts: DataFrame) -> DataFrame:
    """Windows that pieces of one seed share without being equal: doc_id, piece_key, windows."""
    sizes = holders.groupBy("seed").agg(F.count("*").alias("size")).where("size > 1")
    wanted = holders.join(sizes, "seed").groupBy(F.col("first").alias("doc_id"))
    wanted = wanted.agg(F.sort_array(F.collect_list(F.struct("piece_key", "size"))).alias("pieces"))
    wanted = steps.save(wanted.select("doc_id", "pieces.piece_key", "pieces.size"), "contested-keys")
    held = steps.save(texts.join(wanted, "doc_id").mapInArrow(_fetch, "first long, seed long, size long, piece_key long, piece binary"), "contested-pieces")
    groups = held.count() // GROUP_PIECES + 1
    grouped = held.where(F.col("size") <= CROWDED_PIECES).withColumn("part", F.pmod(F.xxhash64("seed"), F.lit(groups)))
    scanned = grouped.select("part", "first", "piece_key", "piece").groupBy("part").applyInArrow(_scan, "doc_id long, piece_key long, windows long")

    starts = F.sequence(F.lit(1), F.octet_length("piece") - LEAST_BYTES + 1)
    each = F.transform(starts, lambda start: F.col("piece").substr(start, F.lit(LEAST_BYTES)))
    crowded = held.where(F.col("size") > CROWDED_PIECES).select("first", "piece_key", F.posexplode(each).alias("place", "string"))
    earliest = crowded.groupBy("string").agg(F.min("first").alias("earliest"))
    single = crowded.join(earliest, "string").where("first > earliest")
    return scanned.union(single.selectExpr("first AS doc_id", "piece_key", "shiftleft(1L, place) AS windows"))


def _seeds(text: np.ndarray) -> np.ndarray:
    return hashing.sliding_minimum(hashing.byte_grams(text), LEAST_BYTES - SEED_BYTES + 1)


def _pieces(text: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window of each piece, and the window after its last one."""
    if not len(seeds):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.flatnonzero(np.concatenate(([True], seeds[1:] != seeds[:-1])))
    ends = np.append(starts[1:], len(seeds))
    while (long := ends - starts > PIECE_WINDOWS).any():
        cuts = starts[long] + PIECE_WINDOWS
        starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
    return starts, ends


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seed and key of each piece around a shared seed."""
    for batch in batches:
        seeds, keys = [], []
        for text, shared in zip(hashing.text_bytes(batch["text"]), list_rows(batch["seeds"]), strict=True):
            found = _seeds(text)
            starts, ends = _pieces(text, found)
            mine = member(found[starts], shared)
            seeds.append(found[starts[mine]])
            keys.append(hashing.span_hashes(text, starts[mine], ends[mine] + LEAST_BYTES - 1))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], long_lists(seeds), long_lists(keys)], ["doc_id", "seeds", "piece_keys"])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the pieces with the wanted keys, each once; keys ascend."""
    for batch in batches:
        rows: list[tuple[np.ndarray, ...]] = []
        pieces: list[bytes] = []
        wanted = zip(batch["doc_id"].to_pylist(), hashing.text_bytes(batch["text"]), list_rows(batch["piece_key"]), list_rows(batch["size"]), strict=True)
        for doc_id, text, keys, sizes in wanted:
            found, keys = _seeds(text), keys.view(np.int64)
            starts, ends = _pieces(text, found)
            own, first = np.unique(hashing.span_hashes(text, starts, ends + LEAST_BYTES - 1).view(np.int64), return_index=True)
            place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            mine = keys[place] == own
            own, first, place, data = own[mine], first[mine], place[mine], text.tobytes()
            rows.append((np.full(len(own), doc_id, np.int64), found[starts[first]].view(np.int64), sizes[place].view(np.int64), own))
            pieces += [data[start : end + LEAST_BYTES - 1] for start, end in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        if rows:
            numbers = [pa.array(np.concatenate(column)) for column in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([*numbers, pa.array(pieces, pa.binary())], ["first", "seed", "size", "piece_key", "piece"])


def _scan(table: pa.Table) -> pa.Table:
    """Hold the maximal repeats of a group of pieces against their earliest documents."""
    pieces = table["piece"].to_pylist()
    docs = table["first"].to_numpy()
    sizes = np.array([len(piece) - LEAST_BYTES + 1 for piece in pieces])
    owner = np.repeat(np.arange(len(pieces)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    several = _found_again(pieces, owner, place)
    owner, place = owner[several], place[several]
    reach = np.zeros(len(owner), np.int64)
    for depth, occurrences in maximal_repeats(pieces, owner, place):
        held = docs[owner[occurrences]]
        later = occurrences[held > held.min()]
        reach[later] = np.maximum(reach[later], depth - LEAST_BYTES + 1)
    begins = np.flatnonzero(reach)
    windows = np.zeros(len(pieces), np.uint64)
    for shift in range(int(reach.max(initial=0))):
        longer = begins[reach[begins] > shift]
        np.bitwise_or.at(windows, owner[longer], np.uint64(1) << (place[longer] + shift).astype(np.uint64))
    found = np.flatnonzero(windows)
    return pa.table({"doc_id": docs[found], "piece_key": table["piece_key"].to_numpy()[found], "windows": windows[found].view(np.int64)})


def _found_again(pieces: list[bytes], owner: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which suffixes start with 50 bytes that another one starts with too; only those need sorting."""
    lengths = np.array([len(piece) for piece in pieces])
    starts = (np.cumsum(lengths) - lengths)[owner] + place
    hashes = hashing.span_hashes(np.frombuffer(b"".join(pieces), np.uint8), starts, starts + LEAST_BYTES)
    _, same, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[same] > 1


def maximal_repeats(pieces: list[bytes], owner: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all occurrences of each maximal repeat among the given suffixes.

    Suffix k is pieces[owner[k]][place[k]:] and has at least 50 bytes. Occurrences are indexes of
    suffixes. A repeat is maximal if no byte to the right continues all its occurrences and none
    to the left precedes them all; the start of a piece counts as a different byte.
    """
    longest = max(map(len, pieces), default=0)
    padded = np.frombuffer(b"".join(piece.ljust(longest, b"\0") for piece in pieces), np.uint8)
    if not len(owner):
        return
    at = owner * longest + place
    room = np.array([len(piece) for piece in pieces])[owner] - place
    rows = np.lib.stride_tricks.as_strided(np.append(padded, np.zeros(longest, np.uint8)), (len(padded), longest), (1, 1))[at]
    rows[np.arange(longest) >= room[:, None]] = 0
    order = np.argsort(rows.view(f"S{longest}").ravel(), kind="stable")
    rows = rows[order]
    differ = rows[1:] != rows[:-1]
    prefix = np.where(differ.any(axis=1), differ.argmax(axis=1), longest)
    prefix = np.minimum(prefix, np.minimum(room[order[1:]], room[order[:-1]]))
    before = np.where(place > 0, padded[np.maximum(at - 1, 0)].astype(np.int64), -1)[order].tolist()

    deep = np.flatnonzero(prefix >= LEAST_BYTES)
    stack: list[list[int]] = []  # open intervals: depth, first suffix, byte on the left of all (-1: different ones)
    last = -1
    for k, depth in zip([*deep.tolist(), len(order)], [*prefix[deep].tolist(), 0], strict=True):
        if stack and k != last + 1:  # a shallow neighbour ends all open intervals
            while stack:
                length, first, left = stack.pop()
                if stack and stack[-1][2] != left:
                    stack[-1][2] = -1
                if left < 0:
                    yield length, order[first : last + 2]
        if k == len(order):
            break
        first, left = k, before[k]
        while stack and stack[-1][0] > depth:
            length, first, left = stack.pop()
            if left < 0:
                yield length, order[first : k + 1]
            if stack and stack[-1][0] >= depth and stack[-1][2] != left:
                stack[-1][2] = -1
        if not stack or stack[-1][0] < depth:
            stack.append([depth, first, left])
        if stack[-1][2] != before[k + 1]:
            stack[-1][2] = -1
        last = k


def _remove(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, counts, kept = [], [], [], []
        for text, keys, windows in zip(hashing.text_bytes(batch["text"]), list_rows(batch["piece_key"]), list_rows(batch["windows"]), strict=True):
            data, spans = text.tobytes(), []
            if len(keys):
                spans = covered_spans(_repeated_windows(text, keys.view(np.int64), windows), LEAST_BYTES)
            if whole_characters:
                spans = [span for span in (_whole_characters(data, *span) for span in spans) if span[1] > 0]
            ends = [0, *(start + length for start, length in spans)]
            starts = [*(start for start, _ in spans), len(data)]
            kept.append(b"".join(data[end:start] for end, start in zip(ends, starts, strict=True)))
            sizes.append(len(data))
            removed.append(len(data) - len(kept[-1]))
            counts.append(len(spans))
        numbers = [pa.array(column, pa.int64()) for column in (sizes, removed, counts)]
        yield pa.RecordBatch.from_arrays([batch["row"], *numbers, pa.array(kept, pa.binary())], ["row", "n_bytes", "n_removed", "n_spans", "kept"])


def _repeated_windows(text: np.ndarray, keys: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """First bytes of the windows that are marked in the pieces with these keys; keys ascend."""
    starts, ends = _pieces(text, _seeds(text))
    own = hashing.span_hashes(text, starts, ends + LEAST_BYTES - 1).view(np.int64)
    found = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
    marks = np.where(keys[found] == own, windows[found], np.uint64(0))
    sizes = ends - starts
    place = np.arange(sizes.sum()) - np.repeat(starts, sizes)
    return np.flatnonzero(np.repeat(marks, sizes) >> place.astype(np.uint64) & np.uint64(1))


def _whole_characters(data: bytes, start: int, length: int) -> tuple[int, int]:
    """The whole characters inside a run of UTF-8 bytes."""
    end = start + length
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end - start
