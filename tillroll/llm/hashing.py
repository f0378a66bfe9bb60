"""Vectorised hashes of words, word windows and byte strings inside one text.

A text is a numpy array of its UTF-8 bytes. All hashes are 64-bit and depend on content
only, so equal strings in different documents, tasks or runs have equal hashes. A window's
hash comes from prefix sums, so its cost does not depend on the window's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_powers = {key: np.ones(1, np.uint64) for key in (MULTIPLIER, pow(MULTIPLIER, -1, 2**64))}


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each value of an Arrow string column; a null gives no bytes."""
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    nulls = column.is_null().to_numpy(zero_copy_only=False)
    for start, end, null in zip(ends[:-1].tolist(), ends[1:].tolist(), nulls.tolist(), strict=True):
        yield data[:0] if null else data[start:end]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word: a run of bytes other than ASCII white space."""
    space = np.ones(len(text) + 2, bool)
    space[1:-1] = ((text - np.uint8(9)) < 5) | (text == 32)
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def span_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each byte span of the text."""
    sums = _prefix_sums(BYTE_CODES.take(text))
    return mix((sums[ends] - sums[starts]) * _power_table(pow(MULTIPLIER, -1, 2**64), len(text) + 1)[starts])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` consecutive 64-bit values; none if there are fewer."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    sums = _prefix_sums(values)
    inverse = _power_table(pow(MULTIPLIER, -1, 2**64), len(values))
    return mix((sums[width:] - sums[:-width]) * inverse[: len(values) - width + 1])


def byte_grams(text: np.ndarray) -> np.ndarray:
    """One hash for each run of 16 consecutive bytes; none if there are fewer."""
    if len(text) < 16:
        return np.empty(0, np.uint64)
    eights = np.ndarray(len(text) - 7, np.uint64, np.ascontiguousarray(text), strides=(1,))
    grams = eights[8:] * np.uint64(MULTIPLIER)
    grams += eights[:-8]
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0x94D049BB133111EB)
    return grams


def word_hashes(text: np.ndarray) -> np.ndarray:
    """One hash for each word of the text."""
    return span_hashes(text, *word_spans(text))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of `width` consecutive values; none if there are fewer."""
    if len(values) < width:
        return values[:0]
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(MULTIPLIER, len(values)), out=sums[1:])
    return sums


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least `size` of them, kept between calls."""
    if len(_powers[base]) < size:
        powers = np.full(max(size, 2 * len(_powers[base])), base, np.uint64)
        powers[0] = 1
        _powers[base] = np.multiply.accumulate(powers)
    return _powers[base][:size]
