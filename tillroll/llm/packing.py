"""Token sequences of power-of-two lengths, none of which crosses documents.

A document of n tokens is cut into as many longest sequences as it fills, and the rest by the binary digits
of its length. Each piece is a sequence of its own without any padding. Pieces of one length form a bucket,
from which a trainer draws whole batches of equal shape.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import hashing
from tillroll.llm.shared_seeds import in_ascending
from tillroll.sources.tables import read_source

LONGEST, END = 2048, 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids a task remembers before it starts afresh, texts whose new words are encoded together, and words encoded at once.
REMEMBERED_WORDS, TEXTS_TOGETHER, WORDS_AT_ONCE = 2_000_000, 1000, 10_000


class Words(NamedTuple):
    """Known words by ascending hash, and where each one's ids start and end in `ids`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray


_remembered: dict[int, tuple[Tokenizer, Words]] = {}


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of each piece of the whole documents table."""
    pieces = pack(read_source(spark, f"{folder}/documents.parquet"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "bucket"
    )


def pack(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize texts and cut them into sequences of 1, 2, 4, ... or 2048 tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it), length, ids (little-endian unsigned
    32-bit integers), doc_tokens, sequence_id, offset (always 0: a sequence is one piece) and bucket (length is
    2**bucket). Each document ends with id 1; a null text has nothing else. Rows that share a doc_id are packed
    one by one. Bytes that are no valid UTF-8 become U+FFFD. The tokenizer's file is read on the driver; by default it is word_bpe_49k.json in TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    pieces = documents.select("doc_id", F.make_valid_utf8("text").alias("text")).mapInArrow(
        lambda batches: _pack(batches, definition), "doc_id long, start long, length long, ids binary, doc_tokens long, bucket int"
    )
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def _pack(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, len(batch), TEXTS_TOGETHER):
            part = batch.slice(begin, TEXTS_TOGETHER)
            rows: list[tuple[int | None, int, int, bytes, int, int]] = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), _encode(list(hashing.text_bytes(part["text"])), definition), strict=True):
                tokens, start = len(ids) // 4, 0
                while start < tokens:
                    bucket = min(tokens - start, LONGEST).bit_length() - 1
                    rows.append((doc_id, start, 1 << bucket, ids[4 * start : 4 * (start + (1 << bucket))], tokens, bucket))
                    start += 1 << bucket
            columns = zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32()), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in columns], ["doc_id", "start", "length", "ids", "doc_tokens", "bucket"])


def _encode(texts: list[np.ndarray], definition: str) -> Iterator[bytes]:
    """Each text's token ids and the end id, as little-endian unsigned 32-bit integers."""
    key = hash(definition)
    if key not in _remembered:
        _remembered[key] = Tokenizer.from_str(definition), _no_words()
    tokenizer, known = _remembered[key]
    end = END.to_bytes(4, "little")
    if not _splits_at_spaces(tokenizer):
        for text in texts:
            yield np.array(_ids(tokenizer, [text.tobytes()])[0], "<u4").tobytes() + end
        return
    spans = [hashing.word_spans(text) for text in texts]
    hashes = [hashing.span_hashes(text, *span) for text, span in zip(texts, spans, strict=True)]
    last = np.cumsum([len(words) for words in hashes])
    distinct, first, word = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    if len(known.hashes) > REMEMBERED_WORDS:
        known = _no_words()
    new = ~in_ascending(distinct, known.hashes)
    holders = np.searchsorted(last, first[new], side="right")
    places = first[new] - last[holders]  # counted from the end of the text
    strings = [texts[k][spans[k][0][place] : spans[k][1][place]].tobytes() for k, place in zip(holders.tolist(), places.tolist(), strict=True)]
    known = _with_words(known, distinct[new], tokenizer, strings)
    _remembered[key] = tokenizer, known

    entry = np.searchsorted(known.hashes, distinct)[word]
    starts, sizes = known.starts[entry], known.ends[entry] - known.starts[entry]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    ids = known.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
    bounds = ends[np.concatenate(([0], last))].tolist()
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        yield ids[start:stop].tobytes() + end


def _no_words() -> Words:
    return Words(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, "<u4"))


def _with_words(known: Words, hashes: np.ndarray, tokenizer: Tokenizer, strings: list[bytes]) -> Words:
    """Add words with these ascending hashes."""
    sizes, ids = [], [known.ids]
    for k in range(0, len(strings), WORDS_AT_ONCE):
        found = _ids(tokenizer, strings[k : k + WORDS_AT_ONCE])
        sizes += map(len, found)
        ids.append(np.fromiter(chain.from_iterable(found), "<u4"))
    ends = len(known.ids) + np.cumsum(sizes, dtype=np.int64)
    places = np.searchsorted(known.hashes, hashes)
    return Words(
        np.insert(known.hashes, places, hashes),
        np.insert(known.starts, places, ends - np.array(sizes, np.int64)),
        np.insert(known.ends, places, ends),
        np.concatenate(ids),
    )


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Whether a text's ids are those of its words, so that each word has to be encoded only once."""
    whole, *parts = _ids(tokenizer, [b"One  two\n.\tthree ", b"One", b"two", b".", b"three"])
    return whole == list(chain.from_iterable(parts))


def _ids(tokenizer: Tokenizer, texts: list[bytes]) -> list[list[int]]:
    return [found.ids for found in tokenizer.encode_batch_fast([text.decode() for text in texts], add_special_tokens=False)]
