"""Rearranged texts against plain Python strings."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.llm.fill_in_middle import CharacterEnds, fill_in_middle, original_text


def _plain(doc_id: object, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    first, second = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if h[3] % 100 < 20:
        return doc_id, n, "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_plain_slices_and_are_restored(spark, documents, rows):
    texts = [(key, "aé€😀\U0010ffff<"[: key % 7] * (key % 40)) for key in range(100, 400)]
    texts += [(1000 + key, text) for key, text in enumerate(["<P>", "a <M> b", "<<S>", "< P>" * 3, "\x00\n" * 9, "é" * 100_000])]
    docs = documents.select("doc_id", "text", F.lit(1).alias("n"), F.lit("x").alias("form"), F.lit("x").alias("cut"))
    docs = docs.union(spark.createDataFrame([(key, text, 1, "x", "x") for key, text in texts], docs.schema))
    found = fill_in_middle(docs).withColumn("restored", original_text(F.col("text"), F.col("form"))).collect()
    expected = [_plain(key, text or "") for key, text in [(row[0], row[1]) for row in rows] + texts]
    assert sorted(map(repr, (tuple(r)[:6] for r in found))) == sorted(map(repr, expected))
    assert sorted(r.restored for r in found) == sorted([row[1] or "" for row in rows] + [text for _, text in texts])
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_broken_bytes_change_only_their_own_text(spark):
    # Deliberately broken UTF-8, made up for the test.
    docs = spark.sql("SELECT 1L AS doc_id, cast(x'61FF62' AS string) AS text UNION ALL SELECT 2L, 'good' UNION ALL SELECT 3L, cast(x'8080' AS string)")
    found = fill_in_middle(docs)
    restored = {r.doc_id: r.text for r in found.select("doc_id", original_text(F.col("text"), F.col("form")).alias("text")).collect()}
    assert restored == {1: "a�b", 2: "good", 3: "��"}


def test_no_documents(nothing):
    assert fill_in_middle(nothing).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=30), max_size=6))
def test_character_ends_in_words(texts):
    data = "".join(texts).encode("utf-8", "replace")
    text = data.decode()
    ends = CharacterEnds(np.frombuffer(data, np.uint8))
    lengths = [len(text[:k].encode()) for k in range(len(text) + 1)]
    assert ends.before(np.array(lengths)).tolist() == list(range(len(text) + 1))
    if text:
        assert ends.after(np.arange(1, len(text) + 1)).tolist() == lengths[1:]


@pytest.mark.parametrize("start", range(9))
def test_characters_across_word_borders(start):
    data = ("x" * start + "😀" * 5).encode()
    assert CharacterEnds(np.frombuffer(data, np.uint8)).after(np.array([start + 1, start + 2])).tolist() == [start + 4, start + 8]
