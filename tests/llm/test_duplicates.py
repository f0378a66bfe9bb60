"""Near-duplicate and repeated-text operators against brute force."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import sentence
from tillroll.llm import repeated_strings
from tillroll.llm.components import connected_components
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.repeated_passages import remove_repeated_passages
from tillroll.llm.repeated_strings import maximal_repeats, remove_repeated_strings
from tillroll.llm.packing import pack
from tillroll.llm.similar_vectors import TREES, _forest, _sort_in, similar_vectors
from tillroll.llm.storage import Steps

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def order(rows):
    return sorted(rows, key=repr)


def components(ids, links):
    group = {key: key for key in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_equal_all_pairs(documents, rows):
    sets = [(row[0], shingles(row[1])) for row in rows]
    links = [(a, b) for a, x in sets for b, y in sets if None not in (a, b) and x and y and 100 * len(x & y) >= 75 * len(x | y)]
    group = components({key for key, _ in sets if key is not None}, links)
    expected = [(key, len(found), group.get(key), key == group.get(key)) for key, found in sets]
    assert order(map(tuple, near_duplicates(documents).collect())) == order(expected)
    assert len({group[key] for key in (1, 2, 3, 4)}) == 1


def test_many_near_copies_form_one_group(spark):
    words = [f"w{k}" for k in range(200)]
    texts = [(k, " ".join([*words[:k], f"new{k}", *words[k + 1 :]])) for k in range(200)]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {row.component_id for row in found} == {0}


def repeated(rows, split, width):
    """Which units of each row some row with a smaller doc_id repeats."""
    units = [(row[0], split(row[1])) for row in rows]
    first = {}
    for key, text in units:
        for k in range(len(text) - width + 1):
            if key is not None:
                first[text[k : k + width]] = min(key, first.get(text[k : k + width], key))
    for key, text in units:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - width + 1):
            if key is not None and first[text[k : k + width]] < key:
                gone[k : k + width] = True
        yield key, text, gone


def test_repeated_passages_equal_all_windows(documents, rows):
    expected = []
    for key, words, gone in repeated(rows, lambda text: tuple(WORD.findall(text or "")), 13):
        expected.append((key, len(words), int(gone.sum()), " ".join(word for word, out in zip(words, gone, strict=True) if not out)))
    found = remove_repeated_passages(documents).collect()
    assert order((row.doc_id, row.n_words, row.n_removed, row.text) for row in found) == order(expected)
    assert all(row.n_removed == sum(span.words for span in row.repeats) and all(span.words >= 13 for span in row.repeats) for row in found)


@pytest.mark.parametrize("crowded", [15_000, 1])
def test_repeated_strings_equal_all_windows(documents, rows, crowded, monkeypatch):
    monkeypatch.setattr("tillroll.llm.repeated_strings.CROWDED_PIECES", crowded)
    expected = []
    for key, text, gone in repeated(rows, lambda text: (text or "").encode(), 50):
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.append((key, len(text), int(gone.sum()), spans, bytes(np.frombuffer(text, np.uint8)[~gone])))
    found = remove_repeated_strings(documents)
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "size", "row", "n_bytes", "n_removed", "n_spans", "kept"]
    assert order((row.doc_id, row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in found.collect()) == order(expected)


def test_whole_characters_leave_valid_text(documents):
    for row in remove_repeated_strings(documents, whole_characters=True).collect():
        bytes(row.kept).decode()


def test_texts_of_pieces_are_gone_before_all_pieces_are_joined(documents, monkeypatch):
    save, jobs, held = Steps.save, [], set()

    def recorded(self, df, name):
        if name == "repeated-pieces":
            held.update(*jobs)
        jobs.append(self.paths)
        return save(self, df, name)

    monkeypatch.setattr(Steps, "save", recorded)
    remove_repeated_strings(documents)
    assert held == {"pieces", "distinct-pieces", "partial-repeats"}


def test_only_strings_found_again_are_sorted(monkeypatch):
    shared, inner = bytes(range(65, 125)), bytes(range(70, 122))
    pieces = [b"1" + shared + b"xx", b"2" + shared + b"yy", b"3" + inner + b"!"]
    sorted_strings = []

    def recorded(pieces, owner, place):
        sorted_strings.extend(pieces[k][at : at + 50] for k, at in zip(owner, place, strict=True))
        return maximal_repeats(pieces, owner, place)

    monkeypatch.setattr(repeated_strings, "maximal_repeats", recorded)
    found = repeated_strings._scan(pa.table({"first": [1, 2, 3], "piece_key": [10, 20, 30], "piece": pieces}))
    assert order(sorted_strings) == order([shared[k : k + 50] for k in range(11)] * 2 + [inner[k : k + 50] for k in range(3)])
    assert found.to_pylist() == [
        {"doc_id": 2, "piece_key": 20, "windows": sum(1 << k for k in range(1, 12))},
        {"doc_id": 3, "piece_key": 30, "windows": sum(1 << k for k in range(1, 4))},
    ]


def test_maximal_repeats_have_all_occurrences():
    shared, inner = bytes(range(65, 125)), bytes(range(70, 122))
    pieces = [b"1" + shared + b"x", b"2" + shared + b"y", b"3" + inner + b"!"]
    spots = [(k, at) for k, piece in enumerate(pieces) for at in range(len(piece) - 49)]
    owner, place = np.array(spots).T
    found = {(depth, frozenset(spots[k] for k in group)) for depth, group in maximal_repeats(pieces, owner, place)}
    assert (60, frozenset({(0, 1), (1, 1)})) in found
    assert (52, frozenset({(0, 6), (1, 6), (2, 1)})) in found


def test_similar_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(30, 16))
    vectors = [(k, (centres[k % 30] + draw.normal(size=16) * 0.15).tolist()) for k in range(300)]
    vectors += [(300, vectors[0][1]), (301, None), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [None] * 16), (305, []), (None, vectors[1][1]), (306, [1.0, 2.0])]
    usable = {key: np.array(row) / np.linalg.norm(row) for key, row in vectors if key is not None and key <= 300}
    links = [(a, b) for a, x in usable.items() for b, y in usable.items() if a != b and x @ y >= 0.9]
    group = components([key for key, _ in vectors], links)
    expected = [(key, sum(a == key for a, _ in links), group[key], key is not None and group[key] == key) for key, _ in vectors]
    expected = [(key, count, None if key is None else component, kept or key is None) for key, count, component, kept in expected]
    frame = spark.createDataFrame([(*row, 1) for row in vectors], "vec_id long, embedding array<double>, n_links int")
    assert order(map(tuple, similar_vectors(frame).collect())) == order(expected)


def test_split_trees_find_most_links_and_bound_copies(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.similar_vectors.LEAF_VECTORS", 60)
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(2000, 16))
    rows[1000:] = rows[:1000] + draw.normal(size=(1000, 16)) * 0.3
    rows = rows.astype(np.float32)
    unit = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = similar_vectors(spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<float>")).collect()
    links = np.zeros(len(rows), int)
    links[[r.vec_id for r in found]] = [r.n_links for r in found]
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.9 * linked.sum() > 0

    # Trees with twice as many leaves put no vector into more of them.
    for leaf in (60, 30):
        monkeypatch.setattr("tillroll.llm.similar_vectors.LEAF_VECTORS", leaf)
        forest = _forest(list(rows), len(rows))
        batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array([1] * 2000), pa.array(rows.tolist())], ["first_id", "copies", "embedding"])
        leaves = next(_sort_in(iter([batch]), forest))["leaves"].to_pylist()
        assert len({found for held in leaves for found in held}) > 2 * TREES * 1000 / leaf / 2
        assert all(TREES <= len(held) <= 2 * TREES for held in leaves)


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(100)] + [(200, 200), (300, 301), (None, 5)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(101)}, 300: 300, 301: 300} or found == {**{k: 0 for k in range(1, 101)}, 301: 300}


def test_empty_tables_give_no_rows(spark, nothing):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for found in (near_duplicates(nothing), remove_repeated_passages(nothing), remove_repeated_strings(nothing), similar_vectors(vectors)):
        assert found.count() == 0


def test_broken_bytes_change_only_their_own_text(spark):
    # Deliberately broken UTF-8, made up for the test.
    passage = sentence(1, 20)
    docs = spark.createDataFrame([(1, passage), (2, f"{passage} end")], "doc_id long, text string")
    docs = docs.union(spark.sql("SELECT 3L, cast(x'61FF6220C3' AS string)"))
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()}
    assert found == {1: (20, 0, passage), 2: (21, 20, "end"), 3: (2, 0, "a\ufffdb \ufffd")}
    assert {r.doc_id for r in pack(docs).collect()} == {1, 2, 3}
