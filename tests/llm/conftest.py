"""A small documents table with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string"


def sentence(seed: int, words: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    base, passage = sentence(1, 120), sentence(2, 30)
    words = base.split()
    texts = {
        1: base,
        2: base,
        3: " ".join([*words[:60], "changed", *words[61:]]),
        4: base.upper(),
        5: f"{sentence(3, 40)} {passage} {sentence(4, 40)}",
        6: f"{sentence(5, 40)}\n\n{passage}\t{sentence(6, 20)}",
        7: None,
        8: "",
        9: " \n\t ",
        10: "one two three",
        11: "One two THREE",
        12: "ab " * 400,
        13: "ab " * 300 + "é" * 90,
        14: "é" * 70 + "ü" + "é" * 60,
        15: sentence(7, 20_000),
        16: "*** ### $$$ " * 30,
        17: "same line here\nsame line here\n\nother line",
    }
    langs = ("en", "de", None)
    found = [(key, text, langs[key % 3], (None, "b", "a", "é")[key % 4], 1, -5, "clash") for key, text in texts.items()]
    return [*found, found[4], (None, base, "en", None, None, None, None), (5, sentence(8, 30), None, "b", 0, 0, "second text of a doc_id")]


@pytest.fixture(scope="session")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
