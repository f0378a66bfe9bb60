"""Language, likelihood, quality, mixing, packing and address rules."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import sentence
from tillroll.llm import hidden_markov, language_id, text_likelihood
from tillroll.llm.mixing import mix, repetitions
from tillroll.llm.packing import pack
from tillroll.llm.quality_rules import rate
from tillroll.llm.text_likelihood import score_texts
from tillroll.llm.url_rules import SITE_RULES, judge_urls, rule_table, word_rule

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def order(rows):
    return sorted(rows, key=repr)


def test_languages_of_held_out_texts(spark):
    letters = {"xx": "abcdefg", "yy": "efghijk", "zz": "äöüabc"}
    rows = [(k, sentence(k, 60, letters[lang]), lang) for k, lang in enumerate(sorted(letters) * 40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify_languages(frame, language_id.fit(frame.where("doc_id % 2 = 0"))).where("doc_id % 2 = 1")
    assert found.where("lang_pred = lang").count() == found.count() == 60


def test_copies_of_a_text_do_not_change_what_is_learned(spark):
    rows = [(sentence(k, 30, "abcdefg" if k % 2 else "efghijk"), "xy"[k % 2]) for k in range(40)]
    once, often = (language_id.fit(spark.createDataFrame(found, "text string, lang string")) for found in (rows, rows + rows[:1] * 200))
    assert np.allclose(once.weights, often.weights, atol=1e-3 * np.abs(once.weights).max())


def test_texts_without_letters_have_no_language(documents, nothing):
    found = language_id.identify_languages(documents, language_id.fit(documents)).collect()
    assert len(found) == documents.count()
    assert all((row.lang_pred == "und") == (not re.search(r"[^\W\d_]", row.text or "")) and 0 <= row.score <= 1 for row in found)
    assert {row.lang_pred for row in language_id.identify_languages(documents, language_id.fit(nothing)).collect()} == {"und"}


def test_base_scores_equal_word_counts(documents, rows):
    key = F.coalesce("doc_id", F.lit(0))
    found = score_texts(documents.withColumn("held_out", key % 3 == 1)).collect()
    texts = [(row[0], (row[0] or 0) % 3 == 1, [*WORD.findall((row[1] or "").lower()), None]) for row in rows]
    counts = Counter(token for _, out, tokens in texts if not out for token in tokens)
    total = sum(counts.values())
    expected = [
        (key, out, len(tokens), sum(token in counts for token in tokens), total, round(sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens), 4))
        for key, out, tokens in texts
    ]
    assert order((row.doc_id, row.held_out, row.n_tokens, row.n_known, row.train_tokens, round(row.base_score, 4)) for row in found) == order(expected)
    assert all(math.isfinite(row.score) for row in found)


def test_model_beats_word_counts_on_held_out_texts(spark):
    letters = ("abcd", "wxyz")
    vocabulary = [sentence(k, 200, letters[k]).split() for k in range(2)]
    draw = np.random.default_rng(0)
    rows = [(k, " ".join(draw.choice(vocabulary[k % 2], 80)), k % 5 == 0) for k in range(300)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).where("held_out")
    model, base = found.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > base + 0.2 * 60 * 80


def test_rare_words_keep_their_own_states(spark):
    """Two made-up languages of 4,000 words each, all with the same last three letters."""
    draw = np.random.default_rng(1)
    rows = [(k, " ".join(f"{'ab'[k % 2]}{word}ing" for word in draw.integers(0, 4000, 100)), k % 10 < 2) for k in range(1000)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).where("held_out")
    model, base = found.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > base + 0.2 * 200 * 100


def test_training_goes_on_until_the_likelihood_stops_rising(spark, monkeypatch):
    monkeypatch.setattr(text_likelihood, "FIRST_ROUNDS", 0)
    test_model_beats_word_counts_on_held_out_texts(spark)


def test_training_that_starts_with_some_blocks_covers_all(spark, monkeypatch):
    """Made-up texts of two languages, the second only in blocks that training doesn't start with."""
    draw = np.random.default_rng(4)
    rows = [(k, " ".join(f"{'ab'[k % 40 > 20]}{word}" for word in draw.integers(0, 300, 60)), k % 40 in (3, 23)) for k in range(800)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartitionByRange(40, F.col("doc_id") % 40)
    monkeypatch.setattr(text_likelihood, "FIRST_BLOCKS", 4)
    found = score_texts(frame).where("held_out")
    model, base, known, tokens = found.agg(F.sum("score"), F.sum("base_score"), F.sum("n_known"), F.sum("n_tokens")).first()
    assert known == tokens == 40 * 61 and model > base + 0.2 * tokens


def test_words_take_no_rows_of_their_own_in_training(spark):
    rows = [(k, sentence(k, 3000), False) for k in range(12)]
    texts = spark.createDataFrame(rows, "row long, text string, held_out boolean").withColumn("doc_id", F.col("row")).repartition(3)
    blocks = texts.mapInArrow(text_likelihood._blocks, text_likelihood.BLOCK)
    assert text_likelihood._counted(blocks, 5).count() <= 3 * 5


def test_expected_counts_equal_sums_over_paths():
    draw = np.random.default_rng(5)
    model = hidden_markov.Model(draw.dirichlet([1] * 3), draw.dirichlet([1] * 3, 3), draw.dirichlet([1] * 4, 3).T)
    sequences = [np.array(row) for row in ([1], [0, 3, 2, 2], [2, 1, 0], [3, 0, 1, 1, 2, 0, 3, 2, 1, 0])]
    start, step, emit, likelihood = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3)), 0.0
    for sequence in sequences:
        paths = np.array(list(np.ndindex(*[3] * len(sequence))))
        chance = model.start[paths[:, 0]] * np.prod(model.step[paths[:, :-1], paths[:, 1:]], axis=1) * np.prod(model.emit[sequence, paths], axis=1)
        likelihood += math.log10(chance.sum())
        chance /= chance.sum()
        np.add.at(start, paths[:, 0], chance)
        np.add.at(step, (paths[:, :-1], paths[:, 1:]), chance[:, None])
        np.add.at(emit, (sequence[None, :], paths), chance[:, None])
    found = hidden_markov.expected_counts(model, sequences)
    for value, expected in zip(found, (start, step, emit, likelihood), strict=True):
        assert np.allclose(value, expected, atol=1e-4)


def test_forward_recursion_equals_sum_over_paths():
    draw = np.random.default_rng(2)
    start, step, emit = draw.dirichlet([1] * 3), draw.dirichlet([1] * 3, 3), draw.dirichlet([1] * 4, 3).T
    sequences = [np.array(row) for row in ([1], [0, 3, 2, 2], [2, 1, 0])]
    found = hidden_markov.log_likelihoods(hidden_markov.Model(start, step, emit), sequences)
    for sequence, score in zip(sequences, found, strict=True):
        total = 0.0
        for path in np.ndindex(*[3] * len(sequence)):
            total += start[path[0]] * np.prod(step[path[:-1], path[1:]]) * np.prod(emit[sequence, path])
        assert score == pytest.approx(math.log10(total))


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    counts = Counter(runs)
    covered = {k + j for k, run in enumerate(runs) if counts[run] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_and_verdicts(documents, rows):
    found = rate(documents).collect()
    assert order((row.doc_id, *row[2:7]) for row in found) == order((row[0], *measures(row[1])) for row in rows)
    kept = {row.doc_id: row.kept for row in found}
    assert kept[1] and kept[15] and not any(kept[key] for key in (7, 8, 10, 12, 16))


def test_mix_meets_targets(spark):
    rows = [(k, sentence(k, 20), f"s{k % 4}" if k % 4 else None) for k in range(4000)] + [(9000, None, "t"), (9001, "few words", "u")]
    found = repetitions(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for row in found:
        taken[row.source] += row.repeats * row.size
        size[row.source] += row.size
        target[row.source] = row.target
        assert row.repeats <= 3
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert target["t"] == 0 and target["u"] == 6
    rest = sum(size.values()) - 6
    assert [target[name] for name in ("s1", "s2", "s3", None)] == pytest.approx([rest * weight / 9 for weight in (5, 2, 1, 1)])
    assert all(abs(taken[name] - target[name]) <= 10 for name in ("s1", "s2", "s3", None))


def test_mix_takes_the_lowest_draws_up_to_the_target(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.mixing.PARTS", 8)
    sizes = [(k, (k * 7919) % 97 * (50 if k % 11 == 0 else 1), "abc"[k % 3]) for k in range(300)]
    docs = spark.createDataFrame([(k, "w " * size, source) for k, size, source in sizes], "doc_id long, text string, source string")
    draws = dict(docs.select("doc_id", F.pmod(F.xxhash64(F.lit(0), "doc_id", "text"), F.lit(1 << 40))).collect())
    found = {row.doc_id: row for row in repetitions(docs).collect()}
    for source in "abc":
        members = sorted((draws[k], size, k) for k, size, own in sizes if own == source)
        whole, target = sum(size for _, size, _ in members), found[members[0][2]].target
        times, before, taken = int(target // whole), 0, 0
        for _, size, k in members:
            more = before + size / 2 < target - times * whole
            before, taken = before + size, taken + size * more
            assert found[k].repeats == times + more
        assert abs(taken + times * whole - target) <= max(size for _, size, _ in members) / 2


def test_mix_returns_the_rows_themselves(documents, nothing):
    found = mix(documents)
    assert found.columns == documents.columns
    assert order(found.collect()) == order(mix(documents.repartition(2)).collect())
    assert mix(nothing).count() == repetitions(nothing).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_pieces_rebuild_the_tokens(documents, rows, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    found = pack(documents.where("doc_id IS NULL OR doc_id <> 5"), path).collect()
    assert len({row.sequence_id for row in found}) == len(found)
    pieces = defaultdict(list)
    for row in found:
        assert row.length == 2**row.bucket <= 2048 and row.offset == 0 and len(row.ids) == 4 * row.length
        pieces[row.doc_id].append(row)
    for row in rows:
        if row[0] != 5:
            ids = b"".join(bytes(piece.ids) for piece in sorted(pieces[row[0]], key=lambda piece: piece.start))
            assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1]


def test_longest_site_rule_decides(spark):
    expected = {
        "http://example.com/en/1?x=/y": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/fr/": ("a.example.com", "/fr/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/a#b": ("x.net", "/es/a", "net/es/", "block"),
        "http://x.net/ES/a": ("x.net", "/ES/a", None, "allow"),
        "http://big-casino.org/": ("big-casino.org", "/", None, "block"),
        "http://com": ("com", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    frame = spark.createDataFrame([(url, "clash") for url in expected] * 2, "url string, rule string")
    found = judge_urls(frame, rule_table(spark, [*SITE_RULES, word_rule("casino")])).collect()
    assert len(found) == 2 * len(expected)
    assert {row.url: (row.host, row.path, row.rule, row.verdict) for row in found} == expected


def test_long_block_lists_are_tables(spark):
    # Made-up sites: every one of 100,000 has a rule, and one in a thousand is visited.
    site = F.concat(F.lit("site"), F.col("id"))
    rules = spark.range(100_000).select(
        "id", site.alias("name"), F.lit("block").alias("verdict"), F.concat(F.lit("^([^/]*\\.)?"), site, F.lit("\\.example/")).alias("pattern"),
        F.array(site, F.lit("example")).alias("words"), F.lit(1).alias("rank"),
    )
    urls = spark.range(0, 200_000, 1000).select("id", F.concat(F.lit("http://www."), site, F.lit(".example/x")).alias("url"))
    found = {row.id: (row.rule, row.verdict) for row in judge_urls(urls, rules).collect()}
    assert found == {k: (f"site{k}", "block") if k < 100_000 else (None, "allow") for k in range(0, 200_000, 1000)}
    assert judge_urls(urls, rules.limit(0)).where("verdict = 'block'").count() == 0
    assert judge_urls(urls.limit(0), rules).count() == 0


def test_empty_tables_give_no_rows(nothing):
    assert rate(nothing).count() == pack(nothing).count() == score_texts(nothing.withColumn("held_out", F.lit(False))).count() == 0
