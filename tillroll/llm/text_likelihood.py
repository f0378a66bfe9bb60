"""Likelihood of whole texts under a hidden Markov language model.

A hidden Markov model gives the probability of a text's words. Every word of the training documents has its
own expected count in each latent state, in a table that grows with the corpus. One more count for each word is
spread over the states as those of all words with the same last three bytes are, so a rare word leans on words
like it. Latent states settle on languages and styles, and so tell more than word counts alone.

Texts are held in blocks, each with a list of its distinct words, and words are dealt out to parts by their hash. In a
round of training, a block sends every part one row with the counts of all its words there. The part adds up each
word's counts and sends every block one row with the sums. So no word takes rows of its own, however common it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import hashing, hidden_markov
from tillroll.llm.hidden_markov import Model
from tillroll.llm.storage import Steps
from tillroll.sources.tables import read_source

STATES, ENDINGS = 8, 1024
#: Starting values come from so many rounds over about so many documents.
FIRST_DOCUMENTS, FIRST_ROUNDS = 800, 15
#: If there are enough blocks, training begins with one in so many of them.
FIRST_BLOCKS = 16
#: Rounds over all documents go on until their log likelihood rises by no more than this share of it.
LEAST_RISE = 1e-4
#: Tokens of a block, and those whose states are held at once in training; a longer text is a block and is learned in parts.
BLOCK_TOKENS = 400_000
#: A part has about so many words, each counted once for every block that has it.
PART_WORDS = 500_000
#: Expected counts are whole multiples of 1 / UNIT: most are 0 then and compress well, and sums don't depend on their order.
UNIT = 1024

#: Rows of totals: one for each ending, then the end of a text, first states, changes from each state, and the likelihood.
END, START, STEP = ENDINGS, ENDINGS + 1, ENDINGS + 2
LIKELIHOOD = STEP + STATES
#: Their columns: an expected count for each state, then tokens and distinct words.
TOTALS = [*(f"state_{k}" for k in range(STATES)), "tokens", "words"]
#: Where blocks send what belongs to no word.
NO_PART = -1

BLOCK = "block long, held_out boolean, doc_ids array<long>, lengths array<long>, symbols binary, words array<long>, endings binary"
SENT = "part int, block long, words binary, endings binary, n binary, amounts binary"
SUMS = "block long, part int, n binary, shares binary, totals binary"


class Parameters(NamedTuple):
    """What all words share.

    Those are the probabilities of first and next states, how each ending spreads over states, the sums of all
    smoothed counts by state, the end's expected counts by state and plain count, and how many tokens and distinct
    ones there are.
    """

    start: np.ndarray
    step: np.ndarray
    spread: np.ndarray
    sums: np.ndarray
    end: np.ndarray
    ends: int
    tokens: int
    distinct: int


class FirstStates(NamedTuple):
    """How the words of a sample, and all endings, spread over states."""

    words: np.ndarray
    shares: np.ndarray
    spread: np.ndarray

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        shares = self.spread[endings]
        _, here, there = np.intersect1d(words, self.words, assume_unique=True, return_indices=True)
        shares[here] = self.shares[there]
        return shares


def documents_by_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; those whose crc32(doc_id) leaves 2 when divided by 7 are held out of training."""
    documents = read_source(spark, f"{folder}/documents.parquet")
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return score_texts(documents.select("doc_id", "text", (F.crc32(key.cast("binary")) % 7 == 2).alias("held_out")))


def score_texts(documents: DataFrame) -> DataFrame:
    """Train on the rows that aren't `held_out` and score all rows.

    Returns one row per input row: doc_id, held_out, n_tokens (words and one end), n_known (of those, the ones
    seen in training), train_tokens, base_score and score. Both scores are log10 probabilities of the whole
    text; base_score is that of smoothed word counts alone. Case of A-Z doesn't count. A null text is empty and
    has an end only. Without any training row, every token is unknown.
    """
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "held_out")
    spark = documents.sparkSession
    steps = Steps(spark)
    blocks = steps.save(numbered.mapInArrow(_blocks, BLOCK), "text-blocks")
    texts, words = blocks.agg(F.sum(F.when(~F.col("held_out"), F.size("lengths"))), F.sum(F.size("words"))).first()
    parts = max(spark.sparkContext.defaultParallelism, (words or 0) // PART_WORDS)

    sums, parameters = _train(steps, blocks, texts or 0, parts)
    unknown = float(np.log10(parameters.tokens + parameters.distinct + 1))
    scored = _with_sums(blocks, sums).applyInArrow(
        lambda found, block: _score(found, block, parameters),
        "doc_id long, held_out boolean, n_tokens long, n_known long, log_words double, score double",
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(parameters.tokens).cast("long").alias("train_tokens"),
        (F.col("log_words") - F.col("n_tokens") * unknown).alias("base_score"),
        "score",
    )


def _words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and a class by its last three bytes."""
    text = hashing.LOWER_ASCII.take(text)
    starts, ends = hashing.word_spans(text)
    endings = hashing.span_hashes(text, np.maximum(starts, ends - 3), ends) % np.uint64(ENDINGS)
    return hashing.span_hashes(text, starts, ends), endings.astype(np.uint16)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put texts together, those held out apart from the others."""
    waiting: dict[bool | None, list] = {}
    tokens: dict[bool | None, int] = {}
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("held_out", "row", "doc_id"))
        for held_out, row, doc_id, text in zip(*columns, hashing.text_bytes(batch["text"]), strict=True):
            words, endings = _words(text)
            if held_out in waiting and tokens[held_out] + len(words) >= BLOCK_TOKENS:
                yield _block(held_out, waiting.pop(held_out))
            if held_out not in waiting:
                waiting[held_out], tokens[held_out] = [], 0
            waiting[held_out].append((row, doc_id, words, endings))
            tokens[held_out] += len(words) + 1
    for held_out, texts in waiting.items():
        yield _block(held_out, texts)


def _block(held_out: bool | None, texts: list[tuple]) -> pa.RecordBatch:
    """One row for some texts: their distinct words, then the end, are the symbols."""
    rows, doc_ids, words, endings = zip(*texts, strict=True)
    lengths = np.array([len(found) for found in words])
    distinct, first, symbols = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
    common = np.argsort(-np.bincount(symbols), kind="stable")  # low numbers for common words compress better
    distinct, first, symbols = distinct[common], first[common], np.argsort(common)[symbols]
    symbols = np.insert(symbols, np.cumsum(lengths), len(distinct)).astype(np.int32)
    endings = np.append(np.concatenate(endings)[first], np.uint16(END))
    longs = pa.list_(pa.int64())
    columns = [
        pa.array([rows[0]], pa.int64()),
        pa.array([held_out], pa.bool_()),
        pa.array([doc_ids], longs),
        pa.array([lengths + 1], longs),
        pa.array([_packed(symbols)], pa.binary()),
        pa.array([distinct.view(np.int64)], longs),
        pa.array([endings.tobytes()], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["block", "held_out", "doc_ids", "lengths", "symbols", "words", "endings"])


def _packed(values: np.ndarray) -> bytes:
    """Compressed rows of numbers, after their size: all first bytes of the rows, then all second ones, ..."""
    values = np.ascontiguousarray(values)
    data = values.view(np.uint8).reshape(len(values), values.strides[0]).T.tobytes()
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def _size(packed: bytes) -> int:
    return int.from_bytes(packed[:8])


def _unpacked(packed: bytes, kind: type, width: int = 1) -> np.ndarray:
    """The rows of `width` numbers each, one after the other."""
    row = np.dtype(kind).itemsize * width
    data = np.frombuffer(pa.decompress(packed[8:], _size(packed), "zstd"), np.uint8).reshape(row, _size(packed) // row)
    return np.ascontiguousarray(data.T).reshape(-1).view(kind)


def _symbols(stored: pa.BinaryScalar) -> np.ndarray:
    return _unpacked(stored.as_py(), np.int32)


def _sequences(symbols: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    return np.split(symbols, np.cumsum(lengths)[:-1])


def _values(column: pa.ChunkedArray, kind: type, width: int = 1) -> np.ndarray:
    """The numbers in all packed values of a column."""
    return np.concatenate([_unpacked(packed, kind, width) for packed in column.to_pylist()])


def _binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One packed value for the rows from each bound to the next."""
    return pa.array([_packed(values[begin:end]) for begin, end in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())


def _train(steps: Steps, blocks: DataFrame, texts: int, parts: int) -> tuple[DataFrame, Parameters]:
    """Baum-Welch over all blocks until the likelihood stops rising.

    A sample of texts gives starting values. Many blocks get better ones from training with some of them first, so
    that fewer rounds over all are needed. Returns the expected counts by state for the words of each block, and what
    all words share.
    """
    training = blocks.where("NOT held_out")
    first, shared = _first_states(training, texts)
    chosen = ~F.col("held_out") & (F.pmod(F.xxhash64("block"), F.lit(FIRST_BLOCKS)) == 0)
    some, others = blocks.where(chosen), blocks.where(~F.coalesce(chosen, F.lit(False)))
    number, some_texts = some.agg(F.count("*"), F.sum(F.size("lengths"))).first()
    if number < 2:
        return _rounds(steps, blocks, _summed(steps, _counted(blocks, parts), first), shared, texts, parts)[:2]
    sums, parameters, totals = _rounds(steps, some, _summed(steps, _counted(some, parts), first), shared, some_texts, parts)
    counted = _counted(others, parts).unionByName(_expected(some, sums, parameters, parts).where(F.col("part") != NO_PART))
    first = FirstStates(first.words[:0], first.shares[:0], parameters.spread)
    return _rounds(steps, blocks, _summed(steps, counted, first), totals[END:, :STATES] * (texts / some_texts), texts, parts)[:2]


def _rounds(steps: Steps, blocks: DataFrame, sums: DataFrame, shared: np.ndarray, texts: int, parts: int) -> tuple[DataFrame, Parameters, np.ndarray]:
    """Rounds over these blocks until their likelihood stops rising; `shared` are the first totals of what isn't a word."""
    totals = _totals(sums)
    totals[END:, :STATES] = shared
    parameters = _parameters(totals, texts)
    before, rises = -np.inf, True
    while rises:
        sums = _summed(steps, _expected(blocks, sums, parameters, parts))
        totals = _totals(sums)
        parameters = _parameters(totals, texts)
        now = totals[LIKELIHOOD, 0]
        before, rises = now, now - before > LEAST_RISE * abs(now)
    return sums, parameters, totals


def _counted(blocks: DataFrame, parts: int) -> DataFrame:
    """What each block counts without a model."""
    return blocks.mapInArrow(lambda batches: _count(batches, parts), SENT)


def _expected(blocks: DataFrame, sums: DataFrame, parameters: Parameters, parts: int) -> DataFrame:
    """What each block counts under the model so far."""
    return _with_sums(blocks, sums).applyInArrow(lambda found, block: _learn(found, block, parameters, parts), SENT)


def _to_parts(block: int, words: np.ndarray, endings: np.ndarray, n: np.ndarray, amounts: np.ndarray, parts: int) -> pa.Table:
    """One row for each part with what a block has counted for its words there, in order of their hashes."""
    order = np.argsort(words)
    found, first = np.unique(((words[order] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32), return_index=True)
    bounds = np.append(first, len(words))
    columns = [_binaries(values[order], bounds) for values in (words, endings, n.astype(np.int32), amounts.astype(np.float32))]
    return pa.table([found.astype(np.int32), np.full(len(found), block), *columns], ["part", "block", "words", "endings", "n", "amounts"])


def _count(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Plain counts of words."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = pa.Table.from_batches([batch.slice(row, 1)])
            words, endings, n = _word_counts(block)
            yield from _to_parts(block["block"][0].as_py(), words, endings, n, np.zeros((len(words), STATES)), parts).to_batches()


def _word_counts(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct words, their endings and how often training sees them, which is never in texts held out."""
    words = block["words"][0].values.to_numpy().view(np.uint64)
    endings = np.frombuffer(block["endings"][0].as_buffer(), np.uint16)[:-1]
    trained = block["held_out"][0].as_py() is False
    return words, endings, np.bincount(_symbols(block["symbols"][0]))[:-1] * trained


def _summed(steps: Steps, sent: DataFrame, first: FirstStates | None = None) -> DataFrame:
    """For each block and part, the sums over all blocks for the words that the block has there; and totals."""
    return steps.save(sent.groupBy("part").applyInArrow(lambda found: _add_up(found, first), SUMS), "word-states")


def _add_up(found: pa.Table, first: FirstStates | None) -> pa.Table:
    """Add up a part's counts.

    Before a round, plain counts are spread over states: as the rows without them say, and the `first` states.
    """
    totals = np.zeros((LIKELIHOOD + 1, len(TOTALS)))
    if found["part"][0].as_py() == NO_PART:
        totals[END:, :STATES] = _values(found["amounts"], np.float64, STATES).reshape(found.num_rows, -1, STATES).sum(axis=0)
        return pa.table([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), *[pa.nulls(1, pa.binary())] * 2, pa.array([totals.tobytes()])], ["block", "part", "n", "shares", "totals"])

    words, row, place = np.unique(_values(found["words"], np.uint64), return_index=True, return_inverse=True)
    endings = _values(found["endings"], np.uint16)[row]
    n = np.bincount(place, _values(found["n"], np.int32))
    amounts = np.stack([np.bincount(place, state) for state in _values(found["amounts"], np.float32, STATES).reshape(-1, STATES).T], axis=1)
    if first:
        amounts = amounts / UNIT + first.of(words, endings)
        amounts = np.rint(amounts * (n / amounts.sum(axis=1))[:, None] * UNIT)
    for column, values in enumerate([*amounts.T, n, n > 0]):
        totals[:END, column] = np.bincount(endings, values, ENDINGS)

    shares = (amounts / np.maximum(amounts.sum(axis=1, keepdims=True), 1)).astype(np.float16)
    ends = np.cumsum([_size(packed) // 8 for packed in found["words"].to_pylist()])
    bounds = np.concatenate([[0], ends, ends[-1:]])  # the row of totals has no words
    columns = [
        pa.array([*found["block"].to_pylist(), None], pa.int64()),
        pa.array([*found["part"].to_pylist(), None], pa.int32()),
        _binaries(n.astype(np.int64)[place], bounds),
        _binaries(shares[place], bounds),
        pa.array([*[None] * found.num_rows, totals.tobytes()]),
    ]
    return pa.table(columns, ["block", "part", "n", "shares", "totals"])


def _totals(sums: DataFrame) -> np.ndarray:
    """Totals over all parts, with expected counts in whole tokens."""
    rows = sums.select("totals").where("totals IS NOT NULL").mapInArrow(_total_rows, "row int, " + ", ".join(f"{name} double" for name in TOTALS))
    totals = np.zeros((LIKELIHOOD + 1, len(TOTALS)))
    for row in rows.groupBy("row").agg(*(F.sum(name) for name in TOTALS)).collect():
        totals[row.row] = row[1:]
    totals[:, :STATES] /= UNIT
    return totals


def _total_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for totals in batch["totals"]:
            values = np.frombuffer(totals.as_buffer()).reshape(-1, len(TOTALS))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (np.arange(len(values), dtype=np.int32), *values.T)], ["row", *TOTALS])


def _sample(batches: Iterator[pa.RecordBatch], share: float) -> Iterator[pa.RecordBatch]:
    """The words of about that share of the texts, each up to a twentieth of a block, with their endings."""
    names = ["block", "lengths", "symbols", "words", "endings"]
    for batch in batches:
        for block, lengths, symbols, words, endings in zip(*(batch[name] for name in names), strict=True):
            texts = _sequences(_symbols(symbols), lengths.values.to_numpy())
            taken = np.random.default_rng(block.as_py()).random(len(texts)) < share
            words, endings = np.append(words.values.to_numpy(), 0), np.frombuffer(endings.as_buffer(), np.uint16)
            texts = [text[: BLOCK_TOKENS // 20] for text, take in zip(texts, taken, strict=True) if take]
            columns = [pa.array([values[text].tobytes() for text in texts], pa.binary()) for values in (words, endings)]
            yield pa.RecordBatch.from_arrays(columns, ["words", "endings"])


def _first_states(training: DataFrame, texts: int) -> tuple[FirstStates, np.ndarray]:
    """How a sample's words spread over states, and its expected counts of ends, first states and state changes."""
    share = FIRST_DOCUMENTS / max(texts, 1)
    chosen = training.select("block", "lengths", "symbols", "words", "endings").mapInArrow(lambda batches: _sample(batches, share), "words binary, endings binary").collect()
    found_words = [np.frombuffer(row.words, np.int64) for row in chosen]
    endings = np.concatenate([np.empty(0, np.uint16), *(np.frombuffer(row.endings, np.uint16) for row in chosen)])
    words, first, symbols, n = np.unique(np.concatenate([np.empty(0, np.int64), *found_words]), return_index=True, return_inverse=True, return_counts=True)
    endings = endings[first]
    totals = np.full((LIKELIHOOD + 1, STATES), 1 / STATES)
    totals[LIKELIHOOD] = 0
    emit = np.empty((0, STATES))
    if chosen:
        sequences = _sequences(symbols, np.array([len(text) for text in found_words]))
        noise = np.random.default_rng(3).gamma(2, 1, (len(words), STATES))
        found = Model(np.ones(STATES), np.ones((STATES, STATES)) + 20 * np.eye(STATES), noise * n[:, None] * 1e4 / n.sum())
        for _ in range(FIRST_ROUNDS):
            found = hidden_markov.summed(_counts(hidden_markov.estimated(found, n / n.sum()), sequences))
        np.add.at(totals, endings, found.emit)
        totals[START], totals[STEP:LIKELIHOOD] = found.start, found.step
        emit = found.emit + _spread(totals)[endings]
    spread = _spread(totals)
    totals[END] = texts * spread[END]
    return FirstStates(words.view(np.uint64), emit / emit.sum(axis=1, keepdims=True), spread), totals[END:]


def _spread(totals: np.ndarray) -> np.ndarray:
    """How each ending's words, and the end, spread over states; without any words, as all do."""
    words = totals[: END + 1]
    spread = words + (words.sum(axis=0) + 1) / (words.sum() + STATES)
    return spread / spread.sum(axis=1, keepdims=True)


def _parameters(totals: np.ndarray, texts: int) -> Parameters:
    """Smooth the totals: each known word, and one unknown word of each ending, counts once more."""
    amounts, (tokens, distinct) = totals[:, :STATES], totals[:END, STATES:].sum(axis=0)
    spread = _spread(amounts)
    sums = amounts[: END + 1].sum(axis=0) + np.append(totals[:END, -1] + 1, 1) @ spread
    start, step = amounts[START] + 1, amounts[STEP:LIKELIHOOD] + 1
    return Parameters(start / start.sum(), step / step.sum(axis=1, keepdims=True), spread, sums, amounts[END], texts, int(tokens) + texts, int(distinct) + (texts > 0))


def _with_sums(blocks: DataFrame, sums: DataFrame):
    """Each block together with what is known of its words."""
    return sums.where("block IS NOT NULL").drop("totals").groupBy("block").cogroup(blocks.groupBy("block"))


def _known(found: pa.Table, block: pa.Table, parameters: Parameters) -> tuple[Model, np.ndarray, list[np.ndarray]]:
    """The model for the block's own symbols, their counts in training, and the texts."""
    endings = np.frombuffer(block["endings"][0].as_buffer(), np.uint16)
    counts, emit = np.zeros(len(endings), np.int64), parameters.spread[endings]
    counts[-1] = parameters.ends
    emit[-1] += parameters.end
    if found.num_rows:
        found = found.sort_by("part")
        places = np.argsort(block["words"][0].values.to_numpy().view(np.uint64))
        n, shares = _values(found["n"], np.int64), _values(found["shares"], np.float16, STATES).reshape(-1, STATES).astype(np.float64)
        counts[places] = n
        emit[places] += shares * (n / np.maximum(shares.sum(axis=1), 0.5))[:, None]
    return Model(parameters.start, parameters.step, emit / parameters.sums), counts, _sequences(_symbols(block["symbols"][0]), block["lengths"][0].values.to_numpy())


def _learn(found: pa.Table, block: pa.Table, parameters: Parameters, parts: int) -> pa.Table:
    """The block's expected counts of words, and of ends, first states and state changes, with its likelihood."""
    number = block["block"][0].as_py()
    words, endings, n = _word_counts(block)
    if block["held_out"][0].as_py() is not False:
        return _to_parts(number, words, endings, n, np.zeros((len(words), STATES)), parts)
    model, _, texts = _known(found, block, parameters)
    counts = hidden_markov.summed(_counts(model, texts))
    amounts = np.rint(counts.emit * UNIT)
    others = np.rint(np.vstack([counts.emit[-1], counts.start, counts.step, np.full(STATES, counts.likelihood)]) * UNIT)
    sent = _to_parts(number, words, endings, n, amounts[:-1], parts)
    no_part = [pa.array([NO_PART], pa.int32()), pa.array([number]), *[pa.nulls(1, pa.binary())] * 3, pa.array([_packed(others)])]
    return pa.concat_tables([sent, pa.table(no_part, sent.schema.names)])


def _counts(model: Model, sequences: list[np.ndarray]) -> Iterator[Model]:
    """Expected counts, a bounded number of tokens at a time."""
    parts = [sequence[k : k + BLOCK_TOKENS] for sequence in sequences for k in range(0, len(sequence), BLOCK_TOKENS)]
    parts.sort(key=len, reverse=True)
    together, tokens = [], 0
    for part in parts:
        if tokens + len(part) > BLOCK_TOKENS:
            yield hidden_markov.expected_counts(model, together)
            together, tokens = [], 0
        together.append(part)
        tokens += len(part)
    yield hidden_markov.expected_counts(model, together)


def _score(found: pa.Table, block: pa.Table, parameters: Parameters) -> pa.Table:
    model, counts, texts = _known(found, block, parameters)
    symbols, lengths = np.concatenate(texts), block["lengths"][0].values.to_numpy()
    starts = np.cumsum(lengths) - lengths
    known, logs = (np.add.reduceat(values[symbols], starts) for values in ((counts > 0).astype(np.int64), np.log10(counts + 1.0)))
    columns = [block["doc_ids"][0].values, pa.array([block["held_out"][0].as_py()] * len(lengths), pa.bool_()), lengths, known, logs, hidden_markov.log_likelihoods(model, texts)]
    return pa.table(columns, ["doc_id", "held_out", "n_tokens", "n_known", "log_words", "score"])
