"""Hidden Markov models over integer sequences, for many sequences at a time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Probabilities are scaled up after so many steps. Over so few they can't get too small for a double.
UNSCALED = 8


class Model(NamedTuple):
    """First-state, next-state (from, to) and symbol (symbol, state) probabilities.

    Counts have the same form, with the log10 likelihood of the sequences that they come from.
    """

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray
    likelihood: float = 0.0


class Steps(NamedTuple):
    """Sequences laid out by time: symbols of step 0 of all sequences, then those of step 1, ...

    The longest sequence comes first, so the ones still running at a step are the first `n`.
    """

    order: np.ndarray
    symbols: np.ndarray
    bounds: list[int]


def by_time(sequences: list[np.ndarray]) -> Steps:
    """Lay out non-empty sequences by time."""
    lengths = np.array([len(sequence) for sequence in sequences])
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    rank = np.repeat(np.arange(len(order)), lengths)
    time = np.arange(len(rank)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    bounds = np.concatenate(([0], np.cumsum(np.bincount(time))))
    symbols = np.empty(len(rank), np.int64)
    symbols[bounds[time] + rank] = np.concatenate([sequences[k] for k in order])
    return Steps(order, symbols, bounds.tolist())


def log_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each non-empty sequence, by the forward recursion."""
    order, symbols, bounds = by_time(sequences)
    found = np.zeros(len(order))
    forward = np.broadcast_to(model.start, (len(order), len(model.start)))
    for k, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        running = end - begin
        if running < len(forward):
            found[running : len(forward)] += np.log10(forward[running:].sum(axis=1))
        forward = model.emit.take(symbols[begin:end], axis=0) * (forward[:running] @ model.step if k else forward)
        if k % UNSCALED == UNSCALED - 1:
            scale = forward.sum(axis=1)
            forward /= scale[:, None]
            found[:running] += np.log10(scale)
    found[: len(forward)] += np.log10(forward.sum(axis=1))
    out = np.empty(len(order))
    out[order] = found
    return out


def expected_counts(model: Model, sequences: list[np.ndarray]) -> Model:
    """Baum-Welch counts of first states, state changes and symbols, summed over non-empty sequences.

    The loops over time hold only what depends on the step before; all the rest is done for all steps at once. Each
    symbol's probabilities are scaled to a sum of 1, so that single precision is enough.
    """
    order, symbols, bounds = by_time(sequences)
    steps = list(zip(bounds[:-1], bounds[1:], strict=True))
    size = model.emit.sum(axis=1)
    step, back = model.step.astype(np.float32), np.ascontiguousarray(model.step.T, np.float32)
    ahead = (model.emit / size[:, None]).astype(np.float32).take(symbols, axis=0)
    ones = np.ones(len(model.start), np.float32)
    forward, backward = np.empty_like(ahead), np.ones_like(ahead)
    scales = np.ones(len(symbols), np.float32)
    for k, (begin, end) in enumerate(steps):
        now = forward[begin:end]
        if k:
            np.matmul(forward[before : before + end - begin], step, out=now)
        else:
            now[:] = model.start
        now *= ahead[begin:end]
        if k % UNSCALED == UNSCALED - 1:
            scales[begin:end] = now @ ones
            now /= scales[begin:end, None]
        before = begin
    for k in range(len(steps) - 1, 0, -1):
        begin, end = steps[k]
        now = ahead[begin:end]
        now *= backward[begin:end]
        before = backward[bounds[k - 1] : bounds[k - 1] + end - begin]
        np.matmul(now, back, out=before)
        if k % UNSCALED == 0:
            before /= (before @ ones)[:, None]

    first, running = bounds[1], np.diff(bounds)
    lengths = np.array([len(sequences[k]) for k in order])
    last = np.array(bounds)[lengths - 1] + np.arange(len(lengths))
    likelihood = sum(np.log10(values).sum(dtype=np.float64) for values in (scales, forward[last] @ ones)) + np.log10(size) @ np.bincount(symbols, minlength=len(size))
    earlier = forward.take(np.arange(first, len(symbols)) - np.repeat(running[:-1], running[1:]), axis=0)
    forward *= backward
    whole = forward @ ones
    forward /= whole[:, None]
    earlier /= (whole * scales)[first:, None]
    changes = (earlier.T @ ahead[first:]).astype(np.float64)
    counts = np.stack([np.bincount(symbols, state, len(model.emit)) for state in forward.T], axis=1)
    return Model(forward[:first].sum(axis=0, dtype=np.float64), changes * model.step, counts, likelihood)


def summed(parts: Iterator[Model]) -> Model:
    """Element-wise sum of at least one model's counts."""
    return Model(*(np.sum(arrays, axis=0) for arrays in zip(*parts, strict=True)))


def estimated(counts: Model, shares: np.ndarray) -> Model:
    """Probabilities from counts, smoothed towards each symbol's overall share."""
    start, step = counts.start + 1, counts.step + 1
    emit = counts.emit + 100 * shares[:, None]
    return Model(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
