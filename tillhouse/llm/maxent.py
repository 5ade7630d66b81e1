"""Numerical routines for a hashed maximum-entropy model with a class-factored softmax (Goodman, 2001).

A token's outcome is one of ``SOFTMAX_WIDTH`` classes and one of ``SOFTMAX_WIDTH`` slots in that class, and
P(outcome | history) = P(class | history) * P(slot | class, history). Each factor is a softmax over a fixed
bias, which alone gives the unigram distribution, plus one row of weights per feature of the history.
Feature hashing selects the row, so the model size is independent of the corpus.

``word_hashes`` holds a 64-bit hash of each token's text. If omitted, each outcome is treated as one word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np

from tillhouse.llm.batches import lengths_to_offsets

SOFTMAX_WIDTH = 32
NUM_OUTCOMES = SOFTMAX_WIDTH * SOFTMAX_WIDTH
# Lookback offsets for the bigram, trigram and skip-bigram features.
CONTEXT_OFFSETS = ((1,), (1, 2), (2,))
# Each context is computed over both words and outcomes, since outcomes generalize to unseen histories.
FEATURES = tuple(
    (kind, offsets) for kind in ("word", "outcome") for offsets in CONTEXT_OFFSETS
)
# Tokens per batch, sized to keep the unnormalized probabilities in the CPU cache.
STEP = 4096
# Updating the counts pulls the whole array through the cache, so this many steps are accumulated per update.
STEPS_PER_SUM = 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def unigram_priors(frequencies: np.ndarray) -> np.ndarray:
    """Return priors indexed by softmax and label. Softmax 0 predicts the class, and softmax 1 + c the slot in class c."""
    by_class = np.maximum(frequencies, 1e-9).reshape(SOFTMAX_WIDTH, SOFTMAX_WIDTH)
    table = np.vstack([by_class.sum(1), by_class])
    return (table / table.sum(1, keepdims=True)).astype(np.float32)


def history_hashes(
    outcomes: np.ndarray, lengths: np.ndarray, word_hashes: np.ndarray | None = None
) -> np.ndarray:
    """Return a hash per feature and token for texts of the given lengths. Histories never cross text boundaries."""
    symbols = {
        "word": outcomes if word_hashes is None else word_hashes,
        "outcome": outcomes,
    }
    positions = np.arange(len(outcomes)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    hashes = np.zeros((len(FEATURES), len(outcomes)), np.uint64)
    for feature_hashes, (kind, offsets) in zip(hashes, FEATURES):
        for offset in offsets:
            feature_hashes += np.where(
                positions >= offset, np.roll(symbols[kind], offset) + 2, 1
            ).astype(np.uint64)
            feature_hashes *= _HASH_MULTIPLIER
            feature_hashes ^= feature_hashes >> np.uint64(29)
    return hashes


def _iter_softmaxes(
    weights: np.ndarray,
    priors: np.ndarray,
    outcomes: np.ndarray,
    lengths: np.ndarray,
    word_hashes: np.ndarray | None,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the token span, weight rows, true labels and unnormalized probabilities for both factors of each batch."""
    hashes = history_hashes(outcomes, lengths, word_hashes)
    exp_weights = np.exp(weights)
    hash_shift = np.uint64(65 - weights.shape[1].bit_length())
    for start in range(0, len(outcomes), STEP):
        span = slice(start, start + STEP)
        classes, slots = np.divmod(outcomes[span], SOFTMAX_WIDTH)
        for softmax_ids, labels in (
            (np.zeros_like(classes), classes),
            (1 + classes, slots),
        ):
            rows = (
                (hashes[:, span] + softmax_ids.astype(np.uint64)) * _HASH_MULTIPLIER
                >> hash_shift
            ).view(np.int64)
            scores = priors.take(softmax_ids, axis=0)
            for table, feature_rows in zip(exp_weights, rows):
                scores *= table.take(feature_rows, axis=0)
            yield span, rows, labels, scores


def log10_probabilities(
    weights: np.ndarray,
    priors: np.ndarray,
    outcomes: np.ndarray,
    lengths: np.ndarray,
    word_hashes: np.ndarray | None = None,
) -> np.ndarray:
    """Return log10 P(outcome | history) for every token."""
    log_probs = np.zeros(len(outcomes))
    for span, _, labels, scores in _iter_softmaxes(
        weights, priors, outcomes, lengths, word_hashes
    ):
        log_probs[span] += np.log10(
            scores[np.arange(len(labels)), labels] / np.einsum("tc->t", scores),
            dtype=np.float64,
        )
    return log_probs


def _pack_probability_pairs(scores: np.ndarray) -> np.ndarray:
    """Return probabilities by label pair and token, packed as complex numbers so ``add.at`` adds a pair in one pass."""
    scores /= np.einsum("tc->t", scores)[:, None]
    return scores.view(np.complex64).T.copy()


def count_features(
    weights: np.ndarray,
    priors: np.ndarray,
    outcomes: np.ndarray,
    lengths: np.ndarray,
    word_hashes: np.ndarray | None = None,
    totals: np.ndarray | None = None,
) -> np.ndarray:
    """Return the observed and expected counts for each weight. Their difference is the gradient.

    If ``totals`` from earlier texts is provided, the counts are accumulated into it in place.
    """
    num_features, num_rows, _ = weights.shape
    totals = np.zeros((2, *weights.shape)) if totals is None else totals
    # ``add.at`` is fast only on one-dimensional arrays.
    observed = totals[0].reshape(num_features, -1)
    expected = np.zeros((num_features, SOFTMAX_WIDTH // 2, num_rows), np.complex64)
    softmaxes = _iter_softmaxes(weights, priors, outcomes, lengths, word_hashes)
    steps = (
        (rows, labels, _pack_probability_pairs(scores))
        for _, rows, labels, scores in softmaxes
    )
    while buffered_steps := list(islice(steps, STEPS_PER_SUM)):
        rows, labels, packed_probs = (
            np.concatenate(parts, axis=-1) for parts in zip(*buffered_steps)
        )
        for feature, feature_rows in enumerate(rows):
            np.add.at(observed[feature], feature_rows * SOFTMAX_WIDTH + labels, 1.0)
            for sums, probabilities in zip(expected[feature], packed_probs):
                np.add.at(sums, feature_rows, probabilities)
    for total, sums in zip(totals[1], expected):
        total += sums.T.copy().view(np.float32)
    return totals
