"""Weighted shingles, their probability Jaccard similarity, and ProbMinHash (Ertl, 2020)."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from crewledger.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_groups,
    hash_ranges,
    mix64,
    offsets_to_group_ids,
)
from crewledger.llm.texts import Texts

_HALF_BITS = np.uint64(32)


class Shingles(NamedTuple):
    """The distinct shingles of each text, sorted by hash and weighted by relative frequency."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, width: int) -> Self:
        """Build shingles of ``width`` words, ignoring ASCII case.

        A shorter text, even an empty one, yields a single shingle.
        """
        texts = Texts.of(column).lower()
        words = texts.words()
        counts = np.maximum(np.diff(words.offsets) - width + 1, 1)
        text_ids, positions = expand_groups(counts)
        starts = words.offsets[text_ids] + positions
        ends = np.minimum(starts + width, words.offsets[text_ids + 1])
        hashes = hash_ranges(texts.hash(words.starts, words.ends), starts, ends)

        for text_hashes in np.split(hashes, np.cumsum(counts)):
            text_hashes.sort()
        unique_indices = np.flatnonzero(
            (positions == 0) | (hashes != np.roll(hashes, 1))
        )
        weights = (
            np.diff(unique_indices, append=len(hashes))
            / counts[text_ids[unique_indices]]
        )
        offsets = np.searchsorted(text_ids[unique_indices], np.arange(len(texts) + 1))
        return cls(hashes[unique_indices], weights, offsets)

    def of_text(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of one text."""
        text_slice = slice(self.offsets[text_id], self.offsets[text_id + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute ``size`` registers per text, each with collision probability equal to the similarity.

    Each shingle drives a Poisson process, seeded by its hash and with its weight as the rate. Each
    arrival goes to a random register, which keeps the earliest shingle. A process stops once its
    time exceeds all registers of its text, so a text costs about one arrival per shingle plus
    ``size * log(size)``. All processes advance together, doubling the arrivals drawn each round.
    """
    n_texts = len(shingles.offsets) - 1
    min_times = np.full(n_texts * size, np.inf)
    signatures = np.zeros(n_texts * size, np.uint64)

    hashes = shingles.hashes
    rates = shingles.weights
    text_ids = offsets_to_group_ids(shingles.offsets)
    elapsed = np.zeros(len(hashes))
    n_drawn = 0
    while len(hashes):
        arrivals = np.arange(n_drawn, max(1, 2 * n_drawn), dtype=np.uint64)
        n_drawn += len(arrivals)
        bits = mix64(hashes + arrivals[:, None] * GOLDEN_RATIO_64)
        uniform = (bits.astype(np.uint32) + 0.5) / 2**32
        times = elapsed - np.cumsum(np.log(uniform), axis=0) / rates
        registers = text_ids * size + (
            (bits >> _HALF_BITS) * np.uint64(size) >> _HALF_BITS
        ).view(np.int64)

        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_indices = np.flatnonzero(min_times[registers] == times)
        signatures[registers.ravel()[min_indices]] = hashes[min_indices % len(hashes)]

        active = times[-1] < min_times.reshape(n_texts, size).max(axis=1)[text_ids]
        hashes = hashes[active]
        rates = rates[active]
        text_ids = text_ids[active]
        elapsed = times[-1][active]
    return signatures.reshape(n_texts, size)


def compute_band_keys(shingles: Shingles, bands: int, rows: int) -> np.ndarray:
    """Return each text's LSH keys, one per band of ``rows`` registers. Keys differ across bands."""
    registers = compute_signatures(shingles, bands * rows) ^ mix64(
        np.arange(bands * rows)
    )
    return mix64(registers).reshape(-1, bands, rows).sum(axis=2)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact probability Jaccard similarity from two texts' hashes and weights.

    This is the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i), which equals the
    Jaccard index if no shingle repeats. Sorting by x / y turns the inner sums into cumulative sums.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    positions = np.minimum(
        np.searchsorted(right_hashes, left_hashes), len(right_hashes) - 1
    )
    is_shared = right_hashes[positions] == left_hashes
    x = left_weights[is_shared]
    y = right_weights[positions[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_remaining = 1 - np.cumsum(x)
    y_cumulative = 1 - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_remaining / x + y_cumulative / y)))
