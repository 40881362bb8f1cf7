"""A small byte-level convolutional text classifier and its training loop, in NumPy.

Each text is split into overlapping chunks. Every chunk passes through a byte embedding, a
convolution, max pooling and a hidden layer. The hidden activations are mean- and max-pooled across
chunks to produce one logit, so both document-wide and local features can drive the prediction.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from crewledger.llm.arrays import (
    expand_groups,
    sizes_to_offsets,
    offsets_to_group_ids,
    unpack,
)

CHUNK_BYTES = 96
FILTER_WIDTH = 5

# Chunks overlap so that every window of FILTER_WIDTH bytes falls within exactly one chunk.
_STRIDE = CHUNK_BYTES - FILTER_WIDTH + 1
_PADDING = 256
_EMBEDDING_SIZE = 12
_FILTERS = 32
_HIDDEN_UNITS = 16
_CHUNKS_IN_CACHE = 32

TEXTS_PER_STEP = 32
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.05


class Chunks(NamedTuple):
    """One row of ``symbols`` per chunk. Text i spans rows ``offsets[i]:offsets[i + 1]``."""

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split each text into chunks, padding the last one. An empty text yields one chunk."""
        data, text_offsets = unpack(texts)
        counts = np.maximum(np.diff(text_offsets) - FILTER_WIDTH, 0) // _STRIDE + 1
        text_ids, positions = expand_groups(counts)
        starts = text_offsets[text_ids] + positions * _STRIDE
        padded = np.append(data, np.zeros(CHUNK_BYTES, np.int16))
        symbols = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[starts]
        symbols[
            np.arange(CHUNK_BYTES) >= (text_offsets[text_ids + 1] - starts)[:, None]
        ] = _PADDING
        return cls(symbols, sizes_to_offsets(counts))

    def take(self, text_ids: np.ndarray) -> Self:
        """Return all chunks of the texts at the given indices."""
        counts = np.diff(self.offsets)[text_ids]
        group_ids, positions = expand_groups(counts)
        return Chunks(
            self.symbols[self.offsets[text_ids][group_ids] + positions],
            sizes_to_offsets(counts),
        )


class ConvNet(NamedTuple):
    """The network's weights."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Self:
        """Initialise random weights with a zeroed output layer, so every logit is 0."""
        weights = (
            rng.normal(0, 0.5, (_PADDING + 1, _EMBEDDING_SIZE)),
            rng.normal(0, 0.1, (FILTER_WIDTH, _EMBEDDING_SIZE, _FILTERS)),
            rng.normal(0, 0.1, (_FILTERS, _HIDDEN_UNITS)),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(2 * _HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*[weight.astype(np.float32) for weight in weights])

    def logits(self, chunks: Chunks) -> np.ndarray:
        """Return the log odds of label 1 for each text."""
        lookup_table = self.embedding @ self.filters
        pooled = np.empty((len(chunks.symbols), _FILTERS))
        for start in range(0, len(pooled), _CHUNKS_IN_CACHE):
            block = slice(start, start + _CHUNKS_IN_CACHE)
            pooled[block] = _convolve(lookup_table, chunks.symbols[block]).max(axis=0)
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return (
            _pool_chunks(activations, chunks.offsets) @ self.output + self.output_bias
        )

    def gradients(
        self, chunks: Chunks, labels: np.ndarray, sample_weights: np.ndarray | int = 1
    ) -> Self:
        """Compute the gradients of the mean cross-entropy loss, weighted per text."""
        pooled, max_indices = _max_pool(self.embedding @ self.filters, chunks.symbols)
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        text_features = _pool_chunks(activations, chunks.offsets)
        d_logits = (
            sigmoid(text_features @ self.output + self.output_bias) - labels
        ) / len(labels)
        d_logits *= sample_weights

        text_ids = offsets_to_group_ids(chunks.offsets)
        d_mean, d_max = np.split(np.outer(d_logits, self.output)[text_ids], 2, axis=1)
        is_max = activations == text_features[text_ids, _HIDDEN_UNITS:]
        n_ties = np.add.reduceat(is_max, chunks.offsets[:-1])[text_ids]
        d_activations = (
            d_mean / np.diff(chunks.offsets)[text_ids, None] + d_max * is_max / n_ties
        )
        d_hidden = d_activations * (1 - activations**2)
        d_pooled = (d_hidden @ self.hidden.T).ravel()

        d_table = np.empty((FILTER_WIDTH, _PADDING + 1, _FILTERS))
        starts = max_indices + CHUNK_BYTES * np.arange(len(max_indices))[:, None]
        for offset, grad in enumerate(d_table):
            symbols = chunks.symbols.take(starts + offset).astype(np.int64)
            flat_indices = (symbols * _FILTERS + np.arange(_FILTERS)).ravel()
            grad.flat = np.bincount(flat_indices, d_pooled, grad.size)
        return ConvNet(
            embedding=(d_table @ self.filters.transpose(0, 2, 1)).sum(axis=0),
            filters=self.embedding.T @ d_table,
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=d_logits @ text_features,
            output_bias=d_logits.sum(keepdims=True),
        )


def train(chunks: Chunks, labels: np.ndarray, steps: int, seed: int = 0) -> ConvNet:
    """Train a network with Adam. Deterministic for the same seed, examples and example order."""
    rng = np.random.default_rng(seed)
    network = ConvNet.untrained(rng)
    if not len(labels):
        return network
    batch_indices = (
        rng.integers(len(labels), size=TEXTS_PER_STEP) for _ in range(steps)
    )
    batches = ((chunks.take(text_ids), labels[text_ids]) for text_ids in batch_indices)
    return run_adam_steps(network, batches, learning_rates(steps))


def learning_rates(steps: int) -> np.ndarray:
    """Return the learning rate schedule: constant for the first half, then linear decay."""
    return _LEARNING_RATE * np.minimum(
        1.0, 2 * (1 - np.arange(1, steps + 1) / (steps + 1))
    )


def run_adam_steps(
    initial_network: ConvNet, batches: Iterable[tuple], rates: np.ndarray
) -> ConvNet:
    """Return a copy of the network after one Adam step per batch of ``gradients`` arguments."""
    network = ConvNet(*[weight.copy() for weight in initial_network])
    first_moments = [np.zeros_like(weight) for weight in network]
    second_moments = [np.zeros_like(weight) for weight in network]
    for step, (batch, rate) in enumerate(zip(batches, rates.tolist()), 1):
        grads = network.gradients(*batch)
        for weight, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            weight -= rate * (update + _WEIGHT_DECAY * weight)
    return network


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 * (1 + np.tanh(logits / 2))


def _convolve(lookup_table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Sum each byte's contribution at each offset into (position, chunk, filter) responses."""
    by_position = np.ascontiguousarray(symbols.T, np.intp)
    responses = lookup_table[0].take(by_position[:_STRIDE], axis=0)
    for offset in range(1, FILTER_WIDTH):
        responses += lookup_table[offset].take(
            by_position[offset : offset + _STRIDE], axis=0
        )
    return responses


def _max_pool(
    lookup_table: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum response and its first position for each chunk and filter."""
    pooled = np.empty((len(symbols), _FILTERS), lookup_table.dtype)
    max_indices = np.empty(pooled.shape, np.uint8)
    # Taking the max of masked descending indices is much faster than argmax along the first axis.
    descending = np.arange(_STRIDE, 0, -1, dtype=np.uint8)[:, None, None]
    for start in range(0, len(symbols), _CHUNKS_IN_CACHE):
        block = slice(start, start + _CHUNKS_IN_CACHE)
        responses = _convolve(lookup_table, symbols[block])
        pooled[block] = responses.max(axis=0)
        max_indices[block] = _STRIDE - ((responses == pooled[block]) * descending).max(
            axis=0
        )
    return pooled, max_indices


def _pool_chunks(activations: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    means = np.add.reduceat(activations, offsets[:-1]) / np.diff(offsets)[:, None]
    return np.hstack([means, np.maximum.reduceat(activations, offsets[:-1])])
