"""Exact counts of a corpus's tokens and frequent n-grams, with low shuffle volume."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from crewledger.llm.arrays import (
    release_unused_memory,
    compress_zero_bytes,
    decompress_zero_bytes,
)
from crewledger.llm.frames import iter_slices, ship_package
from crewledger.llm.key_filter import KeySummary, is_common
from crewledger.llm.suffix_tree import Runs, run_keys

_TOKENS_PER_BLOCK = 4_000_000
_PAIRS_PER_BLOCK = 750_000
_COUNTS_PER_BATCH = 100_000
_TOKENS_PER_BUCKET = 1_000_000
_BYTES_PER_RANK = 24


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``key`` and ``count`` of every token in the ``text`` column."""

    def count_keys(keys: np.ndarray) -> pa.Table:
        return pa.table(list(np.unique(keys, return_counts=True)), ["key", "count"])

    schema = "key long, count long"
    partial = _aggregate_in_blocks(
        docs, lambda texts: Runs.of(texts).keys, _TOKENS_PER_BLOCK, count_keys, schema
    )
    return partial.groupBy("key").agg(F.sum("count").alias("count"))


def count_longer_runs(
    docs: DataFrame, level: DataFrame, length: int, n_tokens: int, min_count: int
) -> DataFrame:
    """Count frequent n-grams one token longer than the ``length``-token n-grams in ``level``.

    Each longer n-gram is a pair of n-grams from ``level``. The most frequent are encoded by rank,
    which takes only a few bytes, and the rest by key. Each block of text emits one row of pair
    counts per bucket. Pairs are hash-partitioned, and the number of buckets grows with the corpus
    size, ``n_tokens``.
    """
    by_rank = level.select("key", "count").orderBy(desc("count"))
    summary = KeySummary.of(by_rank, is_common(level, _BYTES_PER_RANK))
    broadcast_summary = docs.sparkSession.sparkContext.broadcast(summary)
    n_buckets = n_tokens // _TOKENS_PER_BUCKET + 1

    def extract_candidates(texts: pa.Array) -> np.ndarray:
        """Apply Apriori pruning: an n-gram can be frequent only if its prefix and suffix are."""
        ngrams = Runs.of(texts, length)
        ranks, passes_filter = broadcast_summary.value.find(ngrams.keys)
        # Encoded ranks start at 1 because 0 is the key of the end token.
        codes = np.where(ranks >= 0, ranks + 1, ngrams.keys)
        positions = np.flatnonzero(
            ngrams.continued() & passes_filter[:-1] & passes_filter[1:]
        )
        return np.column_stack([codes[positions], codes[positions + 1]])

    def partition_pairs(pairs: np.ndarray) -> pa.Table:
        hashes, pairs, counts = _sum_pair_counts(pairs, np.ones(len(pairs), np.int64))
        buckets, starts = np.unique(
            ((hashes >> 32) + 2**31) * n_buckets >> 32, return_index=True
        )
        # Store count - 1: most pairs occur once per block, and zero bytes are compressed away.
        compressed = compress_zero_bytes(
            np.column_stack([pairs, counts - 1]), np.append(starts, len(pairs))
        )
        masks, data = (column.cast(pa.binary()) for column in compressed)
        return pa.table({"bucket": buckets, "marks": masks, "data": data})

    def count_frequent_pairs(bucket: pa.Table) -> pa.Table:
        rows = decompress_zero_bytes(
            bucket["marks"].combine_chunks(), bucket["data"].combine_chunks(), 3
        )
        _, pairs, counts = _sum_pair_counts(rows[:, :2], rows[:, 2] + 1)
        pairs = pairs[counts >= min_count]
        counts = counts[counts >= min_count]
        keys_by_rank = broadcast_summary.value.common.index.to_numpy()
        is_rank = (pairs > 0) & (pairs <= len(keys_by_rank))
        pairs[is_rank] = keys_by_rank[pairs[is_rank] - 1]
        columns = [*pairs.T, counts, run_keys(*pairs.T)]
        return pa.table(columns, ["context", "suffix", "count", "key"])

    schema = "bucket long, marks binary, data binary"
    by_bucket = _aggregate_in_blocks(
        docs, extract_candidates, _PAIRS_PER_BLOCK, partition_pairs, schema
    ).groupBy("bucket")
    return by_bucket.applyInArrow(
        count_frequent_pairs, "context long, suffix long, count long, key long"
    )


def _aggregate_in_blocks(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    block_size: int,
    aggregate: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Extract keys from the texts and apply ``aggregate`` to blocks of about ``block_size`` keys."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []

        def flush() -> list[pa.RecordBatch]:
            keys = np.concatenate(buffer)
            buffer.clear()
            return aggregate(keys).to_batches(_COUNTS_PER_BATCH)

        release_unused_memory()
        for batch in batches:
            for (texts,) in iter_slices(batch.columns):
                buffer.append(extract_keys(texts))
                if sum(map(len, buffer)) >= block_size:
                    yield from flush()
        if buffer:
            yield from flush()
        release_unused_memory()

    ship_package(docs.sparkSession)
    return docs.select("text").mapInArrow(aggregate_partition, schema)


def _sum_pair_counts(
    pairs: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum counts per distinct pair and return the hashes, pairs and totals, sorted by hash."""
    hashes = run_keys(*pairs.T)
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    return (
        hashes[starts],
        pairs.take(order[starts], axis=0),
        np.add.reduceat(counts[order], starts),
    )
