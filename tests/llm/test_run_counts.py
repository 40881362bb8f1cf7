"""Test that n-gram counts are exact whether shuffled by rank or by key, for any bucket count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crewledger.llm.arrays import compress_zero_bytes, decompress_zero_bytes
from crewledger.llm.run_counts import count_longer_runs, count_tokens
from crewledger.llm.suffix_tree import Runs
from crewledger.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpus import EDGE_CASE_TEXTS, WORDS, make_documents
from tests.support import settings


def test_compressed_groups_round_trip_in_any_order():
    rows = np.array([[0, 0], [1, 256], [-1, -(2**63)], [2**63 - 1, 2**40]])
    masks, nonzero_bytes = compress_zero_bytes(rows, np.array([0, 1, 1, 2, 4]))
    assert [len(group) for group in nonzero_bytes.to_pylist()] == [0, 0, 2, 18]
    assert np.array_equal(
        decompress_zero_bytes(masks[::-1], nonzero_bytes[::-1], 2), rows[[2, 3, 1, 0]]
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "480", "1000000"])
def test_frequent_bigram_counts_match_python_counter(spark, broadcast_bytes):
    word_indices = np.random.default_rng(0).zipf(1.3, (30, 400)) % 100
    texts = [" ".join(WORDS[i] for i in row) for row in word_indices] + EDGE_CASE_TEXTS
    tokens = Runs.of(pa.array(texts, pa.string()))
    has_next = tokens.continued()
    bigram_counts = Counter(
        zip(tokens.keys[:-1][has_next], tokens.keys[1:][has_next], tokens.longer().keys)
    )
    docs_df = make_documents(spark, texts).repartition(3)
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        bigrams_df = count_longer_runs(
            docs_df, count_tokens(docs_df), 1, n_tokens=20_000_000, min_count=3
        )
    assert sorted(
        bigrams_df.select("context", "suffix", "key", "count").collect()
    ) == sorted(
        (*bigram, count) for bigram, count in bigram_counts.items() if count >= 3
    )
