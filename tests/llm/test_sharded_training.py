"""Test that sharded training uses every row of a large table, regardless of partitioning."""

import numpy as np
import pytest

from crewledger.llm.convnet import Chunks, ConvNet
from crewledger.llm.sharded_training import train_in_shards

MARKER_VALUES = range(128, 228)


def chunks_of(rows) -> Chunks:
    return Chunks.of(rows.field("text"))


@pytest.fixture(scope="module")
def examples(spark):
    """Build training examples where one row in 500 has label 1 and a high weight.

    Each byte in ``MARKER_VALUES`` appears in exactly one low-weight row.
    """
    marker_expr = (
        f"if(id % 250 = 7, unhex(hex({MARKER_VALUES.start} + id DIV 250)), x'')"
    )
    return spark.range(25_000).selectExpr(
        f"concat(binary(if(id % 500 = 0, 'key ', 'page ') || hash(id)), {marker_expr}) AS text",
        "int(id % 500 = 0) AS label",
        "if(id % 500 = 0, 1D, 0.01D) AS weight",
    )


@pytest.fixture(scope="module")
def network(examples):
    return train_in_shards(examples, chunks_of, steps=40)


def test_updates_embeddings_of_bytes_seen_in_only_one_row(network):
    # Weight decay alone scales every component of a byte's embedding by the same factor.
    scale_factors = (
        network.embedding / ConvNet.untrained(np.random.default_rng(0)).embedding
    )
    updated_bytes = np.flatnonzero(np.ptp(scale_factors, axis=1) > 1e-5)
    assert updated_bytes[
        (updated_bytes >= 128) & (updated_bytes < 256)
    ].tolist() == list(MARKER_VALUES)


def test_averaged_model_predicts_minority_class(examples, network):
    rows = examples.toArrow().to_struct_array().combine_chunks()
    assert np.array_equal(
        network.logits(chunks_of(rows)) > 0, rows.field("label").to_numpy()
    )


def test_training_is_independent_of_partitioning(examples, network):
    retrained_network = train_in_shards(examples.repartition(5), chunks_of, steps=40)
    assert all(map(np.array_equal, retrained_network, network))
