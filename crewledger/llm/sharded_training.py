"""Data-parallel training of the convolutional network, using model averaging across shards."""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from crewledger.llm.convnet import (
    TEXTS_PER_STEP,
    Chunks,
    ConvNet,
    run_adam_steps,
    learning_rates,
)
from crewledger.llm.frames import map_texts
from crewledger.sources.scratch import materialize, release

_EXAMPLES_PER_SHARD = 10_000
_MIN_EPOCHS = 8
_AVERAGING_ROUNDS = 8


def train_in_shards(
    examples: DataFrame,
    chunks_of: Callable[[pa.StructArray], Chunks],
    steps: int,
    add_noise: Callable[[Chunks, np.random.Generator], Chunks] = lambda batch, _: batch,
) -> ConvNet:
    """Train a network on all ``examples``, which must have a ``label`` and a positive ``weight``.

    Each shard is trained on an executor for ``steps`` steps spanning several epochs, and the
    shards' parameters are averaged periodically. Only the average is collected to the driver.
    The result is independent of row order and partitioning.
    """
    network = ConvNet.untrained(np.random.default_rng(0))
    count, total_weight = examples.agg(
        F.count("*"), F.sum(col("weight").cast("decimal(28,18)"))
    ).first()
    if not count or not steps:
        return network
    n_shards = math.ceil(count / _EXAMPLES_PER_SHARD)
    shards = materialize(
        _shard_examples(examples, n_shards, float(total_weight) / count)
    )
    for round_steps in np.array_split(
        np.arange(steps), min(_AVERAGING_ROUNDS, steps) if n_shards > 1 else 1
    ):
        train_fn = partial(
            _train_round, network, chunks_of, add_noise, steps, round_steps
        )
        shard_models = map_texts(
            shards, train_fn, "network array<float>", inputs=["examples"]
        )
        network = _average_models(shard_models, like=network)
    release(shards)
    return network


def _shard_examples(
    examples: DataFrame, n_shards: int, mean_weight: float
) -> DataFrame:
    """Return one row per shard, with an array of its ``examples``.

    High-weight examples are replicated across shards, with their weight split between the copies,
    so that each shard is representative of the full table. This at most doubles the row count.
    """
    weight = col("weight") / mean_weight
    n_copies = least(ceil(weight), lit(n_shards))
    first_shard = pmod(xxhash64(*examples.columns), n_shards)
    replicated = examples.select(
        struct("*").withField("weight", weight / n_copies).alias("example"),
        explode(sequence(first_shard, first_shard + n_copies - 1)).alias("place"),
    )
    shards = replicated.groupBy((col("place") % n_shards).alias("shard"))
    return shards.agg(sort_array(collect_list("example")).alias("examples"))


def _train_round(
    start: ConvNet,
    chunks_of: Callable[[pa.StructArray], Chunks],
    add_noise: Callable[[Chunks, np.random.Generator], Chunks],
    steps: int,
    stretch: np.ndarray,
    shards: pa.Array,
) -> Sequence[pa.Array]:
    """Train each shard for the step indices in ``stretch`` and return its flattened parameters."""
    networks = []
    for shard in shards:
        chunks, rng = chunks_of(shard.values), np.random.default_rng(stretch[-1])
        labels, weights = (
            shard.values.field(name).to_numpy() for name in ("label", "weight")
        )
        weights = weights / weights.mean()
        batches = (
            (add_noise(chunks.take(rows), rng), labels[rows], weights[rows])
            for rows in _sample_batches(weights, steps)[stretch]
        )
        network = run_adam_steps(start, batches, learning_rates(steps)[stretch])
        networks.append(np.concatenate(network, axis=None))
    return [pa.array(networks, pa.list_(pa.float32()))]


def _sample_batches(weights: np.ndarray, steps: int) -> np.ndarray:
    """Return each step's row indices from shuffled epochs. Skewed weights get larger batches."""
    count = len(weights)
    rng = np.random.default_rng(0)
    batch_size = max(
        round(TEXTS_PER_STEP * np.mean(weights**2)),
        math.ceil(_MIN_EPOCHS * count / steps),
    )
    epochs = [
        rng.permutation(count) for _ in range(math.ceil(steps * batch_size / count))
    ]
    return np.concatenate(epochs)[: steps * batch_size].reshape(steps, batch_size)


def _average_models(shard_models: DataFrame, like: ConvNet) -> ConvNet:
    values = shard_models.select(posexplode("network").alias("place", "value"))
    means = values.groupBy("place").agg(avg("value").cast("float").alias("mean"))
    flat_params = means.toArrow().sort_by("place")["mean"].to_numpy()
    parts = np.split(flat_params, np.cumsum([weight.size for weight in like])[:-1])
    return ConvNet(*[part.reshape(weight.shape) for part, weight in zip(parts, like)])
