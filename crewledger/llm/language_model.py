"""Train a probabilistic suffix tree on a corpus and use it to score documents."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    when,
)

from crewledger.llm.arrays import to_list_array
from crewledger.llm.frames import map_texts
from crewledger.llm.key_filter import KeySummary, collect_by_key, is_common
from crewledger.llm.run_counts import count_longer_runs, count_tokens
from crewledger.llm.suffix_tree import Runs, SuffixTree
from crewledger.operators.joins import KeyedTable
from crewledger.session import default_settings
from crewledger.sources.scratch import materialize

# Broadcast size per entry: a token has a key, gain and log count; longer n-grams omit the last.
_BYTES_PER_TOKEN, _BYTES_PER_RUN = 24, 16

# Tokens below this count make up most of a vocabulary and are cheaper to join than to broadcast.
_MIN_BROADCAST_COUNT = 8

# Keys joined per pass: the number of scored tokens divided by this ratio, with a fixed minimum.
_TOKENS_PER_JOINED_KEY = 8
_MIN_KEYS_PER_PASS = 10_000_000

# Without this, Spark keeps each materialized step's shuffle files until the next GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class LanguageModel:
    """A suffix tree language model with a smoothed unigram model at its root.

    The root assigns probability ``(c + 1) / denominator`` to a token with count c. ``weights``
    holds the ``key``, ``count`` and ``gain`` of every corpus token and every n-gram used by the
    tree. ``log_count`` is log10(c + 1) for tokens and 0 otherwise.
    """

    weights: DataFrame
    train_tokens: int
    denominator: int
    tree: SuffixTree


def fit_language_model(
    docs: DataFrame,
    *,
    max_context: int = 3,
    min_count: int = 8,
    smoothing: float = 100.0,
    min_divergence: float = 2.0,
) -> LanguageModel:
    """Compute exact token counts over ``text`` and build the tree, one scan per context length.

    An n-gram is added to the tree if it occurs at least ``min_count`` times, regardless of corpus
    size. All counts stay in DataFrames. See ``SuffixTree`` for ``smoothing`` and
    ``min_divergence``. Rows are not deduplicated. An empty corpus gives every token probability 1.
    """
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        vocabulary = materialize(count_tokens(docs))
        total, distinct = vocabulary.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()

        levels = [vocabulary.filter(col("count") >= min_count)]
        while len(levels) <= max_context and not levels[-1].isEmpty():
            next_level = count_longer_runs(
                docs, levels[-1], len(levels), total, min_count
            )
            levels.append(materialize(next_level))

        denominator = total + distinct + 1
        tree = SuffixTree(levels, denominator, smoothing, min_divergence)
        return LanguageModel(
            materialize(_build_weights(vocabulary, tree)), total, denominator, tree
        )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each row.

    ``n_known`` counts in-vocabulary tokens. ``base_score`` uses only the unigram root, and
    ``score`` uses the full tree. Null or empty text is scored as just the end token. The most
    frequent tokens and n-grams are broadcast and scored map-side; the rest get their weights
    through a shuffle join. Scores do not depend on how many entries are broadcast.
    """
    weights = model.weights
    max_order = len(model.tree.levels)
    is_token = col("log_count") > 0
    is_frequent = is_token & (col("count") >= _MIN_BROADCAST_COUNT)
    is_common_token = is_frequent & is_common(
        weights.filter(is_frequent), _BYTES_PER_TOKEN
    )
    ngrams = weights.filter(~is_token).drop("log_count")
    is_common_ngram = is_common(ngrams, _BYTES_PER_RUN)
    common = collect_by_key(weights.filter(is_common_token)), KeySummary.of(
        ngrams, is_common_ngram
    )
    common_bc = docs.sparkSession.sparkContext.broadcast(common)
    rare_weights = weights.filter(
        ~when(is_token, is_common_token).otherwise(is_common_ngram)
    )

    schema = "n_tokens long, n_common long, log_counts double, gains double, rare array<long>"
    texts = docs.select("doc_id", "text")
    scored = map_texts(
        texts, lambda batch: _score(batch, max_order, *common_bc.value), schema
    )
    rows = materialize(
        scored.drop("text").withColumn("row", monotonically_increasing_id())
    )

    rare_sums = _sum_rare_weights(rows, rare_weights.drop("count"))
    joined = (
        rows.drop("rare")
        .join(rare_sums, "row", "left")
        .fillna(0, rare_sums.columns[1:])
    )

    log_counts = col("log_counts") + col("rare_log_counts")
    base_score = log_counts - col("n_tokens") * math.log10(model.denominator)
    return joined.select(
        "doc_id",
        "n_tokens",
        (col("n_common") + col("n_rare_known")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("gains") + col("rare_gains")).alias("score"),
    )


def _build_weights(vocabulary: DataFrame, tree: SuffixTree) -> DataFrame:
    weights = vocabulary.withColumns(
        {"log_count": log10(col("count") + 1), "gain": lit(0.0)}
    )
    for gains in tree.gains():
        weights = weights.unionByName(gains.withColumn("log_count", lit(0.0)))
    sum_exprs = [F.sum(name).alias(name) for name in ("log_count", "gain")]
    return weights.groupBy("key").agg(F.max("count").alias("count"), *sum_exprs)


def _sum_rare_weights(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum the weights of the ``rare`` keys for each ``row``.

    The number of keys grows with the portion of the model that is not broadcast. Each pass joins
    one bucket of keys and frees its shuffle files, keeping disk usage proportional to text size.
    """
    n_rare, n_tokens = (
        n or 0 for n in rows.agg(F.sum(size("rare")), F.sum("n_tokens")).first()
    )
    n_passes = n_rare // max(n_tokens // _TOKENS_PER_JOINED_KEY, _MIN_KEYS_PER_PASS) + 1
    rare = rows.select("row", explode("rare").alias("key"))

    def sum_bucket(bucket_id: int) -> DataFrame:
        in_bucket = pmod("key", n_passes) == bucket_id
        joined = KeyedTable(weights.filter(in_bucket), ["key"]).onto(
            rare.filter(in_bucket), "inner"
        )
        return joined.groupBy("row").agg(
            count_if(col("log_count") > 0).alias("n_rare_known"),
            F.sum("log_count").alias("rare_log_counts"),
            F.sum("gain").alias("rare_gains"),
        )

    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        partials = reduce(
            DataFrame.union, [materialize(sum_bucket(n)) for n in range(n_passes)]
        )
    return partials.groupBy("row").agg(
        *[F.sum(name).alias(name) for name in partials.columns[1:]]
    )


def _score(
    texts: pa.Array, max_order: int, tokens: pd.DataFrame, ngram_summary: KeySummary
) -> Sequence[np.ndarray | pa.Array]:
    def sum_by_doc(ngrams: Runs, indices: np.ndarray, values: pd.Series) -> np.ndarray:
        matched = np.flatnonzero(indices >= 0)
        weights = values.to_numpy()[indices[matched]]
        return np.bincount(ngrams.owners[matched], weights, len(texts)).astype(float)

    ngrams = Runs.of(texts)
    indices = tokens.index.get_indexer(ngrams.keys)
    n_tokens = np.bincount(ngrams.owners, minlength=len(texts))
    n_common = np.bincount(ngrams.owners[indices >= 0], minlength=len(texts))
    log_counts = sum_by_doc(ngrams, indices, tokens["log_count"])
    gains = sum_by_doc(ngrams, indices, tokens["gain"])
    rare = [ngrams.take(indices < 0)]

    # An n-gram has a weight only if its suffix does, which prunes most higher-order lookups.
    is_candidate = np.ones(len(indices), bool)
    for _ in range(1, max_order):
        ngrams, is_candidate = ngrams.longer(), is_candidate[1:][ngrams.continued()]
        candidate_positions = np.flatnonzero(is_candidate)
        candidates = ngrams.take(candidate_positions)
        indices, is_candidate[candidate_positions] = ngram_summary.find(candidates.keys)
        gains += sum_by_doc(candidates, indices, ngram_summary.common["gain"])
        rare.append(candidates.take(is_candidate[candidate_positions] & (indices < 0)))

    rare_ngrams = Runs(*map(np.concatenate, zip(*rare)))
    rare_by_doc = rare_ngrams.take(np.argsort(rare_ngrams.owners, kind="stable"))
    return [
        n_tokens,
        n_common,
        log_counts,
        gains,
        to_list_array(*rare_by_doc, len(texts)),
    ]
