"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), stored as DataFrames.

Level n holds the frequent (n + 1)-grams. Above level 0, an n-gram's ``key`` is a hash of two keys:
its ``context`` (all but the last token) and its ``suffix`` (all but the first). Each n-gram is
therefore both a context and a stored successor of the context that it extends.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, log, log10

from crewledger.llm.arrays import mix64, offsets_to_group_ids
from crewledger.llm.texts import Texts
from crewledger.operators.joins import KeyedTable
from crewledger.sources.scratch import materialize

END_TOKEN = 0

_EPSILON = 1e-15


class Runs(NamedTuple):
    """All n-grams of one length in a batch of texts, in order, each with the index of its text."""

    keys: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, length: int = 1) -> Self:
        """Extract n-grams. Tokens are hashes of ASCII-lowercased words, then ``END_TOKEN``."""
        texts = Texts.of(column).lower()
        starts, ends, offsets = texts.words()
        tokens = np.insert(
            texts.hash(starts, ends).view(np.int64), offsets[1:], END_TOKEN
        )
        ngrams = cls(tokens, offsets_to_group_ids(offsets + np.arange(len(offsets))))
        for _ in range(1, length):
            ngrams = ngrams.longer()
        return ngrams

    def continued(self) -> np.ndarray:
        """Return whether each n-gram, except the last, is followed by another in the same text."""
        return self.owners[:-1] == self.owners[1:]

    def take(self, indexer: np.ndarray) -> Self:
        """Select n-grams by index or boolean mask."""
        return Runs(self.keys[indexer], self.owners[indexer])

    def longer(self) -> Self:
        """Combine adjacent n-grams into (n + 1)-grams."""
        has_next = self.continued()
        return Runs(
            run_keys(self.keys[:-1], self.keys[1:])[has_next], self.owners[1:][has_next]
        )


def run_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute n-gram keys by hashing their context and suffix keys."""
    return mix64(mix64(contexts) + suffixes.view(np.uint64)).view(np.int64)


class SuffixTree:
    """Next-token distributions for the contexts that predict better than their own suffix.

    Each context's counts are smoothed with ``smoothing`` pseudo-counts from its suffix's
    distribution. A context is retained if its count times its Kullback-Leibler divergence from the
    suffix exceeds ``min_divergence`` nats per stored successor, or if it is a suffix of a retained
    context.

    ``states`` holds one DataFrame of retained contexts per length. A token that is not a stored
    successor gets its log10 probability under the context's suffix, plus the context's ``backoff``.
    """

    def __init__(
        self,
        levels: list[DataFrame],
        denominator: int,
        smoothing: float,
        min_divergence: float,
    ):
        self.levels = levels
        self.states: list[DataFrame] = []
        self._successors: list[DataFrame] = []
        unigram_prob = (col("count") + 1) / denominator
        lower_order = levels[0].withColumns(
            {"own": unigram_prob, "suffix": lit(None).cast("long")}
        )
        for level in levels[1:]:
            lower_order = materialize(_smooth(level, lower_order, smoothing))
            self._successors.append(lower_order)

        for successors in reversed(self._successors):
            candidates = successors.withColumn("needed", lit(False))
            if self.states:
                required_contexts = self.states[0].selectExpr(
                    "parent AS context", "true AS needed"
                )
                candidates = candidates.unionByName(
                    required_contexts, allowMissingColumns=True
                )
            self.states.insert(
                0, materialize(_prune_contexts(candidates, min_divergence))
            )

    def gains(self) -> Iterator[DataFrame]:
        """Yield DataFrames of n-gram ``key``, ``count`` and log10 ``gain`` per occurrence.

        Every suffix of a retained context is also retained, so the longest context's gain over the
        unigram log10 probability is a telescoping sum of suffix-to-context gains. A text's total
        gain is therefore a sum over its n-grams, in any order.
        """
        gain = log10(col("own") / col("inherited")) - col("backoff")
        for states, successors in zip(self.states, self._successors):
            yield states.select("context", "total", "backoff").toDF(
                "key", "count", "gain"
            )
            backoffs = KeyedTable(states.select("context", "backoff"), ["context"])
            yield backoffs.onto(successors, "inner").select(
                "key", "count", gain.alias("gain")
            )


def _smooth(level: DataFrame, lower_order: DataFrame, smoothing: float) -> DataFrame:
    """Add each n-gram's smoothed (``own``) and lower-order (``inherited``) probabilities.

    Also add its context's count (``total``) and suffix (``parent``).
    """
    contexts = lower_order.select("key", "count", "suffix").toDF(
        "context", "total", "parent"
    )
    suffixes = lower_order.select("key", "own").toDF("suffix", "inherited")
    joined = KeyedTable(contexts, ["context"]).onto(level, "inner")
    joined = KeyedTable(suffixes, ["suffix"]).onto(joined, "inner", size_by=level)
    smoothed_count = col("count") + smoothing * col("inherited")
    return joined.withColumn("own", smoothed_count / (col("total") + smoothing))


def _prune_contexts(successors: DataFrame, min_divergence: float) -> DataFrame:
    """Keep contexts that diverge from their suffix or are marked ``needed`` by a longer context."""
    prob = col("own")
    suffix_prob = col("inherited")
    remaining_mass = greatest(1 - F.sum(prob), lit(_EPSILON))
    backoff = remaining_mass / greatest(1 - F.sum(suffix_prob), lit(_EPSILON))
    divergence = F.sum(prob * log(prob / suffix_prob)) + remaining_mass * log(backoff)
    diverges = F.max("total") * divergence > min_divergence * count(prob)
    contexts = successors.groupBy("context").agg(
        F.max("total").alias("total"),
        F.max("parent").alias("parent"),
        log10(backoff).alias("backoff"),
        (diverges | F.max("needed")).alias("retained"),
    )
    return contexts.filter("retained").drop("retained")
