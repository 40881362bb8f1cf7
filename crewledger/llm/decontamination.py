"""Detect benchmark text in documents to keep evaluation data out of the training corpus."""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from crewledger.llm.arrays import coverage_mask, to_list_array
from crewledger.llm.frames import attach_lookup, map_texts, text_fingerprint
from crewledger.llm.wu_manber import Matcher, Words
from crewledger.sources.scratch import materialize, materialize_with_size

_MATCH_COLUMNS = ("hit_words", "items")


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shard_bytes: int = 64 * 1024**2
) -> DataFrame:
    """Flag the words in ``text`` that match a window from ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or all words of a shorter item. Words are
    sequences of ASCII letters, digits and non-ASCII characters. Matching ignores ASCII case.

    Adds ``n_words``; ``hit_words``, the zero-based positions of matched words; and ``items``, the
    sorted string IDs of matched items. Null texts in either input have no words. An item with a
    null ID still flags words but is not listed, and duplicate items count once.

    The windows are broadcast to avoid shuffling the corpus. If their measured size exceeds
    ``shard_bytes``, they are split into shards of about that size, with one corpus scan per shard.
    """
    windows, size_bytes = materialize_with_size(
        _build_benchmark_windows(benchmark, window)
    )
    n_shards = max(1, math.ceil(size_bytes / shard_bytes))
    shard_id = pmod(xxhash64("pattern"), n_shards)
    *prior_shards, last_shard = [windows.filter(shard_id == i) for i in range(n_shards)]
    if not prior_shards:
        return _scan_documents(docs, last_shard)

    joined, matches_col = attach_lookup(
        docs, _aggregate_matches_by_text(docs, prior_shards), text_fingerprint()
    )
    merged_columns = {
        name: sort_array(array_union(name, coalesce(col(matches_col)[name], array())))
        for name in _MATCH_COLUMNS
    }
    return (
        _scan_documents(joined, last_shard)
        .withColumns(merged_columns)
        .drop(matches_col)
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which ``find_benchmark_text`` finds no match."""
    wrapped_docs = docs.select(struct("*").alias("row"), "text")
    flagged = find_benchmark_text(wrapped_docs, benchmark, **options)
    return flagged.filter(size("hit_words") == 0).select("row.*")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct window's ``pattern``, ``length`` and the ``items`` containing it."""

    def extract_windows(column: pa.Array) -> Sequence[pa.Array | np.ndarray]:
        words = Words(column)
        lengths = np.minimum(np.diff(words.offsets), window)
        patterns = [
            words.spell(np.arange(start, end - length + 1), length) if length else []
            for start, end, length in zip(words.offsets, words.offsets[1:], lengths)
        ]
        return [pa.array(patterns, pa.list_(pa.binary())), lengths]

    items = benchmark.select(col("item_id").cast("string"), "text")
    with_patterns = map_texts(
        items, extract_windows, "patterns array<binary>, length long"
    )
    exploded = with_patterns.select(
        explode("patterns").alias("pattern"), "length", "item_id"
    )
    return exploded.groupBy("pattern", "length").agg(
        collect_set("item_id").alias("items")
    )


def _scan_documents(docs: DataFrame, windows: DataFrame) -> DataFrame:
    # Build one matcher per length, since a matcher's shortest pattern caps its shift distance.
    table = windows.toArrow()
    matchers = []
    for length in table["length"].unique().to_pylist():
        length_group = table.filter(pc.field("length") == length)
        matcher = Matcher(length_group["pattern"].combine_chunks(), length)
        matchers.append((matcher, length_group["items"].combine_chunks()))
    matchers_bc = docs.sparkSession.sparkContext.broadcast(matchers)
    schema = "n_words long, hit_words array<int>, items array<string>"
    return map_texts(
        docs, lambda texts: _find_matches(Words(texts), matchers_bc.value), schema
    )


def _find_matches(
    words: Words, matchers: list[tuple[Matcher, pa.Array]]
) -> Sequence[pa.Array]:
    is_hit = np.zeros(len(words), bool)
    matched_items = [set() for _ in words.offsets[1:]]
    for matcher, items in matchers:
        starts, pattern_ids = matcher.find(words)
        is_hit |= coverage_mask(starts, starts + matcher.length, len(words))
        text_ids, pattern_ids = np.unique([words.owners[starts], pattern_ids], axis=1)
        for text_id, item_ids in zip(text_ids, items.take(pattern_ids).to_pylist()):
            matched_items[text_id].update(item_ids)

    hits = np.flatnonzero(is_hit)
    text_ids = words.owners[hits]
    return [
        np.diff(words.offsets),
        to_list_array(hits - words.offsets[text_ids], text_ids, len(matched_items)),
        pa.array(map(sorted, matched_items), pa.list_(pa.string())),
    ]


def _aggregate_matches_by_text(docs: DataFrame, shards: list[DataFrame]) -> DataFrame:
    keyed = docs.select(text_fingerprint().alias("content"), "text")
    shard_matches = []
    for shard in shards:
        matches = _scan_documents(keyed, shard).filter(size("hit_words") > 0)
        shard_matches.append(
            materialize(matches.select("content", *_MATCH_COLUMNS).distinct())
        )
    agg_exprs = [flatten(collect_list(name)).alias(name) for name in _MATCH_COLUMNS]
    return (
        reduce(DataFrame.union, shard_matches)
        .groupBy("content")
        .agg(struct(*agg_exprs))
    )
