"""Substring deduplication: remove sentence spans that occur earlier in the corpus."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from crewledger.llm.arrays import first_occurrence_mask, hash_ranges, to_list_array
from crewledger.llm.frames import attach_lookup, map_texts
from crewledger.llm.texts import Spans, Texts
from crewledger.operators.joins import KeyedTable
from crewledger.sources.scratch import materialize

_IS_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSER = np.isin(np.arange(256), list(b"\"')]"))
_MAX_ID = 2**63 - 1

_SPANS_SCHEMA = "spans array<struct<hash: long, start: int, stop: int, again: boolean>>"
_RESULT_SCHEMA = (
    "text string, n_removed_chars long, removed array<struct<start: int, end: int>>"
)


@dataclass(frozen=True)
class SpanRule:
    """Minimum span size: ``sentences`` sentences and ``min_words`` words, or ``enough_words`` words.

    This avoids chance matches on a few short sentences while still catching two long ones.
    """

    sentences: int = 3
    min_words: int = 16
    enough_words: int = 24

    def shortest_runs(self, boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest qualifying spans that start and that end at each sentence.

        ``boundaries`` holds the word offsets between sentences, and a span is a pair of indices
        into it. Together, these spans cover every longer span.
        """
        last = len(boundaries) - 1
        indices = np.arange(len(boundaries))
        starts = np.append(indices, last - self._reach(-boundaries[::-1]))
        stops = np.append(self._reach(boundaries), last - indices)
        valid = (starts >= 0) & (stops <= last)
        return np.divmod(
            np.unique(starts[valid] * len(boundaries) + stops[valid]), len(boundaries)
        )

    def _reach(self, boundaries: np.ndarray) -> np.ndarray:
        sentence_stops = np.arange(len(boundaries)) + self.sentences
        default_stops = np.maximum(
            sentence_stops, np.searchsorted(boundaries, boundaries + self.min_words)
        )
        return np.minimum(
            default_stops, np.searchsorted(boundaries, boundaries + self.enough_words)
        )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove from ``text`` every sentence in a span that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position within a text. Rows sharing
    an id are not deduplicated against each other. A sentence ends at a line end or a word ending
    in ``.``, ``!`` or ``?``. Spans are matched by 64-bit hash, ignoring ASCII case and spacing.

    Adds ``n_removed_chars`` and ``removed``, the code point ranges removed from the original. Null
    texts stay null. Only hashes and offsets are shuffled to find duplicates. A hot key, such as a
    passage in a third of the corpus, is combined before the first shuffle and broadcast in the
    second.
    """
    row_key = xxhash64("doc_id", "text")
    sort_key = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    keyed = docs.select(row_key.alias("row"), sort_key.alias("order"), "text")
    hashed = map_texts(keyed, lambda texts: _hash_spans(texts, rule), _SPANS_SCHEMA)
    spans = materialize(hashed.select("row", "order", inline("spans")))

    first_in_text = spans.filter(~col("again"))
    first = F.min("order").alias("first")
    last = F.max("order").alias("last")
    order_bounds = first_in_text.groupBy("hash").agg(first, last)
    first_occurrences = materialize(
        order_bounds.filter(col("first") < col("last")).drop("last")
    )
    shared_spans = KeyedTable(first_occurrences, ["hash"]).onto(first_in_text, "inner")
    duplicates = shared_spans.filter(col("order") > col("first")).drop("first")

    joined, ranges_col = attach_lookup(
        docs, _merge_ranges(duplicates.unionByName(spans.filter("again"))), row_key
    )
    return map_texts(
        joined, _remove_ranges_batch, _RESULT_SCHEMA, ["text", ranges_col]
    ).drop(ranges_col)


def _find_sentence_boundaries(texts: Texts, words: Spans) -> np.ndarray:
    last = texts.codes[words.ends - 1]
    second_last = texts.codes[words.ends - 2]
    is_boundary = np.append(
        True, _IS_TERMINATOR[last] | _IS_CLOSER[last] & _IS_TERMINATOR[second_last]
    )
    is_boundary[np.searchsorted(words.starts, texts.lines().ends)] = True
    return np.flatnonzero(is_boundary)


def _hash_spans(column: pa.Array, rule: SpanRule) -> Sequence[pa.Array]:
    """Hash each text's spans. Byte ranges include trailing whitespace so adjacent spans merge."""
    texts = Texts.of(column).lower()
    words = texts.words()
    boundaries = _find_sentence_boundaries(texts, words)
    starts, ends = (boundaries[indices] for indices in rule.shortest_runs(boundaries))
    text_ids = words.owners[starts]
    within_text = ends <= words.offsets[text_ids + 1]
    starts = starts[within_text]
    ends = ends[within_text]
    text_ids = text_ids[within_text]

    hashes = hash_ranges(texts.hash(words.starts, words.ends), starts, ends)
    byte_stops = np.minimum(
        np.append(words.starts, len(texts.data))[ends], texts.bounds[text_ids + 1] - 1
    )
    fields = {
        "hash": hashes.view(np.int64),
        "start": words.starts[starts] - texts.bounds[text_ids],
        "stop": byte_stops - texts.bounds[text_ids],
        "again": ~first_occurrence_mask(hashes, text_ids),
    }
    return [
        to_list_array(pa.record_batch(fields).to_struct_array(), text_ids, len(texts))
    ]


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent ranges into one sorted array of disjoint ranges per row."""
    window = Window.partitionBy("row").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    longest = ranges.groupBy("row", "start").agg(F.max("stop").alias("stop"))
    flagged = longest.withColumn("after_gap", col("start") > prev_max_stop)
    numbered = flagged.withColumn("stretch", count_if("after_gap").over(window))
    merged_range = struct(F.min("start").alias("start"), F.max("stop").alias("stop"))
    merged = numbered.groupBy("row", "stretch").agg(merged_range.alias("cut"))
    return merged.groupBy("row").agg(sort_array(collect_list("cut")))


def _remove_ranges_batch(column: pa.Array, cuts: pa.Array) -> Sequence[pa.Array]:
    pairs = zip(column.cast(pa.large_binary()).to_pylist(), cuts.to_pylist())
    texts, removed = zip(
        *[
            _remove_ranges(text, ranges) if ranges else (text, [])
            for text, ranges in pairs
        ]
    )
    return [
        pa.array(texts, pa.binary()).view(pa.string()),
        np.array([sum(end - start for start, end in ranges) for ranges in removed]),
        pa.array(
            removed, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        ),
    ]


def _remove_ranges(
    text: bytes, ranges: list[dict]
) -> tuple[bytes, list[tuple[int, int]]]:
    """Return the remaining text, with lines still separated, and the removed code point ranges."""
    segments, removed = [], []
    byte_offset = char_offset = 0
    for span in ranges:
        retained = text[byte_offset : span["start"]]
        deleted = text[span["start"] : span["stop"]]
        start = char_offset + len(retained.decode(errors="replace"))
        byte_offset = span["stop"]
        char_offset = start + len(deleted.decode(errors="replace"))
        removed.append((start, char_offset))
        if byte_offset == len(text):
            retained = retained.rstrip()
        elif b"\n" in deleted and retained.endswith(b" "):
            retained = retained.rstrip(b" ") + b"\n"
        segments.append(retained)
    return b"".join([*segments, text[byte_offset:]]), removed
