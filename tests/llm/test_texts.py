"""Test the array helpers against their pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger.llm.arrays import (
    coverage_mask,
    hash_ranges,
    mix64,
    sizes_to_offsets,
    pack,
    iter_group_slices,
    unpack,
)
from crewledger.llm.segments import SegmentCache, find_word_ends
from crewledger.llm.texts import Texts

TEXTS = st.lists(st.none() | st.text("ab é\n\t\x00", max_size=30), max_size=6)
property_test_settings = settings(deadline=None, database=None)


def extract_spans(texts: Texts, spans) -> list[list[bytes]]:
    span_bytes = [texts.data[start:end] for start, end in zip(spans.starts, spans.ends)]
    return [
        span_bytes[start:end] for start, end in zip(spans.offsets, spans.offsets[1:])
    ]


@property_test_settings
@given(TEXTS)
def test_words_and_lines_match_python_split(values):
    texts = Texts.of(pa.array(["skipped", *values], pa.string())[1:])
    encoded_texts = [(value or "").encode() for value in values]
    assert extract_spans(texts, texts.words()) == [
        text.split() for text in encoded_texts
    ]
    assert extract_spans(texts, texts.lines()) == [
        text.split(b"\n") for text in encoded_texts
    ]


@property_test_settings
@given(st.text("a\x00b", max_size=40))
def test_hashes_match_iff_byte_ranges_are_equal(value):
    texts = Texts.of(pa.array([value]))
    starts, ends = np.triu_indices(len(value) + 1)
    pairs = {(value[s:e], h) for s, e, h in zip(starts, ends, texts.hash(starts, ends))}
    assert len(pairs) == len({text for text, _ in pairs}) == len({h for _, h in pairs})


@property_test_settings
@given(st.lists(st.integers(0, 2), max_size=20))
def test_hashes_match_iff_ngrams_are_equal(values):
    starts, ends = np.triu_indices(len(values) + 1)
    hashes = hash_ranges(mix64(np.array(values, np.int64)), starts, ends)
    pairs = {(tuple(values[s:e]), h) for s, e, h in zip(starts, ends, hashes)}
    assert (
        len(pairs) == len({ngram for ngram, _ in pairs}) == len({h for _, h in pairs})
    )


def test_slices_cover_every_group_exactly_once():
    assert list(
        iter_group_slices(sizes_to_offsets(np.array([4, 4, 0, 50, 1, 1])), 8)
    ) == [(0, 2), (2, 4), (4, 6)]
    assert list(iter_group_slices(sizes_to_offsets(np.array([], int)), 8)) == []


def test_coverage_mask_is_union_of_overlapping_ranges():
    mask = coverage_mask(np.array([1, 2, 6]), np.array([4, 3, 7]), 7)
    assert np.flatnonzero(mask).tolist() == [1, 2, 3, 6]


def test_cache_eviction_does_not_change_results():
    cache_misses = []

    def uppercase_segments(segments: pa.Array) -> pa.Array:
        cache_misses.extend(segments.to_pylist())
        return pa.array(
            [segment.upper() for segment in segments.to_pylist()], pa.large_binary()
        )

    cache = SegmentCache(uppercase_segments, max_bytes=1)
    for text in ("a b b c", "a b d", "", "a c"):
        data, offsets = unpack(pa.array([text, None]))
        results = cache.apply(data, offsets, find_word_ends(data))
        assert results.to_pylist() == [text.upper().encode(), b""]
        assert pack(data, offsets).to_pylist() == [text.encode(), b""]
    assert cache_misses == [b"a", b" b", b" c", b" d", b"a", b" c"]
