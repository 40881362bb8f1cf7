"""Text segmentation and caching to avoid tokenising repeated words.

Byte-level BPE never merges across a word boundary, and most words in a corpus are repeats. Texts
are therefore split into segments, each a word with its leading whitespace, and only segments
missing from the worker's cache are encoded.
"""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from crewledger.llm.arrays import pack, release_unused_memory, unpack

# Larger slices, batches and caches are somewhat faster, but these keep a worker under 250 MB.
SEGMENT_SLICE_SIZE = 1024 * 1024
_SEGMENTS_PER_CALL = 8_000
_CACHE_BYTES = 28 * 1024 * 1024

_CACHE_SCHEMA = pa.schema({"segment": pa.large_binary(), "answer": pa.large_binary()})
_SEGMENTS_PER_TEXT = 100

_OTHER, _SPACE, _LETTER, _MARK = range(4)
_CHAR_CLASSES = {
    **dict.fromkeys(string.whitespace, _SPACE),
    **dict.fromkeys(string.ascii_letters + string.digits, _LETTER),
    **dict.fromkeys(string.punctuation, _MARK),
}
_BYTE_CLASSES = bytes(_CHAR_CLASSES.get(chr(byte), _OTHER) for byte in range(256))
_MULTIBYTE_SPACES = [
    chr(code).encode() for code in range(0x80, 0x3001) if chr(code).isspace()
]
_ENDS_MULTIBYTE_SPACE = np.isin(
    np.arange(2**16), [int.from_bytes(space[-2:]) for space in _MULTIBYTE_SPACES]
)


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def find_word_ends(data: np.ndarray, at_marks: bool = False) -> np.ndarray:
    """Return byte offsets that no token spans: ASCII whitespace after a non-whitespace character.

    With ``at_marks``, also include ASCII punctuation after a letter or digit. This is only safe
    when there are no special tokens.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_end = (after == _SPACE) & (before != _SPACE)
    if at_marks:
        is_end |= (after == _MARK) & (before == _LETTER)
    ends = np.flatnonzero(is_end) + 1
    last_two_bytes = (
        data[np.maximum(ends - 2, 0)].astype(np.int32) * 256 + data[ends - 1]
    )
    return ends[~_ENDS_MULTIBYTE_SPACE[last_two_bytes]]


def concat_segments(segments: pa.Array) -> list[str]:
    """Concatenate segments to reduce tokenizer calls, preserving word boundaries."""
    data, offsets = unpack(segments)
    is_split = ~np.isin(offsets, find_word_ends(data), kind="table")
    is_split[::_SEGMENTS_PER_TEXT] = True
    return pack(data, offsets[is_split]).cast(pa.large_string()).to_pylist()


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8("text")


class SegmentCache:
    """Applies an expensive function to binary segments and caches recent results."""

    def __init__(
        self, convert: Callable[[pa.Array], pa.Array], max_bytes: int = _CACHE_BYTES
    ):
        self._convert = convert
        self._max_bytes = max_bytes
        self._known = _CACHE_SCHEMA.empty_table()

    def apply(
        self, data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
    ) -> pa.Array:
        """Split a ragged array at ``split_points`` and concatenate segment results per group."""
        release_unused_memory()
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[split_points] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pack(data, boundaries).dictionary_encode()
        results, result_offsets = unpack(
            self._answers(segments.dictionary).take(segments.indices)
        )
        return pack(results, result_offsets[np.searchsorted(boundaries, offsets)])

    def _answers(self, segments: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["segment"], value_set=segments)
        cached = self._known.filter(indices.is_valid())
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(segments)), hits)

        index_batches = np.split(
            misses, range(_SEGMENTS_PER_CALL, len(misses), _SEGMENTS_PER_CALL)
        )
        batches = [segments.take(rows) for rows in index_batches if len(rows)]
        computed = [
            pa.table([batch, self._convert(batch)], self._known.column_names)
            for batch in batches
        ]
        retained = (
            self._known
            if self._known.nbytes < self._max_bytes
            else cached.combine_chunks()
        )
        self._known = pa.concat_tables([retained, *computed])

        results = pa.concat_tables([cached, *computed])["answer"].combine_chunks()
        return results.take(np.argsort(np.concatenate([hits, misses])))
