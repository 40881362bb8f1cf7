"""A batch of texts in one byte buffer, for vectorised word splitting and hashing with NumPy."""

from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewledger.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_groups,
    mix64,
    sizes_to_offsets,
    offsets_to_group_ids,
    unpack,
)

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in ``Texts``. Text i's spans are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return offsets_to_group_ids(self.offsets)


class Texts:
    """UTF-8 texts at byte offsets ``bounds``, newline-terminated so no word spans two texts."""

    def __init__(self, data: bytes, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds

    @classmethod
    def of(cls, values: pa.Array) -> Self:
        """Build a batch from an Arrow string or binary array, treating nulls as empty."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        data, bounds = unpack(pc.binary_join_element_wise(values, empty, newline))
        return cls(data.tobytes(), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def codes(self) -> np.ndarray:
        """A uint8 view of the buffer."""
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> Self:
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.bounds)

    def translate(self, table: bytes) -> Self:
        """Return the texts with each byte replaced by its entry in ``table``."""
        return Texts(self.data.translate(table), self.bounds)

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        in_word = np.frombuffer(self.data.translate(_NOT_SPACE), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return self._spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        """Return the spans of lines, excluding newlines. An empty text has one line."""
        ends = np.flatnonzero(self.codes == ord("\n"))
        return self._spans(np.append(0, ends + 1)[:-1], ends)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading it in 8-byte blocks."""
        lengths = ends - starts
        hashes = mix64(
            self._read(starts, lengths) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_spans] - 1) // 8
        span_ids, block_indices = expand_groups(n_tail_blocks)
        offsets = 8 * (block_indices + 1)
        blocks = self._read(
            starts[long_spans][span_ids] + offsets,
            lengths[long_spans][span_ids] - offsets,
        )
        tail_hashes = np.add.reduceat(
            mix64(blocks ^ mix64(block_indices)), sizes_to_offsets(n_tail_blocks)[:-1]
        )
        hashes[long_spans] = mix64(hashes[long_spans] + tail_hashes)
        return hashes

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._limbs[starts] & _LOW_BYTES[np.minimum(lengths, 8)]

    @cached_property
    def _limbs(self) -> np.ndarray:
        """A sliding window of the eight bytes at each offset, as little-endian uint64."""
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))
