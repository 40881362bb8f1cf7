"""Word-level multi-pattern search (Wu and Manber, 1994), vectorized over many cursors."""

import numpy as np
import pyarrow as pa

from crewledger.llm.arrays import expand_groups
from crewledger.llm.texts import Texts

_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 96
_HIGH_HALF = np.uint64(0xFFFFFFFF00000000)

_WORD_BYTES_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class Words:
    """Texts tokenized into words, with ASCII letters lowercased and one space after each word.

    A word is a run of ASCII letters, digits and non-ASCII characters.
    """

    def __init__(self, column: pa.Array):
        normalized = Texts.of(column).translate(_WORD_BYTES_ONLY)
        words = normalized.words()
        keep_mask = normalized.codes != ord(" ")
        keep_mask[words.ends] = True
        data = normalized.codes[keep_mask].tobytes()
        self.offsets = words.offsets
        self.owners = words.owners
        self._joined = Texts(data, np.array([0, len(data)]))
        self._starts = np.append(0, np.cumsum(words.ends - words.starts + 1))

    def __len__(self) -> int:
        return len(self.owners)

    def hash(self, starts: np.ndarray, count: int) -> np.ndarray:
        """Hash the n-gram of ``count`` words at each word index in ``starts``."""
        return self._joined.hash(self._starts[starts], self._starts[starts + count])

    def spell(self, starts: np.ndarray, count: int) -> list[bytes]:
        """Return the space-separated n-gram of ``count`` words at each word index in ``starts``."""
        ranges = zip(
            self._starts[starts].tolist(), self._starts[starts + count].tolist()
        )
        return [self._joined.data[start : end - 1] for start, end in ranges]


class Matcher:
    """Finds patterns of ``length`` words each, which must be normalized as in ``Words``."""

    def __init__(self, patterns: pa.Array, length: int):
        self.length = length
        self._patterns = patterns.cast(pa.large_binary())
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        words = Words(patterns)
        starts = words.offsets[:-1]

        # Shift table: how far a window may advance given its last block. Later offsets shift less.
        prefix_len = length - self._block
        self._shifts = np.full(
            2 ** (32 * len(patterns)).bit_length(), prefix_len + 1, np.uint16
        )
        for offset in range(prefix_len + 1):
            self._shifts[self._slots(words, starts + offset)] = prefix_len - offset

        keys = self._bucket_keys(words, starts)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and pattern index of every match, including overlaps."""
        starts = self._unskippable(words)
        starts = starts[words.owners[starts] == words.owners[starts + self.length - 1]]
        keys = self._bucket_keys(words, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        windows, offsets = expand_groups(
            np.searchsorted(self._keys, keys, "right") - bucket_starts
        )
        starts = starts[windows]
        pattern_ids = self._by_key[bucket_starts[windows] + offsets]

        pairs = zip(
            words.spell(starts, self.length),
            self._patterns.take(pattern_ids).to_pylist(),
        )
        is_match = np.array(
            [candidate == pattern for candidate, pattern in pairs], bool
        )
        return starts[is_match], pattern_ids[is_match]

    def _unskippable(self, words: Words) -> np.ndarray:
        """Return the starts of windows with a shift of 0. Each cursor scans its own word range."""
        n_windows = len(words) - self.length + 1
        cursors = np.arange(0, n_windows, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slots(words, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _slots(self, words: Words, starts: np.ndarray) -> np.ndarray:
        return words.hash(starts, self._block).view(np.int64) & (len(self._shifts) - 1)

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket by the last block's hash and sort by prefix hash within it."""
        prefix_len = self.length - self._block
        suffixes = words.hash(starts + prefix_len, self._block)
        prefixes = words.hash(starts, prefix_len)
        return suffixes & _HIGH_HALF | prefixes & ~_HIGH_HALF
