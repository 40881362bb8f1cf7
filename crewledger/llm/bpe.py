"""Byte-level BPE encoding and decoding, run as SQL on embedded DuckDB within each Spark task."""

import base64
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate, chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from crewledger.llm.arrays import sizes_to_offsets, offsets_to_group_ids, pack, unpack
from crewledger.llm.frames import map_texts
from crewledger.llm.segments import (
    SEGMENT_SLICE_SIZE,
    SegmentCache,
    concat_segments,
    valid_text,
    find_word_ends,
)

# The published pre-tokenization regex that splits text into words for byte-level rank files.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row holds a token, its byte range and the next token. Each iteration merges every word's
# leftmost lowest-rank pair: the left row is dropped, the right row becomes the merged token, and
# the preceding row's next token is updated. A word is done when no mergeable pair remains.
MERGE_UNTIL_FIXPOINT = """
WITH RECURSIVE state(word, start, stop, token, following, done) AS (
    SELECT word, start, start + 1, token, following, false FROM byte_tokens
    UNION ALL (
        WITH best AS (
            SELECT word, min(rank) AS rank,
                   arg_min(start, (rank::BIGINT << 32) + start) AS start,
                   arg_min(stop, (rank::BIGINT << 32) + start) AS stop
            FROM state JOIN merges USING (token, following)
            WHERE NOT done
            GROUP BY word
        )
        SELECT word,
               if(state.start = best.stop, best.start, state.start),
               state.stop,
               if(state.start = best.stop, best.rank, token),
               if(state.stop = best.start, best.rank, following),
               best.rank IS NULL
        FROM state LEFT JOIN best USING (word)
        WHERE NOT done AND state.start IS DISTINCT FROM best.start
    )
)
SELECT word, token FROM state WHERE done ORDER BY start
"""

JOIN_TOKEN_BYTES = """
SELECT unhex(string_agg(digits, '' ORDER BY place)) AS content
FROM word_tokens JOIN vocabulary USING (rank)
GROUP BY word
ORDER BY word
"""

CREATE_MERGE_TABLE = """
CREATE TABLE vocabulary AS SELECT rank, hex(content) AS digits FROM ranks;
CREATE TABLE merges AS
SELECT head.rank AS token, tail.rank AS following, cuts.rank
FROM (SELECT *, unnest(range(2, length(digits), 2)) AS cut FROM vocabulary) AS cuts
JOIN vocabulary AS head ON head.digits = cuts.digits[:cut]
JOIN vocabulary AS tail ON tail.digits = cuts.digits[cut + 1:];
"""

# The merge query is quadratic in word length, so long words are encoded in overlapping windows.
_WINDOW_STEP, _WINDOW_OVERLAP = 128, 32
_WINDOW_BYTES = _WINDOW_STEP + _WINDOW_OVERLAP

_DECODER_CACHE_BYTES = 8 * 1024 * 1024


def encode(docs: DataFrame, rank_file: Path) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column using a tiktoken rank file on the driver.

    There are no special tokens, and null or empty text yields an empty array. Requires no shuffle.
    """
    codec = _broadcast_codec(docs, rank_file)
    return map_texts(
        docs,
        lambda texts: [codec.value.encode(texts)],
        "ids array<int>",
        [valid_text()],
        SEGMENT_SLICE_SIZE,
    )


def decode(docs: DataFrame, rank_file: Path) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. A null array decodes to empty bytes.

    The output is binary because a token may end mid-character. Unknown IDs raise an error.
    """
    codec = _broadcast_codec(docs, rank_file)
    return map_texts(
        docs, lambda ids: [codec.value.decode(ids)], "decoded binary", ["ids"]
    )


def encode_and_decode(docs: DataFrame, rank_file: Path) -> DataFrame:
    """Encode and then decode in the same worker, for round-trip validation of a corpus."""
    codec = _broadcast_codec(docs, rank_file)

    def round_trip(texts: pa.Array) -> Sequence[pa.Array]:
        ids = codec.value.encode(texts)
        return [ids, codec.value.decode(ids)]

    schema = "ids array<int>, decoded binary"
    return map_texts(docs, round_trip, schema, [valid_text()], SEGMENT_SLICE_SIZE)


def _broadcast_codec(docs: DataFrame, rank_file: Path) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(Codec(rank_file))


class Codec:
    """BPE encoder and decoder backed by an in-memory database, created lazily on each worker."""

    def __init__(self, rank_file: Path):
        fields = Path(rank_file).read_bytes().split()
        ranks = dict(zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2])))
        self._contents = pa.array(list(ranks), pa.large_binary())
        self._ranks = np.fromiter(ranks.values(), np.int32)
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._opens_word = np.zeros(self._ranks.max() + 1, bool)
        self._opens_word[self._ranks] = [
            t[:1].isascii() and not t[:1].isalnum() for t in ranks
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        data, bounds = unpack(texts)
        split_points = find_word_ends(data, at_marks=True)
        ids, offsets = unpack(self._encoded.apply(data, bounds, split_points), np.int32)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids = id_lists.flatten().cast(pa.int32()).fill_null(-1).to_numpy()
        unknown_ids = ids[~np.isin(ids, self._ranks)]
        if len(unknown_ids):
            raise ValueError(f"the vocabulary has no id {unknown_ids[0]}")
        bounds = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return self._decoded.apply(ids, bounds, np.flatnonzero(self._opens_word[ids]))

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        matches = list(
            chain.from_iterable(map(SPLIT_PATTERN.findall, concat_segments(segments)))
        )
        words = pa.array(matches, pa.large_binary())
        first_word_indices = np.searchsorted(unpack(words)[1], unpack(segments)[1])
        distinct = words.dictionary_encode()
        ids, offsets = unpack(
            self._encode_words(distinct.dictionary).take(distinct.indices)
        )
        return pack(ids, offsets[first_word_indices])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode in-vocabulary words as one token, like tiktoken; apply BPE merges to the rest."""
        single_ids = pack(self._ranks, np.arange(len(self._ranks) + 1))
        encoded = single_ids.take(pc.index_in(words, value_set=self._contents))
        needs_merge = encoded.is_null().to_numpy(False)
        is_long = pc.binary_length(words).to_numpy() > _WINDOW_BYTES
        for length_mask, merge_fn in (~is_long, self._merge), (
            is_long,
            self._merge_long,
        ):
            mask = needs_merge & length_mask
            if mask.any():
                encoded = pc.replace_with_mask(
                    encoded, mask, merge_fn(words.filter(mask))
                )
        return encoded

    def _merge(self, words: pa.Array) -> pa.Array:
        data, bounds = unpack(words)
        tokens = self._byte_ranks[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[bounds[1:] - 1] = -1
        columns = {
            "word": offsets_to_group_ids(bounds).astype(np.int32),
            "start": np.arange(len(data), dtype=np.int32),
            "token": tokens,
            "following": next_tokens,
        }
        merged = self._query(MERGE_UNTIL_FIXPOINT, "byte_tokens", columns)
        offsets = np.searchsorted(merged["word"].to_numpy(), np.arange(len(words) + 1))
        return pack(merged["token"].to_numpy(), offsets)

    def _merge_long(self, words: pa.Array) -> pa.Array:
        words = words.to_pylist()
        windows = {
            word[start:stop] for word in words for start, stop in _window_ranges(word)
        }
        window_cache = self._merge_windows(list(windows))
        encoded = [
            np.array(self._splice(word, window_cache), np.int32).tobytes()
            for word in words
        ]
        return pa.array(encoded, pa.large_binary())

    def _merge_windows(self, windows: list[bytes]) -> dict[bytes, list[int]]:
        merged = self._merge(pa.array(windows, pa.large_binary())).to_pylist()
        return {
            text: np.frombuffer(ids, np.int32).tolist()
            for text, ids in zip(windows, merged)
        }

    def _splice(self, word: bytes, window_cache: dict[bytes, list[int]]) -> list[int]:
        """Splice the encodings of overlapping windows at a shared token with the same byte offset.

        The result is exact: a token sequence is the BPE encoding of its text iff the same holds
        for every adjacent pair. If no token is shared, the window is retried from an earlier offset.
        """
        tokens: list[tuple[int, int]] = []
        for start, stop in _window_ranges(word):
            lookback = 1
            while True:
                window = word[start:stop]
                if window not in window_cache:
                    window_cache |= self._merge_windows([window])
                lengths = map(self._lengths.get, window_cache[window])
                new_tokens = list(
                    zip(accumulate(lengths, initial=start), window_cache[window])
                )
                tail = tokens[-len(window) :]
                overlap = set(new_tokens).intersection(tail)
                if overlap or start == 0:
                    break
                lookback *= 2
                start = tokens[max(len(tokens) - lookback, 0)][0]
            if start == 0:
                tokens = new_tokens
            else:
                anchor = min(overlap)
                tokens[tail.index(anchor) - len(tail) :] = new_tokens[
                    new_tokens.index(anchor) :
                ]
        return [token for _, token in tokens]

    def _decode_words(self, words: pa.Array) -> pa.Array:
        ids, bounds = unpack(words, np.int32)
        columns = {
            "word": offsets_to_group_ids(bounds),
            "place": np.arange(len(ids)),
            "rank": ids,
        }
        contents = self._query(JOIN_TOKEN_BYTES, "word_tokens", columns)["content"]
        return contents.combine_chunks().cast(pa.large_binary())

    def _query(
        self, sql: str, table_name: str, columns: dict[str, np.ndarray]
    ) -> pa.Table:
        self._database.register(table_name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        connection.register(
            "ranks", pa.table({"content": self._contents, "rank": self._ranks})
        )
        connection.execute("SET enable_progress_bar = false")
        connection.execute(CREATE_MERGE_TABLE)
        return connection

    @cached_property
    def _lengths(self) -> dict[int, int]:
        return dict(
            zip(self._ranks.tolist(), pc.binary_length(self._contents).to_pylist())
        )

    @cached_property
    def _encoded(self) -> SegmentCache:
        return SegmentCache(self._encode_segments)

    @cached_property
    def _decoded(self) -> SegmentCache:
        return SegmentCache(self._decode_words, _DECODER_CACHE_BYTES)


def _window_ranges(word: bytes) -> list[tuple[int, int]]:
    starts = range(0, len(word) - _WINDOW_OVERLAP, _WINDOW_STEP)
    return [(start, start + _WINDOW_BYTES) for start in starts]
