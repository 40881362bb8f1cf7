"""Quality rules: remove per-host boilerplate lines and reject documents with little text left."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from crewledger.llm.arrays import (
    coverage_mask,
    first_occurrence_mask,
    group_sums,
    hash_ranges,
    to_list_array,
    mix64,
    sizes_to_offsets,
    pack,
)
from crewledger.llm.frames import attach_lookup, map_texts, text_fingerprint
from crewledger.llm.texts import Spans, Texts
from crewledger.operators.joins import lookup
from crewledger.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_DIGITS_AS_ZERO = bytes.maketrans(string.digits.encode(), b"0" * 10)
_IGNORED_IN_LINES = (string.punctuation + string.whitespace.replace("\n", "")).encode()

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_REMOVAL_COLUMNS = ("n_lines_removed", "n_words_left")


def find_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    *,
    max_documents: int = 5,
    max_share: float = 0.0,
) -> DataFrame:
    """Return each ``document`` with the hashes of its ``lines`` that are frequent within its host.

    A line is frequent if it occurs in more than ``max_documents`` documents, regardless of host
    size. If ``max_share`` is set, it must also occur in more than that fraction of the host's
    documents. Exact duplicates count once, so repeated crawls do not make a document's own lines
    frequent. Line matching ignores ASCII case, whitespace and punctuation, and treats all digits
    as equal.

    Documents are keyed by a hash of host and text, and each list is bounded by the document's line
    count. Documents with a null host are grouped as one host.
    """
    keyed = docs.select(
        col(host).alias("host"), _document_key(host).alias("document"), "text"
    )
    hashed = (
        map_texts(keyed, _distinct_line_hashes, "lines array<long>")
        .drop("text")
        .distinct()
    )
    # Append a null sentinel line to every document; its count is the host's document count.
    line = explode(array_append("lines", lit(None).cast("long")))
    lines = materialize(hashed).select("host", "document", line.alias("line"))
    counts = lines.groupBy("host", "line").count()
    repeated = materialize(counts.filter(col("count") > max_documents))

    frequent = repeated.filter(isnotnull("line"))
    if max_share:
        host_sizes = repeated.filter(isnull("line")).select(
            "host", col("count").alias("size")
        )
        with_host_size = lookup(frequent, host_sizes, ["host"], nulls_match=True)
        frequent = with_host_size.filter(col("count") > max_share * col("size"))
    join_keys = ["host", "line"]
    matched = lookup(
        lines.dropna(subset="line"),
        frequent[join_keys],
        join_keys,
        "semi",
        nulls_match=True,
    )
    return matched.groupBy("document").agg(collect_list("line").alias("lines"))


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_left_percent: int = 30,
    **line_limits: float,
) -> DataFrame:
    """Remove the lines found by ``find_frequent_lines`` from ``text`` and add a ``kept`` flag.

    These metrics are computed on the original text. A null text scores 0 on each and stays null:

    - ``n_words``, the words split on ASCII whitespace, and ``word_chars``, their code points;
    - ``n_symbols``, the characters in ``SYMBOLS``;
    - ``n_dup_lines``, the non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the words covered by 8-grams that occur more than once.

    ``base_failed`` flags texts with fewer than ``min_words`` words or over ``max_repeat_percent``
    of them in repeated 8-grams. Other texts are kept unless, after removing ``n_lines_removed``
    lines, ``n_words_left`` is below ``min_words`` or below ``min_left_percent`` of ``n_words``.
    """
    joined, lines_col = attach_lookup(
        docs, find_frequent_lines(docs, host, **line_limits), _document_key(host)
    )
    schema = ", ".join(
        [
            "text string",
            *[f"{name} long" for name in _METRIC_COLUMNS + _REMOVAL_COLUMNS],
        ]
    )
    with_metrics = map_texts(
        joined, _measure_and_strip, schema, ["text", lines_col]
    ).drop(lines_col)

    n_words = col("n_words")
    n_words_left = col("n_words_left")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    too_short = (n_words_left < min_words) | (
        100 * n_words_left < min_left_percent * n_words
    )
    return with_metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & ~too_short}
    )


def _document_key(host: str) -> Column:
    return xxhash64(col(host), text_fingerprint())


def _hash_normalised_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each normalised line and a mask of those that are non-empty."""
    data = texts.data.lower().translate(_DIGITS_AS_ZERO, _IGNORED_IN_LINES)
    normalised = Texts(data, np.array([0, len(data)]))
    starts, ends, _ = normalised.lines()
    return normalised.hash(starts, ends), ends > starts


def _distinct_line_hashes(column: pa.Array) -> Sequence[pa.Array]:
    texts = Texts.of(column)
    text_ids = texts.lines().owners
    hashes, has_content = _hash_normalised_lines(texts)
    keep_mask = has_content & first_occurrence_mask(hashes, text_ids)
    return [
        to_list_array(hashes[keep_mask].view(np.int64), text_ids[keep_mask], len(texts))
    ]


def _measure_and_strip(
    column: pa.Array, frequent: pa.Array
) -> Sequence[pa.Array | np.ndarray]:
    texts = Texts.of(column)
    words, lines = texts.words(), texts.lines()
    words_per_line = np.searchsorted(words.starts, lines.ends)
    words_per_line = np.diff(words_per_line, prepend=0)

    def count_by_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), texts.bounds))

    continuation_bytes = count_by_text(texts.codes & 0xC0 == 0x80)
    is_duplicate = ~first_occurrence_mask(
        texts.hash(lines.starts, lines.ends), lines.owners
    )

    frequent_hashes = frequent.flatten().to_numpy().view(np.uint64)
    salted_hashes = frequent_hashes + mix64(pc.list_parent_indices(frequent).to_numpy())
    is_removed = _is_in(
        _hash_normalised_lines(texts)[0] + mix64(lines.owners), salted_hashes
    )
    return [
        pc.if_else(column.is_valid(), _keep_lines(texts, lines, ~is_removed), None),
        np.diff(words.offsets),
        group_sums(words.ends - words.starts, words.offsets) - continuation_bytes,
        count_by_text(texts.translate(_IS_SYMBOL).codes.view(bool)),
        group_sums(is_duplicate & (words_per_line > 0), lines.offsets),
        _count_repeat_words(texts, words),
        group_sums(is_removed, lines.offsets),
        group_sums(words_per_line * ~is_removed, lines.offsets),
    ]


def _count_repeat_words(texts: Texts, words: Spans) -> np.ndarray:
    text_ids = words.owners
    width = REPEAT_WINDOW_WORDS
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + width <= words.offsets[text_ids + 1]
    )
    hashes = hash_ranges(texts.hash(words.starts, words.ends), starts, starts + width)
    hashes += mix64(np.arange(len(texts)))[text_ids[starts]]
    sorted_hashes = np.sort(hashes)
    repeats = starts[
        _is_in(hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    ]
    return group_sums(
        coverage_mask(repeats, repeats + width, len(text_ids)), words.offsets
    )


def _is_in(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    return pc.is_in(values, value_set=pa.array(members)).to_numpy(False)


def _keep_lines(texts: Texts, lines: Spans, keep_mask: np.ndarray) -> pa.Array:
    sizes = lines.ends - lines.starts + 1
    offsets = sizes_to_offsets(sizes * keep_mask)[lines.offsets]
    terminated = pack(texts.codes[np.repeat(keep_mask, sizes)], offsets)
    return pc.binary_replace_slice(terminated, -1, offsets[-1], b"").view(
        pa.large_string()
    )
