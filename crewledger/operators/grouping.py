"""Grouping with case- and accent-insensitive text keys."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, try_divide
from pyspark.sql.types import StringType

from crewledger.functions.columns import ColumnOrName, digest
from crewledger.functions.text import fold

Measures = Mapping[str, ColumnOrName]

_NO_MEASURES: Measures = MappingProxyType({})


def text_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Return the names of the string columns among ``columns`` (all columns by default)."""
    names = df.columns if columns is None else columns
    return [name for name in names if isinstance(df.schema[name].dataType, StringType)]


def with_match_keys(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with a folded ``<column>_key`` per text column, and the match key names."""
    text_cols = text_columns(df, columns)
    keyed = df.withColumns({f"{name}_key": fold(name) for name in text_cols})
    return keyed, [f"{name}_key" if name in text_cols else name for name in columns]


def with_match_digest(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Like ``with_match_keys``, but add a ``digest`` of the keys to avoid shuffling text twice."""
    keyed, keys = with_match_keys(df, columns)
    digest_cols = digest(keys)
    return keyed.withColumns(digest_cols).select(*df.columns, *digest_cols), list(
        digest_cols
    )


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    *,
    count: str | None = None,
    sums: Measures = _NO_MEASURES,
    means: Measures = _NO_MEASURES,
    minima: Measures = _NO_MEASURES,
    maxima: Measures = _NO_MEASURES,
) -> DataFrame:
    """Group by ``columns``, at least one of which must be text, and compute the named measures.

    A text column holds the bytewise smallest spelling in its group, and ``<column>_key`` holds
    the folded form. ``count`` names the row count column. Rows are pre-aggregated by exact
    spelling, so strings are folded and compared once per spelling rather than once per row.
    """
    measures = [(count or "_rows", F.sum, lit(1))]
    for agg_func, values in (
        (F.sum, sums),
        (F.sum, means),
        (F.min, minima),
        (F.max, maxima),
    ):
        measures += [(name, agg_func, value) for name, value in values.items()]
    count_cols = {name: f"_{name}_count" for name in means}
    measures += [
        (count_cols[name], F.sum, isnotnull(means[name]).cast("int")) for name in means
    ]

    pre_aggregated = df.groupBy(*columns).agg(
        *[agg_func(value).alias(name) for name, agg_func, value in measures]
    )
    keyed, keys = with_match_keys(pre_aggregated, columns)
    groups = keyed.groupBy(*keys).agg(
        *[F.min(name).alias(name) for name in text_columns(df, columns)],
        *[agg_func(name).alias(name) for name, agg_func, _ in measures],
    )
    averaged = groups.withColumns(
        {name: try_divide(name, count_cols[name]) for name in means}
    )
    return averaged.drop("_rows", *count_cols.values())
