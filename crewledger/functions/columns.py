"""General-purpose column helpers."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Coalesce ``condition`` to false, so that negating it keeps rows where it is null."""
    return coalesce(condition, lit(False))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, map(isnotnull, columns))


def row_hash(columns: Sequence[ColumnOrName]) -> Column:
    """Compute a 64-bit row hash that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return xxhash64(*columns, *[isnull(column) for column in columns])


def digest(columns: Sequence[ColumnOrName]) -> dict[str, Column]:
    """Hash a wide key into two named bigint columns (128 bits) for use as a compact shuffle key.

    With a trillion distinct keys, the probability of any collision is about 1 in 10**15.
    """
    return {f"_digest_{seed}": row_hash([lit(seed), *columns]) for seed in (1, 2)}


def most_frequent(value_col: str, *count_cols: str) -> Column:
    """Aggregate to the value with the highest counts, breaking ties by smallest value."""
    return min_by(value_col, struct(*[-col(name) for name in count_cols], value_col))
