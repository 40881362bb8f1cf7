"""Label standardization and imputation of missing values from related rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from crewledger.functions.columns import ColumnOrName
from crewledger.functions.text import fold, like_folded
from crewledger.operators.joins import lookup


def canonical_label(text: ColumnOrName, rules: Mapping[str, str]) -> Column:
    """Return the label of the first matching ``LIKE`` pattern in ``rules``, otherwise ``text``.

    Patterns match ignoring case and accents.
    """
    labels = [
        when(like_folded(text, pattern), label) for pattern, label in rules.items()
    ]
    return coalesce(*labels, text)


def blank_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return nullif(text, lit(""))


def backfill_from_group(
    df: DataFrame, key: str, column: str, flag: str = "filled"
) -> DataFrame:
    """Fill nulls in ``column`` with the minimum value among the rows with the same text ``key``.

    Keys match ignoring case and accents, and a null key matches nothing. The ``flag`` column marks
    filled rows. Fill values are aggregated to one per key, so the join cannot fan out. Rows that
    already have a value get a null join key, which counts as hot, so they are not shuffled.
    """
    values = df.filter(isnotnull(key)).select(key, column).distinct()
    fill_values = values.groupBy(fold(key).alias("_key")).agg(
        when(bool_or(isnull(column)), F.min(column)).alias("_donated")
    )
    keyed = df.withColumn("_key", when(isnull(column), fold(key)))
    joined = lookup(keyed, fill_values.filter(isnotnull("_donated")), ["_key"])
    filled_cols = {column: coalesce(column, "_donated"), flag: isnotnull("_donated")}
    return joined.withColumns(filled_cols).select(*df.columns, flag)
