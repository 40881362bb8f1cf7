"""Case- and accent-insensitive matching for user-supplied SQL, consistent with the reports.

Equality, grouping and sorting use a collation. Spark does not support ``LIKE`` for that collation,
so pattern matching uses the SQL function ``is_like(text, pattern)`` instead.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from crewledger.functions.text import COLLATION, fold_sql

_STRING = r"""'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.)*\""""
_NAME = r"(?:\w+|`[^`]*`)"
_COLUMN_LIKE = re.compile(
    rf"(?P<text>{_NAME}(?:\.{_NAME})*)\s+(?P<negation>NOT\s+)?I?LIKE\s+(?P<pattern>{_STRING})"
    rf"|{_STRING}|{_NAME}|--.*",
    re.IGNORECASE,
)


def with_collation(df: DataFrame, collation: str = COLLATION) -> DataFrame:
    """Apply ``collation`` to every string column."""
    indexed_df = df.toDF(*map(str, range(len(df.columns))))
    string_cols = [
        field.name
        for field in indexed_df.schema
        if isinstance(field.dataType, StringType)
    ]
    collated_cols = {
        name: col(name).cast(StringType(collation)) for name in string_cols
    }
    return indexed_df.withColumns(collated_cols).toDF(*df.columns)


def without_collation(df: DataFrame) -> DataFrame:
    """Reset string columns to the default binary collation used by stored tables."""
    return with_collation(df, "UTF8_BINARY")


def rewrite_like_predicates(spark: SparkSession, sql: str) -> str:
    """Register ``is_like`` and rewrite each ``column LIKE 'pattern'`` in ``sql`` to call it."""

    def rewrite_match(match: re.Match[str]) -> str:
        if not match["text"] or match["text"].upper() == "NOT":
            return match[0]
        return (
            f"({match['negation'] or ''}is_like({match['text']}, {match['pattern']}))"
        )

    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION is_like(text STRING, pattern STRING) RETURNS BOOLEAN "
        f"RETURN {fold_sql('text')} LIKE {fold_sql('pattern')}"
    )
    return _COLUMN_LIKE.sub(rewrite_match, sql)
