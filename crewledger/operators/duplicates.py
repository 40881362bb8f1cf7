"""Duplicate detection and removal. Text matches ignoring case and accents; nulls compare equal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from crewledger.operators.grouping import with_match_digest
from crewledger.operators.ranking import with_row_number


def number_copies(
    df: DataFrame, columns: Sequence[str], name: str = "row_num"
) -> DataFrame:
    """Number each set of duplicates on ``columns`` from 1; ``deduplicate`` keeps row 1."""
    keyed, keys = with_match_digest(df, columns)
    return with_row_number(keyed, keys, name).drop(*keys)


def deduplicate(
    df: DataFrame, columns: Sequence[str], name: str = "copies"
) -> DataFrame:
    """Deduplicate on ``columns``, returning each group's bytewise smallest row and its row count.

    Uses an aggregate rather than a window, so duplicates are combined map-side before the shuffle.
    """
    keyed, keys = with_match_digest(df, columns)
    min_row = F.min(struct(*df.columns)).alias("_kept")
    return (
        keyed.groupBy(*keys)
        .agg(min_row, count("*").alias(name))
        .select("_kept.*", name)
    )
