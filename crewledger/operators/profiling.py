"""Data quality metrics for every column, computed in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    least,
    length,
    lit,
    posexplode,
    struct,
    trim,
    when,
    zeroifnull,
)

from crewledger.functions.text import fold
from crewledger.operators.grouping import text_columns


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, row count and null count. No values are shuffled."""
    descriptions = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(array(*descriptions).alias("columns")).select(inline("columns"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, blank, padded and distinct counts and max length.

    Blanks, padding and length apply to text only. The counts are exact: values are counted first,
    and all other metrics are computed once per distinct value.
    """
    names = lit(df.columns)
    cells = array(*[col(name).cast("string") for name in df.columns])
    unpivoted = df.select(posexplode(cells).alias("position", "value"))
    value_counts = unpivoted.groupBy("position", "value").agg(
        F.count("*").alias("rows")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")))

    value, trimmed = col("value"), trim("value")
    counts = {
        "null_count": count_rows_where(value.isNull()),
        "blank_count": count_rows_where(trimmed == ""),
        "padded_count": count_rows_where((trimmed != "") & (trimmed != value)),
        "distinct_exact": F.count(value),
        "distinct_folded": least(F.count(value), lit(1)),
    }
    folded = value_counts.groupBy("position", fold(value)).agg(
        *[count.alias(name) for name, count in counts.items()],
        F.max(length(value)).alias("max_length"),
    )
    profiles = folded.groupBy("position").agg(
        *[F.sum(name).alias(name) for name in counts],
        F.max("max_length").alias("max_length"),
    )

    # Left join from the column names so that an empty table still yields one row per column.
    columns = df.sparkSession.range(1).select(
        posexplode(names).alias("position", "column_name")
    )
    is_text = col("column_name").isin(text_columns(df))
    return columns.join(profiles, "position", "left").select(
        "column_name",
        *[zeroifnull(name).alias(name) for name in counts],
        when(is_text, col("max_length")).alias("max_length"),
    )
