"""Table comparisons that use a union and an aggregation instead of a join."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from crewledger.operators.grouping import with_match_digest


def compare_totals(
    tables: Mapping[str, DataFrame],
    columns: Sequence[str],
    *,
    count: str,
    sums: Mapping[str, str],
) -> DataFrame:
    """Return each table's row count (``<count>_<table>``) and sums (``<sum>_<table>``) per group.

    Text is grouped ignoring case and accents, and reported with its bytewise smallest spelling.
    """
    tagged_dfs = [
        table.select(*columns, *sums.values(), lit(name).alias("_table"))
        for name, table in tables.items()
    ]
    unioned, keys = with_match_digest(reduce(DataFrame.union, tagged_dfs), columns)
    measures = [F.min(column).alias(column) for column in columns]
    for table in tables:
        is_from_table = col("_table") == table
        measures.append(count_if(is_from_table).alias(f"{count}_{table}"))
        for name, value in sums.items():
            measures.append(
                F.sum(when(is_from_table, col(value))).alias(f"{name}_{table}")
            )
    return unioned.groupBy(*keys).agg(*measures).drop(*keys)


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose count differs between the tables, with the signed ``change``.

    Rows are compared bytewise. A column missing from one table is treated as null there.
    """
    unioned = after.withColumn("change", lit(1)).unionByName(
        before.withColumn("change", lit(-1)), allowMissingColumns=True
    )
    grouped = unioned.groupBy(*unioned.drop("change").columns)
    return grouped.agg(F.sum("change").alias("change")).filter("change != 0")
