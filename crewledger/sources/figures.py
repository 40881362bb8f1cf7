"""Small tables of job metrics, such as the number of rows written."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def build_metrics_table(
    spark: SparkSession, rows: Sequence[Mapping[str, str | int]]
) -> DataFrame:
    """Build a table of names and bigint counts from literals, to avoid starting a Python worker."""

    def to_literal(name: str, value: str | int) -> Column:
        return (
            lit(value).cast("string" if isinstance(value, str) else "long").alias(name)
        )

    structs = [
        struct(*[to_literal(name, value) for name, value in row.items()])
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
