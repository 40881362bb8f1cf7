"""Read input text files as a DataFrame of lines and their positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from crewledger.sources.scratch import materialize


def read_lines(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """Read the matching files as ``file_name``, ``line_text`` and a ``position`` sort key.

    Large files are still split across tasks: within a file, lines are ordered by split offset and
    then by read order within the split.
    """
    lines = spark.read.text(directory, pathGlobFilter=pattern).select(
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line_text"),
        struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("order_read"),
        ).alias("position"),
    )
    return materialize(lines)
