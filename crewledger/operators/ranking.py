"""Ranks, row numbers and consecutive ids, computed without sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftright,
)

from crewledger.operators.joins import lookup
from crewledger.operators.skew import hot_key_filter
from crewledger.operators.windows import (
    SLICE,
    RunningTotal,
    with_running_measures_by_slice,
    slice_by_range,
)
from crewledger.session import get_shuffle_partitions

# A slice of a rank table spans 2**14 integer values, so it has at most that many rows.
_SLICE_BITS = 14

# Maximum number of duplicates of one row that a task generates at a time.
_COPIES_PER_CHUNK = 50_000


def rank_table(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return one row per group and distinct integer ``value``, ranked descending, nulls last.

    Adds ``rank``, ``dense_rank``, ``running_total`` (the sum of all values at least as large) and
    ``ties`` (the number of rows with the value).
    """
    value_counts = df.groupBy(*keys, value).agg(count("*").alias("_rows"))
    descending_key = bitwise_not(col(value).cast("long"))
    last_slice = lit(2**63 - 1)
    sliced = value_counts.withColumns(
        {
            "_descending": descending_key,
            "_weight": col(value) * col("_rows"),
            SLICE: coalesce(shiftright(descending_key, _SLICE_BITS), last_slice),
        }
    )
    prefix_sums = {
        "_rank": RunningTotal("_rows"),
        "_dense": RunningTotal(lit(1)),
        "_sum": RunningTotal("_weight"),
    }
    return with_running_measures_by_slice(
        sliced, keys, ["_descending"], prefix_sums
    ).select(
        *keys,
        value,
        (col("_rank") + 1).alias("rank"),
        (col("_dense") + 1).alias("dense_rank"),
        (col("_sum") + col("_weight")).alias("running_total"),
        col("_rows").alias("ties"),
    )


def with_dense_rank(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add each row's dense rank within its group, by ``value`` descending with nulls last."""
    ranks = rank_table(df, keys, value).select(
        *keys, value, col("dense_rank").alias(name)
    )
    return lookup(df, ranks, [*keys, value], nulls_match=True)


def with_consecutive_ids(df: DataFrame, order_by: str, name: str) -> DataFrame:
    """Add consecutive ids starting at 1, ordered by the unique column ``order_by``."""
    sliced = slice_by_range(df, [], [order_by])
    indexed = with_running_measures_by_slice(
        sliced, [], [order_by], {name: RunningTotal(lit(1))}
    )
    return indexed.withColumn(name, col(name) + 1).drop(SLICE)


def with_row_number(
    df: DataFrame, keys: Sequence[str], name: str, ranks: DataFrame | None = None
) -> DataFrame:
    """Number the rows of each group from 1, in the bytewise order of the columns.

    Range partitioning cannot split identical rows, so in a hot group they are counted, assigned a
    range of row numbers, and exploded again. Hot groups are detected by sampling, or read from
    ``ranks``, the ``rank_table`` of the keys, if given.
    """
    is_hot = (
        hot_key_filter(df, keys)
        if ranks is None
        else hot_key_filter(ranks, keys, "ties")
    )
    order_by = [column for column in df.columns if column not in keys] or list(keys)
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    if is_hot is None:
        return df.withColumn(name, row_number)

    row_counts = df.filter(is_hot).groupBy(*df.columns).agg(count("*").alias("_copies"))
    sliced = slice_by_range(row_counts, keys, order_by)
    with_offsets = with_running_measures_by_slice(
        sliced, keys, order_by, {"_before": RunningTotal("_copies")}
    )
    hot_rows = _explode_duplicates(with_offsets, name).select(*df.columns, name)
    return df.filter(~is_hot).withColumn(name, row_number).unionByName(hot_rows)


def _explode_duplicates(df: DataFrame, name: str) -> DataFrame:
    last_row_number = col("_before") + col("_copies")
    chunk_starts = sequence(col("_before") + 1, last_row_number, lit(_COPIES_PER_CHUNK))
    chunks = df.withColumn("_start", explode(chunk_starts))
    # Chunks are tiny until exploded; an explicit partition count stops Spark from coalescing them.
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), "_start"
    )
    chunk_end = least(col("_start") + _COPIES_PER_CHUNK - 1, last_row_number)
    return repartitioned.withColumn(name, explode(sequence("_start", chunk_end)))
