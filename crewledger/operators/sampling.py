"""Deterministic sampling that depends only on the rows and the seed, not on physical layout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from crewledger.functions.columns import row_hash
from crewledger.operators.joins import lookup
from crewledger.sources.scratch import materialize

# A stratum has over 2**8 hash ranges per sampled row, so only about 1/2**8 of it is shuffled.
_EXTRA_RANGE_BITS = 8


def sample_per_stratum(
    df: DataFrame, stratum: Column, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows from each stratum without replacement, or all if there are fewer.

    Each stratum is logically ordered by row hash. The first scan counts the rows per hash range,
    positions are drawn from those counts alone, and the second scan keeps only the ranges that
    contain a drawn position. Every row, including each duplicate, is equally likely to be sampled.
    """
    if size < 1:
        raise ValueError(f"the sample size must be at least 1, not {size}")
    hashed = df.withColumns(
        {"_stratum": stratum, "_hash": row_hash([lit(seed), *df.columns])}
    )
    range_bits = size.bit_length() + _EXTRA_RANGE_BITS
    bucketed = hashed.withColumn("_range", shiftright("_hash", 64 - range_bits))
    range_keys = ["_stratum", "_range"]
    ranges = materialize(bucketed.groupBy(*range_keys).count())
    sampled_ranges = _locate_positions(_draw_positions(ranges, size, seed), ranges)

    candidates = lookup(bucketed, sampled_ranges, range_keys, "inner", nulls_match=True)
    row_counts = candidates.groupBy(*candidates.columns).agg(
        count("*").alias("_copies")
    )
    window = Window.partitionBy(*range_keys).orderBy("_hash", *df.columns)
    numbered = row_counts.withColumn("_end", F.sum("_copies").over(window))
    start = col("_end") - col("_copies")
    end = col("_end")
    matching_offsets = F.filter(
        "_offsets", lambda offset: (start <= offset) & (offset < end)
    )
    return numbered.withColumn("_draw", explode(matching_offsets)).select(*df.columns)


def _draw_positions(ranges: DataFrame, size: int, seed: int) -> DataFrame:
    """Draw distinct random positions per stratum, from all positions or an oversampled subset."""
    max_attempts = 4 * size + 64
    total, attempt = col("total"), col("attempt")
    strata = ranges.groupBy("_stratum").agg(F.sum("count").alias("total"))
    attempts = explode(sequence(lit(0), least(total, lit(max_attempts)) - 1))
    random_position = pmod(xxhash64(lit(seed), "_stratum", attempt), total)
    position = (
        when(total <= max_attempts, attempt)
        .otherwise(random_position)
        .alias("position")
    )
    candidates = (
        strata.withColumn("attempt", attempts).select("_stratum", position).distinct()
    )
    random_key = xxhash64("position", lit(seed), "_stratum")
    rank = row_number().over(Window.partitionBy("_stratum").orderBy(random_key))
    return candidates.withColumn("rank", rank).filter(col("rank") <= size).drop("rank")


def _locate_positions(positions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the hash ranges containing ``positions``, with ``_offsets`` from each range start."""
    start = F.sum("count").over(Window.partitionBy("_stratum").orderBy("_range")) - col(
        "count"
    )
    starts = ranges.select(
        "_stratum", "_range", start.alias("start"), start.alias("position")
    )
    unioned = starts.unionByName(positions, allowMissingColumns=True)
    window = Window.partitionBy("_stratum").orderBy("position")
    with_offsets = unioned.select(
        "_stratum",
        isnull("start").alias("is_draw"),
        F.max("_range").over(window).alias("_range"),
        (col("position") - F.max("start").over(window)).alias("offset"),
    )
    draws_by_range = with_offsets.filter("is_draw").groupBy("_stratum", "_range")
    return draws_by_range.agg(collect_list("offset").alias("_offsets"))
