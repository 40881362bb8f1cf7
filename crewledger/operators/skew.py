"""Data skew detection: find hot keys, which have too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from crewledger.functions.columns import row_hash
from crewledger.session import get_shuffle_partitions

# The session setting for a hot key's minimum row count. Smaller keys are not worth splitting.
MIN_HOT_ROWS_SETTING = "spark.crewledger.minHotRows"
DEFAULT_MIN_HOT_ROWS = 20_000

# Expected number of sampled rows for the smallest hot key.
_SAMPLED_ROWS_PER_HOT_KEY = 100


def hot_key_filter(
    df: DataFrame, keys: Sequence[str], count_col: str | None = None
) -> Column | None:
    """Return a predicate matching the rows of hot keys, or ``None`` if no key is hot.

    A key is hot if a sample shows that it fills at least half of an average shuffle partition. The
    number of such keys is at most twice the partition count, which bounds what the driver collects.
    The result only selects between two exact strategies, so a sampling error costs time at worst.
    Sampling is skipped if ``df`` is pre-aggregated and ``count_col`` names its row count column.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    fraction = 1.0 if count_col else min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    max_hot_keys = 2 * get_shuffle_partitions(spark)

    # The rollup adds a grand total row, with a null hash, that holds the sample size.
    by_hash = (
        df.sample(fraction, seed=0).withColumn("hash", row_hash(keys)).rollup("hash")
    )
    counts = by_hash.agg(F.sum(count_col or lit(1)).alias("count"))
    candidates = counts.filter(col("count") >= min_rows * fraction)
    sizes = dict(candidates.orderBy(desc("count")).limit(max_hot_keys + 1).collect())
    total_rows = sizes.pop(None, 0)
    hot_hashes = [
        key_hash
        for key_hash, size in sizes.items()
        if size * max_hot_keys >= total_rows
    ]
    return row_hash(keys).isin(hot_hashes) if hot_hashes else None
