"""Frequency analysis and typo clustering of company names in the raw reports."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    inline,
    lit,
    lower,
    spark_partition_id,
    trim,
)

from crewledger.functions.columns import most_frequent
from crewledger.operators.joins import lookup
from crewledger.operators.spelling import with_typo_clusters
from crewledger.operators.standardizing import blank_to_null
from crewledger.sources.scratch import materialize
from crewledger.sources.tables import LAYOFFS

# Pre-aggregate sketches into this many buckets, so no single task merges one from every partition.
_SKETCH_BUCKETS = 256


def _normalize_company_name() -> Column:
    """Trim and lowercase the company name, preserving accents. Blank names become null."""
    return lower(blank_to_null(trim("company")))


def _read_company_names(spark: SparkSession, input_dir: str) -> DataFrame:
    reports = LAYOFFS.read(spark, input_dir).filter(trim("company") != "")
    return reports.select(_normalize_company_name().alias("name"))


def approx_heavy_companies(
    spark: SparkSession, input_dir: str, *, min_share: float = 0.0025
) -> DataFrame:
    """Return approximate counts for names in roughly ``min_share`` or more of the raw reports.

    A frequent-items sketch avoids shuffling all names. It is sized to keep the error in each
    count below ``min_share / 5`` of the total report count.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.0001 and 1, not {min_share}")
    max_items_tracked = lit(math.ceil(20 / min_share))
    k = lit(math.ceil(2 / min_share))
    bucketed = _read_company_names(spark, input_dir).withColumn(
        "group", spark_partition_id() % _SKETCH_BUCKETS
    )
    sketches = bucketed.groupBy("group").agg(
        call_function("approx_top_k_accumulate", col("name"), max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("total"),
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    # Merging zero sketches fails, so group by a constant: empty input then has no group to merge.
    top_k = sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_estimate", merged_sketch, k).alias("top"),
        F.sum("total").alias("total"),
    )
    counts = top_k.select("total", inline("top").alias("name", "reports"))
    return counts.filter(col("reports") >= min_share * col("total")).drop("total")


def company_name_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster names linked transitively by typos, and suggest the most frequent as the standard."""
    name_counts = (
        _read_company_names(spark, input_dir)
        .groupBy("name")
        .agg(count("*").alias("reports"))
    )
    clustered_names = materialize(with_typo_clusters(name_counts, "name"))
    clusters = clustered_names.groupBy("cluster").agg(
        most_frequent("name", "reports").alias("standard_name"),
        count("*").alias("cluster_size"),
    )
    return lookup(
        clustered_names, clusters.filter("cluster_size > 1"), ["cluster"]
    ).select(
        "name",
        "reports",
        coalesce("standard_name", "name").alias("standard_name"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def respell_companies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the company's ``standard_name`` to each raw report, for aggregating across typos."""
    clusters = company_name_clusters(spark, input_dir)
    corrections = clusters.filter("name != standard_name").select(
        "name", "standard_name"
    )
    reports = LAYOFFS.read(spark, input_dir).withColumn(
        "name", _normalize_company_name()
    )
    joined = lookup(reports, corrections, ["name"])
    return joined.withColumn("standard_name", coalesce("standard_name", "name")).drop(
        "name"
    )
