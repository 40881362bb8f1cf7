"""Streaming jobs that clean and aggregate layoff reports."""

from pyspark.sql import DataFrame, SparkSession

from crewledger.functions.dates import parse_month_day_year
from crewledger.plans.layoffs.cleaning import (
    LABEL_RULES,
    LabelRules,
    has_no_layoff_metrics,
    standardize,
)
from crewledger.plans.layoffs.exploration import (
    compute_monthly_totals,
    with_running_total,
)
from crewledger.sources.tables import LAYOFFS
from crewledger.sources.workspace import Workspace
from crewledger.streaming.runner import append_deduplicated, write_aggregate_snapshots


def stream_clean_layoffs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    label_rules: LabelRules = LABEL_RULES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate and clean incoming reports, and append them to ``live_layoffs``.

    Only exact duplicates are dropped, and industries are not backfilled, so that the appended rows
    do not depend on arrival order.
    """
    raw_df = LAYOFFS.read_stream(spark, input_dir, files_per_batch)
    return append_deduplicated(
        Workspace(spark, input_dir, output_dir),
        "live_layoffs",
        raw_df.filter(~has_no_layoff_metrics()),
        lambda reports: standardize(reports, label_rules),
    )


def stream_monthly_layoffs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the monthly and running totals in ``live_monthly_layoffs`` as raw reports arrive.

    The state holds one row per month, so a report that is years late still updates its month and
    every subsequent running total.
    """
    raw_df = LAYOFFS.read_stream(spark, input_dir, files_per_batch)
    return write_aggregate_snapshots(
        Workspace(spark, input_dir, output_dir),
        "live_monthly_layoffs",
        compute_monthly_totals(raw_df.withColumn("date", parse_month_day_year("date"))),
        with_running_total,
    )
