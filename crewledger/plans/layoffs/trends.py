"""Layoff archive analytics: rankings, concentration, trends and duplicate announcements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    row_number,
    struct,
    unix_date,
    when,
    xxhash64,
    year,
)

from crewledger.functions.columns import all_not_null
from crewledger.functions.dates import month_label, month_number
from crewledger.functions.numbers import total_percentage
from crewledger.functions.text import fold
from crewledger.operators.grouping import summarize, with_match_digest
from crewledger.operators.intervals import group_into_runs
from crewledger.operators.joins import lookup
from crewledger.operators.ranking import rank_table
from crewledger.sources.scratch import materialize
from crewledger.sources.tables import read_reports

# 2**14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def _select_non_null(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns and drop rows with a null in any of them."""
    return reports.select(*columns).filter(all_not_null(*columns))


def _aggregate_by_industry_month(reports: DataFrame) -> DataFrame:
    reports = _select_non_null(reports, ["industry", "date", "total_laid_off"])
    with_month = reports.withColumn("month", month_number("date"))
    return summarize(
        with_month, ["industry", "month"], sums={"tot_off": "total_laid_off"}
    )


def industry_year_leaders(
    spark: SparkSession, input_dir: str, *, ranks: int = 3, table: str | None = None
) -> DataFrame:
    """Return the top companies by layoffs per industry and year, with their shares. Keeps ties."""
    archive = read_reports(spark, input_dir, table)
    reports = _select_non_null(
        archive, ["company", "industry", "date", "total_laid_off"]
    )
    with_year = reports.withColumn("year", year("date"))
    keys = ["industry", "year", "company"]
    totals = summarize(with_year, keys, sums={"sum_layoff": "total_laid_off"})
    company_totals = materialize(totals.drop("company_key"))

    # Rank distinct totals, so a task holds only a few rows per group however many companies tie.
    group_keys = ["industry_key", "year"]
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("sum_layoff"))
    )
    ranked_totals = (
        company_totals.select(*group_keys, "sum_layoff")
        .distinct()
        .withColumn("year_rank", rank)
    )
    industry_totals = company_totals.groupBy(*group_keys).agg(
        F.min("industry").alias("industry"), F.sum("sum_layoff").alias("industry_total")
    )
    top_totals = ranked_totals.filter(col("year_rank") <= ranks).join(
        industry_totals, group_keys
    )
    return lookup(
        company_totals.drop("industry"),
        top_totals,
        [*group_keys, "sum_layoff"],
        "inner",
    ).select(
        "industry",
        "year",
        "company",
        "sum_layoff",
        col("year_rank").cast("long"),
        total_percentage("sum_layoff", "industry_total").alias("percentage"),
    )


def company_concentration(
    spark: SparkSession, input_dir: str, *, table: str | None = None
) -> DataFrame:
    """Rank companies by total layoffs and compute the cumulative share at each rank."""
    reports = _select_non_null(
        read_reports(spark, input_dir, table), ["company", "total_laid_off"]
    )
    totals = summarize(reports, ["company"], sums={"sum_of_layoffs": "total_laid_off"})
    company_totals = materialize(totals.drop("company_key"))
    grand_total = company_totals.agg(F.sum("sum_of_layoffs")).scalar()
    ranks = rank_table(company_totals, [], "sum_of_layoffs").withColumn(
        "overall", grand_total
    )
    shares = ranks.select(
        "sum_of_layoffs",
        col("rank").alias("company_rank"),
        "running_total",
        total_percentage("running_total", "overall").alias("running_percentage"),
    )
    return lookup(company_totals, shares, ["sum_of_layoffs"])


def industry_rolling_months(
    spark: SparkSession, input_dir: str, *, table: str | None = None
) -> DataFrame:
    """Return monthly, rolling three-calendar-month and year-to-date layoffs per industry."""
    industry_window = Window.partitionBy("industry_key")
    rolling_window = industry_window.orderBy("month").rangeBetween(-2, 0)
    ytd_window = Window.partitionBy("industry_key", floor(col("month") / 12)).orderBy(
        "month"
    )
    totals = _aggregate_by_industry_month(read_reports(spark, input_dir, table)).select(
        F.min("industry").over(industry_window).alias("industry"),
        "month",
        "tot_off",
        F.sum("tot_off").over(rolling_window).alias("three_month_total"),
        F.sum("tot_off").over(ytd_window).alias("year_to_date"),
    )
    return totals.withColumn("month", month_label("month"))


def industry_year_change(
    spark: SparkSession, input_dir: str, *, table: str | None = None
) -> DataFrame:
    """Compute year-over-year change per industry; null if the previous year had no layoffs."""
    archive = read_reports(spark, input_dir, table)
    reports = _select_non_null(archive, ["industry", "date", "total_laid_off"])
    with_year = reports.withColumn("year", year("date"))
    yearly_totals = summarize(
        with_year, ["industry", "year"], sums={"sum_layoff": "total_laid_off"}
    )
    industry_window = Window.partitionBy("industry_key")
    prior_year_window = industry_window.orderBy("year").rangeBetween(-1, -1)
    with_prior_year = yearly_totals.select(
        F.min("industry").over(industry_window).alias("industry"),
        "year",
        "sum_layoff",
        F.sum("sum_layoff").over(prior_year_window).alias("year_before"),
    )
    change = col("sum_layoff") - col("year_before")
    return with_prior_year.withColumn(
        "change_percentage", total_percentage(change, "year_before")
    )


def industry_layoff_trend(
    spark: SparkSession, input_dir: str, *, table: str | None = None
) -> DataFrame:
    """Fit a least-squares line to each industry's monthly layoffs and forecast the next month.

    All industries use the archive's full month range. Months without layoffs count as 0 and add
    nothing to ``sum_y`` or ``sum_xy``, so no gap filling is needed.
    """
    monthly_totals = materialize(
        _aggregate_by_industry_month(read_reports(spark, input_dir, table))
    )
    first_month = F.min("month")
    month_range = monthly_totals.agg(
        struct(
            first_month.alias("first"),
            (F.max("month") - first_month + 1).alias("months"),
        )
    )
    with_range = monthly_totals.withColumn("span", month_range.scalar()).select(
        "*", "span.*"
    )
    layoffs = col("tot_off").cast("decimal(19,0)")
    regression_sums = with_range.groupBy("industry_key", "months").agg(
        F.min("industry").alias("industry"),
        F.sum(layoffs).alias("sum_y"),
        F.sum((col("month") - col("first")) * layoffs).alias("sum_xy"),
    )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return when(col("months") > 1, numerator.cast("double") / denominator)

    n = col("months").cast("long")
    sum_y = col("sum_y")
    sum_xy = col("sum_xy")
    return regression_sums.select(
        "industry",
        "months",
        safe_divide(12 * sum_xy - 6 * (n - 1) * sum_y, n * (n * n - 1)).alias("slope"),
        safe_divide(2 * (2 * n - 1) * sum_y - 6 * sum_xy, n * (n + 1)).alias(
            "intercept"
        ),
        safe_divide(6 * sum_xy - 2 * (n - 1) * sum_y, n * (n - 1)).alias(
            "next_month_estimate"
        ),
    )


def repeated_announcements(
    spark: SparkSession, input_dir: str, *, max_days: int = 7, table: str | None = None
) -> DataFrame:
    """Find layoffs reported again within ``max_days``, and compute the resulting overcount."""
    match_columns = ["company", "location", "total_laid_off"]
    reports = _select_non_null(
        read_reports(spark, input_dir, table), [*match_columns, "date"]
    )
    keyed_reports, keys = with_match_digest(reports, match_columns)
    display_columns = [F.min(name).alias(name) for name in match_columns]
    daily_counts = keyed_reports.groupBy(*keys, "date").agg(
        *display_columns, count("*").alias("reports")
    )
    epoch_day = unix_date("date")
    announcements = group_into_runs(
        daily_counts, keys, epoch_day, epoch_day, max_days
    ).agg(
        *display_columns,
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("reports").alias("reports"),
    )
    overcount = col("total_laid_off") * (col("reports") - 1)
    return announcements.filter("reports > 1").select(
        *match_columns,
        "first_date",
        "last_date",
        "reports",
        overcount.alias("overcount"),
    )


def company_layoff_waves(
    spark: SparkSession, input_dir: str, *, max_days: int = 90, table: str | None = None
) -> DataFrame:
    """Find companies with multiple layoff waves, separated by gaps longer than ``max_days``."""
    archive = read_reports(spark, input_dir, table).filter(
        all_not_null("company", "date")
    )
    reports, keys = with_match_digest(archive, ["company"])
    agg_exprs = [
        F.min("company").alias("company"),
        F.sum("total_laid_off").alias("total_laid_off"),
    ]
    epoch_day = unix_date("date")
    runs = group_into_runs(
        reports.groupBy(*keys, "date").agg(*agg_exprs),
        keys,
        epoch_day,
        epoch_day,
        max_days,
    )
    waves = runs.agg(*agg_exprs, F.min("date").alias("start"))
    company_stats = waves.groupBy(*keys).agg(
        F.min("company").alias("company"),
        count("*").alias("waves"),
        F.min("start").alias("first_wave"),
        F.max("start").alias("latest_wave"),
        F.max("total_laid_off").alias("largest_wave"),
        F.sum("total_laid_off").alias("sum_of_layoffs"),
    )
    return company_stats.filter("waves > 1").drop(*keys)


def approx_distinct_companies(
    spark: SparkSession, input_dir: str, *, table: str | None = None
) -> DataFrame:
    """Estimate distinct companies in each industry, per year and overall (null ``year``).

    The yearly HyperLogLog sketches are merged for the overall rows, so the table is scanned once.
    """
    reports = _select_non_null(
        read_reports(spark, input_dir, table), ["company", "industry", "date"]
    )
    sketches = reports.groupBy("industry", year("date").alias("year")).agg(
        count("*").alias("reports"),
        hll_sketch_agg(xxhash64(fold("company")), _SKETCH_BITS).alias("sketch"),
    )
    keyed_sketches = sketches.withColumn("key", fold("industry"))
    estimates = keyed_sketches.groupingSets(
        [["key", "year"], ["key"]], "key", "year"
    ).agg(
        F.min("industry").alias("industry"),
        F.sum("reports").alias("reports"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("companies"),
    )
    display_name = F.min("industry").over(Window.partitionBy("key"))
    return estimates.select(
        display_name.alias("industry"), "year", "reports", "companies"
    )
