"""Standard queries over the layoffs archive: totals, running totals, shares and yearly ranks.

Company and industry matching is case- and accent-insensitive, and each group is labeled with its
bytewise smallest spelling. Queries that add a group-level value to every row aggregate first and
join the result back, so that a large industry is never sorted in a single task.

Every query accepts an optional ``table`` to read from ``layoffs_clean`` instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, isnotnull, year

from crewledger.functions.columns import all_not_null
from crewledger.functions.dates import month_label, month_number
from crewledger.functions.numbers import reads_as_one, row_percentage
from crewledger.functions.text import fold
from crewledger.operators.grouping import summarize
from crewledger.operators.joins import lookup
from crewledger.operators.ranking import with_dense_rank
from crewledger.sources.scratch import materialize
from crewledger.sources.tables import read_reports


def layoff_overview(
    spark: SparkSession, input_dir: str, *, table: str | None = None
) -> DataFrame:
    """Return the largest layoff, largest percentage, date range and grand total.

    The percentage is stored as a string and compared lexicographically, so '9' exceeds '10'.
    """
    return read_reports(spark, input_dir, table).agg(
        F.max("total_laid_off").alias("max_total_laid_off"),
        F.max("percentage_laid_off").alias("max_percentage"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("total_laid_off").alias("grand_total"),
    )


def full_shutdowns(
    spark: SparkSession, input_dir: str, *, table: str | None = None
) -> DataFrame:
    """Return the reports in which a company laid off its entire staff."""
    return read_reports(spark, input_dir, table).filter(
        reads_as_one("percentage_laid_off")
    )


def company_totals(
    spark: SparkSession, input_dir: str, *, table: str | None = None
) -> DataFrame:
    """Return total layoffs per company, largest first."""
    reports = read_reports(spark, input_dir, table)
    totals = summarize(reports, ["company"], sums={"sum_of_layoffs": "total_laid_off"})
    # The secondary sort key avoids skew: otherwise all tied companies land in one partition.
    return totals.select("company", "sum_of_layoffs").orderBy(
        desc("sum_of_layoffs"), "company"
    )


def yearly_totals(
    spark: SparkSession, input_dir: str, *, table: str | None = None
) -> DataFrame:
    """Return total layoffs per calendar year, largest first. Undated reports have a null year."""
    by_year = read_reports(spark, input_dir, table).groupBy(year("date").alias("year"))
    totals = by_year.agg(F.sum("total_laid_off").alias("sum_of_layoffs"))
    return totals.orderBy(desc("sum_of_layoffs"))


def layoff_breakdown(
    spark: SparkSession,
    input_dir: str,
    *,
    dimensions: Sequence[str] = ("industry", "country", "stage"),
    table: str | None = None,
) -> DataFrame:
    """Return the report count, total layoffs and largest layoff for each dimension value."""
    reports = read_reports(spark, input_dir, table)
    return summarize(
        reports.unpivot("total_laid_off", list(dimensions), "dimension", "label"),
        ["dimension", "label"],
        count="reports",
        sums={"sum_of_layoffs": "total_laid_off"},
        maxima={"largest_layoff": "total_laid_off"},
    ).drop("dimension_key", "label_key")


def compute_monthly_totals(reports: DataFrame) -> DataFrame:
    """Aggregate dated reports into ``reports`` and ``tot_off`` by ``month``. Supports streaming."""
    by_month = reports.filter(isnotnull("date")).groupBy(
        month_number("date").alias("month")
    )
    totals = by_month.agg(
        count("*").alias("reports"), F.sum("total_laid_off").alias("tot_off")
    )
    return totals.withColumn("month", month_label("month"))


def with_running_total(months: DataFrame) -> DataFrame:
    """Add the running total ``rol_total``. With one row per month, one partition is enough."""
    return months.withColumn(
        "rol_total", F.sum("tot_off").over(Window.orderBy("month"))
    )


def compute_monthly_running_totals(reports: DataFrame) -> DataFrame:
    """Compute ``month``, ``tot_off`` and ``rol_total`` from cleaned reports."""
    return with_running_total(compute_monthly_totals(reports)).drop("reports")


def monthly_layoffs(
    spark: SparkSession, input_dir: str, *, table: str | None = None
) -> DataFrame:
    """Return report counts and layoffs per month, in order. Months with no reports are omitted."""
    return compute_monthly_totals(read_reports(spark, input_dir, table)).orderBy(
        "month"
    )


def monthly_running_layoffs(
    spark: SparkSession, input_dir: str, *, table: str | None = None
) -> DataFrame:
    """Return layoffs per month, with the cumulative total since the first month."""
    return compute_monthly_running_totals(
        read_reports(spark, input_dir, table)
    ).orderBy("month")


def industry_running_total(
    spark: SparkSession, input_dir: str, *, table: str | None = None
) -> DataFrame:
    """Return each report with its industry's cumulative layoffs as of the report date.

    Reports with the same date share a total, and null dates sort first.
    """
    columns = ["company", "industry", "date", "total_laid_off"]
    reports = read_reports(spark, input_dir, table).select(*columns)
    daily = summarize(
        reports, ["industry", "date"], sums={"day_total": "total_laid_off"}
    )
    running_total = F.sum("day_total").over(
        Window.partitionBy("industry_key").orderBy("date")
    )
    totals = daily.select(
        "industry_key", "date", running_total.alias("industry_running_total")
    )
    keyed = reports.withColumn("industry_key", fold("industry"))
    return lookup(keyed, totals, ["industry_key", "date"], nulls_match=True).drop(
        "industry_key"
    )


def _compute_industry_shares(df: DataFrame) -> DataFrame:
    reports = df.select("company", "industry", "total_laid_off")
    totals = summarize(reports, ["industry"], sums={"sum_layoff": "total_laid_off"})
    keyed = reports.withColumn("industry_key", fold("industry"))
    joined = lookup(keyed, totals.drop("industry"), ["industry_key"], nulls_match=True)
    share = row_percentage("total_laid_off", "sum_layoff")
    return joined.drop("industry_key").withColumn("percentage", share)


def industry_share_all(
    spark: SparkSession, input_dir: str, *, table: str | None = None
) -> DataFrame:
    """Return each report's percentage of its industry's layoffs. Null industries form one group."""
    return _compute_industry_shares(read_reports(spark, input_dir, table))


def industry_share_known(
    spark: SparkSession, input_dir: str, *, table: str | None = None
) -> DataFrame:
    """Return each report's percentage of industry layoffs, excluding null industries or counts."""
    reports = read_reports(spark, input_dir, table)
    return _compute_industry_shares(
        reports.filter(all_not_null("industry", "total_laid_off"))
    )


def company_year_rank(
    spark: SparkSession, input_dir: str, *, table: str | None = None
) -> DataFrame:
    """Compute the dense rank of every company by total layoffs within each year."""
    reports = read_reports(spark, input_dir, table).withColumn("year", year("date"))
    totals = summarize(
        reports, ["company", "year"], sums={"sum_layoff": "total_laid_off"}
    )
    materialized = materialize(totals.select("company", "year", "sum_layoff"))
    return with_dense_rank(materialized, ["year"], "sum_layoff", "year_rank")
