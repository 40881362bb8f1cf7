"""Jobs that store layoff reports for others to read."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from crewledger.plans.layoffs import exploration
from crewledger.plans.layoffs.archive import merge_into_archive
from crewledger.plans.layoffs.cleaning import LABEL_RULES, Cleaning, LabelRules
from crewledger.plans.layoffs.importing import import_layoff_files
from crewledger.sources.tables import (
    LAYOFF_ARCHIVE,
    LAYOFFS,
    LAYOFFS_CLEAN,
    Table,
    resolve_reporting_table,
)
from crewledger.sources.workspace import Workspace

# Each standing report, with the column whose sum is its control total.
PUBLISHED_REPORTS = {
    exploration.layoff_overview: "grand_total",
    exploration.full_shutdowns: "total_laid_off",
    exploration.company_totals: "sum_of_layoffs",
    exploration.yearly_totals: "sum_of_layoffs",
    exploration.monthly_running_layoffs: "rol_total",
    exploration.industry_running_total: "industry_running_total",
    exploration.industry_share_all: "sum_layoff",
    exploration.industry_share_known: "sum_layoff",
    exploration.company_year_rank: "year_rank",
}


def _publish(
    workspace: Workspace, location: str, table: Table, label: str
) -> DataFrame:
    """Store the reports over a table, and list each with its rows and its control total."""

    def store(report: Callable[..., DataFrame], controlled: str) -> DataFrame:
        folder = workspace.stored(f"reports/{report.__name__}")
        stored = folder.refresh(
            label, lambda: report(workspace.spark, location, table=table.name)
        )
        return stored.agg(
            lit(report.__name__).alias("report"),
            count("*").alias("row_count"),
            F.sum(col(controlled).cast("decimal(38,0)")).alias("control_total"),
        )

    published = workspace.together(
        *[partial(store, *item) for item in PUBLISHED_REPORTS.items()]
    )
    return reduce(DataFrame.union, published)


def publish_layoff_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str | None = None,
) -> DataFrame:
    """Store the nine standing reports over the archive, and list them with their row counts.

    Each goes to ``reports/<name>``. A restart on the same archive writes only the missing ones.
    With ``table`` they are made from ``layoffs_clean`` instead.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    reported = resolve_reporting_table(spark, input_dir, table)
    # A wrong schema should stop the job before any report is written.
    workspace.source(reported)
    label = workspace.label("publish", reported)
    return _publish(workspace, input_dir, reported, label).drop("control_total")


def explore_cleaned_layoffs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    label_rules: LabelRules = LABEL_RULES,
) -> DataFrame:
    """Clean the raw reports, and publish the nine reports from that table, archive or not.

    Lists each report with its rows and a ``control_total`` by which readers can check their copy.
    Those of the overview, the company totals and the yearly totals agree.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    cleaning = Cleaning.of_input(workspace, label_rules)
    cleaning.store_cleaned()
    return _publish(workspace, workspace.output_dir, LAYOFFS_CLEAN, cleaning.label)


def clean_and_explore_layoffs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    label_rules: LabelRules = LABEL_RULES,
) -> DataFrame:
    """Go from raw reports to the monthly running total, storing the cleaned table on the way.

    The report, ``reports/cleaned_monthly_layoffs``, is made from the stored table, which a
    restart reuses if it was finished.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    cleaning = Cleaning.of_input(workspace, label_rules)
    months = exploration.compute_monthly_running_totals(cleaning.store_cleaned())
    report = workspace.stored("reports/cleaned_monthly_layoffs")
    return report.refresh(cleaning.label, lambda: months).orderBy("month")


def ingest_layoff_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    label_rules: LabelRules = LABEL_RULES,
) -> DataFrame:
    """Take delivered lines all the way: import, clean, merge into the archive, and publish.

    This is the job to schedule for each delivery. A restart goes on after the last finished step,
    and lines that were merged before may stay in the input.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    # A missing or wrong archive should stop the job before anything is written.
    workspace.current(LAYOFF_ARCHIVE)
    import_layoff_files(spark, input_dir, workspace.output_dir)
    merge_into_archive(workspace, workspace.current(LAYOFFS), label_rules)
    archive_version = workspace.stored(LAYOFF_ARCHIVE.name).labels()[-1]
    listed = _publish(workspace, workspace.output_dir, LAYOFF_ARCHIVE, archive_version)
    return listed.drop("control_total")
