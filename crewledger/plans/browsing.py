"""Inspect a directory of tables: column profiles, version diffs and ad hoc SQL queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crewledger.functions.sql_text import (
    with_collation,
    rewrite_like_predicates,
    without_collation,
)
from crewledger.functions.text import COLLATION
from crewledger.operators.comparing import changed_rows
from crewledger.operators.profiling import describe_columns
from crewledger.sources import files
from crewledger.sources.stored import StoredTable
from crewledger.sources.tables import (
    INPUT_TABLES,
    LAYOFFS_CLEAN,
    get_table_by_name,
    read_available_tables,
)
from crewledger.sources.workspace import Workspace

WATCHED_REPORTS = """
WITH watched AS (
    SELECT * FROM layoffs
    WHERE country LIKE '%united%states%'
      AND (industry LIKE '%crypto%' OR company LIKE '%cafe' OR company = 'quelmarith works')
), companies AS (
    SELECT company, count(*) AS company_reports FROM watched GROUP BY company
)
SELECT watched.*, company_reports
FROM watched JOIN companies ON watched.company <=> companies.company
"""

_OTHER_VERSIONED_TABLES = ("current_salaries", "retained_sessions", "session_spells")


def describe_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the input tables against their schemas and profile the nulls in each column."""
    profiles = [
        describe_columns(table).select(lit(name).alias("table_name"), "*")
        for name, table in read_available_tables(spark, input_dir).items()
    ]
    return reduce(DataFrame.union, profiles)


def last_change(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, table: str
) -> DataFrame:
    """Return the rows that the latest job added to a table (``change`` > 0) or removed from it."""
    table_def = get_table_by_name(table)
    workspace = Workspace(spark, input_dir, output_dir)
    labels = workspace.stored(table).labels()
    if not labels:
        raise FileNotFoundError(f"no job has changed {table} in {output_dir}")
    latest = workspace.stored(table).latest()
    previous = (
        latest.limit(0)
        if table_def.append_only
        else workspace.current(table_def, labels[-1])
    )
    return changed_rows(previous, latest)


def superseded_folders(spark: SparkSession, input_dir: str, *, table: str) -> DataFrame:
    """List the directories of a stored table's old versions that readers no longer need.

    Their Parquet files are safe to delete; nothing is deleted here. Logs and journals are rejected.
    """
    versioned = [t.name for t in (*INPUT_TABLES, LAYOFFS_CLEAN) if not t.append_only]
    if table not in (*versioned, *_OTHER_VERSIONED_TABLES) and not table.startswith(
        "reports/"
    ):
        raise ValueError(
            f"{table} is not a table whose newest version replaces the others"
        )
    folders = StoredTable(spark, files.join(input_dir, table)).superseded()
    existing_folders = [[folder] for folder in folders if files.exists(spark, folder)]
    return spark.createDataFrame(existing_folders, "folder string")


def run_sql(
    spark: SparkSession, input_dir: str, *, statement: str, collation: str = COLLATION
) -> DataFrame:
    """Run an ad hoc Spark SQL query against temporary views of the input tables.

    Equality, grouping and ``column LIKE 'pattern'`` are case- and accent-insensitive, as in the
    reports. To match a pattern against any other expression, use ``is_like(expression, pattern)``.
    """
    for name, table in read_available_tables(
        spark, input_dir, named_in=statement
    ).items():
        with_collation(table, collation).createOrReplaceTempView(name)
    if collation == COLLATION:
        statement = rewrite_like_predicates(spark, statement)
    return without_collation(spark.sql(statement))


def adhoc_layoff_sql(
    spark: SparkSession, input_dir: str, *, statement: str = WATCHED_REPORTS
) -> DataFrame:
    """Query the layoff tables with SQL. The default query returns the reports on the watchlist."""
    return run_sql(spark, input_dir, statement=statement)
