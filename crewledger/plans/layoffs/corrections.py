"""Apply conditional updates and deletes to stored layoff reports."""

import logging
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, count_if, expr, lit, when

from crewledger.functions.columns import is_true
from crewledger.functions.sql_text import (
    with_collation,
    rewrite_like_predicates,
    without_collation,
)
from crewledger.sources.figures import build_metrics_table
from crewledger.sources.tables import (
    LAYOFF_ARCHIVE,
    LAYOFFS,
    LAYOFFS_CLEAN,
    get_table_by_name,
)
from crewledger.sources.workspace import Workspace

log = logging.getLogger(__name__)

DEFAULT_CORRECTIONS = (
    {"where": "industry LIKE '%crypto%'", "set": {"industry": "'Crypto'"}},
    {"where": "total_laid_off < 0", "set": {"total_laid_off": "NULL"}},
    {
        "where": "percentage_laid_off IN ('', 'n/a')",
        "set": {"percentage_laid_off": "NULL"},
    },
    {"delete": "total_laid_off IS NULL AND percentage_laid_off IS NULL"},
    {"delete": "company = 'quelmarith works' AND date < DATE '2018-01-01'"},
)


def apply_statements(df: DataFrame, statements: Sequence[Mapping]) -> DataFrame:
    """Apply the statements in order, flagging deleted rows as ``removed`` without dropping them.

    Each statement adds a ``changed_by_<number>`` column marking the rows it changed.
    """
    spark, columns = df.sparkSession, df.columns
    df = with_collation(df).withColumn("removed", lit(False))
    for number, statement in enumerate(statements, 1):
        if statement.keys() not in ({"where", "set"}, {"delete"}):
            raise ValueError(
                f"statement {number} needs either 'where' and 'set', or 'delete'"
            )
        if unknown_columns := sorted(statement.get("set", {}).keys() - columns):
            raise ValueError(
                f"statement {number} sets the unknown columns {unknown_columns}"
            )
        condition = rewrite_like_predicates(
            spark, statement.get("delete") or statement["where"]
        )
        is_match = ~col("removed") & is_true(expr(condition))
        assignments = {
            column: expr(rewrite_like_predicates(spark, value)).cast(
                df.schema[column].dataType
            )
            for column, value in statement.get("set", {"removed": "true"}).items()
        }
        updates = {
            c: when(is_match, value).otherwise(col(c))
            for c, value in assignments.items()
        }
        old_bytes = array(*[col(c).cast("string").cast("binary") for c in updates])
        new_bytes = array(
            *[value.cast("string").cast("binary") for value in assignments.values()]
        )
        df = df.withColumns(
            {**updates, f"changed_by_{number}": is_match & (old_bytes != new_bytes)}
        )
    return without_collation(df)


def correct_layoff_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str = LAYOFF_ARCHIVE.name,
    statements: Sequence[Mapping] = DEFAULT_CORRECTIONS,
    label: str = "correct",
) -> DataFrame:
    """Correct a layoff table by applying conditional updates and deletes sequentially.

    A statement is ``{"where": condition, "set": {column: value}}`` or ``{"delete": condition}``,
    written in case- and accent-insensitive Spark SQL. Statements are applied atomically in a single
    pass, once per ``label``. Only the archive's changed month partitions are rewritten, and
    ``layoff_corrections`` records how many rows each statement changed or deleted.
    """
    target_table = get_table_by_name(
        table, among=(LAYOFF_ARCHIVE, LAYOFFS_CLEAN, LAYOFFS)
    )
    workspace = Workspace(spark, input_dir, output_dir)
    label = workspace.label(label, settings=(table, list(statements)))
    statement_numbers = range(1, len(statements) + 1)

    @cache
    def count_changes_by_month() -> list[Row]:
        corrected = apply_statements(
            workspace.current(target_table, before=label), statements
        )
        by_month = corrected.groupBy(
            expr(target_table.partition_by or "NULL").alias("month")
        )
        return by_month.agg(
            *[count_if(f"changed_by_{n}") for n in statement_numbers]
        ).collect()

    def apply_corrections(df: DataFrame) -> DataFrame:
        return (
            apply_statements(df, statements)
            .filter("NOT removed")
            .select(*target_table.columns)
        )

    def compute_correction_metrics() -> DataFrame:
        counts = [
            {
                "statement": n,
                "rows_affected": sum(row[n] for row in count_changes_by_month()),
            }
            for n in statement_numbers
        ]
        log.info("corrected %s: %s", table, counts)
        return build_metrics_table(spark, counts)

    get_affected_months = cache(
        lambda: {row.month for row in count_changes_by_month() if any(row[1:])}
    )
    workspace.revise(
        target_table,
        label,
        apply_corrections,
        touches=lambda month: month in get_affected_months(),
    )
    workspace.stored("layoff_corrections").write_once(label, compute_correction_metrics)
    return workspace.current(target_table)
