"""Ingest CSV files into the raw layoffs table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    struct,
    when,
)

from crewledger.functions.delimited import (
    is_well_quoted,
    parse_int,
    split_fields,
    unquote,
)
from crewledger.operators.joins import lookup
from crewledger.operators.ranking import with_consecutive_ids
from crewledger.sources.tables import LAYOFF_LINES, LAYOFFS
from crewledger.sources.text_files import read_lines
from crewledger.sources.workspace import Workspace

HEADER = ",".join(LAYOFFS.columns)
NULL_TEXT = "NULL"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header CSV lines into the nine typed layoff columns.

    Malformed lines get null values, keep their raw text and carry a rejection ``reason``.
    """
    records = lines.filter(~col("line_text").eqNullSafe(HEADER))
    tokenized = records.withColumn("fields", split_fields("line_text"))
    untyped = tokenized.withColumns(
        {
            name: nullif(unquote(get("fields", position)), lit(NULL_TEXT))
            for position, name in enumerate(LAYOFFS.columns)
        }
    )
    int_exprs = {
        c: parse_int(col(c)) for c, dtype in LAYOFFS.types.items() if dtype == "int"
    }
    is_bad_int = {
        name: (col(name) != "") & value.isNull() for name, value in int_exprs.items()
    }
    reason = coalesce(
        when(isnull("line_text"), "no_text"),
        when(
            col("line_text").contains('"') & ~is_well_quoted("line_text"), "bad_quoting"
        ),
        when(size("fields") != len(LAYOFFS.columns), "wrong_field_count"),
        *[when(is_bad, f"{name}:bad_int") for name, is_bad in is_bad_int.items()],
    )
    typed = untyped.withColumns({"reason": reason, **int_exprs})
    return typed.select(
        *lines.drop("line_text").columns,
        when(isnotnull("reason"), col("line_text")).alias("line_text"),
        "reason",
        *[when(isnull("reason"), col(name)).alias(name) for name in LAYOFFS.columns],
    )


def collect_layoff_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pattern: str = "*.csv",
) -> DataFrame:
    """Load the lines of a directory's CSV files into ``layoff_lines``, ready for import."""
    lines = with_consecutive_ids(
        read_lines(spark, input_dir, pattern), "position", "line_id"
    )
    file_offsets = lines.groupBy("file_name").agg(F.min("line_id").alias("first_id"))
    line_no = (col("line_id") - col("first_id") + 1).cast("int")
    numbered = lookup(lines, file_offsets, ["file_name"]).withColumn("line_no", line_no)
    table = Workspace(spark, input_dir, output_dir).stored(LAYOFF_LINES.name)
    return table.write("collect", numbered.select(*LAYOFF_LINES.columns))


def import_layoff_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse input lines into a typed raw table and quarantine malformed lines with a reason.

    Writes ``layoffs`` and ``rejected_layoff_lines``, and returns each line's import status. Values
    are typed but not cleaned. The tables are fully overwritten, so no line is loaded twice.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    lines = workspace.source(LAYOFF_LINES)
    label = workspace.label("import", LAYOFF_LINES)
    is_accepted = isnull("reason")

    parsed = workspace.stored("parsed_layoff_lines").refresh(
        label, lambda: parse_lines(lines)
    )
    accepted = parsed.filter(is_accepted).select(*LAYOFFS.columns)
    rejected = parsed.filter(~is_accepted).select(*LAYOFF_LINES.columns, "reason")
    workspace.together(
        lambda: workspace.stored(LAYOFFS.name).refresh(label, lambda: accepted),
        lambda: workspace.stored("rejected_layoff_lines").refresh(
            label, lambda: rejected
        ),
    )
    return parsed.select("line_id", is_accepted.alias("accepted"), *LAYOFFS.columns)


def delivery_file_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run the import and return each file's accepted and rejected counts and first error."""
    parsed = parse_lines(LAYOFF_LINES.read(spark, input_dir))
    error = when(isnotnull("reason"), struct("line_no", "reason"))
    file_stats = parsed.groupBy("file_name").agg(
        count_if(isnull("reason")).alias("accepted_lines"),
        count("reason").alias("rejected_lines"),
        F.min(error).alias("fault"),
    )
    first_error = {
        "first_rejected_line": col("fault.line_no"),
        "first_reason": col("fault.reason"),
    }
    return file_stats.withColumns(first_error).drop("fault")
