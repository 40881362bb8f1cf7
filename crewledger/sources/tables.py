"""Input table definitions and their schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crewledger.sources.inputs import open_input
from crewledger.sources.schema import Schema


class Table(Schema):
    """A declared table that can be read from a directory or database. See ``open_input``."""

    def is_in(self, spark: SparkSession, location: str) -> bool:
        """Return whether the table exists at ``location``."""
        return open_input(spark, location).has(self)

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the table, validating its schema before scanning any rows."""
        return open_input(spark, location).read(self)

    def read_stream(
        self, spark: SparkSession, location: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream, validating its schema."""
        # By default Spark skips files more than a week older than the newest one it has seen.
        options = {"maxFileAge": "36500d"}
        if files_per_batch is not None:
            options["maxFilesPerTrigger"] = str(files_per_batch)
        return open_input(spark, location).read_stream(self, options)


LAYOFFS = Table(
    "layoffs",
    {
        "company": "string",
        "location": "string",
        "industry": "string",
        "total_laid_off": "int",
        "percentage_laid_off": "string",
        "date": "string",
        "stage": "string",
        "country": "string",
        "funds_raised_millions": "int",
    },
)

LAYOFFS_CLEAN = Table("layoffs_clean", {**LAYOFFS.types, "date": "date"})

LAYOFF_ARCHIVE = Table(
    "layoff_archive", LAYOFFS_CLEAN.types, partition_by="year(date) * 100 + month(date)"
)

LAYOFF_LINES = Table(
    "layoff_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
)

EMPLOYEE_DEMOGRAPHICS = Table(
    "employee_demographics",
    {
        "employee_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "age": "int",
        "gender": "string",
        "birth_date": "date",
    },
    added_types={"email_address": "string"},
)

EMPLOYEE_SALARY = Table(
    "employee_salary",
    {
        "employee_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "occupation": "string",
        "salary": "int",
        "dept_id": "bigint",
    },
)

PARKS_DEPARTMENTS = Table(
    "parks_departments", {"department_id": "bigint", "department_name": "string"}
)

EMPLOYEE_LOG = Table(
    "employee_log",
    {
        "log_id": "bigint",
        "employee_id": "bigint",
        "action_taken": "string",
        "log_date": "timestamp",
    },
    added_types={"change_id": "bigint"},
    append_only=True,
)

SALARY_CHANGES = Table(
    "salary_changes",
    {
        "change_id": "bigint",
        "batch_id": "bigint",
        "changed_at": "timestamp",
        "op": "string",
        **EMPLOYEE_SALARY.types,
    },
)

EMPLOYEE_INTAKE = Table(
    "employee_intake",
    {
        "intake_id": "bigint",
        "submitted_at": "timestamp",
        **EMPLOYEE_DEMOGRAPHICS.types,
        "birth_date": "string",
        "email_address": "string",
    },
)

ACTIVE_SESSIONS = Table(
    "active_sessions",
    {"session_id": "bigint", "employee_id": "bigint", "last_activity": "timestamp"},
    fed_from_outside=True,
    partition_by="floor(unix_seconds(last_activity) / 86400)",
)

SYSTEM_STATUS = Table(
    "system_status", {"system_name": "string", "fiscal_year_locked": "int"}
)

INPUT_TABLES = (
    LAYOFFS,
    LAYOFF_ARCHIVE,
    LAYOFF_LINES,
    EMPLOYEE_DEMOGRAPHICS,
    EMPLOYEE_SALARY,
    PARKS_DEPARTMENTS,
    EMPLOYEE_LOG,
    SALARY_CHANGES,
    EMPLOYEE_INTAKE,
    ACTIVE_SESSIONS,
    SYSTEM_STATUS,
)


def get_table_by_name(name: str, among: Sequence[Table] = INPUT_TABLES) -> Table:
    """Return the table definition with the given name."""
    tables = {table.name: table for table in among}
    if name not in tables:
        raise ValueError(f"{name} is not one of the tables {', '.join(tables)}")
    return tables[name]


def read_available_tables(
    spark: SparkSession, location: str, named_in: str | None = None
) -> dict[str, DataFrame]:
    """Read existing declared tables, keyed by name, optionally only those in ``named_in``."""
    available = [
        table
        for table in (*INPUT_TABLES, LAYOFFS_CLEAN)
        if table.is_in(spark, location)
    ]
    if not available:
        raise FileNotFoundError(f"there are no tables in {location}")
    selected = [
        table
        for table in available
        if named_in is None or table.name in named_in.lower()
    ]
    return {table.name: table.read(spark, location) for table in selected}


def resolve_reporting_table(
    spark: SparkSession, location: str, name: str | None = None
) -> Table:
    """Return the source table for layoff reports: by default the archive, or the cleaned table."""
    tables = (LAYOFF_ARCHIVE, LAYOFFS_CLEAN)
    if name:
        return get_table_by_name(name, among=tables)
    return next(
        (table for table in tables if table.is_in(spark, location)), LAYOFF_ARCHIVE
    )


def read_reports(
    spark: SparkSession, location: str, name: str | None = None
) -> DataFrame:
    """Read the table selected by ``resolve_reporting_table``."""
    return resolve_reporting_table(spark, location, name).read(spark, location)
