"""One-off changes defined by a predicate instead of a feed, subject to the same guards.

Predicates and new values are Spark SQL expressions. The caller identifies each change with a
``label``, such as a ticket number, and a change is applied at most once per label.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode, when, zeroifnull

from crewledger.functions.columns import is_true
from crewledger.plans.changes.rules import passes_update_guard
from crewledger.plans.workforce.loading import DEPARTMENT_RULES
from crewledger.policy import PROTECTED_SALARY_THRESHOLD
from crewledger.sources.tables import (
    EMPLOYEE_SALARY,
    PARKS_DEPARTMENTS,
    get_table_by_name,
)
from crewledger.sources.workspace import Workspace

UPDATABLE_COLUMNS = ("occupation", "salary", "dept_id")


class ChangeRejectedError(ValueError):
    """Raised when a change would violate a rule. No part of the change is applied."""


def update_salaries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    label: str,
    where: str,
    values: Mapping[str, str],
) -> DataFrame:
    """Update the salary rows that match ``where``, ignoring new salaries of zero or less.

    ``values`` maps columns to expressions over the old row. Fractions are rounded half away from
    zero, and rows for which the predicate is null are unchanged.
    """
    if disallowed := sorted(values.keys() - UPDATABLE_COLUMNS):
        raise ChangeRejectedError(
            f"only {', '.join(UPDATABLE_COLUMNS)} can be updated, not {disallowed}"
        )
    assignments = {}
    for column, expression in values.items():
        dtype = EMPLOYEE_SALARY.types[column]
        condition = expr(where)
        value = expr(expression) if dtype == "string" else F.round(expr(expression))
        if column == "salary":
            condition &= passes_update_guard(value)
        assignments[column] = when(condition, value.cast(dtype)).otherwise(col(column))

    workspace = Workspace(spark, input_dir, output_dir)
    return workspace.revise(
        EMPLOYEE_SALARY, label, lambda df: df.withColumns(assignments)
    )


def delete_salaries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    label: str,
    where: str,
    protected_above: int = PROTECTED_SALARY_THRESHOLD,
) -> DataFrame:
    """Delete the salary rows that match ``where``; reject the whole change if any is protected."""
    is_target = is_true(expr(where))

    def delete_rows(salaries: DataFrame) -> DataFrame:
        protected = salaries.filter(is_target & (col("salary") > protected_above))
        count, example_id = protected.agg(F.count("*"), F.min("employee_id")).first()
        if count:
            raise ChangeRejectedError(
                f"{count} targeted rows pay more than {protected_above}, as for employee {example_id}"
            )
        return salaries.filter(~is_target)

    return Workspace(spark, input_dir, output_dir).revise(
        EMPLOYEE_SALARY, label, delete_rows
    )


def annualize_hourly_pay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    label: str = "annualize-hourly-pay",
    hourly_up_to: int = 500,
    hours_per_year: int = 2_080,
) -> DataFrame:
    """Convert hourly rates that were entered as salaries to annual pay."""
    return update_salaries(
        spark,
        input_dir,
        output_dir,
        label=label,
        where=f"salary BETWEEN 1 AND {hourly_up_to:d}",
        values={"salary": f"salary * {hours_per_year:d}"},
    )


def remove_unpaid_posts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    label: str = "remove-unpaid-posts",
) -> DataFrame:
    """Delete rows with a salary of zero or less, which inserts allow. Null salaries are kept."""
    return delete_salaries(
        spark, input_dir, output_dir, label=label, where="salary <= 0"
    )


def add_departments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    label: str,
    names: Sequence[str],
) -> DataFrame:
    """Append departments in the given order, with consecutive ids after the current maximum."""

    def append_rows(departments: DataFrame) -> DataFrame:
        max_id = departments.agg(zeroifnull(F.max("department_id")).alias("last_id"))
        exploded = max_id.select(
            "last_id", posexplode(lit(list(names)).cast("array<string>"))
        )
        new_rows = exploded.select(col("last_id") + col("pos") + 1, "col").toDF(
            *departments.columns
        )
        if reason := new_rows.agg(F.min(DEPARTMENT_RULES.row_reason())).first()[0]:
            raise ChangeRejectedError(reason)
        return departments.union(new_rows)

    return Workspace(spark, input_dir, output_dir).revise(
        PARKS_DEPARTMENTS, label, append_rows
    )


def create_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, table: str
) -> DataFrame:
    """Create an empty declared table, such as the archive or audit log, if it does not exist."""
    table_def = get_table_by_name(table)
    workspace = Workspace(spark, input_dir, output_dir)
    for location in (workspace.output_dir, input_dir):
        if table_def.is_in(spark, location):
            return table_def.read(spark, location)
    column_types = {**table_def.types, **table_def.added_types}
    null_columns = [
        lit(None).cast(dtype).alias(name) for name, dtype in column_types.items()
    ]
    return workspace.stored(table).write(
        "opening", spark.range(0).select(*null_columns)
    )
