"""Validation and update rules for workforce changes, shared by batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from crewledger.functions.columns import ColumnOrName, as_column, is_true
from crewledger.operators.joins import lookup


def _is_valid_op(op: str) -> Column:
    return col("op").eqNullSafe(op) & isnotnull("employee_id")


def is_valid_insert() -> Column:
    """Check whether a change is an insert with a non-null employee ID, first name and last name."""
    return _is_valid_op("insert") & isnotnull("first_name") & isnotnull("last_name")


def is_valid_update() -> Column:
    """Check whether a change is an update with a non-null employee ID."""
    return _is_valid_op("update")


def is_valid_delete() -> Column:
    """Check whether a change is a delete with a non-null employee ID."""
    return _is_valid_op("delete")


def is_valid() -> Column:
    """Check whether a change is a valid insert, update or delete. All others are rejected."""
    return is_valid_insert() | is_valid_update() | is_valid_delete()


def passes_update_guard(salary: ColumnOrName = "salary") -> Column:
    """Check whether a salary update is allowed: the new value must be positive or null."""
    return ~is_true(as_column(salary) <= 0)


def email_address(domain: str) -> Column:
    """Build ``first.last@domain`` from the lowercased names, or null if either name is null."""
    return concat(lower("first_name"), lit("."), lower("last_name"), lit(f"@{domain}"))


def get_protected_employees(salaries: DataFrame, salary_threshold: int) -> DataFrame:
    """Return employees covered by the delete guard, with ``protected_rows`` and ``top_salary``."""
    by_employee = salaries.filter(col("salary") > salary_threshold).groupBy(
        "employee_id"
    )
    return by_employee.agg(
        count("*").alias("protected_rows"), F.max("salary").alias("top_salary")
    )


def get_latest_updates(changes: DataFrame) -> DataFrame:
    """Return each employee's ``last_update`` and the ``last_pay`` that passes the update guard.

    Both are max aggregations by change ID, so they tolerate out-of-order and duplicate changes
    and support streaming DataFrames.
    """
    valid_salary = when(passes_update_guard(), struct("change_id", "salary"))
    by_employee = changes.filter(is_valid_update()).groupBy("employee_id")
    return by_employee.agg(
        F.max(struct("change_id", "occupation", "dept_id")).alias("last_update"),
        F.max(valid_salary).alias("last_pay"),
    )


def apply_updates(
    salaries: DataFrame, updates: DataFrame, since: Column | None = None
) -> DataFrame:
    """Apply the output of ``get_latest_updates`` to salary rows.

    Adds ``update_id``, the change ID of the employee's latest update. Where ``since`` is not null,
    only updates with a greater change ID are applied.
    """

    def resolve_value(update_col: str, column: str) -> Column:
        should_update = isnotnull(update_col)
        if since is not None:
            should_update &= since.isNull() | (col(update_col)["change_id"] > since)
        return when(should_update, col(update_col)[column]).otherwise(col(column))

    updated_columns = {
        "occupation": resolve_value("last_update", "occupation"),
        "dept_id": resolve_value("last_update", "dept_id"),
        "salary": resolve_value("last_pay", "salary"),
        "update_id": col("last_update.change_id"),
    }
    joined = lookup(salaries, updates, ["employee_id"])
    return joined.withColumns(updated_columns).drop("last_update", "last_pay")
