"""Load the workforce tables and enforce their declared constraints."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from crewledger.operators.constraints import REASON, Constraints, check
from crewledger.sources.figures import build_metrics_table
from crewledger.sources.tables import (
    EMPLOYEE_DEMOGRAPHICS,
    EMPLOYEE_SALARY,
    PARKS_DEPARTMENTS,
    Table,
)
from crewledger.sources.workspace import Workspace

DEMOGRAPHICS_RULES = Constraints(
    required=["employee_id"],
    unique="employee_id",
    max_lengths={"first_name": 50, "last_name": 50, "gender": 10},
)
SALARY_RULES = Constraints(
    required=["employee_id", "first_name", "last_name"],
    max_lengths={"first_name": 50, "last_name": 50, "occupation": 50},
)
DEPARTMENT_RULES = Constraints(
    required=["department_id", "department_name"],
    unique="department_id",
    max_lengths={"department_name": 50},
)

_TABLE_CONSTRAINTS = (
    (EMPLOYEE_DEMOGRAPHICS, DEMOGRAPHICS_RULES),
    (EMPLOYEE_SALARY, SALARY_RULES),
    (PARKS_DEPARTMENTS, DEPARTMENT_RULES),
)


def _load_table(
    workspace: Workspace, table: Table, rows: DataFrame, rules: Constraints
) -> dict:
    label = workspace.label("load", table)
    validate_rows = cache(lambda: check(rows, rules))
    rejected_df = workspace.stored(f"rejected_{table.name}").refresh(
        label, lambda: validate_rows().filter(isnotnull(REASON))
    )
    loaded_df = workspace.stored(table.name).refresh(
        label, lambda: validate_rows().filter(isnull(REASON)).drop(REASON)
    )
    return {
        "table_name": table.name,
        "rows_read": rows.count(),
        "rows_loaded": loaded_df.count(),
        "rows_rejected": rejected_df.count(),
    }


def load_workforce_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the employee, salary and department tables, keeping only rows that pass validation.

    Invalid rows are written unchanged to ``rejected_<table>`` with the constraints they violate.
    All three schemas are validated before anything is written, and a rerun overwrites the tables
    from the source data.
    """
    workspace = Workspace(spark, input_dir, output_dir).as_delivered()
    load_tasks = [
        partial(_load_table, workspace, table, workspace.source(table), rules)
        for table, rules in _TABLE_CONSTRAINTS
    ]
    return build_metrics_table(spark, workspace.together(*load_tasks))


def load_missing_tables(workspace: Workspace) -> None:
    """Load any workforce tables that are not stored yet, leaving existing ones unchanged."""
    workspace = workspace.as_delivered()
    for table, rules in _TABLE_CONSTRAINTS:
        if workspace.stored(table.name).version() is None:
            _load_table(workspace, table, workspace.source(table), rules)
