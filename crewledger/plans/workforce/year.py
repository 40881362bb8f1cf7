"""Restartable end-to-end annual pipeline for the workforce tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from crewledger import policy
from crewledger.functions.dates import as_utc
from crewledger.operators.constraints import REASON
from crewledger.operators.joins import KeyedTable
from crewledger.plans.changes.applying import apply_salary_changes
from crewledger.plans.changes.onboarding import INTAKE_JOURNAL, onboard_employees
from crewledger.plans.maintenance.tasks import periodic_raise
from crewledger.plans.workforce.departments import join_departments
from crewledger.plans.workforce.loading import load_missing_tables
from crewledger.sources import tables
from crewledger.sources.scratch import materialize
from crewledger.sources.workspace import Workspace

_REPORT_TABLES = (
    tables.EMPLOYEE_DEMOGRAPHICS,
    tables.EMPLOYEE_SALARY,
    tables.PARKS_DEPARTMENTS,
)
_FEED_TABLES = (tables.EMPLOYEE_INTAKE, tables.SALARY_CHANGES, tables.EMPLOYEE_LOG)


def run_workforce_year(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = policy.YEAR_END_RUN,
) -> DataFrame:
    """Load tables, onboard employees, apply salary changes and the annual raise, then report.

    Each stage writes its tables and rejected rows as it does when run standalone. The department
    report is written to ``reports/workforce_year``. Reruns process only new submissions and
    changes: the tables are loaded once, and the raise is applied once per year.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    # Fail fast on a schema mismatch, before the first stage runs.
    for table in (*_REPORT_TABLES, *_FEED_TABLES):
        workspace.source(table)

    load_missing_tables(workspace)
    onboard_employees(spark, input_dir, workspace.output_dir)
    apply_salary_changes(spark, input_dir, workspace.output_dir, as_of=as_of)
    periodic_raise(spark, input_dir, workspace.output_dir, year=as_utc(as_of).year)

    versions = [workspace.stored(table.name).labels() for table in _REPORT_TABLES]
    label = workspace.label("report", settings=versions)
    return workspace.stored("reports/workforce_year").refresh(
        label, lambda: _build_department_report(workspace)
    )


def _build_department_report(workspace: Workspace) -> DataFrame:
    demographics, salaries, departments = map(workspace.current, _REPORT_TABLES)
    accepted = workspace.stored(INTAKE_JOURNAL).all_parts().filter(isnull(REASON))
    known_ids = demographics.select("employee_id", lit(True).alias("is_known"))
    employees = known_ids.join(
        accepted.select("employee_id", "intake_id"), "employee_id", "left"
    )
    joined = KeyedTable(materialize(employees), ["employee_id"]).onto(salaries)
    metrics = {
        "total_employees": count("*"),
        "total_payroll": F.sum("salary"),
        "high_earners_count": count_if(col("salary") > policy.HIGH_EARNER_THRESHOLD),
        "onboarded_posts": count("intake_id"),
        "unmatched_posts": count_if(isnull("is_known")),
    }
    totals = joined.groupBy("dept_id").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    report = join_departments(materialize(totals), departments)
    return report.select("department_id", "department_name", *metrics)
