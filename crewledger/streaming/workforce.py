"""Apply the audit, e-mail and guard rules to streaming changes that may be late or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from crewledger import policy
from crewledger.functions.columns import all_not_null
from crewledger.functions.dates import utc_week_start
from crewledger.operators.joins import Lookup
from crewledger.plans.changes import rules
from crewledger.plans.workforce.departments import join_departments
from crewledger.sources.scratch import materialize
from crewledger.sources.tables import (
    EMPLOYEE_INTAKE,
    EMPLOYEE_SALARY,
    PARKS_DEPARTMENTS,
    SALARY_CHANGES,
)
from crewledger.sources.workspace import Workspace
from crewledger.streaming.runner import (
    append_deduplicated,
    merge_change_stream,
    merge_deduplicated,
)


def stream_audit_inserts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append one row to ``insert_log`` for each incoming salary insert, keyed by its change ID."""
    changes = SALARY_CHANGES.read_stream(spark, input_dir, files_per_batch)
    inserts = changes.filter(rules.is_valid_insert()).select(
        "change_id", "employee_id", "changed_at"
    )

    def build_log_entries(batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            col("change_id").alias("log_id"),
            "employee_id",
            lit(policy.INSERT_ACTION).alias("action_taken"),
            col("changed_at").alias("log_date"),
        )

    workspace = Workspace(spark, input_dir, output_dir)
    return append_deduplicated(workspace, "insert_log", inserts, build_log_entries)


def stream_derive_emails(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    mail_domain: str = policy.MAIL_DOMAIN,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Derive an e-mail address for each new submission, and append it to ``email_addresses``."""
    intake = EMPLOYEE_INTAKE.read_stream(spark, input_dir, files_per_batch)
    return append_deduplicated(
        Workspace(spark, input_dir, output_dir),
        "email_addresses",
        intake.select("intake_id", "employee_id", "first_name", "last_name"),
        lambda batch_df: batch_df.withColumn(
            "email_address", rules.email_address(mail_domain)
        ),
    )


def stream_blocked_deletes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    protected_above: int = policy.PROTECTED_SALARY_THRESHOLD,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append an alert to ``blocked_deletes`` whenever a delete targets a protected employee.

    Deletes are checked against the salary table as of the start of the run, and are never applied.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    changes = SALARY_CHANGES.read_stream(spark, input_dir, files_per_batch)
    salaries = workspace.source(EMPLOYEE_SALARY)
    protected_lookup = Lookup(
        rules.get_protected_employees(salaries, protected_above), ["employee_id"]
    )
    columns = ["change_id", "batch_id", "changed_at", "employee_id"]
    deletes = changes.filter(rules.is_valid_delete()).select(*columns)

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        return protected_lookup.onto(batch_df, "inner")

    return append_deduplicated(workspace, "blocked_deletes", deletes, build_alerts)


def stream_guarded_updates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rewrite_at: float = 0.25,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply incoming updates to ``current_salaries``, subject to the update guard.

    The stream state holds each employee's latest update, so a late or duplicate update never
    overwrites a newer one. Each batch writes only changed employees; see ``merge_change_stream``.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    changes = SALARY_CHANGES.read_stream(spark, input_dir, files_per_batch)
    initial_df = workspace.source(EMPLOYEE_SALARY).withColumn(
        "last_change_id", lit(None).cast("long")
    )

    def merge_updates(salaries: DataFrame | None, updates: DataFrame) -> DataFrame:
        agg_exprs = [
            F.max(column).alias(column) for column in ("last_update", "last_pay")
        ]
        latest_df = updates.groupBy("employee_id").agg(*agg_exprs)
        updated_df = rules.apply_updates(
            initial_df if salaries is None else salaries, latest_df
        )
        last_change_id = coalesce("update_id", "last_change_id")
        return updated_df.withColumn("last_change_id", last_change_id).drop("update_id")

    updates = rules.get_latest_updates(changes)
    return merge_change_stream(
        workspace, "current_salaries", updates, merge_updates, rewrite_at
    )


def stream_dept_hiring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    threshold: int = policy.HIGH_EARNER_THRESHOLD,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``weekly_hiring`` with hires, added payroll and high earners per department.

    Each batch's new inserts are aggregated by event-time week and merged into the stored report.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    departments = workspace.source(PARKS_DEPARTMENTS)
    changes = SALARY_CHANGES.read_stream(spark, input_dir, files_per_batch)
    inserts = changes.filter(rules.is_valid_insert()).filter(
        all_not_null("changed_at", "dept_id")
    )
    week_start = utc_week_start("changed_at").alias("week_start")
    hires = inserts.select("change_id", week_start, "dept_id", "salary")

    def merge_hires(report_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        measures = {
            "hires": count("*"),
            "added_payroll": F.sum("salary"),
            "high_earners_count": count_if(col("salary") > threshold),
        }
        group_keys = ["week_start", "dept_id"]
        weekly_df = batch_df.groupBy(*group_keys).agg(
            *[expr.alias(name) for name, expr in measures.items()]
        )
        if report_df is not None:
            previous_df = report_df.withColumnRenamed(
                "department_id", "dept_id"
            ).select(*weekly_df.columns)
            weekly_df = (
                previous_df.union(weekly_df)
                .groupBy(*group_keys)
                .agg(*[F.sum(n).alias(n) for n in measures])
            )
        enriched_df = join_departments(materialize(weekly_df), departments)
        return enriched_df.select(
            "week_start", "department_id", "department_name", *measures
        )

    return merge_deduplicated(workspace, "weekly_hiring", hires, merge_hires)
