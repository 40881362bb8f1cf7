"""Maintenance tasks, run individually or as the year-end job. Scheduling is left to the caller."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from crewledger import policy
from crewledger.functions.dates import as_utc
from crewledger.plans.maintenance.raises import raised
from crewledger.sources.stored import PartitionPredicate
from crewledger.sources.tables import (
    ACTIVE_SESSIONS,
    EMPLOYEE_SALARY,
    SYSTEM_STATUS,
    Table,
)
from crewledger.sources.workspace import Workspace


@dataclass(frozen=True)
class Task:
    """An update to a single table, applied once per ``label`` regardless of which job runs it."""

    name: str
    label: str
    table: Table
    change: Callable[[DataFrame], DataFrame]
    affects: Column
    is_due: bool = True
    touches: PartitionPredicate = staticmethod(lambda _: True)

    def table_before(self, workspace: Workspace) -> DataFrame:
        """Return the table snapshot preceding this task, even if the task has already run."""
        return workspace.current(self.table, before=self.label)

    def run(self, workspace: Workspace) -> DataFrame:
        """Write the update if it is due and not yet applied, and return the resulting table."""
        if not self.is_due:
            return self.table_before(workspace)
        return workspace.revise(self.table, self.label, self.change, self.touches)


def _format_timestamp(timestamp: datetime) -> str:
    return as_utc(timestamp).strftime("%Y%m%dT%H%M%S.%f").removesuffix(".000000")


def build_salary_raise_task(department: int, factor: Decimal, year: int) -> Task:
    """Build a task that raises one department's salaries once for the given year."""
    salary = col("salary")
    new_salary = when(col("dept_id") == department, raised(salary, factor)).otherwise(
        salary
    )
    return Task(
        name="raise",
        label=f"raise-{department}-{year}",
        table=EMPLOYEE_SALARY,
        change=lambda salaries: salaries.withColumn("salary", new_salary),
        affects=new_salary != salary,
    )


def build_purge_task(label: str, as_of: datetime, retention_days: int) -> Task:
    """Build a task that purges expired sessions. Rows with a null timestamp are retained."""
    cutoff = as_utc(as_of) - timedelta(days=retention_days)
    last_activity = col("last_activity")
    return Task(
        name="purge",
        label=label,
        table=ACTIVE_SESSIONS,
        change=lambda sessions: sessions.filter(
            last_activity.isNull() | (last_activity >= cutoff)
        ),
        affects=last_activity < cutoff,
        touches=lambda epoch_day: epoch_day is not None
        and timedelta(epoch_day).total_seconds() < cutoff.timestamp(),
    )


def _build_purge_task_for_input(
    workspace: Workspace, as_of: datetime, retention_days: int
) -> Task:
    """Build a purge task whose label changes when new files arrive, so a retry ingests them."""
    label = workspace.as_delivered().label(
        f"purge-{_format_timestamp(as_of)}", ACTIVE_SESSIONS, settings=retention_days
    )
    return build_purge_task(label, as_of, retention_days)


def build_fiscal_lock_task(due: datetime, as_of: datetime) -> Task:
    """Build a task that locks the fiscal year on every system at or after the due time."""
    is_due = as_utc(as_of) >= as_utc(due)
    return Task(
        name="lock",
        label=f"lock-{_format_timestamp(due)}",
        table=SYSTEM_STATUS,
        change=lambda systems: systems.withColumn("fiscal_year_locked", lit(1)),
        affects=lit(is_due) & ~col("fiscal_year_locked").eqNullSafe(1),
        is_due=is_due,
    )


def periodic_raise(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    department: int = policy.RAISE_DEPARTMENT,
    factor: Decimal = policy.RAISE_FACTOR,
    year: int = policy.YEAR_END_RUN.year,
) -> DataFrame:
    """Apply one department's annual raise exactly once.

    Writes the next version of ``employee_salary``. A retry for the same year is a no-op, while
    the next year's raise compounds on this one.
    """
    return build_salary_raise_task(department, factor, year).run(
        Workspace(spark, input_dir, output_dir)
    )


def retention_purge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = policy.YEAR_END_RUN,
    retention_days: int = policy.SESSION_RETENTION_DAYS,
) -> DataFrame:
    """Write the next version of ``active_sessions``, excluding rows past the retention period.

    The table is partitioned by day. A run ingests new files, rewrites the partition containing the
    cutoff, and excludes older partitions; ``superseded_folders`` lists those for removal.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    return _build_purge_task_for_input(workspace, as_of, retention_days).run(workspace)


def period_lock(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    due: datetime = policy.FISCAL_YEAR_CLOSE,
    as_of: Sequence[datetime] = (
        policy.FISCAL_YEAR_CLOSE - timedelta(seconds=1),
        policy.FISCAL_YEAR_CLOSE,
    ),
) -> DataFrame:
    """Lock the fiscal year on every system at or after the closing time.

    Runs once per ``as_of`` time, in the order given, and returns a snapshot of ``system_status``
    after each run. Only the first run for which the lock is due writes the table.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    snapshots = [
        build_fiscal_lock_task(due, run_time)
        .run(workspace)
        .select(lit(as_utc(run_time)).alias("as_of"), "*")
        for run_time in as_of
    ]
    return reduce(DataFrame.union, snapshots)


def _run_and_record(workspace: Workspace, task: Task) -> DataFrame:
    def run_with_metrics() -> DataFrame:
        before_df = task.table_before(workspace)
        after_df = task.run(workspace)
        return before_df.agg(
            lit(task.name).alias("task"),
            count("*").alias("rows_before"),
            count_if(task.affects).alias("rows_changed"),
        ).withColumn("rows_after", after_df.agg(count("*")).scalar())

    if not task.is_due:
        return run_with_metrics()
    return workspace.stored(f"maintenance_runs/{task.name}").write_once(
        task.label, run_with_metrics
    )


def year_end_maintenance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = policy.YEAR_END_RUN,
    lock_due: datetime = policy.FISCAL_YEAR_CLOSE,
) -> DataFrame:
    """Run the annual raise, session purge and fiscal year lock, and return row counts for each.

    Completed tasks are recorded in ``maintenance_runs/<task>``. A restart runs the pending tasks;
    if one wrote its table before the interruption, only its metrics are computed.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    tasks = (
        build_salary_raise_task(
            policy.RAISE_DEPARTMENT, policy.RAISE_FACTOR, as_utc(as_of).year
        ),
        _build_purge_task_for_input(workspace, as_of, policy.SESSION_RETENTION_DAYS),
        build_fiscal_lock_task(lock_due, as_of),
    )
    metrics = workspace.together(
        *[partial(_run_and_record, workspace, task) for task in tasks]
    )
    return reduce(DataFrame.union, metrics)
