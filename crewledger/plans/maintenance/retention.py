"""Backfill daily session retention over a known range of days."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from crewledger import policy
from crewledger.functions.columns import is_true
from crewledger.functions.dates import as_utc
from crewledger.plans.maintenance.tasks import Task, build_purge_task
from crewledger.sources import files
from crewledger.sources.stored import Layout, StoredTable
from crewledger.sources.tables import ACTIVE_SESSIONS
from crewledger.sources.workspace import Workspace

_LAST_WEEK_RUN_TIMES = tuple(
    policy.YEAR_END_RUN - timedelta(days=days) for days in range(6, -1, -1)
)


def daily_session_retention(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: Sequence[datetime] = _LAST_WEEK_RUN_TIMES,
    retention_days: int = policy.SESSION_RETENTION_DAYS,
) -> DataFrame:
    """Apply the retention policy to ``retained_sessions`` once for each ``as_of`` time.

    The table starts empty. Each row is ingested by the first run at or after its timestamp, or by
    the last run if there is none; rows with a null timestamp go to the first run. Returns the rows
    added, purged and retained per run, as recorded in ``retention_runs``. A restart resumes from
    those records, or starts over if the input has changed.

    Daily partitions both written and purged by this call are deleted. ``superseded_folders`` lists
    any left by an earlier call.
    """
    run_times = sorted(set(map(as_utc, as_of)))
    if not run_times:
        raise ValueError("a purge needs an as-of time")
    workspace = Workspace(spark, input_dir, output_dir)
    sessions = workspace.source(ACTIVE_SESSIONS)
    table = workspace.stored("retained_sessions")
    metrics_table = workspace.stored("retention_runs")
    label_prefix = workspace.label(
        "retain", ACTIVE_SESSIONS, settings=(run_times, retention_days)
    )
    after_run_flags = [
        is_true(col("last_activity") > run_time).cast("int")
        for run_time in run_times[:-1]
    ]
    batch_index = sum(after_run_flags, lit(0))

    metrics, created_folders = [], set()
    for run_index, run_time in enumerate(run_times):
        label, batch_df = f"{label_prefix}-{run_index}", sessions.filter(
            batch_index == run_index
        )
        if label not in table.labels():
            _purge(
                table,
                build_purge_task(label, run_time, retention_days),
                batch_df,
                is_first=run_index == 0,
            )
            created_folders.update(table.version().new_folders())
        metrics.append(
            metrics_table.write_once(
                label,
                lambda: _compute_purge_metrics(
                    run_time, batch_df, table.find(label), metrics[-1:]
                ),
            )
        )
        for folder in created_folders - set(table.version().folders()):
            files.remove_owned_directory(spark, files.join(table.path, folder))
            created_folders.remove(folder)
    return reduce(DataFrame.union, metrics)


def _purge(table: StoredTable, task: Task, batch_df: DataFrame, is_first: bool) -> None:
    existing_df, unchanged_partitions = (
        (batch_df.limit(0), []) if is_first else table.version().split(task.touches)
    )
    layout = Layout(expr(ACTIVE_SESSIONS.partition_by), unchanged_partitions, taken={})
    table.write(task.label, task.change(existing_df.union(batch_df)), layout)


def _compute_purge_metrics(
    run_time: datetime,
    batch_df: DataFrame,
    retained_df: DataFrame,
    previous_metrics: Sequence[DataFrame],
) -> DataFrame:
    rows_added = lit(batch_df.count()).cast("long")
    rows_before = sum(metrics_df.first().rows_kept for metrics_df in previous_metrics)
    return retained_df.agg(
        lit(run_time).alias("as_of"),
        rows_added.alias("rows_added"),
        (rows_added + rows_before - count("*")).alias("rows_purged"),
        count("*").alias("rows_kept"),
        F.min("last_activity").alias("oldest_activity"),
    )
