"""Streaming sessionization to detect sessions that have exceeded the idle timeout."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from crewledger.functions.columns import all_not_null
from crewledger.functions.dates import MICROS_PER_DAY
from crewledger.functions.numbers import floor_divide
from crewledger.operators.intervals import group_into_runs
from crewledger.operators.joins import Lookup
from crewledger.policy import SESSION_RETENTION_DAYS
from crewledger.sources.tables import ACTIVE_SESSIONS
from crewledger.sources.workspace import Workspace
from crewledger.streaming.runner import merge_change_stream


def _aggregate_activity(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("first_activity").alias("first_activity"),
        F.max("last_activity").alias("last_activity"),
        F.sum("activity_rows").alias("activity_rows"),
    ).select("session_id", "first_activity", "last_activity", "activity_rows")


def preaggregate_activity(activity: DataFrame, idle_days: int) -> DataFrame:
    """Aggregate activity into one interval per session and time bucket of ``idle_days``.

    No gap within a bucket can be long enough to close a session window.
    """
    bucket = floor_divide(unix_micros("last_activity"), lit(idle_days * MICROS_PER_DAY))
    events = activity.withColumns(
        {"first_activity": col("last_activity"), "activity_rows": lit(1)}
    )
    return _aggregate_activity(events.groupBy("session_id", bucket))


def update_session_windows(
    windows: DataFrame | None, intervals: DataFrame, idle_days: int
) -> DataFrame:
    """Merge intervals into session windows, and flag those ``expired`` at the latest event time.

    A session window closes after a gap of more than ``idle_days``. Even a hot session contributes
    only a few intervals per batch to the window function, and sessions with no new activity skip it.
    """
    max_gap = idle_days * MICROS_PER_DAY
    start = unix_micros("first_activity")
    end = unix_micros("last_activity")
    unchanged_df = intervals.limit(0)
    if windows is not None:
        existing_df = windows.drop("expired")
        active_ids = Lookup(intervals.select("session_id").distinct(), ["session_id"])
        unchanged_df = active_ids.onto(existing_df, "anti")
        intervals = active_ids.onto(existing_df, "semi").union(intervals)

    merged_df = _aggregate_activity(
        group_into_runs(intervals, ["session_id"], start, end, max_gap)
    )
    max_event_time = unchanged_df.union(intervals).agg(F.max(end)).scalar()
    return unchanged_df.union(merged_df).withColumn(
        "expired", max_event_time - end > max_gap
    )


def stream_session_expiry(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    idle_days: int = SESSION_RETENTION_DAYS,
    rewrite_at: float = 0.25,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the session windows that have been idle for longer than the retention limit.

    Open and expired windows are stored in ``session_spells``. A late row can extend, merge or
    reopen expired windows, which a watermarked session window could not retract. Each batch writes
    only its own activity; see ``merge_change_stream``.
    """
    if idle_days < 1:
        raise ValueError(f"idle_days must be at least 1, not {idle_days}")
    events = ACTIVE_SESSIONS.read_stream(spark, input_dir, files_per_batch)
    windows = merge_change_stream(
        Workspace(spark, input_dir, output_dir),
        "session_spells",
        events.filter(all_not_null("session_id", "last_activity")).drop("employee_id"),
        lambda existing_df, intervals: update_session_windows(
            existing_df, intervals, idle_days
        ),
        rewrite_at,
        lambda activity: preaggregate_activity(activity, idle_days),
    )
    return windows.filter("expired").drop("expired")
