"""Salary history per employee, as versions with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from crewledger.operators.windows import LastValue, RunningTotal, look_back
from crewledger.plans.changes.replay import with_outcomes
from crewledger.policy import PROTECTED_SALARY_THRESHOLD
from crewledger.sources.scratch import materialize
from crewledger.sources.tables import EMPLOYEE_SALARY, SALARY_CHANGES
from crewledger.sources.workspace import Workspace


def build_salary_history(salaries: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build one row per version of an employee's post count and total salary.

    Each metric is a running sum of inserts plus an offset from the last update or delete, which
    overwrites its value. This allows three window passes to replace a loop.
    """
    metrics = {
        "posts": lit(1),
        "paid_posts": isnotnull("salary").cast("long"),
        "pay": zeroifnull("salary").cast("long"),
    }
    initial_totals = salaries.groupBy("employee_id").agg(
        *[F.sum(value).alias(f"{name}_added") for name, value in metrics.items()]
    )
    outcome = col("outcome")
    remaining_rows = when(outcome == "updated", col("rows_met")).when(
        outcome == "deleted", 0
    )
    changes = outcomes.filter(outcome.isin("inserted", "updated", "deleted")).select(
        "employee_id",
        "change_id",
        "changed_at",
        *[
            when(outcome == "inserted", v).alias(f"{name}_added")
            for name, v in metrics.items()
        ],
        *[
            (remaining_rows * value).alias(f"{name}_set")
            for name, value in metrics.items()
        ],
    )
    events = materialize(changes.unionByName(initial_totals, allowMissingColumns=True))

    sums, offsets, before, after = {}, {}, {}, {}
    for name in metrics:
        sums[f"{name}_sum"] = RunningTotal(f"{name}_added")
        offsets[f"{name}_shift"] = LastValue(col(f"{name}_set") - col(f"{name}_sum"))
        before[name] = col(f"{name}_sum") + zeroifnull(f"{name}_shift")
        after[name] = coalesce(f"{name}_set", before[name] + col(f"{name}_added"))
    old_total, new_total = (
        when(state["paid_posts"] > 0, state["pay"]) for state in (before, after)
    )
    is_new_version = (after["posts"] != before["posts"]) | ~new_total.eqNullSafe(
        old_total
    )
    counts = {"opened": RunningTotal(is_new_version.cast("long"))}

    windowed = look_back(events, ["employee_id"], ["change_id"], sums, offsets, counts)
    versions = windowed.filter(is_new_version).select(
        "employee_id",
        (col("opened") + 1).alias("version"),
        after["posts"].alias("posts"),
        new_total.alias("total_salary"),
        struct("change_id", "changed_at").alias("opening"),
        (-col("opened")).alias("newest_first"),
    )
    version_ends = {"closing": LastValue("opening")}
    return look_back(
        versions, ["employee_id"], ["newest_first"], version_ends, size_by=events
    ).select(
        "employee_id",
        "version",
        "posts",
        "total_salary",
        col("opening.change_id").alias("from_change_id"),
        col("closing.change_id").alias("to_change_id"),
        col("opening.changed_at").alias("valid_from"),
        col("closing.changed_at").alias("valid_to"),
    )


def salary_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    protected_above: int = PROTECTED_SALARY_THRESHOLD,
) -> DataFrame:
    """Version each employee's post count and total salary for point-in-time lookups.

    Replays the feed on the salary table as originally delivered and writes ``salary_history``. The
    history is rebuilt when either input changes, so late-arriving changes are applied in order and
    duplicates have no effect.
    """
    workspace = Workspace(spark, input_dir, output_dir).as_delivered()
    salaries = workspace.source(EMPLOYEE_SALARY)
    feed = workspace.source(SALARY_CHANGES)
    label = workspace.label(
        "history", EMPLOYEE_SALARY, SALARY_CHANGES, settings=protected_above
    )
    return workspace.stored("salary_history").refresh(
        label,
        lambda: build_salary_history(
            salaries, with_outcomes(feed, salaries, protected_above)
        ),
    )
