"""Replay a feed of inserts, updates and deletes with sequential semantics, without a loop.

An employee is absent, deletable, or protected by a salary above the threshold, and a change's
outcome depends on that state. The state is derived from the preceding changes with windows:

* After a delete, or an update to a protected salary, an employee is either absent or protected.
  These are called *boundary* changes.
* A boundary update matches rows if there was an insert since the previous boundary. A delete's
  outcome depends on the last high-salary insert or low-salary update since then.
* A boundary change with no such preceding event ends in the same state as the previous one.

This determines which deletes succeeded. A change matches the rows inserted since the last of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from crewledger.functions.columns import is_true
from crewledger.operators.comparing import compare_totals
from crewledger.operators.joins import lookup
from crewledger.operators.windows import LastValue, RunningTotal, look_back
from crewledger.plans.changes import rules
from crewledger.policy import PROTECTED_SALARY_THRESHOLD
from crewledger.sources.scratch import materialize
from crewledger.sources.tables import EMPLOYEE_SALARY, SALARY_CHANGES


def with_outcomes(
    changes: DataFrame, salaries: DataFrame, protected_above: int
) -> DataFrame:
    """Return each distinct change with its ``outcome`` and the number of salary rows it matched."""
    is_valid = rules.is_valid()
    valid_changes = changes.filter(is_valid)

    # Treat an employee's existing rows as one insert, whose null change id sorts first.
    existing = lookup(
        salaries,
        valid_changes.select("employee_id").distinct(),
        ["employee_id"],
        "semi",
    )
    initial_events = existing.groupBy("employee_id").agg(
        lit("insert").alias("op"),
        F.max("salary").alias("salary"),
        count("*").alias("added"),
    )
    change_events = valid_changes.distinct().withColumn(
        "added", (col("op") == "insert").cast("long")
    )
    events = change_events.unionByName(initial_events, allowMissingColumns=True)
    replayed = _replay(events, protected_above, size_by=valid_changes).filter(
        isnotnull("change_id")
    )

    rejected = changes.filter(~is_valid).distinct()
    return replayed.select(*changes.columns, "outcome", "rows_met").unionByName(
        rejected.withColumns({"outcome": lit("rejected"), "rows_met": lit(0)})
    )


def _replay(events: DataFrame, protected_above: int, size_by: DataFrame) -> DataFrame:
    is_insert = col("op") == "insert"
    is_delete = col("op") == "delete"
    is_pay_update = (col("op") == "update") & rules.passes_update_guard()
    is_high_pay = is_true(col("salary") > protected_above)
    is_boundary = is_delete | (is_pay_update & is_high_pay)

    pay_state = (
        when(is_boundary, "settled")
        .when(is_pay_update, "low")
        .when(is_insert & is_high_pay, "high")
    )
    state_layer = {
        "added_before": RunningTotal("added"),
        "has_new_rows": LastValue(when(is_boundary, False).when(is_insert, True)),
        "last_pay": LastValue(pay_state),
    }
    is_protected_after = coalesce(
        when(is_pay_update & is_high_pay & col("has_new_rows"), True),
        when(is_delete & (col("last_pay") != "settled"), col("last_pay") == "high"),
    )
    protection_layer = {"ended_protected": LastValue(is_protected_after)}
    is_protected = coalesce(is_protected_after, "ended_protected", lit(False))
    delete_layer = {
        "removed_before": LastValue(
            when(is_delete & ~is_protected, col("added_before"))
        )
    }
    windowed = look_back(
        events,
        ["employee_id"],
        ["change_id"],
        state_layer,
        protection_layer,
        delete_layer,
        size_by=size_by,
    )

    row_count = col("added_before") - zeroifnull("removed_before")
    outcome = (
        when(is_insert, "inserted")
        .when(row_count == 0, "no_match")
        .when(is_delete & is_protected, "refused")
        .when(is_delete, "deleted")
        .when(is_pay_update, "updated")
        .otherwise("salary_kept")
    )
    return windowed.withColumns(
        {"outcome": outcome, "rows_met": when(is_insert, 1).otherwise(row_count)}
    )


def apply_outcomes(salaries: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply the changes evaluated by ``with_outcomes`` to the salary table.

    A row is retained unless it precedes its employee's last successful delete, and receives only
    the updates that follow it.
    """
    inserted = outcomes.filter("outcome = 'inserted'").select(
        *salaries.columns, "change_id"
    )
    all_rows = salaries.unionByName(inserted, allowMissingColumns=True)
    deletes = outcomes.filter("outcome = 'deleted'").groupBy("employee_id")
    last_deletes = deletes.agg(F.max("change_id").alias("deleted_by"))
    last_changes = rules.get_latest_updates(outcomes).join(
        last_deletes, "employee_id", "full"
    )
    updated = rules.apply_updates(all_rows, last_changes, since=col("change_id"))
    is_retained = isnull("deleted_by") | (col("change_id") > col("deleted_by"))
    return updated.filter(is_retained).select(*salaries.columns)


def salary_change_outcomes(
    spark: SparkSession,
    input_dir: str,
    *,
    protected_above: int = PROTECTED_SALARY_THRESHOLD
) -> DataFrame:
    """Preview the outcome and matched row count of each requested salary change."""
    feed = SALARY_CHANGES.read(spark, input_dir)
    changes = feed.select(
        "change_id", "op", "employee_id", "first_name", "last_name", "salary"
    )
    outcomes = with_outcomes(
        changes, EMPLOYEE_SALARY.read(spark, input_dir), protected_above
    )
    return outcomes.select("change_id", "outcome", "rows_met")


def salary_change_impact(
    spark: SparkSession,
    input_dir: str,
    *,
    protected_above: int = PROTECTED_SALARY_THRESHOLD
) -> DataFrame:
    """Dry-run the feed and compare each department's post count and payroll before and after."""
    salaries = EMPLOYEE_SALARY.read(spark, input_dir)
    outcomes = with_outcomes(
        SALARY_CHANGES.read(spark, input_dir), salaries, protected_above
    )
    tables = {
        "before": salaries,
        "after": apply_outcomes(salaries, materialize(outcomes)),
    }
    return compare_totals(
        tables, ["dept_id"], count="posts", sums={"payroll": "salary"}
    )
