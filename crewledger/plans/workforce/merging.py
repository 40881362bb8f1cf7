"""Deduplicate employees who were entered under multiple ids."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from crewledger.operators.joins import Lookup, lookup
from crewledger.plans.changes.audit import open_log
from crewledger.plans.workforce.reconciliation import find_duplicate_employees
from crewledger.sources.scratch import materialize
from crewledger.sources.stored import INITIAL_LABEL
from crewledger.sources.tables import (
    ACTIVE_SESSIONS,
    EMPLOYEE_DEMOGRAPHICS,
    EMPLOYEE_LOG,
    EMPLOYEE_SALARY,
)
from crewledger.sources.workspace import Workspace

_BACKFILL_COLUMNS = ("age", "gender")


def merge_duplicate_people(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate employees, backfill nulls, and remap their salary, log and session rows.

    Duplicates match on name and birth date, as in ``duplicate_person_groups``, and the smallest id
    is kept. Dropped ids are first appended to ``merged_employee_ids``, so a restart can finish
    updating all four tables. Returns each employee with a merged id count and per-table row counts.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    # Fail fast on a missing or invalid table, before any other table is modified.
    for table in (EMPLOYEE_SALARY, EMPLOYEE_LOG, ACTIVE_SESSIONS):
        workspace.current(table)
    merge_journal = workspace.stored("merged_employee_ids")
    labels = merge_journal.labels()
    for last_label in labels[-1:]:
        _apply_merges(workspace, last_label, merge_journal.find(last_label))

    duplicates = find_duplicate_employees(workspace.current(EMPLOYEE_DEMOGRAPHICS))
    id_mapping = duplicates.filter("employee_id != first_employee_id")
    id_mapping = id_mapping.select(
        "employee_id", col("first_employee_id").alias("kept_id")
    )
    if not labels or not (id_mapping := materialize(id_mapping)).isEmpty():
        label = f"merge-people-{len(labels) + 1}"
        _apply_merges(workspace, label, merge_journal.write(label, id_mapping))

    sources = {
        "merged_ids": merge_journal.all_parts().select(
            col("kept_id").alias("employee_id")
        ),
        "salary_rows": workspace.current(EMPLOYEE_SALARY),
        "log_rows": open_log(workspace).all_parts(),
        "session_rows": workspace.current(ACTIVE_SESSIONS),
    }
    tagged = [
        df.select("employee_id", lit(name).alias("use")) for name, df in sources.items()
    ]
    by_employee = reduce(DataFrame.union, tagged).groupBy("employee_id")
    counts = by_employee.agg(
        *[count_if(col("use") == name).alias(name) for name in sources]
    )
    employees = workspace.current(EMPLOYEE_DEMOGRAPHICS).select(
        *EMPLOYEE_DEMOGRAPHICS.columns
    )
    return employees.join(counts, "employee_id", "left").fillna(0, list(sources))


def _apply_merges(workspace: Workspace, label: str, id_mapping: DataFrame) -> None:
    id_lookup = Lookup(id_mapping, ["employee_id"])

    def remap_ids(df: DataFrame) -> DataFrame:
        canonical_id = coalesce("kept_id", "employee_id")
        return (
            id_lookup.onto(df).withColumn("employee_id", canonical_id).drop("kept_id")
        )

    def first_non_null(column: str) -> Column:
        return min_by(column, when(isnotnull(column), col("employee_id"))).alias(column)

    def merge_records(employees: DataFrame) -> DataFrame:
        duplicate_groups = id_lookup.onto(employees, "inner").groupBy("kept_id")
        backfill_values = duplicate_groups.agg(
            struct(*map(first_non_null, _BACKFILL_COLUMNS))
        )
        canonical = id_lookup.onto(employees, "anti")
        joined = lookup(
            canonical, backfill_values.toDF("employee_id", "offer"), ["employee_id"]
        )
        backfilled = {
            name: coalesce(name, col("offer")[name]) for name in _BACKFILL_COLUMNS
        }
        return joined.withColumns(backfilled).drop("offer")

    def rewrite_log() -> None:
        log = open_log(workspace)
        log.write_once(f"{INITIAL_LABEL}-{label}", lambda: remap_ids(log.all_parts()))

    workspace.together(
        partial(workspace.revise, EMPLOYEE_DEMOGRAPHICS, label, merge_records),
        partial(workspace.revise, EMPLOYEE_SALARY, label, remap_ids),
        partial(workspace.revise, ACTIVE_SESSIONS, label, remap_ids),
        rewrite_log,
    )
