"""Guarded updates that ignore non-positive salaries, and deletes that protect high earners.

Each job journals the changes it has processed, so a redelivered change is a no-op, regardless of
how the table has changed since.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from crewledger.operators.joins import lookup
from crewledger.plans.changes import rules
from crewledger.plans.changes.journal import process_feed
from crewledger.policy import PROTECTED_SALARY_THRESHOLD
from crewledger.sources.scratch import materialize
from crewledger.sources.tables import EMPLOYEE_SALARY, SALARY_CHANGES
from crewledger.sources.workspace import Workspace


def guard_update(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's updates into the salary table, ignoring new salaries of zero or less.

    Such an update still changes the occupation and department. A late-arriving update never
    overwrites a newer one. Writes ``update_journal`` and the next version of ``employee_salary``.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    feed = workspace.source(SALARY_CHANGES).filter(rules.is_valid_update())

    def apply_decisions(label: str, updates: DataFrame) -> None:
        def merge_updates(salaries: DataFrame) -> DataFrame:
            prior_updates = workspace.stored("update_journal").all_parts(before=label)
            return rules.apply_updates(
                salaries, _mask_stale_updates(updates, prior_updates)
            ).drop("update_id")

        workspace.revise(EMPLOYEE_SALARY, label, merge_updates)

    updates = feed.select(
        "change_id", "op", "employee_id", "occupation", "salary", "dept_id"
    )
    process_feed(
        workspace,
        "update_journal",
        updates,
        "change_id",
        DataFrame.distinct,
        apply_decisions,
    )
    return workspace.current(EMPLOYEE_SALARY)


def _mask_stale_updates(
    updates: DataFrame, prior_updates: DataFrame | None
) -> DataFrame:
    """Return the latest updates, nulling each struct for which a prior run applied a higher id."""
    latest = rules.get_latest_updates(updates)
    if prior_updates is None:
        return latest
    matched = lookup(
        prior_updates, updates.select("employee_id").distinct(), ["employee_id"], "semi"
    )
    applied = rules.get_latest_updates(matched).select(
        "employee_id", struct("*").alias("applied")
    )
    masked_columns = {
        name: when(
            col(name).change_id < col("applied")[name].change_id, None
        ).otherwise(col(name))
        for name in ("last_update", "last_pay")
    }
    return (
        latest.join(applied, "employee_id", "left")
        .withColumns(masked_columns)
        .drop("applied")
    )


def guard_delete(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    protected_above: int = PROTECTED_SALARY_THRESHOLD,
) -> DataFrame:
    """Apply the feed's deletes by batch, rejecting any batch that targets a protected employee.

    Late-arriving rows of a rejected batch are also rejected. Writes the decisions to
    ``delete_journal``, then the protected employees to ``refused_delete_batches``, and finally
    ``employee_salary``.
    """
    workspace = Workspace(spark, input_dir, output_dir)

    def evaluate_deletes(deletes: DataFrame) -> DataFrame:
        protected = rules.get_protected_employees(
            workspace.current(EMPLOYEE_SALARY), protected_above
        )
        checked = materialize(lookup(deletes, protected, ["employee_id"]).distinct())
        journal = workspace.stored("delete_journal").all_parts()
        all_deletes = (
            checked if journal is None else checked.unionByName(journal.drop("refused"))
        )
        rejected_batches = (
            all_deletes.filter(isnotnull("protected_rows"))
            .select("batch_id")
            .distinct()
        )
        return lookup(
            checked, rejected_batches.withColumn("refused", lit(True)), ["batch_id"]
        )

    def apply_decisions(label: str, decisions: DataFrame) -> None:
        def delete_rows(salaries: DataFrame) -> DataFrame:
            # An employee may have become protected since an interrupted run made its decisions.
            protected = rules.get_protected_employees(salaries, protected_above)
            allowed_ids = (
                decisions.filter(isnull("refused")).select("employee_id").distinct()
            )
            target_ids = allowed_ids.join(protected, "employee_id", "anti")
            return lookup(salaries, target_ids, ["employee_id"], "anti")

        violations = decisions.filter(isnotnull("protected_rows")).drop(
            "change_id", "refused"
        )
        workspace.stored("refused_delete_batches").write_once(
            label, violations.distinct
        )
        workspace.revise(EMPLOYEE_SALARY, label, delete_rows)

    feed = workspace.source(SALARY_CHANGES).filter(rules.is_valid_delete())
    deletes = feed.select("change_id", "batch_id", "employee_id")
    process_feed(
        workspace,
        "delete_journal",
        deletes,
        "change_id",
        evaluate_deletes,
        apply_decisions,
    )
    return workspace.current(EMPLOYEE_SALARY)
