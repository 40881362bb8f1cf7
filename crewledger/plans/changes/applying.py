"""Incrementally merge the change feed into the salary table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, inline, isnull, lit, struct, when

from crewledger.functions.columns import is_true
from crewledger.operators.comparing import changed_rows
from crewledger.operators.joins import Lookup, lookup
from crewledger.plans.changes import rules
from crewledger.plans.changes.audit import log_inserts
from crewledger.plans.changes.journal import process_feed
from crewledger.plans.changes.replay import apply_outcomes, with_outcomes
from crewledger.policy import PROTECTED_SALARY_THRESHOLD, YEAR_END_RUN
from crewledger.sources.scratch import materialize
from crewledger.sources.tables import EMPLOYEE_SALARY, SALARY_CHANGES
from crewledger.sources.workspace import Workspace

_JOURNAL_TABLE = "salary_change_journal"
_OPENINGS_TABLE = "salary_change_openings"


def apply_salary_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = YEAR_END_RUN,
    protected_above: int = PROTECTED_SALARY_THRESHOLD,
) -> DataFrame:
    """Merge the feed into the salary table under the audit, update-guard and delete-guard rules.

    Outcomes are first appended to ``salary_change_journal``, so no change is applied twice. The
    next version of ``employee_salary`` and the new entries in ``employee_log`` and
    ``rejected_salary_changes`` are derived from the journal.

    A change is late if a newer one for the same employee has already been applied. It is applied
    in order by replaying the employee's changes on their baseline rows (those from before their
    first change), stored in ``salary_change_openings``. Unaffected rows retain modifications by
    other jobs, such as a raise. A late change that would alter a row modified by another job is
    rejected as ``change_id:too_late``.
    """
    workspace = Workspace(spark, input_dir, output_dir)

    def evaluate_changes(changes: DataFrame) -> DataFrame:
        salaries = workspace.current(EMPLOYEE_SALARY)
        history = _Past.before(workspace, None, protected_above)
        if history is None:
            on_time_changes = changes.withColumn("late", lit(False))
            return with_outcomes(on_time_changes, salaries, protected_above)
        return history.decide(changes, salaries)

    def apply_decisions(label: str, outcomes: DataFrame) -> None:
        history = _Past.before(workspace, label, protected_above)

        def merge_changes(salaries: DataFrame) -> DataFrame:
            late_changes = outcomes.filter(col("late") & _is_eligible())
            if history is not None and not late_changes.isEmpty():
                _, salaries = history.take_in(late_changes, salaries)
            return apply_outcomes(salaries, outcomes.filter(~col("late")))

        def get_baseline_rows() -> DataFrame:
            affected_ids = _distinct_employee_ids(outcomes.filter(_is_eligible()))
            new_ids = (
                affected_ids
                if history is None
                else affected_ids.subtract(_distinct_employee_ids(history.changes))
            )
            salaries = workspace.current(EMPLOYEE_SALARY, before=label)
            return lookup(salaries, new_ids, ["employee_id"], "semi")

        def write_salaries() -> None:
            workspace.revise(EMPLOYEE_SALARY, label, merge_changes)
            if not workspace.is_trial:
                workspace.stored(_OPENINGS_TABLE).write_once(label, get_baseline_rows)

        inserted = outcomes.filter("outcome = 'inserted'")
        not_applied = outcomes.filter("outcome IN ('rejected', 'refused', 'too_late')")
        rejections = not_applied.withColumn("reason", _reason_not_applied())
        quarantine = workspace.stored("rejected_salary_changes")
        workspace.together(
            write_salaries,
            lambda: log_inserts(workspace, inserted, label, as_of),
            lambda: quarantine.write_once(label, lambda: rejections),
        )

    feed = workspace.source(SALARY_CHANGES)
    process_feed(
        workspace, _JOURNAL_TABLE, feed, "change_id", evaluate_changes, apply_decisions
    )
    return workspace.current(EMPLOYEE_SALARY)


@dataclass(frozen=True)
class _Past:
    """Previously applied ``changes`` and the affected employees' baseline rows (``openings``)."""

    changes: DataFrame
    openings: DataFrame
    protected_above: int

    @staticmethod
    def before(
        workspace: Workspace, label: str | None, protected_above: int
    ) -> "_Past | None":
        journal = workspace.stored(_JOURNAL_TABLE).all_parts(before=label)
        if journal is None:
            return None
        changes = journal.filter(_is_eligible()).select(*SALARY_CHANGES.columns)
        return _Past(
            changes, workspace.stored(_OPENINGS_TABLE).all_parts(), protected_above
        )

    def decide(self, changes: DataFrame, salaries: DataFrame) -> DataFrame:
        """Compute outcomes for late changes first, then for the rest on the corrected table."""
        high_water_marks = self.changes.groupBy("employee_id").agg(
            F.max("change_id").alias("reached")
        )
        is_late = is_true(rules.is_valid() & (col("change_id") < col("reached")))
        flagged = lookup(changes, high_water_marks, ["employee_id"]).withColumn(
            "late", is_late
        )
        flagged = materialize(flagged.drop("reached"))
        late_changes = flagged.filter("late")
        on_time_changes = flagged.filter("NOT late")
        if late_changes.isEmpty():
            return with_outcomes(on_time_changes, salaries, self.protected_above)
        late_outcomes, corrected_salaries = self.take_in(late_changes, salaries)
        outcomes = with_outcomes(
            on_time_changes, corrected_salaries, self.protected_above
        )
        return outcomes.unionByName(late_outcomes)

    def take_in(
        self, late_changes: DataFrame, salaries: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Replay late-arriving changes and return their outcomes and the corrected salary table."""
        affected = Lookup(_distinct_employee_ids(late_changes), ["employee_id"])
        baseline = materialize(affected.onto(self.openings, "semi"))
        prior_changes = materialize(
            affected.onto(self.changes, "semi").withColumn("late", lit(False))
        )
        all_changes = materialize(
            prior_changes.union(late_changes.select(*prior_changes.columns))
        )
        old_outcomes, new_outcomes = (
            materialize(with_outcomes(changes, baseline, self.protected_above))
            for changes in (prior_changes, all_changes)
        )

        # Compute current rows - old replay + new replay. A negative count is a conflict: a row
        # that the late changes replace has been modified by another job.
        current_rows = affected.onto(salaries, "semi")
        combined_rows = current_rows.union(apply_outcomes(baseline, new_outcomes))
        row_counts = materialize(
            changed_rows(apply_outcomes(baseline, old_outcomes), combined_rows)
        )
        conflicts = _distinct_employee_ids(row_counts.filter("change < 0")).withColumn(
            "too_late", lit(True)
        )
        conflicts = Lookup(conflicts, ["employee_id"])

        row_copies = array_repeat(struct(*salaries.columns), col("change").cast("int"))
        replayed = conflicts.onto(row_counts, "anti").select(inline(row_copies))
        unchanged = affected.onto(salaries, "anti").union(
            conflicts.onto(current_rows, "semi")
        )
        outcome = when(col("too_late"), "too_late").otherwise(col("outcome"))
        outcomes = conflicts.onto(new_outcomes.filter("late")).withColumn(
            "outcome", outcome
        )
        return outcomes.drop("too_late"), unchanged.union(replayed)


def _distinct_employee_ids(df: DataFrame) -> DataFrame:
    return df.select("employee_id").distinct()


def _is_eligible() -> Column:
    return ~col("outcome").isin("rejected", "too_late")


def _reason_not_applied() -> Column:
    return (
        when(col("outcome") == "refused", "salary:protected")
        .when(col("outcome") == "too_late", "change_id:too_late")
        .when(~is_true(col("op").isin("insert", "update", "delete")), "op:unknown")
        .when(isnull("employee_id"), "employee_id:required")
        .when(isnull("first_name"), "first_name:required")
        .otherwise("last_name:required")
    )
