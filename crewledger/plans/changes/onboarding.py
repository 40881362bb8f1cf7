"""Validate new employee submissions and append them to the staff table."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnotnull, isnull

from crewledger.functions.columns import all_not_null
from crewledger.functions.dates import parse_iso_date
from crewledger.operators.constraints import REASON, check, list_violations, violation
from crewledger.operators.joins import lookup
from crewledger.plans.changes.journal import process_feed
from crewledger.plans.changes.rules import email_address
from crewledger.plans.workforce.loading import DEMOGRAPHICS_RULES
from crewledger.policy import MAIL_DOMAIN
from crewledger.sources.tables import EMPLOYEE_DEMOGRAPHICS, EMPLOYEE_INTAKE
from crewledger.sources.workspace import Workspace

INTAKE_JOURNAL = "intake_journal"

SUBMISSION_RULES = replace(
    DEMOGRAPHICS_RULES,
    max_lengths={**DEMOGRAPHICS_RULES.max_lengths, "email_address": 100},
    iso_dates=["birth_date"],
)


def check_constraints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report every not-null, unique, length and date constraint the submissions would violate."""
    submissions = EMPLOYEE_INTAKE.read(spark, input_dir)
    submitted_ids = (
        submissions.select("intake_id", "employee_id").distinct().drop("intake_id")
    )
    existing_ids = EMPLOYEE_DEMOGRAPHICS.read(spark, input_dir).select("employee_id")
    checked = check(
        submissions, SUBMISSION_RULES, key_uses=submitted_ids.union(existing_ids)
    )
    return list_violations(checked, "intake_id").distinct()


def shared_email_addresses(
    spark: SparkSession, input_dir: str, *, mail_domain: str = MAIL_DOMAIN
) -> DataFrame:
    """List submissions with a duplicate email address, with the id of the first one to use it.

    Addresses are derived from names alone, so employees with the same name would receive each
    other's email.
    """
    with_names = EMPLOYEE_INTAKE.read(spark, input_dir).filter(
        all_not_null("first_name", "last_name")
    )
    emails = with_names.select(
        "intake_id", "employee_id", email_address(mail_domain).alias("email_address")
    )
    intake_id_ranges = emails.groupBy("email_address").agg(
        F.min("intake_id").alias("first_intake_id"),
        F.max("intake_id").alias("last_intake_id"),
    )
    duplicates = intake_id_ranges.filter("first_intake_id < last_intake_id").drop(
        "last_intake_id"
    )
    joined = lookup(emails, duplicates, ["email_address"], "inner")
    return joined.filter("intake_id > first_intake_id").distinct()


def validate_submissions(
    submissions: DataFrame, staff: DataFrame, mail_domain: str
) -> DataFrame:
    """Return each distinct submission with its derived email address and any rejection ``reason``.

    An existing employee keeps their id; a new id is assigned to its first valid submission.
    """
    with_email = submissions.withColumn("email_address", email_address(mail_domain))
    checked = with_email.withColumn(REASON, SUBMISSION_RULES.row_reason())

    valid_ids = checked.filter(isnull(REASON)).select("employee_id", "intake_id")
    all_ids = valid_ids.unionByName(
        staff.select("employee_id"), allowMissingColumns=True
    )
    id_usage = all_ids.groupBy("employee_id").agg(
        bool_or(isnull("intake_id")).alias("is_taken"),
        F.min("intake_id").alias("first_claim"),
        count("*").alias("claims"),
    )

    is_duplicate = col("is_taken") | (col("intake_id") > col("first_claim"))
    reason = coalesce(REASON, violation(is_duplicate, "employee_id", "duplicate_key"))
    joined = lookup(checked, id_usage.filter("claims > 1"), ["employee_id"])
    return joined.select(*submissions.columns, reason.alias(REASON)).distinct()


def append_accepted(staff: DataFrame, decisions: DataFrame) -> DataFrame:
    """Append the accepted submissions to the staff table. Missing email addresses are null."""
    accepted = decisions.filter(isnull(REASON))
    parsed = accepted.withColumn("birth_date", parse_iso_date("birth_date"))
    new_employees = parsed.select(*EMPLOYEE_DEMOGRAPHICS.columns, "email_address")
    return staff.unionByName(new_employees, allowMissingColumns=True)


def onboard_employees(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    mail_domain: str = MAIL_DOMAIN,
) -> DataFrame:
    """Add the email column to the staff table and append valid submissions with their addresses.

    Decisions are first appended to ``intake_journal``. The next version of
    ``employee_demographics`` and ``rejected_submissions`` are derived from the journal, so reruns
    are idempotent.
    """
    workspace = Workspace(spark, input_dir, output_dir)

    def evaluate_submissions(submissions: DataFrame) -> DataFrame:
        staff = workspace.current(EMPLOYEE_DEMOGRAPHICS)
        return validate_submissions(submissions, staff, mail_domain)

    def apply_decisions(label: str, decisions: DataFrame) -> None:
        append = partial(append_accepted, decisions=decisions)
        rejected = decisions.filter(isnotnull(REASON))
        workspace.together(
            lambda: workspace.revise(EMPLOYEE_DEMOGRAPHICS, label, append),
            lambda: workspace.stored("rejected_submissions").write_once(
                label, lambda: rejected
            ),
        )

    feed = workspace.source(EMPLOYEE_INTAKE)
    process_feed(
        workspace,
        INTAKE_JOURNAL,
        feed,
        "intake_id",
        evaluate_submissions,
        apply_decisions,
    )
    return workspace.current(EMPLOYEE_DEMOGRAPHICS)
