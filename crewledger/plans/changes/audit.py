"""Audit logging for inserted salary rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, zeroifnull

from crewledger.functions.dates import as_utc
from crewledger.operators.ranking import with_consecutive_ids
from crewledger.plans.changes.rules import is_valid_insert
from crewledger.policy import INSERT_ACTION, YEAR_END_RUN
from crewledger.sources.stored import INITIAL_LABEL, StoredTable
from crewledger.sources.tables import EMPLOYEE_LOG, SALARY_CHANGES
from crewledger.sources.workspace import Workspace


def open_log(workspace: Workspace) -> StoredTable:
    """Return the stored log, seeded on first use from the input log plus a ``change_id`` column."""
    log = workspace.stored(EMPLOYEE_LOG.name)
    if log.version() is None:
        entries = workspace.source(EMPLOYEE_LOG)
        if "change_id" not in entries.columns:
            entries = entries.withColumn("change_id", lit(None).cast("long"))
        log.write(INITIAL_LABEL, entries)
    return log


def log_inserts(
    workspace: Workspace, inserts: DataFrame, label: str, as_of: datetime
) -> DataFrame:
    """Append an entry for each insert that is not yet logged, and return the full log.

    New entries keep their ``change_id``, which is used to deduplicate inserts that are redelivered
    in this feed or a later one.
    """
    log = open_log(workspace)

    def build_new_entries() -> DataFrame:
        entries = log.all_parts()
        logged = entries.filter(isnotnull("change_id"))
        distinct_inserts = inserts.select("change_id", "employee_id").distinct()
        new_inserts = distinct_inserts.join(logged, "change_id", "anti")
        max_log_id = entries.agg(zeroifnull(F.max("log_id"))).scalar()
        return with_consecutive_ids(new_inserts, "change_id", "position").select(
            (max_log_id + col("position")).alias("log_id"),
            "employee_id",
            lit(INSERT_ACTION).alias("action_taken"),
            lit(as_utc(as_of)).alias("log_date"),
            "change_id",
        )

    log.write_once(label, build_new_entries)
    return log.all_parts().select(*EMPLOYEE_LOG.columns)


def audit_inserts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Append one audit row per inserted salary row, with consecutive ids and the run timestamp."""
    workspace = Workspace(spark, input_dir, output_dir)
    inserts = workspace.source(SALARY_CHANGES).filter(is_valid_insert())
    return log_inserts(
        workspace, inserts, workspace.label("audit", SALARY_CHANGES), as_of
    )
