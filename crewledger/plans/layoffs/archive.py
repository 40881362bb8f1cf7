"""Upsert incoming reports into the archive and preview which reports would be replaced."""

import logging
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from crewledger.functions.columns import all_not_null
from crewledger.operators.comparing import compare_totals
from crewledger.operators.grouping import with_match_digest
from crewledger.operators.joins import lookup
from crewledger.plans.changes.journal import process_feed
from crewledger.plans.layoffs import cleaning
from crewledger.plans.layoffs.cleaning import (
    LABEL_RULES,
    LabelRules,
    has_no_layoff_metrics,
)
from crewledger.sources.figures import build_metrics_table
from crewledger.sources.tables import LAYOFF_ARCHIVE, LAYOFFS
from crewledger.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Merge key: an incoming report replaces the archived reports that match it on these columns.
# A report with a null in any key column replaces nothing and is never replaced.
REPORT_KEY_COLUMNS = ("company", "location", "date")


def drop_superseded_reports(archive: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the archived reports whose merge key matches no incoming report."""
    keyed_archive, join_keys = with_match_digest(archive, REPORT_KEY_COLUMNS)
    keyed_incoming, _ = with_match_digest(
        incoming.filter(all_not_null(*REPORT_KEY_COLUMNS)), REPORT_KEY_COLUMNS
    )
    return lookup(
        keyed_archive, keyed_incoming.select(*join_keys).distinct(), join_keys, "anti"
    ).drop(*join_keys)


def restated_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview the merge by comparing totals before and after for each key it would replace."""
    incoming = cleaning.stage(
        LAYOFFS.read(spark, input_dir).filter(~has_no_layoff_metrics())
    )
    tables = {"before": LAYOFF_ARCHIVE.read(spark, input_dir), "after": incoming}
    comparison = compare_totals(
        {
            name: table.filter(all_not_null(*REPORT_KEY_COLUMNS))
            for name, table in tables.items()
        },
        REPORT_KEY_COLUMNS,
        count="reports",
        sums={"layoffs": "total_laid_off"},
    )
    return comparison.filter("reports_before > 0 AND reports_after > 0")


def merge_into_archive(
    workspace: Workspace, raw: DataFrame, label_rules: LabelRules
) -> DataFrame:
    """Clean and merge raw reports not seen in an earlier delivery, and return the archive."""
    # Fail fast on a missing or invalid archive, before the expensive cleaning step.
    workspace.current(LAYOFF_ARCHIVE)
    keyed, digest_columns = with_match_digest(raw, LAYOFFS.columns)
    feed = keyed.withColumn("report_id", struct(*digest_columns)).drop(*digest_columns)
    stage = partial(cleaning.stage, label_rules=label_rules, alike_in=["report_id"])
    merge = partial(_merge, workspace)
    process_feed(workspace, "delivery_journal", feed, "report_id", stage, merge)
    return workspace.current(LAYOFF_ARCHIVE)


def _merge(workspace: Workspace, label: str, staged: DataFrame) -> None:
    # Backfilling does not affect merge keys, so defer it to the pass that writes the archive.
    incoming = staged.filter(~has_no_layoff_metrics())

    @cache
    def get_affected_months() -> set[int]:
        keyed_reports = incoming.filter(all_not_null(*REPORT_KEY_COLUMNS))
        months = keyed_reports.selectExpr(LAYOFF_ARCHIVE.partition_by).distinct()
        return {month for (month,) in months.collect()}

    def merge(archive: DataFrame) -> DataFrame:
        retained, added = workspace.together(
            lambda: drop_superseded_reports(archive, incoming),
            lambda: cleaning.finalize_reports(staged),
        )
        return retained.unionByName(added)

    unparseable = cleaning.get_unparseable_dates(staged).drop("report_id")
    workspace.stored("layoffs_unreadable_dates").write_once(label, lambda: unparseable)
    merged = workspace.revise(
        LAYOFF_ARCHIVE,
        label,
        merge,
        touches=lambda month: month in get_affected_months(),
    )

    def compute_merge_metrics() -> DataFrame:
        num_added = incoming.count()
        num_kept = merged.count() - num_added
        num_replaced = (
            workspace.current(LAYOFF_ARCHIVE, before=label).count() - num_kept
        )
        counts = {
            "rows_kept": num_kept,
            "rows_replaced": num_replaced,
            "rows_added": num_added,
        }
        log.info("merged a delivery into the archive: %s", counts)
        return build_metrics_table(workspace.spark, [counts])

    workspace.stored("layoff_archive_merges").write_once(label, compute_merge_metrics)


def upsert_layoff_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    label_rules: LabelRules = LABEL_RULES,
) -> DataFrame:
    """Clean the raw reports and upsert them into the archive, replacing those with matching keys.

    New reports are first appended to ``delivery_journal``. Each is identified by its raw values
    and merged only once, even if it is redelivered or the label rules change. Only the affected
    month partitions of ``layoff_archive`` are rewritten. The kept, replaced and added row counts
    are written to ``layoff_archive_merges``.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    return merge_into_archive(workspace, workspace.source(LAYOFFS), label_rules)
