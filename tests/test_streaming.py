"""Test that streams match batch results despite split, late or duplicate input and restarts."""

import os
import random
import shutil
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crewledger.catalog import QUERIES
from crewledger.sources.stored import StoredTable
from crewledger.sources.tables import (
    ACTIVE_SESSIONS,
    EMPLOYEE_INTAKE,
    LAYOFFS,
    SALARY_CHANGES,
)
from crewledger.streaming.sessions import stream_session_expiry
from tests.support import (
    write_input_file,
    collect_sorted_rows,
    run_sql,
    stored,
    utc,
)

STREAMED_TABLES = {
    "stream_clean_layoffs": LAYOFFS,
    "stream_monthly_layoffs": LAYOFFS,
    "stream_audit_inserts": SALARY_CHANGES,
    "stream_derive_emails": EMPLOYEE_INTAKE,
    "stream_blocked_deletes": SALARY_CHANGES,
    "stream_guarded_updates": SALARY_CHANGES,
    "stream_dept_hiring": SALARY_CHANGES,
    "stream_session_expiry": ACTIVE_SESSIONS,
}


def inject_second_batch_failures(monkeypatch) -> Counter:
    """Fail each write of the second micro-batch, then fail its retry between write and checkpoint."""
    original_write = StoredTable.write
    failure_counts = Counter()

    def flaky_write(table, label, df):
        written_df = original_write(table, label, df)
        if label == "batch-1" and failure_counts[table.path] < 2:
            failure_counts[table.path] += 1
            if failure_counts[table.path] == 1:
                Path(table.paths()[-1], "_SUCCESS").unlink()
            raise RuntimeError("stopped for the test")
        return written_df

    monkeypatch.setattr(StoredTable, "write", flaky_write)
    return failure_counts


def test_stream_starts_with_empty_source_dir(spark, inbox, outbox):
    (inbox / "employee_intake.parquet").mkdir(parents=True)
    run_stream = QUERIES["stream_derive_emails"]
    assert run_stream(spark, str(inbox), outbox).collect() == []
    write_input_file(
        inbox, EMPLOYEE_INTAKE, [{"intake_id": 1, "first_name": "A", "last_name": "B"}]
    )
    emails_df = run_stream(spark, str(inbox), outbox, mail_domain="parks.example")
    assert collect_sorted_rows(emails_df) == [(1, None, "A", "B", "a.b@parks.example")]


def test_late_events_merge_and_reopen_expired_session_windows(spark, inbox, outbox):
    def day(offset):
        return utc(2026, 1, 1) + timedelta(days=offset)

    def process_events(*events):
        rows = [(session_id, None, day(offset)) for session_id, offset in events]
        return collect_sorted_rows(
            stream_session_expiry(
                spark, write_input_file(inbox, ACTIVE_SESSIONS, rows), outbox
            )
        )

    assert process_events((1, 0), (2, 30)) == []
    expired_windows = [
        (1, day(0), day(0), 1),
        (1, day(60), day(60), 1),
        (2, day(30), day(30), 1),
    ]
    assert process_events((1, 60), (3, 100)) == expired_windows
    assert process_events((1, 30), (2, 55), (2, 70)) == [(1, day(0), day(60), 3)]


def test_state_is_stored_on_disk_without_changing_session_conf(
    spark, awkward_tables, outbox
):
    original_conf = spark.conf.getAll
    QUERIES["stream_guarded_updates"](spark, awkward_tables, outbox)
    assert list(Path(outbox, "checkpoints").rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


def test_file_is_processed_regardless_of_modification_time(spark, inbox, outbox):
    run_stream = QUERIES["stream_derive_emails"]
    run_stream(
        spark, write_input_file(inbox, EMPLOYEE_INTAKE, [{"intake_id": 1}]), outbox
    )
    write_input_file(inbox, EMPLOYEE_INTAKE, [{"intake_id": 2}])
    old_mtime = utc(2001, 1, 1).timestamp()
    os.utime(max((inbox / "employee_intake.parquet").iterdir()), (old_mtime, old_mtime))
    assert collect_sorted_rows(
        run_stream(spark, str(inbox), outbox).select("intake_id")
    ) == [(1,), (2,)]


def test_resuming_existing_table_without_checkpoint_raises(
    spark, awkward_tables, outbox
):
    stored(spark, outbox, "insert_log").write("batch-0", spark.range(1))
    with pytest.raises(FileNotFoundError, match="checkpoints"):
        QUERIES["stream_audit_inserts"](spark, awkward_tables, outbox)


def test_layoff_deduplication_stores_only_row_hashes(spark, awkward_tables, outbox):
    cleaned_df = QUERIES["stream_clean_layoffs"](spark, awkward_tables, outbox)
    seen_hashes_df = stored(spark, outbox, "live_layoffs_seen").all_parts()
    assert [dtype for _, dtype in seen_hashes_df.dtypes] == ["bigint", "bigint"]
    assert seen_hashes_df.count() == cleaned_df.count()
    assert not list(Path(outbox, "checkpoints").rglob("state"))
