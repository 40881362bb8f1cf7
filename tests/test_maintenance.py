"""Tests that scheduled maintenance tasks are idempotent and run only when due."""

from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

from crewledger.plans.browsing import superseded_folders
from crewledger.plans.maintenance.raises import compound_raises, raised
from crewledger.plans.maintenance.retention import daily_session_retention
from crewledger.plans.maintenance.tasks import (
    period_lock,
    periodic_raise,
    retention_purge,
    year_end_maintenance,
)
from crewledger.sources.tables import ACTIVE_SESSIONS, EMPLOYEE_SALARY, SYSTEM_STATUS
from tests.support import (
    list_parquet_files,
    write_input_file,
    evaluate_column_function,
    count_parquet_rows,
    collect_sorted_rows,
    stored,
    utc,
)


def write_input_salaries(input_dir, *salaries):
    rows = [(n, "A", "B", None, salary, 1) for n, salary in enumerate(salaries)]
    return write_input_file(input_dir, EMPLOYEE_SALARY, rows)


def collect_salaries(df):
    return [salary for _, salary in collect_sorted_rows(df["employee_id", "salary"])]


def test_raise_rounds_half_up_and_skips_out_of_range_results(spark):
    expected = {10: 11, 9: 9, 50_010: 52_511, 0: 0, -10: -10, None: None}
    expected |= {2_045_222_521: 2**31 - 1, 2_045_222_522: 2_045_222_522}
    apply_raise = partial(raised, factor=Decimal("1.05"))
    assert evaluate_column_function(spark, apply_raise, expected, "int") == list(
        expected.values()
    )


def test_raise_applies_once_per_year_and_compounds(spark, inbox, outbox):
    input_dir = write_input_salaries(inbox, 10, 95_000)
    for year in (2027, 2027, 2028, 2027, 2029):
        periodic_raise(spark, input_dir, outbox, year=year)
    assert collect_salaries(EMPLOYEE_SALARY.read(spark, outbox)) == [13, 109_975]
    forecast_df = compound_raises(spark, input_dir, years=3)
    assert collect_sorted_rows(forecast_df["final_salary", "protected_after"]) == [
        (13, None),
        (109_975, 2),
    ]


def test_reads_reflect_raise_written_to_input_directory(spark, inbox):
    data_dir = write_input_salaries(inbox, 1_000)
    periodic_raise(spark, data_dir, data_dir)
    assert collect_salaries(EMPLOYEE_SALARY.read(spark, data_dir)) == [1_050]


def test_retry_does_not_require_files_from_earlier_versions(spark, inbox, outbox):
    input_dir = write_input_salaries(inbox, 1_000)
    for year in (2027, 2028):
        periodic_raise(spark, input_dir, outbox, year=year)
    for file in Path(stored(spark, outbox, "employee_salary").paths()[0]).glob(
        "*.parquet"
    ):
        file.unlink()
    assert collect_salaries(periodic_raise(spark, input_dir, outbox, year=2028)) == [
        1_103
    ]


def test_year_end_run_does_not_reapply_standalone_raise(spark, inbox, outbox):
    write_input_file(inbox, ACTIVE_SESSIONS, [(1, None, utc(2026, 12, 2))])
    write_input_file(inbox, SYSTEM_STATUS, [("fees", None)])
    input_dir = write_input_salaries(inbox, 100, 0)
    periodic_raise(spark, input_dir, outbox, year=2027)

    first_day_df = year_end_maintenance(spark, input_dir, outbox, as_of=utc(2027, 1, 1))
    assert collect_sorted_rows(first_day_df) == [
        ("lock", 1, 1, 1),
        ("purge", 1, 0, 1),
        ("raise", 2, 1, 2),
    ]
    next_day_df = year_end_maintenance(spark, input_dir, outbox, as_of=utc(2027, 1, 2))
    assert ("purge", 1, 1, 0) in collect_sorted_rows(next_day_df)
    assert collect_salaries(EMPLOYEE_SALARY.read(spark, outbox)) == [105, 0]


def test_purge_retains_rows_at_cutoff_or_with_null_timestamp(spark, inbox):
    timestamps = [utc(2026, 3, 1, 11, 59, 59), utc(2026, 3, 1, 12), None]
    input_dir = write_input_file(
        inbox, ACTIVE_SESSIONS, [(n, None, ts) for n, ts in enumerate(timestamps)]
    )
    retained_df = retention_purge(
        spark, input_dir, as_of=datetime(2026, 3, 8, 12), retention_days=7
    )
    assert collect_sorted_rows(retained_df.select("session_id")) == [(1,), (2,)]


def test_purge_retains_rows_added_since_previous_run(spark, inbox, outbox):
    write_input_file(
        inbox, ACTIVE_SESSIONS, [(1, None, utc(2026, 3, 1)), (2, None, utc(2026, 3, 2))]
    )
    retention_purge(spark, str(inbox), outbox, as_of=utc(2026, 3, 31))
    write_input_file(inbox, ACTIVE_SESSIONS, [(3, None, utc(2026, 3, 31, 12))])
    retained_df = retention_purge(spark, str(inbox), outbox, as_of=utc(2026, 4, 1))
    assert collect_sorted_rows(retained_df.select("session_id")) == [(2,), (3,)]


def test_period_lock_writes_nothing_until_due(spark, inbox, outbox):
    input_dir = write_input_file(inbox, SYSTEM_STATUS, [("fees", 0), ("pay", None)])
    due = utc(2030, 6, 30)
    before_due_df = period_lock(
        spark, input_dir, outbox, due=due, as_of=[utc(2030, 6, 29, 23, 59, 59)]
    )
    assert collect_sorted_rows(before_due_df.drop("as_of")) == [
        ("fees", 0),
        ("pay", None),
    ]
    assert stored(spark, outbox, "system_status").labels() == []

    period_lock(spark, input_dir, outbox, due=due, as_of=[due, utc(2031, 1, 1)])
    assert collect_sorted_rows(SYSTEM_STATUS.read(spark, outbox)) == [
        ("fees", 1),
        ("pay", 1),
    ]
    assert len(stored(spark, outbox, "system_status").labels()) == 1


def test_reads_exclude_purged_rows_and_retry_retains_new_rows(spark, inbox):
    def collect_session_ids(df):
        return [
            session_id for (session_id,) in collect_sorted_rows(df.select("session_id"))
        ]

    rows = [(day, None, utc(2026, 3, day, 12)) for day in range(1, 6)]
    data_dir = write_input_file(inbox, ACTIVE_SESSIONS, rows)
    retention_purge(spark, data_dir, data_dir, as_of=utc(2026, 4, 1))
    files_before = list_parquet_files(inbox / "active_sessions")
    write_input_file(inbox, ACTIVE_SESSIONS, [rows[-1]])
    assert collect_session_ids(ACTIVE_SESSIONS.read(spark, data_dir)) == [2, 3, 4, 5, 5]

    for as_of, expected in (utc(2026, 4, 1), [2, 3, 4, 5, 5]), (
        utc(2026, 4, 2),
        [3, 4, 5, 5],
    ):
        assert (
            collect_session_ids(retention_purge(spark, data_dir, data_dir, as_of=as_of))
            == expected
        )
        assert collect_session_ids(ACTIVE_SESSIONS.read(spark, data_dir)) == expected
    assert (
        count_parquet_rows(list_parquet_files(inbox / "active_sessions") - files_before)
        == 1
    )
    [(superseded_dir,)] = collect_sorted_rows(
        superseded_folders(spark, data_dir, table="active_sessions")
    )
    assert collect_session_ids(spark.read.parquet(superseded_dir)) == [2]


def test_rewritten_source_with_extra_rows_creates_no_duplicates(spark, inbox, outbox):
    retention_purge(
        spark, write_input_file(inbox, ACTIVE_SESSIONS, [(1, None, None)]), outbox
    )
    list_parquet_files(inbox).pop().unlink()
    input_dir = write_input_file(
        inbox, ACTIVE_SESSIONS, [(1, None, None), (2, None, None)]
    )
    assert collect_sorted_rows(
        retention_purge(spark, input_dir, outbox).select("session_id")
    ) == [(1,), (2,)]


def test_daily_retention_reports_row_counts_and_deletes_expired_partitions(
    spark, inbox, outbox
):
    timestamps = [
        None,
        utc(2026, 3, 1),
        utc(2026, 3, 8, 6),
        utc(2026, 3, 10, 1),
        utc(2026, 4, 1),
    ]
    input_dir = write_input_file(
        inbox, ACTIVE_SESSIONS, [(1, None, ts) for ts in timestamps]
    )
    run_dates = [utc(2026, 3, day) for day in (10, 11, 13)]
    runs_df = daily_session_retention(
        spark, input_dir, outbox, as_of=run_dates, retention_days=2
    )
    assert collect_sorted_rows(runs_df) == [
        (run_dates[0], 3, 1, 2, timestamps[2]),
        (run_dates[1], 1, 1, 2, timestamps[3]),
        (run_dates[2], 1, 1, 2, timestamps[4]),
    ]
    assert count_parquet_rows(list_parquet_files(f"{outbox}/retained_sessions")) == 2
