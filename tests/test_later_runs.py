"""Tests for idempotent reruns and incremental runs of jobs that write to their input directory."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crewledger.catalog import QUERIES
from crewledger.sources import tables
from tests.support import write_input_file, collect_sorted_rows, run_selected
from tests.test_restarts import JOBS

# A final batch for each feed. These rows are independent of earlier data, so the result is the
# same whether a job processes them with the rest or in a separate incremental run.
INCREMENTAL_ROWS = [
    (tables.LAYOFFS, {"company": "Newcomer", "total_laid_off": 3}),
    (tables.LAYOFF_LINES, (10**9, "last.csv", 1, "Newcomer,,,3,,,,,")),
    (
        tables.SALARY_CHANGES,
        (2**62, 10**9, None, "insert", 10**9, "Neu", "Ling", None, 5, 2),
    ),
    (tables.EMPLOYEE_INTAKE, {"intake_id": 10**9, "employee_id": 10**9}),
    (tables.ACTIVE_SESSIONS, (10**9, 10**9, None)),
]

# The year-end job reports row counts for the current run only, so an earlier purge lowers them.
PER_RUN_METRICS = ("rows_before", "rows_changed")


def append_incremental_input(input_dir: Path) -> str:
    """Append the incremental rows and replay some earlier salary changes and intake records."""
    for table in (tables.SALARY_CHANGES, tables.EMPLOYEE_INTAKE):
        write_input_file(
            input_dir,
            table,
            pq.read_table(input_dir / f"{table.name}.parquet").to_pylist()[::2],
        )
    for table, row in INCREMENTAL_ROWS:
        write_input_file(input_dir, table, [row])
    return str(input_dir)


@pytest.fixture(scope="module")
def repeated_jobs(request, spark, awkward_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("later")
    full_input_dir = append_incremental_input(
        shutil.copytree(awkward_tables, root / "whole")
    )

    def check_reruns(name):
        job = QUERIES[name]
        job_dir = str(shutil.copytree(awkward_tables, root / name))
        first_run_rows = collect_sorted_rows(job(spark, job_dir, job_dir))
        success_markers = set(Path(job_dir).rglob("_SUCCESS"))
        assert collect_sorted_rows(job(spark, job_dir, job_dir)) == first_run_rows
        assert set(Path(job_dir).rglob("_SUCCESS")) == success_markers
        incremental_df = job(spark, append_incremental_input(Path(job_dir)), job_dir)
        full_df = job(spark, full_input_dir)
        assert collect_sorted_rows(
            incremental_df.drop(*PER_RUN_METRICS)
        ) == collect_sorted_rows(full_df.drop(*PER_RUN_METRICS))

    return run_selected(request, check_reruns)


@pytest.mark.parametrize("name", JOBS)
def test_rerun_is_idempotent_and_incremental_run_matches_full_run(repeated_jobs, name):
    repeated_jobs[name].result()
