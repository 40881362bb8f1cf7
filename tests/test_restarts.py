"""Test that every job that writes tables produces the same output after failures and restarts."""

import inspect
from collections import Counter
from pathlib import Path

import pytest

from crewledger.catalog import QUERIES
from crewledger.sources.stored import StoredTable
from tests.support import collect_sorted_rows, run_selected

JOBS = [
    name
    for name, query in QUERIES.items()
    if "output_dir" in inspect.signature(query).parameters
    and not name.startswith("stream_")
]


class SimulatedFailure(Exception):
    pass


def inject_first_write_failures(
    monkeypatch, attempts_by_dir: dict[Path, Counter]
) -> None:
    """Fail the first write per table and label in these directories, leaving data but no _SUCCESS."""
    original_write = StoredTable.write

    def flaky_write(table, label, *args):
        written_df = original_write(table, label, *args)
        for output_dir in attempts_by_dir.keys() & Path(table.path).parents:
            attempts = attempts_by_dir[output_dir]
            attempts[table.path, label] += 1
            if attempts[table.path, label] == 1:
                Path(table.paths()[-1], "_SUCCESS").unlink()
                raise SimulatedFailure
        return written_df

    monkeypatch.setattr(StoredTable, "write", flaky_write)


def get_readable_labels(table: StoredTable) -> list[str]:
    """Return all labels, or only the latest for retained_sessions, as purges affect older versions."""
    return (
        table.labels()[-1:]
        if table.path.endswith("retained_sessions")
        else table.labels()
    )


def read_stored_tables(spark, output_dir: Path) -> dict:
    """Return the rows of every committed write under ``output_dir``, keyed by table and label."""
    table_paths = {marker.parent.parent for marker in output_dir.rglob("_SUCCESS")}
    return {
        (str(path.relative_to(output_dir)), label): collect_sorted_rows(
            StoredTable(spark, str(path)).find(label)
        )
        for path in table_paths
        for label in get_readable_labels(StoredTable(spark, str(path)))
    }


def assert_recovers_from_failures(
    spark, job, input_dir, baseline_dir: Path, recovery_dir: Path, attempts: Counter
):
    input_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(input_dir).rglob("*")
    }
    expected = collect_sorted_rows(job(spark, input_dir, str(baseline_dir)))

    result = None
    while result is None:
        try:
            result = job(spark, input_dir, str(recovery_dir))
        except SimulatedFailure:
            assert max(attempts.values()) <= 3

    assert attempts
    assert collect_sorted_rows(result) == expected
    recovered_tables = read_stored_tables(spark, recovery_dir)
    baseline_tables = read_stored_tables(spark, baseline_dir)
    assert recovered_tables.keys() == baseline_tables.keys()
    for version_key, rows in baseline_tables.items():
        if version_key[0].endswith("_score"):
            assert recovered_tables[version_key][0] == pytest.approx(rows[0])
        else:
            assert recovered_tables[version_key] == rows

    attempts_before_rerun = attempts.copy()
    assert collect_sorted_rows(job(spark, input_dir, str(recovery_dir))) == expected
    assert attempts == attempts_before_rerun
    assert input_mtimes == {
        path: path.stat().st_mtime_ns for path in Path(input_dir).rglob("*")
    }


@pytest.fixture(scope="module")
def stopped_jobs(request, spark, awkward_tables, tmp_path_factory):
    baseline_dir = tmp_path_factory.mktemp("calm")
    recovery_dir = tmp_path_factory.mktemp("stormy")
    attempts_by_dir = {recovery_dir / name: Counter() for name in JOBS}

    def check_recovery(name):
        output_dirs = baseline_dir / name, recovery_dir / name
        assert_recovers_from_failures(
            spark,
            QUERIES[name],
            awkward_tables,
            *output_dirs,
            attempts_by_dir[output_dirs[1]]
        )

    with pytest.MonkeyPatch.context() as monkeypatch:
        inject_first_write_failures(monkeypatch, attempts_by_dir)
        return run_selected(request, check_recovery)


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_failure_in_every_write(stopped_jobs, name):
    stopped_jobs[name].result()
