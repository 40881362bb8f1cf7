"""Test table definitions, versioned storage, scratch space and snapshots."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crewledger.plans.layoffs.cleaning import clean_layoffs
from crewledger.plans.workforce.staff import young_employees_snapshot
from crewledger.sources.schema import SchemaMismatchError
from crewledger.sources.scratch import (
    materialize,
    create_scratch_dir,
    short_lived_scratch,
)
from crewledger.sources.snapshots import drop_snapshot
from crewledger.sources.tables import (
    ACTIVE_SESSIONS,
    EMPLOYEE_DEMOGRAPHICS,
    LAYOFFS,
    SYSTEM_STATUS,
)
from crewledger.sources.workspace import Workspace
from crewledger.streaming.layoffs import stream_monthly_layoffs
from tests.support import write_input_file, make_df, collect_sorted_rows, stored, utc


def test_every_schema_mismatch_is_reported(spark, tmp_path):
    table = pa.table({"session_id": ["7"], "employee_id": [1], "colour": ["red"]})
    pq.write_table(table, tmp_path / "active_sessions.parquet")
    expected = "colour is not declared; session_id is string, not bigint; last_activity is missing"
    for read in (ACTIVE_SESSIONS.read, ACTIVE_SESSIONS.read_stream):
        with pytest.raises(SchemaMismatchError, match=expected):
            read(spark, str(tmp_path))


def test_read_widens_types_and_reorders_columns_to_match_schema(spark, tmp_path):
    table = pa.table(
        {
            "last_activity": pa.array([datetime(2026, 1, 2, 3)], pa.timestamp("us")),
            "employee_id": pa.array([2], pa.int16()),
            "session_id": pa.array([1], pa.int32()),
        }
    )
    pq.write_table(table, tmp_path / "active_sessions.parquet")
    tokyo_spark = spark.newSession()
    tokyo_spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    tokyo_spark.read.parquet(str(tmp_path)).createTempView("active_sessions")
    for location in (str(tmp_path), "catalog:"):
        sessions_df = ACTIVE_SESSIONS.read(tokyo_spark, location)
        assert dict(sessions_df.dtypes) == ACTIVE_SESSIONS.types
        assert collect_sorted_rows(sessions_df) == [(1, 2, utc(2026, 1, 2, 3))]


def test_reads_partitioned_table(spark, tmp_path):
    df = make_df(
        spark, [("fees", 1, 7), ("pay", None, 8)], **SYSTEM_STATUS.types, day="int"
    )
    df.write.partitionBy("day", "system_name").parquet(
        str(tmp_path / "system_status.parquet")
    )
    assert collect_sorted_rows(SYSTEM_STATUS.read(spark, str(tmp_path))) == [
        ("fees", 1),
        ("pay", None),
    ]
    assert (
        SYSTEM_STATUS.read_stream(spark, str(tmp_path)).columns == SYSTEM_STATUS.columns
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    for location in (str(tmp_path), "catalog:default"):
        with pytest.raises(FileNotFoundError, match="system_status"):
            SYSTEM_STATUS.read(spark, location)


def test_jobs_and_streams_read_from_catalog_database(spark, awkward_tables, tmp_path):
    spark.sql(f"CREATE DATABASE deliveries LOCATION '{tmp_path / 'database'}'")
    LAYOFFS.read(spark, awkward_tables).write.saveAsTable(
        "deliveries.layoffs", format="orc"
    )
    for job in (clean_layoffs, stream_monthly_layoffs):
        result = job(spark, "catalog:deliveries", str(tmp_path / "out"))
        assert collect_sorted_rows(result) == collect_sorted_rows(
            job(spark, awkward_tables)
        )


def test_reads_latest_version_of_stored_table(spark, outbox):
    table = stored(spark, outbox, "system_status")
    for locked in (0, 1):
        table.write(
            f"set-{locked}", make_df(spark, [("fees", locked)], **SYSTEM_STATUS.types)
        )
    assert collect_sorted_rows(SYSTEM_STATUS.read(spark, outbox)) == [("fees", 1)]


def test_write_once_is_idempotent_and_refresh_rewrites_stale_label(spark, outbox):
    table = stored(spark, outbox, "numbers")
    table.write_once("a", lambda: spark.range(1))
    table.write_once("b", lambda: spark.range(2))
    assert table.write_once("a", lambda: pytest.fail("built again")).count() == 1
    assert table.refresh("b", lambda: pytest.fail("built again")).count() == 2
    assert table.latest(before="b").count() == 1
    assert table.all_parts().count() == 3
    assert table.refresh("a", lambda: spark.range(4)).count() == 4
    assert table.labels() == ["a", "b", "a"]


def test_failed_write_is_ignored_and_does_not_block_retry(spark, outbox):
    table = stored(spark, outbox, "numbers")
    table.write("a", spark.range(1))
    uncommitted_dir = Path(outbox, "numbers", "000002-b")
    uncommitted_dir.mkdir()
    pq.write_table(pa.table({"id": [99]}), uncommitted_dir / "part-0.parquet")

    assert table.find("b") is None
    assert (
        collect_sorted_rows(table.latest())
        == collect_sorted_rows(table.all_parts())
        == [(0,)]
    )
    assert collect_sorted_rows(table.write_once("b", lambda: spark.range(2))) == [
        (0,),
        (1,),
    ]
    assert (uncommitted_dir / "part-0.parquet").exists()


def test_label_with_path_traversal_is_rejected(spark, outbox):
    with pytest.raises(ValueError, match="label"):
        stored(spark, outbox, "numbers").write("../elsewhere", spark.range(1))


def test_labels_depend_on_content_and_settings_but_not_row_order(spark, outbox):
    def compute_label(rows, **options):
        df = make_df(spark, rows, a="string", b="string")
        return Workspace(spark, "unused", outbox).label("work", df, **options)

    rows = [("x", None), ("y", "z")]
    assert compute_label(rows) == compute_label(rows[::-1])
    other_labels = [
        compute_label(rows * 2),
        compute_label([(None, "x"), rows[1]]),
        compute_label(rows, settings=1),
    ]
    assert len({compute_label(rows), *other_labels}) == 4


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in scratch_df.inputFiles()
    )


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    def get_first_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    existing_file = get_first_file(materialize(spark.range(3)))
    with short_lived_scratch():
        scoped_file = get_first_file(materialize(spark.range(3)))
        assert scoped_file.exists()
    assert existing_file.exists() and not scoped_file.exists()


def test_scratch_dir_on_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(mock_spark)


def test_snapshot_survives_source_deletion_until_replaced_or_dropped(spark, inbox):
    input_dir = write_input_file(
        inbox, EMPLOYEE_DEMOGRAPHICS, [(1, "Ada", "Orv", 37, None, None)]
    )
    young_employees_snapshot(spark, input_dir, name="young")
    next((inbox / "employee_demographics.parquet").iterdir()).unlink()
    write_input_file(inbox, EMPLOYEE_DEMOGRAPHICS, [(2, "Bo", None, 0, None, None)])
    assert collect_sorted_rows(spark.table("young")) == [(1, "Ada Orv", 37)]

    young_employees_snapshot(spark, input_dir, name="young")
    assert collect_sorted_rows(spark.table("young")) == [(2, None, 0)]

    drop_snapshot(spark, "young")
    drop_snapshot(spark, "young")
    assert not spark.catalog.tableExists("young")
