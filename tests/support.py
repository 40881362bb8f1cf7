"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.joins import BROADCAST_BYTES_SETTING
from crewledger.operators.skew import MIN_HOT_ROWS_SETTING
from crewledger.sources.stored import StoredTable
from crewledger.sources.tables import INPUT_TABLES, Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Force inputs of a few dozen rows through the code paths for very large, skewed tables.
LARGE_TABLE_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    MIN_HOT_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_selected(request: pytest.FixtureRequest, func: Callable) -> dict[str, Future]:
    """Call ``func`` with the ``name`` parameter of each selected test using the requesting fixture.

    Calls run concurrently because single-threaded query planning dominates on small tables.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(func, name) for name in names}


def write_input_file(
    input_dir: Path, table: Table, rows: Iterable[Sequence | Mapping]
) -> str:
    """Append a Parquet file to a table in ``input_dir``. Columns omitted from a mapping are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row, strict=True))
        for row in rows
    ]
    table_dir = input_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{part_number:03d}.parquet",
    )
    return str(input_dir)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Create a small DataFrame with columns specified as ``name="type"``."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def evaluate_column_function(
    spark: SparkSession, func: Callable, values: Iterable, dtype="string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, enumerate(values), position="int", value=dtype)
    return [row[0] for row in df.orderBy("position").select(func("value")).collect()]


def stored(spark: SparkSession, output_dir: str, name: str) -> StoredTable:
    """Return a table that a job wrote to ``output_dir``."""
    return StoredTable(spark, f"{output_dir}/{name}")


def list_parquet_files(root_dir: str | Path) -> set[Path]:
    """Recursively list the Parquet part files under ``root_dir``."""
    return set(Path(root_dir).rglob("part-*.parquet"))


def count_parquet_rows(files: Iterable[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(input_dir) / f"{table.name}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first, for order-insensitive comparison."""

    def sort_key(row: Iterable) -> list:
        values = [sort_key(v.values()) if isinstance(v, dict) else v for v in row]
        return [
            (v is not None, round(v, 4) if isinstance(v, float) else v) for v in values
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_column_values(table: pa.Table, columns: str, expected: Sequence) -> None:
    """Assert that the named columns (``*`` for all) match the expected rows in any order.

    For a single column, pass scalar values instead of rows.
    """
    selected = table if columns == "*" else table.select(columns.split())
    expected_rows = zip(expected) if selected.num_columns == 1 else expected
    _assert_rows_equal(collect_sorted_rows(selected), sort_rows(expected_rows))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and small float differences."""
    assert actual.schema.names == expected.schema.names
    assert _get_normalized_types(actual) == _get_normalized_types(expected)
    _assert_rows_equal(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    assert list(map(len, actual)) == list(map(len, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_normalized_types(table: pa.Table) -> list[pa.DataType]:
    """Return the column types with timezone-aware timestamps normalized to UTC."""
    utc_timestamp_type = _ARROW_TYPES["timestamp"]
    return [
        utc_timestamp_type if getattr(dtype, "tz", None) else dtype
        for dtype in table.schema.types
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
