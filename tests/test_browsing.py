"""Tests for describing tables, diffing table versions and running ad hoc SQL."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crewledger.plans.browsing import describe_tables, last_change, run_sql
from crewledger.plans.changes.one_off import remove_unpaid_posts
from crewledger.plans.maintenance.tasks import periodic_raise
from crewledger.sources.tables import EMPLOYEE_SALARY, INPUT_TABLES, SYSTEM_STATUS
from tests.support import write_input_file, sort_rows, collect_sorted_rows


def test_describe_tables_lists_every_column_with_null_count(spark, awkward_tables):
    expected = []
    for table in INPUT_TABLES:
        arrow_table = pq.read_table(Path(awkward_tables, f"{table.name}.parquet"))
        for column, dtype in table.types.items():
            expected.append(
                (
                    table.name,
                    column,
                    dtype,
                    arrow_table.num_rows,
                    arrow_table[column].null_count,
                )
            )
    assert collect_sorted_rows(describe_tables(spark, awkward_tables)) == sort_rows(
        expected
    )


def test_describe_tables_includes_only_existing_tables(spark, inbox):
    with pytest.raises(FileNotFoundError):
        describe_tables(spark, str(inbox))
    assert collect_sorted_rows(
        describe_tables(spark, write_input_file(inbox, SYSTEM_STATUS, []))
    ) == [
        ("system_status", "fiscal_year_locked", "int", 0, 0),
        ("system_status", "system_name", "string", 0, 0),
    ]


def test_last_change_diffs_against_previous_version(spark, inbox, outbox):
    salary_rows = [
        (1, "A", "B", None, salary, 1) for salary in (100, 100, 105, 0, None)
    ]
    input_dir = write_input_file(inbox, EMPLOYEE_SALARY, salary_rows)

    def collect_changes():
        changes_df = last_change(spark, input_dir, outbox, table="employee_salary")
        return collect_sorted_rows(changes_df["salary", "change"])

    with pytest.raises(FileNotFoundError):
        collect_changes()
    periodic_raise(spark, input_dir, outbox)
    assert collect_changes() == [(100, -2), (105, 1), (110, 1)]
    remove_unpaid_posts(spark, input_dir, outbox)
    assert collect_changes() == [(0, -1)]


@pytest.mark.parametrize(
    ("collation", "condition", "names"),
    [
        ("UTF8_LCASE", "system_name LIKE 'f%s'", ["FEES", "Fées", "fines"]),
        ("UTF8_LCASE", "system_name = 'fees'", ["FEES"]),
        ("UNICODE_CI_AI", "system_name = 'fees'", ["FEES", "Fées"]),
        ("UNICODE_CI_AI", "system_name LIKE 'fè_s'", ["FEES", "Fées"]),
        ("UNICODE_CI_AI", "system_status.system_name not like '%ÉE%'", ["fines"]),
        (
            "UNICODE_CI_AI",
            "is_like(trim(system_name), 'fees')",
            ["FEES", "Fées", "fees "],
        ),
        (
            "UNICODE_CI_AI",
            """length("a LIKE 'b'") = 10 AND system_name = 'fines'""",
            ["fines"],
        ),
    ],
)
def test_sql_string_comparisons_use_collation(
    spark, inbox, collation, condition, names
):
    status_rows = [(name, 0) for name in ("FEES", "Fées", "fees ", "fines", None)]
    input_dir = write_input_file(inbox, SYSTEM_STATUS, status_rows)
    statement = f"SELECT system_name FROM system_status WHERE {condition}"
    result_df = run_sql(
        spark.newSession(), input_dir, statement=statement, collation=collation
    )
    assert sorted(row.system_name for row in result_df.collect()) == names
