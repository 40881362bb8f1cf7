"""Tests for ad hoc updates, deletes and inserts."""

import pytest

from crewledger.plans.changes.one_off import (
    ChangeRejectedError,
    add_departments,
    delete_salaries,
    update_salaries,
)
from crewledger.sources.tables import EMPLOYEE_SALARY, PARKS_DEPARTMENTS
from tests.support import write_input_file, collect_sorted_rows, stored


@pytest.fixture
def folder(inbox):
    rows = [(1, 100_001, 1), (2, 100_000, 1), (3, 5, 1), (4, None, 2), (5, 50, None)]
    return write_input_file(
        inbox, EMPLOYEE_SALARY, [(n, "A", "B", "Clerk", *rest) for n, *rest in rows]
    )


def test_update_validates_and_rounds_salaries_and_is_idempotent(spark, folder, outbox):
    values = {
        "salary": "salary / 2 - 10",
        "dept_id": "dept_id + 8",
        "occupation": "NULL",
    }
    for _ in range(2):
        updated_df = update_salaries(
            spark, folder, outbox, label="a", where="dept_id > 0", values=values
        )
    assert collect_sorted_rows(updated_df.drop("first_name", "last_name")) == [
        (1, None, 49_991, 9),
        (2, None, 49_990, 9),
        (3, None, 5, 9),
        (4, None, None, 10),
        (5, "Clerk", 50, None),
    ]


def test_update_rejects_changes_to_employee_id(spark, folder):
    with pytest.raises(ChangeRejectedError, match="employee_id"):
        update_salaries(
            spark, folder, label="t1", where="true", values={"employee_id": "1"}
        )


def test_delete_matching_protected_row_removes_nothing(spark, folder, outbox):
    with pytest.raises(ChangeRejectedError, match="employee 1"):
        delete_salaries(spark, folder, outbox, label="t1", where="dept_id = 1")
    assert stored(spark, outbox, "employee_salary").labels() == []


def test_delete_retains_rows_where_predicate_is_null(spark, folder):
    remaining_df = delete_salaries(
        spark, folder, label="t1", where="dept_id > 0 AND employee_id > 1"
    )
    assert collect_sorted_rows(remaining_df.select("employee_id")) == [(1,), (5,)]


def test_add_departments_assigns_sequential_ids_and_validates_names(
    spark, inbox, outbox
):
    input_dir = write_input_file(inbox, PARKS_DEPARTMENTS, [])
    add_departments(spark, input_dir, outbox, label="t1", names=["Pools", "Arboretum"])
    with pytest.raises(ChangeRejectedError, match="department_name:too_long"):
        add_departments(
            spark, input_dir, outbox, label="t2", names=["Trails", "x" * 51]
        )
    departments_df = add_departments(
        spark, input_dir, outbox, label="t2", names=["Trails"]
    )
    assert collect_sorted_rows(departments_df) == [
        (1, "Pools"),
        (2, "Arboretum"),
        (3, "Trails"),
    ]
