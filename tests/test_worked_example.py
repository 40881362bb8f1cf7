"""End-to-end workforce tests on a small synthetic dataset with hand-calculated results."""

from datetime import date

import pytest

from crewledger.catalog import COMMANDS
from crewledger.plans.changes.one_off import ChangeRejectedError
from crewledger.policy import INSERT_ACTION, YEAR_END_RUN
from crewledger.sources import tables
from tests.support import (
    assert_column_values,
    write_input_file,
    collect_sorted_rows,
    run_selected,
    utc,
)

# Wren has no salary row, and 350 is a duplicate of 207 under a different employee ID.
DEMOGRAPHICS_ROWS = [
    (101, "Amara", "Voss", 52, "Female", date(1974, 3, 9)),
    (130, "Ilja", "Brandt", 31, "Male", date(1995, 6, 1)),
    (207, "Mónica", "Teal", 31, "female", date(1994, 2, 2)),
    (244, "Osk", "Fenn", 58, "Male", None),
    (318, "Wren", "Adeyo", 39, None, date(1987, 1, 2)),
    (350, "MONICA ", "teal", 32, "Female", date(1994, 2, 2)),
]

# Osk has two salary rows, and 409 has no demographics record. Non-null salaries average 64,000.
SALARY_ROWS = [
    (101, "Amara", "Voss", "Port Director", 118_000, 20),
    (130, "Ilja", "Brandt", "Crane Driver", 43_000, 20),
    (207, "Mónica", "Teal", "Choir Director", 67_000, 1),
    (244, "Osk", "Fenn", "Stage Manager", 67_000, 1),
    (244, "Osk", "Fenn", "Usher", 9_010, 1),
    (409, "Pia", "Lund", "Lamplighter", 79_990, None),
    (350, "Monica", "Teal", "Ferry Pilot", None, 35),
]
DEPARTMENTS = [(1, "Theatre"), (20, "Harbour"), (35, "Ferries"), (48, "Lighthouse")]

SUNDAY = utc(2026, 5, 10, 23)
CHANGES = [
    (1, 1, None, "update", 130, None, None, "Rigger", 44_000, 20),
    (2, 1, None, "update", 130, None, None, "Foreman", 0, None),
    (3, 1, None, "update", 207, None, None, "Cantor", -1, 1),
    (4, 2, None, "update", 409, None, None, "Lamplighter", None, 48),
    (5, 3, None, "delete", 101, None, None, None, None, None),
    (6, 3, None, "delete", 244, None, None, None, None, None),
    *[(7, 4, SUNDAY, "insert", 318, "Wren", "Adeyo", "Keeper", 60_001, 48)] * 2,
    (8, 5, None, "delete", 999, None, None, None, None, None),
    (9, 5, None, "Delete", 130, None, None, None, None, None),
]
INTAKE = [
    (1, None, 409, "Pia", "Lund", 40, None, "1986-02-28", None),
    (2, None, 101, "PIA", "LUND", 40, None, "1986-02-30", None),
    (3, None, None, "Eli", None, None, "rather not say", "", None),
]
LOG = [
    (n, employee_id, None, None)
    for n, employee_id in enumerate([101, 130, 207, 244, 350, 409, 777])
]

# Maps each report name to the columns to check and their expected rows.
EXPECTED = {
    "above_mean_earners": ("last_name", ["Voss", "Teal", "Fenn", "Lund"]),
    "above_dept_mean": ("last_name", ["Voss", "Teal", "Fenn"]),
    "employees_by_salary": ("salary", [118_000, 79_990, 67_000, 67_000]),
    "young_employees_snapshot": ("id", [130, 207, 350]),
    "well_paid_departments": ("dept_id", [None, 20]),
    "top_earner": ("salary", [118_000]),
    "top_paid_leaders": (
        "full_name salary",
        [("AMARA VOSS", 118_000), ("OSK FENN", 67_000)],
    ),
    "director_pay": ("*", [("Port Director", 118_000), ("Choir Director", 67_000)]),
    "same_age_peers": ("employee_id", [130, 207]),
    "employee_roster": ("employee_id", [101, 130, 207, 244, 244, 350]),
    "payroll_roster": ("employee_id", [None, 101, 130, 207, 244, 244, 350]),
    "salary_beside_mean": ("avg_salary", [64_000] * 7),
    "salary_by_gender": ("*", [("Female", 92_500), ("Male", 39_670)]),
    "salary_beside_gender_mean": ("avg_salary", [92_500] * 3 + [39_670] * 3),
    "age_by_gender": (
        "*",
        [(None, 39, 39, 39), ("Female", 115 / 3, 31, 52), ("Male", 44.5, 31, 58)],
    ),
    "names_by_initial": ("first_name", ["Amara", "Mónica", "MONICA "]),
    "stale_ages": ("employee_id actual_age", [(207, 32)]),
    "duplicate_person_groups": (
        "employee_id first_employee_id",
        [(207, 207), (350, 207)],
    ),
    "duplicate_person_pairs": ("*", [(207, 350, date(1994, 2, 2))]),
    "salary_tiers": (
        "salary_tier",
        [None, *["Entry_Level"] * 2, *["Mid_Level"] * 2, *["Executive"] * 2],
    ),
    "salary_ranks": (
        "salary row_num rank_num dense_rank_num",
        [
            (118_000, 1, 1, 1),
            (79_990, 2, 2, 2),
            (67_000, 3, 3, 3),
            (67_000, 4, 3, 3),
            (43_000, 5, 5, 4),
            (9_010, 6, 6, 5),
            (None, 7, 7, 6),
        ],
    ),
    "above_mean_dept_rank": (
        "employee_name age_group salary_rank",
        [
            ("Amara Voss", "Senior", 1),
            ("Mónica Teal", "Junior", 1),
            ("Osk Fenn", "Senior", 1),
        ],
    ),
    "dept_report": (
        "*",
        [
            ("Theatre", 3, 143_010, 2),
            ("Harbour", 2, 161_000, 1),
            ("Ferries", 1, None, 0),
        ],
    ),
    "dept_report_with_high_earners": ("department_name", ["Theatre", "Harbour"]),
    "dept_headcount_top_salary": (
        "*",
        [(1, 3, 67_000), (20, 2, 118_000), (35, 1, None)],
    ),
    "dept_salary_rank": (
        "dept_id rank_num",
        [(1, 1), (1, 1), (1, 2), (20, 1), (20, 2), (35, 1)],
    ),
    "dept_gender_pay_gap": (
        "gender employees pay_ratio",
        [
            ("female", 1, 67_000 / 47_670),
            ("Male", 2, 38_005 / 47_670),
            ("Female", 1, 118_000 / 80_500),
            ("Male", 1, 43_000 / 80_500),
        ],
    ),
    "old_and_young_staff": ("age_label", ["old"] * 2 + ["young"] * 3),
    "short_titles": (
        "short_title",
        "port direc,crane driv,choir dire,stage mana,usher,lamplighte,ferry pilo".split(
            ","
        ),
    ),
    "first_name_letters": (
        "e_position masked_name",
        [
            (0, "*m*r*"),
            (0, "ilj*"),
            (0, "mónic*"),
            (0, "osk"),
            (3, "wren"),
            (0, "monic* "),
        ],
    ),
    "raise_budget_impact": (
        "department_id payroll_before payroll_after",
        [(1, 143_010, 150_161), (20, 161_000, 169_050), (35, None, None)],
    ),
    "workforce_reconciliation": (
        "*",
        [
            (244, "several_salary_rows"),
            (244, "not_logged"),
            (318, "no_salary"),
            (350, "name_mismatch"),
            (409, "no_demographics"),
            (777, "log_only"),
        ],
    ),
    "merge_duplicate_people": (
        "employee_id merged_ids salary_rows log_rows",
        [
            (101, 0, 1, 1),
            (130, 0, 1, 1),
            (207, 1, 2, 2),
            (244, 0, 2, 1),
            (318, 0, 0, 0),
        ],
    ),
    "check_constraints": (
        "*",
        [
            (2, "employee_id", "duplicate_key"),
            (2, "birth_date", "bad_date"),
            (3, "employee_id", "required"),
            (3, "gender", "too_long"),
            (3, "birth_date", "bad_date"),
        ],
    ),
    "shared_email_addresses": ("intake_id first_intake_id", [(2, 1)]),
    "stream_derive_emails": ("email_address", ["pia.lund@city.example"] * 2 + [None]),
    **dict.fromkeys(
        ["guard_update", "stream_guarded_updates"],
        (
            "occupation salary dept_id",
            [
                ("Port Director", 118_000, 20),
                ("Foreman", 44_000, None),
                ("Cantor", 67_000, 1),
                ("Stage Manager", 67_000, 1),
                ("Usher", 9_010, 1),
                ("Lamplighter", None, 48),
                ("Ferry Pilot", None, 35),
            ],
        ),
    ),
    "guard_delete": ("employee_id", [101, 130, 207, 244, 244, 350, 409]),
    "stream_blocked_deletes": ("*", [(5, 3, None, 101, 1, 118_000)]),
    "stream_audit_inserts": ("*", [(7, 318, INSERT_ACTION, SUNDAY)]),
    "stream_dept_hiring": ("*", [(date(2026, 5, 4), 48, "Lighthouse", 1, 60_001, 1)]),
    "salary_change_impact": (
        "dept_id posts_before posts_after payroll_after",
        [
            (None, 1, 1, 44_000),
            (1, 3, 1, 67_000),
            (20, 2, 1, 118_000),
            (35, 1, 1, None),
            (48, 0, 2, 60_001),
        ],
    ),
    "salary_history": (
        "employee_id version posts total_salary from_change_id to_change_id",
        [
            (101, 1, 1, 118_000, None, None),
            (130, 1, 1, 43_000, None, 1),
            (130, 2, 1, 44_000, 1, None),
            (207, 1, 1, 67_000, None, None),
            (244, 1, 2, 76_010, None, 6),
            (244, 2, 0, None, 6, None),
            (318, 1, 1, 60_001, 7, None),
            (350, 1, 1, None, None, None),
            (409, 1, 1, 79_990, None, 4),
            (409, 2, 1, None, 4, None),
        ],
    ),
    "run_workforce_year": (
        "*",
        [
            (1, "Theatre", 1, 70_350, 1, 0, 0),
            (20, "Harbour", 1, 118_000, 1, 0, 0),
            (35, "Ferries", 1, None, 0, 0, 0),
            (48, "Lighthouse", 2, 60_001, 1, 1, 0),
        ],
    ),
}


def write_staff_tables(input_dir) -> str:
    write_input_file(input_dir, tables.EMPLOYEE_DEMOGRAPHICS, DEMOGRAPHICS_ROWS)
    write_input_file(input_dir, tables.EMPLOYEE_SALARY, SALARY_ROWS)
    return write_input_file(input_dir, tables.PARKS_DEPARTMENTS, DEPARTMENTS)


@pytest.fixture(scope="module")
def reports(request, spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("staff")
    write_input_file(tmp_dir, tables.SALARY_CHANGES, CHANGES)
    write_input_file(tmp_dir, tables.EMPLOYEE_INTAKE, INTAKE)
    write_input_file(tmp_dir, tables.EMPLOYEE_LOG, LOG)
    write_input_file(tmp_dir, tables.ACTIVE_SESSIONS, [])
    input_dir = write_staff_tables(tmp_dir)
    return run_selected(
        request, lambda name: COMMANDS[name](spark, input_dir).toArrow()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    assert_column_values(reports[name].result(), *EXPECTED[name])


def test_change_workflow_updates_salaries_and_audit_log(spark, inbox, outbox):
    input_dir = write_staff_tables(inbox)
    transfer = (61, 7, None, "update", 130, None, None, "Rigger", -5, 1)
    retirement = (62, 7, None, "delete", 409, None, None, None, None, None)
    hire = (63, 8, None, "insert", 318, "Wren", "Adeyo", "Conductor", 96_000, 1)
    write_input_file(inbox, tables.SALARY_CHANGES, [transfer, retirement, hire])

    COMMANDS["load_workforce_tables"](spark, input_dir, outbox)
    COMMANDS["create_table"](spark, input_dir, outbox, table="employee_log")
    COMMANDS["apply_salary_changes"](spark, input_dir, outbox)
    salaries_df = COMMANDS["periodic_raise"](spark, input_dir, outbox)
    # Employee 318's salary exceeds the delete guard's threshold only after the raise.
    with pytest.raises(ChangeRejectedError, match="employee 318"):
        COMMANDS["delete_salaries"](
            spark, input_dir, outbox, label="close", where="dept_id = 1"
        )

    assert collect_sorted_rows(salaries_df["employee_id", "salary"]) == [
        (101, 118_000),
        (130, 45_150),
        (207, 70_350),
        (244, 9_461),
        (244, 70_350),
        (318, 100_800),
        (350, None),
    ]
    audit_log_df = tables.EMPLOYEE_LOG.read(spark, outbox).drop("change_id")
    assert collect_sorted_rows(audit_log_df) == [(1, 318, INSERT_ACTION, YEAR_END_RUN)]
