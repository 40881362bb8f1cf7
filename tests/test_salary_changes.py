"""Test salary changes: set-based versus sequential replay, and incremental feeds across runs."""

import random
from itertools import product

from crewledger.plans.changes.applying import apply_salary_changes
from crewledger.plans.changes.audit import audit_inserts
from crewledger.plans.changes.guards import guard_delete, guard_update
from crewledger.plans.changes.journal import get_unprocessed_rows
from crewledger.plans.changes.onboarding import onboard_employees
from crewledger.plans.changes.replay import salary_change_outcomes
from crewledger.plans.maintenance.tasks import periodic_raise
from crewledger.sources.tables import (
    EMPLOYEE_DEMOGRAPHICS,
    EMPLOYEE_INTAKE,
    EMPLOYEE_LOG,
    EMPLOYEE_SALARY,
    SALARY_CHANGES,
)
from tests.support import (
    LARGE_TABLE_SETTINGS,
    write_input_file,
    make_df,
    sort_rows,
    collect_sorted_rows,
    settings,
    stored,
    utc,
)

LOW, HIGH = 100_000, 100_001
CHANGE_CASES = [
    ("insert", LOW),
    ("insert", HIGH),
    ("update", LOW),
    ("update", HIGH),
    ("update", 0),
]
CHANGE_CASES += [("delete", None)]


def post(employee_id, salary):
    return {
        "employee_id": employee_id,
        "first_name": "A",
        "last_name": "B",
        "salary": salary,
    }


def change(change_id, op, employee_id, salary=None, **overrides):
    metadata = {"change_id": change_id, "batch_id": change_id, "op": op}
    trace_fields = {"occupation": f"job {change_id}", "dept_id": change_id}
    return post(employee_id, salary) | metadata | trace_fields | overrides


def replay_sequentially(initial_rows, changes):
    """Apply valid changes one at a time and return the outcomes and the final table."""
    rows_by_employee, outcomes = {}, []
    for row in initial_rows:
        rows_by_employee.setdefault(row["employee_id"], []).append(dict(row))
    for request in sorted(changes, key=lambda request: request["change_id"]):
        rows = rows_by_employee.setdefault(request["employee_id"], [])
        row_count = len(rows)
        keeps_salary = request["salary"] == 0
        if request["op"] == "insert":
            rows.append(dict(request))
            outcome, row_count = "inserted", 1
        elif not rows:
            outcome = "no_match"
        elif request["op"] == "update":
            for row in rows:
                row.update(
                    request, salary=row["salary"] if keeps_salary else request["salary"]
                )
            outcome = "salary_kept" if keeps_salary else "updated"
        elif any(row["salary"] == HIGH for row in rows):
            outcome = "refused"
        else:
            rows.clear()
            outcome = "deleted"
        outcomes.append((request["change_id"], outcome, row_count))
    final_rows = [
        map(row.get, EMPLOYEE_SALARY.columns)
        for rows in rows_by_employee.values()
        for row in rows
    ]
    return outcomes, sort_rows(final_rows)


def assert_matches_sequential_replay(spark, inbox, initial_rows, changes):
    write_input_file(inbox, EMPLOYEE_SALARY, initial_rows)
    write_input_file(inbox, EMPLOYEE_LOG, [])
    input_dir = write_input_file(inbox, SALARY_CHANGES, changes[::-1])
    expected_outcomes, expected_rows = replay_sequentially(initial_rows, changes)
    assert (
        collect_sorted_rows(salary_change_outcomes(spark, input_dir))
        == expected_outcomes
    )
    assert collect_sorted_rows(apply_salary_changes(spark, input_dir)) == expected_rows


def test_replays_every_five_change_sequence_from_each_initial_state(spark, inbox):
    initial_rows, changes = [], []
    scenarios = product([[], [LOW, None], [LOW, HIGH]], product(CHANGE_CASES, repeat=5))
    for employee_id, (initial_salaries, sequence) in enumerate(scenarios):
        initial_rows += [post(employee_id, salary) for salary in initial_salaries]
        for op, new_salary in sequence:
            changes.append(change(len(changes), op, employee_id, new_salary))
    assert_matches_sequential_replay(spark, inbox, initial_rows, changes)


def test_replays_single_employee_changes_across_partitions(spark, inbox):
    # These deletes all depend on earlier state, which must propagate through the whole sequence.
    state_dependent_cases = [("insert", LOW), ("delete", None), ("update", HIGH)] * 150
    mixed_cases = [
        case for sequence in product(CHANGE_CASES, repeat=3) for case in sequence
    ]
    sequence = [
        *state_dependent_cases,
        *mixed_cases,
        ("update", LOW),
        *state_dependent_cases,
        ("insert", LOW),
        ("update", 0),
    ]
    changes = [change(n, op, 1, salary) for n, (op, salary) in enumerate(sequence)]
    with settings(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.shuffle.partitions": "12"}
    ):
        assert_matches_sequential_replay(spark, inbox, [post(1, HIGH)], changes)


def test_incremental_feed_is_applied_and_logged_exactly_once(spark, inbox, outbox):
    write_input_file(inbox, EMPLOYEE_SALARY, [post(1, HIGH)])
    write_input_file(inbox, EMPLOYEE_LOG, [(40, 1, "entered", None)])
    initial_changes = [
        change(1, "insert", 2, 10),
        change(2, "delete", 1),
        change(3, "Insert", 3),
    ]
    input_dir = write_input_file(inbox, SALARY_CHANGES, initial_changes)
    apply_salary_changes(spark, input_dir, outbox, as_of=utc(2026, 1, 1))

    new_changes = [
        change(4, "update", 2, 20),
        change(5, "insert", 2, 30),
        change(6, "delete", None),
    ]
    write_input_file(
        inbox,
        SALARY_CHANGES,
        [initial_changes[0], *new_changes, change(7, "insert", 3, last_name=None)],
    )
    salaries_df = apply_salary_changes(spark, input_dir, outbox, as_of=utc(2026, 1, 2))
    assert collect_sorted_rows(salaries_df["employee_id", "salary"]) == [
        (1, HIGH),
        (2, 20),
        (2, 30),
    ]

    log_df = audit_inserts(spark, input_dir, outbox)
    assert collect_sorted_rows(log_df["log_id", "employee_id", "log_date"]) == [
        (40, 1, None),
        (41, 2, utc(2026, 1, 1)),
        (42, 2, utc(2026, 1, 2)),
    ]
    rejected_df = stored(spark, outbox, "rejected_salary_changes").all_parts()
    assert collect_sorted_rows(rejected_df["change_id", "reason"]) == [
        (2, "salary:protected"),
        (3, "op:unknown"),
        (6, "employee_id:required"),
        (7, "last_name:required"),
    ]


def test_rejected_delete_batch_is_reported_and_does_not_block_other_batches(
    spark, inbox, outbox
):
    write_input_file(
        inbox, EMPLOYEE_SALARY, [post(1, HIGH), post(1, 5), post(2, LOW), post(3, None)]
    )
    targets = [(10, 1), (10, 2), (10, 3), (20, 2), (20, None), (10, 1)]
    deletes = [
        change(n, "delete", employee_id, batch_id=batch_id)
        for n, (batch_id, employee_id) in enumerate(targets)
    ]
    remaining_df = guard_delete(
        spark, write_input_file(inbox, SALARY_CHANGES, deletes), outbox
    )
    assert collect_sorted_rows(remaining_df.select("employee_id")) == [(1,), (1,), (3,)]
    assert collect_sorted_rows(
        stored(spark, outbox, "refused_delete_batches").latest()
    ) == [(10, 1, 1, HIGH)]


def test_incremental_onboarding_preserves_emails_and_adds_no_duplicates(
    spark, inbox, outbox
):
    def make_submission(intake_id, employee_id, **overrides):
        defaults = {
            "first_name": "Éva",
            "last_name": "de Orv",
            "email_address": "given@post.example",
        }
        return (
            {"intake_id": intake_id, "employee_id": employee_id} | defaults | overrides
        )

    write_input_file(inbox, EMPLOYEE_DEMOGRAPHICS, [{"employee_id": 1}])
    initial_submissions = [
        make_submission(1, 1),
        make_submission(2, 2, birth_date="2001-02-29"),
        make_submission(3, 2),
    ]
    input_dir = write_input_file(inbox, EMPLOYEE_INTAKE, initial_submissions)
    onboard_employees(spark, input_dir, outbox)
    write_input_file(
        inbox,
        EMPLOYEE_INTAKE,
        [initial_submissions[2], make_submission(4, 2), make_submission(5, 3)],
    )
    employees_df = onboard_employees(
        spark, input_dir, outbox, mail_domain="parks.example"
    )

    assert collect_sorted_rows(employees_df["employee_id", "email_address"]) == [
        (1, None),
        (2, "éva.de orv@city.example"),
        (3, "éva.de orv@parks.example"),
    ]
    rejected_df = stored(spark, outbox, "rejected_submissions").all_parts()
    assert collect_sorted_rows(rejected_df["intake_id", "reason"]) == [
        (1, "employee_id:duplicate_key"),
        (2, "birth_date:bad_date"),
        (4, "employee_id:duplicate_key"),
    ]


def test_out_of_order_feed_across_three_runs_matches_sequential_replay(
    spark, inbox, outbox
):
    rng = random.Random(3)
    initial_rows = [
        post(rng.randrange(300), rng.choice([LOW, HIGH, None])) for _ in range(300)
    ]
    cases = enumerate(rng.choices(CHANGE_CASES, k=1500))
    changes = [change(n, op, rng.randrange(300), salary) for n, (op, salary) in cases]
    rng.shuffle(changes)
    write_input_file(inbox, EMPLOYEE_SALARY, initial_rows)
    write_input_file(inbox, EMPLOYEE_LOG, [])
    for run_index in range(3):
        input_dir = write_input_file(
            inbox, SALARY_CHANGES, changes[run_index::3] + changes[:30:3]
        )
        salaries_df = apply_salary_changes(spark, input_dir, outbox)

    assert (
        collect_sorted_rows(salaries_df)
        == replay_sequentially(initial_rows, changes)[1]
    )
    insert_ids = sorted(
        (request["change_id"],) for request in changes if request["op"] == "insert"
    )
    assert (
        collect_sorted_rows(EMPLOYEE_LOG.read(spark, outbox).select("change_id"))
        == insert_ids
    )


def test_late_change_preserves_salary_raise_or_is_rejected(spark, inbox, outbox):
    write_input_file(inbox, EMPLOYEE_SALARY, [post(1, 100), post(2, 100)])
    write_input_file(inbox, EMPLOYEE_LOG, [])
    on_time_changes = [
        change(20, "update", 1, 300, dept_id=1),
        change(21, "update", 2, 0, dept_id=1),
    ]
    input_dir = write_input_file(inbox, SALARY_CHANGES, on_time_changes)
    apply_salary_changes(spark, input_dir, outbox)
    periodic_raise(spark, input_dir, outbox)

    write_input_file(
        inbox,
        SALARY_CHANGES,
        [change(10, "update", 1, 200), change(11, "update", 2, 200)],
    )
    salaries_df = apply_salary_changes(spark, input_dir, outbox)
    assert collect_sorted_rows(salaries_df["employee_id", "salary"]) == [
        (1, 315),
        (2, 105),
    ]
    rejected_df = stored(spark, outbox, "rejected_salary_changes").all_parts()
    assert collect_sorted_rows(rejected_df["change_id", "reason"]) == [
        (11, "change_id:too_late")
    ]


def test_duplicate_or_late_update_does_not_overwrite_newer_changes(
    spark, inbox, outbox
):
    write_input_file(inbox, EMPLOYEE_SALARY, [post(1, 500), post(2, 500)])
    on_time_changes = [
        change(20, "update", 1, 1000, dept_id=1),
        change(21, "update", 2, -1),
    ]
    input_dir = write_input_file(inbox, SALARY_CHANGES, on_time_changes)
    guard_update(spark, input_dir, outbox)
    periodic_raise(spark, input_dir, outbox)

    late_changes = [change(10, "update", 1, 7), change(11, "update", 2, 8)]
    write_input_file(inbox, SALARY_CHANGES, on_time_changes + late_changes)
    salaries_df = guard_update(spark, input_dir, outbox)
    assert collect_sorted_rows(salaries_df["employee_id", "salary", "dept_id"]) == [
        (1, 1050, 1),
        (2, 8, 21),
    ]


def test_rejected_batch_stays_rejected_when_more_rows_arrive(spark, inbox, outbox):
    write_input_file(
        inbox, EMPLOYEE_SALARY, [post(1, HIGH), post(2, LOW), post(3, LOW)]
    )
    guard_delete(
        spark, write_input_file(inbox, SALARY_CHANGES, [change(1, "delete", 1)]), outbox
    )
    write_input_file(
        inbox,
        SALARY_CHANGES,
        [change(2, "delete", 2, batch_id=1), change(3, "delete", 3)],
    )
    assert collect_sorted_rows(
        guard_delete(spark, str(inbox), outbox).select("employee_id")
    ) == [(1,), (2,)]


def test_journal_scan_is_limited_to_feed_id_range(any_size, outbox):
    any_size.range(0, 100, 2).toDF("change_id").write.parquet(outbox)

    def get_unprocessed_changes(*ids):
        feed_df = make_df(
            any_size, [[change_id] for change_id in ids], change_id="bigint"
        )
        return get_unprocessed_rows(feed_df, any_size.read.parquet(outbox), "change_id")

    unprocessed_df = get_unprocessed_changes(40, 41, 41, None, 44)
    assert collect_sorted_rows(unprocessed_df) == [(None,), (41,), (41,)]
    assert (
        "GreaterThanOrEqual(change_id,40)"
        in unprocessed_df._jdf.queryExecution().toString()
    )
    assert collect_sorted_rows(get_unprocessed_changes(None)) == [(None,)]
    assert collect_sorted_rows(get_unprocessed_changes()) == []
