"""Test result ordering and query plans, which unordered row comparisons do not cover."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from crewledger.catalog import QUERIES
from crewledger.plans.workforce import reconciliation
from crewledger.sources.tables import (
    EMPLOYEE_DEMOGRAPHICS,
    EMPLOYEE_SALARY,
    LAYOFF_ARCHIVE,
    LAYOFFS,
)
from tests.support import (
    LARGE_TABLE_SETTINGS,
    write_input_file,
    collect_sorted_rows,
    settings,
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("company_totals", "sum_of_layoffs", True),
        ("yearly_totals", "sum_of_layoffs", True),
        ("director_pay", "avg_salary", True),
        ("names_by_initial", "age", True),
        ("top_paid_leaders", "salary", True),
        ("monthly_layoffs", "month", False),
        ("monthly_running_layoffs", "month", False),
        ("clean_and_explore_layoffs", "month", False),
    ],
)
def test_sorted_with_nulls_last(spark, small_sample, name, column, descending):
    values = [row[column] for row in QUERIES[name](spark, small_sample).collect()]
    non_null_values = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert values == non_null_values + [None] * (len(values) - len(non_null_values))


@pytest.mark.parametrize("name", ["company_totals", "director_pay", "names_by_initial"])
def test_rows_with_equal_sort_keys_are_spread_across_partitions(spark, inbox, name):
    ids = range(300)
    write_input_file(inbox, LAYOFF_ARCHIVE, [{"company": f"Firm {n}"} for n in ids])
    write_input_file(
        inbox,
        EMPLOYEE_SALARY,
        [{"occupation": f"Director {n}", "salary": 1} for n in ids],
    )
    write_input_file(
        inbox, EMPLOYEE_DEMOGRAPHICS, [(n, "Ada", "Orv", 40, None, None) for n in ids]
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        partition_ids = (
            QUERIES[name](spark, str(inbox)).select(spark_partition_id()).collect()
        )
    assert max(Counter(partition_ids).values()) < len(ids) / 2


def test_text_is_sorted_ignoring_case_and_accents(spark, inbox):
    labels = [None, "", "apple", "Éclair", "Fig", "Fig ", "zest"]
    write_input_file(
        inbox, LAYOFFS, [{"industry": label, "country": "x"} for label in labels[::-1]]
    )
    write_input_file(inbox, EMPLOYEE_SALARY, [])
    employees = [{"employee_id": n, "gender": label} for n, label in enumerate(labels)]
    input_dir = write_input_file(inbox, EMPLOYEE_DEMOGRAPHICS, employees)
    distinct_df, gender_df = (
        QUERIES[n](spark, input_dir) for n in ("distinct_values", "age_by_gender")
    )
    assert [row.label for row in distinct_df.collect()] == ["x", *labels]
    assert [row.gender for row in gender_df.collect()] == labels[::-1]


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("employees_by_salary", "GreaterThanOrEqual(salary,60000)", 4),
        ("dept_headcount_top_salary", "IsNotNull(dept_id)", 2),
        ("top_paid_leaders", "GreaterThan(age,35)", 4),
        ("unmeasured_layoffs", "IsNull(total_laid_off)", 9),
        ("monthly_running_layoffs", "IsNotNull(date)", 2),
        ("industry_rolling_months", "IsNotNull(industry)", 3),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_sample, capsys, name, pushed, columns
):
    plan = get_query_plan(QUERIES[name](spark, small_sample), capsys)
    assert any(pushed in filters for filters in re.findall(r"PushedFilters: .*", plan))
    assert (
        max(schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan))
        == columns
    )


@pytest.mark.parametrize(
    "name",
    [
        "industry_running_total",
        "industry_share_all",
        "company_year_rank",
        "company_concentration",
        "salary_beside_mean",
        "salary_beside_gender_mean",
        "dept_salary_rank",
        "above_dept_mean",
        "same_age_peers",
        "backfill_industry",
    ],
)
def test_group_aggregates_are_added_without_shuffling_rows(
    spark, small_sample, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, small_sample), capsys).split(
        "Subqueries"
    )[0]
    assert not re.search(
        r"\b(Exchange|Window|CartesianProduct)\b|NestedLoop|Python", plan
    )


def test_duplicate_person_pairs_are_independent_of_block_size(
    spark, awkward_tables, monkeypatch
):
    expected = collect_sorted_rows(
        reconciliation.duplicate_person_pairs(spark, awkward_tables)
    )
    monkeypatch.setattr(reconciliation, "RECORDS_PER_BLOCK", 1)
    assert (
        collect_sorted_rows(
            reconciliation.duplicate_person_pairs(spark, awkward_tables)
        )
        == expected
    )
