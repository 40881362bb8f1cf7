"""Tests for approximate aggregates and ML models: error bounds, determinism and label leakage."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from math import ceil, floor, log
from pathlib import Path
from statistics import fmean, median

import pyarrow.parquet as pq
import pytest

from crewledger.plans.layoffs.estimates import (
    estimate_missing_counts,
    predict_missing_industry,
)
from crewledger.plans.layoffs.inspection import spot_check_sample
from crewledger.plans.layoffs.names import approx_heavy_companies
from crewledger.plans.layoffs.trends import approx_distinct_companies
from crewledger.plans.workforce.usual_pay import (
    approx_salary_quantiles,
    expected_salary,
    unusual_salaries,
)
from crewledger.sources.tables import (
    EMPLOYEE_DEMOGRAPHICS,
    EMPLOYEE_SALARY,
    LAYOFF_ARCHIVE,
    LAYOFFS,
)
from tests.support import write_input_file, collect_sorted_rows, run_sql, stored


@pytest.fixture(params=["medium_sample", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def read_score(spark, output_dir, name):
    return stored(spark, output_dir, f"{name}_score").latest().first()


def test_approx_distinct_companies_is_within_five_percent(spark, tables):
    exact_counts = run_sql(
        tables,
        """SELECT min(min(industry)) OVER (PARTITION BY sector), year(date), count(*),
            count(DISTINCT lower(strip_accents(company)))
        FROM (SELECT *, lower(strip_accents(industry)) AS sector FROM layoff_archive)
        WHERE company IS NOT NULL AND industry IS NOT NULL AND date IS NOT NULL
        GROUP BY sector, ROLLUP (year(date))""",
    )
    approx_counts = collect_sorted_rows(approx_distinct_companies(spark, tables))
    for actual, expected in zip(
        approx_counts, collect_sorted_rows(exact_counts), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, inbox):
    counts = {"giant": 30_000, "large": 300, "small": 199}
    names = [f" {name.upper()}" for name, count in counts.items() for _ in range(count)]
    names += [f"company {n}" for n in range(100_000 - len(names))] + [
        None,
        "",
        " ",
    ] * 500
    random.Random(0).shuffle(names)
    for part in range(4):
        input_dir = write_input_file(
            inbox, LAYOFFS, [{"company": name} for name in names[part::4]]
        )
    heavy_hitters = dict(collect_sorted_rows(approx_heavy_companies(spark, input_dir)))
    assert heavy_hitters == pytest.approx({"giant": 30_000, "large": 300}, abs=100)


def test_salary_quantiles_are_within_one_percent_rank_error(spark, tables):
    sql = """SELECT dept_id, list(salary ORDER BY salary) FROM employee_salary
        WHERE salary IS NOT NULL GROUP BY dept_id"""
    salaries_by_dept = dict(collect_sorted_rows(run_sql(tables, sql)))
    result = collect_sorted_rows(approx_salary_quantiles(spark, tables))
    assert [row[:2] for row in result] == [
        (d, len(salaries)) for d, salaries in salaries_by_dept.items()
    ]
    for dept_id, count, *quantiles in result:
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            salaries = salaries_by_dept[dept_id]
            first_rank = bisect_left(salaries, value) + 1
            last_rank = bisect_right(salaries, value)
            min_rank = floor((probability - 0.01) * count)
            max_rank = ceil((probability + 0.01) * count)
            assert max(first_rank, min_rank) <= min(last_rank, max_rank)


def test_spot_check_samples_up_to_twenty_source_rows_per_industry(spark, tables):
    sample_df = spot_check_sample(spark, tables)
    source_rows = collect_sorted_rows(LAYOFFS.read(spark, tables))
    assert not Counter(collect_sorted_rows(sample_df.drop("stratum_rows"))) - Counter(
        source_rows
    )
    stratum_sizes = run_sql(
        tables,
        """SELECT count(*) OVER stratum FROM layoffs
        WINDOW stratum AS (PARTITION BY lower(strip_accents(industry)))
        QUALIFY row_number() OVER stratum <= 20""",
    )
    assert collect_sorted_rows(sample_df.select("stratum_rows")) == collect_sorted_rows(
        stratum_sizes
    )


def test_count_model_outperforms_median_baseline(spark, medium_sample, outbox):
    rows = estimate_missing_counts(spark, medium_sample, outbox).collect()
    archive_rows = LAYOFF_ARCHIVE.read(spark, medium_sample).collect()
    labelled_rows = [
        row for row in archive_rows if row.date and (row.total_laid_off or 0) > 0
    ]
    train_counts = [row.total_laid_off for row in labelled_rows if row.date.year < 2021]
    assert Counter(row.role for row in rows) == {
        "missing": sum(row.total_laid_off is None for row in archive_rows),
        "test": len(labelled_rows) - len(train_counts),
    }
    assert min(row.estimate for row in rows) >= 1

    test_rows = [row for row in rows if row.role == "test"]
    train_median = median(train_counts)
    model_error = fmean(
        abs(log(row.estimate / row.total_laid_off)) for row in test_rows
    )
    baseline_error = fmean(
        abs(log(train_median / row.total_laid_off)) for row in test_rows
    )
    assert model_error <= 0.5 * baseline_error
    score = read_score(spark, outbox, "count_estimates")
    assert (score.model, score.baseline) == pytest.approx(
        (model_error, baseline_error), rel=0.01
    )


def test_salary_model_outperforms_median_baseline(spark, medium_sample, outbox):
    rows = expected_salary(spark, medium_sample, outbox).collect()
    assert len(rows) == EMPLOYEE_SALARY.read(spark, medium_sample).count()
    assert min(row.expected for row in rows) > 0

    train_median = median(row.salary for row in rows if row.role == "train")
    test_rows = [row for row in rows if row.role == "test"]
    model_error = fmean(abs(row.expected - row.salary) for row in test_rows)
    baseline_error = fmean(abs(train_median - row.salary) for row in test_rows)
    assert model_error <= 0.5 * baseline_error
    score = read_score(spark, outbox, "expected_salaries")
    assert (score.model, score.baseline) == pytest.approx(
        (model_error, baseline_error), rel=0.01
    )


def test_flags_salary_outliers_within_occupation(spark, inbox):
    typical = [("Clerk", 30_000 + n) for n in range(200)] + [("Chief", 150_000)] * 200
    edge_cases = [("clerk", 150_000), ("Chief", 72), ("Chief", 0), ("Clerk", None)]
    rows = [
        (n, "A", "B", job, salary, None)
        for n, (job, salary) in enumerate([*typical, *edge_cases])
    ]
    write_input_file(inbox, EMPLOYEE_DEMOGRAPHICS, [])
    outliers_df = unusual_salaries(
        spark, write_input_file(inbox, EMPLOYEE_SALARY, rows)
    )
    assert collect_sorted_rows(outliers_df["occupation", "salary"]) == [
        ("Chief", 72),
        ("clerk", 150_000),
    ]


def test_industry_model_outperforms_majority_class_baseline(
    spark, medium_sample, outbox
):
    rows = predict_missing_industry(spark, medium_sample, outbox).collect()
    class_counts = Counter(row.known_industry for row in rows if row.role == "train")
    assert {row.predicted_industry for row in rows} <= set(class_counts)

    majority_class = max(class_counts, key=class_counts.get)
    test_rows = [row for row in rows if row.role == "test"]
    accuracy = fmean(
        row.predicted_industry.lower() == row.known_industry.lower()
        for row in test_rows
    )
    baseline = fmean(
        majority_class.lower() == row.known_industry.lower() for row in test_rows
    )
    assert accuracy >= baseline + 0.4
    score = read_score(spark, outbox, "industry_predictions")
    assert (score.model, score.baseline) == pytest.approx(
        (accuracy, baseline), abs=0.01
    )


def test_holdout_labels_do_not_leak_into_models(spark, small_sample, inbox):
    def read_rows(table):
        return pq.read_table(Path(small_sample, f"{table.name}.parquet")).to_pylist()

    holdout_df = predict_missing_industry(spark, small_sample).filter("role = 'test'")
    holdout_companies = {row.company for row in holdout_df.collect()}
    archive_rows = read_rows(LAYOFF_ARCHIVE)
    salary_rows = read_rows(EMPLOYEE_SALARY)
    for row in archive_rows:
        if row["company"] in holdout_companies and row["industry"]:
            row["industry"] = "Changed"
        if (
            row["date"]
            and row["date"].year >= 2021
            and (row["total_laid_off"] or 0) > 0
        ):
            row["total_laid_off"] = 1
    for row in salary_rows:
        if row["employee_id"] % 5 == 0:
            row["salary"] = 1
        row["occupation"] = row["occupation"] and row["occupation"].swapcase()
    write_input_file(inbox, LAYOFF_ARCHIVE, archive_rows[::-1])
    write_input_file(inbox, EMPLOYEE_SALARY, salary_rows[::-1])
    modified_dir = write_input_file(
        inbox, EMPLOYEE_DEMOGRAPHICS, read_rows(EMPLOYEE_DEMOGRAPHICS)
    )

    for model, columns in [
        (estimate_missing_counts, ["company", "date", "estimate"]),
        (predict_missing_industry, ["company", "predicted_industry"]),
        (expected_salary, ["employee_id", "expected"]),
    ]:
        original_rows = collect_sorted_rows(model(spark, small_sample)[columns])
        assert collect_sorted_rows(model(spark, modified_dir)[columns]) == original_rows


def test_every_edge_case_row_gets_a_prediction(any_size, awkward_tables):
    for model, column in [
        (estimate_missing_counts, "estimate"),
        (predict_missing_industry, "predicted_industry"),
        (expected_salary, "expected"),
    ]:
        predictions = [row[column] for row in model(any_size, awkward_tables).collect()]
        assert predictions and all(predictions)


@pytest.mark.parametrize(("counts", "estimate"), [([], None), ([7], 7), ([2, 8], 4)])
def test_models_handle_empty_or_tiny_training_sets(spark, inbox, counts, estimate):
    train_rows = [
        {"total_laid_off": count, "date": date(2020, 1, 1)} for count in counts
    ]
    input_dir = write_input_file(
        inbox, LAYOFF_ARCHIVE, [*train_rows, {"company": "Acme", "stage": "Unseen"}]
    )
    estimates_df = estimate_missing_counts(spark, input_dir)
    assert collect_sorted_rows(estimates_df["role", "estimate"]) == [
        ("missing", estimate)
    ]
    assert collect_sorted_rows(predict_missing_industry(spark, input_dir)) == [
        ("Acme", None, "unlabelled", None)
    ]


def test_salary_model_handles_high_cardinality_departments(spark, inbox, outbox):
    rng = random.Random(1)
    base_salaries = [rng.randint(20_000, 120_000) for _ in range(3_000)]
    rows = [
        (
            n,
            "A",
            "B",
            "Clerk",
            base_salaries[n // 10] + rng.randint(-2_000, 2_000),
            n // 10,
        )
        for n in range(30_000)
    ]
    write_input_file(inbox, EMPLOYEE_DEMOGRAPHICS, [])
    expected_salary(spark, write_input_file(inbox, EMPLOYEE_SALARY, rows), outbox)
    score = read_score(spark, outbox, "expected_salaries")
    assert score.model < score.baseline / 5
