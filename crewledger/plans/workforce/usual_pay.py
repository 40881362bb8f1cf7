"""Salary benchmarks: quantiles per department, salary prediction and outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, percentile_approx, when

from crewledger.functions.text import fold, words
from crewledger.operators.regression import with_log_linear_estimate
from crewledger.plans.evaluation import (
    evaluate_against_baseline,
    save_predictions_and_score,
)
from crewledger.plans.workforce.staff import join_demographics
from crewledger.sources.scratch import materialize
from crewledger.sources.tables import EMPLOYEE_DEMOGRAPHICS, EMPLOYEE_SALARY
from crewledger.sources.workspace import Workspace

# The relative rank error of a quantile within a department is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# Ages outside this range are data entry errors and are treated as missing.
WORKING_AGE_RANGE = (14, 90)


def approx_salary_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return approximate p10, p50 and p90 salaries per department, to validate the salary tiers."""
    salaries = EMPLOYEE_SALARY.read(spark, input_dir).filter(isnotnull("salary"))
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = percentile_approx(
        "salary", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return salaries.groupBy("dept_id").agg(
        count("*").alias("salaries"),
        *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
    )


def expected_salary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    test_every: int = 5,
) -> DataFrame:
    """Predict salary from occupation, department and age, for imputation and outlier detection.

    Every salary row gets an ``expected`` value. Employees whose id is a multiple of ``test_every``
    are held out as the test set. Writes predictions to ``expected_salaries``, and the test errors
    of the model and a median baseline to ``expected_salaries_score``.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    salaries = workspace.source(EMPLOYEE_SALARY)[
        "employee_id", "occupation", "dept_id", "salary"
    ]
    ages = workspace.source(EMPLOYEE_DEMOGRAPHICS).select("employee_id", "age")
    salary = col("salary")
    training_salary = when(col("role") == "train", salary)

    def predict() -> DataFrame:
        split = (
            when(salary.isNull() | (salary <= 0), "missing")
            .when(col("employee_id") % test_every == 0, "test")
            .otherwise("train")
        )
        dataset = materialize(
            join_demographics(salaries, ages, "left").withColumn("role", split)
        )
        scaled_age = when(
            col("age").between(*WORKING_AGE_RANGE), (col("age") - 40) / 10
        )
        predictions = with_log_linear_estimate(
            dataset.withColumn("title", fold("occupation")),
            "expected",
            target=training_salary,
            inputs=["title", "dept_id", "age"],
            numbers=[scaled_age, scaled_age * scaled_age],
            factors=[words("title"), col("title"), col("dept_id")],
        )
        return predictions.drop("age", "title")

    def score(predictions: DataFrame) -> DataFrame:
        median = predictions.agg(percentile_approx(training_salary, 0.5)).scalar()
        return evaluate_against_baseline(
            predictions,
            "mean_absolute_error",
            lambda pred: F.abs(pred - salary),
            "expected",
            median,
        )

    label = workspace.label(
        "expect", EMPLOYEE_SALARY, EMPLOYEE_DEMOGRAPHICS, settings=test_every
    )
    return save_predictions_and_score(
        workspace, "expected_salaries", label, predict, score
    )


def unusual_salaries(
    spark: SparkSession, input_dir: str, *, factor: float = 2.0
) -> DataFrame:
    """Return outliers whose actual-to-expected salary ratio is outside ``[1 / factor, factor]``."""
    predictions = (
        expected_salary(spark, input_dir).filter(col("role") != "missing").drop("role")
    )
    with_ratio = predictions.withColumn("ratio", col("salary") / col("expected"))
    return with_ratio.filter(~col("ratio").between(1 / factor, factor))
