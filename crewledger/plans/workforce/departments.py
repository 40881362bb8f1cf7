"""Department-level reports. Salaries are aggregated before joining department names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, try_divide

from crewledger.functions.columns import all_not_null
from crewledger.functions.numbers import exact_mean, mean_floor
from crewledger.operators.grouping import summarize
from crewledger.operators.joins import lookup
from crewledger.operators.ranking import with_dense_rank
from crewledger.plans.workforce.staff import read_salaries_with_demographics
from crewledger.policy import HIGH_EARNER_THRESHOLD
from crewledger.sources.scratch import materialize
from crewledger.sources.tables import EMPLOYEE_SALARY, PARKS_DEPARTMENTS


def join_departments(summary: DataFrame, departments: DataFrame) -> DataFrame:
    """Replace ``dept_id`` with the department's id and name. The inner join drops unmatched rows."""
    return departments.join(
        summary.withColumnRenamed("dept_id", "department_id"), "department_id"
    )


def _read_salaries_with_dept_id(spark: SparkSession, input_dir: str) -> DataFrame:
    return EMPLOYEE_SALARY.read(spark, input_dir).filter(isnotnull("dept_id"))


def dept_report(
    spark: SparkSession, input_dir: str, *, threshold: int = HIGH_EARNER_THRESHOLD
) -> DataFrame:
    """Return headcount, payroll and high-earner count for each department with employees."""
    salaries = EMPLOYEE_SALARY.read(spark, input_dir)
    summary = salaries.groupBy("dept_id").agg(
        count("*").alias("total_employees"),
        F.sum("salary").alias("total_payroll"),
        count_if(col("salary") > threshold).alias("high_earners_count"),
    )
    return join_departments(summary, PARKS_DEPARTMENTS.read(spark, input_dir)).drop(
        "department_id"
    )


def dept_report_with_high_earners(
    spark: SparkSession, input_dir: str, *, threshold: int = HIGH_EARNER_THRESHOLD
) -> DataFrame:
    """Return the department report, filtered to departments with at least one high earner."""
    return dept_report(spark, input_dir, threshold=threshold).filter(
        "high_earners_count > 0"
    )


def dept_headcount_top_salary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return headcount and maximum salary per department id, including closed departments."""
    by_department = _read_salaries_with_dept_id(spark, input_dir).groupBy("dept_id")
    return by_department.agg(
        count("*").alias("employees"), F.max("salary").alias("max_salary")
    )


def well_paid_departments(
    spark: SparkSession, input_dir: str, *, mean_above: int = 50_000
) -> DataFrame:
    """Return departments whose mean salary exceeds ``mean_above``. Null ids form one group."""
    by_department = EMPLOYEE_SALARY.read(spark, input_dir).groupBy("dept_id")
    dept_means = by_department.agg(
        exact_mean("salary").alias("average_salary"),
        (F.sum("salary") > count("salary") * mean_above).alias("is_well_paid"),
    )
    return dept_means.filter("is_well_paid").drop("is_well_paid")


def above_dept_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees paid more than their department's mean salary, along with that mean."""
    salaries = _read_salaries_with_dept_id(spark, input_dir)
    dept_means = salaries.groupBy("dept_id").agg(
        exact_mean("salary").alias("average_department_salary"),
        mean_floor("salary").alias("mean_floor"),
    )
    above_mean = lookup(salaries, dept_means, ["dept_id"], "inner").filter(
        "salary > mean_floor"
    )
    return above_mean.select(
        "first_name", "last_name", "salary", "average_department_salary"
    )


def dept_salary_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dense-rank salaries within each department in descending order."""
    return with_dense_rank(
        _read_salaries_with_dept_id(spark, input_dir), ["dept_id"], "salary", "rank_num"
    )


def dept_gender_pay_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each gender's mean salary with the department mean."""
    salaries = read_salaries_with_demographics(spark, input_dir).filter(
        all_not_null("salary", "dept_id")
    )
    totals = summarize(
        salaries, ["dept_id", "gender"], count="employees", sums={"payroll": "salary"}
    )
    gender_totals = materialize(totals)
    mean_salary = F.sum("payroll") / F.sum("employees")
    dept_means = gender_totals.groupBy("dept_id").agg(
        mean_salary.alias("dept_avg_salary")
    )
    gender_means = lookup(gender_totals, dept_means, ["dept_id"]).select(
        "dept_id",
        "gender",
        "employees",
        (col("payroll") / col("employees")).alias("avg_salary"),
        "dept_avg_salary",
    )
    pay_ratios = gender_means.withColumn(
        "pay_ratio", try_divide("avg_salary", "dept_avg_salary")
    )
    return join_departments(pay_ratios, PARKS_DEPARTMENTS.read(spark, input_dir))
