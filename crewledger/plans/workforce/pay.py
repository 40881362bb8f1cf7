"""Salary reports: tiers, rankings and comparisons with the mean.

Means include every non-null salary, including duplicate rows, zeros and negative values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, upper, when

from crewledger.functions.numbers import exact_mean, mean_floor
from crewledger.functions.text import fold, full_name, like_folded
from crewledger.operators.grouping import summarize
from crewledger.operators.joins import KeyedTable, Lookup, lookup
from crewledger.operators.ranking import rank_table, with_dense_rank, with_row_number
from crewledger.plans.workforce.staff import read_salaries_with_demographics
from crewledger.sources.scratch import materialize
from crewledger.sources.tables import EMPLOYEE_DEMOGRAPHICS, EMPLOYEE_SALARY

# Inclusive bounds of the middle salary tier.
MID_LEVEL_MIN_SALARY = 50_000
MID_LEVEL_MAX_SALARY = 70_000

SENIOR_MIN_AGE = 40


def _read_names_and_salaries(spark: SparkSession, input_dir: str) -> DataFrame:
    return EMPLOYEE_SALARY.read(spark, input_dir).select(
        "first_name", "last_name", "salary"
    )


def _is_above_mean_salary(salaries: DataFrame) -> Column:
    return col("salary") > salaries.agg(mean_floor("salary")).scalar()


def employees_by_salary(
    spark: SparkSession, input_dir: str, *, minimum: int = 60_000
) -> DataFrame:
    """Return employees whose salary is at least ``minimum``."""
    filtered = EMPLOYEE_SALARY.read(spark, input_dir).filter(col("salary") >= minimum)
    return filtered.select("first_name", "last_name", "occupation", "salary")


def salary_tiers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each salary into one of three tiers."""
    salary = col("salary")
    tier = (
        when(salary < MID_LEVEL_MIN_SALARY, "Entry_Level")
        .when(salary <= MID_LEVEL_MAX_SALARY, "Mid_Level")
        .when(salary.isNotNull(), "Executive")
    )
    return _read_names_and_salaries(spark, input_dir).withColumn("salary_tier", tier)


def above_mean_earners(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees whose salary is above the overall mean."""
    salaries = _read_names_and_salaries(spark, input_dir)
    return salaries.filter(_is_above_mean_salary(salaries))


def salary_beside_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each salary with the overall mean salary."""
    salaries = EMPLOYEE_SALARY.read(spark, input_dir)
    mean = salaries.agg(exact_mean("salary")).scalar()
    return salaries.select("first_name", "salary", mean.alias("avg_salary"))


def salary_ranks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the global row number, rank and dense rank by salary.

    Ranks are computed per distinct salary. The row number is the rank plus the offset among ties.
    """
    salaries = _read_names_and_salaries(spark, input_dir)
    ranks = rank_table(salaries, [], "salary").drop("running_total")
    rank_lookup = Lookup(ranks, ["salary"], nulls_match=True)
    numbered = with_row_number(salaries, ["salary"], "place", rank_lookup.table)
    return rank_lookup.onto(numbered, size_by=salaries).select(
        *salaries.columns,
        (col("rank") + col("place") - 1).alias("row_num"),
        col("rank").alias("rank_num"),
        col("dense_rank").alias("dense_rank_num"),
    )


def top_earner(spark: SparkSession, input_dir: str, *, count: int = 1) -> DataFrame:
    """Return the top ``count`` employees by descending salary, breaking ties by name."""
    salaries = _read_names_and_salaries(spark, input_dir)
    return salaries.orderBy(desc("salary"), "first_name", "last_name").limit(count)


def director_pay(
    spark: SparkSession, input_dir: str, *, pattern: str = "%director%"
) -> DataFrame:
    """Return the mean salary of each occupation matching a ``LIKE`` pattern, highest first."""
    salaries = EMPLOYEE_SALARY.read(spark, input_dir).filter(
        like_folded("occupation", pattern)
    )
    means = summarize(salaries, ["occupation"], means={"avg_salary": "salary"})
    return means.select("occupation", "avg_salary").orderBy(
        desc("avg_salary"), "occupation"
    )


def top_paid_leaders(
    spark: SparkSession,
    input_dir: str,
    *,
    count: int = 2,
    age_above: int = 35,
    salary_above: int = 55_000,
) -> DataFrame:
    """Return the top-paid managers and directors above the given age and salary, highest first."""
    is_leader = like_folded("occupation", "%manager%") | like_folded(
        "occupation", "%director%"
    )
    is_eligible = is_leader & (col("age") > age_above) & (col("salary") > salary_above)
    leaders = read_salaries_with_demographics(spark, input_dir).filter(is_eligible)
    report = leaders.select(
        upper(full_name()).alias("full_name"), "occupation", "salary"
    )
    return report.orderBy(desc("salary"), "full_name", "occupation").limit(count)


def salary_by_gender(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean salary per gender for employees with both salary and demographic records."""
    salaries = read_salaries_with_demographics(spark, input_dir)
    return summarize(salaries, ["gender"], means={"avg_salary": "salary"}).drop(
        "gender_key"
    )


def salary_beside_gender_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each employee with the mean salary for their gender."""
    joined = read_salaries_with_demographics(spark, input_dir)
    salaries = materialize(joined.select("gender", "first_name", "salary"))
    means = summarize(salaries, ["gender"], means={"avg_salary": "salary"}).drop(
        "gender"
    )
    keyed = salaries.withColumn("gender_key", fold("gender"))
    with_means = lookup(keyed, means, ["gender_key"], nulls_match=True)
    return with_means.select("gender", "first_name", "avg_salary")


def above_mean_dept_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank above-average earners within each department and assign an age group.

    The mean is computed over all salaries, while ranks are computed over the returned rows only.
    """
    salaries = EMPLOYEE_SALARY.read(spark, input_dir).select(
        "employee_id", "dept_id", "salary"
    )
    with_department = salaries.filter(isnotnull("dept_id"))
    demographics = KeyedTable(
        EMPLOYEE_DEMOGRAPHICS.read(spark, input_dir), ["employee_id"]
    )
    above_mean = demographics.onto(
        with_department.filter(_is_above_mean_salary(salaries)),
        "inner",
        size_by=with_department,
    )
    is_senior = col("age") >= SENIOR_MIN_AGE
    with_age_group = above_mean.select(
        full_name().alias("employee_name"),
        "dept_id",
        "salary",
        when(is_senior, "Senior").when(~is_senior, "Junior").alias("age_group"),
    )
    return with_dense_rank(
        materialize(with_age_group), ["dept_id"], "salary", "salary_rank"
    )
