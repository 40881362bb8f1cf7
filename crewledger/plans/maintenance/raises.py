"""Annual raise calculations: budget impact and multi-year salary projections."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from crewledger import policy
from crewledger.functions.columns import ColumnOrName, as_column
from crewledger.functions.numbers import MAX_INT
from crewledger.plans.workforce.departments import join_departments
from crewledger.sources.tables import EMPLOYEE_SALARY, PARKS_DEPARTMENTS


def raised(salary: ColumnOrName, factor: Decimal) -> Column:
    """Multiply the salary by ``factor`` in exact decimal arithmetic, rounding half away from zero.

    Returns the original salary if the result is not positive or would overflow an int.
    """
    salary = as_column(salary)
    new_salary = F.round(salary * lit(Decimal(str(factor))))
    return when(new_salary.between(1, MAX_INT), new_salary.cast("int")).otherwise(
        salary
    )


def raise_budget_impact(
    spark: SparkSession, input_dir: str, *, factor: Decimal = policy.RAISE_FACTOR
) -> DataFrame:
    """Compute the raise's cost per department and count employees crossing each pay threshold."""
    salaries = EMPLOYEE_SALARY.read(spark, input_dir).withColumn(
        "raised", raised("salary", factor)
    )

    def count_crossing(threshold: int) -> Column:
        return count_if((col("salary") <= threshold) & (col("raised") > threshold))

    summary = salaries.groupBy("dept_id").agg(
        F.sum("salary").alias("payroll_before"),
        F.sum("raised").alias("payroll_after"),
        count_crossing(policy.HIGH_EARNER_THRESHOLD).alias("new_high_earners"),
        count_crossing(policy.PROTECTED_SALARY_THRESHOLD).alias("newly_protected"),
    )
    return join_departments(summary, PARKS_DEPARTMENTS.read(spark, input_dir))


def compound_raises(
    spark: SparkSession,
    input_dir: str,
    *,
    department: int = policy.RAISE_DEPARTMENT,
    factor: Decimal = policy.RAISE_FACTOR,
    years: int = 10,
) -> DataFrame:
    """Compound the annual raise, rounding each year, and find when a salary becomes protected."""
    salaries = EMPLOYEE_SALARY.read(spark, input_dir).filter(
        col("dept_id") == department
    )
    is_protected = col("final_salary") > policy.PROTECTED_SALARY_THRESHOLD
    forecast = salaries.select(
        "employee_id", "salary", col("salary").alias("final_salary")
    )
    forecast = forecast.withColumn("protected_after", when(is_protected, 0))
    # Use one projection per year: a single nested expression tree would grow exponentially.
    for year in range(1, years + 1):
        forecast = forecast.withColumn(
            "final_salary", raised("final_salary", factor)
        ).withColumn(
            "protected_after", coalesce("protected_after", when(is_protected, year))
        )
    return forecast
