"""Reconciliation checks for the workforce tables: inconsistent records and duplicate employees."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    day,
    explode,
    isnotnull,
    isnull,
    lit,
    month,
    pmod,
    sequence,
    struct,
    trim,
    when,
    xxhash64,
    year,
)

from crewledger.functions.columns import all_not_null, row_hash
from crewledger.functions.text import fold
from crewledger.operators.joins import lookup
from crewledger.policy import YEAR_END_RUN
from crewledger.session import get_shuffle_partitions
from crewledger.sources.scratch import materialize
from crewledger.sources.tables import (
    EMPLOYEE_DEMOGRAPHICS,
    EMPLOYEE_LOG,
    EMPLOYEE_SALARY,
    PARKS_DEPARTMENTS,
)

# Approximate block size when splitting a large duplicate group for the self-join.
RECORDS_PER_BLOCK = 500


def workforce_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile demographics, salary, department and audit tables into a row per employee issue.

    The tables are unioned and aggregated once to avoid join skew on the employee id. Names are
    only compared within an employee, so a hash is sufficient.
    """
    name_hash = row_hash([fold("first_name"), fold("last_name")])
    departments = PARKS_DEPARTMENTS.read(spark, input_dir).select(
        col("department_id").alias("dept_id"), lit(True).alias("is_listed")
    )
    salaries = lookup(
        EMPLOYEE_SALARY.read(spark, input_dir), departments, ["dept_id"]
    ).select(
        "employee_id",
        name_hash.alias("paid_as"),
        (isnotnull("dept_id") & isnull("is_listed")).alias("is_unlisted"),
    )
    employees = EMPLOYEE_DEMOGRAPHICS.read(spark, input_dir).select(
        "employee_id", name_hash.alias("name")
    )
    log = EMPLOYEE_LOG.read(spark, input_dir).filter(isnotnull("employee_id"))
    log_entries = log.select("employee_id", lit(True).alias("is_logged"))
    staff = salaries.unionByName(employees, allowMissingColumns=True)
    combined = staff.unionByName(log_entries, allowMissingColumns=True)

    salary_count = count("paid_as")
    has_demographics = count("name") > 0
    has_name_mismatch = (F.min("paid_as") != F.min("name")) | (
        F.max("paid_as") != F.min("name")
    )
    checks = {
        "no_demographics": (salary_count > 0) & ~has_demographics,
        "no_salary": (salary_count == 0) & has_demographics,
        "several_salary_rows": salary_count > 1,
        "unknown_department": bool_or("is_unlisted"),
        "name_mismatch": has_name_mismatch,
        "not_logged": salary_count > count("is_logged"),
        "log_only": (salary_count == 0) & ~has_demographics,
    }
    issues = array(*[when(condition, issue) for issue, condition in checks.items()])
    employee_issues = combined.groupBy("employee_id").agg(issues.alias("issues"))
    return employee_issues.select(
        "employee_id", explode("issues").alias("issue")
    ).dropna()


def stale_ages(
    spark: SparkSession, input_dir: str, *, on: date = YEAR_END_RUN.date()
) -> DataFrame:
    """Return employees whose stored age, used by the age reports, does not match their birth date.

    A 29 February birthday is treated as 1 March in non-leap years.
    """
    birthday = struct(month("birth_date"), day("birth_date"))
    is_before_birthday = birthday > struct(lit(on.month), lit(on.day))
    actual_age = on.year - year("birth_date") - is_before_birthday.cast("int")
    employees = EMPLOYEE_DEMOGRAPHICS.read(spark, input_dir)
    ages = employees.select(
        "employee_id", "birth_date", "age", actual_age.alias("actual_age")
    )
    return ages.filter("age != actual_age")


def duplicate_person_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employee ids that share a name and birth date, each with the group's smallest id."""
    return find_duplicate_employees(EMPLOYEE_DEMOGRAPHICS.read(spark, input_dir))


def find_duplicate_employees(employees: DataFrame) -> DataFrame:
    """Return duplicate employees' ids with the group size (``records``) and smallest id."""
    normalized = employees.filter(
        all_not_null("first_name", "last_name", "birth_date")
    ).select(
        "employee_id",
        "birth_date",
        fold(trim("first_name")).alias("first"),
        fold(trim("last_name")).alias("last"),
    )
    keys = ["birth_date", "first", "last"]
    groups = normalized.groupBy(*keys).agg(
        F.min("employee_id").alias("first_employee_id"), count("*").alias("records")
    )
    return lookup(normalized, groups.filter("records > 1"), keys, "inner").drop(
        "first", "last"
    )


def duplicate_person_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return candidate duplicate pairs: employee ids that share a name and birth date.

    The output is quadratic in group size; ``duplicate_person_groups`` gives the same information
    with one row per record. To avoid skew, large groups are split into blocks and each pair of
    blocks gets its own join key, which distributes the pairs across the cluster.
    """
    num_blocks = ceil(col("records") / RECORDS_PER_BLOCK)
    block_id = pmod(xxhash64("employee_id"), num_blocks)
    left = materialize(duplicate_person_groups(spark, input_dir)).select(
        "first_employee_id",
        block_id.alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other_block"),
        "employee_id",
        "birth_date",
    )
    right = left.drop("birth_date").toDF(
        "first_employee_id", "other_block", "block", "other_employee_id"
    )
    join_keys = ["first_employee_id", "block", "other_block"]
    pairs = left.repartition(get_shuffle_partitions(spark), *join_keys).join(
        right, join_keys
    )
    unique_pairs = pairs.filter("employee_id < other_employee_id")
    return unique_pairs.select("employee_id", "other_employee_id", "birth_date")
