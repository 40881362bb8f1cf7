"""City employee reports: rosters, ages and names."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    isnotnull,
    left,
    lit,
    lower,
    replace,
    when,
)

from crewledger.functions.text import collate_unicode, fold, full_name, letter_position
from crewledger.operators.grouping import summarize
from crewledger.operators.joins import KeyedTable, lookup
from crewledger.sources.snapshots import create_snapshot
from crewledger.sources.tables import EMPLOYEE_DEMOGRAPHICS, EMPLOYEE_SALARY


def join_demographics(
    salaries: DataFrame, demographics: DataFrame, how: str
) -> DataFrame:
    """Join salary rows to demographic records, many-to-one on ``employee_id``."""
    return KeyedTable(demographics, ["employee_id"]).onto(salaries, how)


def read_salaries_with_demographics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read salaries inner-joined to demographics, using the names from the demographic record."""
    salaries = EMPLOYEE_SALARY.read(spark, input_dir).drop("first_name", "last_name")
    return join_demographics(
        salaries, EMPLOYEE_DEMOGRAPHICS.read(spark, input_dir), "inner"
    )


def employee_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees with both salary and demographic records, one row per salary record."""
    columns = ["employee_id", "first_name", "last_name", "age", "occupation"]
    return read_salaries_with_demographics(spark, input_dir).select(*columns)


def payroll_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return everyone on the payroll; the id is null where there is no demographic record."""
    salaries = EMPLOYEE_SALARY.read(spark, input_dir)
    employees = EMPLOYEE_DEMOGRAPHICS.read(spark, input_dir)
    demographics = employees.select(
        "employee_id", col("employee_id").alias("recorded_id"), "age"
    )
    return join_demographics(salaries, demographics, "left").select(
        col("recorded_id").alias("employee_id"),
        "first_name",
        "last_name",
        "age",
        "occupation",
    )


def same_age_peers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees who have same-age peers, with the peer count and smallest peer id.

    Only the count and two smallest ids per age are needed, which avoids a pairwise self-join.
    """
    employees = EMPLOYEE_DEMOGRAPHICS.read(spark, input_dir).filter(isnotnull("age"))
    row_number = F.row_number().over(Window.partitionBy("age").orderBy("employee_id"))
    first_two = (
        employees.withColumn("place", row_number).filter("place <= 2").groupBy("age")
    )
    ids = first_two.agg(
        F.min("employee_id").alias("first"), F.max("employee_id").alias("second")
    )
    counts = (
        employees.groupBy("age")
        .agg((count("*") - 1).alias("peers"))
        .filter("peers > 0")
    )
    is_first = col("employee_id") == col("first")
    return lookup(employees, counts.join(ids, "age"), ["age"], "inner").select(
        "employee_id",
        "first_name",
        "last_name",
        "birth_date",
        "age",
        "peers",
        when(is_first, col("second")).otherwise(col("first")).alias("first_peer_id"),
    )


def age_by_gender(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum age per gender, in reverse alphabetical order."""
    summary = summarize(
        EMPLOYEE_DEMOGRAPHICS.read(spark, input_dir),
        ["gender"],
        means={"avg_age": "age"},
        minima={"min_age": "age"},
        maxima={"max_age": "age"},
    )
    age_stats = summary.select("gender", "avg_age", "min_age", "max_age")
    return age_stats.orderBy(collate_unicode("gender").desc())


def names_by_initial(
    spark: SparkSession, input_dir: str, *, initials: Sequence[str] = ("a", "m")
) -> DataFrame:
    """Return employees whose first name starts with one of ``initials``, oldest first."""
    matches = [
        fold("first_name").startswith(fold(lit(initial))) for initial in initials
    ]
    employees = EMPLOYEE_DEMOGRAPHICS.read(spark, input_dir).filter(
        reduce(or_, matches, lit(False))
    )
    # The second sort key avoids skew: without it, all rows of the same age would go to one task.
    return employees.orderBy(desc("age"), "employee_id").select(
        "first_name", "last_name", "age"
    )


def old_and_young_staff(
    spark: SparkSession, input_dir: str, *, old_above: int = 40, young_up_to: int = 35
) -> DataFrame:
    """Label employees as old or young, excluding those between the two age thresholds."""
    employees = EMPLOYEE_DEMOGRAPHICS.read(spark, input_dir)
    age = col("age")
    labels = array(when(age > old_above, "old"), when(age <= young_up_to, "young"))
    labelled = employees.filter((age > old_above) | (age <= young_up_to)).select(
        "first_name", "last_name", explode(labels).alias("age_label")
    )
    return labelled.filter(isnotnull("age_label"))


def short_titles(spark: SparkSession, input_dir: str, *, length: int = 10) -> DataFrame:
    """Derive a short lower-case title from each occupation."""
    title = lower(left("occupation", lit(length)))
    return EMPLOYEE_SALARY.read(spark, input_dir).select(
        "occupation", title.alias("short_title")
    )


def first_name_letters(
    spark: SparkSession, input_dir: str, *, masked: str = "a"
) -> DataFrame:
    """Locate the first 'e' in each first name, and mask the given letter in its lower-case form."""
    return EMPLOYEE_DEMOGRAPHICS.read(spark, input_dir).select(
        "first_name",
        letter_position("first_name", "e").alias("e_position"),
        replace(lower("first_name"), lit(masked), lit("*")).alias("masked_name"),
    )


def young_employees_snapshot(
    spark: SparkSession,
    input_dir: str,
    *,
    under: int = 38,
    name: str = "young_employees"
) -> DataFrame:
    """Snapshot employees below the given age as a named temporary table for reuse in the session.

    The snapshot does not reflect later changes to the source. Remove it with ``drop_snapshot``.
    """
    employees = EMPLOYEE_DEMOGRAPHICS.read(spark, input_dir).filter(col("age") < under)
    df = employees.select(
        col("employee_id").alias("id"), full_name().alias("name"), "age"
    )
    return create_snapshot(df, name)
