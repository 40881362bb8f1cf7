"""Inspect raw reports before cleaning: individual steps, previews, profiles and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, regexp_replace, when

from crewledger.functions.dates import parse_month_day_year
from crewledger.functions.numbers import parse_number
from crewledger.functions.text import collate_unicode, fold
from crewledger.operators.duplicates import deduplicate, number_copies
from crewledger.operators.grouping import summarize
from crewledger.operators.joins import lookup
from crewledger.operators.profiling import profile_columns
from crewledger.operators.sampling import sample_per_stratum
from crewledger.operators.standardizing import backfill_from_group, blank_to_null
from crewledger.plans.layoffs.cleaning import (
    LABEL_RULES,
    LabelRules,
    has_no_layoff_metrics,
    normalize_spelling,
    standardize,
)
from crewledger.sources.scratch import materialize
from crewledger.sources.tables import EMPLOYEE_SALARY, LAYOFFS

# Reports that match on these columns probably describe the same layoff.
IDENTIFYING_COLUMNS = (
    "company",
    "industry",
    "total_laid_off",
    "percentage_laid_off",
    "date",
)


def number_duplicates(
    spark: SparkSession, input_dir: str, *, keys: Sequence[str] = IDENTIFYING_COLUMNS
) -> DataFrame:
    """Assign row numbers to raw reports with matching ``keys``, to preview likely duplicates."""
    return number_copies(LAYOFFS.read(spark, input_dir), keys)


def find_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the duplicates that cleaning will remove: all but each report's first occurrence."""
    return number_duplicates(spark, input_dir, keys=LAYOFFS.columns).filter(
        "row_num > 1"
    )


def deduplicate_reports(
    spark: SparkSession, input_dir: str, *, keys: Sequence[str] = IDENTIFYING_COLUMNS
) -> DataFrame:
    """Deterministically keep one full report per key, with the key's row count in ``copies``."""
    return deduplicate(LAYOFFS.read(spark, input_dir), keys)


def backfill_industry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill null and empty industries from the company's other reports, flagging the filled rows."""
    raw = LAYOFFS.read(spark, input_dir).withColumn(
        "industry", blank_to_null("industry")
    )
    return backfill_from_group(raw, "company", "industry")


def industry_donor_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview the backfill by listing candidate values for each company's missing industries.

    Pairs of unlabelled and labelled reports are counted by multiplying row counts, so they are
    never materialized.
    """
    raw = LAYOFFS.read(spark, input_dir).filter(isnotnull("company"))
    industries = raw.select(
        "company", blank_to_null("industry").alias("donor_industry")
    )
    counts = materialize(
        summarize(industries, ["company", "donor_industry"], count="donor_rows")
    )
    is_missing = isnull("donor_industry")
    companies = counts.groupBy("company_key").agg(
        F.min("company").alias("company"),
        F.sum(when(is_missing, col("donor_rows"))).alias("missing_rows"),
        F.count("donor_industry").alias("choices"),
    )
    candidates = counts.filter(~is_missing).drop("company")
    return lookup(
        candidates, companies.filter("missing_rows > 0"), ["company_key"], "inner"
    ).select(
        "company",
        "donor_industry",
        "missing_rows",
        "donor_rows",
        (col("missing_rows") * col("donor_rows")).alias("pairs"),
        "choices",
    )


def company_lookup(
    spark: SparkSession, input_dir: str, *, name: str = "quelmarith works"
) -> DataFrame:
    """Return a company's raw reports, using a case- and accent-insensitive name match."""
    return LAYOFFS.read(spark, input_dir).filter(collate_unicode("company") == name)


def unmeasured_layoffs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw reports whose layoff count and percentage are both null."""
    return LAYOFFS.read(spark, input_dir).filter(has_no_layoff_metrics())


def distinct_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the distinct industries, countries and occupations in order, to spot variants."""
    reports = LAYOFFS.read(spark, input_dir)
    salaries = EMPLOYEE_SALARY.read(spark, input_dir)
    labels = reports.unpivot([], ["industry", "country"], "column_name", "label").union(
        salaries.unpivot([], ["occupation"], "column_name", "label")
    )
    distinct_labels = summarize(labels, ["column_name", "label"]).select(
        "column_name", "label"
    )
    return distinct_labels.orderBy("column_name", collate_unicode("label"))


def label_rule_matches(
    spark: SparkSession, input_dir: str, *, label_rules: LabelRules = LABEL_RULES
) -> DataFrame:
    """List each raw value the label rules would rewrite, with its replacement and report count.

    A pattern can match more than intended: for example, ``%crypto%`` also matches Cryptography.
    """
    raw = LAYOFFS.read(spark, input_dir)
    values = raw.unpivot([], list(label_rules), "column_name", "spelling")
    counts = values.groupBy("column_name", "spelling").agg(
        F.count("*").alias("reports")
    )
    label = normalize_spelling(label_rules).alias("label")
    return counts.select("column_name", "spelling", label, "reports").filter(
        "label != spelling"
    )


def unreadable_date_shapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count unparseable dates by format pattern, such as 9999-99-99."""
    date_counts = (
        LAYOFFS.read(spark, input_dir).filter(isnotnull("date")).groupBy("date").count()
    )
    unparseable = date_counts.filter(parse_month_day_year("date").isNull())
    by_pattern = unparseable.groupBy(
        regexp_replace("date", "[0-9]", "9").alias("shape")
    )
    return by_pattern.agg(
        F.sum("count").alias("reports"), F.min("date").alias("example")
    )


def implausible_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return raw reports with invalid layoff metrics, with the first failed check in ``problem``.

    Cleaning does not modify the metrics, so these reports are included in every total and share.
    """
    count = col("total_laid_off")
    fraction = parse_number("percentage_laid_off")
    problem = (
        when(count < 0, "negative_count")
        .when(
            isnotnull("percentage_laid_off") & fraction.isNull(),
            "unreadable_percentage",
        )
        .when(~fraction.between(0, 1), "percentage_out_of_range")
        .when((count == 0) != (fraction == 0), "only_one_measure_is_zero")
    )
    raw = LAYOFFS.read(spark, input_dir)
    return raw.withColumn("problem", problem).filter(isnotnull("problem"))


def standardize_layoffs(
    spark: SparkSession, input_dir: str, *, label_rules: LabelRules = LABEL_RULES
) -> DataFrame:
    """Trim company names, apply label rules and parse dates, with no filtering or backfilling."""
    return standardize(LAYOFFS.read(spark, input_dir), label_rules)


def profile_layoff_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each raw column for nulls, blanks, padding and spelling variants."""
    return profile_columns(LAYOFFS.read(spark, input_dir))


def spot_check_sample(
    spark: SparkSession, input_dir: str, *, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of raw reports, stratified by industry, for manual review."""
    raw = LAYOFFS.read(spark, input_dir)
    strata = summarize(raw, ["industry"], count="stratum_rows").drop("industry")
    sample = sample_per_stratum(raw, fold("industry"), size, seed)
    keyed = sample.withColumn("industry_key", fold("industry"))
    return lookup(keyed, strata, ["industry_key"], nulls_match=True).drop(
        "industry_key"
    )
