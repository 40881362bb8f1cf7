"""Clean raw layoff reports: deduplicate, standardize, cast, backfill and filter, in that order.

The order affects the result. Reports that only become duplicates after standardization are all
kept, and a report dropped by the final filter can still supply an industry for the backfill.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    trim,
    when,
    zeroifnull,
)

from crewledger.functions.dates import parse_month_day_year
from crewledger.functions.text import fold
from crewledger.operators.duplicates import deduplicate
from crewledger.operators.standardizing import (
    backfill_from_group,
    blank_to_null,
    canonical_label,
)
from crewledger.sources.tables import LAYOFFS, LAYOFFS_CLEAN
from crewledger.sources.workspace import Workspace

LabelRules = Mapping[str, Mapping[str, str]]

# Per-column mapping of LIKE patterns to the canonical labels that replace matching values.
LABEL_RULES: LabelRules = {
    "industry": {"%crypto%": "Crypto"},
    "country": {"%united%states%": "United States"},
}


def has_no_layoff_metrics() -> Column:
    """Check whether both the layoff count and the layoff percentage are null."""
    return isnull("total_laid_off") & isnull("percentage_laid_off")


def normalize_spelling(label_rules: LabelRules) -> Column:
    """Normalize ``spelling`` using the label rules for the row's ``column_name``."""
    label_exprs = [
        when(col("column_name") == column, canonical_label("spelling", rules))
        for column, rules in label_rules.items()
    ]
    return coalesce(*label_exprs, "spelling")


def standardize(raw: DataFrame, label_rules: LabelRules = LABEL_RULES) -> DataFrame:
    """Trim company names, apply label rules, parse dates and convert blank industries to null."""
    label_exprs = {
        column: canonical_label(column, rules) for column, rules in label_rules.items()
    }
    normalized = raw.withColumn("company", trim("company")).withColumns(label_exprs)
    return normalized.withColumns(
        {"date": parse_month_day_year("date"), "industry": blank_to_null("industry")}
    )


def stage(
    raw: DataFrame,
    label_rules: LabelRules = LABEL_RULES,
    alike_in: Sequence[str] = LAYOFFS.columns,
) -> DataFrame:
    """Deduplicate and standardize reports, preserving unparseable dates in ``date_text``."""
    deduped = deduplicate(raw, alike_in).drop("copies")
    standardized = standardize(
        deduped.withColumn("date_text", col("date")), label_rules
    )
    return standardized.withColumn("date_text", when(isnull("date"), col("date_text")))


def get_unparseable_dates(staged: DataFrame) -> DataFrame:
    """Return the staged reports whose date failed to parse, with the original date string."""
    return staged.filter(isnotnull("date_text")).drop("date")


def finalize_reports(staged: DataFrame) -> DataFrame:
    """Backfill missing industries in staged reports, then drop reports with no layoff metrics."""
    backfilled = backfill_from_group(staged, "company", "industry")
    return backfilled.filter(~has_no_layoff_metrics()).select(*LAYOFFS.columns)


@dataclass(frozen=True)
class Cleaning:
    """Runs and persists the cleaning steps, skipping any already completed under ``label``."""

    workspace: Workspace
    label: str
    raw: DataFrame
    label_rules: LabelRules

    @classmethod
    def of_input(cls, workspace: Workspace, label_rules: LabelRules) -> Self:
        """Create a pipeline for the ``layoffs`` input table, validating its schema eagerly."""
        raw = workspace.source(LAYOFFS)
        label = workspace.label("clean", LAYOFFS, settings=label_rules)
        return cls(workspace, label, raw, label_rules)

    def store_staged(self) -> DataFrame:
        """Write ``layoffs_staging``, then build ``layoffs_unreadable_dates`` from it."""
        staged = self._store(
            "layoffs_staging", lambda: stage(self.raw, self.label_rules)
        )
        self._store("layoffs_unreadable_dates", lambda: get_unparseable_dates(staged))
        return staged

    def store_cleaned(self) -> DataFrame:
        """Write the staged reports, then build ``layoffs_clean`` from them."""
        return self._store(
            LAYOFFS_CLEAN.name, lambda: finalize_reports(self.store_staged())
        )

    def _store(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self.workspace.stored(name).refresh(self.label, build)


def clean_layoffs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    label_rules: LabelRules = LABEL_RULES,
) -> DataFrame:
    """Clean raw layoff reports and persist them as a typed table for reporting.

    Writes ``layoffs_clean``, plus ``layoffs_unreadable_dates`` with the dates that failed to parse.
    The output of the only full shuffle is persisted in ``layoffs_staging``, so a restart skips it.
    """
    return Cleaning.of_input(
        Workspace(spark, input_dir, output_dir), label_rules
    ).store_cleaned()


def cleaning_step_counts(
    spark: SparkSession, input_dir: str, *, label_rules: LabelRules = LABEL_RULES
) -> DataFrame:
    """Dry-run the cleaning job and return the affected and remaining row counts for each step."""
    deduped = deduplicate(LAYOFFS.read(spark, input_dir), LAYOFFS.columns)
    standardized = standardize(
        deduped.withColumn("raw", struct(*LAYOFFS.columns)), label_rules
    )
    step_conditions = {
        "trim_company": col("company") != col("raw.company"),
        "standardize_industry": col("industry") != col("raw.industry"),
        "standardize_country": col("country") != col("raw.country"),
        "unreadable_date": isnull("date") & isnotnull("raw.date"),
        "blank_industry": col("raw.industry") == "",
        "backfill_industry": isnull("industry") & isnotnull("company"),
        "drop_unmeasured": has_no_layoff_metrics(),
    }
    step_counts = {"deduplicate": col("copies") - 1}
    step_counts.update(
        {step: condition.cast("int") for step, condition in step_conditions.items()}
    )

    sums = {step: F.sum(count) for step, count in step_counts.items()}
    sums["backfill_industry"] = when(F.count("industry") > 0, sums["backfill_industry"])
    company_counts = standardized.groupBy(fold("company")).agg(
        F.count("*").alias("distinct_rows"),
        *[total.alias(step) for step, total in sums.items()],
    )
    totals = company_counts.agg(
        *[zeroifnull(F.sum(c)).alias(c) for c in [*step_counts, "distinct_rows"]]
    )

    steps = totals.unpivot("distinct_rows", list(step_counts), "step", "rows_affected")
    num_dropped = when(
        col("step") == "drop_unmeasured", col("rows_affected")
    ).otherwise(0)
    return steps.withColumn("rows_left", col("distinct_rows") - num_dropped).drop(
        "distinct_rows"
    )
