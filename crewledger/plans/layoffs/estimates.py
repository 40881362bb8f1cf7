"""Predict missing layoff counts, and missing industries that cannot be backfilled."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    concat_ws,
    floor,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    max_by,
    percentile_approx,
    struct,
    trim,
    when,
)

from crewledger.functions.columns import most_frequent
from crewledger.functions.numbers import parse_number
from crewledger.functions.text import fold, words
from crewledger.operators.classification import predict_labels
from crewledger.operators.grouping import summarize
from crewledger.operators.joins import lookup
from crewledger.operators.regression import with_log_linear_estimate
from crewledger.plans.evaluation import (
    evaluate_against_baseline,
    save_predictions_and_score,
)
from crewledger.sources.scratch import materialize
from crewledger.sources.tables import resolve_reporting_table
from crewledger.sources.workspace import Workspace


def estimate_missing_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    test_from: date = date(2021, 1, 1),
) -> DataFrame:
    """Estimate missing layoff counts from funding stage, funds raised and layoff percentage.

    The model is trained on reports before ``test_from``. Held-out reports from that date onward
    are returned with the role ``test``, along with the ``missing`` ones. Writes predictions to
    ``count_estimates``, and the test errors of the model and a median baseline to
    ``count_estimates_score``.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    table = resolve_reporting_table(spark, input_dir)
    archive = workspace.source(table)
    count = col("total_laid_off")
    training_count = when((count > 0) & (col("date") < test_from), count)
    is_held_out = (count > 0) & (col("date") >= test_from)
    role = when(count.isNull(), "missing").when(is_held_out, "test")

    def predict() -> DataFrame:
        # Bin funds in steps of about 10% so that many more reports share the same feature values.
        funds = col("funds_raised_millions")
        binned = archive.withColumn(
            "funds_step", when(funds >= 0, floor(10 * log1p(funds)))
        )
        funds_bin = col("funds_step")
        fraction = parse_number("percentage_laid_off")
        estimated = with_log_linear_estimate(
            binned,
            "estimate",
            target=training_count,
            inputs=["stage", "funds_step", "percentage_laid_off"],
            numbers=[funds_bin, when(fraction <= 1, log(fraction))],
            # Funding stage is a much stronger predictor of company size when funds are unknown.
            factors=[
                concat_ws("/", fold("stage"), when(funds_bin.isNull(), "no funds"))
            ],
        )
        predictions = estimated.select(*archive.columns, role.alias("role"), "estimate")
        return predictions.filter(isnotnull("role"))

    def score(estimates: DataFrame) -> DataFrame:
        median = archive.agg(percentile_approx(training_count, 0.5)).scalar()
        return evaluate_against_baseline(
            estimates,
            "mean_absolute_log_error",
            lambda estimate: F.abs(log(estimate / count)),
            "estimate",
            median,
        )

    label = workspace.label("estimate", table, settings=test_from)
    return save_predictions_and_score(
        workspace, "count_estimates", label, predict, score
    )


def _build_company_features(archive: DataFrame, test_from: date) -> DataFrame:
    """Return one row per company with its industry (if known), role and most frequent location."""
    industry = when(trim("industry") != "", col("industry"))
    location_stats = summarize(
        archive.filter(isnotnull("company")),
        ["company", "location"],
        sums={"reports": isnotnull("location").cast("int")},
        minima={"known_industry": industry, "first_date": "date"},
    )
    companies = location_stats.groupBy("company_key").agg(
        *[
            F.min(name).alias(name)
            for name in ("company", "known_industry", "first_date")
        ],
        max_by("location_key", struct("reports", "location_key")).alias("home"),
    )
    role = (
        when(isnull("known_industry"), "unlabelled")
        .when(col("first_date") >= test_from, "test")
        .otherwise("train")
    )
    return companies.select("company", "known_industry", role.alias("role"), "home")


def _count_training_companies_by_industry(companies: DataFrame) -> DataFrame:
    training = companies.filter(col("role") == "train")
    return summarize(training, ["known_industry"], count="companies")


def predict_missing_industry(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    test_from: date = date(2020, 1, 1),
) -> DataFrame:
    """Predict each company's industry from its name tokens and most frequent location.

    Companies first seen on or after ``test_from`` are held out. Writes predictions to
    ``industry_predictions``, and the accuracy of the model and a majority-class baseline to
    ``industry_predictions_score``.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    table = resolve_reporting_table(spark, input_dir)
    archive = workspace.source(table)

    def predict() -> DataFrame:
        companies = materialize(_build_company_features(archive, test_from))
        tokens = array_append(words("company"), concat(lit("in "), "home"))
        training_label = when(col("role") == "train", fold("known_industry"))
        passthrough_columns = ["company", "known_industry", "role"]
        predicted = predict_labels(
            companies, passthrough_columns, tokens, training_label
        )
        industry_names = _count_training_companies_by_industry(companies).select(
            col("known_industry_key").alias("prediction"),
            col("known_industry").alias("predicted_industry"),
        )
        return lookup(predicted, industry_names, ["prediction"]).drop("prediction")

    def score(predictions: DataFrame) -> DataFrame:
        majority_class = _count_training_companies_by_industry(predictions).agg(
            most_frequent("known_industry", "companies")
        )
        return evaluate_against_baseline(
            predictions,
            "accuracy",
            lambda industry: (fold(industry) == fold("known_industry")).cast("int"),
            "predicted_industry",
            majority_class.scalar(),
        )

    label = workspace.label("predict", table, settings=test_from)
    return save_predictions_and_score(
        workspace, "industry_predictions", label, predict, score
    )
