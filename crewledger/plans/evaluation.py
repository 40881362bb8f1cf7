"""Evaluate models on held-out rows and persist their predictions and scores."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit

from crewledger.sources.workspace import Workspace

log = logging.getLogger(__name__)


def evaluate_against_baseline(
    predictions: DataFrame,
    metric_name: str,
    metric_fn: Callable[[Column], Column],
    prediction_col: str,
    baseline: Column,
) -> DataFrame:
    """Average ``metric_fn`` over the test rows for ``prediction_col`` and a constant baseline."""
    test_rows = predictions.filter(col("role") == "test").withColumn("_guess", baseline)
    return test_rows.agg(
        lit(metric_name).alias("metric"),
        count("*").alias("test_rows"),
        avg(metric_fn(col(prediction_col))).alias("model"),
        avg(metric_fn(col("_guess"))).alias("baseline"),
    )


def save_predictions_and_score(
    workspace: Workspace,
    name: str,
    label: str,
    predict: Callable[[], DataFrame],
    score: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write predictions to ``name`` and their one-row score to ``<name>_score``; log the score."""
    predictions = workspace.stored(name).refresh(label, predict)
    metrics = workspace.stored(f"{name}_score").refresh(
        label, lambda: score(predictions)
    )
    log.info("%s: %s", name, metrics.first().asDict())
    return predictions
