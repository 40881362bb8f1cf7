"""Log-linear regression for positive targets with multiplicative effects (salary, headcount)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    rint,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from crewledger.operators.joins import lookup
from crewledger.sources.scratch import materialize

PASSES = 2

# Pseudo-count of zero-effect rows added to each token, which shrinks the effects of rare tokens.
TOKEN_PRIOR_ROWS = 3

# Weight of the model fit, in rows, when blended with a group's observed mean. Frequent groups are
# therefore estimated well even where their effects are not purely multiplicative.
FIT_WEIGHT = 50


def with_log_linear_estimate(
    df: DataFrame,
    name: str,
    *,
    target: Column,
    inputs: Sequence[str],
    numbers: Sequence[Column],
    factors: Sequence[Column],
) -> DataFrame:
    """Train on the rows with a non-null ``target`` and add an estimate to every row.

    The log of the target is backfitted on features derived from the ``inputs`` columns: a linear
    term and a null indicator for each of the ``numbers``, and an effect for every token of the
    categorical ``factors``. A factor is one token or an array of them; unseen tokens are ignored.
    Effects are stored in tables and applied by joins, so token cardinality is not limited.

    Rows with the same inputs are fitted and scored as one weighted group. Estimates are clamped to
    the observed target range, and are null if every target is null.
    """
    factor_cols = {f"_factor_{i}": factor for i, factor in enumerate(factors)}
    groups = df.groupBy(*inputs).agg(
        count(target).alias("_weight"),
        _quantize(avg(log(target))).alias("_log_target"),
        F.min(target).alias("_lowest"),
        F.max(target).alias("_highest"),
    )
    groups = materialize(groups.withColumns({**factor_cols, "_fit": lit(0.0)}))
    y_min, y_max = groups.agg(F.min("_lowest"), F.max("_highest")).first()
    if y_min == y_max:
        return df.withColumn(name, lit(y_min).cast("double"))

    for _ in range(PASSES):
        groups = groups.withColumn("_fit", col("_fit") + _fit_line(groups, numbers))
        for factor in factor_cols:
            with_effects = lookup(groups, _fit_effects(groups, factor), [factor])
            fit = col("_fit") + zeroifnull("_effect")
            groups = materialize(with_effects.withColumn("_fit", fit).drop("_effect"))

    correction = zeroifnull(_residual() / (col("_weight") + FIT_WEIGHT))
    estimate = greatest(least(exp(col("_fit") + correction), lit(y_max)), lit(y_min))
    estimates = groups.select(*inputs, F.round(estimate, 1).alias(name))
    return lookup(df, estimates, inputs, nulls_match=True)


def _quantize(value: Column) -> Column:
    """Round to the nearest 1/256, so that sums are exact and task order cannot change the fit."""
    return rint(value * 256.0) / 256


def _residual() -> Column:
    """Return the residual of the current fit, summed over a group's rows."""
    return (col("_log_target") - col("_fit")) * col("_weight")


def _fit_line(groups: DataFrame, numbers: Sequence[Column]) -> Column:
    """Return the weighted least-squares fit to the residuals, solved from the normal equations."""
    terms = [lit(1.0)]
    for feature in numbers:
        terms += [zeroifnull(_quantize(feature)), feature.isNull().cast("double")]
    names = [f"_term_{i}" for i in range(len(terms))]
    weighted_cols = [*[col(name) * col("_weight") for name in names], _residual()]
    sums = [
        F.sum(col(name) * weighted_col)
        for name in names
        for weighted_col in weighted_cols
    ]
    totals = groups.withColumns(dict(zip(names, terms))).agg(*sums).first()
    equations = np.reshape(totals, (len(terms), -1))
    coefficients = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-12)[0]
    return _quantize(
        sum(term * coef for term, coef in zip(terms, coefficients.tolist()))
    )


def _fit_effects(groups: DataFrame, factor: str) -> DataFrame:
    """Estimate the ``_effect`` of each factor value. An array gets the mean over its tokens."""
    effect = _quantize(F.sum("_missed") / (F.sum("_weight") + TOKEN_PRIOR_ROWS)).alias(
        "_effect"
    )
    residuals = groups.select(factor, "_weight", _residual().alias("_missed"))
    if not isinstance(groups.schema[factor].dataType, ArrayType):
        return residuals.groupBy(factor).agg(effect)
    totals = residuals.groupBy(factor).agg(
        *[F.sum(c).alias(c) for c in ("_weight", "_missed")]
    )
    exploded = totals.withColumn("_token", explode(factor))
    with_effects = lookup(exploded, exploded.groupBy("_token").agg(effect), ["_token"])
    return with_effects.groupBy(factor).agg(_quantize(avg("_effect")).alias("_effect"))
