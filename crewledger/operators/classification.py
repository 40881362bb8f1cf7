"""Decision list classifier (Yarowsky, ACL 1994): label an item by its highest-confidence token.

The model is a table with a row per token, so neither tokens nor labels have to fit in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    explode,
    explode_outer,
    isnotnull,
    struct,
)

from crewledger.functions.columns import most_frequent
from crewledger.operators.joins import lookup

# Pseudo-count of misclassified rows added to each token, to lower the confidence of rare tokens.
SMOOTHING_ROWS = 10


def predict_labels(
    df: DataFrame, keys: Sequence[str], tokens: Column, label: Column
) -> DataFrame:
    """Train on the rows with a non-null ``label`` and return a ``prediction`` for all ``keys``.

    An item with no known token gets the most frequent label, or null if no row has a label.
    """
    rows = df.select(
        *keys, label.alias("label"), array_distinct(tokens).alias("tokens")
    )
    training = rows.filter(isnotnull("label"))
    grouped = training.select("label", explode("tokens").alias("token")).groupBy(
        "token", "label"
    )
    rules = (
        grouped.count()
        .groupBy("token")
        .agg(
            most_frequent("label", "count").alias("vote"),
            (F.max("count") / (F.sum("count") + SMOOTHING_ROWS)).alias("confidence"),
        )
    )

    votes = lookup(
        rows.select(*keys, explode_outer("tokens").alias("token")), rules, ["token"]
    )
    best_rules = votes.groupBy(*keys).agg(
        F.max(struct("confidence", "vote")).alias("rule")
    )
    default_label = (
        training.groupBy("label").count().agg(most_frequent("label", "count")).scalar()
    )
    return best_rules.select(
        *keys, coalesce("rule.vote", default_label).alias("prediction")
    )
