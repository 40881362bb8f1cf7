"""Ordered window aggregations that handle skewed keys.

A standard window sorts each group in a single task. Here a large group is range-partitioned into
slices by its sort order. Each slice is windowed independently, a second window runs over one
summary row per slice, and each slice is then merged with the aggregate of the preceding slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from crewledger.functions.columns import ColumnOrName
from crewledger.operators.skew import hot_key_filter
from crewledger.sources.scratch import materialize

SLICE = "_slice"


@dataclass(frozen=True)
class RunningTotal:
    """The sum of ``value`` over the preceding rows of the group; 0 if there are none."""

    value: ColumnOrName

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the measure over a window of preceding rows."""
        return coalesce(F.sum(self.value).over(window), lit(0))

    def of_slice(self, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate for one slice."""
        return F.sum(self.value)

    def merge(self, current: Column, preceding: Column) -> Column:
        """Combine the measure within the current slice with that of the preceding slices."""
        return current + preceding


@dataclass(frozen=True)
class LastValue:
    """The last non-null ``value`` in the preceding rows of the group; null if there is none."""

    value: ColumnOrName

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the measure over a window of preceding rows."""
        return last(self.value, ignorenulls=True).over(window)

    def of_slice(self, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate for one slice."""
        return max_by(self.value, when(isnotnull(self.value), struct(*order_by)))

    def merge(self, current: Column, preceding: Column) -> Column:
        """Combine the measure within the current slice with that of the preceding slices."""
        return coalesce(current, preceding)


Measures = Mapping[str, RunningTotal | LastValue]


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def slice_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows into roughly equal slices, identified by a ``SLICE`` column.

    Range boundaries are sampled, so the result is materialized to give all readers the same slices.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(SLICE, spark_partition_id()))


def with_running_measures_by_slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], measures: Measures
) -> DataFrame:
    """Add ``measures`` to sliced rows. ``SLICE`` must be non-decreasing along ``order_by``."""
    # A struct join key is null-safe, and lets the join reuse the window's partitioning.
    keyed = df.withColumn("_part", struct(*keys, SLICE))
    slice_window = _preceding_rows_window(["_part"], order_by)
    windowed = keyed.withColumns(
        {name: measure.over(slice_window) for name, measure in measures.items()}
    )

    summaries = keyed.groupBy("_part").agg(
        *[measure.of_slice(order_by).alias(name) for name, measure in measures.items()]
    )
    summary_window = _preceding_rows_window(
        [f"_part.{key}" for key in keys], [f"_part.{SLICE}"]
    )
    prefix_aggs = summaries.select(
        "_part",
        struct(
            *[
                type(measure)(name).over(summary_window).alias(name)
                for name, measure in measures.items()
            ]
        ).alias("_carried"),
    )

    merged = {
        name: measure.merge(col(name), col("_carried")[name])
        for name, measure in measures.items()
    }
    return (
        windowed.join(prefix_aggs, "_part")
        .withColumns(merged)
        .drop("_part", "_carried")
    )


def look_back(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *layers: Measures,
    size_by: DataFrame | None = None,
) -> DataFrame:
    """Add measures over each group's preceding rows. ``order_by`` is ascending, with no ties.

    A layer may reference columns added by earlier layers. Non-skewed groups go through all layers
    in one shuffle; only groups with hot keys are sliced. Hot keys are detected by sampling
    ``size_by``, a cheaper DataFrame with the same keys, or ``df`` if it is not given.
    """
    is_hot_key = hot_key_filter(df if size_by is None else size_by, keys)
    group_window = _preceding_rows_window(keys, order_by)
    regular = df if is_hot_key is None else df.filter(~is_hot_key)
    for layer in layers:
        regular = regular.withColumns(
            {name: layer[name].over(group_window) for name in layer}
        )
    if is_hot_key is None:
        return regular

    skewed = slice_by_range(df.filter(is_hot_key), keys, order_by)
    for i, layer in enumerate(layers):
        skewed = with_running_measures_by_slice(
            materialize(skewed) if i else skewed, keys, order_by, layer
        )
    return regular.unionByName(skewed.drop(SLICE))
