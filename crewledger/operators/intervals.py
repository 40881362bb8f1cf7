"""Sessionization (gaps and islands): group time intervals separated by short gaps into runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if


def group_into_runs(
    intervals: DataFrame, keys: Sequence[str], start: Column, end: Column, max_gap: int
) -> GroupedData:
    """Group each key's intervals into runs, starting a new run when a gap exceeds ``max_gap``.

    ``start``, ``end`` and ``max_gap`` are integers in the same unit, and intervals may overlap. A
    key's intervals are sorted in one task, so pre-aggregate them to one per calendar period.
    """
    window = Window.partitionBy(*keys).orderBy("_start", "_end")
    max_prior_end = F.max("_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_bounds = intervals.withColumns({"_start": start, "_end": end})
    flagged = with_bounds.withColumn(
        "_after_pause", col("_start") - max_prior_end > max_gap
    )
    run_id = count_if("_after_pause").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return flagged.withColumn("run", run_id).groupBy(*keys, "run")
