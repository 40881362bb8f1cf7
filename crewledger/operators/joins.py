"""Skew-aware joins between a DataFrame and a lookup table with one row per key.

Supports ``left``, ``inner``, ``semi`` and ``anti`` joins. Join keys must have the same names and
types on both sides, or the join raises an error. The table's other columns follow the DataFrame's.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from crewledger.operators.skew import hot_key_filter
from crewledger.session import get_shuffle_partitions
from crewledger.sources.scratch import materialize_with_size

# The session setting for the largest summary to broadcast, in bytes of uncompressed values.
BROADCAST_BYTES_SETTING = "spark.crewledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_FIXED_WIDTH = BooleanType | DateType | NumericType | TimestampType


class KeyedTable:
    """A stored lookup table with one row per key.

    Spark knows its size and picks the join strategy. Only hot keys are handled separately: their
    few lookup rows are broadcast, so the matching input rows are not shuffled. If those lookup
    rows are still too large, a salted join is used, with as many salts as shuffle partitions.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
    ):
        self.table = table
        self._keys = list(keys)
        self._nulls_match = nulls_match

    def onto(
        self, df: DataFrame, how: str = "left", *, size_by: DataFrame | None = None
    ) -> DataFrame:
        """Join the lookup table onto ``df``.

        Hot keys are detected by sampling ``size_by``, a DataFrame with the same keys that is
        cheaper to compute. It defaults to ``df``.
        """
        for key in self._keys:
            key_types = {
                side.schema[key].dataType.simpleString() for side in (df, self.table)
            }
            if len(key_types) > 1:
                raise TypeError(
                    f"the key {key} has the types {' and '.join(sorted(key_types))}"
                )
        return self._onto(df, how, df if size_by is None else size_by)

    def _onto(self, df: DataFrame, how: str, size_by: DataFrame) -> DataFrame:
        is_hot = (
            None if self._is_broadcast_anyway() else hot_key_filter(size_by, self._keys)
        )
        if is_hot is None:
            return self._join(df, self._whole_table(), how)
        hot_rows = self._join_hot(df.filter(is_hot), self.table.filter(is_hot), how)
        return self._join(df.filter(~is_hot), self._whole_table(), how).unionByName(
            hot_rows
        )

    def _is_broadcast_anyway(self) -> bool:
        """Return whether Spark will auto-broadcast the table, which avoids shuffle and skew."""
        size = self.table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return (
            int(str(size))
            <= self.table.sparkSession._jconf.autoBroadcastJoinThreshold()
        )

    def _join_hot(self, df: DataFrame, table: DataFrame, how: str) -> DataFrame:
        can_broadcast = all(
            isinstance(field.dataType, _FIXED_WIDTH) for field in table.schema
        )
        if not can_broadcast:
            table, can_broadcast = _materialize_and_check_size(table)
        if can_broadcast:
            return self._join(df, broadcast(table), how)
        n_salts = get_shuffle_partitions(df.sparkSession)
        salted = df.withColumn("_salt", spark_partition_id() % n_salts)
        replicated = table.withColumn(
            "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        return self._join(salted, replicated.hint("merge"), how, "_salt").drop("_salt")

    def _whole_table(self) -> DataFrame:
        return self.table

    def _join(
        self, df: DataFrame, table: DataFrame, how: str, *salt_cols: str
    ) -> DataFrame:
        aliases = {key: f"_lookup_{key}" for key in [*self._keys, *salt_cols]}
        conditions = [
            (
                col(key).eqNullSafe(col(alias))
                if self._nulls_match
                else col(key) == col(alias)
            )
            for key, alias in aliases.items()
        ]
        return df.join(table.withColumnsRenamed(aliases), conditions, how).drop(
            *aliases.values()
        )


class Lookup(KeyedTable):
    """A summary table with one row per key, materialized once to measure its size.

    A summary's size cannot be estimated from its query plan, so Spark would shuffle all input rows
    before finding that it is small. Measuring it first lets a small one be broadcast up front.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
    ):
        materialized, self._is_small = _materialize_and_check_size(table)
        super().__init__(materialized, keys, nulls_match=nulls_match)

    def _onto(self, df: DataFrame, how: str, size_by: DataFrame) -> DataFrame:
        if self._is_small:
            return self._join(df, broadcast(self.table), how)
        return super()._onto(df, how, size_by)

    def _is_broadcast_anyway(self) -> bool:
        return False

    def _whole_table(self) -> DataFrame:
        # Without the hint, Spark would estimate from the file size and might still broadcast.
        return self.table.hint("merge")


def _materialize_and_check_size(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized table and whether it is small enough to broadcast."""
    materialized, size = materialize_with_size(table)
    threshold = table.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return materialized, size <= int(threshold)


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join the summary ``table``, which has one row per key, onto ``df``. See ``Lookup``."""
    return Lookup(table, keys, nulls_match=nulls_match).onto(df, how)
