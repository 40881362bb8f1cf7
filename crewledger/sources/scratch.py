"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from crewledger.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Fixed overhead per row and per value in Spark's row format.
_SLOT_BYTES = 8

_MATERIALIZED_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_PENDING_RELEASE: ContextVar[list[DataFrame]] = ContextVar("short_lived")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crewledger-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that lasts until the application ends."""
    return files.create_temp_directory(spark, _get_checkpoint_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates the lineage, freezes non-deterministic values that could change on a task retry,
    and allows column pruning for each consumer.
    """
    spark = df.sparkSession
    path = files.join(create_scratch_dir(spark), "rows")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_DIRS[materialized_df] = path
    _PENDING_RELEASE.get([]).append(materialized_df)
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result, which must not be read afterwards."""
    files.remove_owned_directory(df.sparkSession, _MATERIALIZED_DIRS[df])


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, ``release`` every DataFrame that this thread materialized inside the block."""
    materialized_dfs: list[DataFrame] = []
    token = _PENDING_RELEASE.set(materialized_dfs)
    try:
        yield
    finally:
        _PENDING_RELEASE.reset(token)
        for df in materialized_dfs:
            release(df)


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and estimate its in-memory size in bytes in the same pass.

    File size is a poor estimate because repeated long strings compress to almost nothing.
    """
    observation = Observation()
    row_bytes = sum(
        (_estimate_size_bytes(col(f.name), f.dataType) for f in df.schema),
        lit(_SLOT_BYTES),
    )
    materialized_df = materialize(
        df.observe(observation, F.sum(row_bytes).alias("bytes"))
    )
    return materialized_df, observation.get.get("bytes") or 0


def _estimate_size_bytes(column: Column, dtype: DataType) -> Column:
    slot = lit(_SLOT_BYTES).cast("long")
    if isinstance(dtype, StringType | BinaryType):
        return slot + zeroifnull(octet_length(column))
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_size_bytes(column[field.name], field.dataType)
                for field in dtype
            ),
            slot,
        )
    if isinstance(dtype, ArrayType):
        array_bytes = aggregate(
            column,
            slot,
            lambda acc, x: acc + _estimate_size_bytes(x, dtype.elementType),
        )
        return coalesce(array_bytes, slot)
    return slot
