"""Helpers for running vectorised operators in Spark tasks and joining results onto documents."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.types import StructType

from crewledger.functions.columns import ColumnOrName, as_column
from crewledger.llm.arrays import (
    sizes_to_offsets,
    release_unused_memory,
    iter_group_slices,
)
from crewledger.operators.joins import lookup
from crewledger.sources import files
from crewledger.sources.scratch import create_scratch_dir

# Sized so that the arrays built from one slice of text fit in the CPU cache.
SLICE_SIZE = 512 * 1024

# Keep batches small: several copies of each are held in JVM off-heap memory and in Python.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024

_ARCHIVE_NAME = "crewledger-sources.zip"
_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so they can import it."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if not any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
            path = files.join(create_scratch_dir(spark), _ARCHIVE_NAME)
            files.write_bytes(spark, path, _zip_sources())
            sc.addPyFile(files.qualify_path(spark, path))


def _zip_sources() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            name = source.relative_to(package_dir.parent).as_posix()
            archive.writestr(name, source.read_bytes())
    return buffer.getvalue()


def iter_slices(
    columns: Sequence[pa.Array], size: int = SLICE_SIZE
) -> Iterator[list[pa.Array]]:
    """Yield row-aligned slices, each with about ``size`` bytes or items in the first column."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    row_sizes = length_fn(columns[0]).fill_null(0).to_numpy()
    for start, stop in iter_group_slices(sizes_to_offsets(row_sizes), size):
        yield [column[start:stop] for column in columns]


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch limit if unset. It stays on the session because evaluation is lazy."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_texts(
    docs: DataFrame,
    function: Callable[..., Sequence[np.ndarray | pa.Array]],
    schema: str,
    inputs: Sequence[ColumnOrName] = ("text",),
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``function`` to ``inputs`` as an Arrow UDF and add the ``schema`` columns to ``docs``.

    Only the input columns are sent to Python. The function is called once per slice, so its memory
    usage scales with ``slice_size`` or the longest text rather than the partition size.
    """
    ship_package(docs.sparkSession)
    _limit_arrow_batch_size(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    names = result_type.names

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        release_unused_memory()
        for batch in batches:
            for columns in iter_slices(batch.flatten(), slice_size):
                yield pa.StructArray.from_arrays(function(*columns), names)
        release_unused_memory()

    # Mark as nondeterministic so Spark does not inline it into a later filter and run it twice.
    udf = arrow_udf(process_batches, result_type).asNondeterministic()
    input_cols = [
        as_column(column).alias(f"input_{i}") for i, column in enumerate(inputs)
    ]
    result_col = temp_column_name()
    computed = docs.withColumn(result_col, udf(struct(*input_cols)))
    return computed.withColumns({name: col(result_col)[name] for name in names}).drop(
        result_col
    )


def attach_lookup(
    docs: DataFrame, lookup_df: DataFrame, key: Column
) -> tuple[DataFrame, str]:
    """Left join a table of unique keys and their values onto ``docs``, null-safe on ``key``.

    Returns the joined DataFrame and the name of the added column, which is null for unmatched rows.
    """
    key_col = temp_column_name()
    value_col = temp_column_name()
    keyed = docs.withColumn(key_col, key)
    joined = lookup(
        keyed, lookup_df.toDF(key_col, value_col), [key_col], nulls_match=True
    )
    return joined.drop(key_col), value_col


def text_fingerprint() -> Column:
    """Return a 64-bit hash of the ``text`` column, to shuffle instead of the full text."""
    return xxhash64(coalesce("text", lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"
