"""Access to a job's input and output directories."""

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from crewledger.functions.columns import row_hash
from crewledger.sources import files
from crewledger.sources.inputs import open_input
from crewledger.sources.scratch import create_scratch_dir
from crewledger.sources.stored import Layout, StoredTable, PartitionPredicate
from crewledger.sources.tables import Table

Result = TypeVar("Result")


class Workspace:
    """Reads tables from the read-only ``input_dir`` and writes them to ``output_dir``.

    To restart a job, rerun it with the same ``output_dir``. Without one, the job is a dry run that
    writes its tables to scratch storage.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self._input = open_input(spark, input_dir)
        self.output_dir = output_dir or create_scratch_dir(spark)
        self.is_trial = not output_dir
        self._shares_folder = str(input_dir).rstrip("/") == str(output_dir).rstrip("/")

    def as_delivered(self) -> Self:
        """Return a copy that reads the original inputs, ignoring versions written by jobs."""
        workspace = copy(self)
        workspace._input = self._input.as_delivered()
        return workspace

    def source(self, table: Table) -> DataFrame:
        """Read an input table, validating its schema."""
        return self._input.read(table)

    def stored(self, name: str) -> StoredTable:
        """Return the output table with this name, which may not have been written yet."""
        return StoredTable(self.spark, files.join(self.output_dir, name))

    def current(self, table: Table, before: str | None = None) -> DataFrame:
        """Read the latest stored version of a table, falling back to the input if there is none.

        With ``before``, read the version preceding that label. Externally populated tables also
        include the rows that arrived after the version was written.
        """
        version = self.stored(table.name).version(before)
        if version is None:
            return (self.as_delivered() if self._shares_folder else self).source(table)
        if table.fed_from_outside:
            return version.read().union(self._input.arrivals(table, version).rows)
        return version.read()

    def revise(
        self,
        table: Table,
        label: str,
        transform: Callable[[DataFrame], DataFrame],
        touches: PartitionPredicate = lambda _: True,
    ) -> DataFrame:
        """Apply ``transform`` to the current table and write a new version, at most once per label.

        Once a table is stored in partitions, ``transform`` receives only those matching
        ``touches``, plus any newly arrived rows. The other partitions are not rewritten.
        """
        stored_table = self.stored(table.name)
        if not table.partition_by or label in stored_table.labels():
            return stored_table.write_once(
                label, lambda: transform(self.current(table))
            )

        version = stored_table.version()
        df, retained_dirs = version.split(touches) if version else (None, [])
        ingested_files = {}
        if table.fed_from_outside:
            new_df, ingested_files = self._input.arrivals(table, version)
            df = new_df if df is None else df.union(new_df)
        updated_df = transform(self.source(table) if df is None else df)
        return stored_table.write(
            label,
            updated_df,
            Layout(expr(table.partition_by), retained_dirs, ingested_files),
        )

    def label(
        self, prefix: str, *inputs: Table | DataFrame, settings: object = None
    ) -> str:
        """Build a deterministic label from a fingerprint of the inputs and settings.

        A ``Table`` is fingerprinted by its file names, sizes and modification times, which suits
        idempotent work. A DataFrame is fingerprinted by content regardless of location, which
        requires a scan. A dry run has no earlier output to reuse, so it skips both.
        """
        if self.is_trial:
            return prefix
        fingerprint_dfs = [
            self._input.evidence(i) if isinstance(i, Table) else i for i in inputs
        ]
        content = repr([settings, *map(_checksum, fingerprint_dfs)])
        return f"{prefix}-{hashlib.sha256(content.encode()).hexdigest()[:16]}"

    def together(self, *steps: Callable[[], Result]) -> list[Result]:
        """Run independent steps concurrently so that straggler tasks do not idle the cluster."""
        inherit_properties = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(len(steps)) as pool:
            futures = [pool.submit(inherit_properties(step)) for step in steps]
            return [future.result() for future in futures]


def _checksum(rows: DataFrame) -> tuple:
    hash_sum = F.sum(row_hash(rows.columns).cast("decimal(20,0)"))
    return tuple(rows.agg(count("*"), hash_sum).first())
