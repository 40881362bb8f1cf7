"""Input sources: a directory of Parquet tables, or a database in the Spark catalog."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, unix_millis

from crewledger.sources import files
from crewledger.sources.schema import Schema
from crewledger.sources.stored import StoredTable, Version

CATALOG_PREFIX = "catalog:"


class IncrementalInput(NamedTuple):
    """The ``rows`` not yet in a stored version, and all input ``files`` with sizes and mtimes."""

    rows: DataFrame
    files: Mapping[str, str]


class Folder:
    """A directory of raw tables (``<name>.parquet`` file or directory) and job output (``<name>``).

    This lets one job's output directory be the next job's input. If both forms exist, the stored
    table is treated as newer. Externally fed tables also include files that arrived afterwards.
    """

    def __init__(self, spark: SparkSession, path: str, prefer_delivered: bool = False):
        self._spark = spark
        self._path = path
        self._prefer_delivered = prefer_delivered

    def as_delivered(self) -> "Folder":
        """Return a copy of this source that prefers raw ``<name>.parquet`` over job output."""
        return Folder(self._spark, self._path, prefer_delivered=True)

    def has(self, table: Schema) -> bool:
        """Return whether the table exists."""
        return self._is_delivered(table) or self._version(table) is not None

    def read(self, table: Schema) -> DataFrame:
        """Read the table with its declared schema."""
        version = self._version(table)
        if version is None:
            return self._read_delivered(table)
        stored_df = version.table.all_parts() if table.append_only else version.read()
        df = _cast_to_schema(stored_df, table)
        if table.fed_from_outside and self._is_delivered(table):
            return df.union(self.arrivals(table, version).rows)
        return df

    def arrivals(self, table: Schema, since: Version | None) -> IncrementalInput:
        """Return the input added after version ``since``, reading only the new files.

        Falls back to a row-level diff if a previously ingested file was modified or deleted.
        """
        if not self._is_delivered(table):
            return IncrementalInput(_subtract_stored_rows(self.read(table), since), {})
        signature = concat_ws("@", "length", unix_millis("modificationTime"))
        manifest = dict(
            self._list([self._plain_path(table)]).select("path", signature).collect()
        )
        if since is None and self._version(table) is not None:
            return IncrementalInput(self.read(table), manifest)
        ingested = since.taken if since else {}
        if since is None or (ingested and ingested.items() <= manifest.items()):
            return IncrementalInput(
                self._read_delivered(table, sorted(manifest.keys() - ingested)),
                manifest,
            )
        return IncrementalInput(
            _subtract_stored_rows(self._read_delivered(table), since), manifest
        )

    def read_stream(self, table: Schema, options: Mapping[str, str]) -> DataFrame:
        """Read ``<name>.parquet`` as a file stream with the declared schema."""
        path = self._plain_path(table)
        if not files.exists(self._spark, path):
            raise FileNotFoundError(
                f"there is no table {table.name} to stream in {self._path}"
            )
        try:
            table.check(self._as_stored(table, [path]))
        except AnalysisException as error:
            # A stream may start before its first file arrives, with no schema to validate yet.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        if not files.is_directory(self._spark, path):
            # File streams require a directory or glob, so match a single file with a glob.
            path = files.join(self._path, f"{{{table.name}.parquet}}")
        reader = self._spark.readStream.schema(_to_ddl(table.types)).options(**options)
        return reader.parquet(path).select(*table.columns)

    def evidence(self, table: Schema) -> DataFrame:
        """Return the table's file paths, sizes and modification times for change detection."""
        version = self._version(table)
        if version is None:
            return self._list([self._located(table)])
        stored_paths = [
            files.join(version.table.path, folder) for folder in version.folders()
        ]
        has_external_feed = table.fed_from_outside and self._is_delivered(table)
        return self._list(stored_paths + [self._plain_path(table)] * has_external_feed)

    def _list(self, paths: list[str]) -> DataFrame:
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(paths).drop("content")

    def _read_delivered(
        self, table: Schema, file_paths: list[str] | None = None
    ) -> DataFrame:
        path = self._located(table)
        df = self._as_stored(table, [path])
        types = table.check(df)
        if file_paths is None and df.dtypes == list(types.items()):
            return df
        reader = self._spark.read.schema(_to_ddl(types))
        if file_paths and files.is_directory(self._spark, path):
            reader = reader.option("basePath", path)
        return reader.parquet(*([path] if file_paths is None else file_paths)).select(
            *types
        )

    def _as_stored(self, table: Schema, paths: list[str]) -> DataFrame:
        """Read with the inferred schema, dropping undeclared partition columns (e.g. ``day=7``)."""
        df = self._spark.read.parquet(*paths)
        undeclared = set(df.columns) - {*table.types, *table.added_types}
        if undeclared:
            undeclared -= set(
                self._spark.read.parquet(*paths, recursiveFileLookup=True).columns
            )
        return df.drop(*undeclared)

    def _located(self, table: Schema) -> str:
        if not self._is_delivered(table):
            raise FileNotFoundError(f"there is no table {table.name} in {self._path}")
        return self._plain_path(table)

    def _version(self, table: Schema) -> Version | None:
        if self._prefer_delivered and self._is_delivered(table):
            return None
        return StoredTable(self._spark, files.join(self._path, table.name)).version()

    def _is_delivered(self, table: Schema) -> bool:
        return files.exists(self._spark, self._plain_path(table))

    def _plain_path(self, table: Schema) -> str:
        return files.join(self._path, f"{table.name}.parquet")


class Database:
    """A catalog database's tables and views, in any format. An empty name means the current one."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._prefix = f"{name}." if name else ""

    def as_delivered(self) -> "Database":
        """Return this source unchanged, since jobs never write to it."""
        return self

    def has(self, table: Schema) -> bool:
        """Return whether the table exists."""
        return self._spark.catalog.tableExists(self._prefix + table.name)

    def read(self, table: Schema) -> DataFrame:
        """Read the table with its declared schema."""
        return _cast_to_schema(self._spark.table(self._located(table)), table)

    def arrivals(self, table: Schema, since: Version | None) -> IncrementalInput:
        """Return the rows that are not in the stored version ``since``."""
        return IncrementalInput(_subtract_stored_rows(self.read(table), since), {})

    def read_stream(self, table: Schema, options: Mapping[str, str]) -> DataFrame:
        """Read the table as a stream. Its format must support streaming reads."""
        stream = self._spark.readStream.options(**options).table(self._located(table))
        return _cast_to_schema(stream, table)

    def evidence(self, table: Schema) -> DataFrame:
        """Return the table's rows for change detection, since views have no file metadata."""
        return self.read(table)

    def _located(self, table: Schema) -> str:
        if not self.has(table):
            raise FileNotFoundError(
                f"there is no table {self._prefix}{table.name} in the catalog"
            )
        return self._prefix + table.name


def open_input(spark: SparkSession, location: str) -> Folder | Database:
    """Open the input source at a path, a URI or ``catalog:<database>``."""
    location = str(location)
    if location.startswith(CATALOG_PREFIX):
        return Database(spark, location.removeprefix(CATALOG_PREFIX))
    return Folder(spark, location)


def _subtract_stored_rows(df: DataFrame, version: Version | None) -> DataFrame:
    return df if version is None else df.exceptAll(version.read())


def _to_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())


def _cast_to_schema(df: DataFrame, table: Schema) -> DataFrame:
    types = table.check(df)
    if df.dtypes == list(types.items()):
        return df
    ntz_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    utc_df = df.withColumns({name: concat(name, lit("Z")) for name in ntz_columns})
    return utc_df.select(*[col(name).cast(dtype) for name, dtype in types.items()])
