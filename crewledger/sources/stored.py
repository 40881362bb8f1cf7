"""Immutable, versioned job output, so that an interrupted job never loses data.

Each write goes to a new directory, ``<table>/<number>-<label>``, and is committed once Spark writes
its ``_SUCCESS`` marker. The label, such as ``raise-1-2027``, is an idempotency key that lets a
restarted job skip completed work. A table supports one writer at a time.

A partitioned write contains only the changed partitions, as ``part=<number>`` directories, and
lists the directories retained from earlier versions in ``_layout.json``.
"""

import json
import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from crewledger.session import default_settings
from crewledger.sources import files

log = logging.getLogger(__name__)

# In an append-only table, a label with this prefix marks a full snapshot up to that point.
INITIAL_LABEL = "opening"

PartitionPredicate = Callable[[int | None], bool]

_VERSION_DIR_PATTERN = re.compile(r"(?P<number>[0-9]+)-(?P<label>[A-Za-z0-9_.-]+)")
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_LAYOUT_FILE = "_layout.json"
_PARTITION_COLUMN = "part"

# Creating a file has a fixed cost, so avoid coalescing small partitions into a single task.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


class Layout(NamedTuple):
    """A write's partition expression, retained directories and ingested input files."""

    partition: Column
    kept: Sequence[str]
    taken: Mapping[str, str]


@dataclass(frozen=True)
class Version:
    """One write to a stored table."""

    table: "StoredTable"
    name: str
    number: int
    label: str

    @property
    def path(self) -> str:
        """The output directory of this version."""
        return files.join(self.table.path, self.name)

    @property
    def taken(self) -> Mapping[str, str]:
        """The input files ingested as of this version, with their sizes and modification times."""
        return self._layout.get("taken", {})

    def folders(self) -> list[str]:
        """Return all data directories of this version, relative to the table path."""
        return [*self._layout.get("kept", []), *self.new_folders()]

    def new_folders(self) -> list[str]:
        """Return the subset of ``folders`` created by this write."""
        if not self._layout:
            return [self.name]
        names = files.list_directory(self.table.spark, self.path)
        return [
            f"{self.name}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def read(self) -> DataFrame:
        """Read all rows of this version."""
        return self.split(lambda _: True)[0]

    def split(self, predicate: PartitionPredicate) -> tuple[DataFrame, list[str]]:
        """Return the matching partitions' rows (all if unpartitioned) and the other directories."""
        reader = self.table.spark.read
        if not self._layout:
            return reader.parquet(self.path), []
        matched_dirs, other_dirs = [], []
        for directory in self.folders():
            match = re.search("=(-?[0-9]+)$", directory)
            (matched_dirs if predicate(match and int(match[1])) else other_dirs).append(
                directory
            )
        paths = [files.join(self.table.path, directory) for directory in matched_dirs]
        return reader.schema(self._layout["schema"]).parquet(*paths), other_dirs

    @cached_property
    def _layout(self) -> dict:
        spark = self.table.spark
        path = files.join(self.path, _LAYOUT_FILE)
        return (
            json.loads(files.read_bytes(spark, path))
            if files.exists(spark, path)
            else {}
        )


class StoredTable:
    """A directory of labelled writes: successive table versions, or parts of an append-only log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return list(self._finished())[::-1]

    def labels(self) -> list[str]:
        """Return the labels of the committed versions, oldest first."""
        return [version.label for version in self.versions()]

    def paths(self) -> list[str]:
        """Return the paths of the committed versions, oldest first."""
        return [version.path for version in self.versions()]

    def version(self, before: str | None = None) -> Version | None:
        """Return the latest committed version, or the one preceding the label ``before``."""
        return next(self._earlier(before), None)

    def find(self, label: str) -> DataFrame | None:
        """Read the committed version with this label, if any."""
        version = next(self._finished(label), None)
        return version and version.read()

    def latest(self, before: str | None = None) -> DataFrame | None:
        """Read the latest committed version, or the one preceding the label ``before``."""
        version = self.version(before)
        return version and version.read()

    def all_parts(self, before: str | None = None) -> DataFrame | None:
        """Read an append-only table, optionally only the parts preceding the label ``before``."""
        paths = []
        for version in self._earlier(before):
            paths.insert(0, version.path)
            if version.label.startswith(INITIAL_LABEL):
                break
        return self.spark.read.parquet(*paths) if paths else None

    def superseded(self) -> list[str]:
        """Return the directories of earlier versions that the latest one does not reference."""
        versions = self.versions()
        written_dirs = {
            directory for version in versions for directory in version.new_folders()
        }
        active_dirs = {
            directory for version in versions[-1:] for directory in version.folders()
        }
        return [
            files.join(self.path, directory)
            for directory in sorted(written_dirs - active_dirs)
        ]

    def write_once(self, label: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write ``build()`` unless this label is already committed, and return the stored rows."""
        return self._reuse_or_write(next(self._finished(label), None), label, build)

    def refresh(self, label: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write ``build()`` unless the latest version has this label, and return its rows."""
        return self._reuse_or_write(self.version(), label, build)

    def write(
        self, label: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Write ``df`` as a new version, and return the rows of that version."""
        number = max((version.number for version in self._started()), default=0) + 1
        version = Version(self, f"{number:06d}-{label}", number, label)
        if not _VERSION_DIR_PATTERN.fullmatch(version.name):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-', not {label!r}"
            )
        if layout is None:
            df.write.option(_SUCCESS_MARKER_SETTING, "true").parquet(version.path)
        else:
            metadata = {
                "schema": df.schema.toDDL(),
                "kept": layout.kept,
                "taken": layout.taken,
            }
            layout_path = files.join(version.path, _LAYOUT_FILE)
            files.write_bytes(self.spark, layout_path, json.dumps(metadata).encode())
            partitioned_df = df.withColumn(_PARTITION_COLUMN, layout.partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
            writer = partitioned_df.write.partitionBy(_PARTITION_COLUMN).mode("append")
            with default_settings(self.spark, _SMALL_PARTITION_SETTINGS):
                writer.option(_SUCCESS_MARKER_SETTING, "true").parquet(version.path)
        log.info("stored %s", version.path)
        return (
            version.read()
            if layout
            else self.spark.read.schema(df.schema).parquet(version.path)
        )

    def _reuse_or_write(
        self, candidate: Version | None, label: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        if candidate is None or candidate.label != label:
            return self.write(label, build())
        log.info("reusing %s", candidate.path)
        return candidate.read()

    def _started(self) -> list[Version]:
        matches = map(
            _VERSION_DIR_PATTERN.fullmatch, files.list_directory(self.spark, self.path)
        )
        return [Version(self, m[0], int(m["number"]), m["label"]) for m in matches if m]

    def _finished(self, label: str | None = None) -> Iterator[Version]:
        """Yield the committed versions, newest first, checking ``_SUCCESS`` markers lazily."""
        for version in sorted(self._started(), key=lambda version: -version.number):
            marker = files.join(version.path, "_SUCCESS")
            if label in (None, version.label) and files.exists(self.spark, marker):
                yield version

    def _earlier(self, before: str | None) -> Iterator[Version]:
        successor = next(self._finished(before), None) if before else None
        return (
            v
            for v in self._finished()
            if successor is None or v.number < successor.number
        )
