"""Table schemas, validated before any rows are read."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Source types accepted for each declared type. Timestamps without a time zone are read as UTC.
_COMPATIBLE_SOURCE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "timestamp": {"timestamp_ntz"},
}


class SchemaMismatchError(ValueError):
    """Raised when a table does not match its declared schema."""


@dataclass(frozen=True)
class Schema:
    """A table's name and column types.

    ``added_types`` are optional columns that a job adds later. ``append_only`` marks a log table,
    and ``fed_from_outside`` marks a table that external systems append to. ``partition_by`` is an
    optional integer-valued SQL expression used to partition the table on write.
    """

    name: str
    types: Mapping[str, str]
    added_types: Mapping[str, str] = field(default_factory=dict)
    append_only: bool = False
    fed_from_outside: bool = False
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The declared column names, in order."""
        return list(self.types)

    def check(self, df: DataFrame) -> dict[str, str]:
        """Return the read schema for ``df``, or raise ``SchemaMismatchError`` with all errors."""
        actual = dict(df.dtypes)
        expected = {
            **self.types,
            **{c: t for c, t in self.added_types.items() if c in actual},
        }
        errors = [f"{name} is not declared" for name in actual if name not in expected]
        for name, dtype in expected.items():
            if name not in actual:
                errors.append(f"{name} is missing")
            elif actual[name] != dtype and actual[
                name
            ] not in _COMPATIBLE_SOURCE_TYPES.get(dtype, ()):
                errors.append(f"{name} is {actual[name]}, not {dtype}")
        if errors:
            raise SchemaMismatchError(f"table {self.name}: {'; '.join(errors)}")
        return expected
