"""Row validation against not-null, uniqueness, length and date constraints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    split,
    substring_index,
    when,
)

from crewledger.functions.dates import parse_iso_date
from crewledger.operators.joins import lookup

# The column that lists a row's violations, e.g. ``first_name:too_long,birth_date:bad_date``.
REASON = "reason"


@dataclass(frozen=True)
class Constraints:
    """Constraints for one table. Null violates only ``required``; lengths are in code points."""

    required: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    iso_dates: Sequence[str] = ()
    unique: str | None = None

    def row_reason(self) -> Column:
        """Return the row-level violations (all rules but ``unique``), or null if there are none."""
        return _concat_violations(
            *[violation(isnull(c), c, "required") for c in self.required],
            *[
                violation(length(c) > n, c, "too_long")
                for c, n in self.max_lengths.items()
            ],
            *[violation(_is_invalid_date(c), c, "bad_date") for c in self.iso_dates],
        )


def violation(is_violated: Column, column: str, rule: str) -> Column:
    """Return the ``REASON`` entry where ``is_violated`` is true, and null otherwise."""
    return when(is_violated, f"{column}:{rule}")


def _is_invalid_date(column: str) -> Column:
    return isnotnull(column) & parse_iso_date(column).isNull()


def _concat_violations(*violations: Column) -> Column:
    return nullif(concat_ws(",", *violations), lit(""))


def check(
    df: DataFrame, constraints: Constraints, key_uses: DataFrame | None = None
) -> DataFrame:
    """Validate ``df`` and add the ``REASON`` column, which is null for valid rows.

    Every row whose unique key occurs more than once is flagged as a duplicate. Occurrences are
    counted in ``key_uses`` if given, otherwise in ``df``.
    """
    key = constraints.unique
    if key is None:
        return df.withColumn(REASON, constraints.row_reason())
    occurrences = (df if key_uses is None else key_uses).filter(isnotnull(key))
    duplicate_keys = (
        occurrences.groupBy(key).agg(count("*").alias("_uses")).filter("_uses > 1")
    )
    unique_violation = violation(isnotnull("_uses"), key, "duplicate_key")
    reason = _concat_violations(constraints.row_reason(), unique_violation)
    return lookup(df, duplicate_keys, [key]).withColumn(REASON, reason).drop("_uses")


def list_violations(validated: DataFrame, id_column: str) -> DataFrame:
    """Return one row per violation, with the row's identifier, ``column_name`` and ``rule``."""
    entries = validated.select(id_column, explode(split(REASON, ",")).alias("entry"))
    return entries.select(
        id_column,
        substring_index("entry", ":", 1).alias("column_name"),
        substring_index("entry", ":", -1).alias("rule"),
    )
