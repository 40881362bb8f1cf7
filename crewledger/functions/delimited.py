"""Strict CSV line parsing.

``from_csv`` repairs stray quotes and cannot distinguish empty fields from nulls, so it would accept
malformed lines. The patterns use possessive quantifiers to run in linear time on very long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    rlike,
    substr,
    when,
)

from crewledger.functions.columns import ColumnOrName

# A field either contains no quotes or is fully quoted, with inner quotes escaped by doubling.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def is_well_quoted(line: ColumnOrName) -> Column:
    """Check that the line contains only well-formed, comma-separated fields."""
    return rlike(line, lit(rf"^(?:(?:{_FIELD}),)*+(?:{_FIELD})\z"))


def split_fields(line: ColumnOrName) -> Column:
    """Split a well-formed CSV line into fields, preserving their quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer (optional minus sign, ASCII digits); return null if invalid."""
    return when(text.rlike(r"^-?[0-9]++\z"), text.try_cast("int"))
