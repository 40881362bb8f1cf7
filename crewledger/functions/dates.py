"""Strict date parsing and calendar arithmetic, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    make_date,
    month,
    pmod,
    replace,
    substring_index,
    unix_micros,
    weekday,
    when,
)

from crewledger.functions.columns import ColumnOrName, as_column
from crewledger.functions.numbers import floor_divide

MICROS_PER_DAY = 86_400_000_000

# Reject year 0000: Spark parses it, but it is not a valid calendar year.
_YEAR = "(?!0000)[0-9]{4}"
_MONTH_DAY_YEAR = rf"^[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR}\z"
_ISO_DATE = rf"^{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"


def parse_month_day_year(text: ColumnOrName) -> Column:
    """Parse an M/d/yyyy or MM/dd/yyyy date; return null for other formats and invalid dates."""
    text = as_column(text)
    year = substring_index(text, "/", -1)
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    parsed_date = concat_ws("-", year, month_and_day).try_cast("date")
    return when(text.rlike(_MONTH_DAY_YEAR), parsed_date)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date; return null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def month_number(date_col: ColumnOrName) -> Column:
    """Return a sequential calendar month index for grouping and month ranges."""
    return F.year(date_col) * 12 + month(date_col) - 1


def month_label(index: ColumnOrName) -> Column:
    """Format a ``month_number`` index as yyyy-MM."""
    index = as_column(index)
    first_day = make_date(floor(index / 12).cast("int"), pmod(index, 12) + 1, lit(1))
    return date_format(first_day, "yyyy-MM")


def utc_week_start(time: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    epoch_days = floor_divide(unix_micros(time), lit(MICROS_PER_DAY))
    utc_date = date_from_unix_date(epoch_days.cast("int"))
    return date_sub(utc_date, weekday(utc_date))


def as_utc(time: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        time.astimezone(timezone.utc)
        if time.tzinfo
        else time.replace(tzinfo=timezone.utc)
    )
