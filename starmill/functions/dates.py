"""Date and timestamp parsing and date key derivation, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    lit,
    ltrim,
    rtrim,
    substring,
    substring_index,
    when,
)

from starmill.vocabulary import UNKNOWN_CODE, UNKNOWN_KEY

_TIMESTAMP_12H_PATTERN = (
    r"^ *\d\d?/\d\d?/(?!0000)\d{4} (?:0?[1-9]|1[0-2]):[0-5]\d [AaPp][Mm] *\z"
)
_ISO_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d(?: |\z)"


def parse_date_from_12h_timestamp(text: Column, *, day_first: bool = False) -> Column:
    """The day of a 12-hour time such as "12/03/2023 02:10 PM", month first unless `day_first`; else null."""
    first_part = substring_index(ltrim(text), "/", 1)
    second_part = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring(substring_index(text, "/", -1), 1, 4)
    month, day = (second_part, first_part) if day_first else (first_part, second_part)
    return when(
        text.rlike(_TIMESTAMP_12H_PATTERN),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def add_time_of_day(day: Column, text: Column) -> Column:
    """Build a timestamp from the time in `text` and the `day` parsed from it by `parse_date_from_12h_timestamp`."""
    trimmed = rtrim(text)
    hour, minute = (substring(trimmed, start, 2).try_cast("int") for start in (-8, -5))
    is_pm = (text.contains("P") | text.contains("p")).cast("int")
    minutes_since_midnight = (hour % 12 + is_pm * 12) * 60 + minute
    return (
        day.cast("timestamp_ntz") + expr("INTERVAL 1 MINUTE") * minutes_since_midnight
    )


def parse_clock_time(text: Column, *, day_first: bool = False) -> Column:
    """A 12-hour time such as "12/03/2023 02:10 PM", month first unless `day_first`; else null.

    It is put together from its parts, because Spark's non-failing pattern parser goes through the
    session's time zone and shifts times that fall into a daylight-saving gap.
    """
    return add_time_of_day(
        parse_date_from_12h_timestamp(text, day_first=day_first), text
    )


def parse_iso_day(text: Column) -> Column:
    """Parse a YYYY-MM-DD date, ignoring any space-separated suffix; null if it is not a valid calendar date."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer YYYYMMDD key, or `UNKNOWN_KEY` if it is null."""
    return coalesce(
        F.year(day) * 10000 + F.month(day) * 100 + F.day(day), lit(UNKNOWN_KEY)
    )


def month_label(day: Column) -> Column:
    """Format a date as YYYY-MM, or `UNKNOWN_CODE` if it is null."""
    return coalesce(substring(day.cast("string"), 1, 7), lit(UNKNOWN_CODE))
