"""Date arithmetic that is independent of time zone and locale."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, lit, timestamp_diff, weekday, when

TimestampLike = str | dt.date | dt.datetime

MICROSECONDS_PER_DAY = 86_400_000_000
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def timestamp_literal(value: TimestampLike) -> Column:
    """Convert a date, datetime or ISO string to a `timestamp_ntz` literal."""
    return lit(dt.datetime.fromisoformat(str(value)).isoformat()).cast("timestamp_ntz")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count 24-hour periods from `start` to `end`, rounded down; `datediff` would count date boundaries."""
    return floor(timestamp_diff("MICROSECOND", start, end) / MICROSECONDS_PER_DAY)


def parse_strict_date(column: str) -> Column:
    """Parse a valid date in exact yyyy-MM-dd format, returning null for anything else."""
    text = col(column)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def calendar_features(column: str, as_of: TimestampLike) -> dict[str, Column]:
    """Return a date's year, month and weekday, and the calendar years and months from it to `as_of`."""
    reference_date = dt.datetime.fromisoformat(str(as_of))
    year = F.year(column)
    month = F.month(column)
    return {
        "year": year,
        "month": month,
        "year_diff": reference_date.year - year,
        "month_diff": 12 * (reference_date.year - year) + reference_date.month - month,
        "day_name": get(lit(list(WEEKDAYS)), weekday(column)),
    }
