"""Date expressions. Timestamps are timezone-naive, so the session time zone has no effect."""

from datetime import UTC, date, datetime

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats for feed requests and folder names.
REQUEST_DATE_FORMAT = "dd/MM/yyyy"
FOLDER_DATE_FORMAT = "yyyy-MM-dd"


def day(value: date | None) -> Column:
    """Return a date literal. None (e.g. from an empty table) becomes null and matches no rows."""
    return F.lit(value and value.isoformat()).cast("date")


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def shift_date(value: date | None, months: int = 0, days: int = 0) -> date | None:
    """Shift a Python date by calendar months, clamping to the end of the month, then by days."""
    return value and value + relativedelta(months=months, days=days)


def month_start(value: Column | str) -> Column:
    return F.trunc(value, "month")


def week_start(value: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(value, "week")


def format_request_date(value: Column | str) -> Column:
    return F.date_format(value, REQUEST_DATE_FORMAT)


def format_folder_date(value: Column | str) -> Column:
    return F.date_format(value, FOLDER_DATE_FORMAT)


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of the dates from `start` to `end`, inclusive.

    An empty range returns null, which explodes to no rows.
    """
    offsets = F.sequence(F.lit(0), F.datediff(end, start))
    return F.when(
        start <= end, F.transform(offsets, lambda offset: F.date_add(start, offset))
    )
