"""Helpers for elapsed time, strict ISO 8601 parsing and the shipping calendar. All times are in UTC."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date range covered by the date dimension.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Sentinel end timestamp for open-ended validity periods.
END_OF_TIME = datetime(9999, 12, 31, tzinfo=UTC)

# Spark numbers the days of the week from Sunday.
SUNDAY, THURSDAY, SATURDAY = 1, 5, 7

# New Year's Day, Independence Day and Christmas Day, as (month, day).
FIXED_HOLIDAYS = ((1, 1), (7, 4), (12, 25))

SEASONS = ("winter", "spring", "summer", "fall")

# Spark's default timestamp output format truncates microseconds to milliseconds.
EXACT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_ISO_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_ISO_TIMESTAMP_PATTERN = (
    _ISO_DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"
)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, regardless of the system time zone."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.lit(to_utc(dt))


def date_literal(dt: datetime) -> Column:
    """Return the UTC date of a datetime as a literal."""
    return F.lit(to_utc(dt).date())


def whole_hours(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed hours, truncated toward zero."""
    return F.timestamp_diff("HOUR", start, end)


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed minutes, truncated toward zero."""
    return F.timestamp_diff("MINUTE", start, end)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`."""
    return F.datediff(end, start).cast("bigint")


def in_last_days(column: str, days: int, as_of: datetime) -> Column:
    """Check whether a timestamp is no earlier than `days` * 24 hours before `as_of`."""
    return F.col(column) >= timestamp_literal(to_utc(as_of) - timedelta(days=days))


def in_date_range(
    date_column: str, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a date is within an inclusive range. A bound of None leaves that side unbounded."""
    on_or_after_start = F.col(date_column) >= start_date if start_date else F.lit(True)
    on_or_before_end = F.col(date_column) <= end_date if end_date else F.lit(True)
    return on_or_after_start & on_or_before_end


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null for other formats and invalid timestamps."""
    return F.when(
        text.rlike(rf"\A{_ISO_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp")
    )


def iso_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date, returning null for other formats and invalid dates."""
    return F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def in_calendar(date_column: str) -> Column:
    """Check whether a date is within the range of the date dimension."""
    return in_date_range(date_column, CALENDAR_START, CALENDAR_END)


def date_key(date_column: str) -> Column:
    """Compute the YYYYMMDD date dimension key, or null if out of range, so fact tables can avoid a join."""
    return F.when(
        in_calendar(date_column),
        F.year(date_column) * 10_000
        + F.month(date_column) * 100
        + F.dayofmonth(date_column),
    ).cast("bigint")


def is_weekend(date_column: str) -> Column:
    return F.dayofweek(date_column).isin(SATURDAY, SUNDAY)


def is_peak_season(date_column: str) -> Column:
    """Check whether a date is in November or December."""
    return F.month(date_column) >= 11


def is_holiday(date_column: str) -> Column:
    """Check whether a date is a fixed holiday or Thanksgiving (the fourth Thursday of November)."""
    month = F.month(date_column)
    day_of_month = F.dayofmonth(date_column)
    condition = (
        (month == 11)
        & (F.dayofweek(date_column) == THURSDAY)
        & (F.ceil(day_of_month / 7) == 4)
    )
    for holiday_month, holiday_day in FIXED_HOLIDAYS:
        condition |= (month == holiday_month) & (day_of_month == holiday_day)
    return condition


def season(date_column: str) -> Column:
    """Return the meteorological season, with winter starting in December."""
    return F.get(F.lit(list(SEASONS)), (F.month(date_column) % 12 / 3).cast("int"))
