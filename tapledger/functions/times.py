"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# yyyy-MM-dd HH:mm:ss, the timestamp format used by devices and the device cache.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

# Maps the 1-based positions of the hour, minute and second fields to seconds per unit.
_SECONDS_BY_FIELD_POSITION = {12: 3600, 15: 60, 18: 1}


def parse_time(col_name: str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string column as a UTC timestamp; malformed or invalid values become null."""
    # Casting to timestamp would either use the session time zone or parse a zone name for every row.
    date_sql = f"unix_date(try_cast(left({col_name}, 10) AS date)) * {SECONDS_PER_DAY}L"
    time_sql = " + ".join(
        f"try_cast(substr({col_name}, {pos}, 2) AS int) * {seconds}"
        for pos, seconds in _SECONDS_BY_FIELD_POSITION.items()
    )
    return F.when(
        F.rlike(col_name, F.lit(_TIMESTAMP_PATTERN)),
        F.expr(f"timestamp_seconds({date_sql} + {time_sql})"),
    )


def format_time(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.trunc(day, "week")


def day_number(ts: Column | str, active_ts: Column | str) -> Column:
    """Return the device lifecycle day of ``ts``, counting the activation date as day 1."""
    return F.datediff(utc_date(ts), utc_date(active_ts)) + 1


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Add ``offset`` to ``ts``. A day is always 24 hours, even across DST transitions."""
    return F.timestamp_micros(F.unix_micros(ts) + offset // timedelta(microseconds=1))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, floored so that -0.5 becomes -1."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))
