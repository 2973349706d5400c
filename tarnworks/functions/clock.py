"""Local time helpers for Spark columns and Python values.

All timestamps are TIMESTAMP_NTZ. Spark's ``date_trunc`` and ``timestampdiff`` depend on the
session time zone, so these helpers avoid them and return the same result in any time zone.
"""

import re
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Time zone used by the ledger and the tables.
LOCAL_ZONE = timezone(timedelta(hours=9))
LOCAL_OFFSET = "+09:00"


def timestamp_literal(value: datetime) -> Column:
    """Convert a naive local datetime to a TIMESTAMP_NTZ literal."""
    if value.tzinfo is not None:
        raise ValueError(f"{value} has a time zone; convert it with local_time first")
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def epoch_hour(ts: Column | str) -> Column:
    """Return the hours from 1970-01-01 00:00 to ``ts``, rounded down."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def epoch_minute(ts: Column | str) -> Column:
    """Return the minutes from 1970-01-01 00:00 to ``ts``, rounded down."""
    return epoch_hour(ts).cast("long") * 60 + F.minute(ts)


def ceil_epoch_hour(column: str) -> Column:
    """Return the first epoch hour that starts at or after the timestamp in ``column``."""
    return epoch_hour(F.expr(f"{column} - INTERVAL 1 MICROSECOND")) + 1


def hour_start(hours: Column) -> Column:
    """Convert an `epoch_hour` value to the timestamp at the start of that hour."""
    return timestamp_literal(EPOCH) + F.expr("INTERVAL 1 HOUR") * hours


def floor_to_hour(ts: Column | str) -> Column:
    """Truncate ``ts`` to the hour."""
    return hour_start(epoch_hour(ts))


def floor_to_day(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its day."""
    return F.to_date(ts).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def to_local_time(column: str) -> Column:
    """Convert a TIMESTAMP column of absolute instants to local TIMESTAMP_NTZ."""
    since_epoch = F.expr(f"INTERVAL 0.000001 SECOND * unix_micros({column})")
    return timestamp_literal(EPOCH + LOCAL_ZONE.utcoffset(None)) + since_epoch


def parse_stamp(ts_string: Column) -> Column:
    """Parse a yyyyMMddHHmmssSSS ledger timestamp, returning null if it is invalid."""
    pattern = r"\A(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)(\d{3})\z"
    formatted = F.regexp_replace(ts_string, pattern, "$1-$2-$3 $4:$5:$6.$7")
    return F.when(ts_string.rlike(pattern), formatted.try_cast("timestamp_ntz"))


def parse_stamp_hour(ts_string: Column) -> Column:
    """Parse the yyyyMMddHH prefix of a ledger timestamp, returning null if it is invalid."""
    return parse_stamp(F.concat(F.substring(ts_string, 1, 10), F.lit("0000000")))


def format_stamp(value: datetime) -> str:
    """Format a datetime as a ledger timestamp (yyyyMMddHHmmssSSS), which sorts chronologically."""
    return f"{value:%Y%m%d%H%M%S}{value.microsecond // 1000:03d}"


def hour_number(value: datetime) -> int:
    """Return the `epoch_hour` of a Python datetime."""
    return (value - EPOCH) // HOUR


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time())


def local_now() -> datetime:
    """Return the current time in `LOCAL_ZONE` as a naive datetime."""
    return datetime.now(LOCAL_ZONE).replace(tzinfo=None)


def local_time(text: str) -> datetime:
    """Parse an ISO timestamp into local time. Input without an offset is assumed to be local."""
    value = datetime.fromisoformat(text)
    return value.astimezone(LOCAL_ZONE).replace(tzinfo=None) if value.tzinfo else value


def strict_date(text: str) -> date:
    """Parse a date, accepting only the yyyy-MM-dd format."""
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        raise ValueError(f"{text!r} is not a date of the form yyyy-MM-dd")
    return date.fromisoformat(text)
