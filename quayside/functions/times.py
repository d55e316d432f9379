"""Helpers for timezone-naive timestamps, which are always interpreted as UTC.

Spark's ``date_trunc``, ``unix_micros`` and ``date_format`` convert through the session time zone,
which shifts timestamps that fall in a daylight saving gap. These functions avoid that conversion.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    dayofmonth,
    expr,
    lit,
    month,
    pmod,
    timestamp_add,
)

from quayside.errors import ConfigError

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000


def utc_now() -> datetime:
    """Return the current UTC time. Jobs call this once so all rows in a run share a timestamp."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: datetime | date | str) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal. Timezone-aware values are converted to UTC."""
    ts = datetime.fromisoformat(str(value))
    if ts.tzinfo:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{ts.isoformat()}'")


def literal(value) -> Column:
    """Like ``lit``, but does not interpret datetimes in the system time zone."""
    if isinstance(value, list | tuple):
        return array(*map(literal, value))
    return timestamp_literal(value) if isinstance(value, datetime) else lit(value)


def timedelta_to_micros(length: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return length // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def to_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(EPOCH), ts)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round ``number`` down to the nearest multiple of ``step``."""
    return number - pmod(number, lit(step))


def floor_timestamp(ts: Column, interval: timedelta) -> Column:
    """Truncate a timestamp to a whole second, minute, hour or any other ``interval``."""
    return timestamp_add(
        "MICROSECOND", -pmod(to_micros(ts), lit(timedelta_to_micros(interval))), ts
    )


def date_id(ts: Column | str, style: str = "yyyymmdd") -> Column:
    """Return an integer date key such as 20010203, or 10203 in the source database's ``yymmdd``."""
    if style not in ("yyyymmdd", "yymmdd"):
        raise ConfigError(f"unknown date id style {style!r}")
    year = F.year(ts) if style == "yyyymmdd" else F.year(ts) % 100
    return year * 10_000 + month(ts) * 100 + dayofmonth(ts)


def month_id(ts: Column | str) -> Column:
    """Return an integer month key such as 200102."""
    return F.year(ts) * 100 + month(ts)
