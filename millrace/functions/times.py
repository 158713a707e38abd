"""Column functions for UTC timestamps stored as ``timestamp_ntz``.

Spark's standard datetime functions use the session time zone, which shifts timestamps that fall
in a daylight saving gap. These helpers use only timezone-naive arithmetic, so their results do
not depend on the session time zone.
"""

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, column
from millrace.functions.numbers import integer_divide

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE
EPOCH = datetime(1970, 1, 1)
FIRST_SATURDAY_MICROS = 2 * MICROS_PER_DAY


def utc_literal(dt: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat()}'")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _microsecond_interval() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a UTC timestamp to microseconds since the Unix epoch."""
    return integer_divide(
        column(timestamp) - utc_literal(EPOCH), _microsecond_interval()
    )


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a UTC timestamp."""
    return utc_literal(EPOCH) + _microsecond_interval() * column(micros)


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a UTC timestamp to whole epoch seconds, as a bigint to avoid the 2038 overflow."""
    micros = epoch_micros(timestamp)
    return integer_divide(
        micros - F.pmod(micros, F.lit(MICROS_PER_SECOND)), MICROS_PER_SECOND
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert seconds since the Unix epoch to a UTC timestamp."""
    return from_epoch_micros(column(seconds).cast("bigint") * MICROS_PER_SECOND)


def instant_to_utc(instant: ColumnOrName) -> Column:
    """Convert a timezone-aware ``timestamp`` to the UTC ``timestamp_ntz`` this module expects."""
    return from_epoch_micros(F.unix_micros(column(instant)))


def _minutes_to_micros(minutes: int) -> int:
    if minutes <= 0 or 60 % minutes:
        raise ValueError(f"minutes must divide 60, got {minutes}")
    return minutes * MICROS_PER_MINUTE


def ceil_to_epoch_seconds(timestamp: ColumnOrName, minutes: int) -> Column:
    """Round up to a multiple of ``minutes``, in epoch seconds. Exact multiples are unchanged."""
    step = _minutes_to_micros(minutes)
    micros = epoch_micros(timestamp)
    return integer_divide(micros + F.pmod(-micros, F.lit(step)), MICROS_PER_SECOND)


def floor_time(timestamp: ColumnOrName, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes``."""
    step = _minutes_to_micros(minutes)
    micros = epoch_micros(timestamp)
    return from_epoch_micros(micros - F.pmod(micros, F.lit(step)))


def month_id(timestamp: ColumnOrName) -> Column:
    """Return the UTC year and month as a string, e.g. '2016-01'."""
    return F.substring_index(column(timestamp).cast("date").cast("string"), "-", 2)


def is_weekend(timestamp: ColumnOrName, tz: str) -> Column:
    """Return 1 if the UTC timestamp falls on a Saturday or Sunday in time zone ``tz``, else 0."""
    # Unlike convert_timezone, from_utc_timestamp avoids a time zone lookup for every row.
    local = F.unix_micros(
        F.from_utc_timestamp(F.timestamp_micros(epoch_micros(timestamp)), tz)
    )
    since_saturday = F.pmod(local - FIRST_SATURDAY_MICROS, F.lit(7 * MICROS_PER_DAY))
    return (since_saturday < 2 * MICROS_PER_DAY).cast("int")


def time_of_day_between(timestamp: ColumnOrName, start: time, end: time) -> Column:
    """Check whether the time of day is within an inclusive range, which may cross midnight."""
    start_micros, end_micros = (
        (datetime.combine(EPOCH, bound) - EPOCH) // timedelta(microseconds=1)
        for bound in (start, end)
    )
    since_start = F.pmod(epoch_micros(timestamp) - start_micros, F.lit(MICROS_PER_DAY))
    return since_start <= (end_micros - start_micros) % MICROS_PER_DAY
