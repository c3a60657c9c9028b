"""Column builders shared by batch and streaming jobs.

Every time helper works on epoch microseconds, so results never depend on the
session time zone: hours, days and weekdays are UTC by construction.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The full column list of a telemetry reading, in storage order.
READING_COLUMNS = [
    "time",
    "atm_id",
    "status",
    "uptime_seconds",
    "cash_level_percent",
    "temperature_celsius",
    "cpu_usage_percent",
    "memory_usage_percent",
    "disk_usage_percent",
    "network_status",
    "network_latency_ms",
    "error_code",
    "error_message",
]

# Registry columns in storage order.
REGISTRY_COLUMNS = [
    "atm_id",
    "name",
    "location_address",
    "region",
    "model",
    "manufacturer",
    "status",
    "last_error_code",
    "last_error_message",
    "last_error_time",
    "created_at",
    "updated_at",
]


def to_datetime(value) -> _dt.datetime:
    """Parse an ``as_of``-style value into an aware UTC datetime.

    Accepts a datetime (naive means UTC) or ISO text such as
    ``2026-03-30 18:00:00`` or ``2026-03-30T18:00:00Z``.
    """
    if isinstance(value, _dt.datetime):
        out = value
    else:
        text = str(value).strip().replace("Z", "+00:00")
        out = _dt.datetime.fromisoformat(text)
    if out.tzinfo is None:
        out = out.replace(tzinfo=_dt.timezone.utc)
    return out.astimezone(_dt.timezone.utc)


def to_micros(value) -> int:
    """Epoch microseconds of an ``as_of``-style value."""
    d = to_datetime(value)
    delta = d - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_lit(value) -> Column:
    """A timestamp literal for an ``as_of``-style value, independent of the session zone."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def micros(col) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def floor_to(col, step_micros: int) -> Column:
    """Truncate a timestamp to a multiple of ``step_micros`` since the epoch (UTC)."""
    m = micros(col)
    return F.timestamp_micros(m - F.pmod(m, F.lit(step_micros)))


def utc_hour(col) -> Column:
    return floor_to(col, MICROS_PER_HOUR)


def utc_day_start(col) -> Column:
    return floor_to(col, MICROS_PER_DAY)


def utc_weekday(col) -> Column:
    """ISO weekday of the UTC date: 1 for Monday through 7 for Sunday."""
    days = F.floor(micros(col) / F.lit(MICROS_PER_DAY))
    # 1970-01-01 was a Thursday (ISO 4).
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_date(col) -> Column:
    """The UTC calendar date of a timestamp, for date partitioning."""
    return F.date_from_unix_date(F.floor(micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def bucket_index(col, step_micros: int) -> Column:
    """Integer index of the fixed time bucket a timestamp falls in."""
    return F.floor(micros(col) / F.lit(step_micros)).cast("long")


def round_half_up(col, digits: int) -> Column:
    """Round half away from zero to ``digits`` places (Spark's ``round``)."""
    return F.round(col, digits)


def id_region(col="atm_id") -> Column:
    """The region token of a machine id: the second ``-``-separated part, else UNKNOWN."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.instr(c, "-") > 0, F.split_part(c, F.lit("-"), F.lit(2))).otherwise(F.lit("UNKNOWN"))


def has_code(col="error_code") -> Column:
    """True when an error code is present at all; the empty string counts."""
    return F.col(col).isNotNull()


def has_nonempty_code(col="error_code") -> Column:
    """True when an error code is present and not the empty string."""
    return F.coalesce(F.col(col) != F.lit(""), F.lit(False))


def count_when(cond: Column) -> Column:
    """Count rows where ``cond`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def safe_pct(num: Column, den: Column, digits: int, empty=0.0) -> Column:
    """``num / den * 100`` rounded half up, ``empty`` when the denominator is 0."""
    return F.when(den > 0, round_half_up(num * F.lit(100.0) / den, digits)).otherwise(F.lit(float(empty)))
