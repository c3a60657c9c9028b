"""Column builders and skew-safe sequence helpers."""

from fleetpulse.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    READING_COLUMNS,
    REGISTRY_COLUMNS,
    count_when,
    floor_to,
    has_code,
    has_nonempty_code,
    id_region,
    micros,
    round_half_up,
    safe_pct,
    to_datetime,
    to_micros,
    ts_lit,
    utc_date,
    utc_day_start,
    utc_hour,
    utc_weekday,
)
from fleetpulse.functions.sequence import with_neighbour, with_running

__all__ = [
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
    "MICROS_PER_MINUTE",
    "MICROS_PER_SECOND",
    "READING_COLUMNS",
    "REGISTRY_COLUMNS",
    "count_when",
    "floor_to",
    "has_code",
    "has_nonempty_code",
    "id_region",
    "micros",
    "round_half_up",
    "safe_pct",
    "to_datetime",
    "to_micros",
    "ts_lit",
    "utc_date",
    "utc_day_start",
    "utc_hour",
    "utc_weekday",
    "with_neighbour",
    "with_running",
]
