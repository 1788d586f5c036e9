"""Column expressions shared by the jobs: time decoding, units and pace."""

from paceline.functions.metrics import pace
from paceline.functions.time import (
    decode_epoch_ms,
    nan_to_null,
    parse_utc_instant,
    parse_wall_clock,
    wall_clock_date,
)
from paceline.functions.units import (
    GRAMS_TO_POUNDS,
    METERS_PER_MILE,
    METERS_TO_MILES,
    SECONDS_PER_MINUTE,
    grams_to_pounds,
    meters_to_km,
    meters_to_miles,
    meters_to_run_miles,
    seconds_to_minutes,
)

__all__ = [
    "GRAMS_TO_POUNDS", "METERS_PER_MILE", "METERS_TO_MILES", "SECONDS_PER_MINUTE",
    "decode_epoch_ms", "grams_to_pounds", "meters_to_km", "meters_to_miles",
    "meters_to_run_miles", "nan_to_null", "pace", "parse_utc_instant", "parse_wall_clock",
    "seconds_to_minutes", "wall_clock_date",
]
