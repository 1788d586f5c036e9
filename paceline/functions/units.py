"""Unit conversions used in the published training log.

Daily phone distance and run distance use two different mile factors (a
multiplier and a divisor that differ by a few parts per million); both are kept
so published numbers stay comparable with earlier logs.
"""

from pyspark.sql import Column

# Conversion factors: grams to pounds, metres to miles (multiplier), metres per
# mile (divisor for runs), seconds per minute.
GRAMS_TO_POUNDS = 0.00220462
METERS_TO_MILES = 0.000621371
METERS_PER_MILE = 1609.34
SECONDS_PER_MINUTE = 60


def grams_to_pounds(c: Column) -> Column:
    return c * GRAMS_TO_POUNDS


def meters_to_miles(c: Column) -> Column:
    """Daily phone-recorded distance in miles."""
    return c * METERS_TO_MILES


def meters_to_run_miles(c: Column) -> Column:
    """Run distance in miles."""
    return c / METERS_PER_MILE


def meters_to_km(c: Column) -> Column:
    return c / 1000


def seconds_to_minutes(c: Column) -> Column:
    return c / SECONDS_PER_MINUTE
