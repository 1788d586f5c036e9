"""Time decoding that never depends on the session time zone.

Health records store epoch milliseconds; "local" values already include the
zone offset, so they are decoded as wall-clock ``TIMESTAMP_NTZ`` values.
Activity start texts look like ``2024-07-24T20:26:59Z``: the local one is a
wall-clock reading despite its ``Z`` and is read as such.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss with an optional trailing Z or numeric offset.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})?$"


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def decode_epoch_ms(c: Column) -> Column:
    """Epoch milliseconds to a wall-clock timestamp (0 is 1970-01-01 00:00:00)."""
    return F.timestamp_add("MILLISECOND", c, _epoch_ntz())


def wall_clock_date(c: Column) -> Column:
    """Calendar date of an epoch-millisecond wall-clock value."""
    return decode_epoch_ms(c).cast("date")


def parse_wall_clock(text: Column) -> Column:
    """Read ISO text as a wall-clock timestamp, ignoring a trailing Z or offset.

    NULL for NULL, malformed or impossible (e.g. February 30th) values.
    """
    return F.when(
        text.rlike(ISO_DATETIME_PATTERN), F.substring(text, 1, 19).try_cast("timestamp_ntz")
    )


def parse_utc_instant(text: Column) -> Column:
    """Read ISO text as an instant, in UTC where it has no Z or offset; NULL when unparseable."""
    zoned = F.when(F.length(text) == 19, F.concat(text, F.lit("Z"))).otherwise(text)
    return F.when(text.rlike(ISO_DATETIME_PATTERN), zoned.try_cast("timestamp"))


def nan_to_null(c: Column) -> Column:
    """Spark counts NaN as a value; the jobs treat it as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))
