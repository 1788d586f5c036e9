"""Declared schemas of the input tables.

Reading with a declared schema keeps every job's output types stable even when a
file was written by a different exporter version, and lets Spark skip footer
schema merging.
"""

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _B, _DATE = T.TimestampType(), T.BooleanType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SUBJECTS = _struct(
    ("subject_id", _L), ("handle", _S), ("time_zone", _S), ("created_at", _TS), ("units", _S)
)

WEIGHT_RECORDS = _struct(
    ("uuid", _S), ("row_id", _L), ("subject_id", _L), ("last_modified_time", _L), ("time", _L),
    ("zone_offset", _I), ("local_date_time", _L), ("weight", _D), ("data_origin", _S),
    ("client_record_id", _S),
)

_INTERVAL_FIELDS = (
    ("uuid", _S), ("row_id", _L), ("subject_id", _L), ("last_modified_time", _L),
    ("start_time", _L), ("end_time", _L), ("start_zone_offset", _I), ("end_zone_offset", _I),
    ("local_date_time_start_time", _L), ("local_date_time_end_time", _L),
)

DISTANCE_RECORDS = _struct(*_INTERVAL_FIELDS, ("distance", _D), ("data_origin", _S))
STEPS_RECORDS = _struct(*_INTERVAL_FIELDS, ("count", _L), ("data_origin", _S))

ACTIVITIES = _struct(
    ("activity_id", _L), ("subject_id", _L), ("name", _S), ("type", _S), ("sport_type", _S),
    ("start_date", _S), ("start_date_local", _S), ("timezone", _S), ("utc_offset", _D),
    ("distance", _D), ("moving_time", _L), ("elapsed_time", _L), ("total_elevation_gain", _D),
    ("average_speed", _D), ("max_speed", _D), ("average_heartrate", _D), ("manual", _B),
    ("description", _S), ("fetched_at", _TS),
)

ACTIVITY_STREAMS = _struct(
    ("activity_id", _L), ("offset_s", _L), ("distance", _D), ("speed", _D), ("heart_rate", _I)
)

LOG_NOTES = _struct(
    ("subject_id", _L), ("local_date", _DATE), ("note", _S), ("effort", _I), ("shoe", _S),
    ("edited_at", _TS),
)

EXPORT_ARCHIVES = _struct(
    ("archive_path", _S), ("subject_id", _L), ("exported_at", _TS), ("content", T.BinaryType())
)

TABLES = {
    "subjects": SUBJECTS,
    "weight_records": WEIGHT_RECORDS,
    "distance_records": DISTANCE_RECORDS,
    "steps_records": STEPS_RECORDS,
    "activities": ACTIVITIES,
    "activity_streams": ACTIVITY_STREAMS,
    "log_notes": LOG_NOTES,
    "export_archives": EXPORT_ARCHIVES,
}
