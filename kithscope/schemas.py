"""Schemas of the stored tables. Comma-separated text uses the same field order."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per user; `id` is unique and identifies both the user and their page.
PROFILES = _build_schema(
    id=_LONG, nick_name=_TEXT, job_title=_TEXT, region_code=_INT, hobby=_TEXT
)

# One row per recorded follow: `id1` follows `id2`. The same pair may appear again with a new `col_rel`.
FOLLOWS = _build_schema(
    col_rel=_LONG, id1=_LONG, id2=_LONG, date_of_relation=_LONG, descr=_TEXT
)

# One row per logged action. Rows that share an `action_id` are exact duplicates.
ACTIVITY = _build_schema(
    action_id=_LONG, by_who=_LONG, what_page=_LONG, action_type=_TEXT, action_time=_LONG
)

POINTS = _build_schema(w=_DOUBLE, x=_DOUBLE, y=_DOUBLE, z=_DOUBLE)
AXES = tuple(POINTS.fieldNames())

# Named sets of initial K-means centres; `centre_no` gives the order within a set.
START_CENTRES = _build_schema(
    centre_no=_LONG,
    set_name=_TEXT,
    cid=_TEXT,
    w=_DOUBLE,
    x=_DOUBLE,
    y=_DOUBLE,
    z=_DOUBLE,
)

# Raw input text, one row per line. `line_id` is unique and gives the input order.
LINES = _build_schema(line_id=_LONG, batch_no=_INT, file_name=_TEXT, raw_line=_TEXT)

# Values that identify a header line: the third field of the activity log, the first field of the profiles.
ACTIVITY_HEADER, PROFILE_HEADER = "WhatPage", "ID"
