"""Explicit, all-nullable schemas of every table the jobs read or land.

Source records are read with these schemas rather than inferred, so a field
that no record carries still exists (as NULL) and a stray field is ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 top-level text fields of a source record, in source order; the 32nd
# field is the nested `location` object.
RAW_TEXT_FIELDS: tuple[str, ...] = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "location_type",
    "incident_zip",
    "incident_address",
    "street_name",
    "cross_street_1",
    "cross_street_2",
    "intersection_street_1",
    "intersection_street_2",
    "address_type",
    "city",
    "landmark",
    "status",
    "resolution_description",
    "resolution_action_updated_date",
    "community_board",
    "bbl",
    "borough",
    "x_coordinate_state_plane",
    "y_coordinate_state_plane",
    "open_data_channel_type",
    "park_facility_name",
    "park_borough",
    "latitude",
    "longitude",
)
LOCATION_FIELDS: tuple[str, ...] = ("latitude", "longitude", "human_address")
RAW_FIELDS: tuple[str, ...] = RAW_TEXT_FIELDS + ("location",)

LOCATION_TYPE = T.StructType([T.StructField(f, T.StringType(), True) for f in LOCATION_FIELDS])

RECORD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in RAW_TEXT_FIELDS]
    + [T.StructField("location", LOCATION_TYPE, True)]
)

HISTORY_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [
        T.StructField("extract_id", T.LongType(), True),
        T.StructField("extracted_at", T.TimestampType(), True),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("extract_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("key_from", T.StringType(), True),
        T.StructField("key_to", T.StringType(), True),
        T.StructField("page_offset", T.LongType(), True),
        T.StructField("page_limit", T.IntegerType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("status_code", T.IntegerType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.LongType(), True),
        T.StructField("run_kind", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("finished_at", T.TimestampType(), True),
        T.StructField("window_from", T.TimestampType(), True),
        T.StructField("window_to", T.TimestampType(), True),
        T.StructField("page_limit", T.IntegerType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("extract_id", T.LongType(), True),
        T.StructField("record_index", T.IntegerType(), True),
    ]
    + RECORD_SCHEMA.fields
)

# Columns of the snapshot: a record plus the run that landed it.
SNAPSHOT_COLUMNS: tuple[str, ...] = RAW_FIELDS + ("extract_id", "extracted_at")
