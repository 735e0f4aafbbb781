"""Declared schemas for every table the engine reads or writes.

Sources never infer a schema: the archive is read with the wire schema below and
cast to the typed event schema, so a scan costs one pass over the data.
"""

from pyspark.sql import types as T

PICK = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("pick_type", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("first_motion", T.StringType()),
        T.StructField("arrival_time", T.DoubleType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("uncertainty", T.DoubleType()),
        T.StructField("residual", T.DoubleType()),
    ]
)

PICK_FIELDS = [f.name for f in PICK.fields]

# Event header columns, in table order, followed by the nested picks.
EVENT_HEADER = [
    "event_id",
    "event_type",
    "ref_time",
    "latitude",
    "longitude",
    "depth",
    "magnitude",
    "n_stations",
    "n_phases",
]
EVENT_COLUMNS = EVENT_HEADER + ["picks"]

EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ref_time", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("depth", T.DoubleType()),
        T.StructField("magnitude", T.DoubleType()),
        T.StructField("n_stations", T.IntegerType()),
        T.StructField("n_phases", T.IntegerType()),
        T.StructField("picks", T.ArrayType(PICK)),
    ]
)

# Wire names of an event document, in the order documents are written.
WIRE_EVENT_FIELDS = [
    ("Event_id", "event_id"),
    ("Type", "event_type"),
    ("RefTime", "ref_time"),
    ("Latitude", "latitude"),
    ("Longitude", "longitude"),
    ("Depth", "depth"),
    ("Magnitude", "magnitude"),
    ("N_sta", "n_stations"),
    ("N_phase", "n_phases"),
]
WIRE_PICK_FIELDS = [
    ("Station", "station"),
    ("Channel", "channel"),
    ("Type", "pick_type"),
    ("Phase", "phase"),
    ("First_motion", "first_motion"),
    ("Arrival_time", "arrival_time"),
    ("Pick_quality", "quality"),
    ("Uncertainty", "uncertainty"),
    ("Residual", "residual"),
]

# The wire schema reads every scalar as text. Spark's JSON reader hands back the
# literal text of numbers and quoted strings alike, so a quoted RefTime or
# Arrival_time and a bare one read the same, and one odd field never makes the
# whole document unreadable. Typed casts follow in sources.archive.
def wire_text(event_fields: list[tuple[str, str]], pick_fields: list[tuple[str, str]]) -> T.StructType:
    """The wire schema with these of WIRE_EVENT_FIELDS and WIRE_PICK_FIELDS."""
    events, picks = ([T.StructField(w, T.StringType()) for w, _ in fields] for fields in (event_fields, pick_fields))
    return T.StructType([*events, T.StructField("Observations", T.ArrayType(T.StructType(picks)))])


STATION_TEXT = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("station_longitude", T.StringType()),
        T.StructField("station_latitude", T.StringType()),
        T.StructField("station_depth", T.StringType()),
    ]
)

STATION = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("station_longitude", T.DoubleType()),
        T.StructField("station_latitude", T.DoubleType()),
        T.StructField("station_depth", T.DoubleType()),
    ]
)

LOCATION = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("method", T.IntegerType()),
    ]
)
LOCATION_COLUMNS = [f.name for f in LOCATION.fields]

ARCHIVE_LINE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("doc", T.StringType()),
    ]
)

PICKFILE_LINE = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Columns of a located pick: one pick joined to its station, as every locator reads it.
LOCATED_PICK_COLUMNS = [
    "event_id",
    "latitude",
    "longitude",
    "station_latitude",
    "station_longitude",
    "station",
    "event_type",
    "phase",
    "ref_time",
    "arrival_time",
]
