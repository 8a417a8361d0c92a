"""Explicit schemas for every table the jobs read or write. Schemas are never inferred.

Timestamps are timezone-naive and represent UTC. `time`, `updated` and `raw_time` are epoch
milliseconds, coordinates are in degrees and depths are in kilometres.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MEASUREMENTS = ("magnitude", "longitude", "latitude", "depth")

# Maximum length, in characters, of the stage table's `region` and `place` columns.
MAX_TEXT_LENGTH = 255

GEOMETRY_SCHEMA = make_schema(coordinates=ArrayType(DOUBLE))

# The GeoJSON feature fields stored in the raw table. They are read as strings so that one
# value of an unexpected type does not make the whole document fail to parse.
FEATURE_SCHEMA = make_schema(
    properties=make_schema(time=TEXT, place=TEXT, mag=TEXT),
    geometry=make_schema(coordinates=ArrayType(TEXT)),
)

FEED_RESPONSES_SCHEMA = make_schema(
    response_id=LONG,
    run_date=DATE,
    page_id=LONG,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=TEXT,
)

# Response validation results. `body` is kept only for rejected responses.
VALIDATION_RESULTS_SCHEMA = StructType(
    [
        *FEED_RESPONSES_SCHEMA,
        *make_schema(verdict=TEXT, feature_count=LONG, outside_window=LONG),
    ]
)

FEED_FEATURES_SCHEMA = make_schema(
    delivery_id=LONG,
    received_at=TIMESTAMP,
    event_id=TEXT,
    properties=make_schema(
        time=LONG,
        place=TEXT,
        mag=DOUBLE,
        updated=LONG,
        status=TEXT,
        net=TEXT,
        type=TEXT,
    ),
    geometry=GEOMETRY_SCHEMA,
)

SNAPSHOT_FILES_SCHEMA = make_schema(file_name=TEXT, modified_at=TIMESTAMP)

SNAPSHOT_LINES_SCHEMA = make_schema(line_id=LONG, file_name=TEXT, line=TEXT)

REJECTED_LINES_SCHEMA = StructType(
    [*SNAPSHOT_LINES_SCHEMA, StructField("reason", TEXT)]
)

# The columns of a CSV snapshot, in file order.
SNAPSHOT_SCHEMA = make_schema(
    time=LONG,
    place=TEXT,
    magnitude=DOUBLE,
    longitude=DOUBLE,
    latitude=DOUBLE,
    depth=DOUBLE,
    file_name=TEXT,
)

RAW_SCHEMA = StructType([StructField("id", LONG), *SNAPSHOT_SCHEMA])

# The warehouse's raw table also records the provenance of rows imported from a legacy table.
PROVENANCE_SCHEMA = make_schema(source_id=LONG, source_path=TEXT)
STORED_RAW_SCHEMA = StructType([*RAW_SCHEMA, *PROVENANCE_SCHEMA])

# The raw table has no event id, so these columns form an event's natural key.
RAW_EVENT_KEY = ("time", "latitude", "longitude", "depth")

STAGE_SCHEMA = make_schema(
    id=LONG,
    dt=TIMESTAMP,
    region=TEXT,
    place=TEXT,
    magnitude=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    depth=DOUBLE,
    raw_time=LONG,
    created_at=TIMESTAMP,
)

# The stage schema before `depth` and `raw_time` were added.
STAGE_V1_SCHEMA = StructType(
    [field for field in STAGE_SCHEMA if field.name not in ("depth", "raw_time")]
)

TABLE_SCHEMAS = {
    "feed_responses": FEED_RESPONSES_SCHEMA,
    "feed_features": FEED_FEATURES_SCHEMA,
    "snapshot_files": SNAPSHOT_FILES_SCHEMA,
    "snapshot_lines": SNAPSHOT_LINES_SCHEMA,
    "raw_quakes": RAW_SCHEMA,
    "stage_quakes": STAGE_SCHEMA,
    "stage_quakes_v1": STAGE_V1_SCHEMA,
}
