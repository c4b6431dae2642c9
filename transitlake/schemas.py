"""Declared schemas and column lists shared by every job.

Schemas are declared once here and never inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a ping record, in the order the sensor table stores them.
PING_FIELDS = [
    "stopId",
    "countryIso",
    "countryUrl",
    "stopName",
    "stopTypeGroup",
    "stopLat",
    "stopLon",
    "stopDesc",
    "datetime",
    "tags",
]

# Hourly feed variables, in the positional order the feeds deliver them.
AIR_MEASURES = [
    "carbon_monoxide",
    "carbon_dioxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "uv_index_clear_sky",
    "uv_index",
]
WEATHER_MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "windspeed_10m",
    "winddirection_10m",
]
MEASURES = AIR_MEASURES + WEATHER_MEASURES

CELL = ["lat_key", "lon_key"]

# A ping as delivered: the ten record fields plus the route being served and
# the name of the file that carried it.
PING_SCHEMA = T.StructType(
    [
        T.StructField("stopId", T.StringType()),
        T.StructField("countryIso", T.StringType()),
        T.StructField("countryUrl", T.StringType()),
        T.StructField("stopName", T.StringType()),
        T.StructField("stopTypeGroup", T.StringType()),
        T.StructField("stopLat", T.DoubleType()),
        T.StructField("stopLon", T.DoubleType()),
        T.StructField("stopDesc", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)
PING_COLUMNS = [f.name for f in PING_SCHEMA.fields]

# Columns a delivered CSV file carries; source_file comes from the file name.
PING_CSV_SCHEMA = T.StructType(PING_SCHEMA.fields[:-1])

# One timetabled stop inside a route file.
ROUTE_STOP_SCHEMA = T.StructType(
    [
        T.StructField("stopId", T.StringType()),
        T.StructField("countryIso", T.StringType()),
        T.StructField("countryUrl", T.StringType()),
        T.StructField("stopName", T.StringType()),
        T.StructField("stopTypeGroup", T.StringType()),
        T.StructField("stopLat", T.DoubleType()),
        T.StructField("stopLon", T.DoubleType()),
        T.StructField("stopDesc", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("tags", T.StructType([T.StructField("name", T.StringType())])),
    ]
)

# The enriched sensor table: ten ping fields in table form, eleven measures,
# and the load that wrote the row (the partition column).
SENSOR_SCHEMA = T.StructType(
    [
        T.StructField("stopId", T.StringType()),
        T.StructField("countryIso", T.StringType()),
        T.StructField("countryUrl", T.StringType()),
        T.StructField("stopName", T.StringType()),
        T.StructField("stopTypeGroup", T.StringType()),
        T.StructField("stopLat", T.DoubleType()),
        T.StructField("stopLon", T.DoubleType()),
        T.StructField("stopDesc", T.DoubleType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("tags", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("load_id", T.IntegerType())]
)
SENSOR_COLUMNS = [f.name for f in SENSOR_SCHEMA.fields]

# The ping record emitted for a located vehicle position.
PING_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("stopId", T.StringType()),
        T.StructField("countryIso", T.StringType()),
        T.StructField("countryUrl", T.StringType()),
        T.StructField("stopName", T.StringType()),
        T.StructField("stopTypeGroup", T.StringType()),
        T.StructField("stopLat", T.DoubleType()),
        T.StructField("stopLon", T.DoubleType()),
        T.StructField("stopDesc", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("tags", T.StructType([T.StructField("name", T.StringType())])),
    ]
)

PROBE_SCHEMA = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

# A probe that reports when it reached the service.
ARRIVAL_SCHEMA = T.StructType([*PROBE_SCHEMA.fields, T.StructField("arrived_at", T.TimestampType())])
