"""Declared schemas and column lists of the telemetry tables.

Raw reading lines are read with a declared all-text schema (no inference) so a
malformed value never fails a load; typing happens in ``sluice.sources.readings``.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_READINGS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("level_m", T.StringType()),
    T.StructField("flow_lps", T.StringType()),
    T.StructField("pressure_bar", T.StringType()),
    T.StructField("pump_status", T.StringType()),
    T.StructField("source_system", T.StringType()),
])

RAW_READING_COLUMNS = [f.name for f in RAW_READINGS_SCHEMA.fields]

# The values that a feed delivers with each reading.
FEED_COLUMNS = [c for c in RAW_READING_COLUMNS if c not in ("source_file", "line_no", "landed_at")]

# Position of a line in the landed feed: "first" always means first in this order.
INPUT_ORDER = ["landed_at", "source_file", "line_no"]

MEASURES = ["level_m", "flow_lps", "pressure_bar"]

# Pump status values accepted by both cleaners.
PUMP_STATUSES = ["ON", "OFF", "AUTO"]

BRONZE_COLUMNS = RAW_READING_COLUMNS + ["ingested_at"]

TYPED_READING_COLUMNS = [
    "source_file", "line_no", "landed_at", "site_id", "timestamp", "level_m",
    "flow_lps", "pressure_bar", "pump_status", "raw_pump_status", "source_system",
]

CLEAN_READING_COLUMNS = [
    "site_id", "timestamp", "level_m", "flow_lps", "pressure_bar", "pump_status",
    "source_system", "source_file", "line_no", "landed_at",
]

SILVER_COLUMNS = CLEAN_READING_COLUMNS + [
    "ingested_at", "previous_timestamp", "previous_level_m", "minutes_since_previous",
    "level_change_m", "level_rate_m_per_min", "rapid_rise_flag", "silver_processed_at",
    "high_level_flag", "possible_pump_failure_flag",
]

# Columns silver needs from its input (the readings gate does not need pressure).
SILVER_REQUIRED = ["site_id", "timestamp", "level_m", "flow_lps", "pressure_bar", "pump_status"]
GATE_REQUIRED = ["site_id", "timestamp", "level_m", "flow_lps", "pump_status"]

# Columns of a clean station record, in output order.
STATION_COLUMNS = [
    "station_id", "station_name", "latitude", "longitude", "river_name",
    "catchment_name", "town", "latest_reading", "latest_reading_time",
]
STATION_REQUIRED = ["station_id", "station_name", "latitude", "longitude"]

# Station API field -> station column (JSON path inside one item).
STATION_FIELDS = {
    "stationReference": "station_id",
    "label": "station_name",
    "lat": "latitude",
    "long": "longitude",
    "riverName": "river_name",
    "catchmentName": "catchment_name",
    "town": "town",
    "measures.latestReading.value": "latest_reading",
    "measures.latestReading.dateTime": "latest_reading_time",
}

STATION_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
