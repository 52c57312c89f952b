"""Column names, record schemas, wire names and job presets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Grouping key of every alarm count: sensor, station, alarm type.
KEY_COLUMNS = ("datapoint_id", "station_id", "alarm_id")

# Typed alarm record, in the order used by tables and the late output.
ALARM_COLUMNS = (
    "station_id",
    "datapoint_id",
    "alarm_id",
    "event_time",
    "value",
    "value_threshold",
    "is_active",
)

ALARM_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("datapoint_id", T.IntegerType()),
        T.StructField("alarm_id", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("value_threshold", T.DoubleType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

ALARM_RECORDS_SCHEMA = T.StructType(
    [T.StructField("arrival_seq", T.LongType())]
    + list(ALARM_SCHEMA.fields)
    + [T.StructField("ingest_time", T.TimestampType())]
)

ALARM_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("routing_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

WINDOW_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("datapoint_id", T.IntegerType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("alarm_id", T.IntegerType()),
        T.StructField("alarm_count", T.LongType()),
        T.StructField("emitted_at", T.TimestampType()),
    ]
)

# Result row of a windowed count job.
RESULT_COLUMNS = ("window_start", "window_end", *KEY_COLUMNS, "alarm_count")
ROUTED_RESULT_COLUMNS = ("route", *RESULT_COLUMNS)

# Alarm CSV header names, in file order, and the typed column each binds to.
CSV_COLUMNS = (
    ("station_id", "station_id"),
    ("datapoint_id", "datapoint_id"),
    ("alarm_id", "alarm_id"),
    ("event_time", "event_time"),
    ("value", "value"),
    ("valueThreshold", "value_threshold"),
    ("isActive", "is_active"),
)

# JSON field names of an alarm message, in wire order, and the typed column.
JSON_FIELDS = (
    ("stationId", "station_id"),
    ("dataPointId", "datapoint_id"),
    ("alarmId", "alarm_id"),
    ("eventTime", "event_time"),
    ("value", "value"),
    ("valueThreshold", "value_threshold"),
    ("active", "is_active"),
)

# Text that reads as a number, in messages and CSV cells.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Event time text on the wire: whole seconds and a zone name.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss z"

# A value_threshold of 999999 is a placeholder for "no limit configured".
THRESHOLD_PLACEHOLDER = 999999.0

# Known sensors and alarm types.
SENSOR_HUMIDITY = 115
SENSOR_GRID_VOLTAGE = 121
SENSOR_BATTERY_VOLTAGE = 141
ALARM_EQUIPMENT_FAILED = 303
ALARM_LOW = 301
ALARM_HIGH = 302

# Window size and allowed lateness of the counting jobs.
WINDOW_SIZE = "10 minutes"
ALLOWED_LATENESS_SECONDS = 15 * 60


@dataclass(frozen=True)
class RoutePreset:
    """One counting job: its route, routing key, output queue, watermark size
    and the name of its count field on the wire."""

    route: str
    routing_key: str
    queue_name: str
    watermark_n: int
    count_field: str


# The three counting jobs. Routing keys, queue names, last-N watermark
# sizes and wire count names are fixed by the message protocol.
EQUIPMENT = RoutePreset("equipment", "303", "equipment.failed.queue", 10, "nrOfTimesEquipmentFailed")
POWER_GRID = RoutePreset(
    "power_grid", "121", "power.grid.voltage.queue", 5, "numberOfPowerGridVoltageOutrage"
)
BATTERY = RoutePreset(
    "battery", "141", "total.battery.voltage.queue", 3, "numberOfTotalBatteryVoltageOutrage"
)
PRESETS = (EQUIPMENT, POWER_GRID, BATTERY)
PRESET_BY_ROUTE = {p.route: p for p in PRESETS}

# Default bindings: routing key -> route.
DEFAULT_BINDINGS = {p.routing_key: p.route for p in PRESETS}

# Extra bindings for the extended layout: a humidity route and a catch-all.
HUMIDITY_ROUTE = "humidity"
CATCH_ALL_ROUTE = "other"
EXTENDED_BINDINGS = {**DEFAULT_BINDINGS, str(SENSOR_HUMIDITY): HUMIDITY_ROUTE}
