"""JSON wire formats: alarm messages in, alarm and result messages out.

Parsing reads every field as text first and then casts it, so that quoted
numbers, epoch-millisecond times and missing fields follow the message
protocol rather than the JSON reader's own defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alarmlens.functions.time import format_event_time, parse_event_time
from alarmlens.schema import JSON_FIELDS, NUMBER, PRESETS

# Fields read from an alarm message; ``isActive`` is accepted for ``active``.
_RAW_FIELDS = [name for name, _ in JSON_FIELDS] + ["isActive"]
# The JSON reader stops after the first complete value. A message is therefore
# read as the first element of a list that this mark ends: text behind the
# message breaks the list, ends it early or adds elements.
_END = "endOfMessage"
_RAW_SCHEMA = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in [*_RAW_FIELDS, _END]]))

# Numeric field -> Spark type.
_NUMERIC = {
    "stationId": "bigint",
    "dataPointId": "int",
    "alarmId": "int",
    "value": "double",
    "valueThreshold": "double",
}


def _boolean(text: Column) -> Column:
    lowered = F.lower(text)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def parse_alarm_frame(df: DataFrame, payload_col: str = "payload", read_time: bool = True) -> DataFrame:
    """Add ``status`` and the typed alarm columns to a frame of messages.

    ``status`` is ``malformed`` when the text is empty, not one JSON object,
    broken, or a field cannot be read as its type (a non-time ``eventTime``
    included); all typed fields are then null. It is ``null_time`` when
    ``eventTime`` is missing or null, and ``ok`` otherwise. Missing or null
    numbers read as 0 and a missing flag as false; unknown fields are ignored.
    Without ``read_time``, ``eventTime`` counts as missing, whatever it holds.

    There are four projections: the JSON is parsed, checked to be one object,
    each field is cast once, and the status masks the typed values. The
    optimizer keeps them apart rather than repeating the parse for every field.
    """
    keep = list(df.columns)
    p = F.col(payload_col)
    listed = F.concat(F.lit("["), p, F.lit(f', {{"{_END}": 1}}]'))
    staged = df.select(*keep, F.from_json(listed, _RAW_SCHEMA).alias("_list"), p.rlike(r"^\s*\{").alias("_obj"))
    whole = F.col("_obj") & (F.size("_list") == 2) & F.get("_list", F.lit(1))[_END].isNotNull()
    staged = staged.select(*keep, F.get("_list", F.lit(0)).alias("_raw"), whole.alias("_obj"))
    casts, bad = [], []
    for name, type_name in _NUMERIC.items():
        text = F.col(f"_raw.{name}")
        # A cast alone would also read type suffixes, as in "1.5d".
        casts.append(F.when(text.rlike(NUMBER), text.try_cast(type_name)).alias(f"_c_{name}"))
    active_text = F.coalesce(F.col("_raw.active"), F.col("_raw.isActive"))
    typed = staged.select(
        *keep,
        "_raw",
        "_obj",
        *casts,
        _boolean(active_text).alias("_c_active"),
        (parse_event_time(F.col("_raw.eventTime")) if read_time else F.lit(None).cast("timestamp")).alias("_c_time"),
    )
    for name in _NUMERIC:
        bad.append(F.col(f"_raw.{name}").isNotNull() & F.col(f"_c_{name}").isNull())
    bad.append(F.coalesce(F.col("_raw.active"), F.col("_raw.isActive")).isNotNull() & F.col("_c_active").isNull())
    if read_time:
        bad.append(F.col("_raw.eventTime").isNotNull() & F.col("_c_time").isNull())
    any_bad = F.lit(False)
    for part in bad:
        any_bad = any_bad | F.coalesce(part, F.lit(False))
    malformed = ~F.coalesce(F.col("_obj"), F.lit(False)) | F.col("_raw").isNull() | any_bad
    flagged = typed.select("*", malformed.alias("_bad"))

    def keep_ok(c, name):
        return F.when(~F.col("_bad"), c).alias(name)

    return flagged.select(
        *keep,
        F.when(F.col("_bad"), F.lit("malformed"))
        .when(F.col("_c_time").isNull(), F.lit("null_time"))
        .otherwise(F.lit("ok"))
        .alias("status"),
        keep_ok(F.coalesce(F.col("_c_stationId"), F.lit(0).cast("bigint")), "station_id"),
        keep_ok(F.coalesce(F.col("_c_dataPointId"), F.lit(0)), "datapoint_id"),
        keep_ok(F.coalesce(F.col("_c_alarmId"), F.lit(0)), "alarm_id"),
        keep_ok(F.col("_c_time"), "event_time"),
        keep_ok(F.coalesce(F.col("_c_value"), F.lit(0.0)), "value"),
        keep_ok(F.coalesce(F.col("_c_valueThreshold"), F.lit(0.0)), "value_threshold"),
        keep_ok(F.coalesce(F.col("_c_active"), F.lit(False)), "is_active"),
    )


def parse_alarm_json(df: DataFrame, col: str = "payload", keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """One typed alarm record with a parse status per message, with ``keep`` columns."""
    columns = list(dict.fromkeys([*keep, col]))
    parsed = parse_alarm_frame(df.select(*columns), col)
    return parsed if col in keep else parsed.drop(col)


def alarm_struct(df: DataFrame | None = None) -> Column:
    """The alarm record as a struct with wire field names, in wire order."""
    return F.struct(
        F.col("station_id").alias("stationId"),
        F.col("datapoint_id").alias("dataPointId"),
        F.col("alarm_id").alias("alarmId"),
        format_event_time("event_time").alias("eventTime"),
        F.col("value").alias("value"),
        F.col("value_threshold").alias("valueThreshold"),
        F.col("is_active").alias("active"),
    )


def to_alarm_json(df: DataFrame | None = None) -> Column:
    """Alarm record to its JSON message; null fields are written, not omitted."""
    return F.to_json(alarm_struct(df), {"ignoreNullFields": "false"})


def _result_struct(count_field: str) -> Column:
    return F.struct(
        format_event_time("window_start").alias("windowStart"),
        format_event_time("window_end").alias("windowEnd"),
        F.col("datapoint_id").alias("datapointId"),
        F.col("station_id").alias("stationId"),
        F.col("alarm_id").alias("alarmId"),
        F.col("alarm_count").alias(count_field),
    )


def to_result_json(df: DataFrame | None = None, route_col: str = "route") -> Column:
    """Window count to its output message, with the route's own count name."""
    expr = None
    for preset in PRESETS:
        msg = F.to_json(_result_struct(preset.count_field))
        cond = F.col(route_col) == preset.route
        expr = F.when(cond, msg) if expr is None else expr.when(cond, msg)
    return expr
