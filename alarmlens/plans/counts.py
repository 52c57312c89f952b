"""Batch counting jobs: the three routed window counts and their union.

Every routed record with an event time counts, however late it arrived, and
redelivered copies count again: on a table the whole input is known, so there
is no watermark and nothing is too late. The jobs filter on the route before
the shuffle and aggregate partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlens.functions.json import to_result_json
from alarmlens.operators.routing import route_records
from alarmlens.operators.windows import windowed_breach_avg, windowed_count, windowed_sum
from alarmlens.schema import BATTERY, EQUIPMENT, POWER_GRID, RESULT_COLUMNS, RoutePreset
from alarmlens.sources import tables

# Route assignment shared by the reference SQL below: alarm 303 or sensor 303
# goes to equipment, sensor 121 to power_grid, sensor 141 to battery.
_ROUTE_CASE_SQL = """CASE WHEN alarm_id = 303 OR datapoint_id = 303 THEN 'equipment'
         WHEN datapoint_id = 121 THEN 'power_grid'
         WHEN datapoint_id = 141 THEN 'battery' END"""


def route_count(records: DataFrame, preset: RoutePreset, size: str = "10 minutes") -> DataFrame:
    """Count one route's records per key in tumbling event-time windows."""
    routed = route_records(records, routes=(preset.route,))
    return windowed_count(routed, size).select(*RESULT_COLUMNS)


def all_routes_count(records: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Count every routed record per route, key and window in one pass.

    Equal to the union of the three route counts tagged by route, but reads
    and shuffles the input once.
    """
    return windowed_count(route_records(records), size, leading=("route",))


def equipment_failed_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment-failed alarms per key in 10-minute windows over the whole table."""
    return route_count(tables.alarm_records(spark, data_dir), EQUIPMENT)


def power_grid_voltage_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-grid voltage alarms per key in 10-minute windows over the whole table."""
    return route_count(tables.alarm_records(spark, data_dir), POWER_GRID)


def battery_voltage_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery voltage alarms per key in 10-minute windows over the whole table."""
    return route_count(tables.alarm_records(spark, data_dir), BATTERY)


def all_alarm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three routes' 10-minute counts, tagged by route, in one pass."""
    return all_routes_count(tables.alarm_records(spark, data_dir))


def windowed_count_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All alarm records, routed or not, per key in 10-minute windows."""
    return windowed_count(tables.alarm_records(spark, data_dir)).select(*RESULT_COLUMNS)


def windowed_value_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of measured values per key in 10-minute windows."""
    return windowed_sum(tables.alarm_records(spark, data_dir))


def hourly_breach_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly grid-voltage readings above and below threshold, per station."""
    return windowed_breach_avg(tables.alarm_records(spark, data_dir))


def result_messages(records: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Routed window counts serialised to the output wire format."""
    counts = all_routes_count(records, size)
    return counts.select("route", to_result_json(counts).alias("message"))


def result_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output wire messages of all three jobs' 10-minute counts."""
    return result_messages(tables.alarm_records(spark, data_dir))


def _route_count_sql(route: str) -> str:
    return f"""
SELECT window_start, window_end, datapoint_id, station_id, alarm_id, count(*) AS alarm_count
FROM (
  SELECT datapoint_id, station_id, alarm_id,
         to_timestamp((epoch_us(event_time) // 600000000) * 600) AS window_start,
         to_timestamp((epoch_us(event_time) // 600000000) * 600 + 600) AS window_end,
         {_ROUTE_CASE_SQL} AS route
  FROM alarm_records
  WHERE event_time IS NOT NULL
)
WHERE route = '{route}'
GROUP BY ALL
"""


# Reference SQL (DuckDB, tables as views) for the equipment count.
EQUIPMENT_FAILED_COUNT_TABLE_SQL = _route_count_sql("equipment")
# Reference SQL for the power-grid voltage count.
POWER_GRID_VOLTAGE_COUNT_TABLE_SQL = _route_count_sql("power_grid")
# Reference SQL for the battery voltage count.
BATTERY_VOLTAGE_COUNT_TABLE_SQL = _route_count_sql("battery")

# Reference SQL for the one-pass count of all routes.
ALL_ALARM_COUNTS_SQL = f"""
SELECT route, window_start, window_end, datapoint_id, station_id, alarm_id, count(*) AS alarm_count
FROM (
  SELECT datapoint_id, station_id, alarm_id,
         to_timestamp((epoch_us(event_time) // 600000000) * 600) AS window_start,
         to_timestamp((epoch_us(event_time) // 600000000) * 600 + 600) AS window_end,
         {_ROUTE_CASE_SQL} AS route
  FROM alarm_records
  WHERE event_time IS NOT NULL
)
WHERE route IS NOT NULL
GROUP BY ALL
"""

# Reference SQL for the count of all records, routed or not.
WINDOWED_COUNT_SQL = """
SELECT to_timestamp((epoch_us(event_time) // 600000000) * 600) AS window_start,
       to_timestamp((epoch_us(event_time) // 600000000) * 600 + 600) AS window_end,
       datapoint_id, station_id, alarm_id, count(*) AS alarm_count
FROM alarm_records
WHERE event_time IS NOT NULL
GROUP BY ALL
"""

# Reference SQL for the windowed sum of values.
WINDOWED_SUM_SQL = """
SELECT to_timestamp((epoch_us(event_time) // 600000000) * 600) AS window_start,
       to_timestamp((epoch_us(event_time) // 600000000) * 600 + 600) AS window_end,
       datapoint_id, station_id, alarm_id, coalesce(sum(value), 0.0) AS value_sum
FROM alarm_records
WHERE event_time IS NOT NULL
GROUP BY ALL
"""

# Reference SQL for the hourly grid-voltage breach counts and averages.
WINDOWED_BREACH_AVG_SQL = """
SELECT to_timestamp((epoch_us(event_time) // 3600000000) * 3600) AS window_start,
       to_timestamp((epoch_us(event_time) // 3600000000) * 3600 + 3600) AS window_end,
       station_id,
       count(*) FILTER (WHERE value > value_threshold) AS above_count,
       avg(value) FILTER (WHERE value > value_threshold) AS above_avg,
       count(*) FILTER (WHERE value < value_threshold) AS below_count,
       avg(value) FILTER (WHERE value < value_threshold) AS below_avg
FROM alarm_records
WHERE datapoint_id = 121 AND event_time IS NOT NULL AND value_threshold <> 999999
GROUP BY ALL
"""

# Reference SQL for the output wire messages.
RESULT_JSON_MESSAGES_SQL = f"""
SELECT route,
       '{{"windowStart":"' || strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ' UTC"'
       || ',"windowEnd":"' || strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ' UTC"'
       || ',"datapointId":' || datapoint_id || ',"stationId":' || station_id || ',"alarmId":' || alarm_id
       || ',"' || CASE route WHEN 'equipment' THEN 'nrOfTimesEquipmentFailed'
                             WHEN 'power_grid' THEN 'numberOfPowerGridVoltageOutrage'
                             ELSE 'numberOfTotalBatteryVoltageOutrage' END
       || '":' || alarm_count || '}}' AS message
FROM ({ALL_ALARM_COUNTS_SQL})
"""


# Fields that identify one alarm; a redelivered copy repeats all of them.
_ALARM_IDENTITY = ("station_id", "datapoint_id", "alarm_id", "event_time", "value", "value_threshold", "is_active")


def redelivery_rate_of(records: DataFrame) -> DataFrame:
    """Per route: records, distinct alarms, redelivered copies and their share.

    A copy repeats every alarm field of an earlier record under a new arrival
    position. The first aggregate is partial on the map side, so a heavily
    repeated alarm costs one partial row per task.
    """
    routed = route_records(records)
    per_alarm = routed.groupBy("route", *_ALARM_IDENTITY).agg(F.count(F.lit(1)).alias("_copies"))
    totals = per_alarm.groupBy("route").agg(
        F.sum("_copies").alias("records"), F.count(F.lit(1)).alias("distinct_alarms")
    )
    redelivered = F.col("records") - F.col("distinct_alarms")
    return totals.select(
        "route",
        "records",
        "distinct_alarms",
        redelivered.alias("redelivered"),
        (redelivered / F.col("records")).cast("double").alias("redelivered_share"),
    )


def redelivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of redelivered alarm copies per route."""
    return redelivery_rate_of(tables.alarm_records(spark, data_dir))


def distinct_alarm_counts_of(records: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Routed 10-minute counts with redelivered copies counted once.

    The count an idempotent consumer would report, next to the at-least-once
    counts of :func:`all_routes_count`.
    """
    distinct = route_records(records).dropDuplicates(list(_ALARM_IDENTITY))
    return windowed_count(distinct, size, leading=("route",))


def distinct_alarm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed 10-minute counts of distinct alarms, redeliveries removed."""
    return distinct_alarm_counts_of(tables.alarm_records(spark, data_dir))


# Reference SQL for the redelivery rate per route.
REDELIVERY_RATE_SQL = f"""
WITH r AS (
  SELECT *, {_ROUTE_CASE_SQL} AS route FROM alarm_records
),
g AS (
  SELECT route, count(*) AS copies
  FROM r
  WHERE route IS NOT NULL
  GROUP BY route, station_id, datapoint_id, alarm_id, event_time, "value", value_threshold, is_active
)
SELECT route, sum(copies)::BIGINT AS records, count(*) AS distinct_alarms,
       (sum(copies) - count(*))::BIGINT AS redelivered,
       (sum(copies) - count(*)) / sum(copies) AS redelivered_share
FROM g
GROUP BY route
"""

# Reference SQL for the routed counts of distinct alarms.
DISTINCT_ALARM_COUNTS_SQL = f"""
WITH d AS (
  SELECT DISTINCT station_id, datapoint_id, alarm_id, event_time, "value", value_threshold, is_active,
         {_ROUTE_CASE_SQL} AS route
  FROM alarm_records
)
SELECT route,
       to_timestamp((epoch_us(event_time) // 600000000) * 600) AS window_start,
       to_timestamp((epoch_us(event_time) // 600000000) * 600 + 600) AS window_end,
       datapoint_id, station_id, alarm_id, count(*) AS alarm_count
FROM d
WHERE route IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
"""
