"""Record-level jobs: routing keys and routes, JSON messages in and out,
quarantine of bad messages, typed CSV and error injection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alarmlens.functions.json import to_alarm_json
from alarmlens.operators.errors import null_event_times as blank_event_times
from alarmlens.operators.routing import route_alarms as route_with_bindings
from alarmlens.operators.routing import route_alarms_extended as route_extended
from alarmlens.operators.routing import routing_key
from alarmlens.sources import tables
from alarmlens.sources.csv import type_alarm_cells
from alarmlens.sources.messages import parsed_messages, quarantined
from alarmlens.schema import ALARM_RECORDS_SCHEMA


def with_routing_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's routing key of every alarm record."""
    records = tables.alarm_records(spark, data_dir)
    return records.select("arrival_seq", routing_key().alias("routing_key"))


def route_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route of every record whose routing key is bound."""
    records = tables.alarm_records(spark, data_dir).select("arrival_seq", "alarm_id", "datapoint_id")
    routed = route_with_bindings(records, tables.bindings(spark, data_dir))
    return routed.select("arrival_seq", "route")


def write_routed_records(records: DataFrame, bindings: DataFrame, path: str) -> None:
    """Store routed records partitioned by route, so each job reads only its own."""
    route_with_bindings(records, bindings).write.mode("errorifexists").partitionBy("route").parquet(path)


def route_alarms_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes with a humidity route and a catch-all route for every other key."""
    records = tables.alarm_records(spark, data_dir).select("arrival_seq", "alarm_id", "datapoint_id")
    routed = route_extended(records, tables.bindings(spark, data_dir))
    return routed.select("arrival_seq", "route")


def alarm_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alarm record as its queue message: routing key and JSON payload."""
    records = tables.alarm_records(spark, data_dir)
    return records.select(
        "arrival_seq", routing_key().alias("routing_key"), to_alarm_json().alias("payload")
    )


def parse_alarm_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw queue message as one typed record with a parse status."""
    return parsed_messages(tables.alarm_messages(spark, data_dir))


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot become alarm records, unchanged, with the reason."""
    return quarantined(tables.alarm_messages(spark, data_dir))


def null_event_times(spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Alarm records with about one event time in ``one_in`` blanked."""
    records = tables.alarm_records(spark, data_dir)
    blanked = blank_event_times(records, one_in, seed)
    return blanked.select(*[f.name for f in ALARM_RECORDS_SCHEMA.fields if f.name != "ingest_time"])


def read_alarm_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alarm CSV cells typed, with defaults and a list of bad cells per row."""
    return type_alarm_cells(tables.alarm_csv_cells(spark, data_dir))


# Reference SQL (DuckDB) for the routing key.
WITH_ROUTING_KEY_SQL = """
SELECT arrival_seq, CASE WHEN alarm_id = 303 THEN '303' ELSE CAST(datapoint_id AS VARCHAR) END AS routing_key
FROM alarm_records
"""

# Reference SQL for routing with the bindings table.
ROUTE_ALARMS_SQL = """
SELECT arrival_seq, b.route
FROM alarm_records r
JOIN bindings b
  ON b.routing_key = CASE WHEN r.alarm_id = 303 THEN '303' ELSE CAST(r.datapoint_id AS VARCHAR) END
"""

# Reference SQL for routing with the humidity and catch-all routes.
ROUTE_ALARMS_EXTENDED_SQL = """
WITH b AS (
  SELECT routing_key, route FROM bindings
  UNION ALL
  SELECT '115', 'humidity' WHERE NOT EXISTS (SELECT 1 FROM bindings WHERE routing_key = '115')
)
SELECT arrival_seq, coalesce(b.route, 'other') AS route
FROM alarm_records r
LEFT JOIN b
  ON b.routing_key = CASE WHEN r.alarm_id = 303 THEN '303' ELSE CAST(r.datapoint_id AS VARCHAR) END
"""

# Reference SQL for typing the CSV cells.
READ_ALARM_CSV_SQL = """
WITH t AS (
  SELECT regexp_replace(station_id, '^\\s+|\\s+$', '', 'g') AS s,
         regexp_replace(datapoint_id, '^\\s+|\\s+$', '', 'g') AS d,
         regexp_replace(alarm_id, '^\\s+|\\s+$', '', 'g') AS a,
         regexp_replace(event_time, '^\\s+|\\s+$', '', 'g') AS e,
         regexp_replace("value", '^\\s+|\\s+$', '', 'g') AS v,
         regexp_replace(valueThreshold, '^\\s+|\\s+$', '', 'g') AS th,
         regexp_replace(isActive, '^\\s+|\\s+$', '', 'g') AS ac
  FROM alarm_csv
),
p AS (
  SELECT *,
    TRY_CAST(s AS BIGINT) AS s_v, TRY_CAST(d AS INTEGER) AS d_v, TRY_CAST(a AS INTEGER) AS a_v,
    CASE WHEN regexp_full_match(e, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} (UTC|EET)')
         THEN CAST(left(e, 19) AS TIMESTAMP) AT TIME ZONE 'UTC'
              - CASE WHEN right(e, 3) = 'EET' THEN INTERVAL 2 HOUR ELSE INTERVAL 0 HOUR END
    END AS e_v,
    TRY_CAST(v AS DOUBLE) AS v_v, TRY_CAST(th AS DOUBLE) AS th_v,
    CASE lower(ac) WHEN 'true' THEN true WHEN 'false' THEN false END AS ac_v
  FROM t
)
SELECT coalesce(CASE WHEN s <> '' THEN s_v END, 0) AS station_id,
       coalesce(CASE WHEN d <> '' THEN d_v END, 0) AS datapoint_id,
       coalesce(CASE WHEN a <> '' THEN a_v END, 0) AS alarm_id,
       CASE WHEN e <> '' THEN e_v END AS event_time,
       coalesce(CASE WHEN v <> '' THEN v_v END, 0.0) AS "value",
       coalesce(CASE WHEN th <> '' THEN th_v END, 0.0) AS value_threshold,
       coalesce(CASE WHEN ac <> '' THEN ac_v END, false) AS is_active,
       list_filter([
         CASE WHEN s <> '' AND s_v IS NULL THEN 'station_id' END,
         CASE WHEN d <> '' AND d_v IS NULL THEN 'datapoint_id' END,
         CASE WHEN a <> '' AND a_v IS NULL THEN 'alarm_id' END,
         CASE WHEN e <> '' AND e_v IS NULL THEN 'event_time' END,
         CASE WHEN v <> '' AND v_v IS NULL THEN 'value' END,
         CASE WHEN th <> '' AND th_v IS NULL THEN 'valueThreshold' END,
         CASE WHEN ac <> '' AND ac_v IS NULL THEN 'isActive' END
       ], lambda x: x IS NOT NULL) AS bad_columns
FROM p
"""

# Reference SQL for parsing the raw queue messages.
PARSE_ALARM_JSON_SQL = """
WITH m AS (
  SELECT msg_offset,
         CASE WHEN json_valid(payload) THEN
           CASE WHEN json_type(payload) = 'OBJECT' THEN payload END
         END AS obj
  FROM alarm_messages
),
f AS (
  SELECT msg_offset, obj IS NOT NULL AS is_obj,
    json_extract_string(obj, '$.stationId') AS s,
    json_extract_string(obj, '$.dataPointId') AS d,
    json_extract_string(obj, '$.alarmId') AS a,
    json_extract_string(obj, '$.eventTime') AS e,
    json_extract_string(obj, '$.value') AS v,
    json_extract_string(obj, '$.valueThreshold') AS th,
    coalesce(json_extract_string(obj, '$.active'), json_extract_string(obj, '$.isActive')) AS ac
  FROM m
),
p AS (
  SELECT *,
    TRY_CAST(s AS BIGINT) AS s_v, TRY_CAST(d AS INTEGER) AS d_v, TRY_CAST(a AS INTEGER) AS a_v,
    CASE WHEN regexp_full_match(e, '-?[0-9]+') THEN make_timestamp(TRY_CAST(e AS BIGINT) * 1000) AT TIME ZONE 'UTC'
         WHEN regexp_full_match(e, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} (UTC|EET)')
         THEN CAST(left(e, 19) AS TIMESTAMP) AT TIME ZONE 'UTC'
              - CASE WHEN right(e, 3) = 'EET' THEN INTERVAL 2 HOUR ELSE INTERVAL 0 HOUR END
    END AS e_v,
    TRY_CAST(v AS DOUBLE) AS v_v, TRY_CAST(th AS DOUBLE) AS th_v,
    CASE lower(ac) WHEN 'true' THEN true WHEN 'false' THEN false END AS ac_v
  FROM f
),
s AS (
  SELECT *,
    NOT is_obj
      OR (s IS NOT NULL AND s_v IS NULL) OR (d IS NOT NULL AND d_v IS NULL)
      OR (a IS NOT NULL AND a_v IS NULL) OR (e IS NOT NULL AND e_v IS NULL)
      OR (v IS NOT NULL AND v_v IS NULL) OR (th IS NOT NULL AND th_v IS NULL)
      OR (ac IS NOT NULL AND ac_v IS NULL) AS bad
  FROM p
)
SELECT msg_offset,
       CASE WHEN bad THEN 'malformed' WHEN e_v IS NULL THEN 'null_time' ELSE 'ok' END AS status,
       CASE WHEN NOT bad THEN coalesce(s_v, 0) END AS station_id,
       CASE WHEN NOT bad THEN coalesce(d_v, 0) END AS datapoint_id,
       CASE WHEN NOT bad THEN coalesce(a_v, 0) END AS alarm_id,
       CASE WHEN NOT bad THEN e_v END AS event_time,
       CASE WHEN NOT bad THEN coalesce(v_v, 0.0) END AS "value",
       CASE WHEN NOT bad THEN coalesce(th_v, 0.0) END AS value_threshold,
       CASE WHEN NOT bad THEN coalesce(ac_v, false) END AS is_active
FROM s
"""

# Reference SQL for the quarantine of messages that are not ok.
QUARANTINE_MALFORMED_SQL = f"""
SELECT p.msg_offset, m.payload, m.published_at, p.status AS reason
FROM ({PARSE_ALARM_JSON_SQL}) p
JOIN alarm_messages m USING (msg_offset)
WHERE p.status <> 'ok'
"""
