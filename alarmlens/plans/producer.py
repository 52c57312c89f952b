"""Producer jobs: replay the alarm CSV as routed JSON messages, and the
benchmark workload that counts equipment failures straight from the CSV.

The replay is one job with no shuffle beyond the bindings lookup: type the
cells, key each row, join the (checked-small) bindings and serialise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlens.functions.json import to_alarm_json
from alarmlens.operators.errors import null_event_times
from alarmlens.operators.routing import route_alarms, routing_key
from alarmlens.operators.windows import windowed_count
from alarmlens.schema import ALARM_EQUIPMENT_FAILED, RESULT_COLUMNS
from alarmlens.sources import tables
from alarmlens.sources.csv import type_alarm_cells, write_bad_cell_log


def equipment_failures_from_cells(cells: DataFrame) -> DataFrame:
    """Equipment failures per key in 10-minute windows from CSV cells.

    Rows with alarm 303 or sensor 303 and a readable time count, duplicate
    lines included; a bad station or sensor cell counts under 0.
    """
    typed = type_alarm_cells(cells)
    failures = typed.where(
        ((F.col("alarm_id") == ALARM_EQUIPMENT_FAILED) | (F.col("datapoint_id") == ALARM_EQUIPMENT_FAILED))
        & F.col("event_time").isNotNull()
    )
    return windowed_count(failures).select(*RESULT_COLUMNS)


def csv_equipment_failed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark workload: equipment failures counted from the alarm CSV."""
    return equipment_failures_from_cells(tables.alarm_csv_cells(spark, data_dir))


def run_csv_equipment_failed_count(cells: DataFrame, output_path: str, bad_cell_path: str) -> DataFrame:
    """Count equipment failures from CSV cells, log bad cells and write results."""
    write_bad_cell_log(cells, bad_cell_path)
    equipment_failures_from_cells(cells).write.mode("errorifexists").parquet(output_path)
    return cells.sparkSession.read.parquet(output_path)


def routed_messages(cells: DataFrame, bindings: DataFrame) -> DataFrame:
    """Typed CSV rows as routed queue messages: route, routing key and JSON.

    Rows whose key is not bound are dropped; duplicate lines are kept.
    """
    typed = type_alarm_cells(cells)
    keyed = typed.withColumn("routing_key", routing_key())
    routed = route_alarms(keyed, bindings)
    return routed.select("route", "routing_key", to_alarm_json().alias("payload"))


def alarm_csv_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alarm CSV replayed as routed JSON messages."""
    return routed_messages(tables.alarm_csv_cells(spark, data_dir), tables.bindings(spark, data_dir))


def run_alarm_csv_replay(cells: DataFrame, bindings: DataFrame, output_path: str, bad_cell_path: str) -> None:
    """Publish the replayed messages partitioned by route and log bad cells."""
    write_bad_cell_log(cells, bad_cell_path)
    routed_messages(cells, bindings).write.mode("errorifexists").partitionBy("route").parquet(output_path)


def replay_with_errors(cells: DataFrame, bindings: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Replay the CSV with about one event time in ``one_in`` blanked, then
    count equipment failures; rows left without a time are quarantined, that
    is, not counted.

    Output: the equipment route's 10-minute counts.
    """
    typed = type_alarm_cells(cells)
    blanked = null_event_times(typed, one_in, seed, id_col=None)
    keyed = blanked.withColumn("routing_key", routing_key())
    routed = route_alarms(keyed, bindings).where(F.col("route") == "equipment")
    return windowed_count(routed).select(*RESULT_COLUMNS)


def alarm_csv_replay_with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CSV with one event time in a hundred blanked and count failures."""
    return replay_with_errors(tables.alarm_csv_cells(spark, data_dir), tables.bindings(spark, data_dir))


# Reference SQL (DuckDB) for the equipment failures counted from the CSV.
CSV_EQUIPMENT_FAILED_COUNT_SQL = """
WITH t AS (
  SELECT regexp_replace(station_id, '^\\s+|\\s+$', '', 'g') AS s,
         regexp_replace(datapoint_id, '^\\s+|\\s+$', '', 'g') AS d,
         regexp_replace(alarm_id, '^\\s+|\\s+$', '', 'g') AS a,
         regexp_replace(event_time, '^\\s+|\\s+$', '', 'g') AS e
  FROM alarm_csv
),
typed AS (
  SELECT coalesce(TRY_CAST(s AS BIGINT), 0) AS station_id,
         coalesce(TRY_CAST(d AS INTEGER), 0) AS datapoint_id,
         coalesce(TRY_CAST(a AS INTEGER), 0) AS alarm_id,
         CASE WHEN regexp_full_match(e, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} (UTC|EET)')
              THEN CAST(left(e, 19) AS TIMESTAMP) AT TIME ZONE 'UTC'
                   - CASE WHEN right(e, 3) = 'EET' THEN INTERVAL 2 HOUR ELSE INTERVAL 0 HOUR END
         END AS event_time
  FROM t
)
SELECT to_timestamp((epoch_us(event_time) // 600000000) * 600) AS window_start,
       to_timestamp((epoch_us(event_time) // 600000000) * 600 + 600) AS window_end,
       datapoint_id, station_id, alarm_id, count(*) AS alarm_count
FROM typed
WHERE (alarm_id = 303 OR datapoint_id = 303) AND event_time IS NOT NULL
GROUP BY ALL
"""
