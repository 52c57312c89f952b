"""Replay of the stored alarm stream in arrival order, as the streaming jobs
would have seen it: per-route watermarks, lateness statuses, late output,
window firings and the counts that survive them.

Each route is one sequence in ``arrival_seq`` order with its own watermark
size from the bindings table. The watermark is computed with the bucketed
prefix scan, so even a route holding most of the traffic is spread over many
tasks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlens.functions.json import to_alarm_json
from alarmlens.operators import lateness, triggers
from alarmlens.operators.routing import route_alarms, route_records
from alarmlens.operators.triggers import delta_firings as fold_delta_firings
from alarmlens.operators.watermarks import watermarks
from alarmlens.operators.windows import windowed_count
from alarmlens.schema import ALARM_COLUMNS, EQUIPMENT, KEY_COLUMNS, ROUTED_RESULT_COLUMNS
from alarmlens.session import work_dir
from alarmlens.sources import tables
from alarmlens.sources.messages import with_parsed
from alarmlens.plans.records import PARSE_ALARM_JSON_SQL

log = logging.getLogger(__name__)


# Columns each kind of replay output needs. The watermark step runs Python
# code the optimizer cannot see through, so columns are pruned before it.
_SEQUENCE_COLUMNS = ("arrival_seq", "alarm_id", "datapoint_id", "event_time")
_COUNT_COLUMNS = (*_SEQUENCE_COLUMNS, "station_id")
_RECORD_COLUMNS = ("arrival_seq", *ALARM_COLUMNS)


def routed_records(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Alarm records with their route and the route's watermark size.

    ``columns`` limits the record columns read (the routing ids are always
    read).
    """
    records = tables.alarm_records(spark, data_dir)
    if columns is not None:
        records = records.select(*columns)
    return route_alarms(records, tables.bindings(spark, data_dir), extra_columns=("watermark_n",))


def statused_records(routed: DataFrame, mode: str = "top_n", **options) -> DataFrame:
    """Routed records with watermark, window and lateness status."""
    return lateness.with_status(routed, mode=mode, n="watermark_n", **options)


def last_n_watermark_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the count-based watermark after each record."""
    marked = watermarks(routed_records(spark, data_dir, _SEQUENCE_COLUMNS), "top_n", n="watermark_n")
    return marked.select("arrival_seq", "route", "watermark")


def last_n_watermark_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the running maximum of the oldest time among the last N records."""
    # The largest N bounds the sliding frame; it comes from the small
    # bindings table rather than from a pass over the records.
    max_n = tables.bindings(spark, data_dir).agg(F.max("watermark_n")).first()[0] or 1
    routed = routed_records(spark, data_dir, _SEQUENCE_COLUMNS)
    marked = watermarks(routed, "last_n", n="watermark_n", max_n=int(max_n))
    return marked.select("arrival_seq", "route", "watermark")


def bounded_watermark(spark: SparkSession, data_dir: str, delay: str | int = 0) -> DataFrame:
    """Per route, the greatest event time so far minus a fixed delay."""
    marked = watermarks(routed_records(spark, data_dir, _SEQUENCE_COLUMNS), "bounded", delay=delay)
    return marked.select("arrival_seq", "route", "watermark")


def assign_event_time(spark: SparkSession, data_dir: str, on_null: str = "previous") -> DataFrame:
    """Routed records with missing event times taken from the route's previous record."""
    assigned, _ = lateness.fill_event_time(routed_records(spark, data_dir, _SEQUENCE_COLUMNS), on_null=on_null)
    return assigned.select("arrival_seq", "route", "event_time", "filled")


def record_lateness_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """On time, late but counted, or too late: the status of every timed routed record."""
    st = statused_records(routed_records(spark, data_dir, _SEQUENCE_COLUMNS))
    return st.select("arrival_seq", "route", "window_start", "status")


def late_events_of(statused: DataFrame) -> DataFrame:
    """Too-late records, unchanged, with their route."""
    return lateness.late_rows(statused).select("arrival_seq", *ALARM_COLUMNS, "route")


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrived after their window expired: the late output."""
    return late_events_of(statused_records(routed_records(spark, data_dir, _RECORD_COLUMNS)))


def window_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every emission of every route's window counts, in the order they happen."""
    st = statused_records(routed_records(spark, data_dir, _COUNT_COLUMNS))
    fired = lateness.window_firings(st)
    return fired.select(*ROUTED_RESULT_COLUMNS, "trigger_seq")


def late_event_stats_of(routed: DataFrame, statused: DataFrame) -> DataFrame:
    """Per route and sensor: seen, on time, late but counted, too late and no time."""
    timed = statused.select("route", "datapoint_id", "status")
    untimed = routed.where(F.col("event_time").isNull()).select(
        "route", "datapoint_id", F.lit(lateness.NO_TIME).alias("status")
    )
    both = timed.unionByName(untimed)
    return both.groupBy("route", "datapoint_id").agg(
        F.count(F.lit(1)).alias("seen"),
        *[
            F.count_if(F.col("status") == s).alias(s)
            for s in (lateness.ON_TIME, lateness.LATE_OK, lateness.TOO_LATE, lateness.NO_TIME)
        ],
    )


def late_event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records seen, counted on time, counted late and dropped, per route and sensor."""
    routed = routed_records(spark, data_dir, _SEQUENCE_COLUMNS)
    return late_event_stats_of(routed, statused_records(routed))


def replay_counts(statused: DataFrame) -> DataFrame:
    """Final flushed counts of accepted records per route, key and window."""
    return lateness.accepted_counts(statused).select(*ROUTED_RESULT_COLUMNS)


def late_data_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored stream replayed through all three counting jobs: final counts."""
    return replay_counts(statused_records(routed_records(spark, data_dir, _COUNT_COLUMNS)))


def run_late_data_replay(records: DataFrame, bindings: DataFrame, output_dir: str) -> dict[str, str]:
    """Replay and write every output of the three counting jobs.

    Writes under ``output_dir``: ``statuses`` (the work table every output
    is derived from), ``counts`` (final counts), ``late`` (too-late records
    as alarm JSON messages, by route), ``firings`` (the emission sequence)
    and ``quarantine`` (routed records without an event time). The statuses
    are written once and read back, so the watermark scan runs once.
    """
    spark = records.sparkSession
    paths = {name: f"{output_dir.rstrip('/')}/{name}" for name in ("statuses", "counts", "late", "firings", "quarantine")}
    routed = route_alarms(records, bindings, extra_columns=("watermark_n",))
    statused_records(routed).write.mode("errorifexists").parquet(paths["statuses"])
    statused = spark.read.parquet(paths["statuses"])
    replay_counts(statused).write.mode("errorifexists").parquet(paths["counts"])
    late = late_events_of(statused)
    late.select("route", "arrival_seq", to_alarm_json().alias("payload")).write.mode("errorifexists").partitionBy(
        "route"
    ).parquet(paths["late"])
    lateness.window_firings(statused).write.mode("errorifexists").parquet(paths["firings"])
    quarantine = routed.where(F.col("event_time").isNull())
    quarantine.write.mode("errorifexists").parquet(paths["quarantine"])
    log.info("late data replay written to %s", output_dir)
    return paths


def run_equipment_count_last_n(records: DataFrame, output_dir: str, n: int = EQUIPMENT.watermark_n) -> dict[str, str]:
    """Count equipment alarms under the last-N watermark and write every output.

    Writes under ``output_dir``: ``statuses`` (the work table of both
    outputs), ``counts`` and ``late`` (too-late records as alarm JSON
    messages), and returns their paths.
    """
    spark = records.sparkSession
    paths = {name: f"{output_dir.rstrip('/')}/{name}" for name in ("statuses", "counts", "late")}
    routed = route_records(records.select(*_RECORD_COLUMNS), routes=(EQUIPMENT.route,))
    lateness.with_status(routed, mode="last_n", n=n).write.mode("errorifexists").parquet(paths["statuses"])
    statused = spark.read.parquet(paths["statuses"])
    counted = lateness.accepted_counts(statused, keys=())
    counted = counted.select("window_start", "window_end", *KEY_COLUMNS, "alarm_count")
    counted.write.mode("errorifexists").parquet(paths["counts"])
    late = lateness.late_rows(statused).select("arrival_seq", to_alarm_json().alias("payload"))
    late.write.mode("errorifexists").parquet(paths["late"])
    return paths


def equipment_failed_count_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment-failure counts under the last-N (N = 10) watermark; too-late records go to the late output."""
    paths = run_equipment_count_last_n(tables.alarm_records(spark, data_dir), work_dir(spark, "equipment-last-n"))
    return spark.read.parquet(paths["counts"])


def processing_time_counts(records: DataFrame, clock_col: str = "ingest_time") -> DataFrame:
    """Routed records counted in 10-minute windows of their arrival wall clock.

    Nothing is late on the wall clock, and records without an event time
    count too.
    """
    return windowed_count(route_records(records), time_col=clock_col, leading=("route",))


def processing_time_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed alarms counted in 10-minute windows of arrival time."""
    return processing_time_counts(tables.alarm_records(spark, data_dir))


def ingestion_time_counts(messages: DataFrame) -> DataFrame:
    """Parsed messages counted in 10-minute windows of broker receive time.

    Messages that parsed, with or without an event time, are routed and
    counted by ``published_at``; redeliveries count each time.
    """
    parsed = with_parsed(messages).where(F.col("status").isin("ok", "null_time"))
    return windowed_count(route_records(parsed), time_col="published_at", leading=("route",))


def ingestion_time_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm messages counted in 10-minute windows of broker receive time."""
    return ingestion_time_counts(tables.alarm_messages(spark, data_dir))


def delta_firings(spark: SparkSession, data_dir: str, threshold: float = 50.0) -> DataFrame:
    """Early window firings when a value moves more than 50 from the last firing."""
    return fold_delta_firings(tables.alarm_records(spark, data_dir), threshold)


def delta_firings_on_close(spark: SparkSession, data_dir: str, threshold: float = 50.0) -> DataFrame:
    """Delta firings in windows of arrival time, and the final count as each window closes."""
    return triggers.delta_firings_on_close(tables.alarm_records(spark, data_dir), threshold)


# Route assignment used by the reference SQL below.
_ROUTED_SQL = """
SELECT r.*, b.route, b.watermark_n
FROM alarm_records r
JOIN bindings b
  ON b.routing_key = CASE WHEN r.alarm_id = 303 THEN '303' ELSE CAST(r.datapoint_id AS VARCHAR) END
"""

# Reference SQL (DuckDB) for the bounded watermark with no delay.
BOUNDED_WATERMARK_SQL = f"""
SELECT arrival_seq, route,
       max(event_time) OVER (PARTITION BY route ORDER BY arrival_seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark
FROM ({_ROUTED_SQL})
WHERE event_time IS NOT NULL
"""

# Reference SQL for the last-N watermark as described (N from the bindings, at most 10).
LAST_N_WATERMARK_LAST_N_SQL = f"""
WITH w AS (
  SELECT arrival_seq, route, watermark_n,
         list(event_time) OVER (PARTITION BY route ORDER BY arrival_seq
                                ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS recent
  FROM ({_ROUTED_SQL})
  WHERE event_time IS NOT NULL
),
m AS (
  SELECT arrival_seq, route,
         list_min(list_slice(recent, greatest(len(recent) - watermark_n + 1, 1), len(recent))) AS oldest
  FROM w
)
SELECT arrival_seq, route,
       max(oldest) OVER (PARTITION BY route ORDER BY arrival_seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark
FROM m
"""

# Reference SQL for filling missing event times from the route's previous record.
ASSIGN_EVENT_TIME_SQL = f"""
SELECT * FROM (
  SELECT arrival_seq, route,
         coalesce(event_time,
                  last_value(event_time IGNORE NULLS) OVER (PARTITION BY route ORDER BY arrival_seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS event_time,
         event_time IS NULL AS filled
  FROM ({_ROUTED_SQL})
)
WHERE event_time IS NOT NULL
"""

# Reference SQL for the equipment counts under the last-N watermark (N = 10).
EQUIPMENT_FAILED_COUNT_LAST_N_SQL = """
WITH e AS (
  SELECT *, epoch_us(event_time) AS t,
         (epoch_us(event_time) // 600000000) * 600000000 + 600000000 AS end_us
  FROM alarm_records
  WHERE (alarm_id = 303 OR datapoint_id = 303) AND event_time IS NOT NULL
),
w AS (
  SELECT *, min(t) OVER (ORDER BY arrival_seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS oldest FROM e
),
r AS (
  SELECT *, max(oldest) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_before
  FROM w
)
SELECT to_timestamp((end_us - 600000000) // 1000000) AS window_start, to_timestamp(end_us // 1000000) AS window_end,
       datapoint_id, station_id, alarm_id, count(*) AS alarm_count
FROM r
WHERE wm_before IS NULL OR wm_before < end_us + 900000000
GROUP BY ALL
"""

# Reference SQL for counts in windows of arrival wall-clock time.
PROCESSING_TIME_COUNT_SQL = """
SELECT route, window_start, window_end, datapoint_id, station_id, alarm_id, count(*) AS alarm_count
FROM (
  SELECT datapoint_id, station_id, alarm_id,
         to_timestamp((epoch_us(ingest_time) // 600000000) * 600) AS window_start,
         to_timestamp((epoch_us(ingest_time) // 600000000) * 600 + 600) AS window_end,
         CASE WHEN alarm_id = 303 OR datapoint_id = 303 THEN 'equipment'
              WHEN datapoint_id = 121 THEN 'power_grid'
              WHEN datapoint_id = 141 THEN 'battery' END AS route
  FROM alarm_records
)
WHERE route IS NOT NULL
GROUP BY ALL
"""

# Reference SQL for counts in windows of broker receive time, over parsed messages.
INGESTION_TIME_COUNT_SQL = f"""
SELECT route, window_start, window_end, datapoint_id, station_id, alarm_id, count(*) AS alarm_count
FROM (
  SELECT p.datapoint_id, p.station_id, p.alarm_id,
         to_timestamp((epoch_us(m.published_at) // 600000000) * 600) AS window_start,
         to_timestamp((epoch_us(m.published_at) // 600000000) * 600 + 600) AS window_end,
         CASE WHEN p.alarm_id = 303 OR p.datapoint_id = 303 THEN 'equipment'
              WHEN p.datapoint_id = 121 THEN 'power_grid'
              WHEN p.datapoint_id = 141 THEN 'battery' END AS route
  FROM ({PARSE_ALARM_JSON_SQL}) p
  JOIN alarm_messages m USING (msg_offset)
  WHERE p.status IN ('ok', 'null_time')
)
WHERE route IS NOT NULL
GROUP BY ALL
"""


def late_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late output as it is published: too-late records as alarm JSON messages."""
    late = late_events_of(statused_records(routed_records(spark, data_dir, _RECORD_COLUMNS)))
    return late.select("arrival_seq", "route", to_alarm_json().alias("payload"))


def equipment_count_bounded(records: DataFrame, delay: str | int = 0) -> DataFrame:
    """Equipment counts under the bounded out-of-orderness watermark.

    The engine-style alternative to the count-based watermark: the greatest
    event time so far minus ``delay``, with the same 15 minutes of lateness.
    """
    routed = route_records(records.select(*_COUNT_COLUMNS), routes=(EQUIPMENT.route,))
    st = lateness.with_status(routed, mode="bounded", delay=delay)
    return lateness.accepted_counts(st, keys=()).select(
        "window_start", "window_end", *KEY_COLUMNS, "alarm_count"
    )


def equipment_failed_count_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment-failure counts under the bounded watermark with no delay."""
    return equipment_count_bounded(tables.alarm_records(spark, data_dir))


# Reference SQL for the equipment counts under the bounded watermark.
EQUIPMENT_FAILED_COUNT_BOUNDED_SQL = """
WITH e AS (
  SELECT *, (epoch_us(event_time) // 600000000) * 600000000 + 600000000 AS end_us
  FROM alarm_records
  WHERE (alarm_id = 303 OR datapoint_id = 303) AND event_time IS NOT NULL
),
r AS (
  SELECT *, max(epoch_us(event_time)) OVER (ORDER BY arrival_seq
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_before
  FROM e
)
SELECT to_timestamp((end_us - 600000000) // 1000000) AS window_start, to_timestamp(end_us // 1000000) AS window_end,
       datapoint_id, station_id, alarm_id, count(*) AS alarm_count
FROM r
WHERE wm_before IS NULL OR wm_before < end_us + 900000000
GROUP BY ALL
"""

# Reference SQL for the delta trigger (threshold 50): the anchor rule as a
# recursive fold over each key and window's records in arrival order.
DELTA_FIRINGS_SQL = """
WITH RECURSIVE r AS (
  SELECT datapoint_id, station_id, alarm_id, epoch_us(event_time) // 600000000 AS slot,
         arrival_seq, "value",
         row_number() OVER (PARTITION BY datapoint_id, station_id, alarm_id, epoch_us(event_time) // 600000000
                            ORDER BY arrival_seq) AS rn
  FROM alarm_records
  WHERE event_time IS NOT NULL
),
fold AS (
  SELECT datapoint_id, station_id, alarm_id, slot, rn, arrival_seq, "value" AS anchor, false AS fired
  FROM r
  WHERE rn = 1
  UNION ALL
  SELECT r.datapoint_id, r.station_id, r.alarm_id, r.slot, r.rn, r.arrival_seq,
         CASE WHEN abs(r."value" - f.anchor) > 50 THEN r."value" ELSE f.anchor END,
         abs(r."value" - f.anchor) > 50
  FROM fold f
  JOIN r ON r.datapoint_id = f.datapoint_id AND r.station_id = f.station_id AND r.alarm_id = f.alarm_id
        AND r.slot = f.slot AND r.rn = f.rn + 1
)
SELECT to_timestamp(slot * 600) AS window_start, to_timestamp(slot * 600 + 600) AS window_end,
       datapoint_id, station_id, alarm_id, rn AS alarm_count, arrival_seq AS trigger_seq
FROM fold
WHERE fired
"""

# Reference SQL for the delta trigger on windows of arrival time that also fires when a window closes.
DELTA_FIRINGS_ON_CLOSE_SQL = f"""
SELECT window_start, window_end, datapoint_id, station_id, alarm_id, alarm_count, false AS closing, trigger_seq
FROM ({DELTA_FIRINGS_SQL.replace("event_time", "ingest_time")})
UNION ALL
SELECT to_timestamp(epoch_us(ingest_time) // 600000000 * 600) AS window_start,
       to_timestamp(epoch_us(ingest_time) // 600000000 * 600 + 600) AS window_end,
       datapoint_id, station_id, alarm_id, count(*) AS alarm_count, true AS closing, NULL AS trigger_seq
FROM alarm_records
GROUP BY ALL
"""
