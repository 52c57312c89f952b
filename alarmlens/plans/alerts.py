"""What else a station reported before a critical alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlens.functions.time import add_seconds, duration_seconds
from alarmlens.plans.results import CRITICAL_ALERTS_SQL, critical
from alarmlens.sources import tables

_HOUR = 3600


def alarms_before(alerts: DataFrame, records: DataFrame, lookback: str | int = "24 hours") -> DataFrame:
    """Per alert, the alarms of its station from ``lookback`` before its window's start up to that start.

    Alarms are summed per hour first. An alert takes whole hours from these
    sums; only in the two hours at the edges of its time does it look at
    single times. A busy station's alarms are thus spread by hour, and an
    alert costs as many rows as its time has hours.
    """
    hour = F.floor(F.unix_seconds("event_time") / _HOUR)
    kind = ["station_id", "datapoint_id", "alarm_id"]
    timed = records.where("event_time is not null")
    times = timed.groupBy(*kind, "event_time").agg(F.count("*").alias("alarms")).withColumn("hour", hour)
    hours = times.groupBy(*kind, "hour").agg(F.sum("alarms").alias("alarms"), F.max("event_time").alias("last_seen"))

    end, begin = F.col("window_start"), add_seconds("window_start", -duration_seconds(lookback))
    alerts = alerts.select(
        "station_id",
        end.alias("alert_start"),
        begin.alias("alert_from"),
        F.col("datapoint_id").alias("alert_datapoint_id"),
        F.col("alarm_id").alias("alert_alarm_id"),
        F.explode(F.sequence(F.floor(F.unix_seconds(begin) / _HOUR), F.floor(F.unix_seconds(end) / _HOUR))).alias("hour"),
    )
    starts = F.timestamp_seconds(F.col("hour") * _HOUR)
    whole = (starts >= F.col("alert_from")) & (F.timestamp_seconds((F.col("hour") + 1) * _HOUR) <= F.col("alert_start"))
    inner = alerts.where(whole).join(hours, ["station_id", "hour"])
    edges = alerts.where(~whole).join(times.withColumn("last_seen", F.col("event_time")), ["station_id", "hour"])
    edges = edges.where(F.col("event_time").between(F.col("alert_from"), F.col("alert_start"))).select(*inner.columns)
    group = ["station_id", "alert_start", "alert_datapoint_id", "alert_alarm_id", "datapoint_id", "alarm_id"]
    return inner.union(edges).groupBy(*group).agg(F.sum("alarms").alias("alarms"), F.max("last_seen").alias("last_seen"))


def critical_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every critical alert with the alarms of its station in the day before it."""
    records = tables.alarm_records(spark, data_dir).select("station_id", "datapoint_id", "alarm_id", "event_time")
    return alarms_before(critical(tables.window_results(spark, data_dir)), records)


# Reference SQL (DuckDB): all records of the alert's station in the day before it.
CRITICAL_ALERT_CONTEXT_SQL = f"""
SELECT a.station_id, a.window_start AS alert_start, a.datapoint_id AS alert_datapoint_id, a.alarm_id AS alert_alarm_id,
       r.datapoint_id, r.alarm_id, count(*) AS alarms, max(r.event_time) AS last_seen
FROM ({CRITICAL_ALERTS_SQL}) a
JOIN alarm_records r
  ON r.station_id = a.station_id AND r.event_time BETWEEN a.window_start - INTERVAL 24 HOUR AND a.window_start
GROUP BY ALL
"""
