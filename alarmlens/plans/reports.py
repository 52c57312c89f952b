"""Batch analytics over the alarm table: failure frequency, daily repeats,
breach timing, voltage and failure correlation, sensor traffic shares and
sliding-window alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmlens.functions.time import utc_date, utc_hour, window_start
from alarmlens.operators.follows import follow_ups
from alarmlens.operators.periods import active_periods
from alarmlens.operators.ranges import trailing_counts
from alarmlens.operators.windows import sliding_counts
from alarmlens.schema import (
    ALARM_EQUIPMENT_FAILED,
    ALARM_HIGH,
    ALARM_LOW,
    SENSOR_GRID_VOLTAGE,
    THRESHOLD_PLACEHOLDER,
)
from alarmlens.sources import tables


def _failures(records: DataFrame) -> DataFrame:
    return records.where(
        (F.col("alarm_id") == ALARM_EQUIPMENT_FAILED) & F.col("event_time").isNotNull()
    )


def failure_frequency_of(records: DataFrame) -> DataFrame:
    """Per station and sensor: failures, first and last failure and mean gap.

    The mean gap between consecutive failures equals the span divided by the
    number of gaps, so no ordering of the rows is needed: one aggregate.
    """
    agg = _failures(records).groupBy("station_id", "datapoint_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("event_time").alias("first_failure"),
        F.max("event_time").alias("last_failure"),
    )
    span = (F.unix_micros("last_failure") - F.unix_micros("first_failure")) / 1e6
    return agg.withColumn(
        "mean_gap_seconds",
        F.when(F.col("failures") > 1, span / (F.col("failures") - 1)).cast("double"),
    )


def failure_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each piece of equipment fails."""
    return failure_frequency_of(tables.alarm_records(spark, data_dir))


def daily_repeat_failures_of(records: DataFrame, more_than: int = 3) -> DataFrame:
    """Failures per UTC day, station and sensor, flagged above ``more_than``."""
    daily = _failures(records).groupBy(
        utc_date("event_time").alias("day"), "station_id", "datapoint_id"
    ).agg(F.count(F.lit(1)).alias("failures"))
    return daily.withColumn("repeated", F.col("failures") > more_than)


def daily_repeat_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment that failed each day, flagged when more than 3 times."""
    return daily_repeat_failures_of(tables.alarm_records(spark, data_dir))


# Parts of the day by UTC hour: six-hour blocks from midnight.
PARTS_OF_DAY = (("night", 0), ("morning", 6), ("noon", 12), ("evening", 18))


def breaches_by_part_of_day_of(records: DataFrame) -> DataFrame:
    """Rank the four parts of the day by grid-voltage threshold breaches.

    A breach is a grid-voltage reading with a real threshold (not the
    placeholder) that differs from it. Every part appears, with zero if it
    has none; equal counts share a rank.
    """
    breaches = records.where(
        (F.col("datapoint_id") == SENSOR_GRID_VOLTAGE)
        & F.col("event_time").isNotNull()
        & (F.col("value_threshold") != THRESHOLD_PLACEHOLDER)
        & (F.col("value") != F.col("value_threshold"))
    )
    block = (utc_hour("event_time") / 6).cast("int")
    counted = breaches.groupBy(block.alias("block")).agg(F.count(F.lit(1)).alias("breaches"))
    parts = records.sparkSession.createDataFrame(
        [(name, start // 6) for name, start in PARTS_OF_DAY], "part string, block int"
    )
    joined = parts.join(F.broadcast(counted), "block", "left").select(
        "part", F.coalesce("breaches", F.lit(0)).cast("long").alias("breaches")
    )
    # Four rows at most, so one ordering over all of them is cheap.
    ranking = Window.orderBy(F.col("breaches").desc())
    return joined.withColumn("rank", F.rank().over(ranking).cast("int"))


def breaches_by_part_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night, morning, noon and evening ranked by grid-voltage breaches."""
    return breaches_by_part_of_day_of(tables.alarm_records(spark, data_dir))


def voltage_failure_correlation_of(records: DataFrame, size_seconds: int = 3600) -> DataFrame:
    """Per station, Pearson correlation of hourly grid-voltage alarms and failures.

    Hours where either count is positive are used, the other counted as 0.
    The correlation is null with fewer than two hours or a constant series.
    """
    timed = records.where(F.col("event_time").isNotNull())
    is_voltage = (F.col("datapoint_id") == SENSOR_GRID_VOLTAGE) & F.col("alarm_id").isin(ALARM_LOW, ALARM_HIGH)
    is_failure = F.col("alarm_id") == ALARM_EQUIPMENT_FAILED
    hourly = (
        timed.where(is_voltage | is_failure)
        .groupBy("station_id", window_start("event_time", size_seconds).alias("hour"))
        .agg(F.count_if(is_voltage).alias("v"), F.count_if(is_failure).alias("f"))
    )
    per_station = hourly.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("v").alias("voltage_alarms"),
        F.sum("f").alias("failures"),
        F.covar_samp("v", "f").alias("_cov"),
        F.stddev_samp("v").alias("_sv"),
        F.stddev_samp("f").alias("_sf"),
    )
    corr = F.when(
        (F.col("hours") >= 2) & (F.col("_sv") > 0) & (F.col("_sf") > 0),
        F.try_divide(F.col("_cov"), F.col("_sv") * F.col("_sf")),
    )
    return per_station.select(
        "station_id", "hours", "voltage_alarms", "failures", corr.cast("double").alias("correlation")
    )


def voltage_failure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, how hourly grid-voltage alarms relate to equipment failures."""
    return voltage_failure_correlation_of(tables.alarm_records(spark, data_dir))


def sensor_frequency_of(records: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Share of all records per sensor, flagged when it deserves its own route.

    The total is a scalar subquery, evaluated once and shared by every row.
    """
    total = records.select(F.count(F.lit(1))).scalar()
    per_sensor = records.groupBy("datapoint_id").agg(F.count(F.lit(1)).alias("records"))
    share = (F.col("records") / total).cast("double")
    return per_sensor.select(
        "datapoint_id", "records", share.alias("share"), (share >= min_share).alias("own_route")
    )


def sensor_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of alarm traffic per sensor."""
    return sensor_frequency_of(tables.alarm_records(spark, data_dir))


def sliding_failure_windows_of(records: DataFrame, min_count: int = 5) -> DataFrame:
    """Failures in 1-hour windows sliding every 10 minutes, at least ``min_count``."""
    counts = sliding_counts(_failures(records), "1 hour", "10 minutes")
    return counts.where(F.col("failure_count") >= min_count)


def sliding_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-long sliding windows with at least 5 equipment failures."""
    return sliding_failure_windows_of(tables.alarm_records(spark, data_dir))


def sliding_alerts_of(records: DataFrame, hour_min: int = 5, ten_minutes_over: int = 5) -> DataFrame:
    """Alerts when equipment fails often within a trailing window.

    For each station, sensor and distinct failure time ``t``: rule ``hour``
    fires when at least ``hour_min`` failures fall in ``(t - 1 hour, t]``, and
    rule ``ten_minutes`` when more than ``ten_minutes_over`` fall in
    ``(t - 10 minutes, t]``. Duplicates count.
    """
    counts = trailing_counts(
        _failures(records),
        ("station_id", "datapoint_id"),
        {"n_hour": 3600, "n_10min": 600},
    )
    rules = F.array(
        F.when(F.col("n_hour") >= hour_min, F.struct(F.lit("hour").alias("rule"), F.col("n_hour").alias("alert_count"))),
        F.when(
            F.col("n_10min") > ten_minutes_over,
            F.struct(F.lit("ten_minutes").alias("rule"), F.col("n_10min").alias("alert_count")),
        ),
    )
    fired = counts.select(
        "station_id", "datapoint_id", F.col("event_time").alias("alert_time"), F.explode(rules).alias("_r")
    ).where(F.col("_r").isNotNull())
    return fired.select("station_id", "datapoint_id", "alert_time", "_r.rule", "_r.alert_count")


def sliding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment failing 5 times in any hour, or more than 5 in any 10 minutes."""
    return sliding_alerts_of(tables.alarm_records(spark, data_dir))


# Reference SQL (DuckDB) for failure frequency.
FAILURE_FREQUENCY_SQL = """
SELECT station_id, datapoint_id, count(*) AS failures,
       min(event_time) AS first_failure, max(event_time) AS last_failure,
       CASE WHEN count(*) > 1
            THEN (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 / (count(*) - 1)
       END AS mean_gap_seconds
FROM alarm_records
WHERE alarm_id = 303 AND event_time IS NOT NULL
GROUP BY station_id, datapoint_id
"""

# Reference SQL for daily repeat failures.
DAILY_REPEAT_FAILURES_SQL = """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, station_id, datapoint_id,
       count(*) AS failures, count(*) > 3 AS repeated
FROM alarm_records
WHERE alarm_id = 303 AND event_time IS NOT NULL
GROUP BY ALL
"""

# Reference SQL for breaches by part of the day.
BREACHES_BY_PART_OF_DAY_SQL = """
WITH parts(part, block) AS (VALUES ('night', 0), ('morning', 1), ('noon', 2), ('evening', 3)),
counted AS (
  SELECT (epoch_us(event_time) // 1000000 % 86400) // 21600 AS block, count(*) AS breaches
  FROM alarm_records
  WHERE datapoint_id = 121 AND event_time IS NOT NULL
    AND value_threshold <> 999999 AND value <> value_threshold
  GROUP BY 1
)
SELECT part, coalesce(breaches, 0)::BIGINT AS breaches,
       CAST(rank() OVER (ORDER BY coalesce(breaches, 0) DESC) AS INTEGER) AS rank
FROM parts LEFT JOIN counted USING (block)
"""

# Reference SQL for the hourly voltage and failure correlation per station.
VOLTAGE_FAILURE_CORRELATION_SQL = """
WITH hourly AS (
  SELECT station_id, epoch_us(event_time) // 3600000000 AS hour,
         count(*) FILTER (WHERE datapoint_id = 121 AND alarm_id IN (301, 302)) AS v,
         count(*) FILTER (WHERE alarm_id = 303) AS f
  FROM alarm_records
  WHERE event_time IS NOT NULL
  GROUP BY 1, 2
  HAVING v > 0 OR f > 0
)
SELECT station_id, count(*) AS hours, sum(v)::BIGINT AS voltage_alarms, sum(f)::BIGINT AS failures,
       CASE WHEN count(*) >= 2 AND stddev_samp(v) > 0 AND stddev_samp(f) > 0
            THEN covar_samp(v, f) / (stddev_samp(v) * stddev_samp(f)) END AS correlation
FROM hourly
GROUP BY station_id
"""

# Reference SQL for the sensor traffic shares.
SENSOR_FREQUENCY_SQL = """
SELECT datapoint_id, count(*) AS records,
       count(*) / (SELECT count(*) FROM alarm_records) AS share,
       count(*) / (SELECT count(*) FROM alarm_records) >= 0.1 AS own_route
FROM alarm_records
GROUP BY datapoint_id
"""

# Reference SQL for the sliding hour windows of failures.
SLIDING_FAILURE_WINDOWS_SQL = """
WITH f AS (
  SELECT station_id, datapoint_id, epoch_us(event_time) // 600000000 AS slot
  FROM alarm_records
  WHERE alarm_id = 303 AND event_time IS NOT NULL
),
fanned AS (
  SELECT station_id, datapoint_id, slot - k AS start_slot
  FROM f, range(0, 6) AS r(k)
)
SELECT to_timestamp(start_slot * 600) AS window_start, to_timestamp(start_slot * 600 + 3600) AS window_end,
       station_id, datapoint_id, count(*) AS failure_count
FROM fanned
GROUP BY ALL
HAVING count(*) >= 5
"""

# Reference SQL for sliding-window failure alerts.
SLIDING_ALERTS_SQL = """
WITH t AS (
  SELECT station_id, datapoint_id, event_time, count(*) AS n
  FROM alarm_records
  WHERE alarm_id = 303 AND event_time IS NOT NULL
  GROUP BY ALL
),
w AS (
  SELECT station_id, datapoint_id, event_time,
         sum(n) OVER (PARTITION BY station_id, datapoint_id ORDER BY epoch_us(event_time)
                      RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS n_hour,
         sum(n) OVER (PARTITION BY station_id, datapoint_id ORDER BY epoch_us(event_time)
                      RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW) AS n_10min
  FROM t
)
SELECT station_id, datapoint_id, event_time AS alert_time, 'hour' AS rule, n_hour::BIGINT AS alert_count
FROM w WHERE n_hour >= 5
UNION ALL
SELECT station_id, datapoint_id, event_time AS alert_time, 'ten_minutes' AS rule, n_10min::BIGINT AS alert_count
FROM w WHERE n_10min > 5
"""


def arrival_delay_profile_of(records: DataFrame, late_after_seconds: int = 25 * 60, accuracy: int = 10000) -> DataFrame:
    """Per route, how late records arrive: delay = ingest time minus event time.

    Quantiles come from a mergeable sketch (``percentile_approx``), so a route
    holding most of the traffic is summarised without sorting its rows; with
    the default accuracy the rank error is at most 1/10000 of the rows.
    ``late_share`` is the share of records delayed by more than
    ``late_after_seconds`` (by default a 10-minute window plus 15 minutes of
    lateness).
    """
    from alarmlens.operators.routing import route_records

    routed = route_records(records).where(F.col("event_time").isNotNull())
    delay = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / 1e6
    timed = routed.select("route", delay.alias("delay"))
    quantiles = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    agg = timed.groupBy("route").agg(
        F.count(F.lit(1)).alias("records"),
        quantiles.alias("_q"),
        F.max("delay").alias("max_delay_s"),
        F.avg((F.col("delay") > late_after_seconds).cast("double")).alias("late_share"),
    )
    return agg.select(
        "route",
        "records",
        F.col("_q")[0].alias("p50_delay_s"),
        F.col("_q")[1].alias("p90_delay_s"),
        F.col("_q")[2].alias("p99_delay_s"),
        "max_delay_s",
        "late_share",
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, quantiles of arrival delay, to choose watermark sizes and lateness."""
    return arrival_delay_profile_of(tables.alarm_records(spark, data_dir))


def alarm_bursts_of(records: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """Bursts of alarms per station, sensor and alarm type.

    A burst ends when more than ``gap`` passes without an alarm on its key.
    One row per burst: the key, ``burst_start``, ``burst_end`` and
    ``alarms`` (records in it, redelivered copies included).
    """
    from alarmlens.operators.sessions import sessions

    keys = ("station_id", "datapoint_id", "alarm_id")
    bursts = sessions(records, keys, gap)
    return bursts.select(
        *keys,
        F.col("session_start").alias("burst_start"),
        F.col("session_end").alias("burst_end"),
        F.col("records").alias("alarms"),
    )


def alarm_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of alarms per key, split by gaps of more than 10 minutes."""
    return alarm_bursts_of(tables.alarm_records(spark, data_dir))


# Reference SQL for alarm bursts with a 10-minute gap.
ALARM_BURSTS_SQL = """
WITH t AS (
  SELECT station_id, datapoint_id, alarm_id, event_time, count(*) AS n
  FROM alarm_records
  WHERE event_time IS NOT NULL
  GROUP BY ALL
),
f AS (
  SELECT *,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 600000000
              THEN 1 ELSE 0 END AS new_burst
  FROM t
  WINDOW w AS (PARTITION BY station_id, datapoint_id, alarm_id ORDER BY event_time)
),
s AS (
  SELECT *, sum(new_burst) OVER (PARTITION BY station_id, datapoint_id, alarm_id ORDER BY event_time
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM f
)
SELECT station_id, datapoint_id, alarm_id, min(event_time) AS burst_start, max(event_time) AS burst_end,
       sum(n)::BIGINT AS alarms
FROM s
GROUP BY station_id, datapoint_id, alarm_id, burst
"""


def station_daily_summary_of(records: DataFrame) -> DataFrame:
    """Per station and UTC day: alarms, failures, grid and battery alarms,
    grid threshold breaches and the number of distinct sensors alarming.

    Counts follow the routes: an equipment-failed alarm counts as a failure
    and not as a grid or battery alarm. One grouped pass.
    """
    from alarmlens.schema import SENSOR_BATTERY_VOLTAGE

    timed = records.where(F.col("event_time").isNotNull())
    failed = F.col("alarm_id") == ALARM_EQUIPMENT_FAILED
    not_failed = ~failed & (F.col("datapoint_id") != ALARM_EQUIPMENT_FAILED)
    grid = not_failed & (F.col("datapoint_id") == SENSOR_GRID_VOLTAGE)
    battery = not_failed & (F.col("datapoint_id") == SENSOR_BATTERY_VOLTAGE)
    breach = (
        (F.col("datapoint_id") == SENSOR_GRID_VOLTAGE)
        & (F.col("value_threshold") != THRESHOLD_PLACEHOLDER)
        & (F.col("value") != F.col("value_threshold"))
    )
    return timed.groupBy(utc_date("event_time").alias("day"), "station_id").agg(
        F.count(F.lit(1)).alias("alarms"),
        F.count_if(failed).alias("failures"),
        F.count_if(grid).alias("grid_alarms"),
        F.count_if(battery).alias("battery_alarms"),
        F.count_if(breach).alias("grid_breaches"),
        F.countDistinct("datapoint_id").alias("sensors"),
    )


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily overview per station of its alarm traffic."""
    return station_daily_summary_of(tables.alarm_records(spark, data_dir))


# Reference SQL for the daily station overview.
STATION_DAILY_SUMMARY_SQL = """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, station_id,
       count(*) AS alarms,
       count(*) FILTER (WHERE alarm_id = 303) AS failures,
       count(*) FILTER (WHERE alarm_id <> 303 AND datapoint_id <> 303 AND datapoint_id = 121) AS grid_alarms,
       count(*) FILTER (WHERE alarm_id <> 303 AND datapoint_id <> 303 AND datapoint_id = 141) AS battery_alarms,
       count(*) FILTER (WHERE datapoint_id = 121 AND value_threshold <> 999999 AND "value" <> value_threshold)
         AS grid_breaches,
       count(DISTINCT datapoint_id) AS sensors
FROM alarm_records
WHERE event_time IS NOT NULL
GROUP BY ALL
"""


def alarm_active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each alarm was active and for how long; open alarms have no end."""
    return active_periods(tables.alarm_records(spark, data_dir), ("station_id", "datapoint_id", "alarm_id"))


# Reference SQL for the periods in which alarms were active.
ALARM_ACTIVE_PERIODS_SQL = """
WITH t AS (
  SELECT station_id, datapoint_id, alarm_id, event_time, bool_or(is_active) AS active
  FROM alarm_records
  WHERE event_time IS NOT NULL
  GROUP BY ALL
),
s AS (
  SELECT *,
         lag(active, 1, false) OVER (PARTITION BY station_id, datapoint_id, alarm_id ORDER BY event_time) AS before,
         min(CASE WHEN NOT active THEN event_time END) OVER (
           PARTITION BY station_id, datapoint_id, alarm_id ORDER BY event_time
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ended_at
  FROM t
)
SELECT station_id, datapoint_id, alarm_id, min(event_time) AS started_at, ended_at,
       epoch(ended_at)::BIGINT - epoch(min(event_time))::BIGINT AS duration_seconds, count(*) AS reports
FROM s
WHERE active
GROUP BY station_id, datapoint_id, alarm_id, ended_at
"""


def alarm_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which alarm types follow which at the same station within an hour, and how much more often than usual."""
    return follow_ups(tables.alarm_records(spark, data_dir), ("station_id",), ("datapoint_id", "alarm_id"))


# Reference SQL for alarm types that follow each other: all pairs of alarms within an hour.
ALARM_FOLLOW_UPS_SQL = """
WITH o AS (
  SELECT DISTINCT station_id, datapoint_id, alarm_id, event_time FROM alarm_records WHERE event_time IS NOT NULL
),
pairs AS (
  SELECT DISTINCT a.*, b.datapoint_id AS next_datapoint_id, b.alarm_id AS next_alarm_id
  FROM o a
  JOIN o b ON a.station_id = b.station_id AND b.event_time > a.event_time AND b.event_time <= a.event_time + INTERVAL 1 HOUR
  WHERE a.datapoint_id <> b.datapoint_id OR a.alarm_id <> b.alarm_id
),
followed AS (
  SELECT datapoint_id, alarm_id, next_datapoint_id, next_alarm_id, count(*) AS followed FROM pairs GROUP BY ALL
),
totals AS (SELECT datapoint_id, alarm_id, count(*) AS occurrences FROM o GROUP BY ALL),
usual AS (
  SELECT next_datapoint_id, next_alarm_id,
         sum(followed) / ((SELECT count(*) FROM o) - any_value(t.occurrences)) AS usual
  FROM followed f JOIN totals t ON t.datapoint_id = next_datapoint_id AND t.alarm_id = next_alarm_id
  GROUP BY ALL
)
SELECT datapoint_id, alarm_id, next_datapoint_id, next_alarm_id, occurrences, followed,
       followed / occurrences AS share, followed / occurrences / usual AS lift
FROM followed JOIN totals USING (datapoint_id, alarm_id) JOIN usual USING (next_datapoint_id, next_alarm_id)
"""
