"""Batch reports over stored stream results (the window emission log).

Each report first keeps the latest emission per route, key and window, then
works on those final counts. Emissions are never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlens.functions.time import add_seconds, duration_seconds, utc_date, window_start
from alarmlens.operators.latest import RESULT_GROUP, first_emissions, latest_emissions
from alarmlens.schema import KEY_COLUMNS
from alarmlens.sources import tables


def latest_results_of(results: DataFrame) -> DataFrame:
    """Latest count per route, window and key, with its window end."""
    latest = latest_emissions(results)
    return latest.select("route", "window_start", "window_end", *KEY_COLUMNS, "alarm_count")


def latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored results reduced to the latest emitted count per route, key and window."""
    return latest_results_of(tables.window_results(spark, data_dir))


def rollup(results: DataFrame, size: str = "1 day") -> DataFrame:
    """Sum the latest counts per route and key into larger epoch-aligned windows."""
    secs = duration_seconds(size)
    latest = latest_emissions(results)
    rolled = latest.groupBy(
        "route", window_start("window_start", secs).alias("day_start"), *KEY_COLUMNS
    ).agg(F.sum("alarm_count").alias("alarm_count"))
    return rolled.select(
        "route", "day_start", add_seconds("day_start", secs).alias("day_end"), *KEY_COLUMNS, "alarm_count"
    )


def rollup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per route and key from the latest stored 10-minute counts."""
    return rollup(tables.window_results(spark, data_dir))


def hot(results: DataFrame, more_than: int = 5, routes: tuple[str, ...] = ("equipment", "power_grid")) -> DataFrame:
    """Latest results on the given routes whose count exceeds ``more_than``."""
    latest = latest_results_of(results)
    return latest.where(F.col("route").isin(*routes) & (F.col("alarm_count") > more_than))


def hot_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored windows with more than 5 equipment-failure or power-grid alarms."""
    return hot(tables.window_results(spark, data_dir))


def critical(
    results: DataFrame,
    cooldown: str = "1 hour",
    route: str = "equipment",
    more_than: int = 5,
) -> DataFrame:
    """Critical alerts with repeats for one key suppressed within a cooldown.

    A latest result is critical when it is on ``route`` with a count above
    ``more_than``. Per key and epoch-aligned cooldown bucket, only the
    earliest critical window is kept.
    """
    secs = duration_seconds(cooldown)
    crit = latest_results_of(results).where(
        (F.col("route") == route) & (F.col("alarm_count") > more_than)
    )
    firsts = crit.groupBy(window_start("window_start", secs).alias("bucket_start"), *KEY_COLUMNS).agg(
        F.min_by(F.struct("window_start", "window_end", "alarm_count"), F.col("window_start")).alias("_first")
    )
    return firsts.select(
        "bucket_start",
        "_first.window_start",
        "_first.window_end",
        *KEY_COLUMNS,
        "_first.alarm_count",
    )


def critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical equipment alerts from stored results, one per key and hour."""
    return critical(tables.window_results(spark, data_dir))


def daily_failures(results: DataFrame, more_than: int = 3) -> DataFrame:
    """Equipment failures per station, sensor and UTC day from latest results."""
    latest = latest_emissions(results).where(F.col("route") == "equipment")
    daily = latest.groupBy(
        utc_date("window_start").alias("day"), "station_id", "datapoint_id"
    ).agg(F.sum("alarm_count").alias("failures"))
    return daily.withColumn("repeated", F.col("failures") > more_than)


def daily_failures_from_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily equipment failures per station and sensor from stored results, flagged above 3."""
    return daily_failures(tables.window_results(spark, data_dir))


def first_per_window_of(results: DataFrame) -> DataFrame:
    """First emission per route, key and window."""
    first = first_emissions(results)
    return first.select(*RESULT_GROUP[:2], "window_end", *KEY_COLUMNS, "alarm_count", "emitted_at")


def first_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first stored emission of every route, key and window."""
    return first_per_window_of(tables.window_results(spark, data_dir))


def write_first_per_window(results: DataFrame, main_path: str, side_path: str) -> DataFrame:
    """Write the first emissions to a main and a side output.

    The rows are computed once: the main output is written, then read back and
    copied to the side output, so both hold exactly the same rows.
    """
    first_per_window_of(results).write.mode("errorifexists").parquet(main_path)
    written = results.sparkSession.read.parquet(main_path)
    written.write.mode("errorifexists").parquet(side_path)
    return written


_LATEST_SQL = """
SELECT route, window_start, datapoint_id, station_id, alarm_id,
       arg_max(window_end, (batch_id, emitted_at, alarm_count)) AS window_end,
       arg_max(alarm_count, (batch_id, emitted_at, alarm_count)) AS alarm_count
FROM window_results
GROUP BY route, window_start, datapoint_id, station_id, alarm_id
"""

# Reference SQL (DuckDB) for the latest emission per route, key and window.
LATEST_RESULTS_SQL = f"""
SELECT route, window_start, window_end, datapoint_id, station_id, alarm_id, alarm_count
FROM ({_LATEST_SQL})
"""

# Reference SQL for the daily rollup of latest counts.
ROLLUP_RESULTS_SQL = f"""
SELECT route,
       to_timestamp((epoch_us(window_start) // 86400000000) * 86400) AS day_start,
       to_timestamp((epoch_us(window_start) // 86400000000) * 86400 + 86400) AS day_end,
       datapoint_id, station_id, alarm_id, sum(alarm_count)::BIGINT AS alarm_count
FROM ({_LATEST_SQL})
GROUP BY ALL
"""

# Reference SQL for hot windows.
HOT_WINDOWS_SQL = f"""
SELECT route, window_start, window_end, datapoint_id, station_id, alarm_id, alarm_count
FROM ({_LATEST_SQL})
WHERE route IN ('equipment', 'power_grid') AND alarm_count > 5
"""

# Reference SQL for critical alerts with a one-hour cooldown.
CRITICAL_ALERTS_SQL = f"""
SELECT to_timestamp((epoch_us(window_start) // 3600000000) * 3600) AS bucket_start,
       min(window_start) AS window_start,
       arg_min(window_end, window_start) AS window_end,
       datapoint_id, station_id, alarm_id,
       arg_min(alarm_count, window_start) AS alarm_count
FROM ({_LATEST_SQL})
WHERE route = 'equipment' AND alarm_count > 5
GROUP BY bucket_start, datapoint_id, station_id, alarm_id
"""

# Reference SQL for daily equipment failures from latest results.
DAILY_FAILURES_FROM_RESULTS_SQL = f"""
SELECT CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day, station_id, datapoint_id,
       sum(alarm_count)::BIGINT AS failures, sum(alarm_count) > 3 AS repeated
FROM ({_LATEST_SQL})
WHERE route = 'equipment'
GROUP BY ALL
"""

# Reference SQL for the first emission per route, key and window.
FIRST_PER_WINDOW_SQL = """
SELECT route, window_start,
       arg_min(window_end, (emitted_at, batch_id, alarm_count)) AS window_end,
       datapoint_id, station_id, alarm_id,
       arg_min(alarm_count, (emitted_at, batch_id, alarm_count)) AS alarm_count,
       min(emitted_at) AS emitted_at
FROM window_results
GROUP BY route, window_start, datapoint_id, station_id, alarm_id
"""
