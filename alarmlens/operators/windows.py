"""Windowed aggregation over event time.

Tumbling windows are epoch-aligned, start-inclusive and end-exclusive. Each
aggregation is one ``groupBy`` with a partial (map-side) aggregate before the
shuffle, so a key that holds a large share of the rows is reduced to one
partial row per task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmlens.functions.time import add_seconds, duration_seconds, window_start
from alarmlens.schema import (
    KEY_COLUMNS,
    SENSOR_GRID_VOLTAGE,
    THRESHOLD_PLACEHOLDER,
    WINDOW_SIZE,
)


def with_window(
    df: DataFrame, size: str | int = WINDOW_SIZE, time_col: str = "event_time"
) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window of each row."""
    secs = duration_seconds(size)
    start = window_start(time_col, secs)
    return df.withColumn("window_start", start).withColumn(
        "window_end", add_seconds("window_start", secs)
    )


def windowed_agg(
    df: DataFrame,
    aggs: Sequence[Column],
    size: str | int = WINDOW_SIZE,
    keys: Sequence[str] = KEY_COLUMNS,
    time_col: str = "event_time",
    leading: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rows with a time per (``leading``, window, ``keys``).

    Rows whose time is null belong to no window and are left out.
    """
    secs = duration_seconds(size)
    timed = df.where(F.col(time_col).isNotNull())
    grouped = timed.groupBy(
        *[F.col(c) for c in leading],
        window_start(time_col, secs).alias("window_start"),
        *[F.col(c) for c in keys],
    ).agg(*aggs)
    names = [a for a in grouped.columns if a not in (*leading, "window_start", *keys)]
    return grouped.select(
        *leading,
        "window_start",
        add_seconds("window_start", secs).alias("window_end"),
        *keys,
        *names,
    )


def windowed_count(
    df: DataFrame,
    size: str | int = WINDOW_SIZE,
    keys: Sequence[str] = KEY_COLUMNS,
    time_col: str = "event_time",
    count_name: str = "alarm_count",
    leading: Sequence[str] = (),
) -> DataFrame:
    """Row count per window and key; every row counts, duplicates included."""
    return windowed_agg(
        df, [F.count(F.lit(1)).alias(count_name)], size, keys, time_col, leading
    )


def windowed_sum(
    df: DataFrame,
    size: str | int = WINDOW_SIZE,
    keys: Sequence[str] = KEY_COLUMNS,
    value_col: str = "value",
    time_col: str = "event_time",
    sum_name: str = "value_sum",
) -> DataFrame:
    """Sum of ``value_col`` per window and key, starting from 0.0."""
    total = F.coalesce(F.sum(F.col(value_col).cast("double")), F.lit(0.0))
    return windowed_agg(df, [total.alias(sum_name)], size, keys, time_col)


def windowed_breach_avg(
    df: DataFrame,
    size: str | int = "1 hour",
    sensor: int = SENSOR_GRID_VOLTAGE,
    keys: Sequence[str] = ("station_id",),
) -> DataFrame:
    """Per window and station: readings above and below their threshold.

    Uses one sensor (grid voltage by default) and leaves out the placeholder
    threshold. ``above_*`` covers ``value > value_threshold`` and ``below_*``
    covers ``value < value_threshold``; equal readings are in neither. An
    average over no rows is null.
    """
    readings = df.where(
        (F.col("datapoint_id") == sensor)
        & F.col("event_time").isNotNull()
        & (F.col("value_threshold") != THRESHOLD_PLACEHOLDER)
    )
    above = F.col("value") > F.col("value_threshold")
    below = F.col("value") < F.col("value_threshold")
    aggs = [
        F.count_if(above).alias("above_count"),
        F.avg(F.when(above, F.col("value"))).alias("above_avg"),
        F.count_if(below).alias("below_count"),
        F.avg(F.when(below, F.col("value"))).alias("below_avg"),
    ]
    return windowed_agg(readings, aggs, size, keys)


def sliding_counts(
    df: DataFrame,
    size: str | int = "1 hour",
    slide: str | int = "10 minutes",
    keys: Sequence[str] = ("station_id", "datapoint_id"),
    time_col: str = "event_time",
    count_name: str = "failure_count",
) -> DataFrame:
    """Row counts in windows of ``size`` starting at every ``slide`` mark.

    Each row is counted in the ``size / slide`` windows that contain it. The
    row fan-out is that fixed ratio, and the aggregation is partial before the
    shuffle.
    """
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    copies = size_s // slide_s
    timed = df.where(F.col(time_col).isNotNull())
    last_start = window_start(time_col, slide_s)
    fanned = timed.select(
        *[F.col(c) for c in keys],
        F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("_k"),
        last_start.alias("_last_start"),
    ).select(
        *keys,
        F.timestamp_micros(
            F.unix_micros("_last_start") - F.col("_k").cast("long") * F.lit(slide_s * 1_000_000)
        ).alias("window_start"),
    )
    counted = fanned.groupBy("window_start", *keys).agg(F.count(F.lit(1)).alias(count_name))
    return counted.select(
        "window_start", add_seconds("window_start", size_s).alias("window_end"), *keys, count_name
    )
