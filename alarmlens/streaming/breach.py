"""Streaming form of the hourly grid-voltage breach report.

Counts and sums merge by addition, so each micro-batch writes its partial
aggregates per station and hour under its batch id, and the report adds the
partials up. Messages that do not parse go to a quarantine. No record is
dropped for lateness and no state store grows with the stream; a restart
replays an unfinished batch into the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alarmlens.functions.time import add_seconds, duration_seconds, window_start
from alarmlens.schema import ALARM_MESSAGES_SCHEMA, SENSOR_GRID_VOLTAGE, THRESHOLD_PLACEHOLDER
from alarmlens.session import work_dir
from alarmlens.sources.messages import not_ok, with_parsed
from alarmlens.sources.tables import spread
from alarmlens.streaming.batches import read_batches, run_available, table_stream, write_batch

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("above_count", T.LongType()),
        T.StructField("above_sum", T.DoubleType()),
        T.StructField("below_count", T.LongType()),
        T.StructField("below_sum", T.DoubleType()),
    ]
)


def breach_partials(parsed: DataFrame, size: str | int = "1 hour") -> DataFrame:
    """Per window and station: counts and sums of readings above and below threshold."""
    secs = duration_seconds(size)
    readings = parsed.where(
        (F.col("status") == "ok")
        & (F.col("datapoint_id") == SENSOR_GRID_VOLTAGE)
        & (F.col("value_threshold") != THRESHOLD_PLACEHOLDER)
    )
    above = F.col("value") > F.col("value_threshold")
    below = F.col("value") < F.col("value_threshold")
    return readings.groupBy(window_start("event_time", secs).alias("window_start"), "station_id").agg(
        F.count_if(above).alias("above_count"),
        F.sum(F.when(above, F.col("value"))).alias("above_sum"),
        F.count_if(below).alias("below_count"),
        F.sum(F.when(below, F.col("value"))).alias("below_sum"),
    )


def merge_partials(partials: DataFrame, size: str | int = "1 hour") -> DataFrame:
    """Add up partial aggregates into the report."""
    secs = duration_seconds(size)
    total = partials.groupBy("window_start", "station_id").agg(
        F.sum("above_count").alias("above_count"),
        F.sum("above_sum").alias("_as"),
        F.sum("below_count").alias("below_count"),
        F.sum("below_sum").alias("_bs"),
    )
    return total.select(
        "window_start",
        add_seconds("window_start", secs).alias("window_end"),
        "station_id",
        "above_count",
        F.when(F.col("above_count") > 0, F.col("_as") / F.col("above_count")).alias("above_avg"),
        "below_count",
        F.when(F.col("below_count") > 0, F.col("_bs") / F.col("below_count")).alias("below_avg"),
    )


def run_breach_stream(messages: DataFrame, output_dir: str, checkpoint: str | None = None) -> str:
    """Write partial breach aggregates of the messages available now, and return their folder.

    Messages that are malformed or have no event time go unchanged, with the
    reason, to ``quarantine`` under ``output_dir``.
    """
    out = output_dir.rstrip("/")
    partials = f"{out}/partials"

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed(spread(batch, "msg_offset")).persist()
        try:
            write_batch(breach_partials(parsed), partials, batch_id)
            write_batch(not_ok(parsed), f"{out}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    run_available(messages, checkpoint or f"{out}/checkpoint", batch_fn=each)
    return partials


def breach_report(spark: SparkSession, partials_dir: str) -> DataFrame:
    """The hourly breach report from the stored partials."""
    return merge_partials(read_batches(spark, partials_dir, PARTIAL_SCHEMA))


def breach_avg_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly grid-voltage breach counts and averages over the message stream."""
    out = work_dir(spark, "breach-stream")
    partials = run_breach_stream(table_stream(spark, data_dir, "alarm_messages", ALARM_MESSAGES_SCHEMA), out)
    return breach_report(spark, partials)
