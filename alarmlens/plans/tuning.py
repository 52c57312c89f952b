"""Choosing the settings of the counting streams by replays of stored alarms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlens.operators.lateness import emissions_by_batch, lateness_outcomes, with_status
from alarmlens.operators.prefix_scan import positions
from alarmlens.operators.routing import route_alarms
from alarmlens.plans.replay import _COUNT_COLUMNS, routed_records
from alarmlens.schema import KEY_COLUMNS
from alarmlens.sources import tables
from alarmlens.sources.messages import with_parsed


def lateness_sweep(
    spark: SparkSession, data_dir: str, sizes: tuple[int, ...] = (3, 5, 10), lateness_minutes: tuple[int, ...] = (15, 30, 60)
) -> DataFrame:
    """Records counted and dropped, and results emitted, for every watermark size and allowed lateness."""
    outcomes = lateness_outcomes(routed_records(spark, data_dir, _COUNT_COLUMNS), sizes, [60 * m for m in lateness_minutes])
    minutes = (F.col("lateness_seconds") / 60).cast("int").alias("lateness_minutes")
    return outcomes.select("route", "watermark_n", minutes, "counted", "too_late", "results", "emissions")


def with_batch(messages: DataFrame, batches: int) -> DataFrame:
    """Number consecutive parts of the messages, in offset order, as ``batch`` from 0.

    The parts' sizes differ by one at most, larger ones first.
    """
    placed = positions(messages.select("msg_offset"), "msg_offset")
    size, larger = divmod(messages.count(), batches)
    starts = [k * size + min(k, larger) for k in range(1, batches)]
    first = [row.msg_offset for row in placed.where(F.col("position").isin(starts)).select("msg_offset").collect()]
    # A part begins at each of these offsets.
    return messages.withColumn("batch", reduce(lambda total, at: total + (F.col("msg_offset") >= at).cast("int"), first, F.lit(0)))


def firings_by_batch_split(spark: SparkSession, data_dir: str, batches: int = 24) -> DataFrame:
    """What the counting stream emits after each micro-batch when the messages arrive in 24 files."""
    messages = with_batch(tables.alarm_messages(spark, data_dir).select("msg_offset", "payload"), batches)
    ok = with_parsed(messages).where("status = 'ok'").select("msg_offset", "batch", "event_time", *KEY_COLUMNS)
    routed = route_alarms(ok, tables.bindings(spark, data_dir), extra_columns=("watermark_n",))
    emitted = emissions_by_batch(with_status(routed, order_col="msg_offset"), batches)
    return emitted.select("batch", "route", "window_start", "window_end", *KEY_COLUMNS, "alarm_count")
