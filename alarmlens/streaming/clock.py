"""Jobs on windows of the wall clock: each message counts in the window in which it is processed.

A window closes when the clock passes its end, also if no more messages come.
For that, a running job reads a second stream of ticks beside its messages, so
that every trigger has a micro-batch. Open windows are kept between batches as
a small table. A stopped job leaves its current window open; the next run
closes it, or goes on with it if it is still current.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from alarmlens.functions.time import add_seconds, duration_seconds
from alarmlens.operators.routing import route_alarms
from alarmlens.operators.triggers import delta_fold, firings_of
from alarmlens.schema import KEY_COLUMNS, ROUTED_RESULT_COLUMNS, WINDOW_SIZE
from alarmlens.sources.messages import with_parsed
from alarmlens.sources.tables import spread
from alarmlens.streaming.batches import latest_state, read_batches, read_state, run_available, start_stream, write_batch, write_state
from alarmlens.streaming.counts import OPEN_STATE_SCHEMA
from alarmlens.streaming.delta import FIRING_SCHEMA

TICK = "tick"
QUARANTINE_SCHEMA = T.StructType().add("payload", "string").add("seen_at", "timestamp")
CLOSING_SCHEMA = T.StructType([*FIRING_SCHEMA.fields, T.StructField("closing", T.BooleanType())])
ANCHOR_SCHEMA = T.StructType([f for f in OPEN_STATE_SCHEMA.fields if f.name not in ("route", "window_end", "alarm_count")])
ANCHOR_SCHEMA = ANCHOR_SCHEMA.add("anchor", "double").add("seen", "long")

Clock = Callable[[], float]


def with_ticks(messages: DataFrame) -> DataFrame:
    """Messages with a tick every second, so that micro-batches run without messages too."""
    ticks = messages.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in messages.schema.fields]
    return messages.withColumn(TICK, F.lit(False)).union(ticks.select(*empty, F.lit(True)))


def _messages(batch: DataFrame) -> DataFrame:
    return batch.where(~F.col(TICK)).drop(TICK) if TICK in batch.columns else batch


def _instant(seconds: float) -> Column:
    return F.timestamp_micros(F.lit(int(seconds * 1_000_000)))


def count_batch(
    batch: DataFrame,
    batch_id: int,
    bindings: DataFrame,
    output_dir: str,
    routes: Sequence[str] | None = None,
    size: str | int = WINDOW_SIZE,
    clock: Clock = time.time,
) -> None:
    """Add one micro-batch of messages (``payload``) to the current window and emit the windows that are over."""
    spark, now, secs = batch.sparkSession, clock(), duration_seconds(size)
    parsed = with_parsed(spread(_messages(batch).select("payload"))).persist()
    try:
        bad = parsed.where(F.col("status") == "malformed")
        write_batch(bad.select("payload", _instant(now).alias("seen_at")), f"{output_dir}/quarantine", batch_id)
        routed = route_alarms(parsed.where(F.col("status") != "malformed"), bindings)
        if routes:
            routed = routed.where(F.col("route").isin(*routes))
        start = _instant(now - now % secs)
        new = routed.groupBy("route", *KEY_COLUMNS).agg(F.count("*").alias("alarm_count"))
        new = new.select("route", start.alias("window_start"), add_seconds(start, secs).alias("window_end"), *KEY_COLUMNS, "alarm_count")
        known = read_state(spark, f"{output_dir}/open", batch_id - 1, OPEN_STATE_SCHEMA)
        group = [name for name in OPEN_STATE_SCHEMA.names if name != "alarm_count"]
        counts = known.unionByName(new).groupBy(*group).agg(F.sum("alarm_count").alias("alarm_count")).persist()
        try:
            over = F.col("window_end") <= _instant(now)
            write_batch(counts.where(over), f"{output_dir}/results", batch_id)
            write_state(counts.where(~over), f"{output_dir}/open", batch_id)
        finally:
            counts.unpersist()
    finally:
        parsed.unpersist()


def start_counts(messages: DataFrame, bindings: DataFrame, output_dir: str, every: str = "10 seconds", **options) -> StreamingQuery:
    """Count messages by the clock until the returned query is stopped. Starting again resumes."""
    out = output_dir.rstrip("/")
    return start_stream(with_ticks(messages), f"{out}/checkpoint", lambda b, i: count_batch(b, i, bindings, out, **options), every)


def window_counts(spark: SparkSession, output_dir: str, with_open: bool = True) -> DataFrame:
    """Final counts of all windows that are over, and the counts so far of those still open."""
    closed = read_batches(spark, f"{output_dir}/results", OPEN_STATE_SCHEMA).select(*ROUTED_RESULT_COLUMNS)
    return closed.unionByName(latest_state(spark, f"{output_dir}/open", OPEN_STATE_SCHEMA)) if with_open else closed


def delta_batch(
    batch: DataFrame,
    batch_id: int,
    output_dir: str,
    threshold: float = 50.0,
    size: str | int = WINDOW_SIZE,
    clock: Clock = time.time,
) -> None:
    """Fire early where a value jumps, and once more for every key and window that is over.

    Takes messages in offset order; those without an event time count too.
    """
    spark, now, secs = batch.sparkSession, clock(), duration_seconds(size)
    usable = with_parsed(spread(_messages(batch), "msg_offset")).where(F.col("status") != "malformed")
    known = read_state(spark, f"{output_dir}/anchors", batch_id - 1, ANCHOR_SCHEMA)
    timed = usable.withColumn("clock", _instant(now))
    folded = delta_fold(timed, threshold, size, order_col="msg_offset", time_col="clock", initial=known).persist()
    try:
        early = firings_of(folded, size).withColumn("closing", F.lit(False))
        windows = known.join(folded, [*KEY_COLUMNS, "window_start"], "left_anti").unionByName(folded.drop("fires"))
        end = add_seconds("window_start", secs)
        over = windows.where(end <= _instant(now)).withColumns(
            {"window_end": end, "alarm_count": F.col("seen"), "trigger_seq": F.lit(None).cast("long"), "closing": F.lit(True)}
        )
        write_batch(early.unionByName(over.select(*early.columns)).select(*CLOSING_SCHEMA.names), f"{output_dir}/firings", batch_id)
        write_state(windows.where(end > _instant(now)).select(*ANCHOR_SCHEMA.names), f"{output_dir}/anchors", batch_id)
    finally:
        folded.unpersist()


def start_delta(messages: DataFrame, output_dir: str, every: str = "10 seconds", **options) -> StreamingQuery:
    """Run the delta trigger by the clock until the returned query is stopped. Starting again resumes."""
    out = output_dir.rstrip("/")
    return start_stream(with_ticks(messages), f"{out}/checkpoint", lambda b, i: delta_batch(b, i, out, **options), every)


def run_counts(messages: DataFrame, bindings: DataFrame, output_dir: str, **options) -> None:
    """Count the messages available now, then stop. The current window stays open for the next run."""
    out = output_dir.rstrip("/")
    run_available(messages, f"{out}/checkpoint", batch_fn=lambda b, i: count_batch(b, i, bindings, out, **options))
