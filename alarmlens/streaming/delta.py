"""Streaming form of the delta trigger.

State per key and window is the anchor value and the number of records seen.
Each micro-batch folds its records per key and window in offset order, seeded
with the anchors of earlier batches, so the firings are those of one pass over
the whole stream, whatever the split. The anchors are kept in a store by day.
A batch reads and rewrites only the days that its records fall in. Windows that
have expired thus cost nothing, but a record that comes weeks late still finds
its anchor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alarmlens.functions.time import duration_seconds, window_start
from alarmlens.operators.triggers import delta_fold, firings_of
from alarmlens.schema import ALARM_MESSAGES_SCHEMA, KEY_COLUMNS, WINDOW_SIZE
from alarmlens.session import work_dir
from alarmlens.sources.messages import with_parsed
from alarmlens.sources.tables import spread
from alarmlens.streaming.batches import read_batches, run_available, table_stream, write_batch
from alarmlens.streaming.store import MergedStore, day_text

FIRING_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("datapoint_id", T.IntegerType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("alarm_id", T.IntegerType()),
        T.StructField("alarm_count", T.LongType()),
        T.StructField("trigger_seq", T.LongType()),
    ]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("datapoint_id", T.IntegerType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("alarm_id", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("anchor", T.DoubleType()),
        T.StructField("seen", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


def anchor_store(output_dir: str) -> MergedStore:
    """The last anchor and count of every key and window, in days of the windows."""
    return MergedStore(f"{output_dir}/anchors", STATE_SCHEMA, (*KEY_COLUMNS, "window_start"), ("batch",), "window_start")


def delta_batch(
    batch: DataFrame,
    batch_id: int,
    output_dir: str,
    threshold: float = 50.0,
    size: str | int = WINDOW_SIZE,
) -> None:
    """Fold one micro-batch of raw messages and write firings and anchors."""
    spark = batch.sparkSession
    ok = with_parsed(spread(batch, "msg_offset")).where(F.col("status") == "ok").persist()
    store = anchor_store(output_dir.rstrip("/"))
    try:
        starts = ok.select(window_start("event_time", duration_seconds(size)).alias("start"))
        days = [row.day for row in starts.select(day_text("start").alias("day")).distinct().collect()]
        anchors = store.read(spark, days, before=batch_id)
        folded = delta_fold(ok, threshold, size, order_col="msg_offset", initial=anchors).persist()
        try:
            write_batch(firings_of(folded, size).select(*FIRING_SCHEMA.names), f"{output_dir.rstrip('/')}/firings", batch_id)
            store.merge(folded.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)
        finally:
            folded.unpersist()
    finally:
        ok.unpersist()


def run_delta_stream(messages: DataFrame, output_dir: str, checkpoint: str | None = None, **options) -> str:
    """Write the firings of the messages available now; call again to resume."""
    out = output_dir.rstrip("/")
    run_available(
        messages,
        checkpoint or f"{out}/checkpoint",
        batch_fn=lambda b, i: delta_batch(b, i, out, **options),
    )
    return f"{out}/firings"


def delta_firings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta-trigger firings over the message stream, threshold 50."""
    out = work_dir(spark, "delta-stream")
    firings = run_delta_stream(table_stream(spark, data_dir, "alarm_messages", ALARM_MESSAGES_SCHEMA), out)
    return read_batches(spark, firings, FIRING_SCHEMA).select(*FIRING_SCHEMA.names)
