"""Landing the raw alarm message stream as a typed table.

Messages that parse with an event time become typed rows keyed by their
offset; all others go unchanged to a quarantine with the reason. Each
micro-batch writes both outputs under its batch id, so a restart from the
checkpoint replays an unfinished batch into the same folders and every offset
lands exactly once. Redelivered messages keep their own offsets and stay as
separate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alarmlens.schema import ALARM_MESSAGES_SCHEMA, ALARM_SCHEMA
from alarmlens.session import work_dir
from alarmlens.sources.messages import TYPED_COLUMNS, not_ok, with_parsed
from alarmlens.sources.tables import spread
from alarmlens.streaming.batches import read_batches, run_available, table_stream, write_batch
from alarmlens.streaming.counts import QUARANTINE_SCHEMA

TYPED_SCHEMA = T.StructType([T.StructField("msg_offset", T.LongType())] + list(ALARM_SCHEMA.fields))


def ingest_batch(batch: DataFrame, batch_id: int, output_dir: str) -> None:
    """Write one micro-batch's typed rows and quarantined messages."""
    parsed = with_parsed(spread(batch, "msg_offset")).persist()
    try:
        write_batch(parsed.where(F.col("status") == "ok").select(*TYPED_COLUMNS), f"{output_dir}/typed", batch_id)
        write_batch(not_ok(parsed), f"{output_dir}/quarantine", batch_id)
    finally:
        parsed.unpersist()


def run_ingest(messages: DataFrame, output_dir: str, checkpoint: str | None = None) -> str:
    """Ingest the messages available now; call again to resume."""
    out = output_dir.rstrip("/")
    run_available(messages, checkpoint or f"{out}/checkpoint", batch_fn=lambda b, i: ingest_batch(b, i, out))
    return out


def typed_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The landed typed alarm table, one row per offset."""
    return read_batches(spark, f"{output_dir.rstrip('/')}/typed", TYPED_SCHEMA).select(*TYPED_COLUMNS)


def quarantine_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The quarantined messages with their reasons."""
    return read_batches(spark, f"{output_dir.rstrip('/')}/quarantine", QUARANTINE_SCHEMA).select(
        *QUARANTINE_SCHEMA.names
    )


def alarm_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the message stream as a typed alarm table, quarantining bad messages."""
    out = work_dir(spark, "message-ingest")
    run_ingest(table_stream(spark, data_dir, "alarm_messages", ALARM_MESSAGES_SCHEMA), out)
    return typed_table(spark, out)
