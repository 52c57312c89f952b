"""Alarm message sources: raw JSON messages as a table or a stream, parsed
into typed records, with bad messages split off to a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlens.functions.json import parse_alarm_frame
from alarmlens.schema import ALARM_COLUMNS, ALARM_MESSAGES_SCHEMA

TYPED_COLUMNS = ("msg_offset", *ALARM_COLUMNS)


def read_alarm_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema=ALARM_MESSAGES_SCHEMA,
    **options: str,
) -> DataFrame:
    """Unbounded source of alarm messages from files landing under ``path``.

    The schema is fixed, never inferred. Options pass through to the file
    source (for example ``maxFilesPerTrigger`` or ``pathGlobFilter``).
    """
    reader = spark.readStream.format(fmt).schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def with_parsed(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Messages with their parse ``status`` and typed alarm columns added."""
    return parse_alarm_frame(messages, payload_col)


def parsed_messages(messages: DataFrame) -> DataFrame:
    """One typed record with a parse status per message, keyed by offset."""
    return with_parsed(messages).select("msg_offset", "status", *ALARM_COLUMNS)


def ok_records(messages: DataFrame) -> DataFrame:
    """Typed records of the messages that parsed with an event time."""
    return with_parsed(messages).where(F.col("status") == "ok")


def not_ok(parsed: DataFrame) -> DataFrame:
    """The parsed messages that cannot become alarm records, unchanged, with a reason."""
    return parsed.where(F.col("status") != "ok").select(
        "msg_offset", "payload", "published_at", F.col("status").alias("reason")
    )


def quarantined(messages: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Messages that cannot become alarm records, unchanged, with a reason.

    ``on_error="fail"`` makes the job fail on the first such message instead.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    parsed = with_parsed(messages)
    bad = parsed.where(F.col("status") != "ok")
    if on_error == "fail":
        bad = bad.withColumn(
            "status",
            F.raise_error(F.concat(F.lit("bad alarm message at offset "), F.col("msg_offset").cast("string"))),
        )
    return bad.select("msg_offset", "payload", "published_at", F.col("status").alias("reason"))


def check_no_bad_messages(messages: DataFrame) -> DataFrame:
    """Typed ok records; the job fails on the first message that is not ok."""
    parsed = with_parsed(messages)
    failure = F.raise_error(F.concat(F.lit("bad alarm message at offset "), F.col("msg_offset").cast("string")))
    # The check sits in the filter so that every row is tested.
    return parsed.where(F.when(F.col("status") != "ok", failure.isNull()).otherwise(F.lit(True)))
