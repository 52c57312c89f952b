"""Alert once when a piece of equipment keeps failing.

The job counts the failures that the equipment route accepts. A failure raises
an alert if it completes a set of enough failures within an hour, unless an
alert of that equipment lies within an hour of it. Redelivered messages count
once. Failures and alerts are stored, and a batch reads those around its own
event times, so the alerts do not depend on how the stream is split.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from alarmlens.functions.time import add_seconds, duration_seconds
from alarmlens.operators.lateness import LATE_OK, ON_TIME
from alarmlens.schema import ALARM_COLUMNS, ALARM_EQUIPMENT_FAILED, ALARM_MESSAGES_SCHEMA, ALARM_SCHEMA, EQUIPMENT
from alarmlens.session import materialize, work_dir
from alarmlens.sources import tables
from alarmlens.streaming.batches import read_batches, run_available, start_stream, table_stream, write_batch
from alarmlens.streaming.counts import CountStreamLayout, batch_function
from alarmlens.streaming.store import MergedStore, day_text

_EQUIPMENT = ["station_id", "datapoint_id"]
_NEW, _KNOWN, _ALERT = 0, 1, 2
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("trigger_offset", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("datapoint_id", T.IntegerType()),
        T.StructField("alert_time", T.TimestampType()),
        T.StructField("failures", T.LongType()),
    ]
)
FAILURE_SCHEMA = T.StructType([*ALARM_SCHEMA.fields, T.StructField("msg_offset", T.LongType())])


def failure_store(output_dir: str) -> MergedStore:
    """Every failure once, by its fields, in days of its event time."""
    return MergedStore(f"{output_dir.rstrip('/')}/failures", FAILURE_SCHEMA, ALARM_COLUMNS, ("msg_offset",), "event_time")


def alerts_path(output_dir: str) -> str:
    """Folder of the alert channel, one part per micro-batch."""
    return f"{output_dir.rstrip('/')}/alerts"


def _triggers(at_least: int, within: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Decide in message order which new failures of one piece of equipment raise an alert."""

    def fold(rows: pd.DataFrame) -> pd.DataFrame:
        times, alerts = (sorted(rows.loc[rows["kind"] == kind, "at"].tolist()) for kind in (_KNOWN, _ALERT))
        new, raised = rows[rows["kind"] == _NEW].sort_values("msg_offset"), []
        for at, offset in zip(new["at"].tolist(), new["msg_offset"].tolist(), strict=True):
            insort(times, at)
            if bisect_right(alerts, at - within) < bisect_left(alerts, at + within):
                continue
            begins = range(bisect_right(times, at - within), bisect_right(times, at))
            if any(bisect_left(times, times[k] + within) - k >= at_least for k in begins):
                insort(alerts, at)
                raised.append(offset)
        return pd.DataFrame({"trigger_offset": raised}, dtype="int64")

    return fold


def _with_failures(raised: DataFrame, failures: DataFrame, within: int) -> DataFrame:
    """Alerts with the largest number of failures up to them, within the time and including theirs."""
    slot = F.floor(F.col("at") / within)
    own = failures.join(raised, F.col("msg_offset") == F.col("trigger_offset"))
    alerts = own.select(
        "trigger_offset", *_EQUIPMENT, F.col("event_time").alias("alert_time"), F.col("at").alias("alert_at"), F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")
    )
    near = (F.abs(F.col("at") - F.col("alert_at")) < within) & (F.col("msg_offset") <= F.col("trigger_offset"))
    around = alerts.join(failures.select(*_EQUIPMENT, "at", "msg_offset", slot.alias("slot")), [*_EQUIPMENT, "slot"]).where(near)
    alert = ["trigger_offset", *_EQUIPMENT, "alert_time"]
    times = around.groupBy(*alert, "alert_at", "at").agg(F.count("*").alias("n"))
    trailing = F.sum("n").over(Window.partitionBy("trigger_offset").orderBy("at").rangeBetween(1 - within, 0))
    return times.withColumn("n", trailing).where("at >= alert_at").groupBy(*alert).agg(F.max("n").alias("failures"))


def alert_batch(statused: DataFrame, batch_id: int, output_dir: str, at_least: int = 5, within: str | int = "1 hour") -> None:
    """Write the alerts that one micro-batch of messages with lateness status raises.

    Of failures at the same time, the first ``at_least`` decide about an alert.
    The step that takes one piece of equipment as a whole thus sees a number
    of rows that its hours bound, however often it reports.
    """
    spark, seconds, store = statused.sparkSession, duration_seconds(within), failure_store(output_dir)
    accepted = statused.where(F.col("status").isin(ON_TIME, LATE_OK) & (F.col("alarm_id") == ALARM_EQUIPMENT_FAILED))
    new = materialize(accepted.groupBy(*ALARM_COLUMNS).agg(F.min("msg_offset").alias("msg_offset")))
    around = F.explode(F.array(*[day_text(add_seconds("event_time", shift)) for shift in (-seconds, 0, seconds)]))
    days = [row.day for row in new.select(around.alias("day")).distinct().collect()]
    known = store.read(spark, days, before=batch_id)
    new = materialize(new.join(known.select(*ALARM_COLUMNS), list(ALARM_COLUMNS), "left_anti").select(*FAILURE_SCHEMA.names))

    touched, at = new.select(*_EQUIPMENT).distinct(), F.unix_micros("event_time").alias("at")
    columns = [*_EQUIPMENT, "event_time", at, "msg_offset"]
    failures = new.select(*columns, F.lit(_NEW).alias("kind"))
    failures = materialize(failures.union(known.join(touched, _EQUIPMENT, "left_semi").select(*columns, F.lit(_KNOWN))))
    earlier = read_batches(spark, alerts_path(output_dir), ALERT_SCHEMA).where(F.col("batch_id") < batch_id)
    earlier = earlier.where(day_text("alert_time").isin(days)).join(touched, _EQUIPMENT, "left_semi")
    same_time = Window.partitionBy(*_EQUIPMENT, "at").orderBy("msg_offset")
    first = failures.withColumn("place", F.row_number().over(same_time)).where(F.col("place") <= at_least)
    fold_columns = [*_EQUIPMENT, "at", "msg_offset", "kind"]
    rows = first.select(*fold_columns).union(
        earlier.select(*_EQUIPMENT, F.unix_micros("alert_time"), "trigger_offset", F.lit(_ALERT))
    )
    raised = rows.groupBy(*_EQUIPMENT).applyInPandas(_triggers(at_least, seconds * 1_000_000), "trigger_offset long")
    alerts = _with_failures(materialize(raised), failures, seconds * 1_000_000)
    write_batch(alerts.select(*ALERT_SCHEMA.names), alerts_path(output_dir), batch_id)
    store.merge(new, batch_id)


def _service(messages: DataFrame, bindings: DataFrame, output_dir: str, options: dict) -> Callable[[DataFrame, int], None]:
    layout = CountStreamLayout(output_dir)
    count = batch_function(messages, bindings, layout, (EQUIPMENT.route,), {"keep": ALARM_COLUMNS})

    def each(batch: DataFrame, batch_id: int) -> None:
        count(batch, batch_id)
        alert_batch(batch.sparkSession.read.parquet(layout.statuses(batch_id)), batch_id, output_dir, **options)

    return each


def run_failure_alerts(messages: DataFrame, bindings: DataFrame, output_dir: str, **options) -> None:
    """Alert on the messages available now, then stop; call again to resume.

    Too-late messages go to the late output and broken ones to the quarantine,
    as in the counting job.
    """
    run_available(messages, CountStreamLayout(output_dir).checkpoint, batch_fn=_service(messages, bindings, output_dir, options))


def start_failure_alerts(messages: DataFrame, bindings: DataFrame, output_dir: str, every: str = "10 seconds", **options) -> StreamingQuery:
    """Alert until the returned query is stopped. Starting again resumes."""
    return start_stream(messages, CountStreamLayout(output_dir).checkpoint, _service(messages, bindings, output_dir, options), every)


def stored_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """All alerts sent so far."""
    return read_batches(spark, alerts_path(output_dir), ALERT_SCHEMA).select(*ALERT_SCHEMA.names)


def failure_alert_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job over the stored messages and list its alerts."""
    out = work_dir(spark, "failure-alerts")
    run_failure_alerts(table_stream(spark, data_dir, "alarm_messages", ALARM_MESSAGES_SCHEMA), tables.bindings(spark, data_dir), out)
    return stored_alerts(spark, out)
