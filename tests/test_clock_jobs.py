"""Jobs on the wall clock and plain text messages: totals, closing without input, stops and restarts."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from alarmlens.functions.json import parse_alarm_json
from alarmlens.operators.routing import route_alarms
from alarmlens.operators.triggers import delta_firings_on_close
from alarmlens.plans import replay
from alarmlens.sources import tables
from alarmlens.sources.messages import read_alarm_stream, with_parsed
from alarmlens.streaming import clock
from tests.oracle import assert_same_rows

PAYLOADS = [  # made up for the test
    '{"stationId":1,"dataPointId":121,"alarmId":301,"eventTime":null,"value":1}',
    '{"stationId":1,"dataPointId":121,"alarmId":301,"value":90}',
    '{"stationId":2,"dataPointId":5,"alarmId":303,"eventTime":"2019-02-01 00:00:00 UTC","value":5}',
    '{"stationId":2,"dataPointId":5,"alarmId":1}',
    "broken",
]


def _land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f".{name}"), "w", encoding="utf-8", newline="") as file:
        file.writelines(f"{line}\n" for line in lines)
    os.rename(os.path.join(folder, f".{name}"), os.path.join(folder, name))


def _table_texts(data_dir):
    """Payloads of the stored messages in offset order, without line breaks."""
    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(data_dir, "alarm_messages.parquet")).sort_by("msg_offset")
    return [" ".join((text or "").split("\n")) for text in rows.column("payload").to_pylist()]


def _wait(done, seconds=90):
    end = time.time() + seconds
    while time.time() < end:
        if done():
            return True
        time.sleep(0.5)
    return False


def _closed_total(spark, out):
    return clock.window_counts(spark, out, with_open=False).agg(F.sum("alarm_count")).first()[0]


def test_closing_delta_firings_match_sql(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        assert assert_same_rows(replay.delta_firings_on_close(spark, folder), folder, replay.DELTA_FIRINGS_ON_CLOSE_SQL) > 0


def test_running_delta_job_closes_an_idle_key(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    stream = read_alarm_stream(spark, sf_small, pathGlobFilter="alarm_messages.parquet")
    query = clock.start_delta(stream, out, every="1 second", size=2)
    usable = with_parsed(tables.alarm_messages(spark, sf_small)).where("status <> 'malformed'").count()

    def closed():
        if not os.path.exists(f"{out}/firings"):
            return 0
        return spark.read.schema(clock.CLOSING_SCHEMA).parquet(f"{out}/firings").where("closing").agg(F.sum("alarm_count")).first()[0]

    try:
        assert _wait(lambda: closed() == usable)
    finally:
        query.stop()
