"""Alerts of failing equipment against a walk through the messages."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from alarmlens.operators.lateness import with_status
from alarmlens.operators.routing import default_bindings, route_alarms
from alarmlens.schema import ALARM_MESSAGES_SCHEMA
from alarmlens.sources.messages import read_alarm_stream
from alarmlens.streaming import failures

HOUR = dt.timedelta(hours=1)


def _walk(messages) -> set[tuple]:
    """Alerts of (offset, typed fields) in offset order, each set of failures counted anew."""
    seen, times, alerts, found = set(), defaultdict(list), defaultdict(list), set()
    for offset, fields in sorted(messages):
        if fields in seen:
            continue
        seen.add(fields)
        unit, at = fields[:2], fields[3]
        times[unit].append(at)
        near = [t for t in times[unit] if abs(t - at) < HOUR]
        most = max(sum(begin <= t < begin + HOUR for t in near) for begin in near if begin <= at)
        if most >= 5 and all(abs(t - at) >= HOUR for t in alerts[unit]):
            alerts[unit].append(at)
            found.add((offset, *unit, at, most))
    return found


def test_alerts_do_not_depend_on_the_batches(spark, scratch_dir):
    """Made-up failures of two units over two days, far out of order, with repeats and equal times."""
    pick, start, rows = random.Random(6), dt.datetime(2020, 3, 1, 12), []
    for offset in range(900):
        at = start + dt.timedelta(seconds=pick.choice((60, 600)) * pick.randrange(200))
        rows.append((offset, pick.randrange(2), 7, 303, at, float(pick.randrange(3)), 0.0, True, pick.choice(("on_time", "late_ok", "too_late"))))
    df = spark.createDataFrame(rows, "msg_offset long, station_id long, datapoint_id int, alarm_id int, event_time timestamp, value double, value_threshold double, is_active boolean, status string")
    want = _walk([(r[0], r[1:8]) for r in rows if r[8] != "too_late"])
    assert len(want) > 20
    for name, ends in (("one", [900]), ("four", [200, 210, 600, 900])):
        out, begin = os.path.join(scratch_dir, name), 0
        for batch, end in enumerate(ends):
            part = df.where(F.col("msg_offset").between(begin, end - 1))
            failures.alert_batch(part, batch, out)
            begin = end
        # The last batch once more, as after a stop.
        failures.alert_batch(part, batch, out)
        assert {tuple(r) for r in failures.stored_alerts(spark, out).collect()} == want


def test_the_service_alerts_from_raw_messages(spark, scratch_dir):
    """Made-up messages: one unit fails six times within an hour, the second time twice the same."""
    src, start = os.path.join(scratch_dir, "messages"), dt.datetime(2020, 3, 1, 12)
    payload = '{"stationId":1,"dataPointId":7,"alarmId":303,"eventTime":"2020-03-01 12:%02d:00 UTC","value":5}'
    rows = [(offset, "303", payload % minute, start) for offset, minute in enumerate((0, 1, 1, 2, 3, 4, 5))]
    spark.createDataFrame(rows, ALARM_MESSAGES_SCHEMA).write.parquet(src)
    failures.run_failure_alerts(read_alarm_stream(spark, src), default_bindings(spark), os.path.join(scratch_dir, "out"))
    got = failures.stored_alerts(spark, os.path.join(scratch_dir, "out")).collect()
    assert [tuple(r) for r in got] == [(5, 1, 7, start + dt.timedelta(minutes=4), 5)]
