"""Unusual routing keys and event times, made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from alarmlens.functions.time import parse_event_time
from alarmlens.operators.routing import route_alarms


def test_a_time_too_large_is_null(spark):
    df = spark.createDataFrame([("1549929600000000000",), ("1549929600000",), ("99999999999999999999",)], "t string")
    seen = [r[0] for r in df.select(F.unix_seconds(parse_event_time("t"))).collect()]
    assert seen == [None, int(dt.datetime(2019, 2, 12, tzinfo=dt.timezone.utc).timestamp()), None]


def test_signed_keys_route_with_few_and_many_bindings(spark):
    records = spark.createDataFrame([(1, -5), (303, 7), (1, 121), (1, 8)], "alarm_id int, datapoint_id int")
    bound = [("-5", "a"), ("303", "b"), ("0121", "c")]
    for more in (0, 1500):
        table = spark.createDataFrame(bound + [(str(10_000 + k), "x") for k in range(more)], "routing_key string, route string")
        assert sorted(r.route for r in route_alarms(records, table).collect()) == ["a", "b"]
