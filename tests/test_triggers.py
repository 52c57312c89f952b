"""The delta trigger against its rule, by hand and against a model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from alarmlens.operators.triggers import delta_firings
from alarmlens.plans import replay
from tests.models import delta_model

SCHEMA = "arrival_seq long, event_time timestamp, value double, datapoint_id int, station_id long, alarm_id int"


def test_anchor_rule_by_hand(spark):
    t = dt.datetime(2019, 2, 1, 10, 1)
    rows = [(i + 1, t, float(v), 1, 1, 303) for i, v in enumerate([10, 13, 16, 21, 22, 10])]
    got = sorted((r["trigger_seq"], r["alarm_count"]) for r in delta_firings(spark.createDataFrame(rows, SCHEMA), 5).collect())
    assert got == [(3, 3), (5, 5), (6, 6)]


def test_matches_model_on_table(spark, sf_mid):
    records = spark.read.parquet(f"{sf_mid}/alarm_records.parquet").where(F.col("event_time").isNotNull())
    keyed = records.select(
        "datapoint_id", "station_id", "alarm_id",
        (F.floor(F.unix_seconds("event_time") / 600) * 600).alias("w"), "arrival_seq", "value",
    ).collect()
    groups = {}
    for r in keyed:
        groups.setdefault((r["datapoint_id"], r["station_id"], r["alarm_id"], r["w"]), []).append(
            (r["arrival_seq"], r["value"])
        )
    want = sorted(
        (k[0], k[1], k[2], k[3], cnt, seq) for k, rows in groups.items() for seq, cnt in delta_model(rows, 50.0)
    )
    got = sorted(
        (r["datapoint_id"], r["station_id"], r["alarm_id"], int(r["window_start"].timestamp()), r["alarm_count"], r["trigger_seq"])
        for r in replay.delta_firings(spark, sf_mid).collect()
    )
    assert got == want and len(got) > 0


def test_matches_recursive_sql(spark, sf_mid, odd_dir):
    from tests.oracle import assert_same_rows

    for d in (sf_mid, odd_dir):
        assert assert_same_rows(replay.delta_firings(spark, d), d, replay.DELTA_FIRINGS_SQL) > 0


def test_many_firings_of_one_key(spark):
    """A window with many firings is folded in parts; results equal the model."""
    t = dt.datetime(2019, 2, 1, 10, 1)
    rows = [(i, t, float((i * i) % 301), 1, 1, 303) for i in range(30_000)]
    got = sorted((r["trigger_seq"], r["alarm_count"]) for r in delta_firings(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == delta_model([(row[0], row[2]) for row in rows], 50.0) and len(got) > 10_000
