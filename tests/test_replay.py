"""Replay jobs over the alarm tables: reference SQL, models and identities."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from alarmlens.plans import replay
from tests.models import statuses_model, top_n_fast_model
from tests.oracle import assert_same_rows

CASES = [
    (replay.bounded_watermark, replay.BOUNDED_WATERMARK_SQL),
    (replay.last_n_watermark_last_n, replay.LAST_N_WATERMARK_LAST_N_SQL),
    (replay.assign_event_time, replay.ASSIGN_EVENT_TIME_SQL),
    (replay.equipment_failed_count_last_n, replay.EQUIPMENT_FAILED_COUNT_LAST_N_SQL),
    (replay.processing_time_count, replay.PROCESSING_TIME_COUNT_SQL),
    (replay.ingestion_time_count, replay.INGESTION_TIME_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, data_dir), data_dir, sql) > 0


def _route_sequences(spark, data_dir):
    routed = replay.routed_records(spark, data_dir).where(F.col("event_time").isNotNull())
    rows = routed.select("route", "arrival_seq", F.unix_seconds("event_time").alias("t"), "watermark_n").collect()
    seqs = {}
    for r in sorted(rows, key=lambda r: r["arrival_seq"]):
        seqs.setdefault(r["route"], []).append((r["arrival_seq"], r["t"], r["watermark_n"]))
    return seqs


def test_top_n_and_statuses_match_model(spark, sf_mid):
    seqs = _route_sequences(spark, sf_mid)
    got_wm = {r["arrival_seq"]: r["watermark"] for r in replay.last_n_watermark_top_n(spark, sf_mid).collect()}
    got_st = {r["arrival_seq"]: r["status"] for r in replay.record_lateness_status(spark, sf_mid).collect()}
    for route, items in seqs.items():
        times = [t for _, t, _ in items]
        want = top_n_fast_model(times, items[0][2])
        assert [int(got_wm[s].timestamp()) for s, _, _ in items] == want, route
        assert [got_st[s] for s, _, _ in items] == statuses_model(times, want, 600, 900), route


def test_replay_totals_add_up(spark, sf_mid):
    counts = replay.late_data_replay(spark, sf_mid).agg(F.sum("alarm_count")).first()[0]
    late = replay.late_events(spark, sf_mid).count()
    routed = replay.routed_records(spark, sf_mid)
    no_time = routed.where(F.col("event_time").isNull()).count()
    assert counts + late + no_time == routed.count()
    stats = replay.late_event_stats(spark, sf_mid)
    bad = stats.where(F.col("seen") != F.col("on_time") + F.col("late_ok") + F.col("too_late") + F.col("no_time"))
    assert bad.count() == 0
    assert stats.agg(F.sum("too_late")).first()[0] == late


def test_firings_end_with_final_counts(spark, sf_mid):
    fired = replay.window_firings(spark, sf_mid)
    last = fired.groupBy("route", "window_start", "datapoint_id", "station_id", "alarm_id").agg(
        F.max("alarm_count").alias("alarm_count")
    )
    final = replay.late_data_replay(spark, sf_mid).select(*last.columns)
    assert last.exceptAll(final).count() == 0 and final.exceptAll(last).count() == 0


def test_run_late_data_replay_writes_outputs(spark, sf_small, scratch_dir):
    from alarmlens.sources import tables

    paths = replay.run_late_data_replay(
        tables.alarm_records(spark, sf_small), tables.bindings(spark, sf_small), os.path.join(scratch_dir, "out")
    )
    counts = spark.read.parquet(paths["counts"])
    assert counts.exceptAll(replay.late_data_replay(spark, sf_small)).count() == 0
    late = spark.read.parquet(paths["late"])
    assert late.count() == replay.late_events(spark, sf_small).count()
    assert spark.read.parquet(paths["firings"]).count() > 0


def test_firings_match_model_on_table(spark, sf_mid):
    from tests.models import firings_fast_model

    routed = replay.routed_records(spark, sf_mid).where(F.col("event_time").isNotNull())
    rows = routed.select(
        "route", "arrival_seq", F.unix_seconds("event_time").alias("t"), "watermark_n",
        "datapoint_id", "station_id", "alarm_id",
    ).collect()
    want = []
    for route in {r["route"] for r in rows}:
        items = sorted((r for r in rows if r["route"] == route), key=lambda r: r["arrival_seq"])
        times = [r["t"] for r in items]
        keys = [(r["datapoint_id"], r["station_id"], r["alarm_id"]) for r in items]
        wms = top_n_fast_model(times, items[0]["watermark_n"])
        sts = statuses_model(times, wms, 600, 900)
        for key, start, count, trig in firings_fast_model([r["arrival_seq"] for r in items], times, keys, wms, sts, 600):
            want.append((route, *key, start, count, trig))
    got = [
        (r["route"], r["datapoint_id"], r["station_id"], r["alarm_id"], int(r["window_start"].timestamp()),
         r["alarm_count"], r["trigger_seq"])
        for r in replay.window_firings(spark, sf_mid).collect()
    ]
    assert sorted(got, key=str) == sorted(want, key=str)
