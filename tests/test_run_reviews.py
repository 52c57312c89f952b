"""Reviews of a run: settings, emissions per batch, late corrections, audits and the context of alerts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alarmlens.operators.lateness import with_status, window_firings
from alarmlens.operators.prefix_scan import BUCKET, plan_buckets, positions, with_bucket
from alarmlens.operators.routing import route_alarms
from alarmlens.plans import alerts, corrections, counts, replay, results, tuning
from alarmlens.schema import KEY_COLUMNS
from tests.oracle import assert_same_rows


def test_sweep_equals_separate_replays(spark, sf_small):
    got = {(r.route, r.watermark_n, r.lateness_minutes): tuple(r)[3:] for r in tuning.lateness_sweep(spark, sf_small).collect()}
    assert len(got) == 27
    routed = replay.routed_records(spark, sf_small).drop("watermark_n")
    for n, minutes in ((3, 15), (5, 60), (10, 30)):
        st = with_status(routed, n=n, lateness_seconds=60 * minutes).persist()
        fired = {r.route: r["count"] for r in window_firings(st).groupBy("route").count().collect()}
        late = F.col("status") == "too_late"
        for row in st.groupBy("route").agg(F.count_if(~late).alias("counted"), F.count_if(late).alias("late")).collect():
            windows = st.where(~late & (F.col("route") == row.route)).select("window_start", *KEY_COLUMNS).distinct().count()
            assert got[row.route, n, minutes] == (row.counted, row.late, windows, fired[row.route])


def plain_emissions(rows, batches):
    """rows: (batch, window and key, accepted, window end, watermark) of one route in arrival order."""
    count, sent, out, mark = {}, {}, [], None
    for batch in range(batches):
        for _, window, accepted, end, watermark in (row for row in rows if row[0] == batch):
            mark = watermark
            if accepted:
                count[window, end] = count.get((window, end), 0) + 1
        for (window, end), n in count.items():
            if mark is not None and end <= mark and sent.get(window) != n:
                sent[window] = n
                out.append((batch, *window, n))
    return out + [(batches, *window, n) for (window, _), n in count.items() if sent.get(window) != n]


def test_audit_finds_planted_faults(spark, sf_small):
    right = replay.late_data_replay(spark, sf_small)
    keys = [r.asDict() for r in right.where("alarm_count > 1").limit(2).collect()] + [right.where("alarm_count = 1").first().asDict()]

    def same(row):
        return F.struct(*right.columns[:-1]) == F.struct(*[F.lit(row[c]) for c in right.columns[:-1]])

    changed = F.when(same(keys[0]), F.col("alarm_count") - 1).when(same(keys[1]), F.col("alarm_count") + 1).otherwise(F.col("alarm_count"))
    extra = right.limit(1).withColumn("station_id", F.lit(-1).cast("long"))
    stored = right.where(~same(keys[2])).withColumn("alarm_count", changed).unionByName(extra)
    found = {(r.station_id, r.stored_count, r.expected_count) for r in corrections.differing_results(stored, right).collect()}
    assert found == {
        (keys[0]["station_id"], keys[0]["alarm_count"] - 1, keys[0]["alarm_count"]),
        (keys[1]["station_id"], keys[1]["alarm_count"] + 1, keys[1]["alarm_count"]),
        (keys[2]["station_id"], None, 1),
        (-1, extra.first()["alarm_count"], None),
    }
    assert corrections.differing_results(right, right).count() == 0


def test_audit_of_stored_tables(spark, sf_mid):
    group = ["route", "window_start", *KEY_COLUMNS]
    sides = [
        {tuple(r[c] for c in group): r.alarm_count for r in df.collect()}
        for df in (results.latest_results(spark, sf_mid), replay.late_data_replay(spark, sf_mid))
    ]
    want = {k: (sides[0].get(k), sides[1].get(k)) for k in sides[0] | sides[1] if sides[0].get(k) != sides[1].get(k)}
    rows = corrections.stored_results_audit(spark, sf_mid).collect()
    assert {tuple(r[c] for c in group): (r.stored_count, r.expected_count) for r in rows} == want and len(rows) == len(want)
    for r in rows:
        low = r.stored_count is not None and r.expected_count is not None and r.stored_count < r.expected_count
        assert r.problem == ("lost" if r.stored_count is None else "unexpected" if r.expected_count is None else "too_low" if low else "too_high")


def test_alert_context_matches_sql(spark, sf_mid, odd_dir):
    assert assert_same_rows(alerts.critical_alert_context(spark, sf_mid), sf_mid, alerts.CRITICAL_ALERT_CONTEXT_SQL) > 0
    assert_same_rows(alerts.critical_alert_context(spark, odd_dir), odd_dir, alerts.CRITICAL_ALERT_CONTEXT_SQL)


def test_far_off_order_values_leave_buckets_even(spark):
    rows = spark.range(50_000).select(F.when(F.col("id") < 5, F.col("id") * 10**15).otherwise(10**12 + F.col("id")).alias("seq"))
    sizes = with_bucket(rows, "seq", plan_buckets(rows, "seq", 1000)).groupBy(BUCKET).count().agg(F.max("count"), F.count("*")).first()
    assert sizes[0] <= 3000 and sizes[1] <= 130
    placed = positions(rows, "seq", 1000).orderBy("seq").collect()
    assert [r.position for r in placed] == list(range(50_000))


def test_firings_with_a_time_far_ahead(spark):
    """One record of the year 9990 passes all windows at once."""
    at = [dt.datetime(2019, 2, 1, 10), dt.datetime(2019, 2, 1, 10, 5), dt.datetime(9990, 1, 1), dt.datetime(2019, 2, 1, 10, 7)]
    rows = [(k, "r", t, 3, 1, 1, 1) for k, t in enumerate(at)]
    df = spark.createDataFrame(rows, "arrival_seq long, route string, event_time timestamp, watermark_n int, datapoint_id int, station_id long, alarm_id int")
    fired = window_firings(with_status(df, mode="bounded")).collect()
    assert sorted((r.window_start.year, r.alarm_count, r.trigger_seq) for r in fired) == [(2019, 2, 2), (9990, 1, None)]
