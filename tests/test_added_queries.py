"""Queries beyond the counting jobs: late output messages, the bounded-watermark
count and the arrival delay profile."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from alarmlens.functions.json import parse_alarm_json
from alarmlens.plans import replay, reports
from tests.oracle import assert_same_rows


def test_late_event_messages_round_trip(spark, sf_mid):
    msgs = replay.late_event_messages(spark, sf_mid)
    late = replay.late_events(spark, sf_mid)
    back = parse_alarm_json(msgs, keep=("arrival_seq", "route")).select(*late.columns)
    assert back.count() > 0
    assert back.exceptAll(late).count() == 0 and late.exceptAll(back).count() == 0


def test_bounded_count_matches_sql(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        assert assert_same_rows(replay.equipment_failed_count_bounded(spark, d), d, replay.EQUIPMENT_FAILED_COUNT_BOUNDED_SQL) > 0


def test_arrival_delay_profile_against_exact_quantiles(spark, sf_mid):
    prof = {r["route"]: r for r in reports.arrival_delay_profile(spark, sf_mid).collect()}
    routed = replay.routed_records(spark, sf_mid).where(F.col("event_time").isNotNull())
    rows = routed.select(
        "route", ((F.unix_micros("ingest_time") - F.unix_micros("event_time")) / 1e6).alias("d")
    ).collect()
    for route in prof:
        d = np.sort(np.array([r["d"] for r in rows if r["route"] == route]))
        n = len(d)
        assert prof[route]["records"] == n
        assert prof[route]["max_delay_s"] == d[-1]
        for q, col in ((0.5, "p50_delay_s"), (0.9, "p90_delay_s"), (0.99, "p99_delay_s")):
            lo, hi = d[max(0, int(np.floor(q * n)) - 2)], d[min(n - 1, int(np.ceil(q * n)) + 2)]
            assert lo <= prof[route][col] <= hi
        assert abs(prof[route]["late_share"] - float(np.mean(d > 1500))) < 1e-9


def test_redelivery_queries_match_sql(spark, sf_mid, odd_dir):
    from alarmlens.plans import counts

    for d in (sf_mid, odd_dir):
        assert assert_same_rows(counts.redelivery_rate(spark, d), d, counts.REDELIVERY_RATE_SQL) == 3
        assert assert_same_rows(counts.distinct_alarm_counts(spark, d), d, counts.DISTINCT_ALARM_COUNTS_SQL) > 0
    rate = counts.redelivery_rate(spark, sf_mid).agg(F.sum("redelivered")).first()[0]
    assert rate > 0


def test_alarm_bursts_match_sql_at_any_bucket(spark, sf_mid, odd_dir):
    from alarmlens.operators.sessions import sessions

    for d in (sf_mid, odd_dir):
        assert assert_same_rows(reports.alarm_bursts(spark, d), d, reports.ALARM_BURSTS_SQL) > 0
    records = spark.read.parquet(f"{sf_mid}/alarm_records.parquet")
    keys = ("station_id", "datapoint_id", "alarm_id")
    whole = sessions(records, keys, "10 minutes")
    for bucket_seconds in (600, 3600):
        cut = sessions(records, keys, "10 minutes", bucket_seconds=bucket_seconds)
        assert whole.exceptAll(cut).count() == 0 and cut.exceptAll(whole).count() == 0


def test_station_daily_summary_matches_sql(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        assert assert_same_rows(reports.station_daily_summary(spark, d), d, reports.STATION_DAILY_SUMMARY_SQL) > 0
