"""Watermarks, statuses and firings against step-by-step models."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from alarmlens.operators.lateness import fill_event_time, window_firings, with_status
from alarmlens.operators.watermarks import _top_n_batches, running_kth_largest, top_n_state, top_n_watermark, watermarks
from tests.models import bounded_model, firings_model, last_n_model, statuses_model, top_n_model

EPOCH = dt.datetime(2019, 2, 1)
SCHEMA = "route string, arrival_seq long, event_time timestamp, datapoint_id int, station_id long, alarm_id int"


def _frame(spark, rows):
    return spark.createDataFrame(
        [(r, s, None if t is None else EPOCH + dt.timedelta(seconds=t), d, 1, 303) for r, s, t, d in rows], SCHEMA
    )


def _secs(ts):
    return None if ts is None else int((ts - EPOCH).total_seconds())


def _by_seq(df, col="watermark"):
    return {r["arrival_seq"]: _secs(r[col]) for r in df.collect()}


def test_running_kth_largest_matches_sorting():
    rng = np.random.default_rng(3)
    for _ in range(200):
        n = int(rng.integers(1, 40))
        k = int(rng.integers(1, 6))
        vals = rng.permutation(n).astype(float)
        vals[rng.random(n) < 0.2] = -np.inf
        got = running_kth_largest(vals, k)
        for i in range(n):
            finite = sorted((v for v in vals[: i + 1] if np.isfinite(v)), reverse=True)
            want = finite[k - 1] if len(finite) >= k else -np.inf
            assert got[i] == want


@pytest.mark.parametrize("width", [1, 2, 3, 100])
def test_documented_example(spark, width):
    minutes = [5, 1, 9, 9, 7, 20, 3, 30, 31]
    df = _frame(spark, [("r", i, m * 60, 1) for i, m in enumerate(minutes)])
    top = _by_seq(watermarks(df, "top_n", n=3, bucket_width=width))
    last = _by_seq(watermarks(df, "last_n", n=3, bucket_width=width))
    bounded = _by_seq(watermarks(df, "bounded", delay="2 minutes", bucket_width=width))
    assert [top[i] // 60 for i in range(9)] == [5, 5, 5, 5, 7, 9, 9, 20, 30]
    assert [last[i] // 60 for i in range(9)] == [5, 5, 5, 5, 7, 7, 7, 7, 7]
    assert [bounded[i] // 60 for i in range(9)] == [3, 3, 7, 7, 7, 18, 18, 28, 29]


def _random_rows(seed, routes=("a", "b", "c"), length=60):
    rng = random.Random(seed)
    rows, seq = [], 0
    for _ in range(length * len(routes)):
        seq += rng.randint(1, 5)
        route = rng.choice(routes)
        t = None if rng.random() < 0.05 else rng.randint(0, 7200) + (seq // 3) * 20
        rows.append((route, seq, t, rng.randint(1, 3)))
    return rows


@pytest.mark.parametrize("seed,width", [(1, 1), (2, 7), (3, 40), (4, 100000)])
def test_watermarks_match_models(spark, seed, width):
    rows = _random_rows(seed)
    df = _frame(spark, rows)
    results = {
        "top_n": _by_seq(watermarks(df, "top_n", n=4, bucket_width=width)),
        "last_n": _by_seq(watermarks(df, "last_n", n=4, bucket_width=width)),
        "bounded": _by_seq(watermarks(df, "bounded", delay=30, bucket_width=width)),
    }
    befores = _by_seq(watermarks(df, "top_n", n=4, bucket_width=width), "wm_before")
    for route in ("a", "b", "c"):
        seqs = [s for r, s, t, _ in rows if r == route and t is not None]
        times = [t for r, s, t, _ in rows if r == route and t is not None]
        want = {
            "top_n": top_n_model(times, 4),
            "last_n": last_n_model(times, 4),
            "bounded": bounded_model(times, 30),
        }
        for mode, got in results.items():
            assert [got[s] for s in seqs] == want[mode], mode
        assert [befores[s] for s in seqs] == [None] + want["top_n"][:-1]


def test_watermark_size_from_column(spark):
    rows = _random_rows(9, routes=("x", "y"))
    df = _frame(spark, rows).withColumn("watermark_n", F.when(F.col("route") == "x", 3).otherwise(6))
    got = _by_seq(watermarks(df, "top_n", n="watermark_n", bucket_width=5))
    got_last = _by_seq(watermarks(df, "last_n", n="watermark_n", bucket_width=5))
    for route, n in (("x", 3), ("y", 6)):
        seqs = [s for r, s, t, _ in rows if r == route and t is not None]
        times = [t for r, s, t, _ in rows if r == route and t is not None]
        assert [got[s] for s in seqs] == top_n_model(times, n)
        assert [got_last[s] for s in seqs] == last_n_model(times, n)


def test_state_seeds_later_input(spark):
    rows = _random_rows(11, routes=("a",), length=80)
    df = _frame(spark, rows)
    cut = rows[len(rows) // 2][1]
    early, late = df.where(F.col("arrival_seq") <= cut), df.where(F.col("arrival_seq") > cut)
    state = top_n_state(early, 5)
    seeded = _by_seq(top_n_watermark(late, 5, bucket_width=9, initial=state))
    whole = _by_seq(top_n_watermark(df, 5, bucket_width=9))
    assert seeded and all(whole[s] == w for s, w in seeded.items())


def test_hand_worked_lateness_and_firings(spark):
    # One key, bounded watermark with no delay, 10-minute windows, 15 minutes of lateness.
    times = ["10:01:00", "10:09:59", "10:10:00", "10:05:00", "10:24:59", "10:06:00", "10:25:00", "10:07:00"]
    secs = [int(t[:2]) * 3600 + int(t[3:5]) * 60 + int(t[6:]) for t in times]
    df = _frame(spark, [("r", i + 1, s, 1) for i, s in enumerate(secs)])
    st = with_status(df, mode="bounded", delay=0, bucket_width=3)
    status = {r["arrival_seq"]: r["status"] for r in st.collect()}
    assert [status[i] for i in range(1, 9)] == [
        "on_time", "on_time", "on_time", "late_ok", "on_time", "late_ok", "on_time", "too_late"
    ]
    fired = sorted(
        (_secs(r["window_start"]) // 60, r["alarm_count"], r["trigger_seq"]) for r in window_firings(st).collect()
    )
    assert fired == [(600, 2, 3), (600, 3, 4), (600, 4, 6), (610, 1, 5), (620, 2, None)]


@pytest.mark.parametrize("seed,width", [(5, 3), (6, 50)])
def test_statuses_and_firings_match_models(spark, seed, width):
    rows = _random_rows(seed, routes=("a", "b"), length=80)
    df = _frame(spark, rows)
    st = with_status(df, mode="top_n", n=3, size=600, lateness_seconds=900, bucket_width=width)
    got_status = {r["arrival_seq"]: r["status"] for r in st.collect()}
    got_fired = sorted(
        (r["route"], r["datapoint_id"], _secs(r["window_start"]), r["alarm_count"], r["trigger_seq"])
        for r in window_firings(st, size=600).collect()
    )
    want_fired = []
    for route in ("a", "b"):
        seqs = [s for r, s, t, _ in rows if r == route and t is not None]
        times = [t for r, s, t, _ in rows if r == route and t is not None]
        dps = [d for r, s, t, d in rows if r == route and t is not None]
        wms = top_n_model(times, 3)
        sts = statuses_model(times, wms, 600, 900)
        assert [got_status[s] for s in seqs] == sts
        for key, start, count, trig in firings_model(seqs, times, dps, wms, sts, 600):
            want_fired.append((route, key, start, count, trig))
    assert got_fired == sorted(want_fired)


def test_fill_event_time(spark):
    rows = [("a", 1, None, 1), ("a", 2, 100, 1), ("b", 3, None, 1), ("a", 4, None, 1), ("b", 5, 50, 1),
            ("a", 6, None, 1), ("b", 7, None, 1), ("a", 8, 300, 1), ("a", 9, None, 1)]
    df = _frame(spark, rows)
    assigned, quarantine = fill_event_time(df, bucket_width=2)
    got = {r["arrival_seq"]: (_secs(r["event_time"]), r["filled"]) for r in assigned.collect()}
    assert got == {2: (100, False), 4: (100, True), 5: (50, False), 6: (100, True), 7: (50, True),
                   8: (300, False), 9: (300, True)}
    assert sorted(r["arrival_seq"] for r in quarantine.collect()) == [1, 3]


def test_top_n_gives_each_batch_back_before_it_reads_the_next():
    rng = np.random.default_rng(5)
    schema = pa.schema({"route": pa.string(), "_t": pa.int64(), "_k": pa.int32(), "_first": pa.int64()})
    rows = [{"route": str(rng.choice(["a", "b"])), "_t": int(rng.integers(0, 500))} for _ in range(90)]
    size, first, top = {"a": 3, "b": 2}, {"a": 40, "b": 10}, {"a": {90, 70}, "b": {80, 60}}
    carries = [{"route": r, "_k": size[r], "_first": first[r], "_t": t} for r in "ab" for t in top[r]]
    read, found = 0, []

    def batches():
        nonlocal read
        for batch in pa.Table.from_pylist(carries + rows, schema).to_batches(max_chunksize=7):
            read += 1
            yield batch

    for given, batch in enumerate(_top_n_batches(["route"], ["route", "_t"])(batches()), start=1):
        assert read == given
        found += [tuple(row.values()) for row in batch.to_pylist()]
    expected, last = [], {"a": 40, "b": 60}
    for row in rows:
        route = row["route"]
        top[route].add(row["_t"])
        largest = sorted(top[route], reverse=True)[: size[route]]
        now = max(first[route], largest[-1]) if len(largest) == size[route] else first[route]
        expected.append((route, row["_t"], now, last[route]))
        last[route] = now
    assert found == expected
