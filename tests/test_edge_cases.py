"""Edge cases: empty input, single records, no event times at all."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from alarmlens.operators.lateness import accepted_counts, fill_event_time, window_firings, with_status
from alarmlens.operators.triggers import delta_firings
from alarmlens.operators.watermarks import top_n_state, watermarks

SCHEMA = "route string, arrival_seq long, event_time timestamp, datapoint_id int, station_id long, alarm_id int, value double"
T0 = dt.datetime(2019, 2, 1, 10, 0)


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_empty_input(spark):
    empty = _df(spark, [])
    for mode in ("top_n", "last_n", "bounded"):
        assert watermarks(empty, mode, n=3).count() == 0
    st = with_status(empty, n=3)
    assert st.count() == 0 and window_firings(st).count() == 0 and accepted_counts(st).count() == 0
    assert top_n_state(empty, 3).count() == 0
    assigned, quarantine = fill_event_time(empty)
    assert assigned.count() == 0 and quarantine.count() == 0
    assert delta_firings(empty).count() == 0


def test_single_record_route(spark):
    df = _df(spark, [("r", 7, T0, 1, 1, 303, 1.0)])
    for mode in ("top_n", "last_n", "bounded"):
        row = watermarks(df, mode, n=10).first()
        assert row["watermark"] == T0 and row["wm_before"] is None
    st = with_status(df, n=10)
    assert st.first()["status"] == "on_time"
    fired = window_firings(st).collect()
    assert [(r["alarm_count"], r["trigger_seq"]) for r in fired] == [(1, None)]


def test_no_event_times(spark):
    df = _df(spark, [("r", i, None, 1, 1, 303, 1.0) for i in range(5)])
    assert watermarks(df, "top_n", n=3).count() == 0
    assigned, quarantine = fill_event_time(df)
    assert assigned.count() == 0 and quarantine.count() == 5
    assert with_status(df, n=3).where(F.col("status").isNotNull()).count() == 0


def test_sliding_alert_boundaries(spark):
    from alarmlens.plans.reports import sliding_alerts_of

    # Made-up failures of one sensor: five within the hour ending at 11:00,
    # where the first sits exactly one hour earlier and so falls outside.
    minutes = [0, 10, 20, 30, 40, 60]
    rows = [(i, 1, 114, 303, T0 + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(
        rows, "arrival_seq long, station_id long, datapoint_id int, alarm_id int, event_time timestamp"
    )
    got = {(r["alert_time"], r["rule"]): r["alert_count"] for r in sliding_alerts_of(df).collect()}
    assert got == {(T0 + dt.timedelta(minutes=40), "hour"): 5, (T0 + dt.timedelta(minutes=60), "hour"): 5}
    burst = [(i, 1, 114, 303, T0 + dt.timedelta(seconds=s)) for i, s in enumerate([0, 60, 120, 180, 240, 300, 600])]
    df = spark.createDataFrame(
        burst, "arrival_seq long, station_id long, datapoint_id int, alarm_id int, event_time timestamp"
    )
    ten = {r["alert_time"]: r["alert_count"] for r in sliding_alerts_of(df).collect() if r["rule"] == "ten_minutes"}
    # At 10:10 the failure at 10:00 is exactly ten minutes back and falls out, leaving six.
    assert ten == {T0 + dt.timedelta(seconds=300): 6, T0 + dt.timedelta(seconds=600): 6}
