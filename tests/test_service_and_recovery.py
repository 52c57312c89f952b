"""The deployed counting service, recovery of quarantined messages and active periods."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter
from alarmlens.operators.lateness import with_status
from alarmlens.operators.periods import active_periods
from alarmlens.operators.routing import route_alarms
from alarmlens.plans import reports
from tests.oracle import assert_same_rows


def test_active_periods_match_sql_and_a_walk(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        assert assert_same_rows(reports.alarm_active_periods(spark, folder), folder, reports.ALARM_ACTIVE_PERIODS_SQL) > 0
    pick, start, rows = random.Random(4), dt.datetime(2019, 2, 1), []
    for _ in range(400):
        rows.append((pick.randrange(2), start + dt.timedelta(hours=pick.randrange(300)), pick.random() < 0.6))
    want, state = Counter(), {}
    at = {}
    for key, time, active in rows:
        at[key, time] = at.get((key, time), False) or active
    for (key, time), active in sorted(at.items()):
        if active:
            begun, reports_ = state.get(key, (time, 0))
            state[key] = (begun, reports_ + 1)
        elif key in state:
            begun, reports_ = state.pop(key)
            want[key, begun, time, int((time - begun).total_seconds()), reports_] += 1
    want.update((key, begun, None, None, n) for key, (begun, n) in state.items())
    df = spark.createDataFrame([*rows, (0, None, True)], "k int, event_time timestamp, is_active boolean")
    assert Counter(map(tuple, active_periods(df, ["k"], bucket_seconds=7200).collect())) == want
