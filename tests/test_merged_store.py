"""The merged store against one pass over all rows, with repeats and late rows."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import types as T

from alarmlens.streaming import delta
from alarmlens.streaming.store import MergedStore

SCHEMA = T.StructType().add("k", "string").add("at", "timestamp").add("v", "long").add("n", "long")


def plain_latest(rows):
    best = {}
    for row in rows:
        key = row[:2]
        if key not in best or row[3] > best[key][3]:
            best[key] = row
    return sorted(best.values())


def test_merges_equal_one_pass(spark, scratch_dir):
    pick, store = random.Random(5), MergedStore(f"{scratch_dir}/store", SCHEMA, ("k", "at"), ("n",), "at")
    first, given = dt.datetime(2019, 2, 1), []
    for merge in range(6):
        days = [merge, merge, 0] if merge % 2 else [merge]
        rows = [(f"k{pick.randrange(5)}", first + dt.timedelta(days=pick.choice(days)), pick.randrange(99), 100 * merge + k) for k in range(12)]
        given += rows
        store.merge(spark.createDataFrame(rows, SCHEMA), merge, most_changes=2)
        if merge in (2, 3):  # as after a stop between the write and its record
            store.merge(spark.createDataFrame(rows, SCHEMA), merge, most_changes=2)
        assert sorted(map(tuple, store.read(spark).collect())) == plain_latest(given)
    day = [row for row in plain_latest(given) if row[1] == first]
    assert sorted(map(tuple, store.read(spark, ["2019-02-01"]).collect())) == day
    assert len({f.written for f in store.manifest(spark)[1] if f.kind == "changes"}) <= 2
    # Days without news keep their snapshot, and the replaced folders are known.
    assert len({f.written for f in store.manifest(spark)[1] if f.kind == "snapshot"}) > 1
    unlisted = store.unlisted(spark)
    assert unlisted and all(os.path.isdir(path) for path in unlisted)
    assert not {store._path(f) for f in store.manifest(spark)[1]} & set(unlisted)


def test_empty_store_and_empty_merge(spark, scratch_dir):
    store = MergedStore(f"{scratch_dir}/store", SCHEMA, ("k", "at"), ("n",), "at")
    assert store.read(spark).collect() == []
    store.merge(spark.createDataFrame([], SCHEMA), 0)
    assert store.manifest(spark) == (0, []) and store.read(spark).collect() == []
    store.merge(spark.createDataFrame([("a", None, 1, 1)], SCHEMA), 1)
    assert store.read(spark).count() == 1


def test_delta_stream_finds_anchors_of_past_days(spark, scratch_dir):
    """A record that comes weeks after its window fires as in one pass, also after stops."""
    day = dt.datetime(2019, 2, 1, 10, 1)
    # Made-up messages: two of one window, weeks of others in between.
    values = [(day, 10), (day + dt.timedelta(days=20), 0), (day, 100), (day + dt.timedelta(days=5), 7), (day, 20)]
    payloads = [
        f'{{"stationId":1,"dataPointId":2,"alarmId":3,"eventTime":"{at} UTC","value":{value}}}' for at, value in values
    ]
    rows = [(k, "2", payload, day) for k, payload in enumerate(payloads)]
    schema = "msg_offset long, routing_key string, payload string, published_at timestamp"
    for k in range(len(rows)):
        delta.delta_batch(spark.createDataFrame(rows[k : k + 1], schema), k, f"{scratch_dir}/split")
    delta.delta_batch(spark.createDataFrame(rows, schema), 0, f"{scratch_dir}/whole")
    fired = [sorted((r.trigger_seq, r.alarm_count) for r in spark.read.parquet(f"{scratch_dir}/{name}/firings").collect()) for name in ("split", "whole")]
    assert fired == [[(2, 2), (4, 3)]] * 2


def test_days_merged_once_are_read_as_they_are(spark, scratch_dir):
    store, first = MergedStore(f"{scratch_dir}/store", SCHEMA, ("k", "at"), ("n",), "at"), dt.datetime(2019, 2, 1)
    rows = [(f"k{k}", first + dt.timedelta(days=k % 2), k, 0) for k in range(6)]
    store.merge(spark.createDataFrame(rows, SCHEMA), 0, unique=True)
    whole = store.read(spark)
    assert "Exchange" not in whole._jdf.queryExecution().toString()
    assert sorted(map(tuple, whole.collect())) == rows
    changed = ("k0", first, 9, 1)
    store.merge(spark.createDataFrame([changed], SCHEMA), 1)
    assert sorted(map(tuple, store.read(spark).collect())) == [changed, *rows[1:]]
