"""The merged alarm history, follow-up alarms and the failure forecast."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from alarmlens.plans import forecast, history, reports
from alarmlens.sources import tables
from tests.oracle import assert_same_rows


def test_history_matches_sql(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        assert assert_same_rows(history.alarm_history(spark, folder), folder, history.ALARM_HISTORY_SQL) > 0


def test_a_second_run_changes_nothing_and_new_rows_are_added(spark, sf_small, scratch_dir):
    cells, messages, records = (read(spark, sf_small) for read in (tables.alarm_csv_cells, tables.alarm_messages, tables.alarm_records))
    early = records.where("arrival_seq % 3 = 0")
    first = history.update_history(cells, messages, early, scratch_dir)
    assert all(first.values())
    assert not any(history.update_history(cells, messages, early, scratch_dir).values())
    assert history.update_history(cells, messages, records, scratch_dir)["history"] > 0
    rows = history.history_store(scratch_dir).read(spark).agg(*[F.sum(name) for name in history.SOURCE_COUNTS]).first()
    assert rows[2] == records.where("event_time is not null").count()
    left = {r.source: r["rows"] for r in history.quarantine_store(scratch_dir).read(spark).groupBy("source").agg(F.sum("rows").alias("rows")).collect()}
    assert left.get("records", 0) == records.where("event_time is null").count()
    assert sum(rows) + sum(left.values()) == cells.count() + messages.count() + records.count()


def test_follow_ups_match_all_pairs(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        assert assert_same_rows(reports.alarm_follow_ups(spark, folder), folder, reports.ALARM_FOLLOW_UPS_SQL) > 0


def _loss(rows) -> float:
    return -sum(math.log(r.probability if r.failed else 1 - r.probability) for r in rows) / len(rows)


def test_forecast_beats_a_constant_and_ignores_the_future(spark, sf_mid):
    records = tables.alarm_records(spark, sf_mid)
    rows = {(r.day, r.station_id, r.datapoint_id): r for r in forecast.forecast(records).collect()}
    share = sum(r.failed for r in rows.values()) / len(rows)
    constant = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    assert _loss(rows.values()) < 0.9 * constant
    assert all(0 < r.probability < 1 for r in rows.values())
    days = sorted({day for day, _, _ in rows})
    assert len(days) == 7
    # Without the failures of the last four days, the first four predictions stay the same.
    changed = records.withColumn("alarm_id", F.when(F.to_date("event_time") >= str(days[3]), 301).otherwise(F.col("alarm_id")))
    for r in forecast.forecast(changed).where(F.col("day") <= days[3]).collect():
        assert abs(r.probability - rows[r.day, r.station_id, r.datapoint_id].probability) < 1e-9


def test_forecast_of_few_records(spark):
    kinds = "station_id long, datapoint_id int, alarm_id int, event_time timestamp"
    assert forecast.forecast(spark.createDataFrame([], kinds)).collect() == []
    rows = spark.sql("SELECT 1L AS station_id, 2 AS datapoint_id, 303 AS alarm_id, explode(array(timestamp'2020-01-01 05:00:00', timestamp'2020-01-03 05:00:00', null)) AS event_time")
    found = sorted(forecast.forecast(rows).collect())
    assert [(str(r.day), r.failed) for r in found] == [("2020-01-02", False), ("2020-01-03", True)]
    assert all(0 < r.probability < 1 for r in found)
