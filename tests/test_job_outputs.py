"""Jobs that write their outputs: two identical outputs, route-partitioned
messages, bad-cell logs, fail modes, stream progress and clock-time counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from alarmlens.functions.json import parse_alarm_json
from alarmlens.operators.lateness import fill_event_time
from alarmlens.plans import producer, records, replay, results
from alarmlens.schema import ALARM_COLUMNS
from alarmlens.sources import tables
from alarmlens.sources.messages import quarantined


def test_first_per_window_main_and_side(spark, sf_small, scratch_dir):
    main, side = os.path.join(scratch_dir, "main"), os.path.join(scratch_dir, "side")
    written = results.write_first_per_window(tables.window_results(spark, sf_small), main, side)
    a, b = spark.read.parquet(main), spark.read.parquet(side)
    assert a.count() == written.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_replay_partitioned_by_route(spark, sf_small, scratch_dir):
    out, log = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "bad")
    producer.run_alarm_csv_replay(tables.alarm_csv_cells(spark, sf_small), tables.bindings(spark, sf_small), out, log)
    routes = sorted(d for d in os.listdir(out) if d.startswith("route="))
    assert routes == ["route=battery", "route=equipment", "route=power_grid"]
    written = spark.read.parquet(out).select("route", "routing_key", "payload")
    assert written.exceptAll(producer.alarm_csv_replay(spark, sf_small)).count() == 0
    bad = spark.read.parquet(log)
    typed = records.read_alarm_csv(spark, sf_small)
    assert bad.count() == typed.select(F.explode("bad_columns")).count()


def test_csv_count_job_writes_results(spark, sf_small, scratch_dir):
    out = producer.run_csv_equipment_failed_count(
        tables.alarm_csv_cells(spark, sf_small), os.path.join(scratch_dir, "r"), os.path.join(scratch_dir, "b")
    )
    assert out.exceptAll(producer.csv_equipment_failed_count(spark, sf_small)).count() == 0


def test_fail_modes(spark, sf_small):
    messages = tables.alarm_messages(spark, sf_small)
    with pytest.raises(Exception, match="bad alarm message"):
        quarantined(messages, on_error="fail").collect()
    routed = replay.routed_records(spark, sf_small)
    assigned, _ = fill_event_time(routed, on_null="fail")
    with pytest.raises(Exception, match="missing event time"):
        assigned.collect()
    kept, quarantine = fill_event_time(routed, on_null="quarantine")
    assert kept.count() + quarantine.count() == routed.count()


def _open_window_rows(spark, data_dir):
    """Routed rows in the last clock window, which the append stream has not closed yet."""
    counted = replay.ingestion_time_count(spark, data_dir)
    last = counted.agg(F.max("window_start")).first()[0]
    return counted.where(F.col("window_start") == last).agg(F.sum("alarm_count")).first()[0]


def test_fail_on_first_bad_message(spark, sf_small):
    from alarmlens.sources.messages import check_no_bad_messages

    with pytest.raises(Exception, match="bad alarm message"):
        check_no_bad_messages(tables.alarm_messages(spark, sf_small)).count()


def test_typed_csv_table_and_routed_store(spark, sf_small, scratch_dir):
    from alarmlens.sources.csv import write_typed_alarm_csv

    typed = write_typed_alarm_csv(
        tables.alarm_csv_cells(spark, sf_small), os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "bad")
    )
    assert typed.exceptAll(records.read_alarm_csv(spark, sf_small)).count() == 0
    store = os.path.join(scratch_dir, "routed")
    records.write_routed_records(tables.alarm_records(spark, sf_small), tables.bindings(spark, sf_small), store)
    assert sorted(d for d in os.listdir(store) if d.startswith("route=")) == [
        "route=battery", "route=equipment", "route=power_grid"
    ]
    stored = spark.read.parquet(store).select("arrival_seq", "route")
    assert stored.exceptAll(records.route_alarms(spark, sf_small)).count() == 0
    assert stored.count() == records.route_alarms(spark, sf_small).count()


def test_last_n_counts_and_late_output_cover_all_records(spark, sf_mid, scratch_dir):
    alarms = tables.alarm_records(spark, sf_mid)
    paths = replay.run_equipment_count_last_n(alarms, os.path.join(scratch_dir, "last-n"))
    counts, late = spark.read.parquet(paths["counts"]), spark.read.parquet(paths["late"])
    timed = alarms.where("(alarm_id = 303 or datapoint_id = 303) and event_time is not null")
    assert late.count() > 0
    assert counts.agg(F.sum("alarm_count")).first()[0] + late.count() == timed.count()
    # The late records can be read back from their messages, unchanged.
    back = parse_alarm_json(late, keep=("arrival_seq",)).select("arrival_seq", *ALARM_COLUMNS)
    assert back.exceptAll(timed.select(*back.columns)).count() == 0
