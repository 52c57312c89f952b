"""Physical plans: filters and projections reach the scan, plain counts stay
JVM-side, and no step gathers a whole input into one partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from alarmlens.plans import counts, replay, reports, results


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "job",
    [counts.equipment_failed_count_table, counts.power_grid_voltage_count_table,
     counts.battery_voltage_count_table, counts.all_alarm_counts],
)
def test_route_counts_stay_in_the_jvm_and_push_down(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "PushedFilters: [" in plan and "EqualTo(datapoint_id" in plan
    assert "partial_count" in plan
    assert "value_threshold" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "job",
    [replay.late_data_replay, replay.window_firings, replay.last_n_watermark_last_n,
     replay.bounded_watermark, replay.assign_event_time, reports.sliding_alerts, results.latest_results,
     reports.voltage_failure_correlation],
)
def test_no_single_partition_exchange(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "SinglePartition" not in plan


def test_replay_reads_only_needed_columns(spark, sf_small):
    plan = _plan(replay.late_data_replay(spark, sf_small))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "ingest_time" not in schema and "value" not in schema


def test_spread_only_single_split_inputs(spark, sf_small, scratch_dir):
    import os

    from alarmlens.sources.tables import spread

    single = spark.read.parquet(f"{sf_small}/alarm_messages.parquet")
    assert single.rdd.getNumPartitions() == 1
    assert "Exchange" in _plan(spread(single, "msg_offset"))
    many_path = os.path.join(scratch_dir, "many")
    single.repartition(16).write.parquet(many_path)
    many = spark.read.parquet(many_path)
    assert many.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism // 2
    assert "Exchange" not in _plan(spread(many, "msg_offset"))
