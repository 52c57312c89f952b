"""The replay with blanked event times gives the same counts on any partitioning."""

from __future__ import annotations

from alarmlens.plans.producer import equipment_failures_from_cells, replay_with_errors
from alarmlens.sources import tables
from alarmlens.sources.csv import type_alarm_cells


def test_counts_do_not_depend_on_partitions(spark, sf_small):
    cells, bindings = tables.alarm_csv_cells(spark, sf_small), tables.bindings(spark, sf_small)
    runs = [sorted(map(tuple, replay_with_errors(cells.repartition(n), bindings, one_in=10).collect())) for n in (3, 8)]
    assert runs[0] == runs[1]
    whole = sum(r.alarm_count for r in equipment_failures_from_cells(cells).collect())
    assert 0.7 * whole < sum(r[-1] for r in runs[0]) < whole


def test_cells_of_another_form_are_bad(spark):
    """Made-up cells: a time in milliseconds and a number with a type suffix."""
    cells = spark.createDataFrame([("1549929600000", "1.5d"), ("2019-02-12 00:00:00 UTC", "-1.5e1")], "event_time string, value string")
    rows = type_alarm_cells(cells).select("value", "bad_columns").collect()
    assert [tuple(r) for r in rows] == [(0.0, ["event_time", "value"]), (-15.0, [])]
