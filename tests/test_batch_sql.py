"""Batch jobs compared with reference SQL over the same tables."""

from __future__ import annotations

import pytest

from alarmlens.plans import counts, reports, results
from tests.oracle import assert_same_rows

CASES = [
    (counts.equipment_failed_count_table, counts.EQUIPMENT_FAILED_COUNT_TABLE_SQL),
    (counts.power_grid_voltage_count_table, counts.POWER_GRID_VOLTAGE_COUNT_TABLE_SQL),
    (counts.battery_voltage_count_table, counts.BATTERY_VOLTAGE_COUNT_TABLE_SQL),
    (counts.all_alarm_counts, counts.ALL_ALARM_COUNTS_SQL),
    (counts.windowed_count_all, counts.WINDOWED_COUNT_SQL),
    (counts.windowed_value_sum, counts.WINDOWED_SUM_SQL),
    (counts.hourly_breach_avg, counts.WINDOWED_BREACH_AVG_SQL),
    (counts.result_json_messages, counts.RESULT_JSON_MESSAGES_SQL),
    (results.latest_results, results.LATEST_RESULTS_SQL),
    (results.rollup_results, results.ROLLUP_RESULTS_SQL),
    (results.hot_windows, results.HOT_WINDOWS_SQL),
    (results.critical_alerts, results.CRITICAL_ALERTS_SQL),
    (results.daily_failures_from_results, results.DAILY_FAILURES_FROM_RESULTS_SQL),
    (results.first_per_window, results.FIRST_PER_WINDOW_SQL),
    (reports.failure_frequency, reports.FAILURE_FREQUENCY_SQL),
    (reports.daily_repeat_failures, reports.DAILY_REPEAT_FAILURES_SQL),
    (reports.breaches_by_part_of_day, reports.BREACHES_BY_PART_OF_DAY_SQL),
    (reports.voltage_failure_correlation, reports.VOLTAGE_FAILURE_CORRELATION_SQL),
    (reports.sensor_frequency, reports.SENSOR_FREQUENCY_SQL),
    (reports.sliding_failure_windows, reports.SLIDING_FAILURE_WINDOWS_SQL),
    (reports.sliding_alerts, reports.SLIDING_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, data_dir), data_dir, sql)
    assert n > 0
