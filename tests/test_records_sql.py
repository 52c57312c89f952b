"""Record-level jobs compared with reference SQL over the same tables."""

from __future__ import annotations

import pytest

from alarmlens.plans import producer, records
from tests.oracle import assert_same_rows

CASES = [
    (records.with_routing_key, records.WITH_ROUTING_KEY_SQL),
    (records.route_alarms, records.ROUTE_ALARMS_SQL),
    (records.route_alarms_extended, records.ROUTE_ALARMS_EXTENDED_SQL),
    (records.read_alarm_csv, records.READ_ALARM_CSV_SQL),
    (records.parse_alarm_json, records.PARSE_ALARM_JSON_SQL),
    (records.quarantine_malformed, records.QUARANTINE_MALFORMED_SQL),
    (producer.csv_equipment_failed_count, producer.CSV_EQUIPMENT_FAILED_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, data_dir), data_dir, sql)
    assert n > 0
