"""Reading alarm CSV files by header name."""

from __future__ import annotations

import datetime as dt
import os

from alarmlens.sources.csv import read_alarm_csv_cells, type_alarm_cells

# Made-up alarm CSV for the test: an extra column, reordered headers, blanks,
# padding, a zone shift, junk and a stray quote.
SAMPLE = """isActive,station_id,datapoint_id,alarm_id,event_time,value,valueThreshold,storedtime
true,7,114,303,2017-02-18 17:51:10 UTC,1,0.5,
TRUE,7, 121 ,301,2017-02-18 19:52:00 EET,182.5,190,2017-02-18 17:52:01 UTC
,7,141,302,2017-02-18 17:53:00 UTC,,,
false,7,abc,302,not a time,56.1,999999,
false,7,141,302,2017-02-18 17:54:00 UTC,5"6,47,
"""


def test_reads_by_header_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "alarms.csv")
    with open(path, "w") as f:
        f.write(SAMPLE)
    rows = type_alarm_cells(read_alarm_csv_cells(spark, path)).collect()
    assert len(rows) == 5
    first, second, third, fourth, fifth = rows
    assert (first["station_id"], first["datapoint_id"], first["alarm_id"], first["is_active"]) == (7, 114, 303, True)
    assert second["datapoint_id"] == 121 and second["event_time"] == dt.datetime(2017, 2, 18, 17, 52)
    assert (third["value"], third["value_threshold"], third["is_active"], third["bad_columns"]) == (0.0, 0.0, False, [])
    assert fourth["datapoint_id"] == 0 and fourth["bad_columns"] == ["datapoint_id", "event_time"]
    assert fifth["value"] == 0.0 and fifth["bad_columns"] == ["value"] and fifth["value_threshold"] == 47.0
