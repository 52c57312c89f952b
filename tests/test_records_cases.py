"""Hand-worked cases for parsing, serialising, routing and error injection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from alarmlens.functions.json import parse_alarm_json, to_alarm_json, to_result_json
from alarmlens.operators.errors import null_event_times
from alarmlens.operators.routing import route_records
from alarmlens.plans import records
from alarmlens.schema import ALARM_COLUMNS
from alarmlens.sources.csv import bad_cells, type_alarm_cells
from alarmlens.sources.messages import parsed_messages


def _parse(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_offset long, payload string")
    return {r["msg_offset"]: r for r in parsed_messages(df).collect()}


def test_bad_messages_are_malformed(spark):
    out = _parse(spark, ["{bad", "", "null", "[]", '{"stationId":7,"alarmId"', '{"stationId":7,"eventTime":"junk"}'])
    assert {r["status"] for r in out.values()} == {"malformed"}
    assert all(r["station_id"] is None for r in out.values())


def test_text_behind_the_object_is_malformed(spark):
    good = '{"stationId":7,"eventTime":"2019-02-18 17:51:10 UTC","note":"}] [{"}'
    behind = [" xyz", good, "," + good, "]", "} x", "] xyz", ",", ", 1", "\n{"]
    out = _parse(spark, [good, f" \n{good}\t\n", *[good + text for text in behind]])
    assert [out[k]["status"] for k in range(len(out))] == ["ok", "ok", *["malformed"] * len(behind)]


def test_numbers_with_type_suffixes_are_malformed(spark):
    fields = ['"value":"1.5d"', '"value":"2f"', '"stationId":"7L"', '"value":"NaN"', '"value":"1e3"', '"value":"-.5"']
    out = _parse(spark, ["{" + f + ',"eventTime":"2019-02-18 17:51:10 UTC"}' for f in fields])
    assert [out[k]["status"] for k in range(len(out))] == ["malformed"] * 4 + ["ok"] * 2


def test_message_field_rules(spark):
    base = '"stationId":7,"dataPointId":114,"alarmId":303,"valueThreshold":0.5'
    out = _parse(
        spark,
        [
            "{" + base + ',"eventTime":1487440200000,"value":1.0,"active":true}',
            "{" + base.replace("7", '"7"', 1) + ',"eventTime":"2017-02-18 17:51:10 UTC","active":true}',
            "{" + base + ',"eventTime":null,"value":2.0}',
            "{" + base + ',"eventTime":"2017-02-18 19:52:00 EET","isActive":true,"note":"x"}',
            "{" + base + ',"eventTime":"2017-02-18 19:52:00 EET","isActive":true,"active":false}',
        ],
    )
    assert out[0]["status"] == "ok" and out[0]["event_time"] == dt.datetime(2017, 2, 18, 17, 50)
    assert out[1]["station_id"] == 7 and out[1]["value"] == 0.0 and out[1]["is_active"] is True
    assert out[2]["status"] == "null_time" and out[2]["is_active"] is False
    assert out[3]["event_time"] == dt.datetime(2017, 2, 18, 17, 52) and out[3]["is_active"] is True
    assert out[4]["is_active"] is False


def test_result_message_wire_format(spark):
    start, end = dt.datetime(2019, 2, 3, 4, 20), dt.datetime(2019, 2, 3, 4, 30)
    counts = {
        "equipment": "nrOfTimesEquipmentFailed",
        "power_grid": "numberOfPowerGridVoltageOutrage",
        "battery": "numberOfTotalBatteryVoltageOutrage",
    }
    rows = [(route, start, end, 9, 42, 300 + k, k) for k, route in enumerate(counts)]
    df = spark.createDataFrame(
        rows,
        "route string, window_start timestamp, window_end timestamp, datapoint_id int, "
        "station_id long, alarm_id int, alarm_count long",
    )
    for k, row in enumerate(df.select("route", to_result_json().alias("m")).collect()):
        assert row["m"] == (
            '{"windowStart":"2019-02-03 04:20:00 UTC","windowEnd":"2019-02-03 04:30:00 UTC",'
            f'"datapointId":9,"stationId":42,"alarmId":{300 + k},"{counts[row["route"]]}":{k}}}'
        )


def test_alarm_messages_round_trip(spark, odd_dir):
    messages = records.alarm_json_messages(spark, odd_dir)
    source = spark.read.parquet(f"{odd_dir}/alarm_records.parquet").select("arrival_seq", *ALARM_COLUMNS)
    back = parse_alarm_json(messages, keep=("arrival_seq",))
    assert back.where(~F.col("status").isin("ok", "null_time")).count() == 0
    diff = back.select("arrival_seq", *ALARM_COLUMNS).exceptAll(source)
    assert diff.count() == 0
    first = messages.first()["payload"]
    assert first.startswith('{"stationId":') and '"active":' in first and " " not in first.split('"eventTime"')[0]


def test_null_time_serialised_as_json_null(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, None, 1.5, 2.5, True)],
        "station_id long, datapoint_id int, alarm_id int, event_time timestamp, value double, "
        "value_threshold double, is_active boolean",
    )
    assert df.select(to_alarm_json().alias("j")).first()["j"] == (
        '{"stationId":1,"dataPointId":2,"alarmId":3,"eventTime":null,"value":1.5,"valueThreshold":2.5,"active":true}'
    )


def test_csv_sample_rows(spark):
    # Made-up CSV cells for the test, including blanks, junk and a zone shift.
    rows = [
        ("7", "114", "303", "2017-02-18 17:51:10 UTC", "1", "0.5", "true", None),
        ("7", " 121 ", "301", "2017-02-18 19:52:00 EET", "182.5", "190", "TRUE", "x"),
        ("7", "141", "302", "2017-02-18 17:53:00 UTC", "", "", "", None),
        ("7", "abc", "302", "not a time", "56.1", "999999", "false", None),
    ]
    cells = spark.createDataFrame(
        rows,
        "station_id string, datapoint_id string, alarm_id string, event_time string, value string, "
        "valueThreshold string, isActive string, storedtime string",
    )
    out = type_alarm_cells(cells).collect()
    assert out[1]["datapoint_id"] == 121 and out[1]["event_time"] == dt.datetime(2017, 2, 18, 17, 52)
    assert out[1]["is_active"] is True
    assert (out[2]["value"], out[2]["value_threshold"], out[2]["is_active"]) == (0.0, 0.0, False)
    assert out[2]["bad_columns"] == []
    assert out[3]["datapoint_id"] == 0 and out[3]["event_time"] is None
    assert out[3]["bad_columns"] == ["datapoint_id", "event_time"]
    logged = sorted((r["column"], r["cell"]) for r in bad_cells(cells).collect())
    assert logged == [("datapoint_id", "abc"), ("event_time", "not a time")]


def test_routing_cases(spark):
    df = spark.createDataFrame(
        [(121, 301), (141, 302), (121, 303), (303, 301), (115, 301)], "datapoint_id int, alarm_id int"
    )
    routes = [r["route"] for r in route_records(df, keep_unrouted=True).collect()]
    assert routes == ["power_grid", "battery", "equipment", "equipment", None]


def test_null_event_times_share_and_determinism(spark, sf_mid):
    a = records.null_event_times(spark, sf_mid, one_in=100, seed=7)
    b = records.null_event_times(spark, sf_mid, one_in=100, seed=7)
    src = spark.read.parquet(f"{sf_mid}/alarm_records.parquet")
    total = src.count()
    newly = (
        a.alias("a")
        .join(src.alias("s"), "arrival_seq")
        .where(F.col("a.event_time").isNull() & F.col("s.event_time").isNotNull())
        .count()
    )
    already = src.where(F.col("event_time").isNull()).count()
    share = newly / (total - already)
    assert 0.008 <= share <= 0.012
    assert a.exceptAll(b).count() == 0
    assert a.where(F.col("event_time").isNull()).count() >= already
    assert null_event_times(src, 100, 8).exceptAll(null_event_times(src, 100, 7)).count() > 0
