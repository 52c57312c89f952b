"""Streaming jobs compared with their table forms, with splits and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from alarmlens.operators.triggers import delta_firings
from alarmlens.plans import records
from alarmlens.streaming import  ingest


def test_ingest_query(spark, sf_small):
    typed = ingest.alarm_message_ingest(spark, sf_small)
    assert typed.columns == ["msg_offset", "station_id", "datapoint_id", "alarm_id", "event_time",
                             "value", "value_threshold", "is_active"]
    assert typed.count() == records.parse_alarm_json(spark, sf_small).where(F.col("status") == "ok").count()
