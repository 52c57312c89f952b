"""One clean alarm history from several sources that report the same alarms.

The CSV archive, the raw messages and the typed stream overlap, and each may
hold an alarm more than once. Two rows are the same alarm if all their fields
agree. The history has each alarm once, with its rows in every source.

The stored history, its quarantine and its log of bad cells are merged tables:
a run adds what is new or has changed, and a second run over the same input
writes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alarmlens.plans.records import PARSE_ALARM_JSON_SQL, READ_ALARM_CSV_SQL
from alarmlens.schema import ALARM_COLUMNS, ALARM_SCHEMA
from alarmlens.session import materialize, work_dir
from alarmlens.sources import tables
from alarmlens.sources.csv import bad_cells, type_alarm_cells
from alarmlens.sources.messages import with_parsed
from alarmlens.streaming.store import MergedStore

SOURCE_COUNTS = ("csv_rows", "message_rows", "record_rows")
_RUN = T.StructField("run", T.LongType())


def merged_history(csv: DataFrame, messages: DataFrame, records: DataFrame) -> DataFrame:
    """Each alarm of three typed sources once, with its number of rows in each.

    Rows without an event time are left out. Counts are summed before the
    shuffle, so an alarm that is delivered very often costs one row per task.
    """
    sources = zip(SOURCE_COUNTS, (csv, messages, records), strict=True)
    rows = reduce(DataFrame.unionByName, [df.select(*ALARM_COLUMNS, F.lit(name).alias("source")) for name, df in sources])
    counts = [F.count_if(F.col("source") == name).alias(name) for name in SOURCE_COUNTS]
    return rows.where("event_time is not null").groupBy(*ALARM_COLUMNS).agg(*counts)


def unusable_rows(cells: DataFrame, messages: DataFrame, records: DataFrame) -> DataFrame:
    """What the history leaves out: ``source``, ``reason``, ``content`` and how many ``rows`` say the same."""
    lines = type_alarm_cells(cells.withColumn("content", F.to_json(F.struct(*[F.col(f"`{c}`") for c in cells.columns]))), keep=("content",))
    timeless = "event_time is null"
    reason = F.lit("null_time").alias("reason")
    parts = [
        lines.where(timeless).select(F.lit("csv").alias("source"), reason, "content"),
        with_parsed(messages).where("status <> 'ok'").select(F.lit("messages"), "status", "payload"),
        records.where(timeless).select(F.lit("records"), reason, F.to_json(F.struct(*ALARM_COLUMNS))),
    ]
    return reduce(DataFrame.union, parts).groupBy("source", "reason", "content").agg(F.count("*").alias("rows"))


def history_store(output_dir: str) -> MergedStore:
    """The stored history, in days of the alarms."""
    schema = T.StructType([*ALARM_SCHEMA.fields, *[T.StructField(name, T.LongType()) for name in SOURCE_COUNTS], _RUN])
    return MergedStore(f"{output_dir.rstrip('/')}/history", schema, ALARM_COLUMNS, ("run",), "event_time")


def _text_store(output_dir: str, name: str, group: tuple[str, ...]) -> MergedStore:
    schema = T.StructType([*[T.StructField(column, T.StringType()) for column in group], T.StructField("rows", T.LongType()), _RUN])
    return MergedStore(f"{output_dir.rstrip('/')}/{name}", schema, group, ("run",), None)


def quarantine_store(output_dir: str) -> MergedStore:
    """The stored rows that the history leaves out, with their source and reason."""
    return _text_store(output_dir, "quarantine", ("source", "reason", "content"))


def bad_cell_store(output_dir: str) -> MergedStore:
    """The stored log of CSV cells that do not parse."""
    return _text_store(output_dir, "bad-cells", ("column", "cell"))


def _add_changes(store: MergedStore, rows: DataFrame) -> int:
    """Merge the rows that the store does not hold as they are, and return their number. The rows have each key once."""
    spark, (last, folders) = rows.sparkSession, store.manifest(rows.sparkSession)
    names = [name for name in store.schema.names if name != "run"]
    changed = rows.select(*names)
    if folders:
        changed = changed.subtract(store.read(spark).select(*names))
    changed = materialize(changed)
    number = changed.count()
    if number:
        store.merge(changed.withColumn("run", F.lit(last + 1).cast("long")), last + 1, unique=True)
    return number


def update_history(cells: DataFrame, messages: DataFrame, records: DataFrame, output_dir: str) -> dict[str, int]:
    """Bring the stored history up to date, and return the number of changed rows per table.

    ``cells`` are CSV cells as text, ``messages`` raw messages and ``records``
    typed alarms. Alarms that no source holds any more stay in the history.
    """
    parsed = with_parsed(messages).where("status = 'ok'")
    wrong = bad_cells(cells).groupBy("column", "cell").agg(F.count("*").alias("rows"))
    return {
        "history": _add_changes(history_store(output_dir), merged_history(type_alarm_cells(cells), parsed, records)),
        "quarantine": _add_changes(quarantine_store(output_dir), unusable_rows(cells, messages, records)),
        "bad_cells": _add_changes(bad_cell_store(output_dir), wrong),
    }


def alarm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored history from the CSV archive, the messages and the typed stream, and read it."""
    out = work_dir(spark, "history")
    sources = (tables.alarm_csv_cells(spark, data_dir), tables.alarm_messages(spark, data_dir), tables.alarm_records(spark, data_dir))
    update_history(*sources, out)
    return history_store(out).read(spark).drop("run")


_FIELDS = "station_id, datapoint_id, alarm_id, event_time, value + 0.0 AS value, value_threshold + 0.0 AS value_threshold, is_active"
# Reference SQL (DuckDB): the three typed sources, counted by all their fields.
ALARM_HISTORY_SQL = f"""
WITH every_row AS (
  SELECT {_FIELDS}, 1 AS c, 0 AS m, 0 AS r FROM ({READ_ALARM_CSV_SQL})
  UNION ALL SELECT {_FIELDS}, 0, 1, 0 FROM ({PARSE_ALARM_JSON_SQL}) WHERE status = 'ok'
  UNION ALL SELECT {_FIELDS}, 0, 0, 1 FROM alarm_records
)
SELECT * EXCLUDE (c, m, r), sum(c) AS csv_rows, sum(m) AS message_rows, sum(r) AS record_rows
FROM every_row WHERE event_time IS NOT NULL GROUP BY ALL
"""
