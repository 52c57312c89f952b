"""Alarm CSV: read text cells by header name and type them.

Cells are trimmed. An empty cell takes its default (0, 0.0, false, or a null
time). A cell that does not parse also takes its default, and its header name
is listed in ``bad_columns``; no row is ever dropped. Extra columns such as
``storedtime`` are ignored.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlens.functions.time import parse_time_text
from alarmlens.schema import ALARM_COLUMNS, CSV_COLUMNS, NUMBER

log = logging.getLogger(__name__)

# Typed column -> (Spark type, default for an empty or bad cell).
_TYPES = {
    "station_id": ("bigint", 0),
    "datapoint_id": ("int", 0),
    "alarm_id": ("int", 0),
    "value": ("double", 0.0),
    "value_threshold": ("double", 0.0),
}


def read_alarm_csv_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header as text cells, bound by header name.

    Stray quotes inside a cell are kept as text. No schema is inferred, so a
    file with extra or reordered columns still binds by name.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("unescapedQuoteHandling", "STOP_AT_CLOSING_QUOTE")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def _trimmed(cells: DataFrame, header: str) -> Column:
    if header not in cells.columns:
        return F.lit(None).cast("string")
    return F.regexp_replace(F.col(f"`{header}`").cast("string"), r"^\s+|\s+$", "")


def _boolean(text: Column) -> Column:
    lowered = F.lower(text)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def type_alarm_cells(cells: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed alarm records from text cells, with the list of bad cells.

    Output: ``keep`` columns, the seven alarm columns and ``bad_columns``
    (header names of cells that did not parse, in header order).
    """
    typed: dict[str, Column] = {}
    bad: list[Column] = []
    for header, column in CSV_COLUMNS:
        text = _trimmed(cells, header)
        filled = text.isNotNull() & (text != "")
        if column == "event_time":
            value = parse_time_text(text)
            typed[column] = F.when(filled, value)
        elif column == "is_active":
            value = _boolean(text)
            typed[column] = F.coalesce(F.when(filled, value), F.lit(False))
        else:
            type_name, default = _TYPES[column]
            # A cast alone would also read type suffixes, as in "1.5d".
            value = F.when(text.rlike(NUMBER), text.try_cast(type_name))
            typed[column] = F.coalesce(F.when(filled, value), F.lit(default).cast(type_name))
        bad.append(F.when(filled & value.isNull(), F.lit(header)))
    return cells.select(
        *keep,
        *[typed[c].alias(c) for c in ALARM_COLUMNS],
        F.array_compact(F.array(*bad)).alias("bad_columns"),
    )


def bad_cells(cells: DataFrame) -> DataFrame:
    """One row per bad cell: its header name and the raw cell text."""
    present = [h for h, _ in CSV_COLUMNS if h in cells.columns]
    raw = F.map_from_arrays(
        F.array(*[F.lit(h) for h in present]),
        F.array(*[F.col(f"`{h}`").cast("string") for h in present]),
    )
    typed = type_alarm_cells(cells.withColumn("_raw", raw), keep=("_raw",))
    exploded = typed.select("_raw", F.explode("bad_columns").alias("column"))
    return exploded.select("column", F.element_at("_raw", F.col("column")).alias("cell"))


def write_bad_cell_log(cells: DataFrame, path: str) -> None:
    """Write every bad cell to a log table and log the totals per column."""
    log_rows = bad_cells(cells)
    log_rows.write.mode("errorifexists").parquet(path)
    written = cells.sparkSession.read.parquet(path)
    for row in written.groupBy("column").count().collect():
        log.warning("alarm CSV: %d bad cells in column %s", row["count"], row["column"])


def write_typed_alarm_csv(cells: DataFrame, typed_path: str, bad_cell_path: str) -> DataFrame:
    """Write the typed alarm table and the bad-cell log, each to a new folder.

    Returns the typed table as written.
    """
    write_bad_cell_log(cells, bad_cell_path)
    type_alarm_cells(cells).write.mode("errorifexists").parquet(typed_path)
    return cells.sparkSession.read.parquet(typed_path)
