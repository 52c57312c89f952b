"""Readers for the stored alarm tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Give an input with fewer splits than half the cores one partition per core.

    For inputs whose rows need heavy per-row work (JSON parsing, text
    typing). A large table arrives in many splits and is left alone. A single
    file written as one row group arrives as one partition, so the parsing
    would run on one core. Hashing on ``keys`` spreads rows without the sort
    a round-robin exchange needs. Filters and projections still run in the
    scan, below the exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < max(2, cores // 2):
        return df.repartition(cores, *keys) if keys else df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def alarm_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed alarm stream in arrival order (``arrival_seq``)."""
    return read_table(spark, data_dir, "alarm_records")


def alarm_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON alarm messages as taken from the queue, spread for parsing."""
    return spread(read_table(spark, data_dir, "alarm_messages"), "msg_offset")


def alarm_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alarm CSV as text cells bound by header name, spread for typing."""
    return spread(read_table(spark, data_dir, "alarm_csv"))


def window_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored emissions of the windowed alarm counts."""
    return read_table(spark, data_dir, "window_results")


def bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing configuration: routing key, route, queue and watermark size."""
    return read_table(spark, data_dir, "bindings")
