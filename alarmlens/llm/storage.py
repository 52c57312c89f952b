"""Intermediate tables, stored once and read by several later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from alarmlens.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back.

    This cuts the lineage, survives lost executors, and takes far less room
    than checkpointed rows.
    """
    spark = df.sparkSession
    path = work_dir(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
