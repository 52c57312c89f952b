"""Trailing time-range counts that stay split when one key is hot.

A plain range window partitioned by key sorts all rows of a key in one task.
Here rows are first reduced to one row per key and distinct time, then cut
into time buckets. Each bucket also receives, as read-only context, the rows
of the preceding buckets that fall inside the longest look-back. The window
then runs per key and bucket, so no task holds more than one bucket of one
key plus its look-back halo.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_US = 1_000_000


def trailing_counts(
    df: DataFrame,
    keys: Sequence[str],
    lookbacks: Mapping[str, int],
    time_col: str = "event_time",
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Per key and distinct time ``t``: rows with time in ``(t - L, t]``.

    ``lookbacks`` maps an output column name to its look-back ``L`` in
    seconds. Output: ``keys``, ``time_col`` and one count column per entry.
    Rows with a null time are left out.
    """
    longest_us = max(lookbacks.values()) * _US
    bucket_us = bucket_seconds * _US
    halo = math.ceil(longest_us / bucket_us)
    per_time = (
        df.where(F.col(time_col).isNotNull())
        .groupBy(*keys, F.unix_micros(time_col).alias("_t"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    own_bucket = F.floor(F.col("_t") / bucket_us)
    copies = per_time.select(
        "*",
        own_bucket.alias("_own"),
        F.explode(F.sequence(F.lit(0), F.lit(halo))).alias("_j"),
    )
    # A row is context for a later bucket only while it is inside the look-back
    # of that bucket's first instant.
    bucket = F.col("_own") + F.col("_j")
    in_reach = (F.col("_j") == 0) | (F.col("_t") > bucket * bucket_us - longest_us)
    placed = copies.where(in_reach).withColumn("_bucket", bucket)
    ordered = Window.partitionBy(*keys, "_bucket").orderBy("_t")
    out = placed
    for name, seconds in lookbacks.items():
        frame = ordered.rangeBetween(-(seconds * _US - 1), 0)
        out = out.withColumn(name, F.sum("_n").over(frame))
    return out.where(F.col("_j") == 0).select(
        *keys, F.timestamp_micros("_t").alias(time_col), *lookbacks.keys()
    )
