"""Gap-based sessions (bursts) per key, split into time buckets.

A session is a run of a key's records where consecutive event times are at
most ``gap`` apart. Deciding where a session starts needs the previous time
of the key, and numbering sessions needs a running count, both over the
key's whole history. Both are carried across time buckets: each key and
bucket is reduced to its last time and its number of session starts, the
small per-bucket table is folded in bucket order, and every bucket then
finishes on its own. A key that holds a large share of the rows is spread
over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alarmlens.functions.time import duration_seconds

_US = 1_000_000


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    gap: str | int = "10 minutes",
    time_col: str = "event_time",
    bucket_seconds: int = 86400,
) -> DataFrame:
    """One row per session: ``keys``, ``session_start``, ``session_end`` and
    ``records`` (rows in it, equal times and duplicates included).

    Rows without a time take no part.
    """
    gap_us = duration_seconds(gap) * _US
    bucket_us = bucket_seconds * _US
    per_time = (
        df.where(F.col(time_col).isNotNull())
        .groupBy(*keys, F.unix_micros(time_col).alias("_t"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_b", F.floor(F.col("_t") / bucket_us))
    )
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t")
    flagged = per_time.withColumn("_prev", F.lag("_t").over(in_bucket))
    summary = flagged.groupBy(*keys, "_b").agg(F.max("_t").alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy("_b")
    summary = summary.withColumn("_carry_prev", F.lag("_last").over(by_bucket))
    joined = flagged.join(summary.select(*keys, "_b", "_carry_prev"), on=[*keys, "_b"], how="inner")
    previous = F.coalesce(F.col("_prev"), F.col("_carry_prev"))
    starts = joined.withColumn(
        "_start", (previous.isNull() | (F.col("_t") - previous > F.lit(gap_us))).cast("long")
    )
    per_bucket = starts.groupBy(*keys, "_b").agg(F.sum("_start").alias("_starts"))
    offsets = per_bucket.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_starts").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    numbered = starts.join(offsets.select(*keys, "_b", "_offset"), on=[*keys, "_b"], how="inner").withColumn(
        "_session", F.col("_offset") + F.sum("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )
    grouped = numbered.groupBy(*keys, "_session").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_end"), F.sum("_n").alias("records")
    )
    return grouped.select(
        *keys,
        F.timestamp_micros("_first").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        "records",
    )
