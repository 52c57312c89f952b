"""Two-pass prefix scans over a sequence kept in arrival order.

A running value over a whole route (a watermark, the last seen event time)
would need every record of the route in one task if written as a window
ordered by arrival. Instead:

1. Rows are cut into buckets by ranges of the order column.
2. Each (sequence, bucket) is reduced to a small summary.
3. The summaries of one sequence, one row per bucket, are folded in bucket
   order into the carry-in of every bucket.
4. The carry is joined back, or sent ahead of the bucket's rows, and each
   bucket finishes on its own, with a window partitioned by (sequence, bucket)
   or a vectorised function over batches of rows in order.

No task ever holds more than one bucket of rows. The fold in step 3 sees one
row per bucket, and the number of buckets is the row count divided by
``rows_per_bucket``. Results do not depend on the bucket width.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

# Default target number of rows per bucket. A task holds one bucket at a time,
# so this bounds its memory, however long the sequence.
ROWS_PER_BUCKET = 300_000
# Fewest rows worth a bucket of their own when cutting for parallelism.
MIN_ROWS_PER_BUCKET = 10_000


# Ranges between quantiles of the order column, each cut into buckets of equal width.
MOST_RANGES = 64


@dataclass(frozen=True)
class Bucketing:
    """Buckets over the order column: for each range its first value, first bucket and bucket width."""

    ranges: tuple[tuple[int, int, int], ...]

    def bucket_of(self, order_col: str) -> Column:
        """Bucket of a row; the range is found by halving."""

        def search(ranges: Sequence[tuple[int, int, int]]) -> Column:
            if len(ranges) == 1:
                start, first, width = ranges[0]
                return F.floor((F.col(order_col) - F.lit(start)) / F.lit(width)) + F.lit(first)
            half = len(ranges) // 2
            return F.when(F.col(order_col) < F.lit(ranges[half][0]), search(ranges[:half])).otherwise(search(ranges[half:]))

        return search(self.ranges).cast("long")


def plan_buckets(
    df: DataFrame,
    order_col: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    width: int | None = None,
) -> Bucketing:
    """Choose bucket bounds from the count and quantiles of the order column.

    One small aggregate is read back. Bounds between quantiles keep buckets
    even where order values have gaps or a few lie far off. With a given
    ``width`` all buckets are that wide, from the least value on.
    """
    if width is not None:
        return Bucketing(((int(df.agg(F.min(order_col)).first()[0] or 0), 0, width),))
    shares = [k / MOST_RANGES for k in range(MOST_RANGES + 1)]
    stats = df.agg(
        F.min(order_col).alias("lo"),
        F.max(order_col).alias("hi"),
        F.count(order_col).alias("n"),
        F.percentile_approx(order_col, shares, 10 * MOST_RANGES).alias("cuts"),
    ).first()
    if stats["lo"] is None:
        return Bucketing(((0, 0, 1),))
    # Enough buckets to bound each one's rows, and up to two per core so
    # that the per-bucket work keeps the cluster busy, but none so small
    # that per-group overhead outweighs its rows (a small micro-batch on
    # a large cluster).
    cores = df.sparkSession.sparkContext.defaultParallelism
    for_cores = min(2 * cores, math.ceil(stats["n"] / MIN_ROWS_PER_BUCKET))
    buckets = max(math.ceil(stats["n"] / max(1, rows_per_bucket)), for_cores, 1)
    count = min(buckets, MOST_RANGES)
    inner = {int(stats["cuts"][round(k * MOST_RANGES / count)]) for k in range(1, count)}
    starts = sorted({int(stats["lo"]), *(cut for cut in inner if cut > stats["lo"])})
    each, ranges = math.ceil(buckets / count), []
    for start, end in zip(starts, [*starts[1:], int(stats["hi"]) + 1], strict=True):
        ranges.append((start, len(ranges) * each, math.ceil((end - start) / each)))
    return Bucketing(tuple(ranges))


def with_bucket(df: DataFrame, order_col: str, bucketing: Bucketing) -> DataFrame:
    """Add the bucket id of each row."""
    return df.withColumn(BUCKET, bucketing.bucket_of(order_col))


def partition_keys(keys: Sequence[str]) -> list[str]:
    """Grouping columns of the per-bucket work: the sequence keys and the bucket."""
    return [*keys, BUCKET]


def positions(df: DataFrame, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add each row's ``position`` (from 0) in the order of a column without repeated values."""
    rows = with_bucket(df, order_col, plan_buckets(df, order_col, rows_per_bucket))
    sizes = rows.groupBy(BUCKET).agg(F.count("*").alias("_size"))
    # One row per bucket.
    sizes = sizes.select(BUCKET, (F.sum("_size").over(Window.orderBy(BUCKET)) - F.col("_size")).alias("_before"))
    place = F.row_number().over(Window.partitionBy(BUCKET).orderBy(order_col)) - 1
    return rows.join(sizes, BUCKET).withColumn("position", place + F.col("_before")).drop(BUCKET, "_before")
