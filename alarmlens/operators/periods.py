"""Periods in which something was active, from reports of its state.

A key's active times between two inactive ones share the number of inactive
times before them, and the inactive time with that number ends their period.
Numbering is carried across time buckets, so a busy key is spread over as many
tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400


def active_periods(
    df: DataFrame, keys: Sequence[str], time_col: str = "event_time", active_col: str = "is_active", bucket_seconds: int = _DAY
) -> DataFrame:
    """One row per period: ``keys``, ``started_at``, ``ended_at``, ``duration_seconds`` and ``reports``.

    A time is active if any of its rows is. ``ended_at`` is the first inactive
    time after the period, null while it is open; ``reports`` counts its active
    times. Rows may come in any order and repeat; those without a time take no part.
    """
    times = df.where(F.col(time_col).isNotNull()).groupBy(*keys, F.col(time_col).alias("_at"))
    times = times.agg(F.coalesce(F.bool_or(active_col), F.lit(False)).alias("_active"))
    times = times.withColumns({"_idle": (~F.col("_active")).cast("long"), "_bucket": F.floor(F.unix_seconds("_at") / bucket_seconds)})
    buckets = times.groupBy(*keys, "_bucket").agg(F.sum("_idle").alias("_idles"))
    before = F.sum("_idles").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col("_idles")
    inside = F.sum("_idle").over(Window.partitionBy(*keys, "_bucket").orderBy("_at")) - F.col("_idle")
    numbered = times.withColumn("_inside", inside).join(buckets.select(*keys, "_bucket", before.alias("_before")), [*keys, "_bucket"])
    active = F.col("_active")
    periods = numbered.groupBy(*keys, (F.col("_before") + F.col("_inside")).alias("_period")).agg(
        F.min(F.when(active, F.col("_at"))).alias("started_at"),
        F.min(F.when(~active, F.col("_at"))).alias("ended_at"),
        F.count_if(active).alias("reports"),
    )
    lasted = F.unix_seconds("ended_at") - F.unix_seconds("started_at")
    return periods.where("reports > 0").select(*keys, "started_at", "ended_at", lasted.alias("duration_seconds"), "reports")
