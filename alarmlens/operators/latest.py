"""Selecting one emission per route, key and window from stored results.

A stream of window results re-emits a key and window with rising counts, and
a restart can replay lower counts. Consumers keep one row per group and never
sum emissions. The selection is a ``max_by``/``min_by`` aggregate, which is
partially aggregated before the shuffle, so replays of a hot key cost one
partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmlens.schema import KEY_COLUMNS

RESULT_GROUP = ("route", "window_start", *KEY_COLUMNS)


def latest_emissions(
    results: DataFrame,
    group: Sequence[str] = RESULT_GROUP,
    carry: Sequence[str] = ("window_end", "alarm_count"),
) -> DataFrame:
    """Latest emission per group: greatest ``batch_id``, then ``emitted_at``,
    then ``alarm_count``. Columns: the group, then ``carry`` from that row."""
    order = F.struct("batch_id", "emitted_at", "alarm_count")
    picked = F.max_by(F.struct(*carry), order).alias("_latest")
    return results.groupBy(*group).agg(picked).select(*group, *[f"_latest.{c}" for c in carry])


def first_emissions(
    results: DataFrame,
    group: Sequence[str] = RESULT_GROUP,
    carry: Sequence[str] = ("window_end", "alarm_count", "emitted_at"),
) -> DataFrame:
    """First emission per group: least ``emitted_at``, then ``batch_id``, then
    ``alarm_count``. Exact duplicate rows count once."""
    order = F.struct("emitted_at", "batch_id", "alarm_count")
    picked = F.min_by(F.struct(*carry), order).alias("_first")
    return results.groupBy(*group).agg(picked).select(*group, *[f"_first.{c}" for c in carry])
