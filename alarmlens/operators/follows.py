"""Which kinds of events follow each other within a time, without pairing events.

Time is cut into slots as long as the look-ahead. An event is followed by a kind
if that kind's last event in the same slot comes later, or its first event in
the next slot comes soon enough. Two times per kind and slot thus stand for all
its events, and a busy place is spread over its slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alarmlens.functions.time import duration_seconds


def follow_ups(
    df: DataFrame, place: Sequence[str], kind: Sequence[str], within: str | int = "1 hour", time_col: str = "event_time"
) -> DataFrame:
    """How often events of one kind are followed by another at the same place.

    An event is a distinct place, kind and time; it is followed by a kind that
    has an event later than it, by ``within`` at most. One row per ordered pair
    of different kinds that occurs: ``kind``, the following kind with the prefix
    ``next_``, ``occurrences``, ``followed``, ``share`` and ``lift``, the share
    against that of all events of kinds other than the following one. Rows
    without a time take no part.
    """
    length = duration_seconds(within) * 1_000_000
    at, slot = F.unix_micros(time_col).alias("at"), F.floor(F.unix_micros(time_col) / length).alias("slot")
    events = df.where(F.col(time_col).isNotNull()).select(*place, *kind, at, slot).distinct()
    following = [f"next_{name}" for name in kind]
    ends = events.groupBy(*place, "slot", *[F.col(name).alias(f"next_{name}") for name in kind])
    ends = ends.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    # Each slot gets its own last times and the first times of the slot after it.
    none = F.lit(None).cast("long")
    ahead = ends.select(*place, *following, "slot", "last", none.alias("first")).unionByName(
        ends.select(*place, *following, (F.col("slot") - 1).alias("slot"), none.alias("last"), "first")
    )
    ahead = ahead.groupBy(*place, "slot", *following).agg(F.max("last").alias("last"), F.min("first").alias("first"))
    soon = F.coalesce(F.col("last") > F.col("at"), F.lit(False)) | F.coalesce(F.col("first") <= F.col("at") + length, F.lit(False))
    same = F.lit(True)
    for name in kind:
        same = same & F.col(name).eqNullSafe(F.col(f"next_{name}"))
    pairs = events.join(ahead, [*place, "slot"]).where(soon & ~same).groupBy(*kind, *following).agg(F.count("*").alias("followed"))

    # From here on there is at most one row for each pair of kinds.
    totals = events.groupBy(*kind).agg(F.count("*").alias("occurrences"))
    totals = totals.withColumn("others", F.sum("occurrences").over(Window.partitionBy()) - F.col("occurrences"))
    others = totals.select(*[F.col(name).alias(f"next_{name}") for name in kind], "others")
    usual = pairs.groupBy(*following).agg(F.sum("followed").alias("usual")).join(others, following)
    usual = usual.select(*following, (F.col("usual") / F.col("others")).alias("usual"))
    found = pairs.join(totals, list(kind)).join(usual, following).withColumn("share", F.col("followed") / F.col("occurrences"))
    return found.select(*kind, *following, "occurrences", "followed", "share", (F.col("share") / F.col("usual")).alias("lift"))
