"""The delta trigger: early firings of a window when a record's value moves
far enough from the last record that fired.

Per key and window, records are taken in arrival order. The first record is
the anchor and does not fire. A later record fires when its delta from the
anchor is strictly above the threshold, and then becomes the anchor. A firing
carries the number of records of the window so far, the firing one included.
:func:`delta_firings_on_close` adds the emission at the end of each window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmlens.functions.time import add_seconds, duration_seconds, window_start
from alarmlens.schema import KEY_COLUMNS, WINDOW_SIZE

# Records of a key and window that are folded together.
CHUNK_ROWS = 256


def absolute_change(anchor: Column, current: Column) -> Column:
    """Default delta: absolute difference of the two values."""
    return F.abs(current - anchor)


def delta_fold(
    df: DataFrame,
    threshold: float = 50.0,
    size: str | int = WINDOW_SIZE,
    keys: Sequence[str] = KEY_COLUMNS,
    order_col: str = "arrival_seq",
    value_col: str = "value",
    time_col: str = "event_time",
    delta: Callable[[Column, Column], Column] = absolute_change,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Fold each key and window's records in arrival order.

    Output per key and window: ``window_start``, ``fires`` (array of
    ``seq``, ``cnt``), and the final ``anchor`` and ``seen`` count. An
    ``initial`` frame (``keys``, ``window_start``, ``anchor``, ``seen``)
    continues windows from earlier input, so a stream can fold micro-batch
    by micro-batch and fire exactly as one pass over all records would.

    The fold is a JVM-side array ``aggregate``. A window holds the records
    of one key over ``size``, which bounds the array. Firings are appended to
    a short list per chunk of records, as each append copies the list.
    """
    secs = duration_seconds(size)
    timed = df.where(F.col(time_col).isNotNull())
    grouped = timed.groupBy(*keys, window_start(time_col, secs).alias("window_start")).agg(
        F.array_sort(
            F.collect_list(F.struct(F.col(order_col).alias("seq"), F.col(value_col).cast("double").alias("v")))
        ).alias("_rows")
    )
    if initial is not None:
        grouped = grouped.join(
            initial.select(*keys, "window_start", F.col("anchor").alias("_a0"), F.col("seen").alias("_n0")),
            on=[*keys, "window_start"],
            how="left",
        )
    else:
        grouped = grouped.withColumn("_a0", F.lit(None).cast("double")).withColumn("_n0", F.lit(None).cast("long"))
    fire_type = "array<struct<seq:bigint,cnt:bigint>>"

    def begin(anchor: Column, n: Column) -> Column:
        return F.struct(anchor.alias("anchor"), n.alias("n"), F.array().cast(fire_type).alias("fires"))

    def step(acc: Column, row: Column) -> Column:
        n = acc["n"] + 1
        fires_now = acc["anchor"].isNotNull() & (delta(acc["anchor"], row["v"]) > F.lit(threshold))
        return F.struct(
            F.when(acc["anchor"].isNull() | fires_now, row["v"]).otherwise(acc["anchor"]).alias("anchor"),
            n.alias("n"),
            F.when(
                fires_now,
                F.concat(acc["fires"], F.array(F.struct(row["seq"].alias("seq"), n.alias("cnt")))),
            )
            .otherwise(acc["fires"])
            .alias("fires"),
        )

    def chunk(acc: Column, at: Column) -> Column:
        rows = F.slice(F.col("_rows"), at, F.lit(CHUNK_ROWS))
        before = acc["last"]
        return F.struct(
            F.concat(acc["done"], F.array(before["fires"])).alias("done"),
            F.aggregate(rows, begin(before["anchor"], before["n"]), step).alias("last"),
        )

    first = begin(F.col("_a0"), F.coalesce(F.col("_n0"), F.lit(0).cast("long")))
    start = F.struct(F.array().cast(f"array<{fire_type}>").alias("done"), first.alias("last"))
    chunks = F.sequence(F.lit(1), F.size("_rows"), F.lit(CHUNK_ROWS))
    folded = grouped.select(*keys, "window_start", F.aggregate(chunks, start, chunk).alias("_f"))
    return folded.select(
        *keys,
        "window_start",
        F.concat(F.flatten("_f.done"), F.col("_f.last.fires")).alias("fires"),
        F.col("_f.last.anchor").alias("anchor"),
        F.col("_f.last.n").alias("seen"),
    )


def firings_of(folded: DataFrame, size: str | int = WINDOW_SIZE, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """One row per firing of a folded frame."""
    secs = duration_seconds(size)
    fired = folded.select(*keys, "window_start", F.explode("fires").alias("_f"))
    return fired.select(
        "window_start",
        add_seconds("window_start", secs).alias("window_end"),
        *keys,
        F.col("_f.cnt").alias("alarm_count"),
        F.col("_f.seq").alias("trigger_seq"),
    )


def delta_firings(
    df: DataFrame,
    threshold: float = 50.0,
    size: str | int = WINDOW_SIZE,
    keys: Sequence[str] = KEY_COLUMNS,
    order_col: str = "arrival_seq",
    value_col: str = "value",
    time_col: str = "event_time",
    delta: Callable[[Column, Column], Column] = absolute_change,
) -> DataFrame:
    """One row per firing: the key, window bounds, ``alarm_count`` and
    ``trigger_seq`` (the order value of the firing record)."""
    folded = delta_fold(df, threshold, size, keys, order_col, value_col, time_col, delta)
    return firings_of(folded, size, keys)


def delta_firings_on_close(
    df: DataFrame,
    threshold: float = 50.0,
    size: str | int = WINDOW_SIZE,
    keys: Sequence[str] = KEY_COLUMNS,
    order_col: str = "arrival_seq",
    value_col: str = "value",
    time_col: str = "ingest_time",
) -> DataFrame:
    """The early firings, and one more row (``closing``) for every key and window with all its records.

    Windows are those of the clock column ``time_col``.
    """
    folded = delta_fold(df, threshold, size, keys, order_col, value_col, time_col)
    early = F.transform("fires", lambda f: F.struct(f["seq"].alias("seq"), f["cnt"].alias("cnt"), F.lit(False).alias("closing")))
    last = F.struct(F.lit(None).cast("long").alias("seq"), F.col("seen").alias("cnt"), F.lit(True).alias("closing"))
    all_fires = folded.withColumn("fires", F.concat(early, F.array(last)))
    return all_fires.select("window_start", *keys, F.explode("fires").alias("_f")).select(
        "window_start",
        add_seconds("window_start", duration_seconds(size)).alias("window_end"),
        *keys,
        F.col("_f.cnt").alias("alarm_count"),
        F.col("_f.closing").alias("closing"),
        F.col("_f.seq").alias("trigger_seq"),
    )
