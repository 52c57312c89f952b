"""Lateness: record statuses, window firings, late output and event-time filling.

Lateness depends on the window's end, not the record's own time. With ``wm``
the watermark after the sequence's previous record, ``end`` the end of the
record's window and ``L`` the allowed lateness:

- ``on_time``: ``wm`` is null or ``wm < end``; counted.
- ``late_ok``: ``end <= wm < end + L``; counted, and the window fires again.
- ``too_late``: ``wm >= end + L``; not counted, sent to the late output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alarmlens.functions.time import add_seconds, duration_seconds, window_start
from alarmlens.operators.prefix_scan import BUCKET, ROWS_PER_BUCKET, partition_keys, plan_buckets, with_bucket
from alarmlens.operators.watermarks import watermarks
from alarmlens.schema import ALLOWED_LATENESS_SECONDS, KEY_COLUMNS, WINDOW_SIZE
from alarmlens.session import materialize

ON_TIME, LATE_OK, TOO_LATE, NO_TIME = "on_time", "late_ok", "too_late", "no_time"
_US = 1_000_000


def with_status(
    df: DataFrame,
    mode: str = "top_n",
    n: int | str = "watermark_n",
    size: str | int = WINDOW_SIZE,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    delay: str | int = 0,
    keys: Sequence[str] = ("route",),
    order_col: str = "arrival_seq",
    time_col: str = "event_time",
    **scan_options,
) -> DataFrame:
    """Rows with an event time, with watermark, window and lateness status.

    Adds ``watermark``, ``wm_before``, ``window_start``, ``window_end`` and
    ``status``. Rows without an event time take no part and are not returned.
    """
    marked = watermarks(
        df, mode, n=n, delay=delay, keys=keys, order_col=order_col, time_col=time_col, **scan_options
    )
    secs = duration_seconds(size)
    marked = marked.withColumn("window_start", window_start(time_col, secs)).withColumn(
        "window_end", add_seconds("window_start", secs)
    )
    wm = F.unix_micros("wm_before")
    end = F.unix_micros("window_end")
    status = (
        F.when(F.col("wm_before").isNull() | (wm < end), F.lit(ON_TIME))
        .when(wm < end + F.lit(lateness_seconds * _US), F.lit(LATE_OK))
        .otherwise(F.lit(TOO_LATE))
    )
    return marked.withColumn("status", status)


def accepted_counts(statused: DataFrame, keys: Sequence[str] = ("route",)) -> DataFrame:
    """Final (flushed) count of on-time and late-but-counted rows per window and key."""
    counted = statused.where(F.col("status").isin(ON_TIME, LATE_OK))
    return counted.groupBy(*keys, "window_start", "window_end", *KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("alarm_count")
    )


def late_rows(statused: DataFrame) -> DataFrame:
    """Rows too late for their window: the late output, unchanged and uncounted."""
    return statused.where(F.col("status") == TOO_LATE)


def first_passes(
    statused: DataFrame,
    windows: DataFrame,
    size: str | int = WINDOW_SIZE,
    keys: Sequence[str] = ("route",),
    order_col: str = "arrival_seq",
) -> DataFrame:
    """Where each sequence's watermark first reaches the end of each of its ``windows``.

    Returns ``keys``, ``window_end`` and ``passed``, the least ``order_col`` of
    a row whose watermark is at or behind that end; null if there is none.
    Rows are first reduced to one per window length of watermark, so a
    sequence's running minimum sees few rows, however far its times reach.
    """
    size_us = duration_seconds(size) * _US
    slot = F.floor(F.unix_micros("watermark") / size_us)
    reached = statused.groupBy(*keys, slot.alias("_slot")).agg(F.min(order_col).alias("_at"))
    ends = windows.select(*keys, F.floor(F.unix_micros("window_end") / size_us).alias("_slot"), "window_end").distinct()
    later = Window.partitionBy(*keys).orderBy(F.desc("_slot")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = reached.join(ends, [*keys, "_slot"], "full")
    return both.withColumn("passed", F.min("_at").over(later)).where("window_end is not null").select(*keys, "window_end", "passed")


def window_firings(
    statused: DataFrame,
    size: str | int = WINDOW_SIZE,
    keys: Sequence[str] = ("route",),
    order_col: str = "arrival_seq",
) -> DataFrame:
    """Emission sequence of the window counts.

    A window first fires after the first record of its sequence whose
    watermark reaches the window's end, with the count of records accepted
    so far (all of them on time). Every later accepted record is late but
    counted and fires the window again at once with the running count.
    Windows the watermark never reaches fire once at the end (flush), with
    ``trigger_seq`` null.
    """
    # Several branches read the statuses; compute them once.
    statused = materialize(statused)
    accepted = statused.where(F.col("status").isin(ON_TIME, LATE_OK))
    group = [*keys, "window_start", "window_end", *KEY_COLUMNS]
    windows = accepted.groupBy(*group).agg(
        F.count_if(F.col("status") == ON_TIME).alias("_on_time"),
    )
    passes = first_passes(statused, windows, size, keys, order_col)
    located = windows.join(passes, on=[*keys, "window_end"], how="left").withColumnRenamed("passed", "_fire_seq")

    first_fire = located.where(F.col("_fire_seq").isNotNull() & (F.col("_on_time") > 0)).select(
        *group, F.col("_on_time").alias("alarm_count"), F.col("_fire_seq").alias("trigger_seq")
    )
    flushed = located.where(F.col("_fire_seq").isNull() & (F.col("_on_time") > 0)).select(
        *group, F.col("_on_time").alias("alarm_count"), F.lit(None).cast("long").alias("trigger_seq")
    )
    late = accepted.where(F.col("status") == LATE_OK).join(
        windows.select(*group, "_on_time"), on=group, how="inner"
    )
    late_order = Window.partitionBy(*group).orderBy(order_col)
    late_fire = late.select(
        *group,
        (F.col("_on_time") + F.row_number().over(late_order)).cast("long").alias("alarm_count"),
        F.col(order_col).alias("trigger_seq"),
    )
    return first_fire.unionByName(flushed).unionByName(late_fire)


def emissions_by_batch(
    statused: DataFrame,
    batches: int,
    batch_col: str = "batch",
    size: str | int = WINDOW_SIZE,
    keys: Sequence[str] = ("route",),
) -> DataFrame:
    """What a counting stream emits after each of its micro-batches.

    ``batch_col`` numbers them from 0. After a batch, a window is emitted if
    the watermark has reached its end and its count has changed since it was
    last emitted. Windows that the watermark never reaches follow in batch
    number ``batches``. ``alarm_count`` is the count so far.
    """
    statused = materialize(statused)
    group = [*keys, "window_start", "window_end", *KEY_COLUMNS]
    accepted = statused.where(F.col("status").isin(ON_TIME, LATE_OK))
    counts = accepted.groupBy(*group, batch_col).agg(F.count("*").alias("_new"))
    so_far = F.sum("_new").over(Window.partitionBy(*group).orderBy(batch_col))
    passes = first_passes(statused, counts, size, keys, batch_col)
    counts = counts.withColumn("alarm_count", so_far).join(passes, [*keys, "window_end"])
    emitted = F.greatest(F.col(batch_col), F.coalesce("passed", F.lit(batches))).cast("int")
    return counts.groupBy(emitted.alias(batch_col), *group).agg(F.max("alarm_count").alias("alarm_count"))


def lateness_outcomes(routed: DataFrame, sizes: Sequence[int], lateness_seconds: Sequence[int], size: str | int = WINDOW_SIZE) -> DataFrame:
    """What a replay counts, drops and emits for every watermark size and allowed lateness.

    One watermark scan serves all settings: a record takes part once per
    size, and every lateness is judged on the same watermark. One row per
    route, ``watermark_n`` and ``lateness_seconds``.
    """
    sized = routed.drop("watermark_n").withColumn("watermark_n", F.explode(F.array(*[F.lit(n) for n in sizes])))
    marked = with_status(sized, size=size, keys=("route", "watermark_n"))
    wm, end = F.unix_micros("wm_before"), F.unix_micros("window_end")
    windows = marked.groupBy("route", "watermark_n", "window_start", *KEY_COLUMNS).agg(
        F.count("*").alias("_all"),
        F.count_if(F.col("status") == ON_TIME).alias("_on_time"),
        *[F.count_if(wm.isNull() | (wm < end + F.lit(s * _US))).alias(f"_counted_{s}") for s in lateness_seconds],
    )
    outcomes = [
        F.struct(
            F.lit(s).alias("lateness_seconds"),
            F.sum(f"_counted_{s}").alias("counted"),
            F.sum(F.col("_all") - F.col(f"_counted_{s}")).alias("too_late"),
            F.count_if(F.col(f"_counted_{s}") > 0).alias("results"),
            # A window fires once for its punctual records, and for each late one.
            (F.count_if(F.col("_on_time") > 0) + F.sum(F.col(f"_counted_{s}") - F.col("_on_time"))).alias("emissions"),
        )
        for s in lateness_seconds
    ]
    settings = windows.groupBy("route", "watermark_n").agg(F.array(*outcomes).alias("_outcomes"))
    return settings.select("route", "watermark_n", F.inline("_outcomes"))


def fill_event_time(
    df: DataFrame,
    on_null: str = "previous",
    keys: Sequence[str] = ("route",),
    order_col: str = "arrival_seq",
    time_col: str = "event_time",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    bucket_width: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Give rows without an event time the time of the previous timed row.

    Returns ``(assigned, quarantine)``. With ``on_null="previous"`` a row
    without a time takes the time of the nearest earlier row of its sequence
    that had its own (``filled`` true); rows with no such predecessor go to
    the quarantine. ``"quarantine"`` sends every row without a time there,
    and ``"fail"`` stops the job at the first one.

    The last known time is carried across buckets with the prefix scan, so
    a sequence is never gathered into one task.
    """
    if on_null not in ("previous", "quarantine", "fail"):
        raise ValueError("on_null must be 'previous', 'quarantine' or 'fail'")
    if on_null == "fail":
        # The check sits in a filter so that it is evaluated for every row;
        # a column that nothing reads would be pruned away.
        failure = F.raise_error(F.concat(F.lit("missing event time at "), F.col(order_col).cast("string")))
        checked = df.where(F.when(F.col(time_col).isNull(), failure.isNull()).otherwise(F.lit(True)))
        return checked.withColumn("filled", F.lit(False)), df.limit(0)
    if on_null == "quarantine":
        return (
            df.where(F.col(time_col).isNotNull()).withColumn("filled", F.lit(False)),
            df.where(F.col(time_col).isNull()),
        )
    bucketing = plan_buckets(df, order_col, rows_per_bucket, bucket_width)
    rows = with_bucket(df, order_col, bucketing)
    # Every bucket gets a summary row, also one holding only rows without a
    # time, so that each bucket receives its carry.
    summary = rows.groupBy(*partition_keys(keys)).agg(
        F.max_by(F.col(time_col), F.when(F.col(time_col).isNotNull(), F.col(order_col))).alias("_blast")
    )
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *partition_keys(keys), F.last("_blast", ignorenulls=True).over(earlier).alias("_carry")
    )
    joined = rows.join(carry, on=partition_keys(keys), how="left")
    within = Window.partitionBy(*partition_keys(keys)).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous = F.coalesce(F.last(time_col, ignorenulls=True).over(within), F.col("_carry"))
    filled = joined.withColumn("filled", F.col(time_col).isNull()).withColumn(
        time_col, F.coalesce(F.col(time_col), previous)
    )
    filled = filled.drop(BUCKET, "_carry")
    assigned = filled.where(F.col(time_col).isNotNull())
    quarantine = filled.where(F.col(time_col).isNull()).drop("filled")
    return assigned, quarantine
