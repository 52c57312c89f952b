"""Event-time watermarks over a sequence in arrival order.

Three definitions, each computed per sequence (by default per ``route``) over
the rows that have an event time, in order of ``arrival_seq``:

- ``bounded``: the greatest event time so far minus a fixed delay.
- ``top_n`` (count-based): with ``k = max(N - 1, 1)``, the greater of the
  sequence's first event time and the k-th largest *distinct* event time so
  far.
- ``last_n`` (count-based, window form): the running maximum of the oldest
  event time among the last N records.

Each function returns its input rows that have an event time, with two more
columns: ``watermark`` (after the row) and ``wm_before`` (after the previous
row of the same sequence; null for its first row). All three are computed
with the bucketed prefix scan of :mod:`alarmlens.operators.prefix_scan`, so a
hot sequence is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alarmlens.functions.time import duration_seconds
from alarmlens.session import materialize
from alarmlens.operators.prefix_scan import (
    BUCKET,
    ROWS_PER_BUCKET,
    partition_keys,
    plan_buckets,
    with_bucket,
)

_US = 1_000_000
_T = "_t"


def _n_column(n: int | str) -> Column:
    return F.lit(int(n)) if isinstance(n, int) else F.col(n).cast("int")


def _prepare(
    df: DataFrame, order_col: str, time_col: str, rows_per_bucket: int, bucket_width: int | None
) -> DataFrame:
    timed = df.where(F.col(time_col).isNotNull()).withColumn(_T, F.unix_micros(time_col))
    bucketing = plan_buckets(timed, order_col, rows_per_bucket, bucket_width)
    return with_bucket(timed, order_col, bucketing)


def _small(df: DataFrame) -> DataFrame:
    """Materialise a small per-bucket table once, cutting its lineage.

    The table has one row per sequence and bucket. It is written to the
    session's checkpoint folder when one is set, so that the joins that read
    it neither recompute the summary scan nor depend on executors that held
    it.
    """
    return materialize(df)


def _join_carry(rows: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    # The carry has one row per sequence and bucket, far fewer than the rows;
    # the join lets adaptive execution broadcast it when its measured size is
    # small and shuffle otherwise.
    return rows.join(carry, on=partition_keys(keys), how="left")


def _finish(out: DataFrame, after: Column, before: Column, drop: Sequence[str]) -> DataFrame:
    return (
        out.withColumn("watermark", F.timestamp_micros(after))
        .withColumn("wm_before", F.timestamp_micros(before))
        .drop(*drop)
    )


def bounded_watermark(
    df: DataFrame,
    delay: str | int = 0,
    keys: Sequence[str] = ("route",),
    order_col: str = "arrival_seq",
    time_col: str = "event_time",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    bucket_width: int | None = None,
) -> DataFrame:
    """Greatest event time so far minus ``delay``, per sequence."""
    delay_us = duration_seconds(delay) * _US
    rows = _prepare(df, order_col, time_col, rows_per_bucket, bucket_width)
    summary = rows.groupBy(*partition_keys(keys)).agg(F.max(_T).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = _small(summary.select(*partition_keys(keys), F.max("_bmax").over(earlier).alias("_carry")))
    joined = _join_carry(rows, carry, keys)
    within = Window.partitionBy(*partition_keys(keys)).orderBy(order_col)
    run = F.max(_T).over(within.rowsBetween(Window.unboundedPreceding, 0))
    prev = F.max(_T).over(within.rowsBetween(Window.unboundedPreceding, -1))
    after = F.greatest(F.col("_carry"), run) - F.lit(delay_us)
    before = F.greatest(F.col("_carry"), prev) - F.lit(delay_us)
    return _finish(joined, after, before, [_T, BUCKET, "_carry"])


# --- top_n ---------------------------------------------------------------


def running_kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """k-th largest over every prefix of ``values`` (distinct; ``-inf`` = absent).

    Vectorised: value ``v_j`` is at most the k-th largest from the first
    position ``T_j`` at which k values ``>= v_j`` have arrived, that is
    ``max(j, P_j)`` where ``P_j`` is the (k-1)-th smallest position among the
    strictly greater values. Sorting by value turns ``P`` into a running
    (k-1)-th order statistic of positions, which recurses down to a running
    minimum. The answer is the running maximum of ``v_j`` placed at ``T_j``.
    Returns ``-inf`` where fewer than k values have arrived.
    """
    n = len(values)
    if n == 0:
        return values.astype(float)
    if k <= 1:
        return np.maximum.accumulate(values)
    order = np.argsort(-values, kind="stable")
    positions = order.astype(float)
    kth_earliest = running_kth_largest(-positions, k - 1)
    excl = np.empty(n)
    excl[0] = -np.inf
    excl[1:] = kth_earliest[:-1]
    reach = np.maximum(positions, -excl)
    placed = np.full(n, -np.inf)
    ok = np.isfinite(reach) & np.isfinite(values[order])
    np.maximum.at(placed, reach[ok].astype(np.int64), values[order][ok])
    return np.maximum.accumulate(placed)


def _top_n_values(times: np.ndarray, carried: np.ndarray, k: int) -> np.ndarray:
    """k-th largest distinct time after each of ``times``, following ``carried``.

    Returns int64 microseconds, with ``iinfo.min`` where fewer than k distinct.
    """
    seq = np.concatenate([carried.astype(np.int64), times.astype(np.int64)])
    if len(seq) == 0:
        return np.empty(0, dtype=np.int64)
    uniq, first_idx, ranks = np.unique(seq, return_index=True, return_inverse=True)
    is_first = np.zeros(len(seq), dtype=bool)
    is_first[first_idx] = True
    values = np.where(is_first, ranks.astype(float), -np.inf)
    kth = running_kth_largest(values, k)[len(carried):]
    absent = np.iinfo(np.int64).min
    out = np.full(len(kth), absent, dtype=np.int64)
    found = np.isfinite(kth)
    out[found] = uniq[kth[found].astype(np.int64)]
    return out


def _rows_by_key(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[tuple[tuple, np.ndarray]]:
    """The places of each key's rows in a batch, in order."""
    codes = np.zeros(batch.num_rows, dtype=np.int64)
    for name in keys:
        own = batch.column(name).dictionary_encode(null_encoding="encode")
        codes = codes * len(own.dictionary) + own.indices.to_numpy()
    for code in np.unique(codes):
        rows = np.flatnonzero(codes == code)
        yield tuple(batch.column(name)[rows[0]].as_py() for name in keys), rows


def _top_n_batches(keys: Sequence[str], columns: Sequence[str]):
    """Watermarks of rows in arrival order, batch by batch.

    The times carried into all buckets come first, in rows with ``_k`` set
    that are left out of the result. Only a bucket's k largest times are kept
    between batches.
    """
    absent = np.iinfo(np.int64).min

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, tuple[int, int, np.ndarray]] = {}
        for batch in batches:
            carried, timed = (batch.column(name).is_valid().to_numpy(zero_copy_only=False) for name in ("_k", _T))
            times = batch.column(_T).fill_null(0).to_numpy()
            after, before = np.empty(len(times), dtype=np.int64), np.empty(len(times), dtype=np.int64)
            for key, rows in _rows_by_key(batch, keys):
                if carried[rows[0]]:
                    k, first = (batch.column(name)[rows[0]].as_py() for name in ("_k", "_first"))
                    top = states[key][2] if key in states else np.empty(0, dtype=np.int64)
                    states[key] = k, first, np.concatenate([top, times[rows[carried[rows] & timed[rows]]]])
                    rows = rows[~carried[rows]]
                if len(rows):
                    k, first, top = states[key]
                    last = absent if not len(top) else max(top.min(), first) if len(top) >= k else first
                    now = np.maximum(_top_n_values(times[rows], top, k), first)
                    after[rows], before[rows] = now, np.concatenate([[last], now[:-1]])
                    states[key] = k, first, np.unique(np.concatenate([top, times[rows]]))[-k:]
            out = [batch.column(name) for name in columns]
            out += [pa.array(values, mask=values == absent) for values in (after, before)]
            yield pa.RecordBatch.from_arrays(out, names=[*columns, "_after", "_before"]).filter(pa.array(~carried))

    return run


def _merge_top(arrays, k: int) -> list[int]:
    merged: set[int] = set()
    for a in arrays:
        if a is not None:
            merged.update(int(x) for x in a)
    return sorted(merged, reverse=True)[:k]


def _top_n_fold(keys: Sequence[str]):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BUCKET).reset_index(drop=True)
        k = int(pdf["_k"].iloc[0])
        init = pdf["_init_top"].iloc[0]
        state = _merge_top([init], k)
        first_init = pdf["_init_first"].iloc[0]
        first = None if pd.isna(first_init) else int(first_init)
        if first is None:
            first = int(pdf["_bfirst"].iloc[0])
        carries = []
        for top in pdf["_btop"]:
            carries.append(list(state) if state else None)
            state = _merge_top([state, top], k)
        out = pdf[[*keys, BUCKET]].copy()
        out["_carry"] = carries
        out["_first"] = first
        out["_k"] = k
        return out

    return fold


def top_n_watermark(
    df: DataFrame,
    n: int | str,
    keys: Sequence[str] = ("route",),
    order_col: str = "arrival_seq",
    time_col: str = "event_time",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    bucket_width: int | None = None,
    initial: DataFrame | None = None,
) -> DataFrame:
    """The count-based watermark after each row, per sequence.

    ``n`` is the watermark size, a number or the name of a column that is
    constant within a sequence (such as ``watermark_n`` from the bindings).
    ``initial`` optionally seeds sequences with state from earlier input:
    ``keys``, ``top`` (the k largest distinct times, as microseconds) and
    ``first`` (the sequence's first time, microseconds); see
    :func:`top_n_state`.
    """
    rows = _prepare(df, order_col, time_col, rows_per_bucket, bucket_width)
    rows = rows.withColumn("_k", F.greatest(_n_column(n) - 1, F.lit(1)))
    summary = rows.groupBy(*partition_keys(keys)).agg(
        F.first("_k").alias("_k"),
        F.min_by(_T, order_col).alias("_bfirst"),
        F.collect_set(_T).alias("_bset"),
    )
    summary = summary.select(
        *partition_keys(keys),
        "_k",
        "_bfirst",
        F.slice(F.sort_array("_bset", asc=False), 1, F.col("_k")).alias("_btop"),
    )
    if initial is not None:
        init = initial.select(*keys, F.col("top").alias("_init_top"), F.col("first").alias("_init_first"))
        summary = summary.join(init, on=list(keys), how="left")
    else:
        summary = summary.withColumn("_init_top", F.lit(None).cast("array<long>")).withColumn(
            "_init_first", F.lit(None).cast("long")
        )
    fold_schema = T.StructType(
        [summary.schema[c] for c in partition_keys(keys)]
        + [
            T.StructField("_carry", T.ArrayType(T.LongType())),
            T.StructField("_first", T.LongType()),
            T.StructField("_k", T.IntegerType()),
        ]
    )
    carry = _small(summary.groupBy(*keys).applyInPandas(_top_n_fold(keys), fold_schema))
    rows = rows.drop("_k")
    ts_cols = [f.name for f in rows.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
    as_micros = rows.select(*[F.unix_micros(c).alias(c) if c in ts_cols else F.col(c) for c in rows.columns])
    out_schema = T.StructType(
        [*as_micros.schema.fields, T.StructField("_after", T.LongType()), T.StructField("_before", T.LongType())]
    )
    # The times carried into a bucket travel as rows of their own. Without an order
    # value they sort first, so a task reads one stream and holds a batch, not a bucket.
    carry = carry.select(*partition_keys(keys), "_k", "_first", F.explode_outer("_carry").alias(_T))
    stream = as_micros.unionByName(carry, allowMissingColumns=True).repartition(*partition_keys(keys))
    run = _top_n_batches(partition_keys(keys), as_micros.columns)
    done = stream.sortWithinPartitions(order_col).mapInArrow(run, out_schema)
    restored = done.select(
        *[
            F.timestamp_micros(c).alias(c) if c in ts_cols else F.col(c)
            for c in done.columns
        ]
    )
    return _finish(restored, F.col("_after"), F.col("_before"), [_T, BUCKET, "_after", "_before"])


def top_n_state(
    df: DataFrame,
    n: int | str,
    keys: Sequence[str] = ("route",),
    order_col: str = "arrival_seq",
    time_col: str = "event_time",
    initial: DataFrame | None = None,
) -> DataFrame:
    """State of the count-based watermark after all rows, per sequence.

    Columns: ``keys``, ``k``, ``top`` (k largest distinct times,
    microseconds, descending), ``first`` (first time, microseconds) and
    ``watermark``. ``initial`` is an earlier state in the same layout.
    Seeds the next run of :func:`top_n_watermark` on later input. Per
    sequence the work is a partial aggregate of the k largest values per
    task, so it never gathers a sequence's rows.
    """
    timed = df.where(F.col(time_col).isNotNull()).withColumn(_T, F.unix_micros(time_col))
    timed = timed.withColumn("_k", F.greatest(_n_column(n) - 1, F.lit(1)))
    per_task = timed.groupBy(*keys, F.spark_partition_id().alias("_part")).agg(
        F.first("_k").alias("_k"),
        F.min_by(F.struct(F.col(order_col).alias("o"), F.col(_T).alias("t")), order_col).alias("_f"),
        F.collect_set(_T).alias("_set"),
    )
    per_task = per_task.select(
        *keys, "_k", "_f", F.slice(F.sort_array("_set", asc=False), 1, F.col("_k")).alias("_top")
    )
    merged = per_task.groupBy(*keys).agg(
        F.first("_k").alias("_k"),
        F.min("_f").alias("_f"),
        F.flatten(F.collect_list("_top")).alias("_all"),
    )
    if initial is not None:
        init = initial.select(
            *keys, F.col("top").alias("_it"), F.col("first").alias("_if"), F.col("k").alias("_ik")
        )
        merged = merged.join(init, on=list(keys), how="full")
        merged = merged.select(
            *keys,
            F.coalesce("_k", "_ik").alias("_k"),
            F.coalesce(F.col("_if"), F.col("_f.t")).alias("first"),
            F.concat(F.coalesce("_all", F.array().cast("array<long>")), F.coalesce("_it", F.array().cast("array<long>"))).alias("_all"),
        )
    else:
        merged = merged.select(*keys, "_k", F.col("_f.t").alias("first"), "_all")
    top = F.slice(F.sort_array(F.array_distinct("_all"), asc=False), 1, F.col("_k"))
    kth = F.when(F.size(top) >= F.col("_k"), F.element_at(top, F.col("_k")))
    return merged.select(
        *keys,
        F.col("_k").cast("int").alias("k"),
        top.alias("top"),
        "first",
        F.timestamp_micros(F.greatest("first", kth)).alias("watermark"),
    )


# --- last_n --------------------------------------------------------------


def _last_n_fold(keys: Sequence[str]):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BUCKET).reset_index(drop=True)
        n = int(pdf["_n"].iloc[0])
        tail: list[int] = []
        best: int | None = None
        tails, bests = [], []
        for head, inner, times_tail in zip(pdf["_head"], pdf["_inner"], pdf["_tail"]):
            tails.append(list(tail) if tail else None)
            bests.append(best)
            head = [int(x) for x in head]
            window = tail + head
            for p in range(len(head)):
                # Window of the record at head position p: the last n records
                # ending at it, reaching back into the carried tail.
                end = len(tail) + p + 1
                m = min(window[max(0, end - n):end])
                best = m if best is None else max(best, m)
            if inner is not None and not pd.isna(inner):
                best = int(inner) if best is None else max(best, int(inner))
            keep = n - 1
            joined = tail + [int(x) for x in times_tail]
            tail = joined[-keep:] if keep > 0 else []
        out = pdf[[*keys, BUCKET]].copy()
        out["_ctail"] = tails
        out["_cbest"] = pd.array(bests, dtype="Int64")
        return out

    return fold


def last_n_watermark(
    df: DataFrame,
    n: int | str,
    keys: Sequence[str] = ("route",),
    order_col: str = "arrival_seq",
    time_col: str = "event_time",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    bucket_width: int | None = None,
    max_n: int | None = None,
) -> DataFrame:
    """Running maximum of the oldest time among the last N rows, per sequence.

    ``n`` is a number or a column constant within a sequence; ``max_n``
    bounds it when it is a column (read from the data when not given).
    """
    rows = _prepare(df, order_col, time_col, rows_per_bucket, bucket_width)
    rows = rows.withColumn("_n", F.greatest(_n_column(n), F.lit(1)))
    if max_n is None:
        max_n = int(n) if isinstance(n, int) else int(rows.agg(F.max("_n")).first()[0] or 1)
    within = Window.partitionBy(*partition_keys(keys)).orderBy(order_col)
    recent = F.collect_list(_T).over(within.rowsBetween(-(max_n - 1), 0))
    rows = rows.withColumn("_pos", F.row_number().over(within) - 1).withColumn(
        "_cnt", F.count(F.lit(1)).over(Window.partitionBy(*partition_keys(keys)))
    )
    last_n = F.slice(recent, F.greatest(F.size(recent) - F.col("_n") + 1, F.lit(1)), F.col("_n"))
    rows = rows.withColumn("_inwin", F.array_min(last_n))
    summary = rows.groupBy(*partition_keys(keys)).agg(
        F.first("_n").alias("_n"),
        F.max(F.when(F.col("_pos") >= F.col("_n") - 1, F.col("_inwin"))).alias("_inner"),
        F.array_sort(
            F.collect_list(F.when(F.col("_pos") < F.col("_n") - 1, F.struct("_pos", _T)))
        ).alias("_h"),
        F.array_sort(
            F.collect_list(F.when(F.col("_pos") >= F.col("_cnt") - F.col("_n") + 1, F.struct("_pos", _T)))
        ).alias("_tl"),
    )
    summary = summary.select(
        *partition_keys(keys),
        "_n",
        "_inner",
        F.transform("_h", lambda s: s[_T]).alias("_head"),
        F.transform("_tl", lambda s: s[_T]).alias("_tail"),
    )
    fold_schema = T.StructType(
        [summary.schema[c] for c in partition_keys(keys)]
        + [T.StructField("_ctail", T.ArrayType(T.LongType())), T.StructField("_cbest", T.LongType())]
    )
    carry = _small(summary.groupBy(*keys).applyInPandas(_last_n_fold(keys), fold_schema))
    joined = _join_carry(rows, carry, keys)
    need = F.col("_n") - 1 - F.col("_pos")
    ctail = F.coalesce(F.col("_ctail"), F.array().cast("array<long>"))
    from_carry = F.when(
        need > 0,
        F.array_min(F.slice(ctail, F.greatest(F.size(ctail) - need + 1, F.lit(1)), F.greatest(need, F.lit(1)))),
    )
    joined = joined.withColumn("_m", F.least(F.col("_inwin"), from_carry))
    run = F.max("_m").over(within.rowsBetween(Window.unboundedPreceding, 0))
    prev = F.max("_m").over(within.rowsBetween(Window.unboundedPreceding, -1))
    after = F.greatest(F.col("_cbest"), run)
    before = F.greatest(F.col("_cbest"), prev)
    return _finish(
        joined, after, before, [_T, BUCKET, "_n", "_pos", "_cnt", "_inwin", "_ctail", "_cbest", "_m"]
    )


def watermarks(df: DataFrame, mode: str, n: int | str = 10, delay: str | int = 0, **kwargs) -> DataFrame:
    """Dispatch to ``top_n``, ``last_n`` or ``bounded``."""
    if mode == "top_n":
        return top_n_watermark(df, n, **kwargs)
    if mode == "last_n":
        return last_n_watermark(df, n, **kwargs)
    if mode == "bounded":
        return bounded_watermark(df, delay, **kwargs)
    raise ValueError(f"unknown watermark mode {mode!r}")
