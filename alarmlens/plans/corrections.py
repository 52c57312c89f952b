"""Keeping stored results right after a run: folding late records back in, and finding wrong results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlens.functions.json import parse_alarm_frame
from alarmlens.functions.time import add_seconds, duration_seconds, utc_date
from alarmlens.operators.joins import lookup_join
from alarmlens.operators.lateness import TOO_LATE, fill_event_time, with_status
from alarmlens.operators.latest import RESULT_GROUP
from alarmlens.operators.routing import route_alarms
from alarmlens.operators.windows import windowed_count
from alarmlens.plans.replay import _COUNT_COLUMNS, replay_counts, routed_records, statused_records
from alarmlens.plans.results import latest_results_of
from alarmlens.schema import KEY_COLUMNS, WINDOW_SIZE
from alarmlens.session import materialize, work_dir
from alarmlens.sources import tables
from alarmlens.sources.messages import with_parsed
from alarmlens.streaming.results import results_store
from alarmlens.streaming.store import day_text


def corrected_counts(statused: DataFrame) -> DataFrame:
    """Windows that lost records to lateness: streamed, late and corrected counts."""
    late = F.col("status") == TOO_LATE
    counts = statused.groupBy("route", "window_start", "window_end", *KEY_COLUMNS).agg(
        F.count_if(~late).alias("streamed_count"), F.count_if(late).alias("late_count"), F.count("*").alias("corrected_count")
    )
    return counts.where("late_count > 0")


def apply_corrections(corrected: DataFrame, store_dir: str) -> int:
    """Write corrected counts to the stored results, and return how many results changed.

    Only results that differ from their corrected count are written, as one
    more emission of their last batch. A second run therefore changes nothing,
    and a later emission of the stream still replaces a correction.
    """
    spark, store = corrected.sparkSession, results_store(store_dir)
    corrected = materialize(corrected)
    days = [row.day for row in corrected.select(day_text("window_start").alias("day")).distinct().collect()]
    stored = store.read(spark, days).select(*RESULT_GROUP, "batch_id", F.col("alarm_count").alias("stored_count"))
    wrong = corrected.join(stored, list(RESULT_GROUP), "left").where(~F.col("corrected_count").eqNullSafe(F.col("stored_count")))
    emissions = wrong.select(
        F.coalesce("batch_id", F.lit(0)).cast("long").alias("batch_id"),
        *[name for name in store.schema.names if name in corrected.columns],
        F.col("corrected_count").alias("alarm_count"),
        F.current_timestamp().alias("emitted_at"),
    )
    emissions = materialize(emissions)
    changed = emissions.count()
    if changed:
        store.merge(emissions, store.manifest(spark)[0] + 1)
    return changed


def late_output_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alarm stream into stored results, then correct the windows that lost late records."""
    statused = materialize(statused_records(routed_records(spark, data_dir, _COUNT_COLUMNS)))
    store_dir = work_dir(spark, "backfill")
    streamed = replay_counts(statused).withColumns({"batch_id": F.lit(0).cast("long"), "emitted_at": F.current_timestamp()})
    results_store(store_dir).merge(streamed, 0)
    corrected = corrected_counts(statused)
    apply_corrections(corrected, store_dir)
    return corrected


def recovered_messages(messages: DataFrame, bindings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give messages without a usable event time that of their route's previous good message.

    Returns the recovered records, and the messages that stay in quarantine
    (``msg_offset``, ``payload``, ``reason``): broken ones, those without a
    route and those before their route's first good message.
    """
    parsed = with_parsed(messages.select("msg_offset", "payload"))
    bad = materialize(parsed.where("status <> 'ok'").select("msg_offset", "payload", F.col("status").alias("reason")))
    columns = ["msg_offset", "event_time", *KEY_COLUMNS]
    # Read again as if the time were missing: what is still broken has other faults.
    timeless = parse_alarm_frame(bad, read_time=False).where("status = 'null_time'").select(*columns)
    routed = route_alarms(parsed.where("status = 'ok'").select(*columns).unionByName(timeless), bindings)
    filled, _ = fill_event_time(routed, order_col="msg_offset")
    recovered = materialize(filled.where("filled").drop("filled"))
    return recovered, bad.join(recovered.select("msg_offset"), "msg_offset", "left_anti")


def counts_with_recovered(recovered: DataFrame, streamed: DataFrame) -> DataFrame:
    """Windows that gain recovered records: streamed, recovered and corrected counts."""
    added = windowed_count(recovered, leading=("route",)).withColumnRenamed("alarm_count", "recovered_count")
    known = streamed.select(*RESULT_GROUP, F.col("alarm_count").alias("streamed"))
    both = added.join(known, list(RESULT_GROUP), "left").withColumn("streamed_count", F.coalesce("streamed", F.lit(0)).cast("long"))
    total = (F.col("streamed_count") + F.col("recovered_count")).alias("corrected_count")
    return both.select("route", "window_start", "window_end", *KEY_COLUMNS, "streamed_count", "recovered_count", total)


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add quarantined messages without a usable event time to the streamed counts."""
    messages, bindings = tables.alarm_messages(spark, data_dir), tables.bindings(spark, data_dir)
    ok = with_parsed(messages.select("msg_offset", "payload")).where("status = 'ok'").select("msg_offset", "event_time", *KEY_COLUMNS)
    routed = route_alarms(ok, bindings, extra_columns=("watermark_n",))
    streamed = materialize(replay_counts(with_status(routed, order_col="msg_offset")))
    recovered, remaining = recovered_messages(messages, bindings)
    corrected = materialize(counts_with_recovered(recovered, streamed))
    root = work_dir(spark, "recovery")
    results_store(f"{root}/results").merge(streamed.withColumns({"batch_id": F.lit(0).cast("long"), "emitted_at": F.current_timestamp()}), 0)
    apply_corrections(corrected, f"{root}/results")
    remaining.write.parquet(f"{root}/quarantine")
    return corrected


def differing_results(stored: DataFrame, expected: DataFrame, group: Sequence[str] = RESULT_GROUP) -> DataFrame:
    """Groups whose ``alarm_count`` differs between two tables of results, or that only one has.

    Both are first reduced to a checksum per route and day. Only parts whose
    checksums differ are compared row by row. Equal rows on both sides thus
    cost no shuffle.
    """
    part = ("route", "day")

    def sums(results: DataFrame, name: str) -> DataFrame:
        row = F.xxhash64(*group, "alarm_count").cast("decimal(20,0)")
        return results.groupBy(*part).agg(F.struct(F.count("*").alias("rows"), F.sum(row).alias("sum")).alias(name))

    stored, expected = (materialize(df.select(*group, "alarm_count", utc_date("window_start").alias("day"))) for df in (stored, expected))
    both = sums(stored, "left").join(sums(expected, "right"), list(part), "full")
    suspect = materialize(both.where(~F.col("left").eqNullSafe(F.col("right"))).select(*part))
    stored = lookup_join(stored, suspect, part).select(*group, F.col("alarm_count").alias("stored_count"))
    expected = lookup_join(expected, suspect, part).select(*group, F.col("alarm_count").alias("expected_count"))
    return stored.join(expected, list(group), "full").where(~F.col("stored_count").eqNullSafe(F.col("expected_count")))


def stored_results_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored results that were lost, are wrong or should not exist, by a replay of the alarm stream."""
    expected = replay_counts(statused_records(routed_records(spark, data_dir, _COUNT_COLUMNS)))
    found = differing_results(latest_results_of(tables.window_results(spark, data_dir)), expected)
    problem = (
        F.when(F.col("stored_count").isNull(), "lost")
        .when(F.col("expected_count").isNull(), "unexpected")
        .when(F.col("stored_count") < F.col("expected_count"), "too_low")
        .otherwise("too_high")
    )
    end = add_seconds("window_start", duration_seconds(WINDOW_SIZE))
    return found.select(
        "route", "window_start", end.alias("window_end"), *KEY_COLUMNS, "stored_count", "expected_count", problem.alias("problem")
    )
