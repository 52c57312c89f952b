"""Hot sequences and keys are split: bucket sizes stay bounded and results
do not depend on how the work was cut."""

from __future__ import annotations

from pyspark.sql import functions as F

from alarmlens.operators.prefix_scan import BUCKET, plan_buckets, with_bucket
from alarmlens.operators.ranges import trailing_counts
from alarmlens.plans import replay


def test_hot_route_is_cut_into_bounded_buckets(spark, sf_mid):
    routed = replay.routed_records(spark, sf_mid).where(F.col("event_time").isNotNull())
    hot = routed.groupBy("route").count().orderBy(F.desc("count")).first()
    bucketing = plan_buckets(routed, "arrival_seq", rows_per_bucket=500)
    sizes = with_bucket(routed, "arrival_seq", bucketing).where(F.col("route") == hot["route"]).groupBy(BUCKET).count()
    stats = sizes.agg(F.count(F.lit(1)).alias("buckets"), F.max("count").alias("largest")).first()
    assert stats["buckets"] >= hot["count"] // 1000
    assert stats["largest"] <= 3 * 500


def test_trailing_counts_do_not_depend_on_bucket_size(spark, sf_mid):
    failures = spark.read.parquet(f"{sf_mid}/alarm_records.parquet").where(
        (F.col("alarm_id") == 303) & F.col("event_time").isNotNull()
    )
    lookbacks = {"n_hour": 3600, "n_10min": 600}
    keys = ("station_id", "datapoint_id")
    whole = trailing_counts(failures, keys, lookbacks)
    for bucket_seconds in (300, 1800, 7200):
        cut = trailing_counts(failures, keys, lookbacks, bucket_seconds=bucket_seconds)
        assert whole.exceptAll(cut).count() == 0 and cut.exceptAll(whole).count() == 0


def test_long_sequences_are_cut_into_buckets_of_bounded_size(spark):
    """A task holds one bucket, so its memory must not grow with the sequence."""
    rows = spark.range(4_000_000)
    sizes = with_bucket(rows, "id", plan_buckets(rows, "id")).groupBy(BUCKET).count()
    assert sizes.agg(F.max("count")).first()[0] < 400_000
