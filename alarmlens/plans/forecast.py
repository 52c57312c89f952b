"""How likely each piece of equipment is to fail on a day, learned from earlier days.

Every piece of equipment is described by what it did before the day: on how
many days it failed, how many failures it reported, lately and in all, and how
busy it was. A logistic regression over the two weeks before the first scored
day weighs these. Nothing of a scored day or a later one enters its prediction.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmlens.functions.time import utc_date
from alarmlens.schema import ALARM_EQUIPMENT_FAILED
from alarmlens.session import materialize
from alarmlens.sources import tables

EQUIPMENT_COLUMNS = ("station_id", "datapoint_id")
SCORED_DAYS = 7
LEARNED_DAYS = 14
RECENT_DAYS = 7
_FEATURES = ("failed_days", "recent_failed_days", "failures", "alarms")
# Predictions keep this distance from 0 and 1.
_EDGE = 1e-6


def _log_odds(part: Column, whole: Column) -> Column:
    return F.log((part + 0.5) / (whole - part + 0.5))


def equipment_days(records: DataFrame, first: int, last: int) -> DataFrame:
    """Equipment on the days ``first`` to ``last`` (since 1970), with what it did before each, and whether it ``failed``.

    Equipment has a row from the day after its first record on. Records are
    summed by day first, so a busy one costs no more than its number of days.
    """
    day = F.unix_date(utc_date("event_time")).alias("day")
    daily = records.where("event_time is not null").groupBy(*EQUIPMENT_COLUMNS, day)
    daily = daily.agg(F.count("*").alias("alarms"), F.count_if(F.col("alarm_id") == ALARM_EQUIPMENT_FAILED).alias("failures"))
    begun = daily.groupBy(*EQUIPMENT_COLUMNS).agg((F.min("day") + 1).alias("begin")).where(F.col("begin") <= last)
    zero = F.lit(0).cast("long")
    asked = begun.select(
        *EQUIPMENT_COLUMNS, F.explode(F.sequence(F.greatest("begin", F.lit(first)), F.lit(last))).alias("day"), zero.alias("alarms"), zero.alias("failures")
    )
    days = daily.unionByName(asked).groupBy(*EQUIPMENT_COLUMNS, "day").agg(F.sum("alarms").alias("n"), F.sum("failures").alias("f"))
    days = days.withColumn("failed", F.col("f") > 0)

    by_day = Window.partitionBy(*EQUIPMENT_COLUMNS).orderBy("day")
    before, lately = by_day.rangeBetween(Window.unboundedPreceding, -1), by_day.rangeBetween(-RECENT_DAYS, -1)
    age = F.col("day") - F.min("day").over(before)
    failed = F.col("failed").cast("int")
    described = days.select(
        *EQUIPMENT_COLUMNS,
        "day",
        "failed",
        _log_odds(F.sum(failed).over(before), age).alias("failed_days"),
        _log_odds(F.sum(failed).over(lately), F.least(age, F.lit(RECENT_DAYS))).alias("recent_failed_days"),
        F.log((F.sum("f").over(before) + 0.5) / age).alias("failures"),
        F.log(F.sum("n").over(before) / age).alias("alarms"),
    )
    return described.where(F.col("day").between(first, last) & F.col("alarms").isNotNull())


def forecast(records: DataFrame, scored_days: int = SCORED_DAYS, learned_days: int = LEARNED_DAYS) -> DataFrame:
    """``day``, equipment, ``probability`` of a failure and whether it ``failed``, for the last days of the records.

    If the days to learn from hold only failures or none, every prediction is
    their smoothed share.
    """
    last = records.agg(F.max(F.unix_date(utc_date("event_time")))).first()[0] or 0
    start = last - scored_days + 1
    days = materialize(VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(equipment_days(records, start - learned_days, last)))
    known, asked = days.where(F.col("day") < start), days.where(F.col("day") >= start)
    rows, failed = known.agg(F.count("*"), F.count_if("failed")).first()
    if 0 < failed < rows:
        learner = LogisticRegression(labelCol="label", regParam=1e-4, probabilityCol="chances")
        asked = learner.fit(known.withColumn("label", F.col("failed").cast("double"))).transform(asked)
        chance = vector_to_array("chances")[1]
    else:
        chance = F.lit((failed + 0.5) / (rows + 1))
    probability = F.greatest(F.lit(_EDGE), F.least(F.lit(1 - _EDGE), chance))
    return asked.select(F.date_from_unix_date("day").alias("day"), *EQUIPMENT_COLUMNS, probability.alias("probability"), "failed")


def failure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of a failure in the last week of the alarm stream, per equipment and day."""
    return forecast(tables.alarm_records(spark, data_dir).select(*EQUIPMENT_COLUMNS, "alarm_id", "event_time"))
