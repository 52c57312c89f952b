"""Routing: the producer's routing key and the key-to-route bindings.

The routing key is the text ``"303"`` for an equipment-failed alarm and the
sensor id otherwise, so alarm 303 wins over the sensor and a sensor whose id
is 303 shares the equipment key. Bindings map keys to routes; unbound keys are
dropped, or sent to a catch-all route when one is given.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlens.operators.joins import lookup_join
from alarmlens.schema import (
    ALARM_EQUIPMENT_FAILED,
    CATCH_ALL_ROUTE,
    DEFAULT_BINDINGS,
    EXTENDED_BINDINGS,
    PRESETS,
)


# Most bound keys turned into a scan filter; larger bindings only join.
_PREFILTER_MAX_KEYS = 1000


def routing_key(alarm_id: Column | str = "alarm_id", datapoint_id: Column | str = "datapoint_id") -> Column:
    """``"303"`` when the alarm is equipment-failed, else the sensor id as text."""
    a = F.col(alarm_id) if isinstance(alarm_id, str) else alarm_id
    d = F.col(datapoint_id) if isinstance(datapoint_id, str) else datapoint_id
    return F.when(a == ALARM_EQUIPMENT_FAILED, F.lit(str(ALARM_EQUIPMENT_FAILED))).otherwise(
        d.cast("string")
    )


def with_routing_key(df: DataFrame, name: str = "routing_key") -> DataFrame:
    """Attach the routing key to every record."""
    return df.withColumn(name, routing_key())


def route_of(
    key: Column | str = "routing_key",
    bindings: Mapping[str, str] = DEFAULT_BINDINGS,
    default: str | None = None,
) -> Column:
    """Route of a routing key under a small, fixed binding map, as a column.

    A ``CASE`` expression: no join, so it stays inside whole-stage codegen.
    Unbound keys give ``default`` (null unless a catch-all route is named).
    """
    k = F.col(key) if isinstance(key, str) else key
    expr = None
    for bound_key, route in bindings.items():
        expr = (F.when if expr is None else expr.when)(k == bound_key, F.lit(route))
    fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def key_matches(key: str) -> Column:
    """Rows whose routing key equals ``key``, tested on the numeric ids.

    Equivalent to ``routing_key() == key`` but without turning every sensor
    id into text, and simple enough to be pushed into the Parquet scan.
    """
    alarm, sensor = F.col("alarm_id"), F.col("datapoint_id")
    # Ids are written without leading zeros, and fit 32 bits.
    if not re.fullmatch(r"0|-?[1-9][0-9]{0,9}", key):
        return F.lit(False)
    if int(key) == ALARM_EQUIPMENT_FAILED:
        return (alarm == ALARM_EQUIPMENT_FAILED) | (sensor == ALARM_EQUIPMENT_FAILED)
    not_failed = alarm.isNull() | (alarm != ALARM_EQUIPMENT_FAILED)
    return not_failed & (sensor == int(key))


def route_by_ids(
    bindings: Mapping[str, str] = DEFAULT_BINDINGS, default: str | None = None
) -> Column:
    """Route under a fixed binding map, decided on the numeric ids."""
    expr = None
    for bound_key, route in bindings.items():
        expr = (F.when if expr is None else expr.when)(key_matches(bound_key), F.lit(route))
    fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def routed_predicate(
    bindings: Mapping[str, str] = DEFAULT_BINDINGS, routes: tuple[str, ...] | None = None
) -> Column:
    """Rows that land on one of ``routes`` (default: any bound route)."""
    cond = F.lit(False)
    for bound_key, route in bindings.items():
        if routes is None or route in routes:
            cond = cond | key_matches(bound_key)
    return cond


def route_records(
    df: DataFrame,
    bindings: Mapping[str, str] = DEFAULT_BINDINGS,
    default: str | None = None,
    keep_unrouted: bool = False,
    routes: tuple[str, ...] | None = None,
) -> DataFrame:
    """Add ``route`` from a fixed binding map; drop unrouted rows unless asked.

    With ``routes``, only rows of those routes are kept; the filter is on the
    ids, so it reaches the scan.
    """
    if routes is not None:
        df = df.where(routed_predicate(bindings, routes))
    elif not keep_unrouted and default is None:
        df = df.where(routed_predicate(bindings))
    return df.withColumn("route", route_by_ids(bindings, default))


def route_alarms(
    df: DataFrame,
    bindings: DataFrame,
    default: str | None = None,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Route records with a bindings table (``routing_key``, ``route``, ...).

    The bindings table is joined on the routing key; it is broadcast when its
    size is checked to be small. Rows with an unbound key are dropped, or take
    route ``default`` when one is given. ``extra_columns`` carries further
    bindings columns (such as ``watermark_n``) onto the rows.
    """
    lookup = bindings.select(
        F.col("routing_key").alias("_bound_key"), F.col("route"), *[F.col(c) for c in extra_columns]
    )
    if default is None:
        # The bound keys of a small bindings table become a filter on the
        # numeric ids ahead of the join, which the scan can apply.
        bound = bindings.select("routing_key").where(F.col("routing_key").isNotNull()).distinct()
        keys = [r[0] for r in bound.limit(_PREFILTER_MAX_KEYS + 1).collect()]
        if len(keys) <= _PREFILTER_MAX_KEYS:
            df = df.where(routed_predicate({k: k for k in keys}))
        keyed = df.withColumn("_bound_key", routing_key())
        return lookup_join(keyed, lookup, "_bound_key", "inner").drop("_bound_key")
    keyed = df.withColumn("_bound_key", routing_key())
    joined = lookup_join(keyed, lookup, "_bound_key", "left")
    return joined.withColumn("route", F.coalesce(F.col("route"), F.lit(default))).drop("_bound_key")


def default_bindings(spark: SparkSession) -> DataFrame:
    """The bindings of the three counting jobs, as a table."""
    rows = [(p.routing_key, p.route, p.queue_name, p.watermark_n) for p in PRESETS]
    return spark.createDataFrame(rows, "routing_key string, route string, queue_name string, watermark_n int")


def extended_bindings(bindings: DataFrame) -> DataFrame:
    """The given bindings plus the humidity route (key ``"115"``) if unbound."""
    spark = bindings.sparkSession
    extra = [(k, r) for k, r in EXTENDED_BINDINGS.items() if k not in DEFAULT_BINDINGS]
    added = spark.createDataFrame(extra, "routing_key string, route string")
    given = bindings.select("routing_key", "route")
    return given.unionByName(added.join(given, "routing_key", "left_anti"))


def route_alarms_extended(df: DataFrame, bindings: DataFrame) -> DataFrame:
    """Route with a humidity route added and every other key to ``other``."""
    return route_alarms(df, extended_bindings(bindings), default=CATCH_ALL_ROUTE)
