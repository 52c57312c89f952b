"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every id in ``links`` (columns ``a`` and ``b``, long).

    Returns ``id`` and ``component``, the smallest id of the component; ids
    without a link to another id are left out. Links are redrawn towards the
    smallest neighbour in alternating steps until each component is a star.
    Every step is a partial minimum and a join, so no id's neighbours meet in
    one array, and the number of steps grows with the logarithm of the size.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a is not null and b is not null")
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        # Larger neighbours of each id move to its smallest neighbour.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Then each id and its smaller neighbours.
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        links = stored(moved.union(least.select("a", F.col("low").alias("b"))).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
