"""Mix the documents of several sources to target weights, in words.

Each source has a share of all words as its target, at most ``MOST_COPIES``
times its own words. Entropy balancing finds the rate at which each document
is taken: of all rates up to ``MOST_COPIES`` that meet the source's target for
words, those closest to taking every document once. They have the form
exp(b * length), so a source with too many words loses long documents first,
and one with too few repeats them first. The number b of each source is the
optimum of a convex dual problem, found by Newton steps. Documents are counted
by length once, and each step is one aggregation over these counts.

Rates become whole copies without chance. Inside a source, documents are
ordered by size class, whole copies and then a hash of their id. Each class takes an
extra copy of as many documents as its words call for, and passes what is
missing or too much on to the next smaller class.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alarmlens.llm.storage import stored
from alarmlens.operators.joins import lookup_join

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Parts of a size class between which its extra copies can stop.
HASH_PARTS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source (input: ``source``, ``size`` of each document).

    Sources in code point order, null last, get ``weights`` in turn. A source
    whose share would exceed ``most`` times its words gets just that, and the
    others share the rest by weight. Returns ``source``, ``source_size``,
    ``documents`` and ``target``.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # From here on there is one row for each source.
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    sources = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))
    sources = sources.withColumn("full", F.col("source_size") * most / F.col("weight"))
    rising = Window.orderBy("full", "source")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    after = rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    # Words for each unit of weight, if all sources that fill up earlier are full.
    sources = sources.withColumn("level", left / F.sum("weight").over(after))
    level = F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "level"))).over(everything)["level"]
    target = F.least(F.col("source_size") * float(most), level * F.col("weight"))
    return sources.select("source", "source_size", "documents", target.alias("target"))


def _rate(most: int) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.col("b") * F.col("size") / F.col("scale")))


def balance(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES, steps: int = 60, exact: float = 1e-6) -> DataFrame:
    """The number ``b`` of each source's rates, with its ``scale`` (mean length).

    The derivative of a source's dual is the words that its rates take less
    the target. Newton steps on the logarithm of both start at b = 0, where
    every document is taken once, and end when all sources meet their targets
    to the part ``exact``. A step that leaves the range known to hold the
    optimum goes to its middle instead. Sources without words have b = 0.
    """
    top, key = math.log(most), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")
    lengths = stored(sizes.where("size > 0").groupBy(key, "size").agg(F.count("*").alias("n")))
    scale = F.greatest(F.col("source_size") / F.col("documents"), F.lit(1.0)).alias("scale")
    state = targets.select(key, "target", "source_size", scale)
    state = state.join(lengths.groupBy("key").agg(F.min("size").alias("shortest")), "key", "left")
    # At this b, even the shortest document is taken as often as possible.
    full, more = F.col("scale") * top / F.col("shortest"), F.col("target") > F.col("source_size")
    all_full = F.col("target") >= F.col("source_size") * (most * (1 - 1e-9))
    start = F.when(F.col("shortest").isNotNull() & more & all_full, full).otherwise(0.0)
    low, high = F.when(more, 0.0).otherwise(float("-inf")), F.when(more, full).otherwise(0.0)
    state = stored(state.select("key", "target", "scale", start.alias("b"), low.alias("low"), high.alias("high")))
    for _ in range(steps):
        tilt, taken = F.col("b") * F.col("size") / F.col("scale"), F.col("n") * F.col("size") * _rate(most)
        growing = F.when(tilt < top, taken * F.col("size") / F.col("scale")).otherwise(0.0)
        sums = lookup_join(lengths, state.select("key", "b", "scale"), "key").groupBy("key")
        state = state.join(sums.agg(F.sum(taken).alias("words"), F.sum(growing).alias("slope")), "key", "left")
        state = state.withColumn("gap", F.coalesce(F.log(F.try_divide("words", "target")), F.lit(0.0)))
        state = state.withColumns(
            {
                "low": F.when(F.col("gap") < 0, F.greatest("low", "b")).otherwise(F.col("low")),
                "high": F.when(F.col("gap") > 0, F.least("high", "b")).otherwise(F.col("high")),
                "newton": F.col("b") - F.try_divide(F.col("gap") * F.col("words"), F.col("slope")),
            }
        )
        wide = (F.col("low") > 0) & (F.col("high") > 4 * F.col("low"))
        middle = F.when(wide, F.sqrt(F.col("low") * F.col("high"))).otherwise((F.col("low") + F.col("high")) / 2)
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        moved = F.when(F.abs("gap") <= exact, F.col("b")).when(inside, F.col("newton")).otherwise(middle)
        state = stored(state.select("key", "target", "scale", moved.alias("b"), "low", "high", "gap"))
        if (state.agg(F.max(F.abs("gap"))).first()[0] or 0.0) <= exact:
            break
        state = state.drop("gap")
    return state.select("key", "b", "scale")


def _cuts(parts: pd.DataFrame) -> pd.DataFrame:
    """Where the extra copies of each class of one source stop."""
    missing, out = 0.0, []
    for (size_class, whole), own in sorted(parts.groupby(["size_class", "whole"]), key=lambda group: group[0], reverse=True):
        own = own.sort_values("part")
        missing += own["extra"].sum()
        taken = [0, *own["words"].cumsum()]
        stop = min(range(len(taken)), key=lambda k: (abs(taken[k] - missing), k))
        missing -= taken[stop]
        out.append((own["key"].iloc[0], size_class, whole, own["part"].iloc[stop - 1] + 1 if stop else 0))
    return pd.DataFrame(out, columns=["key", "size_class", "whole", "stop"])


def with_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    most: int = MOST_COPIES,
) -> DataFrame:
    """Add to each document how often the mix takes it.

    The result has the documents' columns in ``row`` and beside it ``size``
    (words; 0 for a null text), ``source_size``, ``target`` and ``copies``, at
    most ``most``. Results depend on ids, sizes and sources only, not on the
    order of rows. Documents without words cost nothing and are taken once.
    """
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    part = F.pmod(F.xxhash64(F.col(id_col), F.lit("copies")), F.lit(HASH_PARTS)).cast("int")
    columns = {"source": F.col(source_col).cast("string"), "key": key, "size": size, "part": part}
    small = stored(docs.select(*[c.alias(name) for name, c in columns.items()]))

    targets = stored(source_targets(small, weights, most))
    numbers = balance(small, targets, most)
    targets = targets.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source", "documents")
    numbers = stored(numbers.join(targets, "key"))

    size_class = F.floor(F.log2(F.col("size") + F.lit(1.0))).cast("int")
    # Rounding away the last digits keeps a rate of 3 from becoming 2.9999.
    rate = F.round(_rate(most), 9)
    whole = F.floor(rate).cast("int")
    extra = (rate - whole) * F.col("size")
    rated = lookup_join(small, numbers, "key").withColumns({"size_class": size_class, "whole": whole, "extra": extra})
    can_grow = F.sum(F.when(F.col("extra") > 0, F.col("size")).otherwise(0)).alias("words")
    parts = rated.groupBy("key", "size_class", "whole", "part").agg(F.sum("extra").alias("extra"), can_grow)
    stops = parts.groupBy("key").applyInPandas(_cuts, "key string, size_class int, whole int, stop int")
    # A size class has at most one stop for each whole number of copies.
    stops = stops.groupBy("key", "size_class").agg(F.map_from_entries(F.collect_list(F.struct("whole", "stop"))).alias("stops"))
    stops = stored(stops.join(numbers, "key"))

    found = docs.select(row, key.alias("key"), size.alias("size"), part.alias("part")).withColumn("size_class", size_class)
    found = lookup_join(found, stops, ["key", "size_class"])
    copies = whole + ((rate > whole) & (F.col("part") < F.col("stops")[whole])).cast("int")
    return found.select("row", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it."""
    taken = with_copies(docs, **options)
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """One row per document: id, words, its source's words and target, and the words taken."""
    id_col = options.get("id_col", "doc_id")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return with_copies(docs, **options).select(
        F.col(f"row.`{id_col}`").alias("doc_id"), "size", "source_size", "target", taken, "copies"
    )
