"""Filter URLs by rules and by learned path templates, with column functions only.

Rules name a host and the beginning of a path. Where no rule fits, the URL's
template decides. The templates of a host form a tree over all segments of its
paths. Segments that vary (numbers, ids, dates, or a rare one of many at their
place) become wildcards, which merges their branches. Labelled URLs give each
branch a rate of blocked ones, and at every level the branches that do not
differ from their parent's rate merge as well. The rate of a template, smoothed
towards that of the whole collection, is its purity, and templates that are
mostly blocked are rejected.

A branch is known by a number, the combined hashes of its segments and their
levels, so that the work grows with the length of a path and not its square.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alarmlens.llm.storage import stored
from alarmlens.operators.joins import lookup_join

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Different segments at one level of a host above which only common ones keep their
# names: those in at least one of this many of its paths.
MOST_BRANCHES = 20
# Standard errors within which a branch's rate equals its parent's.
ALIKE = 2.0
# Labelled URLs that the whole collection's rate counts for, and the purity to reject at.
PRIOR = 10.0
REJECT_AT = 0.5


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null URL or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    Of two equally long rules, the one with the longer host wins.
    """
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    found = []
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host)), reverse=True):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found.append(F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*found, none)


def _shape(path: Column) -> Column:
    """The path with variable names as ``*``, file endings kept and empty segments left out."""

    def general(segment: Column) -> Column:
        ending = F.regexp_extract(segment, r"(\.[A-Za-z]{1,5})$", 1)
        name = F.regexp_replace(segment, r"\.[A-Za-z]{1,5}$", "")
        varies = name.rlike(r"[0-9]") | (F.length(name) > 24)
        return F.when(varies, F.concat(F.lit("*"), ending)).otherwise(segment)

    parts = F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), general)
    return F.array_join(F.concat(F.array(F.lit("")), parts), "/")


def _steps(shapes: DataFrame) -> DataFrame:
    """One row per shape and level of the tree, the host's root first, rare names of wide levels as ``*``."""
    steps = shapes.select("host", "shape_id", "urls", "labelled", "blocked", F.posexplode(F.split("shape", "/")).alias("level", "segment"))
    names = steps.groupBy("host", "level", "segment").agg(F.sum("urls").alias("urls"))
    wide = names.groupBy("host", "level").agg(F.count("*").alias("branches"), F.sum("urls").alias("all_urls"))
    common = F.when(F.col("urls") * MOST_BRANCHES >= F.col("all_urls"), F.col("segment"))
    wide = names.join(wide.where(F.col("branches") > MOST_BRANCHES), ["host", "level"])
    wide = wide.groupBy("host", "level").agg(F.collect_set(common).alias("common"))
    rare = F.col("common").isNotNull() & ~F.array_contains("common", F.col("segment"))
    steps = lookup_join(steps, wide, ["host", "level"], "left")
    return steps.withColumn("segment", F.when(rare, F.lit("*")).otherwise(F.col("segment"))).drop("common", "urls")


def _templates(shapes: DataFrame) -> DataFrame:
    """The template of every shape: ``shape_id`` and ``template``."""
    down = Window.partitionBy("shape_id").orderBy("level").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = _steps(shapes).withColumn("own", F.xxhash64("level", "segment"))
    steps = steps.withColumn("branch", F.bit_xor("own").over(down))
    steps = stored(steps.withColumn("parent", F.col("branch").bitwiseXOR(F.col("own"))).drop("own"))

    # Branches whose labels say what their parent's say merge under a wildcard.
    branches = steps.where("labelled > 0").groupBy("host", "branch", "parent")
    branches = branches.agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    parents = branches.select("host", F.col("branch").alias("parent"), F.col("labelled").alias("all"), F.col("blocked").alias("bad"))
    rate = F.col("bad") / F.col("all")
    gap = F.abs(F.col("blocked") / F.col("labelled") - rate)
    alike = branches.join(parents, ["host", "parent"]).where(gap <= ALIKE * F.sqrt(rate * (1 - rate) / F.col("labelled")))
    steps = lookup_join(steps, alike.select("host", "branch", F.lit("*").alias("merged")), ["host", "branch"], "left")

    name = F.struct("level", F.coalesce("merged", "segment").alias("name"))
    names = F.array_sort(F.collect_list(F.when(F.col("level") > 0, name)))
    return steps.groupBy("shape_id").agg(F.concat(F.lit("/"), F.array_join(names["name"], "/")).alias("template"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict of every URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    URLs that a rule judges are the labelled ones, and ``rule`` is null for the
    others. ``purity`` is the smoothed share of blocked URLs in the template. A
    template without labelled URLs has the whole collection's rate, and is not
    rejected. URLs without a host or path have an empty one.
    """
    host, path = split_url(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    urls = urls.withColumns({"found": matching_rule(F.col("host"), F.col("path"), rules), "shape": _shape(F.col("path"))})
    labels = [F.count("found").alias("labelled"), F.count_if(F.col("found.verdict") == "block").alias("blocked")]
    # One row for each path shape of a host; partial counts come before the shuffle.
    shapes = urls.groupBy("host", "shape").agg(F.count("*").alias("urls"), *labels)
    shapes = stored(shapes.withColumn("shape_id", F.monotonically_increasing_id()))
    shapes = stored(shapes.join(_templates(shapes), "shape_id"))

    sums = [F.sum(c).alias(c) for c in ("labelled", "blocked")]
    everywhere = shapes.agg(*sums).first()
    prior = PRIOR * (everywhere.blocked or 0) / max(everywhere.labelled or 0, 1)
    purity = (F.col("blocked") + prior) / (F.col("labelled") + PRIOR)
    rejected = (F.col("labelled") > 0) & (purity > REJECT_AT)
    templates = shapes.groupBy("host", "template").agg(*sums)
    templates = templates.select("host", "template", purity.alias("purity"), rejected.alias("rejected"))

    judged = stored(shapes.select("host", "shape", "template").join(templates, ["host", "template"]))
    own = F.when(F.col("rejected"), F.lit("block")).otherwise(F.lit("allow"))
    return lookup_join(urls, judged, ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", own).alias("verdict"),
        "template",
        "purity",
    )
