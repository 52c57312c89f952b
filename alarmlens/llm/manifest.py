"""A manifest of a dataset as a tree of digests, and proofs that a row belongs to it.

Every row is a leaf. Inside a group, eight neighbouring nodes become one, again
and again, until a single digest stands for the group; the digests of the
groups become the root in the same way. Inner nodes are stored as records from
a digest to the digests of its children.

Proofs come from a descent. It starts at the root and follows the digits (to
base eight) of each leaf's place, collecting the children it leaves aside.
Leaves under one node share their way down to it, so a level joins its nodes,
not all rows. Turned round, the collected digests lead from a leaf up to the
root: whoever holds a copy of a row can hash it upwards and compare.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alarmlens.llm.storage import stored
from alarmlens.operators.joins import is_small

# Children of a node.
FAN = 8
_PATH = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 (lowercase hex) of a row's values: ``-`` for a null, else length in bytes, a colon and the value.

    The lengths keep neighbouring values apart, so different rows never give
    the same input.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along the digests of its proof."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


@dataclass(frozen=True)
class Forest:
    """One tree for each group.

    ``leaves`` has ``group``, ``place`` (from 0) and ``row``, the row that the
    leaf was given with. ``nodes`` has one table for each height above the
    leaves, of digests (``node``) and their ``children``. ``tops`` has the
    ``node`` that stands for each ``group``, and its ``height``.
    """

    leaves: DataFrame
    nodes: list[DataFrame]
    tops: DataFrame


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number the rows of every ``group`` from 0 in the given order (``place``).

    The rows are sorted over all tasks at once and stored with their place in
    their part. The parts' sizes then give the places in the groups, so no
    task sees a whole group.
    """
    parts = leaves.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    parts = stored(parts.withColumn("at", F.monotonically_increasing_id())).withColumn("part", F.shiftright("at", 33))
    sizes = parts.groupBy(F.col("group").alias("of"), F.col("part").alias("within")).agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    before = F.sum("rows").over(Window.partitionBy("of").orderBy("within")) - F.col("rows")
    sizes = stored(sizes.select("of", "within", (before - F.col("first")).alias("shift")))
    if is_small(sizes):
        sizes = F.broadcast(sizes)
    joined = parts.join(sizes, _same("group", "of") & (F.col("part") == F.col("within")))
    return joined.withColumn("place", F.col("at") + F.col("shift")).select(*leaves.columns, "place")


def build_forest(leaves: DataFrame, group: str | None, order: Sequence[str], leaf: str = "leaf") -> Forest:
    """Join the leaves of every group to one digest, in the order of the given columns.

    Without ``group``, all leaves form one group. Leaves that are alike in the
    ordering columns follow in the order of their digests. A group's value may
    be null. An empty table gives a forest without tops.
    """
    keys = [f"key{k}" for k in range(len(order))]
    given = leaves.select(
        (F.col(group) if group else F.lit(0)).alias("group"),
        *[F.col(c).alias(key) for c, key in zip(order, keys, strict=True)],
        F.col(leaf).alias("node"),
        F.struct(*leaves.columns).alias("row"),
    )
    rows = stored(_placed(stored(given), [*keys, "node"]).select("group", "place", "node", "row"))
    level, nodes, tops = rows, [], []
    while True:
        children = F.transform(F.array_sort(F.collect_list(F.struct("place", "node"))), lambda child: child["node"])
        runs = stored(level.groupBy("group", F.floor(F.col("place") / FAN).alias("place")).agg(children.alias("children")))
        # Only a group's last node is alone in its first run.
        done = (F.col("place") == 0) & (F.size("children") == 1)
        tops.append(runs.where(done).select("group", F.col("children")[0].alias("node"), F.lit(len(nodes)).alias("height")))
        runs = runs.where(~done).withColumn("node", F.sha2(F.array_join("children", ""), 256))
        if runs.isEmpty():
            return Forest(rows.select("group", "place", "row"), nodes, stored(reduce(DataFrame.union, tops)))
        nodes.append(runs.select("node", "children"))
        level = runs.select("group", "place", "node")


def _step(path: Column, children: Column, digit: Column) -> Column:
    """A path with the children beside the chosen one added."""
    digit = digit.cast("int")
    left, right = F.slice(children, F.lit(1), digit), F.slice(children, digit + 2, F.lit(FAN))
    return F.concat(path, F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))))


def descend(forest: Forest, paths: DataFrame) -> DataFrame:
    """Every leaf's ``row`` and ``group`` with the digests left aside on the way down to it.

    ``paths`` has the way to each group's top (``of``, ``path``). Steps are
    listed from the root down.
    """
    tops = stored(forest.tops.join(paths, _same("group", "of")).select("group", "node", "height", F.lit(0).cast("long").alias("place"), "path"))
    lone = tops.where("height = 0").select("group", "place", F.lit(None).cast("array<string>").alias("children"), "path")
    at = tops.limit(0).drop("height")
    for height in range(len(forest.nodes), 0, -1):
        at = at.union(tops.where(F.col("height") == height).drop("height"))
        # Equal parts share a record, so each digest is looked up once.
        at = at.join(forest.nodes[height - 1].dropDuplicates(["node"]), "node").select("group", "place", "children", "path")
        if height > 1:
            at = at.select("*", F.posexplode("children").alias("digit", "node")).select(
                "group", "node", (F.col("place") * FAN + F.col("digit")).alias("place"), _step(F.col("path"), F.col("children"), F.col("digit")).alias("path")
            )
    parents = (at.union(lone) if forest.nodes else lone).toDF("of", "parent", "children", "path")
    found = forest.leaves.join(parents, _same("group", "of") & (F.floor(F.col("place") / FAN) == F.col("parent")))
    way = F.when(F.col("children").isNull(), F.col("path")).otherwise(_step(F.col("path"), F.col("children"), F.col("place") % FAN))
    return found.select("row", "group", way.alias("path"))


def prove(leaves: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """Every leaf with its group's digest, the root and its proof.

    Returns the columns of ``leaves`` in the struct ``row``, then ``subroot``,
    ``root`` and ``path``: for each level from the leaf up, the joined digests
    to its left and right. An empty table gives no rows.
    """
    forest = build_forest(leaves, group, order, leaf)
    groups = forest.tops.select(F.col("group").alias("name"), F.col("node").alias("leaf"))
    above = build_forest(groups, None, ["name"])
    root = above.tops.first()
    ways = descend(above, above.tops.select(F.col("group").alias("of"), F.array().cast(_PATH).alias("path")))
    ways = stored(ways.select(F.col("row.name").alias("of"), F.col("row.leaf").alias("subroot"), "path"))
    found = descend(forest, ways.select("of", "path"))
    tops = ways.select("of", "subroot", F.lit(root["node"] if root else None).cast("string").alias("root"))
    if is_small(tops):
        tops = F.broadcast(tops)
    return found.join(tops, _same("group", "of")).select("row", "subroot", "root", F.reverse("path").alias("path"))


def check_copies(
    rows: DataFrame,
    columns: Sequence[str],
    copied: Mapping[str, str],
    id_col: str = "doc_id",
    group: str = "lang",
) -> DataFrame:
    """Whether a copy of each row still belongs to the dataset, by its proof alone.

    The dataset is ``columns`` of ``rows``, in groups by ``group`` and ordered
    by ``id_col``. A copy differs from its row at most in the columns that
    ``copied`` maps to others. Returns the id, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (digest of all digests of the proof), ``folded_root``, to
    which the copy leads, and ``verified``. Rows may hold nulls anywhere and
    may repeat; each is a leaf of its own.
    """
    copy = [copied.get(c, c) for c in columns]
    leaves = rows.select(
        F.col(id_col).alias("id"), F.col(group).alias("group"), row_digest(*columns).alias("leaf"), row_digest(*copy).alias("copy")
    )
    proofs = prove(leaves, "group", ["id"])
    beside = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    checked = proofs.select(
        F.col("row.id").alias(id_col),
        F.col("row.leaf").alias("leaf"),
        "subroot",
        "root",
        F.sha2(beside, 256).alias("proof_sha256"),
        fold(F.col("row.copy"), F.col("path")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
