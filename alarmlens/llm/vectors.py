"""Near-duplicate vectors by cosine, found through short binary codes.

A rotation is learned that turns vectors into balanced binary codes with
little loss. The code is cut into parts, each with a hash table of its own.
Near vectors differ in few bits, so they agree in all bits of some part and
meet in that table. There the original vectors decide. A pair that meets in
several tables counts in the first one only.

The parts have more bits the more vectors there are, so that the tables' lists
keep their length. There are as many tables as it takes for pairs at the very
limit to meet; one rotation gives as many bits as the vectors have components,
and further rotations give more. Equal vectors are compared once, and long
lists are split into blocks. Links are counted where they are found; no pair
leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmlens.llm.graph import connected_components
from alarmlens.llm.neighbours import usable
from alarmlens.llm.storage import stored
from alarmlens.operators.joins import lookup_join

# Vectors that the codes are fitted to, at most.
FIT_VECTORS = 20_000
# Vectors that share a list, on average, and vectors of one list compared at once.
LIST_VECTORS = 1024
BLOCK_VECTORS = 2048
# Part of the pairs exactly at the limit that have to meet in a table. Nearer ones meet more often.
RECALL = 0.995


@dataclass(frozen=True)
class Codes:
    """For each table the directions whose signs are its bits, and the offsets that balance them."""

    directions: np.ndarray
    offsets: np.ndarray

    def keys(self, units: np.ndarray) -> np.ndarray:
        """Each unit vector's list in every table."""
        bits = np.einsum("nd,tdb->ntb", units, self.directions, optimize=True) > self.offsets
        return bits @ (1 << np.arange(bits.shape[2], dtype=np.int64))


def learned_rotation(points: np.ndarray, pick: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """A rotation after which the signs of centred points are close to the points themselves.

    Codes for fixed rotation and the best rotation for fixed codes take turns.
    """
    rotation = np.linalg.qr(pick.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def fit_codes(units: np.ndarray, cosine: float, vectors: int, list_vectors: int = LIST_VECTORS) -> Codes:
    """Learn codes on a sample of unit vectors, for tables of ``vectors`` vectors."""
    pick = np.random.default_rng(7)
    size = units.shape[1]
    # A table that fits into one list has no bits, and all its pairs meet.
    width = int(np.clip(np.ceil(np.log2(max(vectors, 1) / list_vectors)), 0, 40))
    # Pairs at the limit: each vector of the sample turned by the greatest angle in some direction.
    aside = pick.normal(size=units.shape)
    aside -= np.einsum("ij,ij->i", aside, units)[:, None] * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    turned = cosine * units + np.sqrt(1 - cosine**2) * aside
    centred = units - units.mean(axis=0)
    tables, spare = [], np.zeros((size, 0))
    apart = np.ones(len(units), dtype=bool)
    while not tables or apart.mean() > 1 - RECALL:
        while spare.shape[1] < width:
            spare = np.concatenate((spare, learned_rotation(centred, pick)[:, pick.permutation(size)]), axis=1)
        directions, spare = spare[:, :width], spare[:, width:]
        offsets = np.median(units @ directions, axis=0)
        apart &= ((units @ directions > offsets) != (turned @ directions > offsets)).any(axis=1)
        tables.append((directions, offsets))
    return Codes(np.array([d for d, _ in tables]), np.array([o for _, o in tables]))


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scaling first keeps very long and very short vectors in range.
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values**2).sum(axis=1, keepdims=True))


def _parts(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that links lead to."""
    first = np.full(len(linked), -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        reached = np.array([start])
        while first[start] < 0 or len(reached):
            first[reached] = start if first[start] < 0 else first[start]
            reached = np.flatnonzero(linked[reached].any(axis=0) & (first < 0))
    return first


def _linked(cell: pa.Table, table: int, low: int, high: int, cosine: float) -> pa.Table:
    """Links that are counted in one cell of a table: for each vector their number and a vector they lead to."""
    cell = cell.sort_by("id")
    ids, units, block = cell.column("id").to_numpy(), _units(cell.column("vector")), cell.column("block").to_numpy()
    keys = cell.column("keys").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    linked = np.zeros((len(ids), len(ids)), dtype=bool)
    for start in range(0, len(ids), 512):
        near = units[start : start + 512] @ units.T
        row, other = np.nonzero(near >= cosine - 1e-9)
        # Sums of products depend on their order, so pairs at the limit are summed in one fixed order.
        close = np.flatnonzero(near[row, other] < cosine + 1e-9)
        keep = np.ones(len(row), dtype=bool)
        keep[close] = (units[start + row[close]] * units[other[close]]).sum(axis=1) >= cosine
        row, other = row[keep] + start, other[keep]
        keep = (row != other) & ((block[row] != block[other]) | (low == high))
        for earlier in range(table):
            keep &= keys[row, earlier] != keys[other, earlier]
        linked[row[keep], other[keep]] = True
    first = _parts(linked)
    some = first >= 0
    links = linked[some] @ cell.column("copies").to_numpy()
    return pa.table({"id": pa.array(ids[some]), "links": pa.array(links, pa.int64()), "root": pa.array(ids[first[some]])})


def _links(vectors: DataFrame, codes: Codes, cosine: float, block_vectors: int) -> DataFrame:
    """Linked vectors of every cell (``id``, ``links``, ``root``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                keys = codes.keys(_units(part.column("vector")))
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "keys"])

    keyed = stored(vectors.mapInArrow(run, f"{_schema(vectors)}, keys array<long>"))
    places = keyed.select("id", F.posexplode("keys").alias("table", "key"))
    # Most lists fit into one block; the others are few.
    long = places.groupBy("table", "key").count().where(F.col("count") > block_vectors)
    long = stored(long.select("table", "key", F.ceil(F.col("count") / block_vectors).cast("int").alias("blocks")))
    cells = keyed.select("*", F.posexplode("keys").alias("table", "key"))
    cells = lookup_join(cells, long, ["table", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    cells = cells.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("table", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", *keyed.columns)

    def compare(group: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        table, _, low, high = (value.as_py() for value in group)
        return _linked(cell, table, low, high, cosine)

    return cells.groupBy("table", "key", "low", "high").applyInArrow(compare, "id long, links long, root long")


def _schema(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    list_vectors: int = LIST_VECTORS,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Group vectors that are linked by a cosine of at least ``cosine``.

    Returns one row per vector: its id, ``n_links`` (other vectors linked with
    it directly), ``component_id`` (the smallest id that links lead to) and
    ``kept``, true for one vector of each group. Vectors that are null, empty,
    zero or not finite, and rows without an id, link with nothing and are
    kept. Rows may repeat; each repeated row counts as another vector. All
    vectors have the same number of components.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    ready = F.col("id").isNotNull() & usable("vector")
    # Two hashes with different seeds stand for a vector.
    rows = rows.select("id", "vector", *[F.when(ready, F.xxhash64(F.lit(seed), "vector")).alias(f"hash{seed}") for seed in (0, 1)])
    alike = ["hash0", "hash1"]
    classes = rows.where("hash0 is not null").groupBy(*alike)
    classes = stored(classes.agg(F.min(F.col("id").cast("long")).alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")))
    sample = classes.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(FIT_VECTORS).toArrow()
    if sample.num_rows:
        codes = fit_codes(_units(sample.column("vector")), cosine, classes.count(), list_vectors)
        links = stored(_links(classes.select("id", "copies", "vector"), codes, cosine, block_vectors))
        components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
        classes = classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(components, "id", "left")
    else:
        classes = classes.withColumns({"links": F.lit(0), "component": F.col("id")})
    classes = classes.select(
        *alike, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    # A vector without links or copies needs no lookup.
    found = lookup_join(rows.drop("vector"), stored(classes.where("n_links > 0")), alike, "left")
    component = F.coalesce("component_id", F.col("id").cast("long"))
    return found.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
