"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from alarmlens.llm import vectors


def plain_links(ids, points, cosine=0.95):
    """Number of links and smallest reachable id of every vector."""
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = units @ units.T >= cosine
    label = np.array(ids)
    while True:
        least = np.where(linked, label, label.max() + 1).min(axis=1)
        if (least == label).all():
            return linked.sum(axis=1) - 1, label
        label = least


def near_copies(pick, points, each, noise):
    return points.repeat(each, axis=0) + noise * pick.normal(size=(len(points) * each, points.shape[1])) / np.sqrt(points.shape[1])


@pytest.mark.parametrize(("size", "list_vectors", "block_vectors"), [(32, 16, 64), (5, 64, 4000)])
def test_equals_all_pairs(spark, size, list_vectors, block_vectors):
    pick = np.random.default_rng(size)
    points = pick.normal(size=(1500, size)) / np.sqrt(size)
    if size == 5:
        points = points[:200]
    # A large group, small groups, exact copies, copies of another length.
    points = np.concatenate([points, near_copies(pick, points[:1], 300, 0.08), near_copies(pick, points[5:60], 3, 0.1), points[60:70], points[60:63], 3 * points[70:75]])
    ids = pick.permutation(9 * len(points))[: len(points)]
    odd = [(-1, None), (-2, [0.0] * size), (-3, [float("nan")] + [1.0] * (size - 1)), (-4, [None] + [1.0] * (size - 1)), (-5, []), (None, [1.0] * size)]
    rows = [(int(k), [float(x) for x in p]) for k, p in zip(ids, points, strict=True)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    got = vectors.near_duplicate_vectors(df, list_vectors=list_vectors, block_vectors=block_vectors).collect()
    assert sorted(map(str, (r for r in got if (r.vec_id or -1) < 0))) == sorted(
        f"Row(vec_id={k}, n_links=0, component_id={k}, kept=True)" for k, _ in odd
    )
    found = {r.vec_id: r for r in got}
    links, label = plain_links(ids, points)
    counted = np.array([found[k].n_links for k in ids.tolist()])
    assert (counted <= links).all()
    assert counted.sum() >= 0.99 * links.sum()
    same = [found[k].component_id == least for k, least in zip(ids.tolist(), label, strict=True)]
    assert np.mean(same) >= 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    for k, row in zip(ids.tolist()[-5:], points[-5:], strict=True):
        assert found[k].n_links >= 1, row


def test_pairs_at_the_limit_and_repeated_rows(spark):
    rows = [(1, [3.0, 4.0]), (2, [4.0, 3.0]), (3, [-1.0, 0.0]), (3, [-1.0, 0.0]), (4, [1e-30, 0.0]), (5, [1e30, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in vectors.near_duplicate_vectors(df, cosine=0.96).collect())
    assert got == [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (3, 1, 3, True), (4, 1, 4, True), (5, 1, 4, False)]
    assert vectors.near_duplicate_vectors(df.limit(0)).collect() == []


def test_codes_are_balanced():
    pick = np.random.default_rng(1)
    units = pick.normal(size=(4000, 16)) + 0.5
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    codes = vectors.fit_codes(units, 0.95, 4000, 256)
    for table in codes.keys(units).T:
        sizes = np.bincount(table, minlength=16)
        assert sizes.min() > 0 and sizes.max() < 3 * 250
