"""Targets and copies of a source mix against a step-by-step model."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from alarmlens.llm import mixing


def plain_targets(sizes: dict, weights=(5, 2, 1), most=3.0) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    total, target, free = sum(sizes.values()), {}, set(order)
    while free:
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        full = {s for s in free if share[s] > most * sizes[s]}
        if not full:
            return target | share
        target |= {s: most * sizes[s] for s in full}
        free -= full
    return target


def documents(pick):
    rows = []
    for source, count in [("b", 900), ("a", 40), (None, 60), ("é", 300), ("", 5), ("Z", 700), ("empty", 3)]:
        for _ in range(count):
            words = 0 if source == "empty" else int(pick.lognormvariate(3, 1.2)) + 1
            rows.append((len(rows), " ".join(["w"] * words) or None, source, "kept"))
    return rows


def test_each_source_comes_near_its_target(spark):
    rows = documents(random.Random(1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = {r.doc_id: r for r in mixing.mixed_sizes(docs).collect()}
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for doc_id, text, source, _ in rows:
        assert got[doc_id].size == len((text or "").split())
        assert 0 <= got[doc_id].taken <= 3 * got[doc_id].size
        sizes[source] += got[doc_id].size
        taken[source] += got[doc_id].taken
    target = plain_targets(sizes)
    for doc_id, _, source, _ in rows:
        assert got[doc_id].source_size == sizes[source]
        assert abs(got[doc_id].target - target[source]) < 1e-6 * max(1, target[source])
    for source in sizes:
        assert abs(taken[source] - target[source]) <= max(5, 0.01 * target[source]), source
    again = {r.doc_id: r.copies for r in mixing.mixed_sizes(docs.repartition(7)).collect()}
    assert again == {k: r.copies for k, r in got.items()}


def test_the_mix_repeats_whole_rows(spark):
    docs = spark.createDataFrame(documents(random.Random(2)), "doc_id long, text string, source string, size string")
    copies = {r.doc_id: r.copies for r in mixing.mixed_sizes(docs).collect() if r.copies}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == copies


def plain_rates(sizes: list[int], target: float) -> list[float]:
    """Rates min(3, exp(c * size)) that take ``target`` words, by halving the range of c."""
    low, high = -50.0, 50.0
    for _ in range(200):
        c = (low + high) / 2
        rates = [math.exp(min(c * n, math.log(3))) for n in sizes]
        low, high = (c, high) if sum(r * n for r, n in zip(rates, sizes)) < target else (low, c)
    return rates


def test_rates_are_those_of_a_plain_solver(spark):
    sizes = [1, 5, 9, 40, 200]
    goals = {"few": 3.0, "less": 30.0, "same": 255.0, "more": 400.0, "most": 760.0, "full": 765.0}
    table = spark.createDataFrame([(s, n) for s in goals for n in sizes], "source string, size long")
    targets = spark.createDataFrame([(s, 255, 5, t) for s, t in goals.items()], "source string, source_size long, documents long, target double")
    found = {r.key[1:]: r for r in mixing.balance(table, targets).collect()}
    for source, target in goals.items():
        rates = [math.exp(min(found[source].b * n / found[source].scale, math.log(3))) for n in sizes]
        assert abs(sum(r * n for r, n in zip(rates, sizes)) / target - 1) < 1e-5
        if source != "full":
            assert all(abs(a - b) < 1e-3 for a, b in zip(rates, plain_rates(sizes, target))), source
    assert found["less"].b < 0 < found["more"].b


def test_an_empty_table_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, None, None), (None, "", "a")], "doc_id long, text string, source string")
    assert sorted(r.taken for r in mixing.mixed_sizes(docs).collect()) == [0, 0]
    assert mixing.mixed_sizes(docs.where(F.lit(False))).collect() == []
