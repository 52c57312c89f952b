"""The similarity join against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from alarmlens.llm import jaccard
from alarmlens.llm.graph import connected_components
from alarmlens.llm.words import WordHasher, word_slices


def plain_sets(texts, size=3):
    out = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        out.append(set(runs or ([tuple(words)] if words else [])))
    return out


def plain_groups(ids, sets, percent=90):
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * shared >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min(ids[k] for k in range(len(ids)) if group[k] == g) for g in group]


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"w{pick.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    out = [None, "", " \t\n", "one", "One", "one two", "one  two", "a b c", "A b\nc", "é é é é", "the the the the the"]
    for size in (8, 11, 12, 13, 20, 40, 90, 300, 1500):
        base = [f"w{pick.randrange(400)}" for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, size // 60, size // 50, size // 40, size // 30, size // 10):
            out.append(" ".join(edited(pick, base, edits)))
        out.append(" ".join(base[: -max(1, size // 11)]))
        out.append(" ".join(base + ["tail"] * 5))
    return out


@pytest.mark.parametrize(("block_sets", "words", "percent"), [(512, 3, 90), (4, 3, 90), (16, 5, 80)])
def test_groups_equal_all_pairs(spark, texts, block_sets, words, percent):
    ids = [7 * k % 1009 for k in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, family long").repartition(3)
    rows = {r.doc_id: r for r in jaccard.similar_groups(docs, shingle_words=words, percent=percent, block_sets=block_sets).collect()}
    sets = plain_sets(texts, words)
    assert [rows[i].n_shingles for i in ids] == [len(s) for s in sets]
    assert [rows[i].component_id for i in ids] == plain_groups(ids, sets, percent)


def test_linked_sets_share_a_rare_shingle():
    pick = np.random.default_rng(5)
    for size in (1, 2, 9, 10, 11, 57, 400):
        counts = pick.integers(0, 4, 1 << 10)
        own = np.unique(pick.integers(0, 1 << 64, size, dtype=np.uint64))
        other = np.sort(pick.permutation(own)[: -(-9 * size // 10)])
        assert np.intersect1d(jaccard.rarest(own, counts, 90), jaccard.rarest(other, counts, 90)).size


def test_chained_near_copies_form_one_group(spark):
    pick = random.Random(4)
    words = [f"w{k}" for k in range(200)]
    texts = [" ".join(words)]
    for _ in range(40):
        words = edited(pick, words, 1)
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard.similar_groups(docs, block_sets=8).collect()}
    assert [got[k] for k in range(len(texts))] == plain_groups(range(len(texts)), plain_sets(texts))


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "x")], "doc_id long, text string")
    rows = sorted(map(tuple, jaccard.similar_groups(docs).collect()), key=str)
    assert rows == [(1, 2, 1), (1, 2, 1), (2, 1, 2), (None, 2, None)]
    assert jaccard.similar_groups(docs.limit(0)).collect() == []


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d"), (1, "a b c d"), (2, "x"), (5, None), (6, "")], "doc_id long, text string")
    assert sorted(r.doc_id for r in jaccard.keep_one_per_group(docs).collect()) == [1, 2, 5, 6]


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(20, 60)] + [(100, k) for k in range(70, 90)] + [(5, 5), (7, None)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {k: 20 for k in range(20, 61)} | {k: 70 for k in [*range(70, 90), 100]}


def test_words_do_not_depend_on_slices():
    texts = ["a bc", None, "", " d", "e\x0bf\xa0g ", "H" * 50, "i"]
    whole = [word_slices(pa.array(texts), n) for n in (1, 7, 1 << 20)]
    hashed = []
    for slices in whole:
        hasher, parts = WordHasher(), []
        for words in slices:
            parts.append((hasher(words), words.counts))
        hashed.append([np.concatenate(x).tolist() for x in zip(*parts)])
    assert hashed[0] == hashed[1] == hashed[2]
    assert hashed[0][1] == [2, 0, 0, 1, 2, 1, 1]


def test_long_unlike_sets_are_told_apart_by_their_bitmaps():
    """Sets of 6,000 shingles that share 30 percent need no comparison in full; linked ones are kept."""
    pick = np.random.default_rng(2)
    common = pick.integers(1 << 63, size=1800, dtype=np.uint64)
    sets = [np.sort(np.concatenate([common, pick.integers(1 << 63, size=4200, dtype=np.uint64)])) for _ in range(60)]
    sets.append(np.sort(np.concatenate([sets[0][:5800], pick.integers(1 << 63, size=100, dtype=np.uint64)])))
    sets.append(sets[1][:4090])  # shorter bitmap
    sets.append(np.sort(np.concatenate([sets[-1][:4000], pick.integers(1 << 63, size=200, dtype=np.uint64)])))
    size, marks, block = np.array([len(own) for own in sets]), [jaccard.signature(own) for own in sets], np.zeros(len(sets), dtype=np.int64)
    assert len({len(own) for own in marks}) > 1
    allowed = jaccard.links_in_tile(size, marks, block, 90)
    assert {frozenset(pair) for pair in allowed} == {frozenset((0, 60)), frozenset((61, 62))}
    assert jaccard.links_in_tile(size, marks, block, 90, sets) == allowed


def test_many_families_give_the_same_groups_and_move_few_other_texts(spark, monkeypatch):
    ids = spark.range(0, 20_000, 7).withColumnRenamed("id", "doc_id")
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    kept = jaccard.possible_rows(rows, ids)
    assert kept.join(ids, "doc_id").count() == ids.count() and kept.count() < 1.1 * ids.count()

    texts = [(k, " ".join(f"w{k // 3}x{j}" for j in range(60 - k % 3))) for k in range(30)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    monkeypatch.setattr(jaccard, "is_small", lambda df: False)
    assert {(r.doc_id, r.component_id) for r in jaccard.similar_groups(docs).collect()} == {(k, k - k % 3) for k in range(30)}


def test_linked_sets_have_a_key_in_common():
    pick = np.random.default_rng(6)
    for size in (10, 11, 13, 19, 20, 57, 400, 3000):
        for _ in range(50):
            own = np.unique(pick.integers(0, 1 << 64, size, dtype=np.uint64))
            most = size * 10 // 190
            other = np.sort(np.concatenate((pick.permutation(own)[most:], pick.integers(0, 1 << 64, most, dtype=np.uint64))))
            shorter = np.sort(pick.permutation(own)[: -(-9 * size // 10)])
            for linked in (shorter, other) if most else (shorter,):
                assert np.intersect1d(jaccard.part_keys(own, 90), jaccard.part_keys(linked, 90)).size


def test_passages_in_common_do_not_chain_texts(spark):
    """Each made-up text shares a passage with the one before it, which no other text has."""
    passages = [" ".join(f"p{k}x{j}" for j in range(12)) for k in range(301)]
    texts = [(k, f"{passages[k]} {' '.join(f'w{k}x{j}' for j in range(90))} {passages[k + 1]}") for k in range(300)]
    keys = jaccard.candidate_keys(spark.createDataFrame(texts, "doc_id long, text string"))
    assert keys.groupBy("key").agg(F.count_distinct("low").alias("n")).where("n > 1").count() == 0
