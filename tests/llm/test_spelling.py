"""Spelling variants against all pairs of words compared one by one."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from alarmlens.llm import spelling


def is_near(a, b):
    """One character inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_forms(occurrences):
    count = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= 5 and n >= 3}
    near = {w: [v for v in count if is_near(w, v)] for w in count}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        form[word] = best if best and count[best] >= 2 * count[word] else None
    out = []
    for word in count:
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, count[word], len(near[word]), count.get(form[word])))
    return out


def made_up_words(seed):
    """Words with common beginnings and endings, repeated letters and edits at every place."""
    pick = random.Random(seed)
    stems = ["".join(pick.choice("abcé") for _ in range(pick.randint(3, 9))) for _ in range(60)] + ["aaaaa", "ababab", "aaaaaaa"]
    words = {start + stem + end for stem in stems for start in ("", "inter") for end in ("", "ation")}
    for word in sorted(words):
        for _ in range(3):
            at = pick.randrange(len(word) + 1)
            words.add(word[:at] + pick.choice(["", "a", "z"]) + word[at + pick.randint(0, 1) :])
    return [w for w in sorted(words) for _ in range(pick.choice([2, 3, 4, 6, 9, 30]))] + [None, "", "abc"] * 3


@pytest.mark.parametrize("list_words", [1, 5, 50, 10_000])
def test_equals_all_pairs(spark, list_words):
    words = made_up_words(list_words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
    got = [tuple(r) for r in spelling.variant_forms(df, list_words=list_words).collect()]
    expected = plain_forms(words)
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(form and root != form for _, form, root, *_ in got)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été, DON'T x×y\n9Ab", "k"), (2, None, "k"), (3, "", "k"), (4, "1 2", "k")], "doc_id long, text string, word string")
    got = [tuple(r) for r in spelling.find_words(docs).collect()]
    assert got == [(1, w) for w in ("Été", "don", "t", "x×y", "ab")]


def test_no_words(spark):
    assert spelling.variant_forms(spark.createDataFrame([], "word string")).collect() == []
