"""The manifest against a tree built step by step in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest

from alarmlens.llm import manifest


def plain(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(values):
    return plain(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """The top of a list of nodes, and each node's (left, right) siblings from the bottom up."""
    paths, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    paths[leaf].append(("".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])))
        under = [[leaf for k in run for leaf in under[k]] for run in runs]
        nodes = [plain(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], paths


def plain_checks(rows):
    """Expected output rows for (doc_id, lang, text, copy)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], plain_leaf(row[:3]), plain_leaf((*row[:2], row[3]))))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    built = {}
    for name in names:
        groups[name].sort(key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]))
        built[name] = plain_tree([leaf for _, leaf, _ in groups[name]])
    root, above = plain_tree([built[name][0] for name in names])
    out = []
    for name, upper in zip(names, above, strict=True):
        top, paths = built[name]
        for (row_id, leaf, copy), path in zip(groups[name], paths, strict=True):
            node = copy
            for left, right in path + upper:
                node = plain(left, node, right)
            out.append((row_id, leaf, top, root, plain(*[x for step in path + upper for x in step]), node, node == root))
    return out


def checked(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, copy string").repartition(3)
    return [tuple(r) for r in manifest.check_copies(df, ["doc_id", "lang", "text"], {"text": "copy"}).collect()]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 1}, {"en": 600, "de": 65, "fr": 64, "é": 8, None: 9, "": 1, "Z": 2}])
def test_equals_plain_tree(spark, sizes):
    rows = []
    for lang, size in sizes.items():
        for k in range(size):
            text = [None, "", "Abc é", f"text {k}"][k % 4]
            rows.append((1000 - 7 * len(rows), lang, text, text if k % 3 else (text or "") + "x"))
    got, expected = checked(spark, rows), plain_checks(rows)
    assert sorted(got) == sorted(expected)
    assert any(row[-1] for row in got) or len(rows) == 1


def test_repeated_rows_missing_ids_and_many_groups(spark):
    rows = [(3, "en", "same", "same")] * 20 + [(None, "en", "x", "x"), (None, None, None, None), (3, "en", "other", "other")]
    rows += [(k, f"l{k}", "t", "t") for k in range(70)]
    assert sorted(map(str, checked(spark, rows))) == sorted(map(str, plain_checks(rows)))


def test_empty_table(spark):
    assert checked(spark, []) == []
