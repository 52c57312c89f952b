"""URL verdicts on made-up addresses."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from alarmlens.llm.urls import ALIKE, MOST_BRANCHES, PRIOR, REJECT_AT, Rule, filter_urls

RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "shop.com", "/en/"),
    Rule("allow", "www.shop.com", "/en/"),
    Rule("block", "org", "/bad"),
]
CASES = [
    (None, "", "", None),
    ("no scheme.com/x", "", "", None),
    ("http://WWW.Shop.COM/en/1?x=/y", "www.shop.com", "/en/1", "www.shop.com/en/"),
    ("https://a.www.shop.com/en/", "a.www.shop.com", "/en/", "www.shop.com/en/"),
    ("https://myshop.com/en/2#t", "myshop.com", "/en/2", "com/"),
    ("https://shop.com/EN/2", "shop.com", "/EN/2", "com/"),
    ("https://m.shop.com/en/2://z", "m.shop.com", "/en/2://z", "shop.com/en/"),
    ("x://com", "com", "", None),
    ("x://É.com?a://b/c", "É.com", "", None),
]


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(k, c[0], "x") for k, c in enumerate(CASES)], "page_id int, url string, host string")
    rows = {r.page_id: r for r in filter_urls(pages, RULES).collect()}
    assert len(rows) == len(CASES)
    for k, (_, host, path, rule) in enumerate(CASES):
        assert (rows[k].host, rows[k].path, rows[k].rule) == (host, path, rule)
        verdicts = {r.host + r.path: r.verdict for r in RULES}
        assert rows[k].verdict == verdicts.get(rule, "allow")
    assert filter_urls(pages.limit(0), RULES).collect() == []


def test_templates_follow_their_labels(spark):
    """Most labelled addresses below ``/item/*`` of one host are blocked, so the others are too."""
    rules = [Rule("block", "a.org", f"/item/{k}") for k in range(1, 9)] + [Rule("allow", "a.org", "/news/"), Rule("allow", "b.org", "/")]
    links = [f"http://a.org/item/{k}{j}" for k in range(10) for j in range(10)]
    links += [f"http://a.org/news/{j}" for j in range(30)] + [f"http://a.org/about/{j}" for j in range(5)]
    links += [f"http://b.org/item/{j}" for j in range(50)] + [f"http://c.org/word{chr(97 + j)}/x" for j in range(26)]
    pages = spark.createDataFrame(list(enumerate(links)), "page_id int, url string")
    rows = {links[r.page_id]: r for r in filter_urls(pages, rules).collect()}
    assert rows["http://a.org/item/95"].verdict == "block" and rows["http://a.org/item/95"].rule is None
    assert rows["http://a.org/item/95"].template == "/item/*"
    assert rows["http://a.org/about/1"].verdict == "allow"
    assert rows["http://c.org/worda/x"].template == "/*/x"


def plain_templates(paths, labels):
    """Template and verdict of each path of one host, by a tree of prefixes. Names have no digits or endings."""
    levels = defaultdict(Counter)
    for path in paths:
        for level, name in enumerate(path):
            levels[level][name] += 1

    def general(level, name):
        names = levels[level]
        rare = len(names) > MOST_BRANCHES and names[name] * MOST_BRANCHES < sum(names.values())
        return "*" if rare else name

    tree = defaultdict(lambda: [0, 0])
    shapes = [tuple(general(level, name) for level, name in enumerate(path)) for path in paths]
    for shape, label in zip(shapes, labels):
        for end in range(len(shape) + 1):
            tree[shape[:end]][0] += label is not None
            tree[shape[:end]][1] += label == "block"

    def merged(branch):
        (n, bad), (above, bad_above) = tree[branch], tree[branch[:-1]]
        rate = bad_above / max(above, 1)
        return n > 0 and abs(bad / n - rate) <= ALIKE * (rate * (1 - rate) / n) ** 0.5

    templates = ["/" + "/".join("*" if merged(s[: k + 1]) else s[k] for k in range(len(s))) for s in shapes]
    counts = defaultdict(lambda: [0, 0])
    for template, label in zip(templates, labels):
        counts[template][0] += label is not None
        counts[template][1] += label == "block"
    prior = PRIOR * sum(b for _, b in counts.values()) / max(sum(n for n, _ in counts.values()), 1)
    blocked = {t for t, (n, bad) in counts.items() if n and (bad + prior) / (n + PRIOR) > REJECT_AT}
    return [(t, label or ("block" if t in blocked else "allow")) for t, label in zip(templates, labels)]


def test_equals_a_plain_tree_at_every_level(spark):
    """Paths of up to 8 segments. The rules label those below ``bad`` and ``good``, the sixth segment."""
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    paths = []
    for _ in range(1500):
        top = [rng.choice("xy"), "shop", rng.choice(["red", "blue"]), "all", "items"]
        slug = "".join(rng.choice(letters) for _ in range(6))
        paths.append([*top, rng.choice(["bad", "good", "other"]), slug] + ["end"] * rng.randint(0, 1))
    # A rule covers the slugs of the first half of the alphabet, so the others of a place are judged by its template.
    tops = sorted({tuple(p[:5]) for p in paths})
    rules = [
        Rule(verdict, "a.org", "/" + "/".join([*top, word, first]))
        for top in tops
        for word, verdict in (("bad", "block"), ("good", "allow"))
        for first in letters[:13]
    ]
    known = {r.path: r.verdict for r in rules}
    labels = [known.get("/" + "/".join([*path[:6], path[6][0]])) for path in paths]
    pages = spark.createDataFrame([(k, "http://a.org/" + "/".join(p)) for k, p in enumerate(paths)], "page_id int, url string")
    rows = {r.page_id: (r.template, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert [rows[k] for k in range(len(paths))] == plain_templates(paths, labels)
    unlabelled = [(p, rows[k][1]) for k, p in enumerate(paths) if labels[k] is None]
    # Two paths that differ only in their sixth segment get different verdicts.
    assert {v for p, v in unlabelled if p[5] == "bad"} == {"block"} and {v for p, v in unlabelled if p[5] == "good"} == {"allow"}


def test_very_deep_paths(spark):
    links = ["http://a.org/" + "/".join(["ab"] * 100_000) + end for end in ("", "/c", "/d?q")]
    rows = filter_urls(spark.createDataFrame(list(enumerate(links)), "page_id int, url string"), RULES).collect()
    assert sorted(len(r.template) for r in rows) == [300_000, 300_002, 300_002]
    assert {r.verdict for r in rows} == {"allow"}
