"""Held-out accuracy on made-up documents, and folding of disguised words."""

from __future__ import annotations

import random

from alarmlens.llm import toxicity


def test_disguises_exceptions_and_length():
    matcher = toxicity.Matcher(toxicity.Lexicon({"idiot": 2.0, "trash": 3.0, "tra": 1.0}))
    assert matcher.weight("You IDIOT!") == matcher.weight("(1d10t)") == matcher.weight("іdіоts") == 2.0
    assert matcher.weight("trash") == 3.0 and matcher.weight("the trash can") == 0.0 and matcher.weight("nonidiot") == 0.0
    assert matcher.weight("trash cans.") == 0.0 and matcher.weight("you trash cannot read") == 3.0
    assert matcher.rate("trash " + "a " * 9) == 0.3 and matcher.rate("") == 0.0


def test_held_out_documents(spark):
    pick = random.Random(1)
    words = ["".join(pick.choices("aeioubdgklmnprst", k=pick.randint(3, 8))) for _ in range(800)]
    docs, labels = [], []
    for k in range(900):
        text = pick.choices(words, k=pick.randint(20, 300))
        toxic = int(k % 4 == 0)
        for _ in range(max(1, len(text) // 40) if toxic else 0):
            text[pick.randrange(len(text))] = pick.choice(["vexor", "grumbat"]) + pick.choice(["", "ik", "os", "amu"])
        docs.append((k, " ".join(text)))
        labels.append((k, toxic))
    docs += [(2000, None), (2001, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    known = spark.createDataFrame([x for x in labels if x[0] % 5] + [(None, 1), (3000, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(table, known)
    assert {"vexor", "grumbat"} <= set(lexicon.weights)
    scores = {r.doc_id: r.score for r in toxicity.toxicity(table, lexicon).collect()}
    assert len(scores) == len(docs) and all(0 <= s <= 1 for s in scores.values())
    held_out = [(scores[k] >= 0.5) == toxic for k, toxic in labels if k % 5 == 0]
    assert sum(held_out) / len(held_out) > 0.97
    assert scores[2000] == scores[2001] < 0.5
    assert toxicity.learn_lexicon(table, known.limit(0)).weights == dict.fromkeys(toxicity.INSULTS, toxicity.INSULT_WEIGHT)
