"""Quality counts against a plain re-statement, and verdicts on made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa

from alarmlens.llm import quality
from alarmlens.llm.words import WordHasher, word_slices

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text: str) -> tuple:
    words = re.findall(WORD, text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def prose(pick, lang: str, words: int) -> str:
    """Made-up prose: half common words, half random ones."""
    common = quality.COMMON_WORDS[lang].split()
    out = [pick.choice(common[:15]) if pick.random() < 0.5 else "".join(pick.choices("eaionrtsldu", k=7)) for _ in range(words)]
    return "\n".join(" ".join(out[k : k + 12]).capitalize() + "." for k in range(0, words, 12))


def test_counts_and_verdicts(spark):
    pick = random.Random(2)
    clean = [prose(pick, lang, n) for lang in quality.COMMON_WORDS for n in (60, 200, 1500) for _ in range(5)]
    junk = [re.sub(" ", "&&& ", clean[1]), clean[2].upper(), " | ".join(clean[3].split()), "buy now " * 80]
    odd = [None, "", " \n\t", "a b c a b c", "é é é é", "x\nx\n x\nx \n\nx", "same line\nsame line\n" * 3, "w " * 49]
    texts = clean + junk + odd
    langs = [lang for lang in quality.COMMON_WORDS for _ in range(15)] + ["en"] * len(junk) + [None] * len(odd)
    docs = spark.createDataFrame(list(zip(range(len(texts)), texts, langs)), "doc_id long, text string, lang string").repartition(3)
    rows = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    for k, text in enumerate(texts):
        r = rows[k]
        counts = plain_counts(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, text
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r.kept == (k < len(clean)), (text, r)
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == set(range(len(clean)))
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.quality_report(docs.limit(0)).collect() == []


def test_clean_texts_of_other_scripts_are_kept(spark):
    """Made-up words in Cyrillic and Greek letters, beside English ones, with and without a language."""
    pick = random.Random(4)

    def text(letters: str) -> str:
        return " ".join("".join(pick.choices(letters, k=pick.randint(2, 9))) for _ in range(300)) + "."

    rows = [(text("абвгдежзиклмнопрстуя"), "ru") for _ in range(40)] + [(text("αβγδεζηθικλμνοπρστυ"), lang) for lang in ("el", None)]
    junk = re.sub(" ", " &&& ### ", text("абвгдежзиклмнопрстуя"))
    rows += [(prose(pick, "en", 300), "en") for _ in range(9)] + [(junk, "ru")]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == set(range(len(rows) - 1))


def test_words_of_long_columns_need_small_work_arrays():
    texts = pa.array(["some words of a text " * 50] * 4000)
    tracemalloc.start()
    hasher = WordHasher()
    n_words = sum(len(hasher(words)) for words in word_slices(texts))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_words == 4000 * 250
    assert most < 30e6
