"""Spelling variants: words that differ by one character, and the form that each is a variant of.

Near words are found in an index of grams of varying length. From each of its
characters a word is read on until the gram is rare in the vocabulary, or five
characters long. Common beginnings and endings thus get long grams, and no
list of words grows much longer than the others. A gram depends on its own
characters only, so an edit affects just the grams that cover its place. Two
near words then share all grams but as many as one edit can affect, and it is
enough to look up a word's rarest grams, one occurrence more than that number.
Words found in the same list are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmlens.llm.storage import stored

# Letters of a word: A-Z, a-z, and the letters of Latin-1.
WORD = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Lengths of grams, in characters. A word has at least as many characters as the longest
# gram, so that at least one of its grams survives any edit.
SHORTEST, LONGEST = 2, 5
# Grams in more words than this are frequent and are made longer.
LIST_WORDS = 50
# Most frequent grams that every task holds. Beyond, only more frequent ones count.
MOST_FREQUENT = 200_000


def lower_ascii(text: Column | str) -> Column:
    """Text with A-Z in lower case and all else as it is."""
    text = F.col(text) if isinstance(text, str) else text
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def find_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every occurrence of a word, as one row with the document's other columns. A null has no words."""
    others = [c for c in docs.columns if c not in (text_col, "word")]
    runs = docs.select(*others, F.explode(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0))).alias("word"))
    return runs.withColumn("word", lower_ascii("word"))


def looked_up(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """Place and text of the gram occurrences under which a word is listed.

    These are all occurrences of its rarest grams, at least one more than a
    single edit can affect.
    """
    marked, grams, covered = f"^{word}$", [], [0] * (len(word) + 2)
    for start in range(len(marked) - 1):
        end = start + SHORTEST
        while marked[start:end] in frequent and end < min(start + LONGEST, len(marked)):
            end += 1
        grams.append(marked[start:end])
        for k in range(start, end):
            covered[k] += 1
    # An edit changes a character of the word or parts two neighbours, of which one is a character of the word.
    needed, chosen = max(covered[1:-1]) + 1, set()
    for gram in sorted(set(grams), key=lambda gram: (frequent.get(gram, 0), gram)):
        if needed <= 0:
            break
        chosen.add(gram)
        needed -= grams.count(gram)
    return [(start, gram) for start, gram in enumerate(grams) if gram in chosen]


def gram_lists(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """The entries of the gram index (``gram``, ``place``, ``word``) for a table of different words.

    ``place`` counts from the beginning, and below zero from the end: before an edit
    the one stays as it is, behind it the other.
    """
    marked = words.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("marked"))
    starts = marked.select("marked", F.explode(F.sequence(F.lit(1), F.length("marked") - 1)).alias("start"))
    last = F.least(F.lit(LONGEST), F.length("marked") - F.col("start") + 1)
    sizes = starts.select("marked", "start", F.explode(F.sequence(F.lit(SHORTEST), last)).alias("size"))
    counts = stored(sizes.groupBy(F.substring("marked", F.col("start"), F.col("size")).alias("gram")).count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    # Fewer than MOST_FREQUENT grams can each have more than this part of all occurrences.
    bound = max(list_words, total // MOST_FREQUENT)
    frequent = dict(counts.where(F.col("count") > bound).toArrow().to_pandas().itertuples(index=False))
    shared = words.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = []
            for word in batch.column(0).to_pylist():
                for start, gram in looked_up(word, shared.value):
                    entries += [(gram, start, word), (gram, start - len(word) - 1, word)]
            grams, places, listed = zip(*entries, strict=True) if entries else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams, pa.string()), pa.array(places, pa.int32()), pa.array(listed, pa.string())], names=["gram", "place", "word"]
            )

    return words.select("word").mapInArrow(run, "gram string, place int, word string")


def near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """All pairs of near words, both ways (``word``, ``near``), each once.

    ``words`` has different words of at least ``LONGEST`` characters. Near means: one character inserted,
    deleted or replaced.
    """
    lists = stored(gram_lists(words, list_words))
    other = lists.select("gram", "place", F.col("word").alias("near"))
    gap = F.length("word") - F.length("near")
    # Words of equal length meet at places from the beginning already.
    worth = (F.col("word") < F.col("near")) & (F.abs(gap) <= 1) & ((F.col("place") >= 0) | (gap != 0))
    pairs = lists.join(other, ["gram", "place"]).where(worth & (F.levenshtein("word", "near", 1) == 1))
    pairs = stored(pairs.select("word", "near").distinct())
    return pairs.union(pairs.select("near", "word"))


def roots(forms: DataFrame) -> DataFrame:
    """The last form that each word of ``forms`` (``word``, ``form``) leads to, as ``root``.

    Every pass doubles the steps that are taken at once. Forms never lead back.
    """
    known = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = known.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if known.join(further, "root", "left_semi").isEmpty():
            return known
        known = stored(known.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")))


def variant_forms(words: DataFrame, min_length: int = LONGEST, min_count: int = 3, times: int = 2, list_words: int = LIST_WORDS) -> DataFrame:
    """Group the words of a corpus by spelling.

    ``words`` has one row for each occurrence of a ``word``. Words that are
    shorter than ``min_length`` (at least ``LONGEST``) or occur fewer than ``min_count`` times take
    no part, nor do nulls. A word's ``form`` is its most frequent near word (of
    equal ones the first in order), if that occurs at least ``times`` as often
    as the word; else null. ``root`` is the last of the forms that follow from
    there, or the word itself. Also returns the counts ``n``, ``n_near`` (near
    words) and ``form_n``.
    """
    if min_length < LONGEST or times < 2:
        raise ValueError(f"min_length must be at least {LONGEST} and times at least 2")
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.where(F.col("n") >= min_count))
    near = near_words(counted.select("word"), list_words).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # The least struct holds the greatest count, then the first word.
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = counted.join(best, "word", "left")
    clear = -F.col("best.less") >= times * F.col("n")
    found = stored(
        found.select(
            "word",
            F.when(clear, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(clear, -F.col("best.less")).alias("form_n"),
        )
    )
    ends = roots(found.where("form is not null").select("word", "form"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
