"""Toxicity scores from a weighted lexicon.

A lexicon entry is the beginning of a word with a weight. Texts are folded
first, so that look-alike letters of other scripts and digits in place of
letters (``1d10t``) do not hide a word. An Aho-Corasick automaton finds all
entries of a text in one pass, exception phrases cancel the entries inside
them, and the sum of weights is divided by the number of words. A logistic
curve turns this rate into a score between 0 and 1.

Lexicon and curve are learned from a bounded sample of labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that lexicon and curve are learned from, at most.
TRAINING_DOCUMENTS = 10_000
# Insults known beforehand, so that a small sample has a lexicon too.
INSULTS = "idiot moron stupid loser scum trash worthless pathetic disgusting clown".split()
INSULT_WEIGHT = 4.0
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clownfish")
# Characters of the word beginnings that are counted.
PREFIX_CHARS = range(4, 11)
# An entry is in so many toxic documents, and its weight is at least this.
MIN_DOCUMENTS = 4
MIN_WEIGHT = 1.2
MOST_ENTRIES = 2_000

# Look-alikes: digits and signs, then Cyrillic and Greek letters.
SUBSTITUTES = dict(zip("013457@$", "oieastas", strict=True))
HOMOGLYPHS = dict(zip("аеорсухіјѕԁһ" + "αεοιυκτν", "aeopcyxijsdh" + "aeoiuktv", strict=True))
_MARKS = "\t\n\r\x0b\x0c.,;:!?\"'()[]{}<>#*%&|/\\-_=+~^`…“”‘’«»–—"
_FOLD = str.maketrans(SUBSTITUTES | HOMOGLYPHS | dict.fromkeys(_MARKS, " ") | {chr(0xFF41 + k): chr(97 + k) for k in range(26)})
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fold(text: str) -> str:
    """Lower-case ``text`` with look-alikes as plain letters and marks as spaces."""
    return f" {text.lower()}".translate(_FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with weights, phrases that cancel them, and the curve's two numbers."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    offset: float = -4.0
    slope: float = 100.0


class Matcher:
    """Finds the entries of a lexicon in texts."""

    def __init__(self, lexicon: Lexicon):
        self._find = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            self._find.add_word(f" {fold(entry).strip()}", (len(fold(entry).strip()), weight))
        for phrase in lexicon.exceptions:
            self._find.add_word(f" {fold(phrase).strip()}", (len(fold(phrase).strip()), None))
        self._find.make_automaton()

    def weight(self, text: str) -> float:
        """Sum of the weights in ``text``, the greatest of each word; exception phrases count nothing."""
        best: dict[int, float] = {}
        excepted = []
        folded = fold(text)
        for end, (length, weight) in self._find.iter(folded) if len(self._find) else ():
            start = end - length + 1
            if weight is None:
                # A phrase ends with its last word, or that word's plural.
                if folded[end + 1 : end + 4].split(" ")[0] in ("", "s", "es"):
                    excepted.append((start, end))
            else:
                best[start] = max(best.get(start, 0.0), weight)
        return sum(w for at, w in best.items() if not any(a <= at <= b for a, b in excepted))

    def rate(self, text: str) -> float:
        """Weight for each word of ``text``."""
        weight = self.weight(text)
        return weight / len(_WORD.findall(text.encode())) if weight else 0.0


def _prefix_counts(texts: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each word beginning occurs (input: ``text``, ``toxic``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = set(fold(text.as_py() or "").split())
                counts[toxic].update({word[:k] for word in words for k in PREFIX_CHARS if k <= len(word)})
        # What is rare among this task's toxic texts can still be common in all of them.
        both = [(word, n, counts[0][word]) for word, n in counts[1].items()]
        both += [(word, 0, n) for word, n in counts[0].items() if word not in counts[1]]
        if both:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*both, strict=True)], names=["entry", "toxic", "clean"])

    counts = texts.mapInArrow(run, "entry string, toxic long, clean long")
    return counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _chosen(rows: list, toxic: int, clean: int) -> dict[str, float]:
    """Entries whose log odds are surely high.

    An entry gives way to a longer one that stands for nearly all its toxic
    documents, and to a shorter one that is as good.
    """
    longer: dict[str, int] = {}
    for row in rows:
        longer[row.entry[:-1]] = max(longer.get(row.entry[:-1], 0), row.toxic)
    weights: dict[str, float] = {}
    for row in rows:
        odds = math.log((row.toxic + 0.5) / (toxic + 1)) - math.log((row.clean + 0.5) / (clean + 1))
        weight = odds - 1.6 * math.sqrt(1 / (row.toxic + 0.5) + 1 / (row.clean + 0.5)) * (row.clean > 0)
        if weight >= MIN_WEIGHT and longer.get(row.entry, 0) < 0.9 * row.toxic:
            weights[row.entry] = weight
    kept: dict[str, float] = {}
    for entry in sorted(weights, key=len):
        shorter = max((kept.get(entry[:k], 0.0) for k in range(1, len(entry))), default=0.0)
        if weights[entry] > shorter + 0.5:
            kept[entry] = weights[entry]
    return dict(sorted(kept.items(), key=lambda item: (-item[1], item[0]))[:MOST_ENTRIES])


def _curve(rates: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve through the rates, by Newton steps with a small penalty."""
    x = np.stack([np.ones(len(rates)), rates], axis=1)
    scale = np.array([1.0, max(float(rates.std()), 1e-3)])
    x, numbers = x / scale, np.zeros(2)
    penalty = np.diag([1e-3, 1e-1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ numbers, -30, 30)))
        gradient = x.T @ (p - toxic) + penalty @ numbers
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, gradient)
        numbers = numbers - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    offset, slope = numbers / scale
    return float(offset), float(slope)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_documents: int = TRAINING_DOCUMENTS,
    insults: Sequence[str] = tuple(INSULTS),
) -> Lexicon:
    """Learn weights and curve from labelled documents (label 1: toxic).

    At most ``most_documents`` are used, the first by a hash of their id. Rows
    without an id or label are left out. Without labels of both kinds, the
    known insults and a fixed curve remain.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where(
        "id is not null and toxic in (0, 1)"
    )
    chosen = chosen.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most_documents)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    texts = texts.select("text", "toxic").persist()
    try:
        sizes = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
        weights = dict.fromkeys(insults, INSULT_WEIGHT)
        if not sizes.get(0) or not sizes.get(1):
            return Lexicon(weights)
        counts = _prefix_counts(texts).where((F.col("toxic") >= MIN_DOCUMENTS))
        # Entries are as frequent among toxic texts as the odds ask for, so these are few.
        ratio = F.lit(math.exp(MIN_WEIGHT) * sizes[1] / sizes[0] / 2)
        rows = counts.where(F.col("toxic") > ratio * F.col("clean")).collect()
        weights |= _chosen(rows, sizes[1], sizes[0])
        rated = texts.mapInArrow(_rates(Lexicon(weights)), "toxic int, rate double").collect()
    finally:
        texts.unpersist()
    offset, slope = _curve(np.array([r.rate for r in rated]), np.array([float(r.toxic) for r in rated]))
    return Lexicon(weights, offset=offset, slope=slope)


def _rates(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            rates = pa.array([matcher.rate(text.as_py() or "") for text in batch.column(0)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(1), rates], names=[batch.schema.names[1], "rate"])

    return run


def toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score of each document: ``doc_id``, ``rate`` (weight for each word) and ``score``.

    Only the text decides. A null or empty text scores as one without entries.
    """
    docs = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("doc_id"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rated = docs.mapInArrow(_rates(lexicon), f"doc_id {kind}, rate double")
    score = 1 / (1 + F.exp(-(F.lit(lexicon.offset) + F.lit(lexicon.slope) * F.col("rate"))))
    return rated.select("doc_id", "rate", score.alias("score"))
