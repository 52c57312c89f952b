"""Quality rules for documents: counts with fixed limits, and distance from normal prose.

Two histograms describe a document: its characters by class, and its words by
common word of a few languages. References come from the corpus itself: the
same histograms summed over all documents of a language. A document fails when
the Jensen-Shannon distance of its characters, or of its words, from the
nearest reference is too large. Documents in a language without common words
here are compared by characters alone, with their own language's reference;
those of no known language are not compared. Short documents have noisy histograms, so each
distance is used from a number of words on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmlens.llm.words import WordHasher, mixed, word_slices

# Frequent words of each language that has a reference for words.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on are as with be by this from at or an not have but",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce avec",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le",
}
# Character classes, each by its characters; letters beyond ASCII have their own.
# Digits go with small letters, so that a number in a short text does not stand out.
CLASSES = ("abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", " \t\n\r\x0b\x0c", ".,;:'\"-()?", "!", "#*$%&|<>")
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3
# Greatest Jensen-Shannon distances (0 to 1), and the words a text needs for each.
MAX_CHARACTER_DISTANCE = 0.15
MIN_WORDS_FOR_CHARACTERS = 50
MAX_WORD_DISTANCE = 0.28
MIN_WORDS_FOR_WORDS = 200
# Distances up to which a document counts for the final references.
REFERENCE_DISTANCES = (0.2, 0.35)

_LETTER, _OTHER = len(CLASSES), len(CLASSES) + 1
N_CLASSES = len(CLASSES) + 2


def _class_table() -> np.ndarray:
    table = np.full(256, _OTHER)
    table[0xC3:0xF5] = _LETTER  # first bytes of most letters beyond ASCII
    for k, characters in enumerate(CLASSES):
        table[[ord(c) for c in characters]] = k
    return table


class Histograms:
    """Character and common-word histograms of the texts of a slice."""

    def __init__(self) -> None:
        self._table = _class_table()
        self._hasher = WordHasher(fold_case=False)
        words = sorted({word for text in COMMON_WORDS.values() for word in text.split()})
        (own,) = word_slices(pa.array([" ".join(words)]))
        hashes = self._hasher(own)
        order = np.argsort(hashes)
        self._hashes, self.n_words = hashes[order], len(words) + 1

    def __call__(self, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Histograms by text, and the hashes of all words. The last word place is for all others."""
        texts = len(words.counts)
        text_of_byte = np.repeat(np.arange(texts), np.diff(words.bounds))
        first = (words.data & 0xC0) != 0x80
        places = (text_of_byte * N_CLASSES + self._table[words.data])[first]
        characters = np.bincount(places, minlength=texts * N_CLASSES).reshape(texts, N_CLASSES)
        hashes = self._hasher(words)
        at = np.minimum(np.searchsorted(self._hashes, hashes), self.n_words - 2)
        at = np.where(self._hashes[at] == hashes, at, self.n_words - 1)
        places = np.repeat(np.arange(texts), words.counts) * self.n_words + at
        return characters, np.bincount(places, minlength=texts * self.n_words).reshape(texts, self.n_words), hashes


def distances(histograms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each histogram from its nearest reference.

    The distance is the root of the divergence in bits, so it lies between 0
    and 1. An empty histogram has distance 0, as does any without references.
    """
    least = np.ones(len(histograms)) if len(references) else np.zeros(len(histograms))
    p = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    for reference in references:
        q = np.broadcast_to(reference / max(reference.sum(), 1), p.shape)
        middle = (p + q) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            bits = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
        least = np.minimum(least, np.sqrt(np.clip(bits.sum(axis=1) / 2, 0, 1)))
    return np.where(histograms.sum(axis=1) > 0, least, 0.0)


def _far(both: tuple[np.ndarray, np.ndarray], langs: np.ndarray, references: dict[str, list[list[int]]]) -> list[np.ndarray]:
    """Distances of texts by characters and by words; 0 where the language has no reference."""
    far = [np.zeros(len(langs)), np.zeros(len(langs))]
    worded = np.array([lang in COMMON_WORDS for lang in langs], dtype=bool)
    groups = [(worded, [own for lang, own in references.items() if lang in COMMON_WORDS], (0, 1))]
    groups += [(langs == lang, [references[lang]], (0,)) for lang in set(langs[~worded]) & references.keys()]
    for rows, near, kinds in groups:
        for kind in kinds:
            far[kind][rows] = distances(both[kind][rows], np.array([own[kind] for own in near], dtype=float))
    return far


def _summed(docs: DataFrame, references: dict[str, list[list[int]]]) -> dict[str, list[list[int]]]:
    """Histograms of ``docs`` (``text``, ``lang``) summed by language, near ``references`` if there are any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms, sums = Histograms(), {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for words in word_slices(batch.column(0)):
                both = histograms(words)[:2]
                counts = words.counts >= MIN_WORDS
                own = langs[words.first : words.first + len(words.counts)]
                for far, most in zip(_far(both, own, references), REFERENCE_DISTANCES, strict=True):
                    counts &= far <= most
                own = np.where(counts, own, None)
                for lang in set(own) - {None}:
                    sums[lang] = sums.get(lang, 0) + np.concatenate([x[own == lang].sum(axis=0) for x in both])
        rows = [(lang, place, n) for lang, both in sums.items() for place, n in enumerate(both.tolist())]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=["lang", "place", "n"])

    found: dict[str, dict[int, int]] = {}
    for row in docs.mapInArrow(run, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).collect():
        found.setdefault(row.lang, {})[row.place] = row.n
    sums = {lang: [places[k] for k in range(len(places))] for lang, places in sorted(found.items())}
    return {lang: [both[:N_CLASSES], both[N_CLASSES:]] for lang, both in sums.items()}


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[list[int]]]:
    """Summed histograms of the documents of each known language.

    All documents count at first, then those near these first references, so
    that junk does not shape them. There are as many references as languages,
    whatever the size of the corpus. Rows without a language are left out.
    """
    docs = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(F.col("lang").isNotNull())
    return _summed(docs, _summed(docs, {}))


def _repeated_words(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Number of each text's words that lie in a window of three found twice or more in it."""
    text = np.repeat(np.arange(len(counts)), counts)
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    starts = np.flatnonzero(text[: len(text) - 2] == text[2:]) if len(text) > 2 else np.zeros(0, dtype=np.int64)
    if len(starts):
        key = mixed(text[starts].astype(np.uint64)) + hashes[starts]
        key = mixed(mixed(key) + hashes[starts + 1])
        key = mixed(key + hashes[starts + 2])
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        again = starts[order[np.r_[same, False] | np.r_[False, same]]]
        for k in range(WINDOW_WORDS):
            covered[again + k] = 1
    ends = np.cumsum(counts)
    sums = np.concatenate(([0], np.cumsum(covered[:-1])))
    return sums[ends] - sums[ends - counts]


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "character_distance": "double",
    "word_distance": "double",
}


def _measured(texts: pa.Array, langs: pa.Array, references: dict[str, list[list[int]]], histograms: Histograms) -> dict[str, np.ndarray]:
    """All measures of a column of texts."""
    out: dict[str, list[np.ndarray]] = {name: [] for name in MEASURES}
    symbols = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
    lang_of = np.array(langs.to_pylist(), dtype=object)
    for words in word_slices(texts):
        characters, common, hashes = histograms(words)
        first = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
        inside = np.concatenate(([0], np.cumsum(first[words.end] - first[words.start])))
        marks = np.concatenate(([0], np.cumsum(symbols[words.data])))
        ends = np.cumsum(words.counts)
        repeated = _repeated_words(hashes, words.counts)
        failed = (words.counts < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words.counts)
        far = _far((characters, common), lang_of[words.first : words.first + len(words.counts)], references)
        odd = (far[0] > MAX_CHARACTER_DISTANCE) & (words.counts >= MIN_WORDS_FOR_CHARACTERS)
        odd |= (far[1] > MAX_WORD_DISTANCE) & (words.counts >= MIN_WORDS_FOR_WORDS)
        rows = texts.slice(words.first, len(words.counts)).to_pylist()
        measures = [
            words.counts,
            inside[ends] - inside[ends - words.counts],
            marks[words.bounds[1:]] - marks[words.bounds[:-1]],
            np.array([_repeated_lines(text or "") for text in rows], dtype=np.int64),
            repeated,
            failed,
            ~failed & ~odd,
            *far,
        ]
        for name, values in zip(out, measures, strict=True):
            out[name].append(values)
    return {name: np.concatenate(values) if values else np.zeros(0) for name, values in out.items()}


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document with its counts, distances and verdict.

    ``base_failed`` marks documents with fewer than 50 words, or with more
    than half of their words in repeated windows of three. ``kept`` is false
    for them and for documents far from the references of their language. A null
    text has no words and fails.
    """
    references = language_references(docs, text_col, lang_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = Histograms()
        for batch in batches:
            if batch.num_rows:
                measures = _measured(batch.column(1), batch.column(2), references, histograms)
                columns = [batch.column(0), *[pa.array(values) for values in measures.values()]]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *measures])

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    schema = ", ".join(f"{name} {kind}" for name, kind in MEASURES.items())
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that pass, with all their columns."""
    references = language_references(docs, text_col, lang_col)
    text, lang = docs.columns.index(text_col), docs.columns.index(lang_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = Histograms()
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_measured(batch.column(text), batch.column(lang), references, histograms)["kept"]))

    return docs.mapInArrow(run, docs.schema)
