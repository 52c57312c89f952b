"""Similarity join of documents on the Jaccard similarity of their word shingles.

Two documents link when their shingle sets overlap by at least ``PERCENT``
percent of their union. All links count, so the groups are exact:

1. Each document becomes a set of 64-bit shingle hashes. Documents with equal
   sets form a class, and one member of it goes on.
2. Each set is cut by hash into somewhat more parts than the shingles in which
   linked sets of its size can differ, so linked sets have some parts equal.
   Sets with an equal part that fit each other in size are candidates, and
   chains of candidates form a family. A part holds shingles from all over a
   text, so passages or single shingles in common join no families, however
   many documents there are.
3. Each family is compared in tiles, pairs of blocks of bounded size from the
   same or neighbouring size bands. Bitmap signatures come first: the bits in
   which two signatures differ bound the overlap from above, and cut a family
   into smaller ones. Those are compared exactly, on sorted arrays. A tile
   returns at most one link per set, not all its pairs.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alarmlens.llm.graph import connected_components
from alarmlens.llm.storage import stored
from alarmlens.llm.words import WordHasher, mixed, shingle_hashes, word_slices
from alarmlens.operators.joins import is_small

SHINGLE_WORDS = 3
PERCENT = 90
# Sets of one block of a family; a tile compares two blocks.
BLOCK_SETS = 1024
# Shingles from which a set counts as several, so that blocks of long texts stay small too.
LONG_SET = 4096
# Bits of a signature: at least so many in all, and for each shingle.
SIGNATURE_BITS = 2048
SHINGLE_BITS = 4
# Sets after which a batch of results is handed on.
OUTPUT_SETS = 500
# Sets whose sizes differ by less than this factor are cut into equally many parts.
SIZE_RANGE = 1.4
# How common a part is, by its leading byte, the number of its shingles: small ones are.
PART_COUNTS = np.arange(256)[::-1]
# Bits, as a power of two, of the bitmap that tells which documents are in families.
ID_BITS = 26
# Make the two halves of a set's digest independent.
FIRST, SECOND = np.uint64(0), np.uint64(0x5851F42D4C957F2D)


def _sets(column: pa.Array, shingle_words: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; empty without words."""
    for words in word_slices(column):
        hashes, runs = shingle_hashes(hasher(words), words.counts, shingle_words)
        ends = np.cumsum(runs)
        for start, end in zip(ends - runs, ends, strict=True):
            own = np.sort(hashes[start:end])
            yield own[np.r_[True, own[1:] != own[:-1]]] if end > start else own


def rarest(own: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest members of a set, as many as hold one of every set that shares ``percent`` of them.

    ``counts`` says how common members are, by their leading bits.
    """
    keep = len(own) + (-percent * len(own)) // 100 + 1
    return own[np.argsort(counts[_places(own, len(counts))], kind="stable")[:keep]]


def _places(own: np.ndarray, places: int) -> np.ndarray:
    return (own >> np.uint64(65 - places.bit_length())).astype(np.int64)


def _digest(own: np.ndarray, salt: np.uint64) -> int:
    return int(mixed(own ^ salt).sum(dtype=np.uint64).view(np.int64))


def document_digests(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Set size and a digest in two halves of each document (columns ``doc_id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            rows = [(len(own), _digest(own, FIRST), _digest(own, SECOND)) for own in _sets(batch.column(1), shingle_words, hasher)]
            columns = [pa.array(column, pa.int64()) for column in (zip(*rows, strict=True) if rows else [[]] * 3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_shingles", "low", "high"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, low long, high long")


@cache
def _range_starts(percent: int) -> list[int]:
    """Where ranges of set sizes begin. Sets link with those of their own range and the ones beside it only."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, math.ceil(SIZE_RANGE * starts[-1]), -(-100 * starts[-1] // percent)))
    return starts


@cache
def _part_bounds(parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of the hash range begin, and a salt for each."""
    begins = np.array([(k << 64) // parts for k in range(parts)], dtype=np.uint64)
    return begins, mixed(np.arange(parts, dtype=np.uint64) + np.uint64(parts << 32))


def part_keys(own: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set, at least one of them in common with every other set that it links with."""
    starts, keys = _range_starts(percent), [np.empty(0, dtype=np.uint64)]
    above = bisect_right(starts, len(own))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mixed(own ^ SECOND), dtype=np.uint64)))
    # Larger sets that it may link with are in the next range, so it takes part there too.
    for end in starts[above : above + 1 + (100 * len(own) >= percent * starts[above])]:
        differ = 2 * (end - 1) * (100 - percent) // (100 + percent)
        if not differ:
            continue
        parts = differ + 1 + math.ceil(differ / 4)
        begins, salts = _part_bounds(parts)
        bounds = np.append(np.searchsorted(own, begins), len(own))
        content, sizes = sums[bounds[1:]] - sums[bounds[:-1]], np.minimum(np.diff(bounds), 255).astype(np.uint64)
        found = (mixed(content ^ salts) >> np.uint64(8)) | (sizes << np.uint64(56))
        keys.append(rarest(found, PART_COUNTS, 100 * (parts - differ) // parts))
    return np.concatenate(keys)


def candidate_keys(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """A row of ``key``, ``low`` (the set's digest) and ``size`` for each of the keys of every set.

    A task passes each distinct set on once, so large groups of copies shrink
    before the shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(), set()
        keys, lows, sizes = [], [], []

        def rows() -> pa.RecordBatch:
            times = [len(k) for k in keys]
            columns = [np.concatenate(keys).view(np.int64), np.repeat(np.array(lows, np.int64), times), np.repeat(np.array(sizes, np.int32), times)]
            return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["key", "low", "size"])

        for batch in batches:
            for own in _sets(batch.column(0), shingle_words, hasher):
                low = _digest(own, FIRST)
                if len(own) and low not in seen:
                    seen.add(low)
                    keys.append(part_keys(own, percent))
                    lows.append(low)
                    sizes.append(len(own))
                    if len(keys) >= OUTPUT_SETS:
                        yield rows()
                        for column in (keys, lows, sizes):
                            column.clear()
        if keys:
            yield rows()

    return docs.select("text").mapInArrow(run, "key long, low long, size int")


def document_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, marks: bool = False) -> DataFrame:
    """Replace the ``text`` of each document by its sorted distinct shingle hashes (``hashes``), or their bitmap with ``marks``."""
    others = [field for field in docs.schema.fields if field.name != "text"]
    names = [field.name for field in others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for start in range(0, batch.num_rows, OUTPUT_SETS):
                part = batch.slice(start, OUTPUT_SETS)
                sets = list(_sets(part.column("text"), shingle_words, hasher))
                values = [signature(own) for own in sets] if marks else sets
                offsets = np.concatenate(([0], np.cumsum([len(own) for own in values]))).astype(np.int32)
                hashes = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values).view(np.int64)))
                yield pa.RecordBatch.from_arrays([*[part.column(name) for name in names], hashes], names=[*names, "hashes"])

    return docs.mapInArrow(run, T.StructType([*others, T.StructField("hashes", T.ArrayType(T.LongType()))]))


def signature(own: np.ndarray) -> np.ndarray:
    """Bitmap of a set in 64-bit words: a bit for each hash.

    Its length is a power of two and grows with the set, so that long sets do
    not fill it.
    """
    bits = max(SIGNATURE_BITS, 1 << (SHINGLE_BITS * max(len(own), 1) - 1).bit_length())
    marks = np.zeros(bits, dtype=np.uint8)
    marks[(mixed(own) & np.uint64(bits - 1)).astype(np.int64)] = 1
    return np.packbits(marks, bitorder="little").view(np.uint64)


def folded(marks: np.ndarray, words: int) -> np.ndarray:
    """Bitmaps (rows) as they would be with fewer bits."""
    while marks.shape[-1] > words:
        half = marks.shape[-1] // 2
        marks = marks[..., :half] | marks[..., half:]
    return marks


class Bitmaps:
    """Signatures of the sets of a tile, stacked by length."""

    def __init__(self, marks: list[np.ndarray]):
        self._words = np.array([len(own) for own in marks])
        self._row, self._stacks = np.zeros(len(marks), dtype=np.int64), {}
        for words in np.unique(self._words).tolist():
            same = np.flatnonzero(self._words == words)
            self._row[same] = np.arange(len(same))
            self._stacks[words] = np.stack([marks[k] for k in same])

    def apart(self, a: int, others: np.ndarray) -> np.ndarray:
        """In how many bits at least set ``a`` and each of the others differ."""
        words, out = int(self._words[a]), np.zeros(len(others), dtype=np.int64)
        own = self._stacks[words][self._row[a]]
        for length in np.unique(self._words[others]).tolist():
            some = np.flatnonzero(self._words[others] == length)
            least = min(words, length)
            rows = folded(self._stacks[length][self._row[others[some]]], least)
            out[some] = np.bitwise_count(rows ^ folded(own, least)).sum(axis=1, dtype=np.int64)
        return out


def links_in_tile(
    size: np.ndarray, marks: list[np.ndarray], block: np.ndarray, percent: int, sets: list[np.ndarray] | None = None
) -> list[tuple[int, int]]:
    """Links that connect the sets of one tile as all its links would.

    ``size`` and ``marks`` are the sets' sizes and bitmaps. Without ``sets``,
    every pair that the bitmaps allow counts as linked. ``block`` names each
    set's block; with two blocks, only pairs across them are compared. The
    search goes from each set to those not yet reached, so every set is
    reached at most once.
    """
    two, marks = len(np.unique(block)) > 1, Bitmaps(marks)
    found: list[tuple[int, int]] = []
    left = np.ones(len(size), dtype=bool)
    for seed in range(len(size)):
        if not left[seed]:
            continue
        left[seed], waiting = False, [seed]
        while waiting:
            a = waiting.pop()
            others = left & (block != block[a]) if two else left
            others = np.flatnonzero(others & (100 * np.minimum(size, size[a]) >= percent * np.maximum(size, size[a])))
            if not len(others):
                continue
            # |x & y| <= (|x| + |y| - differing bits) / 2, and x | y has the rest.
            apart = marks.apart(a, others)
            both = size[others] + size[a]
            most = np.minimum((both - apart) // 2, np.minimum(size[others], size[a]))
            for b in others[100 * most >= percent * (both - most)].tolist():
                if sets is not None:
                    shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    if 100 * shared < percent * (len(sets[a]) + len(sets[b]) - shared):
                        continue
                found.append((a, b))
                left[b] = False
                waiting.append(b)
    return found


def _with_blocks(families: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Give each set (``doc_id``, ``family``, ``n_shingles``) its block and the blocks it is compared with.

    A family that fits one block is a tile of its own. Larger ones are cut by
    size band, and a band by hash; sets meet those of their own band and of
    the bands beside it only.
    """
    width = math.log(100 / percent) * 1.0001  # linked sets are one band apart at most
    sets = F.sum(F.ceil(F.col("n_shingles") / LONG_SET))
    whole = families.groupBy("family").agg(sets.alias("sets"))
    families = families.join(whole, "family")
    band = F.when(F.col("sets") <= block_sets, F.lit(0)).otherwise(F.floor(F.log("n_shingles") / width)).cast("int")
    families = families.withColumn("band", band)
    bands = families.groupBy("family", "band").agg(F.ceil(sets / block_sets).cast("int").alias("blocks"))
    # A family has fewer than a hundred bands, whatever its number of sets.
    bands = bands.groupBy("family").agg(F.map_from_entries(F.collect_list(F.struct("band", "blocks"))).alias("blocks"))
    families = families.join(bands, "family")

    def place(band: Column, part: Column) -> Column:
        return band.cast("long") * (1 << 32) + part

    def beside(step: int) -> Column:
        other = F.col("band") + step
        parts = F.sequence(F.lit(0), F.try_element_at("blocks", other) - 1)
        return F.coalesce(F.transform(parts, lambda part: place(other, part)), F.array().cast("array<long>"))

    own = place(F.col("band"), F.pmod(F.xxhash64("doc_id"), F.element_at("blocks", F.col("band"))))
    others = F.concat(beside(-1), beside(0), beside(1))
    return families.select("doc_id", "family", "n_shingles", own.alias("block"), others.alias("others"))


def possible_rows(rows: DataFrame, ids: DataFrame, bits: int = ID_BITS) -> DataFrame:
    """Rows whose ``doc_id`` may be among those of ``ids``, and few others.

    A bitmap of hashed ids goes to every task. Its size is fixed, so rows are
    told apart where they are, however many ids there are.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << bits))
    placed = {"_word": F.shiftright(place, 6), "_bit": F.expr("shiftleft(1L, int(_place & 63))")}
    marks = ids.withColumn("_place", place).withColumns(placed).groupBy("_word").agg(F.bit_or("_bit").alias("_marks"))
    found = rows.withColumn("_place", place).withColumns(placed).join(F.broadcast(marks), "_word")
    return found.where("_marks & _bit <> 0").select(*rows.columns)


def _links(families: DataFrame, texts: DataFrame, shingle_words: int, percent: int, block_sets: int, exact: bool) -> DataFrame:
    """Links inside families (``doc_id``, ``family``, ``n_shingles``), by bitmaps alone unless ``exact``."""
    families = stored(_with_blocks(stored(families), percent, block_sets))
    # Texts are large, so they stay where they are while the families are few. Otherwise only
    # those of families move, once, and unsorted; sets, larger still, go straight to their tiles.
    if is_small(families):
        families = F.broadcast(families)
    else:
        texts, families = possible_rows(texts, families), families.hint("shuffle_hash")
    tiles = document_sets(texts.join(families, "doc_id"), shingle_words, marks=not exact).withColumn("other", F.explode("others"))
    tiles = tiles.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def run(table: pa.Table) -> pa.Table:
        ids, size = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy()
        hashes = table.column("hashes").combine_chunks()
        flat, offsets = hashes.values.to_numpy(zero_copy_only=False).view(np.uint64), hashes.offsets.to_numpy()
        sets = [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        marks = [signature(own) for own in sets] if exact else sets
        found = links_in_tile(size, marks, table.column("block").to_numpy(), percent, sets if exact else None)
        found = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    tiles = tiles.select("family", "low", "high", "doc_id", "n_shingles", "block", "hashes")
    return tiles.groupBy("family", "low", "high").applyInArrow(run, "a long, b long")


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. Words are runs without white space, with A-Z lower-cased. A text
    with fewer words than a shingle is one shingle; one without words, or a
    null text, is empty and links with nothing. Rows with equal ids stay and
    share a component; a null id keeps its row, without a component.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    features = stored(document_digests(docs, shingle_words))

    # Equal sets: one class, led by its smallest id.
    filled = features.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "low", "high"]
    classes = stored(filled.groupBy(*same).agg(F.min("doc_id").alias("leader"), F.count("*").alias("members")))
    copies = classes.where("members > 1").select(*same, "leader")

    # Candidates: sets with a common key, each linked with the next smaller one. Where that
    # one is too small, all smaller ones are.
    texts = docs.where("doc_id is not null")
    by_size = Window.partitionBy("key").orderBy("size", "low")
    keys = candidate_keys(texts, shingle_words, percent)
    pairs = keys.withColumns({"before": F.lag("low").over(by_size), "smaller": F.lag("size").over(by_size)})
    pairs = pairs.where((F.col("before") != F.col("low")) & (100 * F.col("smaller").cast("long") >= percent * F.col("size").cast("long")))
    families = connected_components(pairs.select(F.col("low").alias("a"), F.col("before").alias("b")))
    families = classes.join(families, F.col("low") == F.col("id")).select(F.col("leader").alias("doc_id"), F.col("component").alias("family"), "n_shingles")

    # Bitmaps are small, so they cut the families down before whole sets are sent.
    options = (texts, shingle_words, percent, block_sets)
    near = connected_components(_links(families, *options, exact=False)).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
    links = _links(near.join(families.select("doc_id", "n_shingles"), "doc_id"), *options, exact=True)

    # Copies follow their leader.
    links = links.union(filled.join(copies, same).where("doc_id <> leader").select("doc_id", "leader"))
    groups = connected_components(links)
    return (
        features.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """Keep one document of each group of similar ones: the one with the smallest id.

    Documents without words stay. Columns are unchanged.
    """
    groups = similar_groups(docs, id_col, text_col, **options)
    dropped = groups.where("component_id < doc_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti")
