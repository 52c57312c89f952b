"""The operators of this package applied to the stored tables of a folder.

Each function takes a session and the folder with one Parquet dataset per
table, reads whole tables and returns the operator's result, with texts
replaced by digests where they would repeat the input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlens.llm import jaccard, mixing, neighbours, pages, pieces, quality, secrets, toxicity, urls, vectors
from alarmlens.sources.tables import read_table, spread

# Which hosts and sections to crawl. The longest fitting rule wins.
URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def tokenizer_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text", *columns), "doc_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, as counts by kind, a digest and all spans."""
    return secrets.find_secrets(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the corpus takes to bring its sources to their weights."""
    return mixing.mixed_sizes(_documents(spark, data_dir, "source"))


def document_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text they decode to."""
    encoded = pieces.encode_texts(_documents(spark, data_dir), model_path or tokenizer_path())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 percent of their three-word shingles."""
    return jaccard.similar_groups(_documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a lexicon learned on four fifths of the labels.

    ``held_out`` marks the documents of the remaining fifth, by a checksum of
    the id, whose labels measure the scores.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _documents(spark, data_dir)
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scores = toxicity.toxicity(docs, lexicon)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "rate")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, distances from normal prose and verdict of every document."""
    return quality.quality_report(_documents(spark, data_dir, "lang"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    vectors = spread(read_table(spark, data_dir, "embeddings"), "vec_id")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).select(
        F.col("query_id"), F.col("rank").cast("int").alias("rank"), "vec_id", "score"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.95, whatever their labels."""
    return vectors.near_duplicate_vectors(spread(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "vec_id"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page, by rule or by the record of similar addresses."""
    return urls.filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return pages.extract_text(spread(read_table(spark, data_dir, "pages"), "page_id"))
