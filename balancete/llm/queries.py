"""Jobs over the text tables of one root folder, each with the settings meant for whole corpora."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.clusters import cluster_vectors
from balancete.llm.codes import encode_vectors
from balancete.llm.embeddings import link_vectors
from balancete.llm.fingerprints import fingerprint_edits
from balancete.llm.jaccard import ngram_jaccard_join
from balancete.llm.lines import repeated_lines
from balancete.llm.mixing import mix_sources
from balancete.llm.pieces import encode_documents
from balancete.llm.quality import score_quality
from balancete.llm.sharding import shard_of, write_shards
from balancete.llm.substrings import remove_repeated_passages
from balancete.llm.toxicity import score_toxicity
from balancete.llm.urls import judge_urls, page_links

# Hosts and starts of paths that a crawl takes or leaves out; the longest that fits counts.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document, words cut as repeats of earlier documents, and a digest of the rest."""
    cut = remove_repeated_passages(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document before and after an edit, and how like they are."""
    found = fingerprint_edits(_table(spark, root, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def training_shards(spark: SparkSession, root: str, shards: int = 16, seed: int = 17) -> DataFrame:
    """Write all documents as shuffled shards and list where each one went.

    ``grown_shard`` is where the document would be with one more shard.
    """
    placed = write_shards(_table(spark, root, "documents"), shards=shards, seed=seed)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        shard_of("doc_id", shards + 1, seed).alias("grown_shard"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learned from labels outside the held-out third of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_quality(_table(spark, root, "documents"), _table(spark, root, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of each document, and whether it counts as toxic."""
    return score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, repeats counted."""
    mixed = mix_sources(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies and number of links of each document (five-word sequences, similarity 0.8)."""
    return ngram_jaccard_join(_table(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of each vector (cosine 0.9), and whether deduplication keeps it."""
    linked = link_vectors(_table(spark, root, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that repeat a line of their group, exactly or nearly, and the occurrence that stays."""
    return repeated_lines(_table(spark, root, "documents")).drop("doc")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its text."""
    return encode_documents(_table(spark, root, "documents"), verify=True)


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of each page's url; links that pages declare spread blocks to other addresses."""
    pages = _table(spark, root, "pages")
    return judge_urls(pages, URL_RULES, page_links(pages))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster and squared distance of each vector, with the sums of distances and a digest of the centroid."""
    found = cluster_vectors(_table(spark, root, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of each vector, the error of its label, and a digest of all codebooks."""
    codes, books = encode_vectors(_table(spark, root, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return codes.withColumn("codebooks_sha256", F.lit(digest))
