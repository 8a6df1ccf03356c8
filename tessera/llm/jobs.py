"""Corpus jobs over stored tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.archives import read_archives, write_archives
from tessera.llm.clustering import cluster
from tessera.llm.contamination import find_leaks
from tessera.llm.filter_audit import audit_filters
from tessera.llm.language_model import score_texts
from tessera.llm.licenses import find_licenses
from tessera.llm.near_duplicates import similar_groups
from tessera.llm.near_vectors import link_vectors
from tessera.llm.packing import default_tokenizer, pack
from tessera.llm.pages import extract_text
from tessera.llm.passages import remove_repeats
from tessera.llm.quality import STATISTICS, judge
from tessera.llm.toxicity import score_toxicity
from tessera.session import scratch_dir
from tessera.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or slightly changed."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's statistics and whether the quality rules keep it."""
    return judge(read_table(spark, tables_dir, "documents")).select("doc_id", *STATISTICS, "base_failed", "kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document earlier passages of 20 words or more cover, and what is left."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"), window=20)
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate group: texts sharing 80 % of their two-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), size=2, percent=80)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1024 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), default_tokenizer(), capacity=1024, end_id=2)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document; a seventh of them, chosen by id, teach nothing."""
    taught = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_texts(read_table(spark, tables_dir, "documents"), taught)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each web page."""
    return extract_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return find_licenses(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page's record, written to web archives and read back through their index."""
    folder = scratch_dir(spark, "archives")
    blocks = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(blocks, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document; a fifth of them, chosen by id, teach nothing."""
    taught = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), taught)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's links to others of its label with a cosine of 0.98 or more, and its group."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's cluster after ten rounds of integer k-means around eight centroids."""
    return cluster(read_table(spark, tables_dir, "embeddings"))


def filter_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in each order of applying them."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
