"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that the one before kept, as a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.contamination import find_leaks
from tessera.llm.near_duplicates import similar_groups
from tessera.llm.packing import default_tokenizer, pack
from tessera.llm.passages import remove_repeats
from tessera.llm.quality import judge
from tessera.llm.storage import known_id, stored
from tessera.sources.tables import read_table


def _with_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The documents that are in ``ids`` ("left_semi") or aren't ("left_anti"); a null id is a value too."""
    return docs.withColumn("_id", known_id("doc_id")).join(ids.select(known_id("doc_id").alias("_id")), "_id", how).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return judge(docs).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one with the smallest id.

    Rows that repeat it are copies too: one of them stays.
    """
    kept = _with_ids(docs, similar_groups(docs, size=5, percent=80).where("kept"), "left_semi")
    several = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if several.isEmpty():
        return kept
    # Only rows that share their id with others need to meet.
    return _with_ids(kept, several, "left_anti").unionByName(_with_ids(kept, several, "left_semi").dropDuplicates())


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document has; drop documents left without a word."""
    cut = remove_repeats(docs, window=20).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _with_ids(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 1024."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
