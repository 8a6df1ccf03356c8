"""Review jobs over the stored ``app_reviews`` table, and the CSV-to-collection load."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import reviews as plan
from tessera.session import scratch_dir
from tessera.sources.delimited import read_csv_typed
from tessera.sources.sinks import append_documents
from tessera.sources.tables import read_table, table_path
from tessera.streaming.ratings import current_windows, watch_ratings


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Review CSV with header; only an empty field is missing (the text 'NA' is kept)."""
    return read_csv_typed(spark, path, plan.REVIEW_SCHEMA, tokens=[])


def load_reviews(spark: SparkSession, csv_path: str, collection: str,
                 load_id: str | None = None) -> DataFrame:
    """Read the review CSV, clean it and append one JSON document per row to
    ``collection``, in time order.

    Each run appends a new ``load=<id>`` folder, so a rerun appends the rows again
    and the whole collection reads as one table with a ``load`` column. Returns
    the documents of this load, read from the collection, in time order.
    """
    load_id = load_id or f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    target = f"{collection.rstrip('/')}/load={load_id}"
    append_documents(plan.clean_reviews(read_reviews_csv(spark, csv_path)), target)
    return spark.read.schema(plan.REVIEW_SCHEMA).json(target).orderBy("at")


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_reviews")


def _cleaned(spark: SparkSession, tables_dir: str, ordered: bool = False) -> DataFrame:
    return plan.clean_reviews(_reviews(spark, tables_dir), ordered=ordered)


def top_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_reviews(_reviews(spark, tables_dir), 5)


def short_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.short_reviews(_cleaned(spark, tables_dir), 5)


def average_thumbs_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.average_thumbs_by_day(_reviews(spark, tables_dir))


def average_thumbs_by_exact_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.average_thumbs_by_exact_time(_cleaned(spark, tables_dir))


def review_text_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.review_text_lengths(_reviews(spark, tables_dir))


def review_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.review_dedup(_reviews(spark, tables_dir))


def thumbs_max_after_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.thumbs_max_after_zero(_reviews(spark, tables_dir))


def score_run_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.score_run_lengths(_reviews(spark, tables_dir))


def score_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.score_frequencies(_reviews(spark, tables_dir))


def thumbs_percentiles_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.thumbs_percentiles_by_app(_reviews(spark, tables_dir))


def approx_thumbs_percentiles_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.approx_thumbs_percentiles_by_app(_reviews(spark, tables_dir))


def review_latest_scrape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.latest_scrape(_reviews(spark, tables_dir))


def app_rating_watch_stream(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stream all pending reviews into the rating windows under ``store``; returns the windows."""
    store = store or scratch_dir(spark, "rating-windows")
    watch_ratings(spark, table_path(tables_dir, "app_reviews"), _reviews(spark, tables_dir).schema, store).awaitTermination()
    return current_windows(spark, store)


def review_complaint_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.complaint_words(_reviews(spark, tables_dir))
