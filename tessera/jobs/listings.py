"""Listing jobs over the stored ``app_listings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import listings as plan
from tessera.session import scratch_dir
from tessera.sources.tables import read_table


def _listings(spark, tables_dir):
    return read_table(spark, tables_dir, "app_listings")


def listings_rating_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.rating_changed(_listings(spark, tables_dir))


def listings_sharing_language_with_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings meeting every listing of the developer of the smallest ``_id``."""
    listings = _listings(spark, tables_dir)
    return plan.sharing_language_with_all(listings, plan.first_developer(listings))


def listing_json_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Listing rows handed over as JSON documents and read back typed."""
    path = path or scratch_dir(spark, "listing-json")
    return plan.json_lines_round_trip(_listings(spark, tables_dir), path)


def listing_current_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.current_listing_per_app(_listings(spark, tables_dir))


def app_listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.listing_history(read_table(spark, tables_dir, "app_listings"))
