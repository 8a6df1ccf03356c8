"""Numeric column profiles over the film table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import numeric as plan
from tessera.sources.tables import read_table


def distribution_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.distribution_profile(read_table(spark, tables_dir, "film"), "length", 60)


def first_percentile_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.first_percentile_above(read_table(spark, tables_dir, "film"), "length", 60)


def negate_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.negate_between(read_table(spark, tables_dir, "film"), "film_id",
                               "rental_duration", 3, 8)


def replace_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.replace_max(read_table(spark, tables_dir, "film"), "film_id", "length", 0)
