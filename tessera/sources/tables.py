"""Stored Parquet tables: one ``<name>.parquet`` per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}
