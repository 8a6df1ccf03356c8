"""A stored table with a key column, changed by merges that rewrite only the files concerned.

The folder holds data files and numbered lists of the files that make up each version.
A merge writes its new files first and its list last, by one rename. Readers follow the
newest list, so they see all changes of a merge or none, and a stopped merge leaves only
files that no list names. Nothing is deleted; older versions stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize
from tessera.sources.generations import file_system

OPS = ("upsert", "delete")


def _versions(spark: SparkSession, table: str) -> list[int]:
    fs, folder = file_system(spark, f"{table}/versions")
    if not fs.exists(folder):
        return []
    names = [found.getPath().getName() for found in fs.listStatus(folder)]
    return sorted(int(name) for name in names if name.isdigit())


def data_files(spark: SparkSession, table: str) -> list[str]:
    """The data files of the newest version, as paths below the table's folder."""
    versions = _versions(spark, table)
    if not versions:
        raise ValueError(f"no table is stored under {table}")
    return sorted(row.value for row in spark.read.text(f"{table}/versions/{versions[-1]:09d}").collect())


def _write_files(rows: DataFrame, table: str, key: str, files: int | None = None) -> list[str]:
    """Write rows as new data files, each with its own range of keys; Spark sizes them unless told."""
    spark = rows.sparkSession
    part = f"data/{uuid.uuid4().hex}"
    ranges = rows.repartitionByRange(files, key) if files else rows.repartitionByRange(key)
    ranges.sortWithinPartitions(key).write.parquet(f"{table}/{part}")
    fs, folder = file_system(spark, f"{table}/{part}")
    return [f"{part}/{found.getPath().getName()}" for found in fs.listStatus(folder) if found.getPath().getName().endswith(".parquet")]


def _publish(spark: SparkSession, table: str, version: int, files: list[str]) -> None:
    """Make ``files`` the table's version, unless another writer has published it."""
    made = f"{table}/versions/_{uuid.uuid4().hex}"
    spark.createDataFrame([(file,) for file in files], "value string").coalesce(1).write.text(made)
    fs, source = file_system(spark, made)
    _, target = file_system(spark, f"{table}/versions/{version:09d}")
    if fs.exists(target) or not fs.rename(source, target):
        raise RuntimeError(f"version {version} of {table} was published by another merge; merge again")


def create_keyed_table(rows: DataFrame, table: str, key: str, files: int | None = None) -> None:
    """Store ``rows`` as a new table. A null or repeated key raises, and nothing is stored."""
    spark = rows.sparkSession
    if _versions(spark, table):
        raise ValueError(f"{table} already holds a table")
    rows = materialize(rows)
    _require_one_row_per_key(rows, key)
    _publish(spark, table, 1, _write_files(rows, table, key, files))


def read_keyed_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(*[f"{table}/{file}" for file in data_files(spark, table)])


def _require_one_row_per_key(rows: DataFrame, key: str) -> None:
    wrong = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col(key).isNull() | (F.col("n") > 1)).select(key).head(3)
    if wrong:
        raise ValueError(f"each row needs its own {key}; found {[row[0] for row in wrong]} missing or repeated")


def merge_changes(changes: DataFrame, table: str, key: str, op: str = "op") -> None:
    """Apply upserts and deletes to the stored table, all or none.

    ``changes`` has the table's columns and ``op``: 'upsert' replaces the stored row of its
    key, nulls included, or adds it; 'delete' removes it, or does nothing if there is none.
    A null or repeated key, or another op, raises before anything is written.

    Only files that hold a changed key are read whole and written anew. To find them, the
    key column is read, and only in the range of the changed keys. Rows that are new join
    the files written anew. If nothing changes, no version is added. Merges of one table
    run one after another.
    """
    spark = changes.sparkSession
    changes = materialize(changes)
    _require_one_row_per_key(changes, key)
    unknown = changes.where(F.col(op).isNull() | ~F.col(op).isin(*OPS)).select(op).head(1)
    if unknown:
        raise ValueError(f"unknown change {unknown[0][0]!r}; use one of {OPS}")
    low, high = changes.agg(F.min(key), F.max(key)).first()
    if low is None:
        return
    version, files = _versions(spark, table)[-1], data_files(spark, table)
    stored = read_keyed_table(spark, table)
    touched = (stored.where(F.col(key).between(low, high)).select(key, F.col("_metadata.file_path").alias("file"))
               .join(changes.select(key), key, "left_semi").select("file").distinct().collect())
    names = {row.file.rsplit("/", 2)[-2] + "/" + row.file.rsplit("/", 1)[-1] for row in touched}
    concerned = [file for file in files if file.removeprefix("data/") in names]
    made = changes.where(F.col(op) == "upsert").select(stored.columns)
    if not concerned and made.isEmpty():
        return
    if concerned:
        kept = spark.read.schema(stored.schema).parquet(*[f"{table}/{file}" for file in concerned]).join(changes.select(key), key, "left_anti")
        made = kept.select(stored.columns).unionByName(made)
    _publish(spark, table, version + 1, [file for file in files if file not in concerned] + _write_files(made, table, key))
