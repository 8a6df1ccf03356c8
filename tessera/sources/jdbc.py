"""Relational database tables over JDBC, read in parallel key ranges.

An unpartitioned JDBC read is one task holding one connection; here each table
is split into ``partitions`` ranges of its integer key, so Spark opens that many
connections and reads the ranges in parallel. The key bounds come from one
``min``/``max`` query pushed to the database.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """``(min, max)`` of ``key`` computed by the database (a one-row result)."""
    query = f"(select min({key}) as lo, max({key}) as hi from {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).collect()[0]
    return (None if row.lo is None else int(row.lo)), (None if row.hi is None else int(row.hi))


def jdbc_scan(spark: SparkSession, url: str, table: str, key: str, partitions: int,
              properties: dict[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of its integer ``key``.

    Rows with a null key and rows outside the bounds are still read: Spark's
    first and last ranges are open-ended and the first one includes nulls.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None or hi is None or lo == hi:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, partitions), properties=props)


def snapshot_tables(spark: SparkSession, url: str, tables: dict[str, str], target: str,
                    partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Copy database tables into Parquet snapshots, one folder per table.

    ``tables`` maps each table name to its integer key column (its first column).
    Every table is read whole in parallel key ranges, with its own column names
    and types, repeats and nulls kept. Returns one row per table: ``table_name``,
    ``rows`` and ``key_sum`` (exact sum of the key), computed on the snapshots.
    """
    summaries = []
    for name, key in tables.items():
        path = f"{target.rstrip('/')}/{name}"
        table = jdbc_scan(spark, url, name, key, partitions, properties)
        table.write.mode("overwrite").parquet(path)
        snap = spark.read.parquet(path)
        summaries.append(snap.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col(key).cast("decimal(38,0)")).cast("decimal(38,0)").alias("key_sum")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


# The film rental tables and their key columns, in load order.
FILM_TABLE_KEYS: Sequence[tuple[str, str]] = (
    ("category", "category_id"), ("film", "film_id"), ("actor", "actor_id"),
    ("film_actor", "actor_id"), ("inventory", "inventory_id"),
    ("store_customer", "customer_id"), ("rental", "rental_id"),
)
