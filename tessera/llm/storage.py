"""Intermediate tables in shared storage, and fixed-size filters over keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_dir

#: Bits of a key filter: 16 MB, whatever the number of keys.
FILTER_BITS = 1 << 27


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint folder and read it back.

    Later jobs, and tasks redone after an executor is lost, then read the same rows.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_filter(df: DataFrame, key: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit table that holds every ``key`` of ``df``, and by chance a few others.

    Its size is fixed, so it may be broadcast. With more keys than ``bits`` it lets
    more through and saves less work; results never depend on that.
    """
    bit = F.pmod(F.col(key), F.lit(bits)) + 1
    rows = (df.where(F.col(key).isNotNull())
            .groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    table = np.zeros(bits // 8, np.uint8)
    for row in rows:
        part = np.frombuffer(row.bits, np.uint8)
        at = (row.bucket - 1) * 4096
        table[at: at + 4096] = part[: len(table) - at]
    return table


def in_filter(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys (64-bit) the table may hold."""
    bit = keys.astype(np.int64, copy=False) & np.int64(len(table) * 8 - 1)
    return (table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def known_id(column: str) -> Column:
    """The id, or the smallest bigint where it is null, so that such rows can be joined."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(-2**63).cast("bigint"))
