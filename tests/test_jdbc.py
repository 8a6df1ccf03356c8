"""The JDBC snapshot logic, with the JDBC reader replaced by a stand-in over Parquet.

No database is involved: the fake reader answers the bounds query and the table
reads from the stored Parquet tables and records how it was asked to partition.
"""

import re

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tessera.sources import jdbc
from tessera.sources.tables import read_table


@pytest.fixture()
def fake_jdbc(spark, sf001, monkeypatch):
    calls = []

    def fake(self, url, table, column=None, lowerBound=None, upperBound=None,
             numPartitions=None, predicates=None, properties=None):
        calls.append(dict(table=table, column=column, lower=lowerBound, upper=upperBound,
                          parts=numPartitions, props=dict(properties or {})))
        m = re.match(r"\(select min\((\w+)\) as lo, max\(\w+\) as hi from (\w+)\) bounds", table)
        if m:
            key, name = m.groups()
            return read_table(spark, sf001, name).agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
        df = read_table(spark, sf001, table)
        if column is None:
            return df
        # emulate Spark's key-range split: open-ended first and last ranges, nulls first
        stride = (upperBound - lowerBound) // numPartitions or 1
        parts = []
        for i in range(numPartitions):
            lo = lowerBound + i * stride
            hi = lo + stride
            cond = F.lit(True)
            if i > 0:
                cond = cond & (F.col(column) >= lo)
            if i < numPartitions - 1:
                cond = cond & (F.col(column) < hi)
            if i == 0:
                cond = cond | F.col(column).isNull()
            parts.append(df.where(cond))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    monkeypatch.setattr(DataFrameReader, "jdbc", fake)
    return calls


def test_snapshot_reads_in_key_ranges_and_keeps_every_row(spark, sf001, workdir, fake_jdbc):
    tables = dict(jdbc.FILM_TABLE_KEYS)
    out = {r.table_name: r for r in
           jdbc.snapshot_tables(spark, "jdbc:test", tables, workdir + "/snap", 4).collect()}
    assert set(out) == set(tables)
    for name, key in tables.items():
        src = read_table(spark, sf001, name)
        want = src.agg(F.count(F.lit(1)).alias("n"),
                       F.sum(F.col(key).cast("decimal(38,0)")).alias("s")).first()
        assert out[name].rows == want.n and out[name].key_sum == want.s
        snap = spark.read.parquet(f"{workdir}/snap/{name}")
        assert snap.schema == src.schema
        assert snap.exceptAll(src).count() == 0 and src.exceptAll(snap).count() == 0
    reads = [c for c in fake_jdbc if not c["table"].startswith("(select")]
    assert all(c["parts"] == 4 and c["column"] == tables[c["table"]] for c in reads)
    assert all(c["props"].get("fetchsize") for c in fake_jdbc)
