"""Matrix and vector operators at table scale.

A matrix is a set of rows: one DataFrame row per matrix row, its elements either
in an ``array`` column or in a list of columns, and its row order given by
explicit ordering columns (position is data; Spark rows have no order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.sequences import with_tiebreak
from tessera.session import materialize


def diagonal_product(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                     cols: Sequence[str]) -> DataFrame:
    """Product of the non-zero diagonal elements of each group's matrix.

    Each ``by`` group is a matrix whose i-th row (0-based, in ``order``) is the
    values of ``cols``; the diagonal is element (i, i) for i < min(rows, len(cols)).
    Zero and null elements are skipped; an empty product is 1. Only the first
    ``len(cols)`` rows of a group matter, so the row numbering is a group limit
    that Spark applies per task before the shuffle (a hot group sends at most
    ``len(cols)`` rows). The product is exact in ``decimal(38,0)``; it is null if
    it overflows 38 digits.

    Output: the ``by`` columns, ``rows`` (matrix rows), ``columns`` and
    ``diagonal_product``.
    """
    by = list(by)
    width = len(cols)
    w = Window.partitionBy(*by).orderBy(*order)
    elems = F.array(*[F.col(c).cast("decimal(38,0)") for c in cols])
    diag = (df.withColumn("_i", F.row_number().over(w))
            .where(F.col("_i") <= width)
            .select(*by, F.get(elems, F.col("_i") - 1).alias("_d")))
    one = F.lit(1).cast("decimal(38,0)")
    products = diag.groupBy(*by).agg(
        F.aggregate(F.collect_list(F.when(F.col("_d") != 0, F.col("_d"))), one,
                    lambda acc, x: F.try_multiply(acc, x).cast("decimal(38,0)"))
        .alias("diagonal_product"), F.lit(True).alias("_grouped"))
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))
    return (sizes.join(products, by, "left")
            .select(*by, "rows", F.lit(width).alias("columns"),
                    F.when(F.col("_grouped"), F.col("diagonal_product")).otherwise(one).alias("diagonal_product")))


def drop_constant_rows(df: DataFrame, vec: str) -> DataFrame:
    """Keep rows whose array ``vec`` holds at least two distinct values."""
    return df.where(F.size(F.array_distinct(F.col(vec))) > 1)


def multiset_difference(a: DataFrame, b: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per ``by`` group: row counts of ``a`` and ``b`` and whether they hold equal multisets.

    Rows are compared on all columns with nulls equal to nulls (grouping semantics).
    Each side is counted per distinct row with partial aggregation, so repeated
    rows and hot groups shrink before the shuffle; no rows are paired.
    """
    cols = a.columns
    signed = (a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    per_row = signed.groupBy(*cols).agg(F.sum("_a").alias("_na"), F.sum("_b").alias("_nb"))
    return (per_row.groupBy(*by)
            .agg(F.sum("_na").cast("bigint").alias("rows_a"),
                 F.sum("_nb").cast("bigint").alias("rows_b"),
                 (F.count_if(F.col("_na") != F.col("_nb")) == 0).alias("equal")))


def positions(vector: DataFrame, pos: str) -> DataFrame:
    """Add ``_i``, each row's place from 0 in the order of ``pos``, and ``_n``, the number of rows.

    Rows are numbered within ranges of ``pos``, and each range goes on from those before
    it, so no task holds the whole vector; only the ranges' row counts meet.
    """
    ranged = with_tiebreak(vector).repartitionByRange(pos, "_tie").withColumn("_seg", F.spark_partition_id())
    local = materialize(ranged.withColumn("_i", F.row_number().over(Window.partitionBy("_seg").orderBy(pos, "_tie"))))
    counts = local.groupBy("_seg").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_seg", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(Window.partitionBy()).alias("_n"))
    return local.join(offsets, "_seg").withColumn("_i", F.col("_before") + F.col("_i") - 1).drop("_seg", "_tie", "_before")


def cartesian_product(*vectors: DataFrame, pos: str = "pos", value: str = "v") -> DataFrame:
    """Every combination of one element from each vector, as columns ``c0..cN-1``.

    Each vector is a ``(pos, v)`` frame. ``idx`` numbers the combinations from 0
    with the last vector varying fastest (the order of nested loops). The output
    has the product of the vectors' sizes as its row count.
    """
    if not vectors:
        raise ValueError("need at least one vector")
    out, idx = None, F.lit(0).cast("bigint")
    for i, vector in enumerate(vectors):
        placed = positions(vector, pos).select(F.col(value).alias(f"c{i}"), F.col("_i").alias(f"_i{i}"), F.col("_n").alias(f"_n{i}"))
        out = placed if out is None else out.crossJoin(placed)
        idx = idx * F.col(f"_n{i}") + F.col(f"_i{i}")
    return out.select(idx.alias("idx"), *[f"c{i}" for i in range(len(vectors))])
