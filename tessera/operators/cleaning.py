"""Row and column cleaning operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose columns are all null."""
    return df.na.drop(how="all")


def fill_missing(df: DataFrame, token: str = "-") -> DataFrame:
    """Replace null in every text column with ``token``; typed columns stay null."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.na.fill(token, subset=text_cols) if text_cols else df


def uppercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.upper() for c in df.columns])


def nullify_tokens(col: Column, tokens: Sequence[str]) -> Column:
    """Null where the whole value is one of ``tokens`` (missing-value markers)."""
    return F.when(col.isin(*tokens), F.lit(None)).otherwise(col)


def bin_column(col: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed bin (edges[i], edges[i+1]] holding the value, else null."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals the column's maximum (ties kept)."""
    top = df.agg(F.max(col).alias("_max"))
    return df.join(F.broadcast(top), F.col(col) == F.col("_max")).drop("_max")


def filter_groups(df: DataFrame, by: str, passes: Column, *aggs: Column) -> DataFrame:
    """Rows of the non-null ``by`` groups whose aggregates make ``passes`` true.

    ``aggs`` are named aggregate columns that ``passes`` refers to. The groups are
    aggregated once (partial aggregation keeps hot groups cheap) and the passing
    keys are semi-joined back, so rows are never gathered per group.
    """
    keys = (df.where(F.col(by).isNotNull()).groupBy(by).agg(*aggs)
            .where(passes).select(by))
    return df.join(keys, by, "left_semi").select(*df.columns)


def negate_between(col: Column, lo: float, hi: float) -> Column:
    """``-v`` where lo < v < hi (both strict), else ``v``; null stays null."""
    return F.when((col > F.lit(lo)) & (col < F.lit(hi)), -col).otherwise(col)


def replace_max(df: DataFrame, col: str, value, out: str = "adjusted") -> DataFrame:
    """Add ``out``: ``value`` where ``col`` equals the column maximum, else ``col``."""
    top = df.agg(F.max(col).alias("_max"))
    return (df.crossJoin(F.broadcast(top))
            .withColumn(out, F.when(F.col(col) == F.col("_max"), F.lit(value).cast(
                df.schema[col].dataType)).otherwise(F.col(col)))
            .drop("_max"))
