"""Operators over ordered sequences: value after a zero, run-length encoding.

A sequence is the rows of one group (``by``) in the order of ``order``. A plain
``Window.partitionBy(by)`` would send a whole group to one task, so a group that
holds a large share of the table would become one giant task. Instead:

1. rows are range-partitioned on ``by + order`` into ``parts`` segments, so a hot
   group is cut into several contiguous segments of bounded size;
2. windows run per (group, segment), which only needs a segment's rows;
3. one summary row per (group, segment) (first value, last value, local result)
   is stitched across segment boundaries with a window over the segments of a
   group - a table of at most ``groups + parts`` rows.

Rows never pass through the driver and no task ever holds more than one range
partition plus the small summary table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def range_partition(df: DataFrame, parts: int | None, *cols: Column) -> DataFrame:
    """Range-partition on ``cols``; with no ``parts`` the count starts at the
    session's shuffle partitions and adaptive execution may merge neighbouring
    ranges (which stay contiguous) to reach its target partition size."""
    if parts:
        return df.repartitionByRange(parts, *cols)
    return df.repartitionByRange(*cols)


def _order_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def with_tiebreak(df: DataFrame) -> DataFrame:
    """Add ``_tie``, a per-row id used as the last sort key.

    Rows equal in every ordering column (exact copies, or many rows at one
    timestamp) would otherwise share one range and land in one task; the id lets
    range partitioning split them. Their relative order does not change any
    result. The id depends only on the input partitioning, so a recomputed task
    assigns the same ids.
    """
    return df.withColumn("_tie", F.monotonically_increasing_id())


def segment(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], value: str,
            parts: int | None = None) -> DataFrame:
    """Add ``_seg`` (contiguous range segment), ``_rn`` (1-based position within the
    group's part of the segment) and ``_prev`` (previous value within that part)."""
    order = [*_order_cols(order), F.col("_tie")]
    ranged = (range_partition(with_tiebreak(df), parts, *[F.col(b) for b in by], *order)
              .withColumn("_seg", F.spark_partition_id()))
    w = Window.partitionBy(*by, "_seg").orderBy(*order)
    return (ranged.withColumn("_rn", F.row_number().over(w))
            .withColumn("_prev", F.lag(value).over(w)))


def _segment_summary(seg: DataFrame, by: Sequence[str], value: str, *extra: Column) -> DataFrame:
    """One row per (group, segment): first and last value, element count, extras,
    plus ``_prev_last``: the last value of the group's previous non-empty segment."""
    s = seg.groupBy(*by, "_seg").agg(
        F.min_by(value, "_rn").alias("_first"),
        F.max_by(value, "_rn").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        *extra)
    w = Window.partitionBy(*by).orderBy("_seg")
    return s.withColumn("_prev_last", F.lag("_last").over(w))


def max_after_zero(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                   value: str, parts: int | None = None) -> DataFrame:
    """Per group: the largest element directly preceded by a 0, or null if none.

    Rows with a null group key or value should be removed by the caller.
    """
    seg = segment(df, by, order, value, parts)
    local = F.max(F.when(F.col("_prev") == 0, F.col(value))).alias("_local")
    summary = _segment_summary(seg, by, value, local)
    across = F.when(F.col("_prev_last") == 0, F.col("_first"))
    return (summary.groupBy(*by)
            .agg(F.max(F.greatest(F.col("_local"), across)).alias("max_after_zero")))


def run_length_encode(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                      value: str, parts: int | None = None) -> DataFrame:
    """Maximal runs of equal ``value`` per group, as (by..., run, value, length).

    ``run`` numbers the runs from 1 within the group in sequence order; separate
    runs of one value stay separate. Runs that cross a segment boundary are merged
    by renumbering: a segment's first run continues the previous segment's last run
    when their values are equal. The local runs feed two branches (the segment
    summary and the renumbering), so they are materialized once in the shared
    checkpoint folder; both branches then agree on segments even for inputs whose
    partition layout is not reproducible.
    """
    seg = segment(df, by, order, value, parts)
    order_cols = [*_order_cols(order), F.col("_tie")]
    w = (Window.partitionBy(*by, "_seg").orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = F.when((F.col("_rn") == 1) | (F.col("_prev") != F.col(value)), 1).otherwise(0)
    local_runs = materialize(
        seg.withColumn("_lrun", F.sum(starts).over(w))
        .groupBy(*by, "_seg", "_lrun")
        .agg(F.first(value).alias(value), F.count(F.lit(1)).alias("_len")))
    # Per segment, from the local runs alone: first and last value, number of runs.
    gw = Window.partitionBy(*by).orderBy("_seg")
    summary = (local_runs.groupBy(*by, "_seg")
               .agg(F.min_by(value, "_lrun").alias("_first"),
                    F.max_by(value, "_lrun").alias("_last"),
                    F.max("_lrun").alias("_nruns"))
               .withColumn("_prev_last", F.lag("_last").over(gw)))
    before = gw.rowsBetween(Window.unboundedPreceding, -1)
    upto = gw.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merge = F.when(F.col("_prev_last") == F.col("_first"), 1).otherwise(0)
    offsets = (summary
               .withColumn("_merge", merge)
               .withColumn("_offset",
                           F.coalesce(F.sum("_nruns").over(before), F.lit(0))
                           - F.sum("_merge").over(upto))
               .select(*by, "_seg", "_offset"))
    return (local_runs.join(offsets, [*by, "_seg"])
            .withColumn("run", (F.col("_offset") + F.col("_lrun")).cast("bigint"))
            .groupBy(*by, "run")
            .agg(F.first(value).alias(value), F.sum("_len").cast("bigint").alias("length"))
            .select(*by, "run", value, "length"))
