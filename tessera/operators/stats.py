"""Statistical operators: ranking with ties, frequencies, shares and quantiles.

All of them are aggregations with a map-side partial step, so a hot group costs
one partial row per task before the shuffle. Exact quantiles use Spark's
``percentile`` aggregate, which keeps one (value, count) entry per distinct value
of a group and merges them across tasks, so one group's distinct values meet in
one task. For groups with too many distinct values, ``exact_quantiles_by_rank``
gives the same exact answer from rank ranges computed over range segments, and
``approx_quantiles`` keeps a bounded sketch per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, col: str, k: int, dense: bool = False) -> DataFrame:
    """Rows whose ``col`` ranks within the top ``k`` (descending), ties kept.

    ``dense=False``: rank with gaps, so every row tied with the k-th row stays.
    ``dense=True``: rows whose value is one of the ``k`` largest distinct values.
    Rows with a null ``col`` are never kept. The cut-off value is found with a
    top-k (a bounded ``TakeOrderedAndProject``) and applied as a one-row broadcast,
    so no single task ever sees all rows. A ``rank() <= k`` window would not do:
    even with Spark's per-partition group limit, every row tied with the k-th
    value reaches the final single-partition window, and ties can be most rows.
    """
    values = df.where(F.col(col).isNotNull()).select(F.col(col).alias("_v"))
    if dense:
        values = values.distinct()
    cutoff = values.orderBy(F.desc("_v")).limit(k).agg(F.min("_v").alias("_cut"))
    return (df.join(F.broadcast(cutoff), F.col(col) >= F.col("_cut"))
            .drop("_cut"))


def value_counts(df: DataFrame, by: Sequence[str], first_of: str | None = None) -> DataFrame:
    """Row count per distinct ``by`` (null keys dropped), with the smallest ``first_of``."""
    keep = F.lit(True)
    for c in by:
        keep = keep & F.col(c).isNotNull()
    aggs = [F.count(F.lit(1)).alias("count")]
    if first_of:
        aggs.append(F.min(first_of).alias(f"first_{first_of}"))
    return df.where(keep).groupBy(*by).agg(*aggs)


def share_where(predicate: Column, denominator: Column | None = None) -> Column:
    """Aggregate: fraction of rows (or of rows where ``denominator`` holds) passing."""
    if denominator is None:
        return F.try_divide(F.count_if(predicate).cast("double"), F.count(F.lit(1)))
    return F.try_divide(F.count_if(denominator & predicate).cast("double"),
                        F.count_if(denominator))


def all_satisfy(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: ``violators`` (rows where the predicate is false) and ``all_ok``."""
    violators = F.count_if(~predicate)
    return df.agg(violators.alias("violators")).select(
        (F.col("violators") == 0).alias("all_ok"), "violators")


def exact_quantiles(col: str, qs: Sequence[float]) -> Column:
    """Aggregate: exact quantiles with linear interpolation at position q x (n - 1)."""
    return F.percentile(F.col(col), F.array(*[F.lit(float(q)) for q in qs]))


def approx_quantiles(col: str, qs: Sequence[float], accuracy: int = 10000) -> Column:
    """Aggregate: quantiles that are actual values within 1/accuracy of rank."""
    return F.percentile_approx(F.col(col), [float(q) for q in qs], accuracy)


def group_describe(df: DataFrame, by: str, col: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of ``col`` per non-null ``by``."""
    q = exact_quantiles(col, [0.25, 0.5, 0.75])
    return (df.where(F.col(by).isNotNull())
            .groupBy(by)
            .agg(F.count(col).alias(f"{col}_count"),
                 F.avg(col).alias("mean"),
                 F.stddev_samp(col).alias("std"),
                 F.min(col).alias("min"),
                 q.alias("_q"),
                 F.max(col).alias("max"))
            .select(by, f"{col}_count", "mean", "std", "min",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"), "max"))


def distribution_profile(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """One row: n, mean, gap to threshold, median, population std, percent above."""
    values = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    return values.agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        (F.avg("v") - F.lit(float(threshold))).alias("gap"),
        F.percentile(F.col("v"), F.lit(0.5)).alias("median"),
        F.stddev_pop("v").alias("std_pop"),
        F.try_divide(100.0 * F.count_if(F.col("v") > F.lit(float(threshold))),
                     F.count("v")).alias("percent_above"))


def first_percentile_above(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Smallest whole percentile p (0..100) whose value exceeds ``threshold``.

    All 101 percentiles come from one exact ``percentile`` aggregate; the search
    runs over that one array in the JVM.
    """
    values = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    qs = F.array(*[F.lit(p / 100.0) for p in range(101)])
    ps = values.agg(F.percentile(F.col("v"), qs).alias("ps"))
    pairs = F.arrays_zip(F.sequence(F.lit(0), F.lit(100)).alias("p"), F.col("ps").alias("v"))
    hits = F.filter(pairs, lambda e: e["v"] > F.lit(float(threshold)))
    first = F.get(hits, 0)
    return ps.select(first["p"].cast("int").alias("percentile"),
                     first["v"].alias("value"))


def exact_quantiles_by_rank(df: DataFrame, by: Sequence[str], col: str, qs: Sequence[float],
                            parts: int | None = None) -> DataFrame:
    """Exact quantiles per group without holding a group's values in one task.

    Same result as ``exact_quantiles`` (linear interpolation at position
    q x (n - 1)), for groups whose distinct values are too many for one task:

    1. count rows per (group, value), with partial aggregation;
    2. give each distinct value its rank range [start, end) with a running sum
       over the group's values in order, computed per range segment and offset by
       the totals of earlier segments (a summary of at most groups + parts rows);
    3. for each group and q, the two order statistics around position q x (n - 1)
       are the values whose rank ranges hold those ranks; interpolate.

    The per-segment running sums feed two branches and are materialized once in
    the shared checkpoint folder, so both agree on the segments.

    Output: ``by`` columns, ``n`` and one row per q as (``q``, ``value``).
    """
    from tessera.operators.sequences import range_partition
    from tessera.session import materialize

    by = list(by)
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(*by, F.col(col).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    seg = (range_partition(counts, parts, *[F.col(b) for b in by], F.col("_v"))
           .withColumn("_seg", F.spark_partition_id()))
    local = materialize(seg.withColumn("_cum", F.sum("_c").over(
        Window.partitionBy(*by, "_seg").orderBy("_v")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    totals = local.groupBy(*by, "_seg").agg(F.sum("_c").alias("_segn"))
    offsets = totals.select(
        *by, "_seg",
        F.coalesce(F.sum("_segn").over(Window.partitionBy(*by).orderBy("_seg")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_segn").over(Window.partitionBy(*by)).alias("n"))
    ranked = (local.join(offsets, [*by, "_seg"])
              .select(*by, "_v", "n", (F.col("_off") + F.col("_cum")).alias("_end"),
                      (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_start")))
    q_frame = df.sparkSession.createDataFrame([(float(q),) for q in qs], "q double")
    targets = (offsets.select(*by, "n").distinct().crossJoin(F.broadcast(q_frame))
               .withColumn("_pos", F.col("q") * (F.col("n") - 1))
               .withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos")))
    picks = (targets.join(ranked.drop("n"), by)
             .where(((F.col("_lo") >= F.col("_start")) & (F.col("_lo") < F.col("_end")))
                    | ((F.col("_hi") >= F.col("_start")) & (F.col("_hi") < F.col("_end"))))
             .groupBy(*by, "n", "q", "_pos", "_lo")
             .agg(F.min_by("_v", "_start").alias("_vlo"), F.max_by("_v", "_start").alias("_vhi")))
    return picks.select(*by, "n", "q",
                        (F.col("_vlo") + (F.col("_pos") - F.col("_lo"))
                         * (F.col("_vhi") - F.col("_vlo"))).alias("value"))
