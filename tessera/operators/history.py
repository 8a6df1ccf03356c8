"""Version history: where consecutive rows of a group differ, and in which columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.sequences import segment
from tessera.session import materialize


def _changed(row: str, before: str, columns: Sequence[str]) -> Column:
    """Names of the columns in which two row structs differ; null equals null only."""
    names = [F.when(~F.col(f"{row}.`{c}`").eqNullSafe(F.col(f"{before}.`{c}`")), F.lit(c)) for c in columns]
    return F.filter(F.array(*names), lambda name: name.isNotNull())


def versions(rows: DataFrame, by: str, order: Sequence[Column], key: str, parts: int | None = None) -> DataFrame:
    """Split each group's rows, in ``order``, into versions: runs of rows equal in all columns but ``key``.

    Returns one row per version: by, version (from 1), first_key and last_key, rows,
    changed (the columns that differ from the version before, in table order) and
    is_current (whether it is the group's last). Rows without a group are left out.

    A group may hold most of the table: rows are cut into ranges of (group, order),
    compared within a range, and the ranges of a group are joined at their edges.
    """
    columns = [c for c in rows.columns if c not in (by, key)]
    packed = rows.where(F.col(by).isNotNull()).select(by, key, *[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*columns).alias("_row"))
    keys = [F.col(f"_o{i}").asc_nulls_first() for i in range(len(order))]
    cut = segment(packed, [by], keys, "_row", parts)
    place = Window.partitionBy(by, "_seg").orderBy("_rn")
    compared = (cut.withColumn("_changed", F.when(F.col("_rn") > 1, _changed("_row", "_prev", columns)))
                .withColumn("_run", F.count_if(F.col("_changed").isNull() | (F.size("_changed") > 0)).over(place)))
    # Whole rows are needed only at the edges of a range.
    runs = materialize(compared.groupBy(by, "_seg", "_run").agg(
        F.min_by(key, "_rn").alias("_first_key"), F.max_by(key, "_rn").alias("_last_key"), F.count(F.lit(1)).alias("_rows"),
        F.min_by("_changed", "_rn").alias("_changed"), F.max_by("_row", "_rn").alias("_row")))

    # A run's rows are equal, so its last row also stands for its first.
    edges = runs.groupBy(by, "_seg").agg(F.min_by("_row", "_run").alias("_first"), F.max_by("_row", "_run").alias("_last"), F.max("_run").alias("_runs"))
    ranges = Window.partitionBy(by).orderBy("_seg")
    edges = (edges.withColumn("_before", F.lag("_last").over(ranges))
             .withColumn("_across", F.when(F.col("_before").isNotNull(), _changed("_first", "_before", columns)))
             .withColumn("_joined", F.when(F.size("_across") == 0, 1).otherwise(0))
             .withColumn("_end", F.sum(F.col("_runs") - F.col("_joined")).over(ranges)))
    edges = edges.select(by, "_seg", "_across", (F.col("_end") - F.col("_runs")).alias("_offset"),
                         F.max("_end").over(Window.partitionBy(by)).alias("_versions"))
    none = F.array().cast("array<string>")
    numbered = runs.join(edges, [by, "_seg"]).select(
        by, (F.col("_offset") + F.col("_run")).alias("version"), "_seg", "_first_key", "_last_key", "_rows", "_versions",
        F.coalesce("_changed", "_across", none).alias("_changed"))
    return (numbered.groupBy(by, "version").agg(
        F.min_by("_first_key", "_seg").alias("first_key"), F.max_by("_last_key", "_seg").alias("last_key"), F.sum("_rows").alias("rows"),
        F.min_by("_changed", "_seg").alias("changed"), (F.max("_versions") == F.col("version")).alias("is_current")))
