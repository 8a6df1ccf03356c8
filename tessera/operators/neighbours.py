"""Exact nearest neighbours in a few numeric dimensions, without comparing all pairs.

Space is cut into cells at quantiles of every axis. A point first looks for neighbours
where it lies, which bounds how far its nearest ones can be, and then only in the cells
that a ball of that radius reaches.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

#: Distinct points that a cell should hold.
CELL_POINTS = 64


def _squared(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0).cast("bigint"), lambda total, x: total + x)


def _slices(points: DataFrame, axes: int, cell_points: int) -> list[list[int]]:
    """Borders that cut each axis at its quantiles; a value belongs to the slice above a border."""
    count = points.count()
    wanted = max(1, ceil((count / cell_points) ** (1 / axes)))
    if wanted == 1:
        return [[] for _ in range(axes)]
    spread = points.select(*[F.get("point", F.lit(i)).cast("double").alias(str(i)) for i in range(axes)])
    found = spread.approxQuantile([str(i) for i in range(axes)], [i / wanted for i in range(1, wanted)], 0.1 / wanted)
    return [sorted({int(border) for border in borders}) for borders in found]


def _slice_of(value: Column, borders: list[int]) -> Column:
    return F.size(F.filter(F.array(*[F.lit(x).cast("bigint") for x in borders]), lambda border: border <= value)) if borders else F.lit(0)


def _home(slices: list[list[int]], level: int = 0) -> Column:
    """The cell of ``point``: its slice on every axis; each level merges neighbouring slices."""
    return F.array(*[F.shiftright(_slice_of(F.get("point", F.lit(i)), borders), level) for i, borders in enumerate(slices)])


def _extended(cells: Column, near: Column) -> Column:
    """Every partial cell with every slice of the next axis that is still within reach."""
    made = F.flatten(F.transform(cells, lambda done: F.transform(near, lambda part: F.struct(
        F.concat(done["cell"], F.array(part["number"])).alias("cell"), (done["spent"] + part["gap"]).alias("spent")))))
    return F.filter(made, lambda cell: cell["spent"] <= F.col("reach"))


def _reached(slices: list[list[int]]) -> Column:
    """All cells that hold places within the squared distance ``reach`` of ``point``."""
    cells = F.array(F.struct(F.array().cast("array<int>").alias("cell"), F.lit(0).cast("bigint").alias("spent")))
    for i, borders in enumerate(slices):
        x = F.get("point", F.lit(i))
        # The distance to each slice of this axis: none within it, else up to its nearer border.
        edges = [None, *borders, None]
        gaps = []
        for low, high in zip(edges, edges[1:]):
            gap = F.lit(0).cast("bigint")
            if low is not None:
                gap = F.greatest(gap, F.lit(low) - x)
            if high is not None:
                gap = F.greatest(gap, x - F.lit(high) + 1)
            gaps.append(gap * gap)
        near = F.filter(F.transform(F.array(*gaps), lambda gap, number: F.struct(number.alias("number"), gap.alias("gap"))),
                        lambda part: part["gap"] <= F.col("reach"))
        cells = _extended(cells, near)
    return F.transform(cells, lambda made: made["cell"])


def _first(rows: DataFrame, by: str, order: Sequence[str], k: int) -> DataFrame:
    """The first k rows of each group. Every task keeps its own first k before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def nearest_points(points: DataFrame, axes: int, wanted: int, cell_points: int = CELL_POINTS) -> tuple[DataFrame, DataFrame]:
    """For each distinct (point, ids), the ``wanted`` nearest ids, its own included.

    ``point`` is an array of ``axes`` bigints, ``ids`` the sorted ids there, of which the
    first ``wanted`` are enough. Returns (point, id, squared), ties broken by id, and the
    pairs of points that were compared for it.

    A point's first look goes to the smallest cell around it with ``wanted`` ids: its own,
    or one of merged neighbours. The farthest of the ids found there bounds the search.
    """
    points = materialize(points)
    slices = _slices(points, axes, cell_points)
    levels = max(len(borders) for borders in slices).bit_length()
    homes = F.array(*[F.struct(F.lit(level).alias("level"), _home(slices, level).alias("cell")) for level in range(levels + 1)])
    placed = materialize(points.select("point", "ids", F.inline(homes)))
    held = placed.groupBy("level", "cell").agg(F.sum(F.size("ids")).alias("held")).where(F.col("held") >= wanted)
    own = (placed.join(held, ["level", "cell"]).groupBy("point").agg(F.min(F.struct("level", "cell")).alias("own"))
           .select("point", "own.*"))
    others = placed.select("level", "cell", F.col("point").alias("other"), "ids")
    bound = (own.join(others, ["level", "cell"]).select("point", _squared(F.col("point"), F.col("other")).alias("squared"), F.size("ids").alias("ids")))
    near = bound.withColumn("so_far", F.sum("ids").over(Window.partitionBy("point").orderBy("squared")))
    reach = near.where(F.col("so_far") >= wanted).groupBy("point").agg(F.min("squared").alias("reach"))
    # With fewer ids than wanted in all, every point is near.
    reach = materialize(points.select("point").join(reach, "point", "left").withColumn("reach", F.coalesce("reach", F.lit(2**62))))

    asked = reach.select("point", "reach", F.explode(_reached(slices)).alias("cell"))
    pairs = (asked.join(others.where("level = 0").drop("level"), "cell")
             .withColumn("squared", _squared(F.col("point"), F.col("other"))))
    found = pairs.where("squared <= reach").select("point", "squared", F.explode("ids").alias("id"))
    return _first(found, "point", ["squared", "id"], wanted).drop("rank"), pairs


def nearest_rows(rows: DataFrame, key: str, features: Sequence[Column], k: int) -> DataFrame:
    """For each row the ``k`` other rows at the smallest Euclidean distance.

    ``features`` are whole numbers, compared exactly. Rows with a null feature take no
    part. Returns (key, rank, other, squared); rank counts from 1, ties go to the smaller
    key. Rows at one point share one search, however many they are.
    """
    point = F.array(*[feature.cast("bigint") for feature in features])
    placed = rows.select(key, point.alias("point")).where(~F.exists("point", lambda x: x.isNull()))
    least = _first(placed, "point", [key], k + 1).groupBy("point").agg(F.sort_array(F.collect_list(key)).alias("ids"))
    near, _ = nearest_points(least, len(features), k + 1)
    near = near.groupBy("point").agg(F.sort_array(F.collect_list(F.struct("squared", F.col("id").alias("other")))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["other"] != F.col(key)), 1, k)
    return (placed.join(near, "point").select(key, F.posexplode(others).alias("rank", "found"))
            .select(key, (F.col("rank") + 1).alias("rank"), "found.other", "found.squared"))
