"""Near-duplicate vectors: range joins of rotated blocks find candidates, cosines decide.

Unit vectors with cosine c lie sqrt(2 - 2c) apart. After a rotation their components are cut
into blocks, and each block gets its share of the squared distance. Two near vectors can't
exceed the share in every block, so each pair is met in at least one block's range join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import ceil, log2
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.storage import stored

BLOCKS = 8
#: Vectors that a cell of a block's space should hold, and the side of a tile of a fuller cell.
CELL_ROWS = 4096
#: Rows of a tile that are compared with its columns at once.
STRIP = 256

_KIND = "label string, size int"
_TILE = ["label", "size", "block", "cell", "row", "column"]


@lru_cache(16)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads any difference over all components."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def block_edges(size: int) -> np.ndarray:
    """Where the blocks of a vector of this size begin, and its end."""
    return np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)


def shares(size: int, squared: float) -> np.ndarray:
    """The squared distance allotted to each block, in proportion to its components."""
    return squared * np.diff(block_edges(size)) / size * (1 + 1e-9)


def _units(vectors: DataFrame) -> DataFrame:
    """Add to (id, label, vector) its size, a key of label and vector, and the rotated unit vector."""
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, units, sizes = [], [], []
            for label, vector in zip(batch.column("label").to_pylist(), batch.column("vector")):
                vector = vector.values.to_numpy(zero_copy_only=False)
                # Scaling by a power of two is exact, and keeps squares within range.
                vector = np.ldexp(vector, -int(np.frexp(np.abs(vector).max())[1])) + 0.0
                nodes.append(int.from_bytes(blake2b(vector.tobytes() + label.encode(), digest_size=8).digest(), "little", signed=True))
                units.append(((vector / np.sqrt((vector * vector).sum())) @ rotation(len(vector))).tobytes())
                sizes.append(len(vector))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(sizes, pa.int32()), pa.array(nodes, pa.int64()), pa.array(units, pa.binary())],
                ["id", "label", "size", "node", "unit"])
    return vectors.mapInArrow(turn, f"id bigint, {_KIND}, node bigint, unit binary")


def reached_cells(points: np.ndarray, cuts: list[np.ndarray], squared: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All cells within the squared distance of each point: (point, cell, whether the point lies in it)."""
    point, cell = np.arange(len(points)), np.zeros(len(points), np.int64)
    spent, home = np.zeros(len(points)), np.ones(len(points), bool)
    for axis, cut in enumerate(cuts):
        x = points[point, axis][:, None]
        low, high = np.append(-np.inf, cut), np.append(cut, np.inf)
        total = spent[:, None] + np.maximum(0, np.maximum(low - x, x - high)) ** 2
        at, number = np.nonzero(total <= squared)
        home = home[at] & (np.searchsorted(cut, x[at, 0], "right") == number)
        point, cell, spent = point[at], cell[at] * len(low) + number, total[at, number]
    return point, cell, home


def _places(distinct: DataFrame, squared: float, splits: int) -> DataFrame:
    """Every vector's place in each block: its own cell, and those that its near vectors may lie in."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                units = np.frombuffer(b"".join(part.column("unit").to_pylist()), float).reshape(-1, size)
                edges = block_edges(size)
                for block, share in enumerate(shares(size, squared)):
                    points = units[:, edges[block]: edges[block + 1]]
                    width = points.shape[1]
                    levels = [splits // width + (axis < splits % width) for axis in range(width)]
                    usual = NormalDist(0, size ** -0.5)
                    cuts = [np.array([usual.inv_cdf(i / 2**level) for i in range(1, 2**level)]) for level in levels]
                    point, cell, home = reached_cells(points, cuts, _loose(share))
                    taken, packed = part.take(pa.array(point)), [row.tobytes() for row in points.astype(np.float32)]
                    yield pa.RecordBatch.from_arrays(
                        [taken.column("label"), taken.column("size"), pa.array(np.full(len(point), block), pa.int32()), pa.array(cell),
                         taken.column("node"), pa.array(home), pa.array([packed[i] for i in point], pa.binary())],
                        ["label", "size", "block", "cell", "node", "home", "point"])
    return distinct.select("label", "size", "node", "unit").mapInArrow(
        place, f"{_KIND}, block int, cell bigint, node bigint, home boolean, point binary")


def _loose(share: float) -> float:
    """A squared distance enlarged by more than single precision can hide."""
    return (share ** 0.5 + 1e-6) ** 2


def _tiles(places: DataFrame) -> DataFrame:
    """Cut fuller cells into tiles; ``searching`` rows of a tile look among its others.

    A cell's own vectors search, all that reach it are searched. Each searching vector
    meets each searched one in exactly one tile of the cell.
    """
    cell = ["label", "size", "block", "cell"]
    full = (places.groupBy(*cell).agg(F.count("*").alias("rows")).where(F.col("rows") > CELL_ROWS)
            .select(*cell, F.ceil(F.col("rows") / CELL_ROWS).cast("int").alias("side")))
    placed = places.join(full, cell, "left").withColumn("side", F.coalesce("side", F.lit(1)))
    slot, other = F.pmod(F.xxhash64("node"), F.col("side")).cast("int"), F.col("other")
    return (placed.withColumn("searching", F.explode(F.when(F.col("home"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("side") - 1)))
            .select(*cell, F.when(F.col("searching"), slot).otherwise(other).alias("row"),
                    F.when(F.col("searching"), other).otherwise(slot).alias("column"), "node", "searching", "point"))


def _sides(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return rows[rows.searching], rows[~rows.searching]


def _in_range(squared: float):
    """Rows of a tile that have a partner within the block's share of the distance."""
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        own, others = _sides(rows)
        if not len(own) or not len(others):
            return rows[:0][[*_TILE, "node", "searching"]]
        size, block = int(rows["size"].iloc[0]), int(rows.block.iloc[0])
        a, b = (np.frombuffer(b"".join(x.point), np.float32).reshape(len(x), -1).astype(float) for x in (own, others))
        limit = _loose(shares(size, squared)[block]) + 1e-12
        met, found = np.zeros(len(own), bool), np.zeros(len(others), bool)
        norms = (b * b).sum(1)
        for at in range(0, len(own), STRIP):
            strip = a[at: at + STRIP]
            near = (strip * strip).sum(1)[:, None] + norms - 2 * strip @ b.T <= limit
            near &= own.node.to_numpy()[at: at + STRIP, None] != others.node.to_numpy()
            met[at: at + STRIP] = near.any(1)
            found |= near.any(0)
        return pd.concat([own[met], others[found]])[[*_TILE, "node", "searching"]]
    return join


def _linked(least: float, squared: float):
    """Links of a tile: how many each searching vector has, and ties that connect the same vectors.

    A pair that is near in several blocks counts in the first of them only.
    """
    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        own, others = _sides(rows)
        if not len(own) or not len(others):
            return pd.DataFrame({"node": [], "other": [], "links": []}, dtype="int64")
        size, block = int(rows["size"].iloc[0]), int(rows.block.iloc[0])
        a, b = (np.frombuffer(b"".join(x.unit), float).reshape(-1, size) for x in (own, others))
        nodes, names, copies = own.node.to_numpy(), others.node.to_numpy(), others.copies.to_numpy()
        edges, share = block_edges(size)[:-1], shares(size, squared)
        linked = np.zeros((len(a), len(b)), bool)
        links = np.zeros(len(a), np.int64)
        for at in range(0, len(a), STRIP):
            linked[at: at + STRIP] = (a[at: at + STRIP] @ b.T >= least) & (nodes[at: at + STRIP, None] != names)
            i, j = np.nonzero(linked[at: at + STRIP])
            for cut in range(0, len(i), 1 << 16):
                x, y = i[cut: cut + (1 << 16)] + at, j[cut: cut + (1 << 16)]
                within = np.add.reduceat((a[x] - b[y]) ** 2, edges, axis=1) <= share
                counted = within.argmax(1) == block
                np.add.at(links, x[counted], copies[y[counted]])
        ties = [(nodes, nodes, links)]
        open_rows = linked.any(1)
        while open_rows.any():
            start = open_rows.argmax()
            group, reached = np.zeros(len(a), bool), np.zeros(len(b), bool)
            fresh = np.zeros(len(a), bool)
            fresh[start] = True
            while fresh.any():
                group |= fresh
                new = linked[fresh].any(0) & ~reached
                reached |= new
                fresh = linked[:, new].any(1) & ~group
            open_rows &= ~group
            members = np.concatenate([nodes[group], names[reached]])
            ties.append((members, np.full(len(members), nodes[start]), np.zeros(len(members), np.int64)))
        node, other, links = (np.concatenate(x) for x in zip(*ties))
        return pd.DataFrame({"node": node, "other": other, "links": links})
    return verify


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label", least: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more, and group what links connect.

    Returns id_column, n_links (other vectors linked directly), component_id (the smallest
    id that links reach) and kept (whether the row's id is that one), one row per input row.

    Vectors that are null, empty, zero, without a label, or hold null or non-finite
    components link with nothing, nor do vectors of different sizes. Repeated rows are
    vectors of their own, so they link with each other. Rows without an id count, but name
    a component only if it has no other row. Other columns are not read.

    Equal vectors become one first, however many there are. Only places within blocks are
    spread over cells; whole vectors are fetched where a block's range join finds a partner.
    Distinct vectors that are all near each other are compared in tiles, as their numbers of
    links demand, but only sums and ties leave a tile, never pairs.
    """
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("string").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    squared = max(0.0, 2 - 2 * least)
    units = stored(_units(rows.where(usable)), "unit-vectors")
    distinct = stored(units.groupBy("label", "size", "node").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.min("unit").alias("unit")), "distinct-vectors")

    splits = max(0, ceil(log2(max(1, distinct.count()) / CELL_ROWS)))
    tiles = _tiles(stored(_places(distinct, squared, splits), "block-places"))
    near = (tiles.groupBy(*_TILE).applyInPandas(_in_range(squared), f"{_KIND}, block int, cell bigint, row int, column int, node bigint, searching boolean"))
    found = (near.join(distinct.select("node", "copies", "unit"), "node").groupBy(*_TILE)
             .applyInPandas(_linked(least, squared), "node bigint, other bigint, links bigint"))
    found = stored(found, "vector-links")

    groups = components(found.where("node <> other").select("node", "other"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    facts = (distinct.select("node", "id", "copies").join(links, "node", "left").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = facts.groupBy("component").agg(F.min("id").alias("component_id"))
    facts = facts.join(smallest, "component").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return (units.select("id", "node").join(facts, "node").drop("node").unionByName(alone)
            .select(F.col("id").alias(id_column), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
