"""Near-duplicate texts: HyperMinHash sketches find candidates, full shingle sets decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.sketches import jaccard_estimate, registers, shingle_sets
from tessera.llm.storage import in_filter, key_filter, stored
from tessera.llm.tokens import slices, words_of

#: 32 bands of 4 registers miss a pair of similarity 0.8 once in 20 million.
BUCKETS, BAND = 128, 4
#: Estimates this far below the wanted similarity are ruled out: 4.5 standard deviations at 0.8.
SLACK = 0.16
#: Members of a band bucket that meet as plain pairs; larger buckets are cut into tiles.
SMALL_BUCKET, TILE = 32, 1024

SKETCH = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary"


def _sketches(documents: DataFrame, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shingles, first = shingle_sets(words_of(part.column("text"), lower=True), size)
                table = registers(shingles, first, BUCKETS)
                sums = np.zeros((2, len(shingles) + 1), np.uint64)
                np.cumsum(shingles, out=sums[0, 1:])
                np.cumsum(shingles * (shingles >> np.uint64(7) | np.uint64(1)), out=sums[1, 1:])
                a, b = (sums[:, first[1:]] - sums[:, first[:-1]]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(first)), pa.array(a), pa.array(b),
                     pa.array([row.tobytes() for row in table], pa.binary())],
                    ["id", "n_shingles", "set_a", "set_b", "registers"])
    return documents.mapInArrow(sketch, SKETCH)


def _shingles(documents: DataFrame, size: int, wanted: DataFrame) -> DataFrame:
    """(id, shingles) of the documents whose id is in ``wanted``, the set as sorted 64-bit keys."""
    table = documents.sparkSession.sparkContext.broadcast(key_filter(wanted, "id"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").fill_null(-2**63).to_numpy()
            batch = batch.filter(pa.array(in_filter(table.value, ids)))
            for part in slices(batch):
                shingles, first = shingle_sets(words_of(part.column("text"), lower=True), size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([shingles[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                    ["id", "shingles"])
    return documents.mapInArrow(collect, "id bigint, shingles binary").join(wanted, "id", "left_semi")


def _attached(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Pairs (node, other) with the column of both sides, as ``a`` and ``b``."""
    return (pairs.join(table.select(F.col("id").alias("node"), F.col(column).alias("a")), "node")
            .join(table.select(F.col("id").alias("other"), F.col(column).alias("b")), "other"))


def _likely(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """The pairs whose estimated similarity is at least ``least``."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(x).to_pylist()), np.uint16).reshape(-1, BUCKETS) for x in "ab")
                yield batch.select(["node", "other"]).filter(pa.array(jaccard_estimate(a, b) >= least))
    return _attached(pairs, sketches, "registers").select("node", "other", "a", "b").mapInArrow(estimate, "node bigint, other bigint")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs with 100 * intersection >= percent * union of their full sets."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a"), batch.column("b")):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                keep.append(_linked(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent))
            yield batch.select(["node", "other"]).filter(pa.array(keep, pa.bool_()))
    return _attached(pairs, sets, "shingles").select("node", "other", "a", "b").mapInArrow(compare, "node bigint, other bigint")


def _linked(shared, a, b, percent: int):
    return 100 * shared >= percent * (a + b - shared)


def _tile_links(percent: int):
    """Within a tile, all links between members of different components, found set against sets."""
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in rows.shingles]
        ids, labels = rows.id.to_numpy(), rows.component.to_numpy()
        sizes = np.array([len(x) for x in sets])
        every, first = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)[:-1]])
        # The largest component's members need no search of their own: the others search them.
        names, counts = np.unique(labels, return_counts=True)
        found = []
        for i in np.flatnonzero(labels != names[counts.argmax()]):
            at = np.searchsorted(sets[i], every)
            at[at == sizes[i]] = 0
            shared = np.add.reduceat((sets[i][at] == every).astype(np.int64), first)
            for j in np.flatnonzero(_linked(shared, sizes[i], sizes, percent) & (labels != labels[i])):
                found.append((ids[i], ids[j]))
        return pd.DataFrame(found, columns=["node", "other"], dtype="int64")
    return find


def similar_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   size: int = 2, percent: int = 80) -> DataFrame:
    """Group texts whose sets of ``size``-word shingles are at least ``percent`` % similar.

    A-Z count as a-z, words end at ASCII white space. Texts are linked when
    100 * intersection >= percent * union of their sets, and groups are what links
    connect. Returns id_column, n_shingles, component_id (the smallest id in the
    group) and kept (whether the row's id is that one), one row per input row.

    Null, empty and blank texts have an empty set and stand alone. Rows without an id
    are never a group's representative: such a row is kept only if no row with an id
    has its shingles. Rows that repeat an id share their result. Other columns are
    not read, whatever their names.

    Texts with equal sets first become one. Every band bucket's texts are then compared
    with the smallest, which settles nearly all. What remains unconnected within a
    bucket is compared in full: as pairs in small buckets, tile by tile in large ones.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = stored(_sketches(texts, size), "sketches")
    sets = ["set_a", "set_b", "n_shingles"]
    owners = sketches.where("n_shingles > 0").groupBy(*sets).agg(F.min("id").alias("owner"))
    distinct = sketches.join(owners.select(F.col("owner").alias("id"), *sets), ["id", *sets], "left_semi").dropDuplicates(["id"])
    distinct = stored(distinct.select("id", "registers"), "distinct-sketches")

    bands = distinct.select("id", F.explode(F.expr(
        f"transform(sequence(0, {BUCKETS // BAND - 1}), b -> xxhash64(b, substring(registers, b * {2 * BAND} + 1, {2 * BAND})))")).alias("band"))
    buckets = bands.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("members")).where("members > 1")
    bands = stored(bands.join(buckets, "band"), "bands")
    wanted = bands.select("id").distinct()
    full = stored(_shingles(texts, size, wanted).dropDuplicates(["id"]), "shingle-sets")

    likely = percent / 100 - SLACK
    stars = bands.where("id > least").select(F.col("id").alias("node"), F.col("least").alias("other")).distinct()
    links = stored(_confirmed(_likely(stars, distinct, likely), full, percent), "confirmed")
    labels = components(links).withColumnRenamed("node", "id")

    labelled = bands.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_bands = stored(labelled.join(mixed.select("band"), "band", "left_semi"), "open-bands")
    small, large = open_bands.where(F.col("members") <= SMALL_BUCKET), open_bands.where(F.col("members") > SMALL_BUCKET)
    left = small.select("band", F.col("id").alias("node"), F.col("component").alias("c"))
    right = small.select("band", F.col("id").alias("other"), F.col("component").alias("d"))
    pairs = (left.join(right, "band").where("node > other and c <> d")
             .select("node", "other").distinct())
    more = _confirmed(_likely(pairs, distinct, likely), full, percent)

    blocks = F.ceil(F.col("members") / TILE).cast("int")
    tiled = (large.withColumn("blocks", blocks).withColumn("block", F.pmod(F.hash("id"), F.col("blocks")))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", F.least("block", "with").alias("row"), F.greatest("block", "with").alias("column"), "id", "component"))
    tiles = (tiled.join(full, "id").groupBy("band", "row", "column")
             .applyInPandas(_tile_links(percent), "node bigint, other bigint"))
    groups = components(links.unionByName(more).unionByName(tiles))

    owners = (owners.join(groups.withColumnRenamed("node", "owner"), "owner", "left")
              .select(*sets, F.coalesce("component", "owner").alias("component_id")))
    return (sketches.join(owners, sets, "left")
            .withColumn("component_id", F.coalesce("component_id", "id"))
            .select(F.col("id").alias(id_column), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))
