"""Benchmark items found again in training documents, whole or slightly changed."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import NOT_ALNUM, Words, mix, run_keys, slices, words_of

SHINGLE = 5
#: Fingerprints of bags that are 80 % similar differ in 10 of 64 bits on average, and
#: hardly ever in more than this many.
RADIUS = 23
BLOCKS = 8
#: Items, and bytes of their texts, that are searched for in one pass over the documents.
BLOCK_ITEMS, BLOCK_BYTES = 20_000, 64 << 20

_BIT_COUNT = np.array([bin(x).count("1") for x in range(256)], np.uint8)
#: For each byte, which bytes are near enough that a fingerprint may be within the radius.
_NEAR = _BIT_COUNT[np.arange(256)[:, None] ^ np.arange(256)] <= RADIUS // BLOCKS


def _votes(shingles: np.ndarray) -> np.ndarray:
    """Running sums of each fingerprint bit's votes (+1 or -1) over a row of shingles."""
    bits = np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    """SimHash: one row of 8 bytes per row of summed votes."""
    return np.packbits(votes > 0, axis=1)


@dataclass
class SameSize:
    """The items of one length: the multi-index over their fingerprints, and their shingles."""

    items: list[int | None]
    prints: np.ndarray
    bags: list[tuple[np.ndarray, np.ndarray]]

    def within_radius(self, print_: np.ndarray) -> np.ndarray:
        """Items whose fingerprint differs in at most RADIUS bits.

        Bits that differ spread over BLOCKS bytes, so in one of them at most
        RADIUS // BLOCKS differ: only items with such a byte are compared in full.
        """
        near = _NEAR[print_, self.prints].any(axis=1).nonzero()[0]
        return near[_BIT_COUNT[self.prints[near] ^ print_].sum(axis=1) <= RADIUS]


@dataclass
class Index:
    """A block of benchmark items, by length in words."""

    sizes: dict[int, SameSize]
    shingles: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Index:
        words = words_of(pa.array([row.text for row in rows], pa.string()), NOT_ALNUM)
        sizes: dict[int, SameSize] = {}
        for row, first, last in zip(rows, words.first, words.first[1:]):
            size = int(last - first)
            if size:
                shingles = _shingles(words, first, last)
                same = sizes.setdefault(size, SameSize([], np.zeros((0, 8), np.uint8), []))
                same.items.append(row.item)
                same.prints = np.vstack([same.prints, _fingerprints(_votes(shingles)[-1:])])
                same.bags.append(np.unique(shingles, return_counts=True))
        every = [keys for same in sizes.values() for keys, _ in same.bags]
        return cls(sizes, np.unique(np.concatenate(every)) if every else np.zeros(0, np.uint64))


def _shingles(words: Words, first: int, last: int) -> np.ndarray:
    """Keys of a text's five-word runs; a shorter text is one run."""
    return run_keys(words.key[first:last], min(SHINGLE, last - first))


def _similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags: shared weight by the larger weights' sum."""
    _, x, y = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][x], b[1][y]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def _matches(index: Index, shingles: np.ndarray, n_words: int, least: float) -> Iterator[tuple]:
    """(item, similarity, first word, words) of the best window for each item found in a text."""
    if not index.sizes:
        return
    at = np.searchsorted(index.shingles, shingles)
    at[at == len(index.shingles)] = 0
    known = np.concatenate([[0], np.cumsum(index.shingles[at] == shingles)])
    votes = None
    best: dict[tuple[int, int], tuple] = {}
    for size, same in index.sizes.items():
        span = max(1, size - SHINGLE + 1)
        if size > n_words or size < SHINGLE and size != n_words:
            continue
        # A window that is similar enough shares this many of its shingles with an item.
        starts = np.flatnonzero(known[span:] - known[:-span] >= least * span - 1e-9)
        if not len(starts):
            continue
        votes = _votes(shingles) if votes is None else votes
        for start, print_ in zip(starts, _fingerprints(votes[starts + span] - votes[starts])):
            near = same.within_radius(print_)
            bag = np.unique(shingles[start: start + span], return_counts=True) if len(near) else None
            for item in near:
                found = _similarity(bag, same.bags[item])
                if found >= least - 1e-12 and found > best.get((size, item), (0, 0.0))[1]:
                    best[size, item] = same.items[item], found, int(start), size
    yield from best.values()


def _blocks(benchmark: DataFrame) -> Iterator[list]:
    """The benchmark's items in blocks of bounded size."""
    block, weight = [], 0
    for row in benchmark.toLocalIterator():
        block.append(row)
        weight += len(row.text or "")
        if len(block) == BLOCK_ITEMS or weight >= BLOCK_BYTES:
            yield block
            block, weight = [], 0
    yield block


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text", least: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the best matching place.

    Words are runs of letters and digits, in lower case. A document leaks an item when a
    window of as many words as the item has five-word shingles at least ``least`` similar
    to the item's, repeats weighted by their number. Returns id_column, item_column,
    similarity, first_word and n_words, a row per document row and item row that match.

    Items under five words match only documents that are those words and nothing else.
    Null and blank texts match nothing. Other columns are not read, whatever their names.

    The benchmark is the query set: it is read in blocks of bounded size, each broadcast
    as an index of SimHash fingerprints by item length, with one pass over the documents
    per block. Windows that share too few shingles with the whole block to be similar to
    any item of it get no fingerprint.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.lower(F.col(text_column).cast("string")).alias("text"))
    items = benchmark.select(F.col(item_column).cast("bigint").alias("item"), F.lower(F.col(item_text_column).cast("string")).alias("text"))
    found = None
    for block in _blocks(items):
        index = spark.sparkContext.broadcast(Index.of(block))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            fewest = min([least * max(1, size - SHINGLE + 1) for size in index.value.sizes], default=np.inf)
            known = np.zeros(1 << 22, bool)
            known[(index.value.shingles & np.uint64(len(known) - 1)).astype(np.int64)] = True
            for batch in batches:
                for part in slices(batch):
                    words = words_of(part.column("text"), NOT_ALNUM)
                    runs = words.runs(SHINGLE)
                    hits = np.flatnonzero(known[(runs & np.uint64(len(known) - 1)).astype(np.int64)] & words.fits(SHINGLE))
                    counts = words.counts()
                    worth = np.bincount(words.text[hits], minlength=len(counts)) >= fewest - 1e-9
                    worth |= (counts > 0) & (counts < SHINGLE)
                    rows = [(part.column("id")[int(t)].as_py(), *match) for t in np.flatnonzero(worth)
                            for match in _matches(index.value, _shingles(words, words.first[t], words.first[t + 1]), int(counts[t]), least)]
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                            ["id", "item", "similarity", "first_word", "n_words"])
        part = texts.mapInArrow(search, "id bigint, item bigint, similarity double, first_word bigint, n_words bigint")
        found = part if found is None else found.unionByName(part)
    return found.withColumnsRenamed({"id": id_column, "item": item_column})
