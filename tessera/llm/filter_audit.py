"""How text filters overlap: what each removes, in every order of applying them.

Repeated texts are found by radix tries. Texts are spread by ranges of their prefixes,
every range inserts its full texts into one trie, and the trie keeps the least id of
each text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import permutations
from math import factorial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import slices, words_of

#: Filter letters; filter i sets bit i of a text's mask of failures.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
#: Characters that fail filter D.
MARKUP = b"#$%&*|"
#: About so many texts per partition, and no more in all, place the borders of the ranges by
#: their first characters. Results don't depend on them.
SAMPLES, MOST_SAMPLES, SAMPLED_CHARS = 30, 100_000, 1000

_NONE = 2**63 - 1


class Trie:
    """A compressed trie over bytes; a node holds the least id of the text that ends there."""

    __slots__ = ("edges", "least")

    def __init__(self) -> None:
        self.edges: dict[int, tuple[bytes, Trie]] = {}
        self.least = _NONE

    def insert(self, text: bytes, number: int) -> Trie:
        """Add a text; returns its end, whose ``least`` is final once all texts are in."""
        node, at = self, 0
        while at < len(text):
            label, child = node.edges.get(text[at], (b"", None))
            if child is None:
                child = Trie()
                node.edges[text[at]] = text[at:], child
                node, at = child, len(text)
            elif text.startswith(label, at):
                node, at = child, at + len(label)
            else:
                shared = _shared(label, text, at)
                fork = Trie()
                fork.edges[label[shared]] = label[shared:], child
                node.edges[text[at]] = label[:shared], fork
                node, at = fork, at + shared
        node.least = min(node.least, number)
        return node


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many leading bytes of ``label`` stand at ``text[at:]``; not all do."""
    low, high = 0, len(label)
    while high - low > 1:
        middle = (low + high) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle
    return low


def prefix_borders(texts: list[bytes], parts: int) -> list[bytes]:
    """At most ``parts`` - 1 borders that cut the sampled texts into equal ranges.

    Each border is the shortest prefix that tells its text from the sampled one before it.
    """
    texts = sorted(texts)
    borders = set()
    for part in range(1, parts):
        at = part * len(texts) // parts
        if 0 < at < len(texts) and texts[at - 1] != texts[at]:
            shared = len(commonprefix([texts[at - 1], texts[at]]))
            borders.add(texts[at][: shared + 1])
    return sorted(borders)


def simple_failures(texts: pa.Array) -> np.ndarray:
    """The bits of filters A to D for each text; null counts as empty."""
    words = words_of(texts)
    total = words.counts()
    order = np.lexsort((words.key, words.text))
    key, text = words.key[order], words.text[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    distinct = np.bincount(text[new], minlength=len(total))

    def bytes_in(marked: np.ndarray) -> np.ndarray:
        at = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[words.bounds]
        return np.diff(at)

    capitals = bytes_in((words.data >= 65) & (words.data <= 90))
    points = bytes_in((words.data & 0xC0) != 0x80)
    marks = bytes_in(np.isin(words.data, np.frombuffer(MARKUP, np.uint8)))
    failed = [total < 200, 100 * distinct < 50 * total, 100 * capitals > 2 * points, marks > 0]
    return sum(bits.astype(np.int32) << i for i, bits in enumerate(failed))


def _judged(documents: DataFrame, borders: list[bytes], parts: int) -> DataFrame:
    """(id, part, mask, place, text) per document; text is null once its row is known to be a repeat.

    Repeats within a batch are settled here, so a text that fills the table reaches its
    trie once per batch. Their rows go to any partition.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, limit=1 << 22):
                masks = simple_failures(piece.column("text"))
                texts = [(text or "").encode() for text in piece.column("text").to_pylist()]
                ids = piece.column("id").fill_null(_NONE).to_numpy()
                least: dict[bytes, int] = {}
                for text, number in zip(texts, ids):
                    least[text] = min(number, least.get(text, _NONE))
                repeat = np.array([number != _NONE and least[text] < number for text, number in zip(texts, ids)], bool)
                place = [row % parts if known else bisect_right(borders, text)
                         for row, (text, known) in enumerate(zip(texts, repeat))]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), piece.column("part"), pa.array(masks | repeat * np.int32(REPEATED), pa.int32()),
                     pa.array(place, pa.int32()), pa.array([None if known else text for text, known in zip(texts, repeat)], pa.binary())],
                    ["id", "part", "mask", "place", "text"])
    return documents.mapInArrow(judge, "id bigint, part string, mask int, place int, text binary")


def _mark_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert a range's texts into a trie, then flag every row whose text has a smaller id."""
    trie, rows, ends = Trie(), [], []
    for batch in batches:
        ids = batch.column("id").fill_null(_NONE).to_pylist()
        ends += [None if text is None else trie.insert(text, number) for number, text in zip(ids, batch.column("text").to_pylist())]
        rows.append(batch.select(["id", "part", "mask"]))
    at = 0
    for batch in rows:
        ids = batch.column("id").fill_null(_NONE).to_numpy()
        least = np.array([_NONE if end is None else end.least for end in ends[at: at + len(ids)]], np.int64)
        at += len(ids)
        repeat = (least < ids) & (ids != _NONE)
        masks = batch.column("mask").to_numpy() | repeat * np.int32(REPEATED)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), pa.array(masks, pa.int32())], ["id", "part", "mask"])


def failure_masks(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source") -> DataFrame:
    """(id, part, mask) of every document: which filters its whole text fails, as bits."""
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                             F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, min(parts * SAMPLES, MOST_SAMPLES) / max(1, documents.count()))
    sample = texts.select(F.substring("text", 1, SAMPLED_CHARS).alias("text")).sample(share, seed=1).collect()
    borders = prefix_borders([row.text.encode() for row in sample], parts)
    return (_judged(texts, borders, parts).repartitionById(parts, F.col("place")).drop("place")
            .mapInArrow(_mark_repeats, "id bigint, part string, mask int"))


def audit_filters(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  part_column: str = "source") -> DataFrame:
    """What five filters remove from each part of a corpus, in each of their 120 orders.

    A text fails A with under 200 words, B if fewer than half of its words are distinct, C
    if over 2 % of its characters are A-Z, D if it holds any of ``#$%&*|``, and E if a
    smaller id has the same text anywhere in the table. Words end at ASCII white space.

    Returns part, filter_order, step (1-5) and counts of the part's texts: kept after the
    step, removed by it, redundant (failing its filter, removed earlier), unique_fails
    (failing no other), good_lost and toxic_lost (removed, and labelled so), and shapley
    (removed by its filter, over all 120 orders).

    Null texts count as empty and null parts as "". A row without an id is no repeat and
    makes none, and has no labels; rows with equal ids and texts don't repeat each other.
    If an id has several labels, one that marks it is enough. An empty table gives no rows.
    Other columns are not read, whatever their names.
    """
    masks = failure_masks(documents, id_column, text_column, part_column)
    marks = (labels.select(F.col(id_column).cast("bigint").alias("id"), "quality", "toxic").where("id is not null")
             .groupBy("id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    counts = (masks.join(marks, "id", "left").groupBy("part", "mask")
              .agg(F.count("*").alias("texts"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))

    orders = ["".join(order) for order in permutations(FILTERS)]
    bits = [(order, step + 1, 1 << FILTERS.index(letter), sum(1 << FILTERS.index(x) for x in order[:step]))
            for order in orders for step, letter in enumerate(order)]
    steps = documents.sparkSession.createDataFrame(bits, "filter_order string, step int, bit int, earlier int")
    fails = F.col("mask").bitwiseAND(F.col("bit")) != 0
    gone = F.col("mask").bitwiseAND(F.col("earlier")) != 0

    def total(column, condition):
        return F.sum(F.when(condition, column).otherwise(0)).cast("bigint")

    # Among the filters that a text fails, each comes first in an equal share of all orders.
    share = F.lit(factorial(len(FILTERS))) / F.bit_count("mask")
    return (counts.join(F.broadcast(steps)).groupBy("part", "filter_order", "step").agg(
        total(F.col("texts"), ~fails & ~gone).alias("kept"),
        total(F.col("texts"), fails & ~gone).alias("removed"),
        total(F.col("texts"), fails & gone).alias("redundant"),
        total(F.col("texts"), F.col("mask") == F.col("bit")).alias("unique_fails"),
        total(F.col("good"), fails & ~gone).alias("good_lost"),
        total(F.col("toxic"), fails & ~gone).alias("toxic_lost"),
        total((F.col("texts") * share).cast("bigint"), fails).alias("shapley")))
