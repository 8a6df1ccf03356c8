"""Packing of tokenized documents into sequences of fixed length."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.storage import stored
from tessera.llm.tokens import slices

#: How byte-level tokenizers split a text before they join bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = ("id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint")


@lru_cache(2)
def fast_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file, with the tokenizer's own ids but faster.

    Such a file writes each byte as a visible character: those that are visible stand for
    themselves, the others take the characters from 256 on. Its ids grow with the order in
    which bytes are joined. Special tokens are left out, as texts hold none.
    """
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    splits = found["pre_tokenizer"] or {}
    if found["model"]["type"] != "BPE" or splits.get("type") != "ByteLevel" or splits.get("add_prefix_space") or found["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(code): code for code in visible}
    byte |= {chr(256 + at): code for at, code in enumerate(sorted(set(range(256)).difference(visible)))}
    special = {token["content"] for token in found["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, token)): number for token, number in found["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(2)
def plain_tokenizer(path: str) -> Tokenizer:
    made = Tokenizer.from_file(path)
    made.encode_special_tokens = True
    return made


def token_ids(text: str, path: str) -> np.ndarray:
    """The text's ids by the tokenizer file, as little-endian unsigned 32-bit values."""
    try:
        ids = fast_encoding(path).encode_to_numpy(text, disallowed_special=())
    except ValueError:  # it can't split very long runs of white space
        ids = plain_tokenizer(path).encode(text, add_special_tokens=False).ids
    return np.asarray(ids, "<u4")


def _pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of every document, numbered by length within the task that made them."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = np.zeros(capacity + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            for rows in slices(batch):
                made = []
                for id_, text in zip(rows.column("id").to_pylist(), rows.column("text").fill_null("").to_pylist()):
                    ids = token_ids(text, tokenizer).tobytes() + end
                    total = len(ids) // 4
                    at, piece = 0, 0
                    while at < total:
                        length = (total - at) % capacity or capacity
                        counted[length] += 1
                        made.append((id_, piece, at, length, zlib.crc32(ids[4 * at: 4 * (at + length)]), part, counted[length] - 1))
                        at, piece = at + length, piece + 1
                if made:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*made), (pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()))],
                        ["id", "piece", "start", "length", "ids_crc32", "part", "nth"])
    return documents.mapInArrow(cut, PIECES)


@dataclass
class Bins:
    """Sequences ``first`` to ``first + count - 1``, all filled alike."""

    first: int
    count: int
    tokens: int
    documents: int
    cost: int


def best_fit(counts: dict[int, int], capacity: int, max_documents: int, max_cost: int,
             weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> list[tuple[int, int, int, int, int]]:
    """Pack ``counts[length]`` pieces of each length, longest first, into sequences.

    A piece needs its length in tokens, one document and length ** 2 of attention cost.
    Of the sequences with room for all three, it goes to the one whose room left, as
    shares of the capacities and by ``weights``, has the least norm afterwards; if none
    has room, to a new one. Sequences filled alike are handled as one, so the work
    depends on the number of lengths, not of pieces.

    Returns rows (length, nth, count, sequence, offset): pieces nth to nth + count - 1 of
    that length go to as many consecutive sequences from ``sequence`` on, at ``offset``.
    A piece over a capacity by itself gets a sequence of its own.
    """
    full = np.array([capacity, max_documents, max_cost], float)
    scale = np.array(weights) / full**2
    room = np.zeros((0, 3))
    bins: list[tuple[int, int]] = []
    placed, sequences = [], 0
    for length in sorted(counts, reverse=True):
        left, nth = counts[length], 0
        need = np.array([length, 1, length**2], float)
        while left:
            after = room - need
            fits = (after >= 0).all(axis=1)
            if fits.any():
                norm = np.where(fits, (after**2 * scale).sum(axis=1), np.inf)
                best = int(norm.argmin())
                first, count = bins[best]
                used = min(left, count)
                rest = room[best].copy()
                if used == count:
                    bins.pop(best)
                    room = np.delete(room, best, axis=0)
                else:
                    bins[best] = first + used, count - used
            else:
                first, used, rest = sequences, left, full.copy()
                # Room for several of this length: open only as many sequences as they fill.
                each = max(1, int(min(full // need)))
                used = -(-left // each)
                sequences += used
            placed.append((length, nth, used, first, int(capacity - rest[0])))
            nth, left = nth + used, left - used
            if (rest - need)[0] > 0 and (rest - need)[1] > 0:
                bins.append((first, used))
                room = np.vstack([room, rest - need])
    return placed


def pack(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
         capacity: int = 1024, end_id: int = 2, max_documents: int | None = None,
         max_cost: int | None = None) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    A document is its token ids (``tokenizer``: a byte-level tokenizer file that every
    executor has) and ``end_id``. One over ``capacity`` is cut so that all pieces but the
    first are full. ``max_documents`` and ``max_cost`` (the sum of squared lengths) limit
    a sequence further; by default they leave every filling possible.

    Returns a row per piece: id_column, piece, start, length, ids_crc32 (of the piece's
    ids as little-endian unsigned 32-bit values), sequence_id and offset. Null and empty
    texts are the end id alone. Null and repeated ids stay as they are: every row is
    packed. Other columns are not read, whatever their names.

    Only the number of pieces of each length reaches the driver. It plans how many
    pieces of a length go where, and tasks then look up their pieces' places, so no
    task needs to see other tasks' pieces.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    pieces = stored(_pieces(texts, tokenizer, end_id, capacity), "pieces")
    by_task = pieces.groupBy("length", "part").count()
    counts = {row.length: row.total for row in by_task.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    plan = best_fit(counts, capacity, max_documents or capacity, max_cost or capacity**2)
    columns = [np.array(x, np.int64) for x in zip(*sorted(plan))] or [np.zeros(0, np.int64)] * 5
    plan = documents.sparkSession.sparkContext.broadcast(columns)

    # Tasks numbered their pieces of each length from 0: add those of the tasks before.
    earlier = by_task.select("length", "part", (F.expr("sum(count) over (partition by length order by part)") - F.col("count")).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, _, sequences, offsets = plan.value
        order = lengths << np.int64(44) | firsts
        for batch in batches:
            nth = batch.column("nth").to_numpy()
            row = np.searchsorted(order, batch.column("length").to_numpy() << np.int64(44) | nth, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[row] + nth - firsts[row]), pa.array(offsets[row])],
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    placed = (pieces.join(earlier, ["length", "part"])
              .select("id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("nth"))
              .mapInArrow(place, "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"))
    return placed.withColumnRenamed("id", id_column)


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
