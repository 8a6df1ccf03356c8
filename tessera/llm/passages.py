"""Removal of word passages that an earlier text, or an earlier place, already has."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tessera.llm.storage import in_filter, key_filter, known_id, stored
from tessera.llm.tokens import Words, slices, text_bytes, words_of

#: Words of the phrases that are counted to find windows worth comparing.
PHRASE = 12
#: Text that one automaton is made for; a longer text stands alone.
SHARD_BYTES = 4 << 20
#: The part of a phrase key that is shuffled. Phrases that share it let more windows through, never fewer.
PHRASE_BITS = np.uint64((1 << 40) - 1)


def _best(pick: np.ufunc, values: np.ndarray, n: int) -> np.ndarray:
    """The least or greatest (``pick``) of each n consecutive values."""
    span = 1
    while 2 * span <= n:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - (n - span)], values[n - span:]) if span < n else values


def _phrases(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase keys by first word, each window's least phrase key, and which windows fit in a text.

    Equal windows have the same least phrase, so a window can only recur if that does.
    """
    size = min(PHRASE, window)
    if len(words.key) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    phrases = words.runs(size)
    return phrases, _best(np.minimum, phrases, window - size + 1), words.fits(window)


def _recurring_phrases(documents: DataFrame, window: int) -> DataFrame:
    """(phrase) of the least phrases that stand at two places or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                phrases, least, fits = _phrases(words_of(part.column("text")), window)
                if not fits.any():
                    continue
                # A phrase's place counts if the phrase is the least of any window around it.
                rim = np.zeros(len(phrases) - len(least), np.uint64)
                around = np.concatenate([rim, np.where(fits, least, np.uint64(0)), rim])
                chosen = phrases[_best(np.maximum, around, len(rim) + 1) == phrases]
                keys, places = np.unique(chosen & PHRASE_BITS, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(places)], ["phrase", "places"])
    return (documents.mapInArrow(count, "phrase bigint, places bigint")
            .groupBy("phrase").agg(F.sum("places").alias("places")).where("places > 1").select("phrase"))


def _candidates(words: Words, window: int, table: np.ndarray) -> np.ndarray:
    """First words of the windows whose least phrase recurs."""
    _, least, fits = _phrases(words, window)
    return np.flatnonzero(fits)[in_filter(table, least[fits].view(np.int64))]


def _in_shards(texts: DataFrame) -> DataFrame:
    """Stored ``texts``, each with its shard, about SHARD_BYTES of text, and the bytes before it there."""
    numbered = texts.withColumn("shard", F.monotonically_increasing_id())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SHARD_BYTES):
                shard, offset = pa.repeat(part.column("shard")[0], part.num_rows), text_bytes(part.column("text"))[1][:part.num_rows]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], shard, pa.array(offset.astype(np.int32))], [*part.schema.names, "offset"])
    schema = StructType([*numbered.schema.fields, StructField("offset", IntegerType())])
    return stored(numbered.mapInArrow(deal, schema), "texts-in-shards", compression="zstd")


def _places(words: Words, offset: np.ndarray) -> np.ndarray:
    """A number for each word that is its own in the shard: its text's offset and its position there."""
    return offset.astype(np.int64)[words.text] + words.place()


def _recurring_windows(texts: DataFrame, window: int, table) -> DataFrame:
    """A place in each shard of every window that has places to remove there: (shard, place).

    ``stays`` is the window's first place of all, if that is in the shard.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SHARD_BYTES):
                words = words_of(part.column("text"))
                at = _candidates(words, window, table.value)
                if not len(at):
                    continue
                keys, place, text = words.runs(window)[at].view(np.int64), _places(words, part.column("offset").to_numpy())[at], words.text[at]
                ids, shard = (part.column(c).to_numpy()[text] for c in ("id", "shard"))
                order = np.lexsort((place, ids, shard, keys))
                new = np.r_[True, (np.diff(keys[order]) != 0) | (np.diff(shard[order]) != 0)]
                again = ~np.r_[new[1:], True]
                # In the order of the texts, neighbouring rows differ little and pack well.
                least, again = order[new], again[new]
                by_place = np.argsort(least)
                least, again = least[by_place], again[by_place]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[least], place[least].astype(np.int32), ids[least], shard[least], again)],
                                                 ["sequence", "place", "id", "shard", "again"])
    # A window has a row per shard at most, however many texts hold it.
    in_order = Window.partitionBy("sequence").orderBy("id", "shard", "place")
    return (texts.mapInArrow(places, "sequence bigint, place int, id bigint, shard bigint, again boolean")
            .withColumn("first", F.first(F.struct("shard", "place")).over(in_order))
            .withColumn("earlier", F.row_number().over(in_order) - 1)
            .where("again or earlier > 0")
            .selectExpr("shard", "place", "if(first.shard = shard, first.place, null) as stays"))


def _symbols(words: Words) -> str:
    """Two characters per word, from its key, so that automata stay small."""
    return (words.key & np.uint64(0xFFFF)).astype("<u2").tobytes().decode("latin-1")


def _occurrences(words: Words, window: int, known: np.ndarray) -> np.ndarray:
    """First words of all windows equal to one of the ``known`` windows, given by first word, ascending.

    Neighbouring windows form passages. The automaton holds a phrase from each passage so
    often that every window has one whole, and finds them all in one run over the texts;
    the windows around a phrase are then compared by key.
    """
    size = min(PHRASE, window)
    step = window - size + 1
    opens = np.r_[True, np.diff(known) != 1]
    closes = np.r_[opens[1:], True]
    into = known - np.maximum.accumulate(np.where(opens, known, 0))
    line = _symbols(words)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for at in known[(into % step == 0) | closes].tolist():
        automaton.add_word(line[2 * at: 2 * (at + size)])
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(line)), np.int64) + 1
    phrases = ends[ends % 2 == 0] // 2 - size
    keys, fits = words.runs(window), words.fits(window)
    near = np.zeros(len(keys) + window, bool)
    for back in range(step):
        near[phrases[phrases >= back] - back] = True
    near = np.flatnonzero(near[: len(keys)] & fits)
    return near[np.isin(keys[near], keys[known])]


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   window: int = 20) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also starts earlier.

    Earlier means in a text with a smaller id, or before in the same text. Words end at
    ASCII white space and are compared unchanged; what counts is the input, not what is
    left of it. Returns the input's columns, the text without the removed words and the
    white space after them, and n_words, n_removed and kept_sha256 (of the kept words
    joined by one space), replacing input columns of those names.

    Null texts have no words and stay null; texts under ``window`` words stay whole. A
    null id counts as the smallest. Of what rows with the same id share, one copy stays,
    in any of them.

    Texts are dealt into shards of bounded size. Phrases are counted over the whole corpus
    first, as windows without a recurring phrase can't recur. The others are counted in
    full, once per shard, which confirms the passages that recur and where each stands
    first. Every shard then compiles an Aho-Corasick automaton of the confirmed passages
    that it holds and runs its texts through it, so a passage in a third of all texts
    costs a shard no more than a rare one.
    """
    added = ["n_words", "n_removed", "kept_sha256"]
    names = [c for c in documents.columns if c not in added]
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in names if c != text_column]).alias("row")
    texts = _in_shards(documents.select(row, known_id(id_column).alias("id"), F.col(text_column).cast("string").alias("text")))
    context = documents.sparkSession.sparkContext
    table = context.broadcast(key_filter(_recurring_phrases(texts.select("text"), window), "phrase"))
    windows = _recurring_windows(texts.select("id", "text", "shard", "offset"), window, table)

    schema = StructType([texts.schema["row"], StructField("text", StringType()), StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept_sha256", StringType())])

    def remove(shard: pa.Table, windows: pa.Table) -> pa.Table:
        given = pa.concat_arrays(shard.column("text").chunks)
        words = words_of(given)
        gone = np.zeros(len(words.key) + 1, np.int64)
        if windows.num_rows:
            places = _places(words, shard.column("offset").to_numpy())
            by_place = np.argsort(places, kind="stable")
            known, kept_at = (by_place[np.searchsorted(places, column.drop_null().to_numpy(), sorter=by_place)]
                              for column in (windows.column("place"), windows.column("stays")))
            at = np.setdiff1d(_occurrences(words, window, np.unique(known)), kept_at)
            gone[at] += 1
            gone[at + window] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept, digest = [], []
        for t, valid in enumerate(given.is_valid().to_pylist()):
            own = slice(words.first[t], words.first[t + 1])
            left, digest_of = _cut(words, own, gone[own], words.bounds[t], words.bounds[t + 1])
            kept.append(left if valid else None)
            digest.append(digest_of)
        removed = np.concatenate([[0], np.cumsum(gone)])
        return pa.table([shard.column("row"), pa.array(kept, pa.string()), pa.array(words.counts()),
                         pa.array(removed[words.first[1:]] - removed[words.first[:-1]]), pa.array(digest, pa.string())],
                        names=["row", "text", "n_words", "n_removed", "kept_sha256"])

    made = (texts.select("shard", "row", "text", "offset").groupBy("shard")
            .cogroup(windows.groupBy("shard")).applyInArrow(remove, schema))
    return made.select(*[F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in names], *added)


def _cut(words: Words, own: slice, gone: np.ndarray, begin: int, end: int) -> tuple[str, str]:
    """One text without its gone words, and the digest of the kept ones."""
    start, stop = words.start[own], words.end[own]
    kept = np.flatnonzero(~gone)
    joined = hashlib.sha256()
    data = words.data
    if len(kept):
        # Bytes of kept words plus one each, where a space goes after the word.
        sizes = stop[kept] - start[kept] + 1
        to = np.cumsum(sizes)
        line = np.full(to[-1], 32, np.uint8)
        source = np.arange(to[-1]) + np.repeat(start[kept] - (to - sizes), sizes)
        inner = np.ones(to[-1], bool)
        inner[to - 1] = False
        line[inner] = data[source[inner]]
        joined.update(line[:-1].tobytes())
    if not gone.any():
        return data[begin:end].tobytes().decode(), joined.hexdigest()
    # A gone word takes the white space after it along.
    edges = np.append(start[1:], end)
    mask = np.zeros(end - begin + 1, np.int32)
    np.add.at(mask, start[gone] - begin, 1)
    np.subtract.at(mask, edges[gone] - begin, 1)
    return data[begin:end][np.cumsum(mask[:-1]) == 0].tobytes().decode(), joined.hexdigest()
