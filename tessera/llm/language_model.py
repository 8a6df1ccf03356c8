"""A hidden Markov language model: latent states emit words, and texts are scored exactly."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.chains import borders, forward_backward, stretches
from tessera.llm.storage import stored
from tessera.llm.tokens import Words, slices, words_of

STATES = 4
#: Words with an emission of their own per state; the others share one, divided by their counts.
OWN_WORDS = 8_192
#: Words whose counts every task holds (4 MB); the rarer ones are looked up by a join.
COUNTED_WORDS = 1 << 18
#: Tokens worked through side by side, and about how many texts states are first told apart on.
CHAIN, SAMPLE_ROWS, SAMPLE_PASSES, PASSES = 256, 1_000, 12, 2

_END = np.uint64(0)


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


@dataclass
class Vocabulary:
    """Training counts of the commonest words, by sorted key, and each one's emission row."""

    keys: np.ndarray
    counts: np.ndarray
    rows: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's count (0 if not held) and emission row."""
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        held = self.keys[at] == keys
        return np.where(held, self.counts[at], 0), np.where(held, self.rows[at], OWN_WORDS)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word keys with an end token after each text, and the texts' bounds."""
    return np.insert(words.key, words.first[1:], _END), words.first + np.arange(len(words.first))


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_tokens(words_of(part.column("text"), lower=True))[0], return_counts=True) for part in slices(batch)]
            if found:
                keys, at = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([x for _, x in found])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])
    return texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _least_count(counts: DataFrame) -> int:
    """The least count that no more than COUNTED_WORDS words reach.

    Words share few different counts, so only those are looked at here.
    """
    words, least = 0, 2**62
    for row in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        words += row.words
        if words > COUNTED_WORDS:
            break
        least = row.n
    return least


def _expected(model: Model, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected emissions, moves and starts of a set of texts, each one chain however long."""
    text, at, real = stretches(first, CHAIN)
    symbols = rows[at]
    fit = model.emit[symbols]
    before, after = borders(model.start, model.move, fit, real, text)
    share, moves = forward_backward(before, model.move, fit, real, after)
    emissions = np.stack([np.bincount(symbols[real], share[:, :, k][real], OWN_WORDS + 1) for k in range(STATES)], axis=1)
    return emissions, moves, share[np.append(True, text[1:] != text[:-1])[: len(text)], 0].sum(axis=0)


def _model(emissions: np.ndarray, moves: np.ndarray, starts: np.ndarray) -> Model:
    """The model that makes the expected counts likeliest, lightly smoothed."""
    overall = emissions.sum(axis=1, keepdims=True) + 0.01
    emissions = emissions + overall / overall.sum() * 100
    moves, starts = moves + 0.1, starts + 0.1
    return Model(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emissions / emissions.sum(axis=0))


def train(texts: DataFrame, vocabulary) -> Model:
    """Baum-Welch: states are told apart on a bounded sample, then trained on all texts."""
    draw = np.random.default_rng(3)
    sample = texts.sample(min(1.0, SAMPLE_ROWS / max(1, texts.count())), seed=5).toPandas().text
    parts = []  # The sample is worked through in slices too: the sums of a long text's tokens take much memory.
    for part in slices(pa.RecordBatch.from_arrays([pa.array(sample, pa.string())], ["text"])):
        keys, first = _tokens(words_of(part.column("text"), lower=True))
        parts.append((vocabulary.value.look_up(keys)[1], first))
    base = sum((np.bincount(rows, minlength=OWN_WORDS + 1) for rows, _ in parts), np.full(OWN_WORDS + 1, 0.5))[:, None]
    model = _model(base * np.exp(draw.normal(0, 1, (OWN_WORDS + 1, STATES))), np.eye(STATES) * 50 + 1, np.ones(STATES))
    for _ in range(SAMPLE_PASSES if parts else 0):
        model = _model(*map(sum, zip(*[_expected(model, *part) for part in parts])))

    for _ in range(PASSES):
        def expect(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            # One row per emission row, then the moves' and the starts' rows.
            total = np.zeros((OWN_WORDS + 1 + STATES + 1, STATES))
            for batch in batches:
                for part in slices(batch):
                    keys, first = _tokens(words_of(part.column("text"), lower=True))
                    total += np.vstack(_expected(model, vocabulary.value.look_up(keys)[1], first))
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(x) for x in total[used].T]], ["row", *[f"s{k}" for k in range(STATES)]])
        columns = [f"s{k}" for k in range(STATES)]
        sums = (texts.mapInArrow(expect, "row bigint, " + ", ".join(f"{c} double" for c in columns))
                .groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
        total = np.zeros((OWN_WORDS + 1 + STATES + 1, STATES))
        total[sums.row] = sums[columns]
        model = _model(total[: OWN_WORDS + 1], total[OWN_WORDS + 1: -1], total[-1])
    return model


def log_likelihoods(model: Model, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 probability of each text, by the scaled forward recursion over all its tokens.

    A text's stretches are summed side by side, each from every state it may begin in, and
    then chained; that gives the same sums as one pass from its first token to its last.
    """
    text, at, real = stretches(first, 64)
    fit = model.emit[rows[at]]
    through = np.broadcast_to(np.eye(STATES), (len(text), STATES, STATES)).copy()
    scale = np.zeros(len(text))
    nth = np.arange(len(text)) - np.searchsorted(text, text)
    for step in range(at.shape[1]):
        on = real[:, step]
        moved = through @ model.move
        if step == 0:  # nothing comes before a text's first token
            moved[nth == 0] = model.start
        moved *= fit[:, step, None, :]
        total = moved.max(axis=(1, 2))
        through[on] = moved[on] / total[on, None, None]
        scale[on] += np.log10(total[on])
    now = np.full((len(first) - 1, STATES), 1 / STATES)
    result = np.zeros(len(first) - 1)
    order = np.argsort(nth, kind="stable")
    for some in np.split(order, np.flatnonzero(np.diff(nth[order])) + 1) if len(order) else []:
        owner = text[some]
        moved = np.einsum("rs,rst->rt", now[owner], through[some])
        total = moved.sum(axis=1)
        now[owner] = moved / total[:, None]
        result[owner] += np.log10(total) + scale[some]
    return result


def score_texts(documents: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Train on the rows where ``training`` holds and score every text.

    Tokens are the words, A-Z as a-z, cut at ASCII white space, and one end per text.
    Returns id_column, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one unigram log10 probability) and score (the hidden
    Markov model's log10 probability).

    Null and blank texts are an end token. Rows that repeat an id, or have none, are
    scored each by themselves. Other columns are not read, whatever their names.

    The commonest words have an emission per state. All others share one, which is
    divided by their own add-one counts, so every word of the corpus counts. Counts are
    summed over the whole training part; those of the rarest words join by word.
    """
    texts = documents.select(
        F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
        F.coalesce(~training, F.lit(False)).alias("held_out"))
    context = documents.sparkSession.sparkContext
    taught = texts.where("not held_out").select("text")
    counts = stored(_word_counts(taught), "word-counts")
    seen = counts.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    common = counts.where(F.col("n") >= _least_count(counts)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    keys = common.word.to_numpy(np.int64).view(np.uint64)
    number, order = common.n.to_numpy(np.int64), np.argsort(keys)
    # An unused key keeps the tables filled when there is nothing to learn from.
    vocabulary = Vocabulary(keys[order], number[order], np.minimum(np.arange(len(keys)), OWN_WORDS)[order]) if len(keys) else \
        Vocabulary(np.array([1], np.uint64), np.array([0]), np.array([OWN_WORDS]))
    shared = seen.tokens - int(number[:OWN_WORDS].sum()) + max(0, seen.words - OWN_WORDS) + 1
    words = context.broadcast(vocabulary)
    trained = context.broadcast(train(taught, words))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                keys, first = _tokens(words_of(part.column("text"), lower=True))
                count, rows = words.value.look_up(keys)
                log = np.log10(count + 1.0)
                sums = [np.concatenate([[0], np.cumsum(x)]) for x in (log, np.where(rows == OWN_WORDS, log - np.log10(shared), 0), count > 0)]
                base, extra, known = (x[first[1:]] - x[first[:-1]] for x in sums)
                rare = np.flatnonzero(count == 0)
                bounds = np.searchsorted(rare, first).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("held_out"), pa.array(np.diff(first)), pa.array(known.astype(np.int64)), pa.array(base),
                     pa.array(extra + log_likelihoods(trained.value, rows, first)),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[rare].view(np.int64)))],
                    ["id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])
    scored = texts.mapInArrow(score, "id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, score double, rare array<bigint>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("found")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(seen.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * F.lit(float(np.log10(seen.tokens + seen.words + 1)))).alias("base_score"),
        (F.col("score") + more).alias("score"))
