"""Toxic spans, tagged by a linear-chain conditional random field, and document scores from them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.chains import borders, forward_backward, stretches
from tessera.llm.tokens import NOT_ALNUM, Words, slices, words_of

#: Labelled rows that words are judged by, and those of them that the field's weights are
#: fitted on (both about, and twice as many at most).
SAMPLE_ROWS, FIELD_ROWS = 20_000, 1_000
#: Languages with many endings rarely repeat a word, so words also count by their first characters.
BEGINNINGS = (3, 4, 5)
#: A word or beginning marks toxic text if at least this many toxic texts have it, and its
#: share of a toxic text's words is this many times that in clean ones.
LEAST_TEXTS, LEAST_RATIO = 8, 8
STRETCH, STEPS = 128, 12


def features(words: Words) -> np.ndarray:
    """Keys of every word and of its beginnings, one column each; 0 stands for none."""
    return np.stack([words.key, *words.beginnings(*BEGINNINGS)], axis=1)


@dataclass
class Field:
    """Weights of the tags (0 clean, 1 toxic): per marking feature, between tags, and from tags to a text's label."""

    keys: np.ndarray
    weights: np.ndarray
    other: float
    moves: np.ndarray
    label: tuple[float, float]

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Each feature's row in ``weights``, or one past the end."""
        if not len(self.keys):
            return np.zeros(keys.shape, np.int64)
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == keys, at, len(self.keys))

    def marginals(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each token of the texts (bounds ``first``) is toxic, and the expected moves between tags."""
        text, at, real = stretches(first, STRETCH)
        weight = (np.append(self.weights, 0)[rows].sum(axis=1) + self.other)[at] if len(rows) else np.zeros(at.shape)
        fit = np.stack([np.ones_like(weight), np.exp(np.clip(weight, -30, 30))], axis=2)
        move = np.exp(self.moves)
        before, after = borders(np.array([0.5, 0.5]), move, fit, real, text)
        share, moves = forward_backward(before, move, fit, real, after)
        toxic = np.zeros(len(rows))
        toxic[at[real]] = share[:, :, 1][real]
        return toxic, moves

    def score(self, toxic: np.ndarray, words: Words) -> np.ndarray:
        """Each text's chance to be toxic, from the share of its words expected to be."""
        return 1 / (1 + np.exp(-(self.label[0] + self.label[1] * np.log(_toxic_share(toxic, words) + 1e-3))))


def _toxic_share(toxic: np.ndarray, words: Words) -> np.ndarray:
    """The share of each text's words that is expected to be toxic."""
    return np.bincount(words.text, toxic, len(words.first) - 1) / np.maximum(words.counts(), 1)


def _labelled(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Training texts of a sample of the labelled rows, with a number that ``draw`` gives each id.

    The sample is chosen by id and small enough to broadcast, so no text is shuffled.
    """
    draw = F.pmod(F.xxhash64("id"), F.lit(max(known.count(), 1)))
    chosen = known.withColumn("draw", draw).where(F.col("draw") < SAMPLE_ROWS).limit(2 * SAMPLE_ROWS)
    return texts.where("not held_out and text is not null").join(F.broadcast(chosen), "id").select("text", "toxic", "draw")


def _marks(labelled: DataFrame) -> np.ndarray:
    """Keys of the words and beginnings that mark toxic text, in order."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, toxic = words_of(part.column("text"), NOT_ALNUM), part.column("toxic").to_numpy()
                keys = features(words)
                text = np.repeat(words.text, keys.shape[1])[keys.ravel() != 0]
                share = 1 / words.counts()[text]
                keys, at = np.unique(keys[keys != 0], return_inverse=True)
                held = np.unique(np.stack([at, text]), axis=1)
                held = np.bincount(held[0], toxic[held[1]], len(keys)).astype(np.int64)
                # Without any word, numpy would count in whole numbers.
                bad, good = (np.bincount(at, share * (toxic[text] == label), len(keys)).astype(float) for label in (1, 0))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(held), pa.array(bad), pa.array(good)],
                                                 ["key", "texts", "toxic", "clean"])
    sizes = {row.toxic: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    # Unseen in clean texts isn't proof: count a fiftieth of a text's words on top.
    ratio = F.col("toxic") / sizes.get(1, 1) / ((F.col("clean") + 0.02) / sizes.get(0, 1))
    marks = (labelled.mapInArrow(count, "key bigint, texts bigint, toxic double, clean double").groupBy("key")
             .agg(*[F.sum(name).alias(name) for name in ("texts", "toxic", "clean")])
             .where((F.col("texts") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO)).select("key").toPandas())
    return np.sort(marks.key.to_numpy(np.int64).view(np.uint64))


def _logistic(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Bias and slope of the logistic curve through the labels, held in by a small penalty."""
    middle, spread = x.mean(), x.std() + 1e-9
    x = np.stack([np.ones_like(x), (x - middle) / spread], axis=1)
    line = np.zeros(2)
    for _ in range(50):  # Newton's method, in steps of at most 1
        chance = 1 / (1 + np.exp(-(x @ line)))
        change = np.linalg.solve((x.T * (chance * (1 - chance))) @ x + 0.1 * np.eye(2), x.T @ (label - chance) - 0.1 * line)
        line += change / max(1, np.linalg.norm(change))
    return float(line[0] - line[1] * middle / spread), float(line[1] / spread)


def fit(labelled: DataFrame) -> Field:
    """Fit the field on texts with a label (``text``, ``toxic`` 0 or 1, ``draw`` from 0 on).

    Labels belong to whole texts. Tokens get theirs from them: a token of a toxic text is
    toxic if it has a feature that marks such texts.
    """
    keys = _marks(labelled)
    field = Field(keys, np.zeros(len(keys)), -2.0, np.zeros((2, 2)), (-2.0, 0.0))
    sample = labelled.where(F.col("draw") < FIELD_ROWS).select("text", "toxic").limit(2 * FIELD_ROWS).toPandas()
    if not len(sample) or not len(keys):
        return field
    words = words_of(pa.array(sample.text, pa.string()), NOT_ALNUM)
    rows, label = field.rows(features(words)), sample.toxic.to_numpy(float)
    tags = ((rows < len(keys)).any(axis=1) & (label[words.text] == 1)).astype(float)

    def by_feature(tokens: np.ndarray) -> np.ndarray:
        return np.bincount(rows.ravel(), np.repeat(tokens, rows.shape[1]), len(keys) + 1)[:-1]
    own = by_feature(tags)
    inside = words.text[1:] == words.text[:-1]
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (tags[:-1][inside].astype(int), tags[1:][inside].astype(int)), 1)

    def step(wanted, expected, bend):
        """Up the likelihood, by its gradient over its curvature; at most 1, for four features overlap."""
        return np.clip((wanted - expected) / (bend + 1), -1, 1) / 2
    for _ in range(STEPS):
        toxic, moves = field.marginals(rows, words.first)
        unsure = toxic * (1 - toxic)
        field.weights += step(own, by_feature(toxic), 2 * by_feature(unsure)) - 0.001 * field.weights
        field.other += step(tags.sum(), toxic.sum(), unsure.sum())
        field.moves += step(pairs, moves * pairs.sum() / max(moves.sum(), 1), moves)
    toxic, _ = field.marginals(rows, words.first)
    field.label = _logistic(np.log(_toxic_share(toxic, words) + 1e-3), label)
    return field


def score_toxicity(documents: DataFrame, labels: DataFrame, training: Column, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic") -> DataFrame:
    """Score every text for toxicity, learning from labelled rows where ``training`` holds.

    Words are runs of letters and digits in lower case; a text's words alone decide its
    score. Returns id_column, held_out, score (0 to 1), predicted (1 from 0.5 on) and spans:
    first word and number of words of every offending stretch.

    Null and blank texts get the score of a text without toxic words. Rows without a 0 or 1
    label teach nothing; without any such row all scores are equal and low. Rows that repeat
    an id are scored each by themselves. Other columns are not read, whatever their names.

    Words are judged by about SAMPLE_ROWS labelled rows, chosen by id, and the field's
    weights are fitted on FIELD_ROWS of them. Every text is tagged whole, as one chain.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.lower(F.col(text_column).cast("string")).alias("text"),
                             F.coalesce(~training, F.lit(False)).alias("held_out"))
    known = labels.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("int").alias("toxic")).where("toxic in (0, 1)")
    field = documents.sparkSession.sparkContext.broadcast(fit(_labelled(texts, known)))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"), NOT_ALNUM)
                toxic, _ = field.value.marginals(field.value.rows(features(words)), words.first)
                score = field.value.score(toxic, words)
                marked = np.flatnonzero(toxic >= 0.5)
                opens = np.r_[True, (np.diff(marked) > 1) | (np.diff(words.text[marked]) > 0)][: len(marked)]
                begin = marked[opens]
                size = np.diff(np.append(np.flatnonzero(opens), len(marked)))
                spans = pa.StructArray.from_arrays([pa.array(words.place()[begin]), pa.array(size)], ["first_word", "n_words"])
                bounds = np.searchsorted(words.text[begin], np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("held_out"), pa.array(score), pa.array((score >= 0.5).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(bounds), spans)],
                    ["id", "held_out", "score", "predicted", "spans"])
    return texts.mapInArrow(tag, "id bigint, held_out boolean, score double, predicted int, "
                                 "spans array<struct<first_word: bigint, n_words: bigint>>").withColumnRenamed("id", id_column)
