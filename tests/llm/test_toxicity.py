"""Toxicity from word beginnings, and exact sums over chains cut into stretches; texts are made up."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm.chains import borders, forward_backward, stretches
from tessera.llm.tokens import words_of
from tessera.llm.toxicity import score_toxicity


def test_inflected_insults_are_learned_by_their_beginning(spark):
    draw = random.Random(8)
    letters = "abcdefghijklmnop"
    word = lambda start="": start + "".join(draw.choices(letters, k=6))
    rows = []
    for i in range(600):
        words = [word() for _ in range(80)]
        # "zork" with ever-new endings is this test's insult; clean texts hold one now and then.
        for at in draw.sample(range(80), 4 if i % 4 == 0 else int(i % 40 == 1)):
            words[at] = word("zork")
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([*rows, (600, None), (601, ""), (602, word("zork") + " " + " ".join(word() for _ in range(30_000)))], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id bigint, toxic int")
    got = {row.doc_id: row for row in score_toxicity(docs, labels, docs.doc_id % 5 != 0).collect()}
    held_out = [i for i, _ in rows if i % 5 == 0]
    assert sum(got[i].predicted != int(i % 4 == 0) for i in held_out) <= 3
    assert [got[i].predicted for i in (600, 601, 602)] == [0, 0, 0]
    assert score_toxicity(docs.limit(0), labels, docs.doc_id % 5 != 0).count() == 0


def test_texts_without_words_may_stand_before_a_long_one(spark):
    worded = spark.createDataFrame([(i, "zork " * (i % 2) + "a plain text") for i in range(40)], "doc_id bigint, text string")
    blank = spark.createDataFrame([(40, " "), (41, "..."), (42, ""), (43, "plain words " * 100_000)],
                                  "doc_id bigint, text string").coalesce(1)
    labels = spark.createDataFrame([(i, i % 2) for i in range(44)], "doc_id bigint, toxic int")
    got = score_toxicity(worded.unionByName(blank), labels, F.lit(True)).collect()
    assert sorted(row.doc_id for row in got) == list(range(44))
    assert {row.predicted for row in got if 40 <= row.doc_id < 43} == {0}


def test_stretches_give_the_sums_of_whole_chains():
    draw = np.random.default_rng(3)
    first = np.array([0, 5, 5, 45, 46, 80])
    weights, move = draw.uniform(0.1, 3, (80, 2)), draw.uniform(0.2, 2, (2, 2))
    found = []
    for length in (7, 100):
        text, at, real = stretches(first, length)
        fit = weights[at]
        before, after = borders(np.array([0.5, 0.5]), move, fit, real, text)
        share, _ = forward_backward(before, move, fit, real, after)
        flat = np.zeros((80, 2))
        flat[at[real]] = share[real]
        found.append(flat)
    assert np.allclose(found[0], found[1]) and np.allclose(found[0].sum(axis=1), 1)


def test_beginnings_count_characters_not_bytes():
    words = words_of(pa.array(["élan élans él", "xélan", "éla"]))
    three, four = words.beginnings(3, 4)
    assert three[0] == three[1] != 0 and three[2] == three[4] == 0 and three[3] not in (0, three[0])
    assert four[0] == 0 != four[1]
