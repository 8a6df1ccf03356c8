"""Removal of repeated passages, over many small shards and odd rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import passages
from tessera.llm.passages import remove_repeats
from tessera.llm.tokens import words_of

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def left_of(rows: list[tuple[int, str | None]], window: int) -> dict[int, list[str]]:
    """Brute force: the words of each text that no earlier window covers."""
    seen, left = set(), {}
    for number, text in sorted(rows, key=lambda row: row[0]):
        words = WORDS.findall(text or "")
        gone = set()
        for at in range(len(words) - window + 1):
            run = tuple(words[at: at + window])
            gone |= set(range(at, at + window)) if run in seen else set()
            seen.add(run)
        left[number] = [word for at, word in enumerate(words) if at not in gone]
    return left


@pytest.mark.parametrize("window, shard_bytes", [(20, 1), (20, 3_000), (5, 500), (1, 4 << 20)])
def test_shards_of_any_size_give_the_same(spark, monkeypatch, window, shard_bytes):
    monkeypatch.setattr(passages, "SHARD_BYTES", shard_bytes)
    draw = random.Random(window)
    # Two words only: nearly every short run recurs, and passages overlap in many ways.
    texts = [" ".join(draw.choices("ab", k=draw.randrange(60))) for _ in range(40)]
    texts += [" ".join(f"w{draw.randrange(5000)}" for _ in range(80)) for _ in range(20)]
    texts += [f"{texts[40 + k]} {texts[59 - k]}" for k in range(12)] + [None, "", texts[45]]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert {row.doc_id: WORDS.findall(row.text or "") for row in remove_repeats(documents, window=window).collect()} == left_of(rows, window)


def test_one_copy_stays_of_rows_with_one_id_or_none(spark):
    passage = " ".join(f"p{k}" for k in range(30))
    rows = [(None, passage, 1, "x"), (None, passage, 2, "x"), (4, passage, 3, "x"), (5, "own words", 4, None), (5, "own words", 4, None)]
    # The extra columns have names that the operator uses itself.
    got = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string, place int, shard string"))
    assert got.columns == ["doc_id", "text", "place", "shard", "n_words", "n_removed", "kept_sha256"]
    found = sorted((row.place, row.n_removed) for row in got.collect())
    assert found in ([(1, 0), (2, 30), (3, 30), (4, 0), (4, 0)], [(1, 30), (2, 0), (3, 30), (4, 0), (4, 0)])


def test_a_table_of_two_columns_may_be_empty(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
    assert remove_repeats(spark.createDataFrame([("a b",)], "text string").selectExpr("text", "null as doc_id")).count() == 1


def test_occurrences_are_those_of_the_given_windows():
    passage = " ".join(f"p{k}" for k in range(47))
    words = words_of(pa.array([f"x {passage}", f"{passage} y", passage[:-4], "p1 p2 p3"]))
    known = np.arange(1, 29)
    # The third text lacks the passage's last word, so its last window is another.
    assert passages._occurrences(words, 20, known).tolist() == [*known, *range(48, 76), *range(96, 123)]


def test_shuffled_rows_stay_narrow(spark):
    texts = spark.createDataFrame([(" ".join(f"w{k}" for k in range(40)),)] * 2, "text string")
    phrases = [row.phrase for row in passages._recurring_phrases(texts, 20).collect()]
    assert phrases and all(0 <= phrase < 2**40 for phrase in phrases)
