"""Token ids, cutting and packing against the tokenizer itself and the promised layout."""

import os
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm.packing import best_fit, default_tokenizer, pack, token_ids

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR names no tokenizer folder", allow_module_level=True)


@pytest.fixture(scope="module")
def plain():
    made = Tokenizer.from_file(default_tokenizer())
    made.encode_special_tokens = True
    return made


ODD = st.text(alphabet=st.sampled_from(list("ab'sé1 .!<|>\n\t\r\x0b\x1c\x1f\x85\xa0  　​漢🙂")), max_size=40)


@settings(max_examples=400, deadline=None)
@given(text=ODD | st.text(max_size=60))
def test_ids_equal_the_tokenizers(plain, text):
    assert token_ids(text, default_tokenizer()).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [" " * 1_000_000 + "end", "x" * 300_000, "\n" * 200_000, "é" * 100_000])
def test_ids_of_very_long_runs(plain, text):
    assert token_ids(text, default_tokenizer()).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_every_document_is_packed_whole(spark, plain):
    texts = ["one two three", None, "", "word " * 3000, "one two three", "<|endoftext|>", "x" * 5000, " \n "]
    rows = [(i if i != 5 else None, text, 7) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, piece int")
    got = pack(docs, default_tokenizer(), capacity=64).toPandas()
    assert got.groupby("sequence_id").length.sum().max() <= 64
    ordered = got.sort_values(["sequence_id", "offset"])
    ends = (ordered.offset + ordered.length).shift(fill_value=0)
    same = ordered.sequence_id.eq(ordered.sequence_id.shift())
    assert (ordered.offset == ends.where(same, 0)).all()
    for i, text, _ in rows:
        own = got[got.doc_id.isna() if i is None else got.doc_id.eq(i)].sort_values("piece")
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert own.length.sum() == len(ids) and (own.length[1:] == 64).all()
        for row in own.itertuples():
            assert zlib.crc32(np.array(ids[row.start: row.start + row.length], "<u4").tobytes()) == row.ids_crc32
    assert pack(docs.limit(0), default_tokenizer()).count() == 0


@settings(max_examples=200, deadline=None)
@given(counts=st.dictionaries(st.integers(1, 20), st.integers(1, 50), max_size=8), documents=st.integers(1, 6), cost=st.integers(20, 400))
def test_best_fit_keeps_every_limit(counts, documents, cost):
    bins, seen = {}, {length: set() for length in counts}
    for length, nth, count, sequence, offset in best_fit(counts, 20, documents, cost):
        for i in range(count):
            bins.setdefault(sequence + i, []).append((offset, length))
            seen[length].add(nth + i)
    assert seen == {length: set(range(count)) for length, count in counts.items()}
    for pieces in bins.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 20 and len(pieces) <= documents
        assert sum(n * n for _, n in pieces) <= cost or len(pieces) == 1


def fewest_sequences(lengths: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences, by trying all ways to fill the first one."""
    if not lengths:
        return 0
    first, *others = lengths
    ways = [chosen for size in range(len(others) + 1) for chosen in combinations(range(len(others)), size)
            if first + sum(others[i] for i in chosen) <= capacity]
    return 1 + min(fewest_sequences(tuple(x for i, x in enumerate(others) if i not in chosen), capacity) for chosen in ways)


@settings(max_examples=100, deadline=None)
@given(lengths=st.lists(st.integers(1, 10), max_size=7))
def test_best_fit_is_near_the_fewest_sequences(lengths):
    plan = best_fit(Counter(lengths), 10, 10, 100)
    used = {sequence + i for _, _, count, sequence, _ in plan for i in range(count)}
    assert len(used) <= fewest_sequences(tuple(sorted(lengths, reverse=True)), 10) + 1
