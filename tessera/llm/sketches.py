"""HyperMinHash sketches: per bucket, the leading zeros of its least hash and the bits after them."""

from __future__ import annotations

import numpy as np

from tessera.llm.tokens import Words, mix

#: Bits kept of each bucket's least hash after its leading zeros and first one-bit.
MANTISSA_BITS = 10
#: How often two different shingles get equal registers: the sum over leading-zero
#: counts of the chance that both minima have that count, times 2**-MANTISSA_BITS.
CHANCE_MATCH = 2.0 ** -MANTISSA_BITS / 3


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of ``size`` words, sorted, and where each text's set begins.

    A text with fewer words has its whole sequence as its only shingle; one without
    words has none.
    """
    texts = len(words.first) - 1
    runs, text = words.runs(size)[fits := words.fits(size)], words.text[: len(fits)][fits]
    counts = words.counts()
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            runs = np.append(runs, words.runs(n)[words.first[short]])
            text = np.append(text, short)
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    runs, text = runs[fresh], text[fresh]
    return runs, np.searchsorted(text, np.arange(texts + 1))


def registers(shingles: np.ndarray, first: np.ndarray, buckets: int) -> np.ndarray:
    """One row of ``buckets`` 16-bit registers per set; an empty set's are all 0."""
    made = np.zeros((len(first) - 1, buckets), np.uint16)
    filled = np.flatnonzero(np.diff(first))
    if not len(filled):
        return made
    seeds = mix(np.arange(1, buckets + 1, dtype=np.uint64))
    for bucket, seed in enumerate(seeds):
        value = (shingles ^ seed) * np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        least = np.minimum.reduceat(value, first[filled])
        made[filled, bucket] = compressed(least)
    return made


def compressed(least: np.ndarray) -> np.ndarray:
    """6 bits of leading zeros, then the MANTISSA_BITS bits that follow the first one-bit."""
    zeros = np.zeros(len(least), np.uint64)
    rest = least.copy()
    for step in (32, 16, 8, 4, 2, 1):
        low = rest < np.uint64(1 << (64 - step))
        zeros[low] += np.uint64(step)
        rest[low] <<= np.uint64(step)
    mantissa = (rest << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    return ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)


def jaccard_estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal registers per row, corrected for those equal by chance."""
    same = (a == b).mean(axis=1)
    return np.clip((same - CHANCE_MATCH) / (1 - CHANCE_MATCH), 0, 1)
