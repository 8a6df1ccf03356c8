"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a longest run of bytes outside a separator class. Separators are ASCII,
so cutting bytes never cuts a character. Every word gets a 64-bit key from its
bytes, and every run of n words one from its word keys, without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE = b" \t\n\x0b\x0c\r"
#: All ASCII characters but digits and lower-case letters, for texts in lower case.
NOT_ALNUM = bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122))

SLICE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_KEYS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the multiplier and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        n = 1 << (n - 1).bit_length()
        made = []
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = made[0], made[1]
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a list of texts, in order.

    ``data`` holds all texts' bytes; word i is ``data[start[i]:end[i]]``, and text t
    has the words ``first[t]`` to ``first[t + 1]``. ``text`` gives each word's text.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    text: np.ndarray
    first: np.ndarray

    def runs(self, n: int) -> np.ndarray:
        """A key for each n consecutive words, by the first; texts' borders are ignored."""
        return run_keys(self.key, n)

    def fits(self, n: int) -> np.ndarray:
        """For each n consecutive words, whether one text holds them all."""
        if len(self.key) < n:
            return np.zeros(0, bool)
        return self.text[: len(self.key) - n + 1] == self.text[n - 1:]

    def place(self) -> np.ndarray:
        """Each word's position in its text, from 0."""
        return np.arange(len(self.key)) - self.first[self.text]

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def beginnings(self, *lengths: int) -> list[np.ndarray]:
        """For each length, a key of every word's first so many characters; 0 for words without more."""
        up, down = powers(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[self.data] * up[:-1], out=total[1:])
        opens = np.flatnonzero((self.data & 0xC0) != 0x80)
        nth = np.searchsorted(opens, self.start)
        opens = np.append(opens, np.full(max(lengths), len(self.data)))
        made = []
        for length in lengths:
            end = opens[nth + length]
            keys = mix((total[np.minimum(end, self.end)] - total[self.start]) * down[self.start] + np.uint64(length))
            made.append(np.where(end < self.end, keys, np.uint64(0)))
        return made


def run_keys(key: np.ndarray, n: int) -> np.ndarray:
    if len(key) < n:
        return np.zeros(0, np.uint64)
    up, down = powers(len(key))
    total = np.zeros(len(key) + 1, np.uint64)
    np.cumsum(key * up[: len(key)], out=total[1:])
    return mix((total[n:] - total[:-n]) * down[: len(key) - n + 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and each text's bounds in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]] if data else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def words_of(texts: pa.Array, separators: bytes = WHITE, lower: bool = False) -> Words:
    """The words of a string array; ``lower`` makes A-Z and a-z the same in the keys."""
    data, bounds = text_bytes(texts)
    keys = _BYTE_KEYS.copy()
    if lower:
        keys[65:91] = keys[97:123]
    keys[list(separators)] = 0
    value = keys[data]
    inside = value != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, bounds)
    if len(start):
        up, down = powers(len(data))
        value *= up[: len(data)]
        key = mix(np.add.reduceat(value, start) * down[start])
    else:
        key = np.zeros(0, np.uint64)
    return Words(data, bounds, start, end, key, np.repeat(np.arange(len(bounds) - 1), np.diff(first)), first)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about ``limit`` bytes of text; a longer text stands alone."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def word_key(word: str, lower: bool = False) -> int:
    """The key of one word, as ``words_of`` gives it; the word must hold no separator."""
    return int(words_of(pa.array([word]), b"", lower).key[0])
