"""Hashed words and word shingles of many texts at once, as NumPy arrays.

A word is a run of ASCII letters, digits and non-ASCII characters in the
lower-cased text; everything else separates words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    while len(have := _powers[base]) < n:
        _powers[base] = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Words of several texts, one after the other.

    ``first[i]`` to ``first[i + 1]`` are text i's words; ``start`` and ``end``
    are byte positions in the text itself.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts with ASCII letters in lower case, a space after each text.

    Also where each text starts, and the end of the last. A null text is empty.
    """
    large = pa.large_string()
    joined = pc.binary_join_element_wise(pc.fill_null(texts.cast(large), ""), pa.scalar("", large), pa.scalar(" ", large))
    bounds = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return _LOWER[data], bounds - bounds[0]


def hashed_words(texts: pa.Array) -> Words:
    """The words of an Arrow array of texts. A null text has none."""
    data, ends = flat_bytes(texts)
    inside = np.concatenate([[False], _IS_WORD[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * _powers_of(_INVERSE, len(data) + 1)[start])
    first = np.searchsorted(start, ends)
    shift = np.repeat(ends[:-1], np.diff(first))
    return Words(hashes, first, start - shift, end - shift)


def shingles(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the index of the text of each.

    A text of fewer words has one shingle of all its words; a text without
    words has none.
    """
    counts = np.diff(words.first)
    n = len(words.hashes)
    total = np.zeros(n, np.uint64)
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(words.first[1:], counts) - np.arange(n)
    for k in range(min(width, n)):
        part = words.hashes[k:] * np.uint64(pow(_BASE, k + 1, 1 << 64))
        total[: n - k] += np.where(left[: n - k] > k, part, np.uint64(0))
    whole = (left >= width) | (np.arange(n) == np.repeat(words.first[:-1], counts))
    return mixed(total[whole]), text[whole]


def long_runs(words: Words, start: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the runs of ``width`` words that begin at the places ``start`` among all words."""
    n = len(words.hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * _powers_of(_BASE, n), out=sums[1:])
    return mixed((sums[start + width] - sums[start]) * _powers_of(_INVERSE, n + 1)[start])
