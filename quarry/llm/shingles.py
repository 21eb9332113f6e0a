"""Word shingles of whole texts as 64-bit hashes, computed for a batch of texts at once.

Texts are lower-cased for the letters A-Z only and split at ASCII white space. The hash of a
word is a polynomial over its bytes, so all words of a batch come from one running sum; the
hash of a shingle mixes the hashes of its words in order. These functions run inside tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

WORD = r"[^\x20\x09-\x0D]+"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: equal inputs stay equal, all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    byte = np.arange(256, dtype=np.uint64)
    upper = (byte >= 65) & (byte <= 90)
    return mix(np.where(upper, byte + np.uint64(32), byte) * _STEP + np.uint64(1))


_VALUES = _byte_values()
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _inverse(odd: int) -> np.uint64:
    return np.uint64(pow(odd, -1, 1 << 64))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words begin (n + 1 offsets)."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
    ends = np.cumsum([len(r) + 1 for r in raw])
    space = _IS_SPACE[data]
    after_space = np.concatenate(([True], space[:-1]))
    starts, stops = np.flatnonzero(~space & after_space), np.flatnonzero(space & ~after_space)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), dtype=np.uint64)))
    shift = _powers(_inverse(int(_BASE)), len(data))
    words = mix((sums[stops] - sums[starts]) * shift[starts] + (stops - starts).astype(np.uint64))
    return words, np.concatenate(([0], np.searchsorted(starts, ends)))


def shingle_sets(texts: list[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole sequence as its one shingle; one without words has none.
    """
    for begin, stop in _batches(texts):
        words, offsets = word_hashes(texts[begin:stop])
        joined = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for k in range(size):
            joined = (joined ^ words[k:k + len(joined)]) * _STEP + np.uint64(k + 1)
        joined = mix(joined)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if b - a >= size:
                yield np.unique(joined[a:b - size + 1])
            elif b > a:
                short = np.uint64(b - a)
                for w in words[a:b]:
                    short = mix(np.atleast_1d((short ^ w) * _STEP))[0]
                yield np.array([short], dtype=np.uint64)
            else:
                yield np.empty(0, dtype=np.uint64)


def _batches(texts: list[str | None], most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``most`` characters, so that working arrays stay small."""
    begin = total = 0
    for i, t in enumerate(texts):
        total += len(t or "")
        if total >= most:
            yield begin, i + 1
            begin, total = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


np.seterr(over="ignore")
cloudpickle.register_pickle_by_value(sys.modules[__name__])
