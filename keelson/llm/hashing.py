"""Vectorised 64-bit hashes of the words and shingles in batches of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Bytes hashed at once: numpy keeps a few 8-byte arrays of this length.
CHUNK_BYTES = 1 << 20

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base % 2**64, np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = _powers(_BASE, 1)
    down = up

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        return cls.up, cls.down


def chunks(texts: Sequence[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about ``limit`` bytes; a longer text stands alone."""
    start = size = 0
    for i, t in enumerate(texts):
        if i > start and size + len(t) > limit:
            yield start, i
            start, size = i, 0
        size += len(t) + 1
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (runs of bytes other than ASCII white space) of all
    texts, and the index of each text's first word (one more entry at the end)."""
    joined = b" ".join(texts) + b" "
    buf = np.frombuffer(joined, np.uint8)
    space = _SPACE[buf]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[::2], edge[1::2]
    up, down = _Powers.of(len(buf) + 1)
    total = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[buf] * up[: len(buf)], out=total[1:])
    words = mix((total[end] - total[start]) * down[start])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return words, np.concatenate([[0], np.searchsorted(start, ends)]).astype(np.int64)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes that start at every place."""
    up, down = _Powers.of(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=total[1:])
    return mix((total[width:] - total[:-width]) * down[: len(data) - width + 1])


def shingle_hashes(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words of every text, and each text's first index.

    A text with fewer words (but some) has one shingle: all its words."""
    words, first = word_hashes(texts)
    n_words = np.diff(first)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    at = np.concatenate([[0], np.cumsum(counts)])
    index = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], counts)
    length = np.repeat(np.minimum(n_words, width), counts)
    h = length.astype(np.uint64)
    for k in range(width):
        w = words[np.minimum(index + k, max(len(words) - 1, 0))]
        h = np.where(k < length, h * np.uint64(_BASE) + w, h)
    return mix(h), at
