"""Vectorised word and shingle hashing for Arrow batches of texts.

A word is a run of bytes other than space and ``\\t``-``\\r``; A-Z count as
a-z. All words of a block of text are hashed at once: a polynomial in an odd
base over the block's bytes is summed up once, and each word's hash is the
difference of two sums, scaled back to the word's start.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 17

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER += 1
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    size = max(BLOCK_BYTES, 1 << (n - 1).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        steps = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            steps.append(np.cumprod(p, dtype=np.uint64))
        _POWERS[size] = (steps[0], steps[1])
    up, down = _POWERS[size]
    return up[:n], down[:n]


def _hash_block(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words of one block."""
    edge = np.ones(len(raw) + 2, dtype=np.int8)
    edge[1:-1] = _SPACE[raw]
    turns = np.flatnonzero(edge[1:] != edge[:-1])
    starts, ends = turns[::2], turns[1::2]
    up, down = _powers(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[raw] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of all words of a text, worked off in blocks cut at white space."""
    raw = np.frombuffer(text, dtype=np.uint8)
    if len(raw) <= BLOCK_BYTES:
        return _hash_block(raw) if len(raw) else (np.empty(0, np.uint64), np.empty(0, np.int64))
    hashes, starts, at = [], [], 0
    while at < len(raw):
        end = min(at + BLOCK_BYTES, len(raw))
        while end < len(raw) and not _SPACE[raw[end]]:
            end += 1
        h, s = _hash_block(raw[at:end])
        hashes.append(h)
        starts.append(s + at)
        at = end
    return np.concatenate(hashes), np.concatenate(starts)


def words_of(texts: list[bytes]) -> list[np.ndarray]:
    """Word hashes of each text; short texts share one pass over their joined bytes."""
    out: list[np.ndarray] = []
    at = 0
    while at < len(texts):
        stop, size = at, 0
        while stop < len(texts) and (stop == at or size + len(texts[stop]) < BLOCK_BYTES):
            size += len(texts[stop]) + 1
            stop += 1
        hashes, starts = word_hashes(b"\n".join(texts[at:stop]))
        bounds = np.cumsum([len(t) + 1 for t in texts[at:stop]])
        out.extend(np.split(hashes, np.searchsorted(starts, bounds[:-1])))
        at = stop
    return out


def ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all ``size``-word windows, in order."""
    grown = words[: len(words) - size + 1]
    for k in range(1, size):
        grown = mix(grown) + words[k : len(words) - size + 1 + k]
    return mix(grown)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted set of hashed ``size``-word shingles; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    if len(words) < size:
        # A shorter sequence can't equal a full shingle: its length goes into the hash.
        return mix(ngrams(words, len(words)) + np.uint64(len(words)))
    grown = ngrams(words, size)
    grown.sort()
    return grown[np.concatenate(([True], grown[1:] != grown[:-1]))]
