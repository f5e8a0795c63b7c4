"""Word shingles of a text as sorted 64-bit hashes, computed with numpy.

Words are the runs between ASCII white space after A-Z are lower-cased. The
hash of a word is a polynomial over its bytes, so it depends on the word alone
and a text may be hashed in pieces. Two different shingles collide with a
chance of about 2**-64 per pair.
"""

from __future__ import annotations

import numpy as np

PIECE_BYTES = 1 << 18
_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_RNG.integers(2**40, 2**62)) * 8 + 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + 1024)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, np.uint64(base & (2**64 - 1)))
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = tables
    return _powers[0], _powers[1]


def _hash_piece(raw: bytes) -> np.ndarray:
    data = np.frombuffer(raw, np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of the text, in order."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower()
    if len(raw) <= PIECE_BYTES:
        return _hash_piece(raw)
    parts, at = [], 0
    while at < len(raw):
        end = at + PIECE_BYTES
        while end < len(raw) and not _IS_SPACE[raw[end]]:
            end += 1
        parts.append(_hash_piece(raw[at:end]))
        at = end
    return np.concatenate(parts)


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, an empty one none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    count = len(hashes) - width + 1
    total = np.full(count, np.uint64(width))
    for k in range(width):
        total += hashes[k : k + count] * _PLACES[k]
    return np.unique(mix(total))
