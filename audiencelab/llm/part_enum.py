"""Signatures of shingle sets: two sets that are similar enough share at least one.

Sets of sizes n and m with a Jaccard similarity of at least t differ in at most
k = (n + m) * (1 - t) / (1 + t) shingles. Sets are dealt into size bands, and
for each band the domain of the shingles is split into partitions. As k
differences spoil at most k partitions, similar sets agree on the others.

* In bands with few differences the domain has k + 2 partitions, of which two
  at least agree: each pair of partitions gives one signature.
* In the others it has more than k partitions, each of which gives one.

A signature is the hash of what the set holds in those partitions. Empty
partitions tell nothing and give none, and of the others k + 1 are enough. A
set with fewer than that adds one signature that all such sets of its band have.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

from audiencelab.llm.shingles import mix

PAIRS_UP_TO = 6
#: Partitions for each difference, so that enough of them are not empty.
SPREAD = 1.35


class Band:
    """Sets of ``low`` to ``high`` shingles, compared with each other."""

    def __init__(self, number: int, low: int, high: int, percent: int) -> None:
        self.number, self.low, self.high, self.percent = number, low, high, percent
        most = self.differences(high)
        self.pairs = most <= PAIRS_UP_TO
        count = most + 2 if self.pairs else int(most * SPREAD) + 1
        self.edges = np.array([2**64 * i // count for i in range(1, count)], np.uint64)
        if self.pairs:
            self.left, self.right = np.array(list(combinations(range(count), 2))).T

    def differences(self, size: int) -> int:
        """The most by which a similar set of this band differs from one of this size."""
        partner = min(self.high, size * 100 // self.percent)
        return (size + partner) * (100 - self.percent) // (100 + self.percent)

    def signatures(self, size: int, shingles: np.ndarray, sums: np.ndarray, salt: int) -> tuple[np.ndarray, bool]:
        """The signatures, and whether the set surely shares one of them with each similar set."""
        at = np.concatenate(([0], np.searchsorted(shingles, self.edges), [len(shingles)]))
        held, counts = np.diff(sums[at]), np.diff(at)
        spoiled = self.differences(size)
        sure = int(np.count_nonzero(counts)) > spoiled
        if self.pairs:
            held = mix(held + np.arange(len(held), dtype=np.uint64))
            some = (counts[self.left] + counts[self.right]) > 0
            found = (held[self.left] * np.uint64(3) + held[self.right])[some]
        else:
            found = held[counts > 0][: spoiled + 1]
        return mix(found + self._salt(salt)), sure

    def spoiled(self) -> np.ndarray:
        return mix(np.array([self._salt(3)]))

    def _salt(self, kind: int) -> np.uint64:
        return np.uint64((4 * self.number + kind) * 0x9E3779B97F4A7C15 % 2**64)


class PartEnum:
    """Bands for one similarity; ``percent`` of 80 links sets at 0.8 or more."""

    def __init__(self, percent: int, common: np.ndarray = np.zeros(0, np.uint64)) -> None:
        self.percent, self.common = percent, common
        self._bands: dict[int, list[Band]] = {}

    def bands(self, size: int) -> list[Band]:
        """The band of the size itself, and the one across each border that a partner may lie beyond."""
        level = size.bit_length()
        found = []
        for upper in (level, level - 1):
            border = 1 << upper
            number = upper * 2
            if number not in self._bands:
                low, high = -(-border * self.percent // 100), (border - 1) * 100 // self.percent
                self._bands[number] = Band(number, low, high, self.percent)
            found.append(self._bands[number])
        if level * 2 + 1 not in self._bands:
            low, high = 1 << (level - 1), (1 << level) - 1
            self._bands[level * 2 + 1] = Band(level * 2 + 1, low, high, self.percent)
        found.append(self._bands[level * 2 + 1])
        return [b for b in found if b.low <= size <= b.high]

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """All signatures of a sorted set.

        Shingles known to be common are left out first. Only a set with too few
        others gives signatures of all its shingles as well, which it then
        shares with each similar set that has too few, too.
        """
        if not len(shingles):
            return shingles
        rare = shingles[~_isin_sorted(shingles, self.common)] if len(self.common) else shingles
        found = []
        sums, rare_sums = None, _prefix_sums(rare)
        for band in self.bands(len(shingles)):
            some, sure = band.signatures(len(shingles), rare, rare_sums, 1)
            found.append(some)
            if not sure and len(rare) < len(shingles):
                sums = _prefix_sums(shingles) if sums is None else sums
                some, sure = band.signatures(len(shingles), shingles, sums, 2)
                found.append(some)
            if not sure:
                found.append(band.spoiled())
        return np.concatenate(found)


def _prefix_sums(shingles: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    return sums


def _isin_sorted(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    at = np.searchsorted(table, values)
    at[at == len(table)] = 0
    return table[at] == values
