"""Sort selected suffixes of a text with mergesort, comparing them by polynomial prefix hashes.

A binary search over hashes finds the longest common extension of two suffixes in a logarithmic number of steps, and
the next byte determines their order. Hashes may collide, so the result is verified against the bytes and the sort is
retried with another base on failure. All searches at a merge level are vectorized.
"""

import random
from collections.abc import Iterable, Iterator

import numpy as np

from placelake.llm.batches import run_start_indices

_PRIME = (1 << 31) - 1


def _generate_hash_bases() -> Iterator[int]:
    rng = random.Random(0)
    while True:
        yield rng.randrange(256, _PRIME)


class _Suffixes:
    """Hash-based comparisons of the suffixes ``text[starts[i]:ends[i]]``. Methods take arrays of suffix indices."""

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
    ):
        self.text = text
        self.starts = starts
        self.lengths = ends - starts
        self.powers = np.ones(len(text) + 1, np.int64)
        n_computed = 1
        while n_computed < len(self.powers):
            next_powers = self.powers[n_computed : 2 * n_computed]
            next_powers[:] = (
                self.powers[: len(next_powers)] * pow(base, n_computed, _PRIME) % _PRIME
            )
            n_computed *= 2
        # The prefix sums may overflow, but the difference between two nearby sums is still exact.
        self.prefixes = np.zeros(len(text) + 1, np.int64)
        np.cumsum(text * self.powers[:-1], out=self.prefixes[1:])

    def _hash_alike(
        self, a: np.ndarray, b: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Check whether the substrings at offsets ``a`` and ``b`` have equal hashes when scaled to the same powers."""
        hash_a, hash_b = (
            (self.prefixes[pos + length] - self.prefixes[pos]) % _PRIME
            for pos in (a, b)
        )
        return (hash_a * self.powers[b] - hash_b * self.powers[a]) % _PRIME == 0

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lcp = np.minimum(self.lengths[a], self.lengths[b])
        a = self.starts[a]
        b = self.starts[b]
        mismatches = np.flatnonzero(~self._hash_alike(a, b, lcp))
        a = a[mismatches]
        b = b[mismatches]
        low = np.zeros(len(mismatches), np.int64)
        high = lcp[mismatches]
        while (high - low > 1).any():
            middle = (low + high) >> 1
            is_match = self._hash_alike(a, b, middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle)
        lcp[mismatches] = low
        return lcp

    def byte_at(self, suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the byte at ``offset`` in each suffix, or -1 past its end."""
        byte = self.text.take(self.starts[suffix] + offset, mode="clip").astype(
            np.int16
        )
        return np.where(offset < self.lengths[suffix], byte, -1)

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lcp = self.common_extension(a, b)
        return self.byte_at(a, lcp) - self.byte_at(b, lcp)

    def verify(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that each pair has ``a <= b`` and a longest common prefix of length ``lcp``."""
        next_byte_a = self.byte_at(a, lcp)
        data = self.text.tobytes()
        is_sorted = (next_byte_a < self.byte_at(b, lcp)) | (next_byte_a < 0)
        matches = zip(self.starts[a].tolist(), self.starts[b].tolist(), lcp.tolist())
        return is_sorted.all() and all(
            data[i : i + n] == data[j : j + n] for i, j, n in matches
        )


def _mergesort(suffixes: _Suffixes, is_first: np.ndarray) -> np.ndarray:
    """Sort each group with bottom-up mergesort, finding each suffix's rank in the other run by binary search."""
    order = np.arange(len(is_first))
    first = run_start_indices(is_first)
    index_in_group = order - first
    size = np.bincount(first)[first]
    width = 1
    while width < size.max():
        other_start = (index_in_group // width ^ 1) * width
        to_merge = np.flatnonzero(other_start < size)
        other = first[to_merge] + other_start[to_merge]
        low = other.copy()
        high = np.minimum(other + width, (first + size)[to_merge])
        is_right_run = other < to_merge
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            # Keep the sort stable: on a tie, the suffix from the left run comes first.
            precedes = (
                suffixes.compare(order[middle], order[to_merge[active]])
                < is_right_run[active]
            )
            low[active[precedes]], high[active[~precedes]] = (
                middle[precedes] + 1,
                middle[~precedes],
            )
        order[to_merge - width * is_right_run + low - other] = order[to_merge]
        width *= 2
    return order


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_first: np.ndarray,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of ``text[starts[i]:ends[i]]``.

    Suffixes form contiguous groups, sorted independently, and ``is_first`` marks the start of each. An entry's LCP is
    with its predecessor, or -1 for the first in a group. The result is exact regardless of the hash ``bases`` tried.
    """
    non_first = np.flatnonzero(~is_first)
    for base in bases or _generate_hash_bases():
        suffixes = _Suffixes(text, starts, ends, base)
        order = _mergesort(suffixes, is_first)
        lcp = np.full(len(starts), -1)
        lcp[non_first] = suffixes.common_extension(
            order[non_first - 1], order[non_first]
        )
        if np.bincount(order).max() == 1 and suffixes.verify(
            order[non_first - 1], order[non_first], lcp[non_first]
        ):
            return order, lcp
    raise ArithmeticError("hashes collided under every base")
