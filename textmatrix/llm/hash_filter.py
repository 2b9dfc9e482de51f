"""A bounded-size Bloom filter, built with Spark and probed in tasks with NumPy.

It lets a scan pre-filter most rows that a later join would drop. Exceeding the size limit only
raises the false positive rate, so the filter affects shuffle volume but never results.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MIN_BYTES, MAX_BYTES = 1 << 18, 128 << 20
# A hash's low bits select a word, and the six bits at each of these shifts select a bit within it.
_SHIFTS = (58, 52, 46, 40)


@dataclass(frozen=True)
class HashFilter:
    """A Bloom filter with about 2 false positives in 10,000 at one 64-bit word per member."""

    words: np.ndarray

    @staticmethod
    def of(members: np.ndarray) -> "HashFilter":
        """Build a filter from an in-memory array of hashes."""
        words = np.zeros(_n_words(len(members), MAX_BYTES), np.uint64)
        for shift in _SHIFTS:
            np.bitwise_or.at(
                words, members & len(words) - 1, 1 << (members >> shift & 63)
            )
        return HashFilter(words)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of possible members. ``hashes`` must be uniformly distributed uint64."""
        words = self.words.take(hashes.view(np.int64) & len(self.words) - 1)
        indices = np.flatnonzero((words >> (hashes >> _SHIFTS[0]) & 1).astype(bool))
        for shift in _SHIFTS[1:]:
            indices = indices[
                (words[indices] >> (hashes[indices] >> shift & 63) & 1).astype(bool)
            ]
        mask = np.zeros(len(hashes), bool)
        mask[indices] = True
        return mask


def build_filter(
    members: DataFrame, n_members: int, max_bytes: int = MAX_BYTES
) -> HashFilter:
    """Build a filter from the bigint column ``hash``, sized for about ``n_members`` values."""
    n_words = _n_words(n_members, max_bytes)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int((hash >>> {shift}) & 63))" for shift in _SHIFTS
    )
    nonzero_words = (
        members.groupBy(expr(f"int(hash & {n_words - 1}) AS word"))
        .agg(expr(f"bit_or({bitmask_expr}) AS bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return HashFilter(words.view(np.uint64))


def _n_words(n_members: int, max_bytes: int) -> int:
    """Return a power-of-two word count: one to two per member, subject to the size limits."""
    return 1 << (min(max(MIN_BYTES, 16 * n_members), max_bytes) // 8).bit_length() - 1
