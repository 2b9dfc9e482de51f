"""Task-local MinHash banding and exact Jaccard similarity over the character shingles of lines."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textmatrix.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_rows,
    mix64,
    lengths_to_offsets,
    segment_ids,
    find_runs,
    slice_by_text_bytes,
)
from textmatrix.llm.words import code_points

# Bytes of text to shingle at a time, small enough to keep the arrays in the CPU cache.
SHINGLE_CHUNK_BYTES = 1 << 16
_EMPTY_BIN = np.uint32(2**32 - 1)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for lines whose shingle sets have a Jaccard similarity of at least ``threshold``.

    With the defaults, a pair shares a band with probability 99.8% at the threshold and 99.99% at a
    similarity of 0.85. A line shorter than ``shingle_chars`` is a single shingle.
    """

    shingle_chars: int = 5
    bands: int = 20
    band_rows: int = 6
    threshold: float = 0.8

    def __post_init__(self):
        if (
            min(self.shingle_chars, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    def characters(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the lines' ``code_points``, padding short lines to one shingle with line feeds."""
        return code_points(pc.utf8_rpad(lines, self.shingle_chars, "\n"))

    def shingle_hashes(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hash at each position in ``characters``, and the length of each line.

        The last few shingles of a line cross into the next line.
        """
        characters, lengths = self.characters(lines)
        n = len(characters) - self.shingle_chars + 1
        hashes = characters[:n].astype(np.uint64)
        for shift in range(1, self.shingle_chars):
            hashes *= GOLDEN_RATIO_64
            hashes += characters[shift : shift + n]
        return mix64(hashes), lengths

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """Return ``keys[line, band]``, a hash of the band index and its slice of the signature."""
        chunks = [
            self._minima(lines[rows])
            for rows in slice_by_text_bytes(lines, SHINGLE_CHUNK_BYTES)
        ]
        rows = _densify(np.concatenate(chunks)).reshape(-1, self.band_rows)
        return hash_rows([np.arange(len(rows)) % self.bands, *rows.T]).reshape(
            -1, self.bands
        )

    def similar_groups(
        self, lines: pa.Array, groups: np.ndarray, bucket_sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield edges that connect the ``groups`` of each bucket's similar lines, by exact Jaccard.

        Each bucket's lines must be contiguous. Every line is first compared with the first line of
        its bucket, which resolves buckets of two lines or of near-duplicates only. The remaining
        buckets need a pairwise search.
        """
        bucket_ids = segment_ids(bucket_sizes)
        bucket_offsets = lengths_to_offsets(bucket_sizes)
        line_ids, posting_sizes = self._holders(lines, bucket_ids)
        set_sizes = np.bincount(line_ids)
        starts = lengths_to_offsets(posting_sizes)
        pivots = bucket_offsets[bucket_ids]
        min_line_ids = line_ids[starts[:-1]]
        overlap = np.bincount(
            line_ids, np.repeat(min_line_ids == pivots[min_line_ids], posting_sizes)
        )
        is_similar = (
            overlap / (set_sizes + set_sizes[pivots] - overlap) >= self.threshold
        )
        yield groups[pivots[is_similar]], groups[is_similar]

        groups = np.where(is_similar, groups[pivots], groups)
        shingle_offsets = lengths_to_offsets(np.bincount(bucket_ids[min_line_ids]))
        for bucket_id in np.unique(
            bucket_ids[(groups != groups[pivots]) & (bucket_sizes[bucket_ids] > 2)]
        ):
            rows, (low, high) = (
                slice(*bucket_offsets[bucket_id:][:2]),
                shingle_offsets[bucket_id:][:2],
            )
            bitsets = _shared_shingle_bitsets(
                line_ids[starts[low] : starts[high]] - rows.start,
                posting_sizes[low:high],
            )
            yield from self._search(bitsets[1:], set_sizes[rows][1:], groups[rows][1:])

    def _search(
        self, bitsets: np.ndarray, set_sizes: np.ndarray, groups: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compare each line with later lines in other groups, processing the largest group last."""
        _, group_index, group_sizes = np.unique(
            groups, return_inverse=True, return_counts=True
        )
        order = np.argsort(group_sizes[group_index], kind="stable")
        bitsets = bitsets[order]
        set_sizes = set_sizes[order]
        groups = groups[order]
        for i in range(len(groups) - 1):
            candidates = i + (groups[i:] != groups[i]).nonzero()[0]
            if not len(candidates):
                return
            overlap = np.bitwise_count(
                bitsets.take(candidates, axis=0) & bitsets[i]
            ).sum(1, np.int64)
            matches = candidates[
                overlap / (set_sizes[i] + set_sizes[candidates] - overlap)
                >= self.threshold
            ]
            if len(matches):
                yield np.full(len(matches), groups[i]), groups[matches]
                groups[np.isin(groups, groups[matches], kind="sort")] = groups[i]

    def _minima(self, lines: pa.Array) -> np.ndarray:
        """Assign each shingle to a bin and return the minimum per bin (one-permutation hashing)."""
        hashes, lengths = self.shingle_hashes(lines)
        n_bins = self.bands * self.band_rows
        n = len(hashes)
        values = hashes.astype(np.uint32) >> np.uint32(1)
        cross_line_starts = lengths_to_offsets(lengths)[1:-1, None] - np.arange(
            1, self.shingle_chars
        )
        values[cross_line_starts] = _EMPTY_BIN
        flat_index = (
            (hashes >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)
        ).view(np.int64)
        flat_index += np.repeat(np.arange(len(lengths)) * n_bins, lengths)[:n]
        minima = np.full(len(lengths) * n_bins, _EMPTY_BIN)
        np.minimum.at(minima, flat_index, values)
        return minima.reshape(-1, n_bins)

    def _holders(
        self, lines: pa.Array, bucket_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build a posting list of sorted line ids for each (bucket, shingle) pair.

        Returns the concatenated lists, in bucket order, and the size of each list.
        """
        characters, lengths = self.characters(lines)
        line_ids = segment_ids(lengths)
        n = len(characters) - self.shingle_chars + 1
        # Pack bucket, shingle and line losslessly into a mixed-radix integer. Codes are replaced by
        # their dense ranks whenever the next digit would overflow.
        digits = [
            (characters[k:], int(characters.max()) + 1)
            for k in range(self.shingle_chars)
        ]
        codes = bucket_ids[line_ids[:n]]
        limit = int(bucket_ids[-1]) + 1
        line_bits = len(lines).bit_length()
        for digit, radix in [*digits, (line_ids, 1 << line_bits)]:
            if limit * radix >= 2**63:
                codes = np.unique(codes, return_inverse=True)[1]
                limit = n
            codes *= radix
            codes += digit[:n]
            limit *= radix
        codes = np.sort(codes[line_ids[:n] == line_ids[-n:]])
        codes = codes[np.append(True, codes[1:] != codes[:-1])]
        return codes & (1 << line_bits) - 1, find_runs(codes >> line_bits)[1]


def _shared_shingle_bitsets(
    line_ids: np.ndarray, posting_sizes: np.ndarray
) -> np.ndarray:
    """Return one bitset per line, marking the shingles it shares with at least one other line."""
    bit_ids = segment_ids(posting_sizes[posting_sizes > 1])
    row_ids = line_ids[np.repeat(posting_sizes > 1, posting_sizes)]
    bitsets = np.zeros(
        (line_ids.max() + 1, bit_ids.max(initial=0) // 64 + 1), np.uint64
    )
    flat_index = row_ids * bitsets.shape[1] + (bit_ids >> 6)
    np.add.at(
        bitsets.ravel(), flat_index, np.uint64(1) << (bit_ids & 63).view(np.uint64)
    )
    return bitsets


def _densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its own pseudorandom probe sequence.

    Two lines then match in any bin with probability equal to their Jaccard similarity
    (Shrivastava, 2017).
    """
    n_bins = minima.shape[1]
    probe_order = np.argsort(
        mix64(np.arange(n_bins * n_bins)).reshape(n_bins, n_bins), axis=0
    )
    flat_minima = minima.ravel()
    signatures = minima.copy()
    line_ids, empty_bins = np.nonzero(minima == _EMPTY_BIN)
    for source_bins in probe_order:
        signatures[line_ids, empty_bins] = fill_values = flat_minima[
            line_ids * n_bins + source_bins[empty_bins]
        ]
        line_ids = line_ids[fill_values == _EMPTY_BIN]
        empty_bins = empty_bins[fill_values == _EMPTY_BIN]
    return signatures
