"""Suffix array construction and repeated substring detection over integer tokens."""

import numpy as np

from textmatrix.llm.arrays import find_runs


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, using prefix doubling.

    Each pass sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    n = len(tokens)
    order = np.argsort(tokens)
    rank = np.full(n + 1, -1)
    tied, keys, depth = np.arange(n), tokens[order], 1
    while len(tied):
        starts, lengths = find_runs(keys)
        rank[order[tied]] = np.repeat(tied[starts], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        suffixes = order[tied]
        keys = rank[suffixes] * (n + 1) + rank.take(suffixes + depth, mode="clip")
        key_order = np.argsort(keys)
        order[tied], keys, depth = suffixes[key_order], keys[key_order], 2 * depth
    return order


def ngram_page_counts(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """Count the distinct pages containing the ``length``-token n-gram starting at each position.

    Each page must end in a unique sentinel token. Suffixes that share ``length`` tokens are then
    adjacent in the suffix array, and matches never cross a page boundary.
    """
    order = suffix_array(tokens)
    match_indices = np.arange(1, len(order))
    for shift in range(length):
        matches_prev = (
            tokens[order[match_indices] + shift]
            == tokens[order[match_indices - 1] + shift]
        )
        match_indices = match_indices[matches_prev]

    repeated = np.union1d(match_indices - 1, match_indices)
    ngram_ids = np.cumsum(~np.isin(repeated, match_indices)) - 1
    positions = order[repeated]
    ngram_page_keys = np.unique(ngram_ids * len(tokens) + page_ids[positions])
    n_pages = np.ones(len(tokens), np.int64)
    n_pages[positions] = np.bincount(ngram_page_keys // len(tokens))[ngram_ids]
    return n_pages


def coverage_mask(start_mask: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the ``length``-token spans that begin wherever ``start_mask`` is true."""
    coverage = np.cumsum(start_mask)
    coverage[length:] -= coverage[:-length].copy()
    return coverage > 0
