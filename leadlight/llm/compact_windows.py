"""Compact windows: runs of passages in a text that share a min-hash (Peng et al., 2023).

In the Cartesian tree of a text's token hashes, every subtree has its minimum hash at the root.
All passages that lie in the subtree and contain the root therefore have that min-hash, and one
window represents them all. Only subtrees at least as wide as a passage are needed, which leaves
about two windows per passage length and hash function.

Here a token is a word shingle, and a passage is identified by the position of its first token.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from leadlight.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

# Maximum misalignment within a passage, in positions, allowed for inserted or deleted words.
MAX_DRIFT = 8
# Number of passages per batch of set comparisons.
COMPARISON_BATCH_SIZE = 1 << 14


class CompactWindows(NamedTuple):
    """Passage ranges [`first`, `end`) with their min-hash at `root`; `tied` if it recurs later."""

    root: np.ndarray
    first: np.ndarray
    end: np.ndarray
    tied: np.ndarray


class PassageMatches(NamedTuple):
    """Passage ranges [`first`, `end`) that match the text `source` at a relative offset `shift`."""

    source: np.ndarray
    shift: np.ndarray
    first: np.ndarray
    end: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> CompactWindows:
    """Build the compact windows for all passages of `length` tokens in concatenated texts.

    All trees are built together, top-down, one level at a time. A subtree is split at all of its
    tied minima at once, which keeps the trees of repetitive texts shallow.
    """
    left, right = offsets[:-1], offsets[1:]
    levels = []
    while not levels or len(left):
        fits_passage = right - left >= length
        left = left[fits_passage]
        right = right[fits_passage]
        sizes = right - left
        bounds = lengths_to_offsets(sizes)
        positions = concat_ranges(left, sizes)
        values = hashes[positions]
        min_idx = np.flatnonzero(
            values == np.repeat(np.minimum.reduceat(values, bounds[:-1]), sizes)
        )
        roots = positions[min_idx]
        subtree = np.searchsorted(bounds, min_idx, "right") - 1

        is_start = run_start_mask(subtree) | (np.diff(roots, prepend=0) > length)
        root = roots[is_start]
        last_root = roots[np.roll(is_start, -1)]
        subtree = subtree[is_start]
        first = np.maximum(left[subtree], root - length + 1)
        end = np.minimum(last_root, right[subtree] - length) + 1
        levels.append((root, first, end, root != last_root))
        left = np.sort(np.append(left, roots + 1))
        right = np.sort(np.append(right, roots))
    return CompactWindows(*map(np.concatenate, zip(*levels)))


def find_candidate_runs(
    windows: PassageMatches,
    hash_idx: np.ndarray,
    is_original: np.ndarray,
    n_hashes: int,
    min_votes: int,
) -> PassageMatches:
    """Intersect the matched windows of all hash functions and return candidate runs to verify.

    A passage is a candidate for a source if at least `min_votes` hash functions agree on its
    position there. If all of its min-hashes recur, it is a candidate for all their sources, since
    it may duplicate a text that has the first occurrence of none of them. `is_original` marks
    windows that are their own source.
    """
    breakpoints = np.unique(np.append(windows.first, windows.end))
    first_segment = np.searchsorted(breakpoints, windows.first)
    segment_counts = np.searchsorted(breakpoints, windows.end) - first_segment
    window_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
    covering_window = np.full((n_hashes, len(breakpoints)), -1)
    covering_window[
        hash_idx[window_idx], concat_ranges(first_segment, segment_counts)
    ] = window_idx

    has_match, source, shift = (
        covering_window >= 0,
        windows.source[covering_window],
        windows.shift[covering_window],
    )
    votes = sum(
        has_match[i] & (source == source[i]) & (abs(shift - shift[i]) <= MAX_DRIFT)
        for i in range(n_hashes)
    )
    is_candidate = (
        has_match
        & ~is_original[covering_window]
        & ((votes >= min_votes) | has_match.all(0))
    )

    source, shift, segment = (
        source[is_candidate],
        shift[is_candidate],
        np.nonzero(is_candidate)[1],
    )
    order = np.lexsort((segment, shift, source))
    source, shift, segment = source[order], shift[order], segment[order]
    is_start = run_start_mask(source, shift) | (np.diff(segment, prepend=0) > 1)
    end = breakpoints[segment[np.roll(is_start, -1)] + 1]
    return PassageMatches(
        source[is_start], shift[is_start], breakpoints[segment[is_start]], end
    )


def similar_passages(
    tokens: np.ndarray, source: np.ndarray, length: int, threshold: float
) -> np.ndarray:
    """Return a mask of passages whose Jaccard similarity to the aligned source meets `threshold`.

    `source` holds the aligned tokens plus `MAX_DRIFT` more on each side. A passage must also begin
    and end with source tokens, so that no original words are removed along with a duplicate.
    """
    n_passages = len(tokens) - length + 1
    aligned = source[MAX_DRIFT:-MAX_DRIFT]
    cumulative_mismatches = lengths_to_offsets(tokens != aligned)
    is_similar = cumulative_mismatches[length:] == cumulative_mismatches[:n_passages]
    if cumulative_mismatches[-1] == 0:
        return is_similar
    in_source = (sliding_window_view(source, len(tokens)) == tokens).any(0)
    candidates = np.flatnonzero(
        ~is_similar & in_source[:n_passages] & in_source[length - 1 :]
    )
    for offset in range(0, len(candidates), COMPARISON_BATCH_SIZE):
        starts = candidates[offset : offset + COMPARISON_BATCH_SIZE]
        positions = starts[:, None] + np.arange(length)
        left = tokens[positions]
        right = aligned[positions]
        union_size = _count_distinct_per_row(np.hstack([left, right]))
        is_similar[starts] = (
            _count_distinct_per_row(left) + _count_distinct_per_row(right) - union_size
        ) / union_size >= threshold
    return is_similar


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)
