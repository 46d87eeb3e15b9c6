"""MinHash LSH bucketing of passages, and similarity search within a bucket.

A bucket member is a run of passages from one document, acting as either a query or a candidate
source. Upper bounds on the similarity prune most comparisons without false negatives.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from leadlight.llm.arrays import (
    flatten_bytes,
    flatten_list,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    run_start_mask,
)
from leadlight.llm.compact_windows import MAX_DRIFT, similar_passages


def iter_bucket_runs(
    first: np.ndarray,
    end: np.ndarray,
    function: np.ndarray,
    excluded: tuple[np.ndarray, np.ndarray],
    n_functions: int,
    band_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each combination of `band_size` hash functions, yield runs covered by a window of each.

    Yields the runs' window indices (one row per function), start positions and end positions.
    Passages in the `excluded` ranges, given as (starts, ends), are omitted from all runs.
    """
    layer = np.append(function, np.full(len(excluded[0]), n_functions))
    first = np.append(first, excluded[0])
    end = np.append(end, excluded[1])
    endpoints = np.unique(np.append(first, end))
    start_idx = np.searchsorted(endpoints, first)
    n_segments = np.searchsorted(endpoints, end) - start_idx
    window_idx = np.repeat(np.arange(len(n_segments)), n_segments)
    coverage = np.full((n_functions + 1, len(endpoints)), -1)
    coverage[layer[window_idx], concat_ranges(start_idx, n_segments)] = window_idx
    coverage = np.where(coverage[-1] < 0, coverage[:-1], -1)
    for band in combinations(coverage, band_size):
        run_starts = np.flatnonzero(run_start_mask(*band))
        windows = np.array(band)[:, run_starts]
        covered = np.flatnonzero((windows >= 0).all(0))
        yield windows[:, covered], endpoints[run_starts[covered]], endpoints[
            run_starts[covered + 1]
        ]


class BucketTiles:
    """Similarity search over bucket tiles, each a list of members sorted by document id.

    A member has `doc_id`, `seeks` (true for queries), its `first` passage, the `roots` of its
    min-hashes relative to `first`, and its `tokens` with a `MAX_DRIFT` margin on each side.
    """

    def __init__(self, tiles: pa.ListArray, length: int, threshold: float):
        self._length, self._threshold = length, threshold
        members, self._offsets = flatten_list(tiles)
        *scalars, roots, tokens = members.flatten()
        self._id, self._seeks, self._first = (
            c.to_numpy(zero_copy_only=False) for c in scalars
        )
        self._roots = roots.flatten().to_numpy().reshape(len(members), -1)
        data, bounds = flatten_bytes(tokens)
        self._tokens = data.view(np.uint32)
        self._bounds = bounds // 4
        self._tile = parent_row_indices(self._offsets)
        self._offered, self._repeats = self._index_tokens()

    def matches(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield (doc_id, source_id, first, end) for each passage run matching an earlier source."""
        for query, passages in self._hopeful_passages():
            for source_id, is_similar in self._compare(query, passages):
                edges = np.flatnonzero(np.diff(is_similar, prepend=False, append=False))
                for first, end in (self._first[query] + edges).reshape(-1, 2):
                    yield self._id[query], source_id, first, end

    def _index_tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Flag tokens found in an earlier source in the tile, and count duplicates per member.

        Margins belong to no passage, so their duplicates are not counted. At either end of a text
        they are all zeros, which would loosen the bounds for every common header and footer.
        """
        member = parent_row_indices(self._bounds)
        in_passage = np.zeros(len(member), bool)
        sizes = np.diff(self._bounds) - 2 * MAX_DRIFT
        in_passage[concat_ranges(self._bounds[:-1] + MAX_DRIFT, sizes)] = True
        keys = self._tile[member] << 32 | self._tokens
        order = np.argsort(keys, kind="stable")
        keys, member = keys[order], member[order]
        is_run_start = run_start_mask(keys)
        doc_ids = self._id[member]
        source_ids = np.where(self._seeks[member], np.iinfo(np.int64).max, doc_ids)
        min_source_ids = np.minimum.reduceat(source_ids, np.flatnonzero(is_run_start))
        seen_earlier = np.empty(len(order), bool)
        seen_earlier[order] = min_source_ids[np.cumsum(is_run_start) - 1] < doc_ids
        keys = keys[in_passage[order]]
        member = member[in_passage[order]]
        return seen_earlier, np.bincount(
            member[~run_start_mask(keys, member)], minlength=len(self._id)
        )

    def _hopeful_passages(self) -> Iterator[tuple[int, np.ndarray]]:
        """Return each query's passages that share enough tokens with the union of earlier sources."""
        counts = (
            np.diff(self._bounds) - 2 * MAX_DRIFT - self._length + 1
        ) * self._seeks
        query = parent_row_indices(lengths_to_offsets(counts))
        passage = concat_ranges(0, counts)
        start = self._bounds[query] + MAX_DRIFT + passage
        end = start + self._length
        unseen_cumsum = lengths_to_offsets(~self._offered)
        max_repeats = np.maximum.reduceat(
            self._repeats * ~self._seeks, self._offsets[:-1]
        )
        repeats = self._repeats[query] + max_repeats[self._tile[query]]
        is_candidate = self._may_match(
            unseen_cumsum[end] - unseen_cumsum[start], repeats
        )
        is_candidate &= self._offered[start] & self._offered[end - 1]
        queries, starts = np.unique(query[is_candidate], return_index=True)
        return zip(queries, np.split(passage[is_candidate], starts[1:]))

    def _compare(
        self, query: int, passages: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Compare `passages` with earlier sources in id order, stopping once all are matched."""
        length = self._length
        bounds = self._bounds
        tile = self._tile[query]
        query_tokens = self._tokens[
            bounds[query] + MAX_DRIFT : bounds[query + 1] - MAX_DRIFT
        ]
        sources = np.arange(self._offsets[tile], query)
        sources = sources[~self._seeks[sources] & (self._id[sources] < self._id[query])]
        shifts = np.sort(self._roots[sources] - self._roots[query])
        source = np.repeat(sources, shifts.shape[1])
        shift = shifts.ravel()
        is_distinct = run_start_mask(source, shift)
        source = source[is_distinct, None]
        shift = shift[is_distinct, None]

        positions = (
            bounds[source] + shift + np.arange(len(query_tokens) + 2 * MAX_DRIFT)
        )
        source_tokens = self._tokens.take(positions, mode="clip")
        last = passages + length - 1
        is_candidate = positions[:, passages] >= bounds[source]
        is_candidate &= positions[:, last + 2 * MAX_DRIFT] < bounds[source + 1]
        lookup = np.sort(query_tokens)
        n_missing = np.cumsum(
            lookup.take(lookup.searchsorted(source_tokens), mode="clip")
            != source_tokens,
            1,
        )
        n_missing = (
            n_missing[:, last + MAX_DRIFT] - n_missing[:, passages + MAX_DRIFT - 1]
        )
        is_candidate &= self._may_match(
            n_missing, self._repeats[source] + self._repeats[query]
        )
        row, column = np.nonzero(is_candidate)
        drift_windows = sliding_window_view(source_tokens, 2 * MAX_DRIFT + 1, axis=1)
        for edge in (passages[column], last[column]):
            is_candidate[row, column] &= (
                drift_windows[row, edge] == query_tokens[edge, None]
            ).any(1)

        unmatched = np.ones(len(passages), bool)
        for row in np.flatnonzero(is_candidate.any(1)):
            pending = passages[is_candidate[row] & unmatched]
            if len(pending):
                is_similar = np.zeros(len(query_tokens) - length + 1, bool)
                is_similar[pending] = similar_passages(
                    query_tokens, source_tokens[row], length, self._threshold
                )[pending]
                yield self._id[source[row, 0]], is_similar
                unmatched &= ~is_similar[passages]
                if not unmatched.any():
                    return

    def _may_match(self, n_missing: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Check the Jaccard upper bound when `n_missing` tokens of one passage are not in the other.

        `repeats` is an upper bound on the duplicate tokens within each passage, summed over both.
        """
        min_union_size = np.maximum(self._length + n_missing - repeats, 1)
        return (self._length - n_missing) / min_union_size >= self._threshold
