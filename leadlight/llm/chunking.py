"""Content-defined chunking of texts, and re-tokenization at chunk boundaries."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from leadlight.llm.arrays import (
    to_binary_array,
    extract_spans,
    flatten_bytes,
    concat_binary_rows,
    mix64,
)
from leadlight.llm.tokenizer import ID_BYTES
from leadlight.llm.words import is_space

# Rolling hash window size, which is also the minimum distance between content-defined cuts.
WINDOW_BYTES = 32
# Gear hash lookup table: one pseudorandom number per byte value.
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


class Chunks(NamedTuple):
    """Chunked texts. Chunk `i` is `data[cuts[i]:cuts[i + 1]]`; `cuts` includes the text `bounds`."""

    data: np.ndarray
    bounds: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, mean_bytes: int) -> "Chunks":
        """Split texts at UTF-8 character boundaries where the rolling gear hash is small enough.

        Cut points depend on content, so a passage is split the same way regardless of its offset.
        """
        data, bounds = flatten_bytes(texts)
        rolling_hash, window_size = _GEAR_TABLE[data], 1
        while window_size < WINDOW_BYTES:
            rolling_hash[window_size:] += rolling_hash[:-window_size] << window_size
            window_size *= 2
        cuts = np.flatnonzero(rolling_hash[:-1] <= 0xFFFFFFFF // mean_bytes) + 1
        cuts = cuts[data[cuts] & 0xC0 != 0x80]
        cuts = cuts[
            cuts - bounds[np.searchsorted(bounds, cuts, "right") - 1] >= WINDOW_BYTES
        ]
        return cls(
            data,
            bounds,
            np.union1d(cuts[np.diff(cuts, prepend=0) >= WINDOW_BYTES], bounds),
        )

    @property
    def offsets(self) -> np.ndarray:
        """Offsets that group the chunks by text."""
        return np.searchsorted(self.cuts, self.bounds)

    def contents(self) -> pa.BinaryArray:
        """Return the bytes of each chunk."""
        return to_binary_array(self.data, self.cuts)

    def digests(self) -> pa.BinaryArray:
        """Return a 128-bit hash of each chunk."""
        contents = self.contents().to_numpy(zero_copy_only=False)
        return pa.array(map(xxhash.xxh3_128_digest, contents), pa.binary())


def merge_chunk_ids(
    chunks: Chunks, chunk_ids: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.BinaryArray:
    """Merge per-chunk token ids into one sequence per text.

    A cut may fall inside a word, so a window of whole words around it is re-encoded. The result
    replaces the chunks' ids only if it matches them exactly at both ends. Otherwise the window
    doubles and merges with any it overlaps, covering the whole text in the worst case.
    """
    data, bounds, cuts = chunks
    id_bytes, id_bounds = flatten_bytes(chunk_ids)
    inner_cut_idx = np.flatnonzero(~np.isin(cuts, bounds))
    text_idx = np.searchsorted(bounds, cuts[inner_cut_idx]) - 1
    space_mask = is_space(data)
    word_ends = np.concatenate(
        [[0], np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1, [len(data)]]
    )
    next_end = np.searchsorted(word_ends, cuts[inner_cut_idx], "right")

    margin = np.ones(len(inner_cut_idx), np.int64)
    while True:
        starts = np.maximum(
            word_ends.take(next_end - 1 - margin, mode="clip"), bounds[text_idx]
        )
        ends = np.minimum(
            word_ends.take(next_end + margin, mode="clip"), bounds[text_idx + 1]
        )
        starts = np.minimum.accumulate(starts[::-1])[::-1]
        ends = np.maximum.accumulate(ends)
        is_start = starts >= np.append(0, ends)[:-1]
        is_end = np.roll(is_start, -1)
        starts = starts[is_start]
        first_cut = inner_cut_idx[is_start]
        last_cut = inner_cut_idx[is_end]
        ends = ends[is_end]

        window_ids = encode(extract_spans(data, starts, ends))
        tail_ids = encode(extract_spans(data, starts, cuts[first_cut]))
        head_ids = encode(extract_spans(data, cuts[last_cut], ends))
        stale_starts = np.maximum(
            id_bounds[first_cut] - _byte_lengths(tail_ids), id_bounds[first_cut - 1]
        )
        stale_ends = np.minimum(
            id_bounds[last_cut] + _byte_lengths(head_ids), id_bounds[last_cut + 1]
        )
        is_consistent = (
            _equal(
                tail_ids, extract_spans(id_bytes, stale_starts, id_bounds[first_cut])
            )
            & _equal(head_ids, extract_spans(id_bytes, id_bounds[last_cut], stale_ends))
            & (
                np.isin(starts, bounds)
                | (_boundary_ids(window_ids)[0] == _boundary_ids(tail_ids)[0])
            )
            & (
                np.isin(ends, bounds)
                | (_boundary_ids(window_ids)[1] == _boundary_ids(head_ids)[1])
            )
            & (stale_starts >= np.append(0, stale_ends)[:-1])
        )
        if is_consistent.all():
            break
        margin[~is_consistent[np.cumsum(is_start) - 1]] *= 2

    # Interleave the re-encoded windows with spans of reused ids, which also end at text boundaries.
    text_id_bounds = id_bounds[chunks.offsets]
    reused_starts = np.append(text_id_bounds[:-1], stale_ends)
    reused_ends = np.append(text_id_bounds[1:], stale_starts)
    reused_ids = extract_spans(id_bytes, np.sort(reused_starts), np.sort(reused_ends))
    window_text_idx = text_idx[is_start]
    window_idx = np.arange(len(window_ids))
    order = np.insert(
        np.arange(len(reused_ids)),
        window_text_idx + window_idx + 1,
        len(reused_ids) + window_idx,
    )
    bound_idx = np.arange(len(bounds))
    offsets = bound_idx + 2 * np.searchsorted(window_text_idx, bound_idx)
    return concat_binary_rows(
        pa.concat_arrays([reused_ids, window_ids]).take(order), offsets
    )


def _byte_lengths(ids: pa.Array) -> np.ndarray:
    return pc.binary_length(ids).to_numpy()


def _equal(left: pa.Array, right: pa.Array) -> np.ndarray:
    return pc.equal(left, right).to_numpy(zero_copy_only=False)


def _boundary_ids(ids: pa.Array) -> np.ndarray:
    """Return the first and last token id of each row, or -1 for an empty row."""
    data, bounds = flatten_bytes(ids)
    flat_ids = np.append(data.view("<u4").astype(np.int64), -1)
    offsets = bounds // ID_BYTES
    return np.where(
        np.diff(offsets) > 0, flat_ids[np.stack([offsets[:-1], offsets[1:] - 1])], -1
    )
