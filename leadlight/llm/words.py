"""Tokenize batches of texts into words and word shingles, as byte spans and 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from leadlight.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordSpans(NamedTuple):
    """Word `i` is `data[starts[i]:ends[i]]`, and `offsets` groups the words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word after ASCII lowercasing."""
        return hash_spans(to_ascii_lowercase(self.data), self.starts, self.ends)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and tab through carriage return."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


def to_ascii_lowercase(data: np.ndarray) -> np.ndarray:
    """Lowercase A to Z and leave all other bytes unchanged."""
    return data | ((data - ord("A") < 26).view(np.uint8) << 5)


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace."""
    data, text_offsets = flatten_bytes(texts)
    return mask_to_word_spans(~is_space(data), data, text_offsets)


def mask_to_word_spans(
    in_word: np.ndarray, data: np.ndarray, text_offsets: np.ndarray
) -> WordSpans:
    """Convert runs in the `in_word` mask to word spans that never cross a text boundary."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans of any length, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return (
            uint64_view[positions] & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )

    lengths = ends - starts
    hashes = (
        mix64(read_chunks(starts, lengths)) + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, tail_chunk_counts)
    offsets = 8 * concat_ranges(1, tail_chunk_counts)
    tail_hashes = mix64(
        read_chunks(starts[span_idx] + offsets, lengths[span_idx] - offsets)
        + mix64(offsets.view("u8"))
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_chunk_counts)[:-1]
    )
    return hashes


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of `width` hashes."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles, and the offsets that group them by text."""
    words = split_words(texts)
    counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
    hashes = hash_windows(words.hashes(), width)
    return hashes[concat_ranges(words.offsets[:-1], counts)], lengths_to_offsets(counts)
