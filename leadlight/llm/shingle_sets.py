"""Word shingle sets and their prefixes under several global orderings, for prefix filtering."""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlight.llm.arrays import (
    Batches,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_batches,
)
from leadlight.llm.words import hash_windows, split_words

# Words are counted in 2**CELL_BITS hash buckets, regardless of corpus size. Collisions make the
# rarest-first ordering less precise but never affect correctness.
CELL_BITS = 20
# Length of a set's parity signature, in 64-bit words.
SIGNATURE_WORDS = 8


@dataclass(frozen=True)
class ShingleSets:
    """Converts texts to sets of 63-bit tokens, one per distinct shingle of `width` words.

    A token's high bits encode the frequency of its words and the rest are a hash. Sorting tokens
    therefore gives a global ordering with rare shingles first and boilerplate last.
    """

    width: int
    threshold: Fraction
    word_levels: Broadcast

    @classmethod
    def fit(cls, texts: DataFrame, width: int, threshold: Fraction) -> "ShingleSets":
        """Count words across all texts and broadcast a one-byte log2 count per hash bucket."""
        log_counts = (
            texts.select("text")
            .mapInArrow(_count_words, "cell int, words long")
            .groupBy("cell")
            .agg(F.log2(F.sum("words")).cast("byte").alias("level"))
            .toArrow()
        )
        lookup = np.zeros(1 << CELL_BITS, np.uint8)
        lookup[log_counts["cell"].to_numpy()] = log_counts["level"].to_numpy()
        return cls(width, threshold, texts.sparkSession.sparkContext.broadcast(lookup))

    def profiles(self, texts: DataFrame) -> DataFrame:
        """Return each shingle set's `size`, `digest`, rarest-first `prefix` and parity `signature`.

        Each token flips one bit of the signature, so the Hamming distance between two signatures
        is a lower bound on the size of their sets' symmetric difference.
        """

        def compute_profiles(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                sets = self._sets(batch["text"])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "size": [len(tokens) for tokens in sets],
                        "digest": [xxhash.xxh3_128_digest(tokens) for tokens in sets],
                        "prefix": _to_int64_list_array(
                            [self._prefix(tokens) for tokens in sets]
                        ),
                        "signature": _to_int64_list_array(
                            [_compute_signature(tokens) for tokens in sets]
                        ),
                    }
                )

        schema = "doc_id long, size long, digest binary, prefix array<long>, signature array<long>"
        return texts.mapInArrow(compute_profiles, schema)

    def with_prefixes(self, texts: DataFrame, n_orders: int) -> DataFrame:
        """Add `size`, and `prefixes` for the rarest-first and `n_orders - 1` random orderings."""

        def add_prefixes(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                sets = self._sets(batch["text"])
                prefixes = [
                    self._prefix(tokens, order)
                    for tokens in sets
                    for order in range(n_orders)
                ]
                nested = to_list_array(
                    _to_int64_list_array(prefixes), np.arange(len(sets) + 1) * n_orders
                )
                sizes = pa.array([len(tokens) for tokens in sets])
                yield batch.append_column("size", sizes).append_column(
                    "prefixes", nested
                )

        schema = "doc_id long, text string, size long, prefixes array<array<long>>"
        return texts.mapInArrow(add_prefixes, schema)

    def overlaps(self, pairs: DataFrame) -> DataFrame:
        """Count shingles in the intersection (`common`) and union (`united`) of each text pair."""

        def count_overlaps(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "left_text"):
                set_pairs = list(
                    zip(self._sets(batch["left_text"]), self._sets(batch["right_text"]))
                )
                n_common = np.array(
                    [
                        len(np.intersect1d(*pair, assume_unique=True))
                        for pair in set_pairs
                    ]
                )
                n_union = (
                    np.array([len(left) + len(right) for left, right in set_pairs])
                    - n_common
                )
                ids = {name: batch[name] for name in ("left_id", "right_id")}
                yield pa.record_batch({**ids, "common": n_common, "united": n_union})

        return pairs.mapInArrow(
            count_overlaps, "left_id long, right_id long, common long, united long"
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct tokens in ascending order.

        A non-blank text with fewer than `width` words produces a single shingle.
        """
        words = split_words(texts)
        lengths = np.diff(words.offsets)
        offsets = lengths_to_offsets(np.maximum(lengths, self.width))
        hashes = np.zeros(offsets[-1], np.uint64)
        hashes[concat_ranges(offsets[:-1], lengths)] = words.hashes()

        tokens = hash_windows(hashes, self.width) >> 8
        log_counts = self.word_levels.value[_cells(hashes)].astype(np.uint32)
        windows = np.stack(
            [log_counts[shift : shift + len(tokens)] for shift in range(self.width)]
        )
        frequency_scores = (
            2 * windows.min(0) + 2 * windows.sum(0, np.uint32) // self.width
        )
        tokens |= np.minimum(frequency_scores, 127).astype(np.uint64) << 56

        counts = np.maximum(lengths - self.width + 1, lengths > 0)
        sorted_rows = (
            np.sort(tokens[start : start + count])
            for start, count in zip(offsets, counts)
        )
        return [row[run_start_mask(row)] for row in sorted_rows]

    def _prefix(self, tokens: np.ndarray, order: int = 0) -> np.ndarray:
        """Return the shortest prefix under `order` that must share a token with any similar set."""
        length = len(tokens) - ceil(self.threshold * len(tokens)) + 1
        return (np.sort(mix64(tokens + order)) if order else tokens)[:length]


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - CELL_BITS)).view(np.int64)


def _count_words(batches: Batches) -> Batches:
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for batch in slice_batches(batches):
        np.add.at(counts, _cells(split_words(batch["text"]).hashes()), 1)
    buckets = np.flatnonzero(counts)
    yield pa.record_batch({"cell": buckets.astype(np.int32), "words": counts[buckets]})


def _compute_signature(tokens: np.ndarray) -> np.ndarray:
    n_bits = 64 * SIGNATURE_WORDS
    return np.packbits(
        np.bincount(tokens.view(np.int64) % n_bits, minlength=n_bits) & 1
    ).view("u8")


def _to_int64_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(rows).view(np.int64), lengths_to_offsets([len(r) for r in rows])
    )
