"""Corpus-wide counts of the n-grams at every position of every text.

The counts are too large to broadcast, and a join with a row per token would be several times the
size of the corpus. Instead, texts are stored in blocks. Each block's distinct n-grams and local
counts are hash-partitioned into shards. Each shard sums them and returns the totals in request
order. However frequent an n-gram is, it takes only one entry per block.
"""

from collections.abc import Iterator
from enum import IntEnum
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlight.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    parent_row_indices,
    pack_varints,
    run_start_mask,
    slice_batches,
    unpack_varints,
)
from leadlight.llm.words import split_words

BLOCK_BYTES = 8 << 20
SHARD_TOKENS = 1 << 20
# Keys for n > 1 get this many more hash bits than are needed to index the corpus's tokens, so
# fewer than one in a million collide. Unigrams keep all 64 bits.
SPARE_BITS = 20
START, END = np.uint64(1), np.uint64(2)


class Fold(IntEnum):
    """A document's split: always counted, counted except during weight tuning, or only scored."""

    RETAINED = 0
    DELETED = 1
    HELD_OUT = 2


class TokenBlock:
    """Token hashes for a block of texts from one fold, each text terminated by `END`."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.doc_ids = row["doc_ids"][0].values
        self.fold = row["fold"][0].as_py()
        self.offsets = lengths_to_offsets(row["lengths"][0].values.to_numpy())
        vocabulary = flatten_bytes(row["vocabulary"])[0].view(np.uint64)
        self.tokens = vocabulary[unpack_varints(row["tokens"])[0]]

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one position within each text, using `fill_value` at text starts."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def keys(self, order: int, key_bits: int) -> Iterator[np.ndarray]:
        """Yield the key of the n-gram ending at each position, for n from 1 to `order`."""
        hashes = self.tokens
        yield hashes
        for _ in range(1, order):
            hashes = mix64(self.before(hashes, START) * GOLDEN_GAMMA + self.tokens)
            yield hashes >> (64 - key_bits)

    def counts(
        self, shard_counts: pa.Table, column: str, order: int, key_bits: int
    ) -> list[np.ndarray]:
        """Look up the corpus count of the n-gram ending at each position, for n from 1 to `order`."""
        shard_counts = shard_counts.sort_by("shard")
        counts_by_order = []
        for n, keys in enumerate(self.keys(order, key_bits), 1):
            totals = unpack_varints(shard_counts.filter(pc.field("n") == n)[column])[
                0
            ].view(np.int64)
            sort_idx = np.argsort(keys)
            counts_by_order.append(np.empty(len(keys), np.int64))
            counts_by_order[-1][sort_idx] = totals[
                np.cumsum(run_start_mask(keys[sort_idx])) - 1
            ]
        return counts_by_order


def build_token_blocks(texts: DataFrame) -> DataFrame:
    """Pack rows of `doc_id`, `text` and `fold` into numbered blocks. Materialize before use."""
    schema = (
        "fold long, n_tokens long, doc_ids array<long>, lengths array<long>, "
        "vocabulary binary, tokens binary"
    )
    return texts.mapInArrow(_pack_token_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def key_bits_for(tokens: int) -> int:
    """Return the n-gram key width in bits for a corpus with the given token count."""
    return min(64, max(tokens, SHARD_TOKENS).bit_length() + SPARE_BITS)


def count_ngrams(blocks: DataFrame, n: int, tokens: int) -> DataFrame:
    """Return corpus-wide counts of each block's n-grams of order `n`, by `block` and `shard`.

    `totals` counts all training text. `retained` excludes the deleted fold and is populated only
    for that fold's blocks. Summed over all rows, `types` and `retained_types` give the respective
    numbers of distinct n-grams.
    """
    key_bits = key_bits_for(tokens)
    n_shards = max(1, ceil(tokens / SHARD_TOKENS))

    def build_count_requests(batches: Batches) -> Batches:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            *_, keys = TokenBlock(row).keys(n, key_bits)
            keys, counts = np.unique(keys, return_counts=True)
            shard = (keys >> ((64 if n == 1 else key_bits) - 32)) * n_shards >> 32
            shard_starts = np.flatnonzero(run_start_mask(shard))
            deltas = np.diff(keys, prepend=np.uint64(0))
            deltas[shard_starts] = keys[shard_starts]
            offsets = np.append(shard_starts, len(keys))
            yield pa.record_batch(
                {
                    "block": pa.repeat(row["block"][0], len(shard_starts)),
                    "fold": pa.repeat(row["fold"][0], len(shard_starts)),
                    "n": np.full(len(shard_starts), n),
                    "shard": shard[shard_starts].view(np.int64),
                    "gaps": pack_varints(deltas, offsets),
                    "counts": pack_varints(counts, offsets),
                }
            )

    key_schema = "block long, fold long, n long, shard long"
    counts_schema = "totals binary, retained binary, types long, retained_types long"
    requests = blocks.mapInArrow(
        build_count_requests, f"{key_schema}, gaps binary, counts binary"
    )
    return requests.groupBy("shard").applyInArrow(
        _count_shard_ngrams, f"{key_schema}, {counts_schema}"
    )


def _pack_token_blocks(batches: Batches) -> Batches:
    fold_batches = (
        batch.filter(pc.field("fold") == fold.value)
        for batch in batches
        for fold in Fold
    )
    for batch in slice_batches(fold_batches, size=BLOCK_BYTES):
        hashes, lengths = [], []
        for sub_batch in slice_batches([batch]):
            words = split_words(sub_batch["text"])
            hashes.append(np.insert(words.hashes(), words.offsets[1:], END))
            lengths.append(np.diff(words.offsets) + 1)
        encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
        yield pa.record_batch(
            {
                "fold": [batch["fold"][0].as_py()],
                "n_tokens": [len(encoded)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": [np.concatenate(lengths)],
                "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
                "tokens": pack_varints(
                    encoded.indices.to_numpy(), np.array([0, len(encoded)])
                ),
            }
        )


def _count_shard_ngrams(questions: pa.Table) -> pa.Table:
    deltas, offsets = unpack_varints(questions["gaps"])
    row_idx = parent_row_indices(offsets)
    running_sum = np.cumsum(deltas)
    keys = running_sum - (running_sum - deltas)[offsets[:-1]][row_idx]
    ngram_idx = pa.array(keys).dictionary_encode().indices.to_numpy()
    counts = unpack_varints(questions["counts"])[0]
    folds = questions["fold"].to_numpy()
    totals = np.bincount(ngram_idx, counts * (folds != Fold.HELD_OUT)[row_idx])
    retained = np.bincount(ngram_idx, counts * (folds == Fold.RETAINED)[row_idx])

    in_deleted_fold = folds == Fold.DELETED
    deleted_offsets = lengths_to_offsets(np.diff(offsets) * in_deleted_fold)
    is_first_row = np.arange(len(folds)) == 0
    return pa.table(
        {
            **{name: questions[name] for name in ("block", "fold", "n", "shard")},
            "totals": pack_varints(totals[ngram_idx], offsets),
            "retained": pack_varints(
                retained[ngram_idx[in_deleted_fold[row_idx]]], deleted_offsets
            ),
            "types": is_first_row * np.count_nonzero(totals),
            "retained_types": is_first_row * np.count_nonzero(retained),
        }
    )
