"""Packing of tokenized documents into fixed-length training sequences."""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlight.llm.arrays import (
    Batches,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from leadlight.llm.packing_plan import PackingPattern, plan_sequences
from leadlight.llm.staging import select_text_columns
from leadlight.llm.tokenizer import ID_BYTES, TaskTokenizer, broadcast_tokenizer
from leadlight.operators.skew import with_window_measures, position
from leadlight.runtime import materialize, create_small_dataframe

_SLOTS_SCHEMA = "length long, first_rank long, pieces long, each long, first_sequence long, offset long"


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split documents longer than `capacity` into pieces.

    Each piece has `doc_id`, a zero-based `piece` index, its token offset as `start`, its `length`,
    and its `ids` as little-endian unsigned 32-bit integers. The first piece of a long document
    holds the remainder and all others are full. A null or empty text yields only `end_id`.
    Duplicate rows and rows with a null `doc_id` are processed normally; other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_partition(batches: Batches) -> Batches:
        tokenizer = TaskTokenizer(tokenizer_broadcast.value)
        for batch in slice_batches(batches):
            data, bounds = flatten_bytes(tokenizer.encode(batch["text"]))
            ids = np.insert(data.view("<u4"), bounds[1:] // ID_BYTES, end_id)
            token_counts = np.diff(bounds) // ID_BYTES + 1
            piece_counts = -(-token_counts // capacity)
            text_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            end = (
                token_counts[text_idx]
                - (piece_counts[text_idx] - 1 - piece_idx) * capacity
            )
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_array(ids, lengths_to_offsets(length)),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_text_columns(documents).mapInArrow(tokenize_partition, schema)


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add or replace each piece's `sequence_id` and `offset` in that sequence, contiguous from 0.

    Only the length histogram is collected to the driver, and the packing plan, a few rows per
    length, is broadcast. Pieces are assigned to slots by their rank within each length, ordered by
    `doc_id` and `piece`, so the result doesn't depend on partitioning.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    patterns = plan_sequences(histogram, capacity)
    slots = create_small_dataframe(
        materialized.sparkSession,
        _generate_slots(patterns),
        StructType.fromDDL(_SLOTS_SCHEMA),
    )

    nested = materialized.select(
        "length", "doc_id", "piece", F.struct("*").alias("row")
    )
    ranked = with_window_measures(
        nested, ["length"], ["doc_id", "piece"], rank=position()
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter((relative_rank >= 0) & (relative_rank < F.col("pieces")))
        .select(
            "row.*",
            F.expr("first_sequence + (rank - first_rank) DIV each").alias(
                "sequence_id"
            ),
            (F.col("offset") + relative_rank % F.col("each") * F.col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return the concatenated `ids` and the pieces' `doc_ids` and `offsets` per `sequence_id`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select("sequence_id", ids, "parts.doc_id", "parts.offset").toDF(
        "sequence_id", "ids", "doc_ids", "offsets"
    )


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per run of equal lengths in a pattern, with the rank range assigned to it."""
    assigned_counts, first_sequence = Counter(), 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, run in groupby(sorted(lengths, reverse=True)):
            run_size = len(list(run))
            yield length, assigned_counts[
                length
            ] + 1, run_size * n_sequences, run_size, first_sequence, offset
            assigned_counts[length] += run_size * n_sequences
            offset += run_size * length
        first_sequence += n_sequences
