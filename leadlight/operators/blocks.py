"""Process rows as NumPy matrices on executors for dense model fitting and scoring."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlight.runtime import cached

# Keep blocks small enough for their working arrays to fit in the CPU cache.
ROWS_PER_BLOCK = 2_500
MAX_ROWS_PER_TASK = 500_000
# Spark sends thousands of rows to Python per batch. With one block per row, a task would load most
# of its partition at once, so each block is cached as consecutive chunks of this size.
BYTES_PER_CHUNK = 512
# Approximate limit on the number of partial sums received by any task or by the driver.
FAN_IN = 64
# Partial sums are shuffled in segments of this many elements and collected only once few remain.
CELLS_PER_PIECE = 1 << 17
MAX_COLLECTED_CELLS = 1 << 22


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists of doubles to matrix rows, mapping null to NaN."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def with_computed_columns(
    rows: DataFrame,
    numbers: str,
    compute: Callable[[np.ndarray], Sequence[np.ndarray]],
    added_schema: StructType,
) -> DataFrame:
    """Replace the array column `numbers` with the output of `compute`, typed by `added_schema`."""

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_by_row_count(batches, ROWS_PER_BLOCK):
            passthrough = batch.drop_columns(numbers)
            columns = [
                *passthrough.columns,
                *map(pa.array, compute(as_matrix(batch[numbers]))),
            ]
            yield pa.record_batch(
                columns, [*passthrough.schema.names, *added_schema.names]
            )

    return rows.mapInArrow(
        compute_batches, StructType([*rows.drop(numbers).schema, *added_schema])
    )


@dataclass(frozen=True)
class CachedBlocks:
    """A cached `table` of serialized blocks, holding `row_count` rows in `tasks` partitions."""

    table: DataFrame
    row_count: int
    tasks: int

    def total(
        self,
        aggregate_block: Callable[[Any], np.ndarray],
        shape: tuple[int, ...],
        columns: Callable[[Any], np.ndarray | slice] = lambda block: slice(None),
    ) -> np.ndarray:
        """Sum `aggregate_block` over all blocks in a single scan.

        `columns` selects the last-axis indices that a block contributes to. Each task accumulates
        one array. If the arrays are large or numerous, they are tree-reduced by segment on the
        executors to limit the data collected to the driver.
        """
        size = math.prod(shape)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for block in _deserialize_blocks(batches):
                sums[..., columns(block)] += aggregate_block(block)
            for start in range(0, size, CELLS_PER_PIECE):
                segment = sums.ravel()[start : start + CELLS_PER_PIECE]
                yield _serialize_to_batch(segment).append_column("start", [start])

        def merge_segments(segments: pa.Table) -> pa.Table:
            merged = _serialize_to_batch(sum(_deserialize_partial_sums(segments)))
            return segments[:1].set_column(0, "block", merged["block"])

        sums_df = self.table.mapInArrow(sum_partition, "block binary, start long")
        sums_df = sums_df.withColumn("copy", F.spark_partition_id())
        num_partials = self.tasks
        while num_partials > min(FAN_IN, max(1, MAX_COLLECTED_CELLS // size)):
            num_partials = math.ceil(num_partials / FAN_IN)
            grouped = sums_df.withColumn("copy", F.col("copy") % num_partials).groupBy(
                "start", "copy"
            )
            sums_df = grouped.applyInArrow(merge_segments, sums_df.schema)
        segments = sums_df.toArrow()
        total = np.zeros(size)
        for start, segment in zip(
            segments["start"].to_pylist(), _deserialize_partial_sums(segments)
        ):
            total[start : start + len(segment)] += segment
        return total.reshape(shape)

    def to_rows(
        self, columns: Callable[[Any], Sequence[np.ndarray]], schema: StructType
    ) -> DataFrame:
        """Build a DataFrame from the arrays that `columns` returns for each block."""

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _deserialize_blocks(batches):
                yield pa.record_batch(list(columns(block)), schema.names)

        return self.table.mapInArrow(unpack_blocks, schema)


@contextmanager
def packed(
    rows: DataFrame,
    numbers: Column,
    pack: Callable[[np.ndarray], Any] = np.asarray,
    block_rows: int = ROWS_PER_BLOCK,
) -> Iterator[CachedBlocks]:
    """Cache `pack(matrix)` for each block, using the array column `numbers` as the matrix rows.

    Rows are partitioned and sorted by lead ID, so fits are reproducible and lost blocks are
    recomputed deterministically.
    """
    row_count = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    usable_cores = min(parallelism, math.ceil(row_count / ROWS_PER_BLOCK))
    num_partitions = max(1, usable_cores, math.ceil(row_count / MAX_ROWS_PER_TASK))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_by_row_count(batches, block_rows):
            yield _serialize_to_chunks(pack(as_matrix(batch["numbers"])))

    partitioned_df = rows.repartition(num_partitions, "lead_id").sortWithinPartitions(
        "lead_id"
    )
    matrix_df = partitioned_df.select(numbers.alias("numbers"))
    chunks_df = matrix_df.mapInArrow(pack_batches, "chunk binary, ends_block boolean")
    with cached(chunks_df):
        yield CachedBlocks(chunks_df, row_count, num_partitions)


def _slice_by_row_count(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def _serialize_to_batch(block: Any) -> pa.RecordBatch:
    return pa.record_batch({"block": [pickle.dumps(block)]})


def _deserialize_partial_sums(sums: pa.Table) -> Iterator[np.ndarray]:
    return (pickle.loads(payload.as_buffer()) for payload in sums["block"])


def _serialize_to_chunks(block: Any) -> pa.RecordBatch:
    data = pa.py_buffer(pickle.dumps(block))
    offsets = np.append(np.arange(0, data.size, BYTES_PER_CHUNK), data.size).astype(
        np.int32
    )
    chunks = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )
    return pa.record_batch({"chunk": chunks, "ends_block": offsets[1:] == data.size})


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    """Reassemble and deserialize blocks one at a time. A block may span several batches."""
    pending_chunks = []
    for batch in batches:
        chunks = batch["chunk"].to_numpy(zero_copy_only=False)
        start = 0
        for end in (
            np.flatnonzero(batch["ends_block"].to_numpy(zero_copy_only=False)) + 1
        ):
            yield pickle.loads(b"".join(pending_chunks + chunks[start:end].tolist()))
            pending_chunks, start = [], end
        pending_chunks += chunks[start:].tolist()
