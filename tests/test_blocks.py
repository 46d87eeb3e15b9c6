"""Tests for cached training blocks: aggregation across tasks and recomputation after cache loss."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from leadlight.operators import blocks
from leadlight.schema import DOUBLE, LONG, struct


def make_packed_rows(spark, num_rows):
    df = spark.range(num_rows).withColumnRenamed("id", "lead_id")
    return blocks.packed(df, F.array(F.lit(1.0), "lead_id"))


def test_partial_sums_are_tree_aggregated(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    monkeypatch.setattr(blocks, "MAX_ROWS_PER_TASK", 1)
    with make_packed_rows(spark, 9) as packed:
        assert packed.total(lambda block: block.sum(axis=0), (2,)).tolist() == [9, 36]


def test_large_sum_is_collected_once_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "CELLS_PER_PIECE", 4)
    monkeypatch.setattr(blocks, "MAX_COLLECTED_CELLS", 10)
    monkeypatch.setattr(blocks, "MAX_ROWS_PER_TASK", 2)
    collected, df_class = [], type(spark.range(0))
    to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class, "toArrow", lambda df: collected.append(to_arrow(df)) or collected[-1]
    )
    with make_packed_rows(spark, 9) as packed:
        total = packed.total(
            np.transpose, (2, 9), lambda block: block[:, 1].astype(int)
        )
    assert total.tolist() == [[1] * 9, list(range(9))]
    assert [len(chunks) for chunks in collected] == [5]


def test_evicted_blocks_are_recomputed_deterministically(spark):
    with make_packed_rows(spark, 9_000) as packed:
        expected = packed.total(lambda block: block[0], (2,)).tolist()
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        assert packed.total(lambda block: block[0], (2,)).tolist() == expected


def test_task_receives_blocks_in_size_limited_batches(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes]})

    df = spark.range(40).withColumnRenamed("id", "lead_id")
    expand_to_megabyte = partial(np.repeat, repeats=1 << 17)
    with blocks.packed(
        df, F.array(F.col("lead_id") * 1.0), expand_to_megabyte, block_rows=1
    ) as packed:
        batch_sizes = packed.table.mapInArrow(get_batch_sizes, "bytes long").collect()
        total = packed.total(lambda block: np.array([len(block), block.sum()]), (2,))
    assert packed.tasks == 1 and max(row.bytes for row in batch_sizes) < 6 << 20
    assert total.tolist() == [40 << 17, 780 << 17]


def test_block_spanning_multiple_batches_is_reassembled(spark):
    df = spark.range(2).withColumnRenamed("id", "lead_id")
    with blocks.packed(
        df, F.array(F.lit(0.0)), lambda _: np.arange(1 << 21), 1
    ) as packed:
        match_count = packed.total(
            lambda block: (block == np.arange(1 << 21)).sum(), (1,)
        )
    assert match_count.tolist() == [2 << 21]


def test_columns_are_computed_per_block(spark):
    df = spark.range(9_000, numPartitions=1).withColumn(
        "numbers", F.array(F.col("id") * 1.0)
    )

    def compute_columns(matrix):
        return [2 * matrix[:, 0], np.full(len(matrix), len(matrix))]

    added_schema = struct(twice=DOUBLE, at_once=LONG)
    rows = blocks.with_computed_columns(
        df, "numbers", compute_columns, added_schema
    ).collect()
    assert [(row.id, row.twice) for row in rows] == [(n, 2 * n) for n in range(9_000)]
    assert max(row.at_once for row in rows) == blocks.ROWS_PER_BLOCK
