"""Exact top-k inner-product search using tiled matrix multiplication.

Queries are partitioned into blocks and candidates into shards, both of bounded size. Each
(block, shard) pair is a tile that emits only the top k matches per query. These partial results
are merged by tree reduction. Nothing is broadcast or collected, so both sides may be of any size.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlight.llm.arrays import (
    flatten_list,
    to_list_array,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    run_start_mask,
)

# Each tile is multiplied in batches of about this many scores.
MAX_SCORES_PER_BATCH = 1 << 21
_INT64_INFO = np.iinfo(np.int64)
_TOP_K_SCHEMA = (
    "block int, shard int, query_id long, vec_ids array<long>, scores array<long>"
)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Multiply each component by `scale` and floor it. Return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_rows: int = 8_192,
    shard_rows: int = 16_384,
    fan_in: int = 16,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both tables have `vec_id` and an integer `vector`; other columns are ignored. A candidate with
    the query's own id is skipped, and ties go to the smaller id. Rows with a null id, vector or
    component are dropped, and rows are deduplicated by id. Shorter vectors are zero-padded.
    Scores are exact, but clamped to the range of a long. Reduce `block_rows` and `shard_rows` for
    vectors of more than a few hundred dimensions.
    """
    if min(k, block_rows, shard_rows, fan_in - 1) < 1:
        raise ValueError("k and the row counts must be positive, and fan_in at least 2")
    num_blocks = max(1, ceil(queries.count() / block_rows))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        ceil(parallelism / num_blocks), ceil(candidates.count() / shard_rows)
    )
    top_k = (
        _partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(
            _partition_and_replicate(
                candidates, "shard", num_shards, "block", num_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(lambda block, shard: _search_tile(block, shard, k), _TOP_K_SCHEMA)
    )
    while num_shards > 1:
        num_shards = ceil(num_shards / fan_in)
        grouped = top_k.withColumn("shard", F.col("shard") % num_shards).groupBy(
            "block", "shard"
        )
        top_k = grouped.applyInArrow(lambda group: _merge(group, k), _TOP_K_SCHEMA)
    matches = top_k.select("query_id", F.posexplode(F.arrays_zip("vec_ids", "scores")))
    return matches.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_ids AS vec_id", "col.scores AS score"
    )


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition valid vectors by id and replicate them to each partition of the other side."""
    valid_vectors = vectors.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid_vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("vector").cast("array<long>").alias("vector"),
        F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order, and their vectors as a zero-padded matrix."""
    ids, first_idx = np.unique(table["vec_id"].to_numpy(), return_index=True)
    values, offsets = flatten_list(table["vector"].take(first_idx).combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(ids), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return ids, matrix


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    (query_ids, queries), (vec_ids, candidates) = _to_ids_and_matrix(
        block
    ), _to_ids_and_matrix(shard)
    dim = min(queries.shape[1], candidates.shape[1])
    max_or_zero = partial(np.max, initial=0.0)
    score_bound = (
        dim
        * max_or_zero(np.abs(queries, dtype=float))
        * max_or_zero(np.abs(candidates, dtype=float))
    )
    # Use the fastest dtype that represents every partial sum exactly.
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )
    queries = queries[:, :dim].astype(dtype)
    candidates = candidates[:, :dim].astype(dtype)

    matches = [np.zeros((3, 0), np.int64)]
    batch_size = max(1, MAX_SCORES_PER_BATCH // max(len(candidates), 1))
    for start in range(0, len(queries) if len(candidates) else 0, batch_size):
        scores = queries[start : start + batch_size] @ candidates.T
        if dtype is object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        # Select k + 1, since one result may be the query itself.
        row, column = _select_top_k_cells(scores, min(k + 1, len(candidates)))
        matches.append(
            [
                query_ids[start + row],
                vec_ids[column],
                scores[row, column].astype(np.int64),
            ]
        )
    return _build_top_k_table(block, *np.hstack(matches), k)


def _select_top_k_cells(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Find the indices of each row's top `k` scores by partial selection; ties go to the leftmost."""
    threshold = np.partition(scores, -k)[:, -k, None]
    selected = scores >= threshold
    rows_over_k = np.flatnonzero(selected.sum(1) > k)
    is_tied = scores[rows_over_k] == threshold[rows_over_k]
    remaining_slots = k - (selected[rows_over_k] & ~is_tied).sum(1, keepdims=True)
    selected[rows_over_k] &= ~is_tied | (is_tied.cumsum(1) <= remaining_slots)
    return np.nonzero(selected)


def _merge(partial_results: pa.Table, k: int) -> pa.Table:
    vec_ids, offsets = flatten_list(partial_results["vec_ids"].combine_chunks())
    scores = partial_results["scores"].combine_chunks().flatten()
    query_ids = partial_results["query_id"].to_numpy()[parent_row_indices(offsets)]
    return _build_top_k_table(
        partial_results, query_ids, vec_ids.to_numpy(), scores.to_numpy(), k
    )


def _build_top_k_table(
    group: pa.Table,
    query_ids: np.ndarray,
    vec_ids: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.Table:
    """Return one row per query with its ranked top `k` matches and the block and shard of `group`."""
    order = np.lexsort((vec_ids, ~scores, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    starts = np.flatnonzero(run_start_mask(query_ids[order]))
    counts = np.minimum(np.diff(starts, append=len(order)), k)
    top_k_idx = order[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    return pa.table(
        {
            "block": group["block"][: len(starts)],
            "shard": group["shard"][: len(starts)],
            "query_id": query_ids[order[starts]],
            "vec_ids": to_list_array(vec_ids[top_k_idx], offsets),
            "scores": to_list_array(scores[top_k_idx], offsets),
        }
    )
