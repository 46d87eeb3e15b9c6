"""Shared classifier utilities: bounded sampling of labelled texts, and the logistic function."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlight.llm.staging import StagingArea
from leadlight.operators.skew import first_per_key


def sample_labelled_documents(
    texts: DataFrame,
    labels: DataFrame,
    staging: StagingArea,
    max_documents: int,
    max_bytes: int,
) -> DataFrame:
    """Return a deterministic sample of whole `texts`, with a binary `label` and a `draw` hash key.

    The sample has at most `max_documents` rows and `max_bytes` of text. Texts are deduplicated so
    that repeated ones cannot dominate training. Labels other than 0 or 1, including null, are
    ignored, and conflicting labels resolve to 1.
    """
    sample_key = F.xxhash64("doc_id").alias("draw")
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    )
    valid_labels = valid_labels.filter(F.col("label").isin(0, 1))
    # Only the lowest hashes can be sampled, so filter out the rest before the shuffle and sort.
    fraction = (4 * max_documents + 100) / max(valid_labels.count(), 1)
    sampled_labels = (
        valid_labels.filter(sample_key / 2.0**64 + 0.5 <= fraction)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"), sample_key)
        .orderBy("draw")
        .limit(max_documents)
    )
    joined = texts.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "digest", F.xxhash64("text")
    )
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    deduplicated = staging.table(
        first_per_key(joined, ["digest"], ["draw"]).withColumn("bytes", text_bytes)
    )
    eligible = deduplicated.filter(F.col("bytes") <= max_bytes)
    sizes = eligible.groupBy("draw").sum("bytes").toArrow().sort_by("draw")
    count = np.searchsorted(np.cumsum(sizes[1].to_numpy()), max_bytes, "right")
    within_budget = (
        F.col("draw") <= sizes["draw"][count - 1].as_py() if count else F.lit(False)
    )
    return eligible.filter(within_budget).drop("digest", "bytes")


def collect_in_sample_order(df: DataFrame, staging: StagingArea) -> dict[str, pa.Array]:
    """Collect data derived from a sample in `draw` order, which is independent of partitioning.

    Sorting in Spark and using the system allocator keeps a single copy in memory and lets that
    memory be released afterwards.
    """
    table = staging.table(df).orderBy("draw").toArrow()
    pool = pa.system_memory_pool()
    return {name: table[name].combine_chunks(pool) for name in table.column_names}


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds of any magnitude to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
