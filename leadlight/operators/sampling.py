"""Deterministic train/test splits and folds, based only on a seeded hash of the lead ID."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_SHARE = 0.8
SEED = 111
NUM_FOLDS = 5
IS_TRAIN = "split_name = 'train'"

# Each pass extends the hash prefix by this many hex digits, producing at most 4,096 buckets.
DIGITS_PER_PASS = 3
# Stop searching once the bucket containing the split boundary has at most this many leads.
BOUNDARY_CANDIDATES = 10_000
HASH_DIGITS = 32


def lead_hash(seed: int = SEED) -> Column:
    """Return the MD5 hex digest of the seed and the lead ID."""
    return F.md5(F.concat(F.lit(f"{seed}:"), "lead_id"))


def fold_number(folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    """Return the lead's zero-based fold, using the hash suffix to stay independent of the split."""
    hash_suffix = F.conv(F.right(lead_hash(seed), F.lit(8)), 16, 10)
    return (hash_suffix.cast("long") % folds).cast("int")


def train_condition(
    rows: DataFrame, share: float = TRAIN_SHARE, seed: int = SEED
) -> Column:
    """Return a predicate matching exactly the first floor(share * n) leads in hash order.

    Counting hashes by prefix locates the last training lead without a global sort: one pass
    for up to 40 million leads, two for 160 billion. The split is then a simple filter.
    """
    if not 0 <= share <= 1:
        raise ValueError("the train share must lie from 0 to 1")
    candidates = rows.select(lead_hash(seed).alias("hash"), "lead_id")
    rank = None
    for prefix_len in range(
        DIGITS_PER_PASS, HASH_DIGITS + DIGITS_PER_PASS, DIGITS_PER_PASS
    ):
        counts = sorted(
            candidates.groupBy(F.substring("hash", 1, prefix_len)).count().collect()
        )
        if rank is None:
            rank = math.floor(
                Fraction(str(share)) * sum(bucket_size for _, bucket_size in counts)
            )
        if rank == 0:
            return F.lit(False)
        for prefix, bucket_size in counts:
            if rank <= bucket_size:
                candidates = candidates.filter(F.startswith("hash", F.lit(prefix)))
                break
            rank -= bucket_size
        if bucket_size <= BOUNDARY_CANDIDATES:
            break
    boundary = candidates.orderBy("hash", "lead_id").take(rank)[-1]
    return F.struct(lead_hash(seed), "lead_id") <= F.struct(
        F.lit(boundary.hash), F.lit(boundary.lead_id)
    )


def with_split(
    rows: DataFrame, share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add `split_name`: "train" for exactly `share` of the leads, rounded down, else "test"."""
    split_name = F.when(train_condition(rows, share, seed), "train").otherwise("test")
    return rows.withColumn("split_name", split_name)


def train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training rows used to fit models."""
    return split_df.filter(IS_TRAIN)


def filter_holdout_rows(split_df: DataFrame) -> DataFrame:
    """Return the holdout rows used to evaluate models."""
    return split_df.filter("split_name = 'test'")
