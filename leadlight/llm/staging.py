"""Staging tables for multi-job operators, and joins that minimize shuffling of document text."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlight.runtime import new_scratch_path
from leadlight.sources import files

MAX_BROADCAST_BYTES = 64 << 20
# Maximum size of the id bitmap, in 64-bit words. Prime, to reduce collisions among patterned ids.
SIEVE_WORDS = 2_097_143
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StagingArea:
    """A temporary directory under `spark.checkpoint.dir`, deleted when the `with` block exits.

    Staged tables truncate lineage and survive executor loss. Use `runtime.materialize` instead
    for results that must outlive the block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "workspace")
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        filesystem, staging_path = files.resolve_hadoop_path(self._spark, self._folder)
        filesystem.delete(staging_path, True)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` to Parquet and clean up the resulting shuffle files.

        Spark otherwise keeps them until the JVM garbage-collects the plan, so disk usage would
        accumulate across steps. The cleanup setting affects neither plans nor results.
        """
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        conf = self._spark.conf
        previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            rows.write.parquet(path)
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
        return self._spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int = 32) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is within the limit."""
    return F.broadcast(df) if df.count() * row_bytes <= MAX_BROADCAST_BYTES else df


def split_by_id_bitmap(
    rows: DataFrame, keys_df: DataFrame, *id_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` by `doc_id` into possible matches and definite non-matches for `id_columns`.

    The ids are broadcast as a bounded-size bitmap, so `rows` is not shuffled. Above roughly 130
    million documents, ids share bits, which causes false positives but never false negatives.
    """
    ids = keys_df.select(F.explode(F.array(*id_columns)).alias("doc_id"))
    word_index = F.expr(f"pmod(shiftright(bigint(doc_id), 6), {SIEVE_WORDS})")
    mask = F.expr("shiftleft(1L, int(bigint(doc_id) & 63))")
    bitmap = F.broadcast(
        ids.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    is_candidate = (word_index == bitmap["_word"]) & (
        bitmap["_bits"].bitwiseAND(mask) != 0
    )
    return rows.join(bitmap, is_candidate, "left_semi"), rows.join(
        bitmap, is_candidate, "left_anti"
    )


def join_with_prefilter(
    rows: DataFrame, right_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Perform a left or anti join on `doc_id`, shuffling only the rows that may match."""
    candidates, unmatched = split_by_id_bitmap(rows, right_df, "doc_id")
    return unmatched.unionByName(
        candidates.join(right_df, "doc_id", how), allowMissingColumns=True
    )


def select_text_columns(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols` to avoid collisions with internal columns."""
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )
