"""Exactly-once streaming sinks that write micro-batches to a stored table.

Spark replays a micro-batch if the query stopped before the batch was marked as committed. To make
writes idempotent, a table records the last batch ID in the same commit as the data. The streaming
checkpoint lives in the table's directory so that the two cannot get out of sync.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlight.runtime import cached
from leadlight.schema import TABLES
from leadlight.sources.stored import StoredTable

ROWS_PER_BUCKET = 1_000_000
# Target number of rows per write task. Larger buckets are split across multiple tasks.
ROWS_PER_WRITER = 100_000


def read_stream(
    spark: SparkSession, inbox: str, name: str, files_per_delivery: int | None = None
) -> DataFrame:
    """Stream Parquet files from `inbox` using the declared schema of the table `name`."""
    reader = spark.readStream.schema(TABLES[name]).option("recursiveFileLookup", True)
    if files_per_delivery:
        reader = reader.option("maxFilesPerTrigger", files_per_delivery)
    return reader.parquet(inbox)


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, StoredTable, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that processes each micro-batch not yet committed to the table at `folder`.

    `process_batch(batch_df, table, batch_id)` must record the batch ID under the `delivery` key of
    the commit metadata. With an `interval` such as "1 minute" the query keeps running; without one
    it processes the available data and stops.
    """

    def process_if_new(batch_df: DataFrame, delivery: int) -> None:
        table = StoredTable(batch_df.sparkSession, folder)
        if delivery > table.notes.get("delivery", -1):
            process_batch(batch_df, table, delivery)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_if_new)
        .option("checkpointLocation", f"{folder}/_stream")
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class RunningSummary:
    """An incrementally updated table with one row per `key`, readable as plain Parquet.

    `merge` combines partial aggregates into one row per key, and `present` derives the output
    `columns`. The aggregation state is stored in the `totals` column for later micro-batches.

    The table is hash-partitioned into buckets by key, and an upsert rewrites only the affected
    buckets. The bucket count doubles as the table grows. A bucket can have several write tasks, but
    each task writes only one bucket, so the load per task is independent of table and batch size.
    """

    key: str
    columns: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame]

    def upsert(self, totals: DataFrame, table: StoredTable, delivery: int) -> None:
        """Merge one micro-batch's aggregates into `table`. `totals` must have one row per key."""
        with cached(totals):
            prev_num_buckets = table.notes.get("buckets", 1)
            stored_count = table.notes.get("estimated_rows", 0)
            batch_count = totals.count()
            num_buckets = max(
                prev_num_buckets,
                1 << (max(stored_count, batch_count) // ROWS_PER_BUCKET).bit_length(),
            )
            bucket_col = self._hashed(num_buckets).alias("bucket")

            affected_parts = table.parts
            if 1 < num_buckets == prev_num_buckets:
                batch_parts = {
                    f"bucket={row.bucket}"
                    for row in totals.select(bucket_col).distinct().collect()
                }
                affected_parts = [
                    name for name in affected_parts if name in batch_parts
                ]
            merged_df = totals
            if affected_parts:
                stored_df = table.read(affected_parts).select(self.key, "totals.*")
                merged_df = self.merge(stored_df.unionByName(totals))

            totals_struct = F.struct(*totals.drop(self.key).columns)
            output_df = self.present(merged_df.withColumn("totals", totals_struct))
            output_df = output_df.select(self.key, *self.columns, "totals", bucket_col)
            if num_buckets > 1:
                # Use a multiple of the bucket count so that each task gets keys from only one bucket.
                num_tasks = num_buckets * max(
                    1,
                    math.ceil(
                        (stored_count + batch_count) / num_buckets / ROWS_PER_WRITER
                    ),
                )
                output_df = output_df.repartitionById(
                    num_tasks, self._hashed(num_tasks).cast("int")
                )
            staged = table.stage(output_df, by="bucket", written=F.count("*"))
        estimated_rows = (
            staged.measured["written"] * num_buckets // max(len(staged.divisions), 1)
        )
        metadata = {
            "delivery": delivery,
            "buckets": num_buckets,
            "estimated_rows": estimated_rows,
        }
        table.commit(staged, drop=affected_parts, **metadata)

    def _hashed(self, num_partitions: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(num_partitions))


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read a stored `RunningSummary`, dropping the internal `totals` column."""
    return StoredTable(spark, folder).read().drop("totals")
