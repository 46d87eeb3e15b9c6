"""Replay a stored table through a streaming job to backfill its output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlight.runtime import new_scratch_path
from leadlight.sources import files
from leadlight.sources.tables import read_table
from leadlight.streaming.sinks import read_stream


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    deliveries_per_run: Sequence[int] = (2, 1),
) -> None:
    """Replay `table_name`, in arbitrary order, through the query started by `start_query`.

    Each entry in `deliveries_per_run` is the number of input batches for one run: the query starts,
    processes them and stops, and the next run resumes from its checkpoint. Each task writes its
    rows round-robin to one partition folder per batch, which is published with an atomic rename.
    """
    scratch_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    input_dir = f"{scratch_dir}/inbox"
    batch_index = F.monotonically_increasing_id() % sum(deliveries_per_run)
    df = read_table(spark, data_dir, table_name).withColumn("delivery", batch_index)
    df.write.parquet(staging_dir, partitionBy="delivery")
    pending = [
        partition
        for partition in files.list_folder(spark, staging_dir)
        if partition.startswith("delivery=")
    ]
    max_files = max(
        (
            len(files.list_folder(spark, f"{staging_dir}/{partition}"))
            for partition in pending
        ),
        default=1,
    )

    files.create_folder(spark, input_dir)
    for batch_count in deliveries_per_run:
        run_partitions, pending = pending[:batch_count], pending[batch_count:]
        for partition in run_partitions:
            files.move(spark, f"{staging_dir}/{partition}", f"{input_dir}/{partition}")
        start_query(
            read_stream(spark, input_dir, table_name, max_files)
        ).awaitTermination()
