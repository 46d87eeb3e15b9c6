"""Read text files with line numbers, so rejected records can be traced to their source."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlight.runtime import materialize


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `line` with its `file_name`, 1-based `line_no` and the file's `written_at` (UTC).

    Large files are split into blocks that are read in parallel, so a line's number is its position
    within its block plus the line counts of all preceding blocks.
    """
    written_at = F.convert_timezone(
        None, F.lit("UTC"), "_metadata.file_modification_time"
    )
    lines = materialize(
        spark.read.text(folder, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            written_at.alias("written_at"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    block_stats = lines.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    block_offsets = block_stats.withColumn("shift", last_line_no - F.col("last_serial"))
    joined_df = lines.join(block_offsets, ["file_name", "block"])
    return joined_df.selectExpr(
        "file_name", "serial + shift AS line_no", "line", "written_at"
    )
