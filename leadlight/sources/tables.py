"""Read Parquet input tables with their declared schemas."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadlight.runtime import run_concurrently
from leadlight.schema import TABLES, require_schema
from leadlight.sources import files
from leadlight.sources.stored import resolve_data_folders

CRM_TABLES = ("crm_leads", "campaign_members", "campaigns")

# Below this many bytes per core, a table has too few row groups to keep every core busy.
REPARTITION_MAX_BYTES_PER_CORE = 8 << 20
# Minimum input size that justifies the overhead of a separate task.
REPARTITION_BYTES_PER_TASK = 64 << 10


class CrmTables(NamedTuple):
    """The three CRM tables that features are built from."""

    leads: DataFrame
    members: DataFrame
    campaigns: DataFrame


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in the input folder."""
    return f"{folder}/{name}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether `path` is a Parquet table rather than text files, based on its extension."""
    return path.rstrip("/").endswith(".parquet")


def repartition_if_small(df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Repartition a small table read from `folders` to parallelize expensive parsing.

    Large tables are already scanned in parallel, so they are not shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) < cores:
        total_bytes = sum(files.size(spark, folder) for folder in folders)
        if (
            REPARTITION_BYTES_PER_TASK
            < total_bytes
            < cores * REPARTITION_MAX_BYTES_PER_CORE
        ):
            return df.repartition(
                min(cores, total_bytes // REPARTITION_BYTES_PER_TASK + 1)
            )
    return df


def read_path(
    spark: SparkSession, path: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read plain Parquet or a `StoredTable` at `path` with the declared schema of table `name`.

    If `spread` is set, a small table is repartitioned across the available cores.
    """
    folders = resolve_data_folders(spark, path)
    df = spark.read.schema(TABLES[name]).parquet(*folders)
    return repartition_if_small(df, folders) if spread else df


def read_table(
    spark: SparkSession, folder: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read the table `name` from a folder of input tables."""
    return read_path(spark, table_path(folder, name), name, spread=spread)


def read_crm(spark: SparkSession, folder: str) -> CrmTables:
    """Read leads, campaign members and campaigns from a folder of input tables."""
    return CrmTables(*(read_table(spark, folder, name) for name in CRM_TABLES))


def read_validated_crm(spark: SparkSession, folder: str) -> CrmTables:
    """Like `read_crm`, but fail on a missing or mistyped column instead of reading it as null."""

    def validate_schema(name: str) -> None:
        df = spark.read.parquet(*resolve_data_folders(spark, table_path(folder, name)))
        require_schema(df.schema, TABLES[name], name)

    run_concurrently(spark, *(partial(validate_schema, name) for name in CRM_TABLES))
    return read_crm(spark, folder)
