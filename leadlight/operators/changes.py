"""Detect and apply inserts, updates and deletes between two snapshots of a keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlight.functions.expressions import isolate_codegen


def compare_versions(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Full outer join two snapshots into `old` and `new` structs, `outcome` and `changed_columns`.

    The outcome is inserted, deleted, updated or kept. Comparisons are null-safe, and changed
    columns are counted only for keys present in both snapshots.
    """
    value_cols = [name for name in new_df.columns if name != key]
    diff_count_sql = " + ".join(
        f"int(NOT old.`{name}` <=> new.`{name}`)" for name in value_cols
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("changed_columns") > 0, "updated")
        .otherwise("kept")
    )
    is_matched = F.isnotnull("old") & F.isnotnull("new")
    return (
        old_df.select(key, F.struct(*value_cols).alias("old"))
        .join(new_df.select(key, F.struct(*value_cols).alias("new")), key, "full")
        .withColumn(
            "changed_columns",
            F.when(is_matched, isolate_codegen(F.expr(diff_count_sql))),
        )
        .withColumn("outcome", outcome)
    )


def find_changes(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the key, `outcome` and new values of each inserted, updated or deleted row."""
    changes_df = compare_versions(old_df, new_df, key).filter("outcome != 'kept'")
    return changes_df.select(key, "outcome", "new.*")


def apply_changes(old_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Apply the upserts and deletes from `find_changes` to `old_df`."""
    unchanged_df = old_df.join(changes_df.select(key), key, "left_anti")
    return unchanged_df.unionByName(
        changes_df.filter("outcome != 'deleted'").drop("outcome")
    )
