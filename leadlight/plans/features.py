"""Jobs that snapshot the CRM and build, update and backfill the stored feature table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlight.operators.changes import apply_changes, compare_versions, find_changes
from leadlight.operators.features import (
    build_cohort_features,
    compute_cohort_slices,
    build_shared_features,
    build_lead_features,
)
from leadlight.operators.leads import Cohort
from leadlight.operators.quality import check_crm_quality
from leadlight.runtime import materialize, run_concurrently
from leadlight.sources.stored import StoredTable, write_table
from leadlight.sources.tables import (
    CRM_TABLES,
    CrmTables,
    read_validated_crm,
    table_path,
)


def snapshot_crm(spark: SparkSession, crm_dir: str, output: str) -> DataFrame:
    """Copy the three CRM tables to `output` and return a data quality report for the snapshot."""
    write_tasks = [
        partial(write_table, df, table_path(output, name))
        for name, df in zip(CRM_TABLES, read_validated_crm(spark, crm_dir))
    ]
    return check_crm_quality(CrmTables(*run_concurrently(spark, *write_tasks)))


def build_feature_table(
    spark: SparkSession, crm_dir: str, output: str, cohort: Cohort
) -> DataFrame:
    """Write the cohort's feature table to `output`, overwriting any existing table."""
    return write_table(
        build_lead_features(read_validated_crm(spark, crm_dir), cohort), output
    )


def build_missing_tables(
    spark: SparkSession,
    crm_dir: str,
    tables: Sequence[StoredTable],
    cohorts: Sequence[Cohort],
) -> list[DataFrame]:
    """Return each cohort's feature table, building missing ones in one pass over the touches."""
    missing = {
        table: cohort for table, cohort in zip(tables, cohorts) if not table.exists
    }
    if missing:
        shared_features = build_shared_features(
            read_validated_crm(spark, crm_dir), [*missing.values()]
        )

        def build_table(table: StoredTable) -> None:
            table.replace(build_cohort_features(shared_features, missing[table]))

        run_concurrently(spark, *(partial(build_table, table) for table in missing))
    return [table.read() for table in tables]


def advance_feature_table(
    spark: SparkSession, crm_dir: str, table_dir: str, cohort: Cohort
) -> DataFrame:
    """Merge the changes for a later cohort into the stored table, and report them per lead.

    Retained leads can change too, since contact order and company values depend on the cohort.
    """
    table = StoredTable(spark, table_dir)
    old_features = table.read()
    new_features = build_lead_features(read_validated_crm(spark, crm_dir), cohort)
    changes = materialize(find_changes(old_features, new_features, "lead_id"))
    if not changes.isEmpty():
        table.replace(apply_changes(old_features, changes, "lead_id"))
    return compare_versions(old_features, table.read(), "lead_id").selectExpr(
        "lead_id",
        "outcome",
        "changed_columns",
        "old.nth_contact AS old_nth_contact",
        "new.nth_contact AS new_nth_contact",
    )


def rebuild_feature_history(
    spark: SparkSession,
    crm_dir: str,
    output: str,
    cohorts: Sequence[Cohort],
    *,
    replace: bool = False,
) -> DataFrame:
    """Write one feature snapshot per monthly run and return the full history.

    Each month is committed independently as a part named after its first day. Existing months are
    skipped unless `replace` is set, so a restart builds only the pending ones. Cleaning and touch
    aggregation don't depend on the month and run once, and hot company detection is shared across
    all months.
    """
    history = StoredTable(spark, output)
    pending = [c for c in cohorts if replace or str(c.run_month) not in history.parts]
    if not pending:
        return history.read()

    shared_features = build_shared_features(read_validated_crm(spark, crm_dir), pending)
    slices = compute_cohort_slices(shared_features, pending)

    def build_snapshot(cohort: Cohort) -> None:
        month = F.lit(cohort.run_month).alias("snapshot_month")
        snapshot = build_cohort_features(
            shared_features, cohort, slices[cohort]
        ).select(month, "*")
        history.append(snapshot, str(cohort.run_month))

    run_concurrently(
        spark, *(partial(build_snapshot, cohort) for cohort in pending), at_once=3
    )
    return history.read()
