"""Queries that prepare training data: CSV export, splitting, encoding and feature selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadlight.operators import encoding
from leadlight.operators.sampling import SEED, TRAIN_SHARE, with_split
from leadlight.operators.selection import FeatureCorrelations, build_variance_report
from leadlight.plans.training import load_training_export, write_selected_matrices
from leadlight.runtime import new_scratch_path
from leadlight.schema import DEPLOYED_PREDICTORS
from leadlight.sources.stored import write_table
from leadlight.sources.tables import read_table, table_path
from leadlight.sources.training_csv import (
    profile_columns,
    read_export,
    read_lines,
    write_export,
)


def training_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed input table for training."""
    return read_table(spark, data_dir, "training_leads")


def training_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training data to a CSV directory and read it back."""
    export_path = new_scratch_path(spark, "training-export")
    write_export(training_leads(spark, data_dir), export_path)
    return read_export(spark, export_path)


def training_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived CSV lines into typed feature rows, quarantining invalid lines."""
    quarantine_path = new_scratch_path(spark, "rejected-lines")
    return load_training_export(
        spark, table_path(data_dir, "training_csv"), quarantine_path
    )


def training_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV column's name and inferred type, to detect malformed numeric columns."""
    return profile_columns(read_lines(spark, table_path(data_dir, "training_csv")))


def complete_cases(
    spark: SparkSession,
    data_dir: str,
    label: str = "meeting",
    predictors: Sequence[str] = DEPLOYED_PREDICTORS,
) -> DataFrame:
    """Select the label and predictors, dropping leads with a null numeric predictor."""
    selected_df = encoding.select_target(
        training_leads(spark, data_dir), label, predictors
    )
    return encoding.drop_incomplete_rows(selected_df, predictors)


def train_test_split(
    spark: SparkSession, data_dir: str, share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Assign each lead to train or test using the exact, deterministic split all jobs share."""
    split_df = with_split(training_leads(spark, data_dir), share, seed)
    return split_df.select("lead_id", "split_name", "meeting")


def factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical predictor level's encoding index, lead count and meeting rate."""
    return encoding.level_statistics(
        training_leads(spark, data_dir), "meeting"
    ).selectExpr(
        "predictor",
        "level",
        "level_no",
        "rows AS leads",
        "positives AS meetings",
        "positives / rows AS meeting_rate",
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero design matrix entries, saving the fitted levels to encode new data."""
    leads_df = training_leads(spark, data_dir)
    levels_df = write_table(
        encoding.fit_levels(leads_df), new_scratch_path(spark, "levels")
    )
    return encoding.build_sparse_design_matrix(leads_df, levels_df, "meeting")


def near_zero_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all encoded features, flagging those with zero or near-zero variance."""
    return build_variance_report(training_leads(spark, data_dir)).drop(
        "predictor", "level", "mean"
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations for the features that pass the variance filter."""
    return FeatureCorrelations.fit(training_leads(spark, data_dir)).pairs


def drop_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the feature to drop from each highly correlated pair."""
    return FeatureCorrelations.fit(training_leads(spark, data_dir)).redundancy()


def correlation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature correlation with its t-test result at the 1% significance level."""
    return FeatureCorrelations.fit(training_leads(spark, data_dir)).significance()


def selected_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the filtered, standardised train and test matrices and return their union."""
    output_path = new_scratch_path(spark, "selected-matrix")
    return write_selected_matrices(training_leads(spark, data_dir), output_path)
