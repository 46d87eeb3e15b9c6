"""Queries that evaluate the trial models' predictions against the outcomes in the CRM."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlight.operators import evaluation
from leadlight.operators.sketches import estimate_auc, estimate_roc_points
from leadlight.sources.tables import read_table


def classify_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score, predicted class and true label for each valid prediction."""
    predictions = read_table(spark, data_dir, "trial_predictions")
    return evaluation.label_predictions(
        predictions, read_table(spark, data_dir, "crm_leads")
    )


def _load_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = classify_predictions(spark, data_dir)
    return evaluation.count_by_score(predictions, ["model_name"], F.col("raw_score"))


def confusion_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and metrics, with each class as positive in turn."""
    return evaluation.confusion_matrix(classify_predictions(spark, data_dir))


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct score."""
    return evaluation.roc_curve(_load_score_counts(spark, data_dir))


def best_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score cutoff that maximises Youden's J (TPR - FPR) for each model."""
    return evaluation.find_best_cutoff(_load_score_counts(spark, data_dir))


def model_auc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC on each model's own leads, and rank by AUC on the leads all models scored."""
    return evaluation.rank_models(classify_predictions(spark, data_dir))


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's lift and cumulative share of meetings by score decile."""
    return evaluation.decile_lift(classify_predictions(spark, data_dir))


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC from quantile sketches, without ranking the predictions."""
    return estimate_auc(classify_predictions(spark, data_dir))


def approx_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC curve on a shared 99-point grid so the curves can be overlaid."""
    return estimate_roc_points(classify_predictions(spark, data_dir))
