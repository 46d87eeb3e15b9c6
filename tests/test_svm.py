"""Tests comparing the support vector machine with the exact kernel solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlight.models.svm import SupportVectorMachine
from tests.support import make_dataframe

SCHEMA = "lead_id int, meeting int, features array<double>"


def make_circle_dataset(spark, row_count, seed):
    """Generate 2D points with noisy labels indicating whether they lie outside a circle."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(row_count, 2))
    labels = ((points**2).sum(axis=1) + rng.normal(0, 0.3, row_count) > 1.4).astype(int)
    return (
        points,
        labels,
        make_dataframe(spark, SCHEMA, zip(range(row_count), labels, points.tolist())),
    )


def compute_exact_decision_values(points, labels):
    """Solve the SVM dual on the full RBF kernel using SMO with maximal violating pair selection."""
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / points.shape[1])
    signed_labels = 2.0 * labels - 1
    dual_coefs = np.zeros(len(labels))
    lower_bounds = np.minimum(signed_labels, 0)
    upper_bounds = np.maximum(signed_labels, 0)
    while True:
        gradient = signed_labels - kernel @ dual_coefs
        i = np.where(dual_coefs < upper_bounds - 1e-12, gradient, -np.inf).argmax()
        j = np.where(dual_coefs > lower_bounds + 1e-12, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-4:
            return kernel @ dual_coefs + gradient[i]
        unclipped_step = (gradient[i] - gradient[j]) / (2 - 2 * kernel[i, j])
        dual_coefs[[i, j]] += np.array([1, -1]) * min(
            unclipped_step,
            upper_bounds[i] - dual_coefs[i],
            dual_coefs[j] - lower_bounds[j],
        )


@pytest.mark.parametrize("landmarks", [60, 512])
def test_decision_values_approximate_exact_svm(spark, landmarks):
    points, labels, df = make_circle_dataset(spark, 400, seed=1)
    model = SupportVectorMachine.fit(df, landmarks=landmarks)
    scored_pdf = model.score(df).toPandas().sort_values("lead_id")
    expected = compute_exact_decision_values(points, labels)
    assert np.abs(scored_pdf["score"] - expected).mean() < 0.08
    assert (scored_pdf["predicted"] == (expected > 0)).mean() > 0.98


def test_holdout_predictions_are_accurate_and_duplicates_score_equally(spark):
    model = SupportVectorMachine.fit(make_circle_dataset(spark, 6_000, seed=2)[2])
    holdout_df = make_circle_dataset(spark, 1_001, seed=3)[2]
    scored_pdf = model.score(holdout_df.union(holdout_df.repartition(3))).toPandas()
    assert (scored_pdf["predicted"] == scored_pdf["meeting"]).mean() > 0.9
    assert scored_pdf.groupby("lead_id")["score"].nunique().max() == 1


@pytest.mark.parametrize("features", [[], [1.0, 2.0]])
@pytest.mark.parametrize("labels", [[1] * 9, [0] * 6 + [1] * 3])
def test_identical_features_predict_majority_class(spark, features, labels):
    df = make_dataframe(
        spark, SCHEMA, [(n, label, features) for n, label in enumerate(labels)]
    )
    scored_rows = SupportVectorMachine.fit(df).score(df).collect()
    assert {row.predicted for row in scored_rows} == {labels[0]}


@pytest.mark.parametrize("size", [1, 3, 50])
def test_single_class_training_data_predicts_that_class(spark, size):
    df = make_circle_dataset(spark, size, seed=4)[2].withColumn("meeting", F.lit(0))
    assert SupportVectorMachine.fit(df).score(df).where("score > -0.5").isEmpty()
