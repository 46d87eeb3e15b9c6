"""Test the elastic net against a dense NumPy reference solver and MLlib."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from leadlight.models import elastic_net
from leadlight.models.bayes import NaiveBayes
from leadlight.models.elastic_net import (
    INTERCEPT,
    select_one_se_step,
    fit_regularisation_paths,
)
from leadlight.models.store import ModelStore
from leadlight.models.tuning import coefficient_table
from leadlight.operators.encoding import Vocabulary
from leadlight.queries import models, models_sql
from leadlight.sources.tables import read_table
from tests.support import (
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    run_sql,
    seeded_hash,
    load_training_frame,
)


def encode(leads, training_leads):
    """Build the dense design matrix for `leads` using the category levels in `training_leads`."""
    dummies = {
        name + level: leads[name].fillna("") == level
        for name in TEXT_COLUMNS
        for level in sorted(set(training_leads[name]))[1:]
    }
    return pd.concat([leads[NUMERIC_COLUMNS], pd.DataFrame(dummies)], axis=1).astype(
        float
    )


def mean_log_loss(margins, y):
    return (np.logaddexp(0, margins) - y[:, None] * margins).mean(axis=0)


def compute_penalty_path(x, y, mixing):
    z = ((x - x.mean()) / x.std(ddof=0)).fillna(0)
    return np.abs(z.T @ (y - y.mean())).max() / len(y) / mixing / 2.0 ** np.arange(8)


def objective(x, y, weights, mixing, penalty):
    beta = weights[1:] * x.std(ddof=0).to_numpy()[:, None]
    regulariser = mixing * np.abs(beta).sum(axis=0) + (1 - mixing) / 2 * (
        beta**2
    ).sum(axis=0)
    return (
        mean_log_loss(weights[0] + x.to_numpy() @ weights[1:], y)
        + penalty * regulariser
    )


def fit_reference_path(x, y, mixing, penalty):
    """Fit the intercept and coefficients for each penalty using accelerated proximal gradient."""
    scale = (1 / x.std(ddof=0)).replace(np.inf, 0)
    z = np.column_stack([np.ones(len(y)), (x - x.mean()) * scale])
    step = 4 * len(y) / np.linalg.norm(z, 2) ** 2
    shrinkage = step * penalty * (np.arange(z.shape[1]) > 0)[:, None]
    beta = lookahead = np.zeros_like(shrinkage)
    for k in range(3_000):
        updated = lookahead - step * z.T @ (
            0.5 + np.tanh(z @ lookahead / 2) / 2 - y[:, None]
        ) / len(y)
        thresholded = np.sign(updated) * (np.abs(updated) - shrinkage * mixing).clip(0)
        beta, prev_beta = thresholded / (1 + shrinkage * (1 - mixing)), beta
        lookahead = beta + k / (k + 3) * (beta - prev_beta)
    coefficients = beta[1:] * scale.to_numpy()[:, None]
    return np.vstack([beta[0] - x.mean().to_numpy() @ coefficients, coefficients])


def compute_fold_deviances(x, y, mixing, penalty):
    fold_ids = np.array([int(seeded_hash(lead_id)[-8:], 16) % 5 for lead_id in x.index])
    deviances = []
    for holdout in (fold_ids == fold for fold in range(5)):
        weights = fit_reference_path(x[~holdout], y[~holdout], mixing, penalty)
        deviances.append(
            2
            * mean_log_loss(
                weights[0] + x[holdout].to_numpy() @ weights[1:], y[holdout]
            )
        )
    return np.array(deviances)


def load_features_and_labels(data_dir, row_filter):
    leads = load_training_frame(data_dir)
    filtered_leads = leads.query(row_filter)
    return encode(filtered_leads, leads), filtered_leads["meeting"].to_numpy()


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_regularisation_path_converges_at_every_step(spark, request, data):
    data_dir = request.getfixturevalue(data)
    x, y = load_features_and_labels(data_dir, "complete")
    path = models.enet_coefficient_path(spark, data_dir).toPandas()
    assert len(path) == 8 * (x.shape[1] + 1)
    penalty = compute_penalty_path(x, y, 0.2)
    assert path.groupby("step")["penalty"].first().tolist() == pytest.approx(penalty)
    weights = path.pivot(index="feature", columns="step", values="coefficient")
    assert not weights.loc[x.columns[x.nunique() == 1]].any(axis=None)
    actual_loss = objective(
        x, y, weights.loc[[INTERCEPT, *x.columns]].to_numpy(), 0.2, penalty
    )
    reference_loss = objective(
        x, y, fit_reference_path(x, y, 0.2, penalty), 0.2, penalty
    )
    assert actual_loss == pytest.approx(reference_loss, rel=1e-3)


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_cross_validation_matches_reference_solver(spark, request, data):
    data_dir = request.getfixturevalue(data)
    x, y = load_features_and_labels(data_dir, "complete and train")
    expected = compute_fold_deviances(x, y, 0.2, compute_penalty_path(x, y, 0.2))
    actual = (
        models.enet_cross_validation(spark, data_dir).toPandas().sort_values("step")
    )
    assert actual["mean_deviance"].tolist() == pytest.approx(
        expected.mean(axis=0), rel=0.005
    )
    assert actual["std_error"].tolist() == pytest.approx(
        expected.std(0, ddof=1) / 5**0.5, rel=0.05
    )
    best = actual.loc[actual["mean_deviance"].idxmin()]
    within_one_se = actual[
        actual["mean_deviance"] <= best["mean_deviance"] + best["std_error"]
    ]
    assert actual.loc[actual["chosen"], "step"].tolist() == [
        within_one_se["step"].min()
    ]


def test_mixing_search_reports_each_chosen_step(spark, awkward_data):
    x, y = load_features_and_labels(awkward_data, "complete and train")
    actual = sorted(models.enet_mixing_search(spark, awkward_data).collect())
    assert [row.mixing_percent for row in actual] == [20, 50, 80]
    assert [row for row in actual if row.best] == [
        min(actual, key=lambda row: row.mean_deviance)
    ]
    for row in actual:
        mixing = row.mixing_percent / 100
        path = compute_penalty_path(x, y, mixing)
        penalty = path[[row.chosen_step]]
        assert row.top_penalty == pytest.approx(path[0])
        deviances = compute_fold_deviances(x, y, mixing, penalty)
        weights = fit_reference_path(x, y, mixing, penalty)
        assert row.mean_deviance == pytest.approx(deviances.mean(), rel=0.005)
        assert abs(row.nonzero_features - np.count_nonzero(weights[1:])) <= 1


def test_saved_models_score_new_leads(spark, awkward_data):
    x, y = load_features_and_labels(awkward_data, "complete")
    weights = fit_reference_path(x, y, 0.2, compute_penalty_path(x, y, 0.2))[:, 5]
    new_leads = (
        run_sql(models_sql.NEW_LEADS, awkward_data).to_pandas().set_index("lead_id")
    )
    margins = (
        weights[0] + encode(new_leads, load_training_frame(awkward_data)) @ weights[1:]
    )
    actual = (
        models.model_store_roundtrip(spark, awkward_data)
        .toPandas()
        .set_index("lead_id")
    )
    actual = actual.loc[new_leads.index]
    assert actual["is_complete"].tolist() == margins.notna().tolist()
    expected = (1 / (1 + np.exp(-margins))).tolist()
    assert actual["enet_score"].tolist() == pytest.approx(
        expected, abs=0.02, nan_ok=True
    )
    bayes_sql = f"{models_sql.bayes_ctes_sql(models_sql.TRAIN_LEADS, models_sql.NEW_LEADS)} FROM scores"
    bayes = (
        run_sql(bayes_sql, awkward_data)
        .to_pandas()
        .set_index("lead_id")
        .loc[new_leads.index]
    )
    assert actual["bayes_score"].tolist() == pytest.approx(
        bayes["score"].tolist(), abs=1e-9
    )


def test_save_load_roundtrip_preserves_scores(spark, awkward_data, tmp_path):
    df = read_table(spark, awkward_data, "training_leads")
    store = ModelStore(spark, str(tmp_path))
    [[fit]] = fit_regularisation_paths(df, Vocabulary.fit(df), steps=[3])
    for model in (fit.model(spark), NaiveBayes.fit(df)):
        store.save("m", model)
        before, after = (
            m.score(df).toPandas()["score"] for m in (model, store.load("m"))
        )
        assert after.tolist() == pytest.approx(before.tolist(), abs=1e-9, nan_ok=True)


def test_high_cardinality_column_gets_coefficient_per_level(spark, monkeypatch):
    monkeypatch.setattr(elastic_net, "COEFFICIENTS_PER_GROUP", 300_000)
    df = spark.range(230_000).selectExpr(
        "string(id) AS lead_id",
        "if(id < 20000, 'hot', string(id)) AS g",
        "int(pmod(hash(id), 10) < if(id < 20000, 9, 2)) AS meeting",
    )
    [[max_penalty_fit, fit]] = fit_regularisation_paths(
        df, Vocabulary.fit(df, ["g"]), steps=[0, 1]
    )
    assert (
        len(fit.weights) == 210_002 and not max_penalty_fit.weights[1:].round(6).any()
    )
    assert {name for name, weight in fit.coefficients().items() if weight > 0} == {
        "ghot"
    }


def test_coefficients_match_mllib(spark):
    df = spark.range(6_000).selectExpr(
        "string(id) AS lead_id",
        "id % 7 AS a",
        "100 * (id % 3) AS b",
        "int(pmod(hash(id), 20) < id % 7 + 3 * (id % 3)) AS meeting",
    )
    [[fit]] = fit_regularisation_paths(
        df, Vocabulary.fit(df, ["a", "b"]), mixings=[0.5], steps=[3]
    )
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    estimator = LogisticRegression(
        labelCol="meeting", regParam=fit.penalty, elasticNetParam=0.5
    )
    expected = estimator.fit(assembled_df)
    assert fit.weights == pytest.approx(
        [expected.intercept, *expected.coefficients], rel=0.02
    )


def test_single_class_gives_empty_path_and_constant_model(spark):
    df = spark.range(30).selectExpr("string(id) AS lead_id", "id AS a", "0 AS meeting")
    [path] = fit_regularisation_paths(df, Vocabulary.fit(df, ["a"]), folds=5)
    assert coefficient_table(spark, path).collect() == []
    assert (
        select_one_se_step(path).model(spark).score(df).agg(F.max("score")).first()[0]
        < 1e-9
    )
