"""Test the holdout performance of the iterative models and check for label leakage."""

import pyarrow.parquet as pq
import pytest

from leadlight.queries import models
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    load_training_frame,
    write_tables,
)


@pytest.fixture(scope="module")
def bayes(spark, large_data):
    return (
        models.bayes_holdout_scores(spark, large_data).toPandas().set_index("lead_id")
    )


@pytest.mark.parametrize(
    ("query", "leads", "allowance"),
    [
        (models.enet_holdout_scores, "complete and not train", 0),
        (models.svm_holdout_scores, "complete and not train", 0.05),
        (models.tree_holdout_scores, "complete and not train", 0.08),
        (models.tree_surrogate_scores, "not train", 0.08),
    ],
)
def test_holdout_auc_meets_naive_bayes_baseline(
    spark, large_data, bayes, query, leads, allowance
):
    scored = query(spark, large_data).toPandas().set_index("lead_id")
    holdout = load_training_frame(large_data).query(leads)
    assert scored["meeting"].to_dict() == holdout["meeting"].to_dict()
    baseline_auc = pairwise_auc(bayes.loc[scored.index, "score"], scored["meeting"])
    assert pairwise_auc(scored["score"], scored["meeting"]) >= baseline_auc - allowance
    if query is not models.svm_holdout_scores:
        assert scored["score"].mean() == pytest.approx(
            holdout["meeting"].mean(), abs=0.02
        )


@pytest.mark.parametrize(
    "query",
    [models.enet_holdout_scores, models.svm_holdout_scores, models.tree_holdout_scores],
)
def test_no_leakage_from_holdout_labels_or_opportunities(
    spark, awkward_data, tmp_path, query
):
    is_train = load_training_frame(awkward_data)["train"]
    leads = pq.read_table(f"{awkward_data}/training_leads.parquet").to_pylist()
    for lead in leads:
        lead["opportunity"] ^= 1
        lead["meeting"] ^= not is_train[lead["lead_id"]]
    flipped_dir = write_tables(tmp_path, training_leads=reversed(leads))
    before, after = (
        query(spark, path).drop("meeting") for path in (awkward_data, flipped_dir)
    )
    assert_same_rows(after, before)


def test_training_job_auc_is_within_tolerance_of_naive_bayes(spark, large_data):
    auc = {
        row[0]: row.auc
        for row in models.train_and_compare_models(spark, large_data).collect()
    }
    assert auc["enet"] >= auc["bayes"] > 0.65
    assert auc["svm"] >= auc["bayes"] - 0.05 and auc["tree"] >= auc["bayes"] - 0.08
