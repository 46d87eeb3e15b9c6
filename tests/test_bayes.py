"""Tests for Naive Bayes, using hand-computed examples, and for the model store."""

from operator import ne

import pytest
from pyspark.sql import functions as F

from leadlight.models.bayes import (
    NaiveBayes,
    compute_class_statistics,
    merge_statistics,
)
from leadlight.models.store import ModelStore, UnknownModelError
from leadlight.operators import encoding
from leadlight.operators.sampling import fold_number
from leadlight.queries.preparation import training_leads
from leadlight.schema import SchemaError
from tests.support import assert_same_rows, make_dataframe, to_sorted_tuples

SCHEMA = "lead_id string, meeting int, g string, x long"
TRAINING_ROWS = [
    ("1", 1, "x", 2),
    ("2", 1, "x", 2),
    ("3", 1, "y", 2),
    ("4", 0, "y", 4),
    ("5", 0, "y", 6),
]


def scores(spark, train_rows, cases):
    model = NaiveBayes.fit(
        make_dataframe(spark, SCHEMA, train_rows), predictors=["g", "x"]
    )
    test_df = make_dataframe(
        spark, SCHEMA, [(str(n), None, *case) for n, case in enumerate(cases)]
    )
    return [
        score
        for _, score in to_sorted_tuples(
            model.score(test_df).select("lead_id", "score")
        )
    ]


def test_floors_zero_probabilities_and_skips_unseen_levels(spark):
    actual = scores(
        spark, TRAINING_ROWS, [("x", None), ("y", None), ("unseen", None), (None, None)]
    )
    assert actual == pytest.approx([1 / 1.001, 1 / 3, 0.6, 0.6])


def test_extreme_numeric_values_still_determine_score(spark):
    assert scores(spark, TRAINING_ROWS, [("y", 2), ("x", 2**62)]) == pytest.approx(
        [0.99985, 0], abs=1e-5
    )


def test_skips_numeric_predictor_missing_for_one_class(spark):
    train_rows = [("1", 1, "x", None), ("2", 0, "x", 5)]
    assert scores(spark, train_rows, [("x", 5)]) == [0.5]


def test_missing_class_has_zero_probability(spark):
    assert scores(spark, TRAINING_ROWS[:3], [("y", 9)]) == [1.0]
    assert scores(spark, TRAINING_ROWS[3:], [("x", 2)]) == [0.0]
    df = make_dataframe(spark, SCHEMA, TRAINING_ROWS[:3])
    assert NaiveBayes.fit(df, predictors=["g", "x"]).reasons(df).collect() == []


@pytest.mark.parametrize("predictors", [["g"], ["x"]])
def test_fits_with_only_categorical_or_only_numeric_predictors(spark, predictors):
    df = make_dataframe(spark, SCHEMA, TRAINING_ROWS[:2] + TRAINING_ROWS[3:])
    scored_df = NaiveBayes.fit(df, predictors=predictors).score(df)
    assert [row.predicted - row.meeting for row in scored_df.collect()] == [0] * 4


def test_merge_statistics_preserves_small_variance_with_large_mean(spark):
    df = spark.range(900).selectExpr(
        "id % 2 AS meeting",
        "string(id % 7) AS g",
        "1e7 + id % 5 AS x",
        "id % 3 AS part",
    )
    partial_stats_df = compute_class_statistics(df, "meeting", ["g", "x"], ["part"])
    merged_df = merge_statistics(partial_stats_df)
    assert_same_rows(
        merged_df,
        compute_class_statistics(df, "meeting", ["g", "x"]).select(merged_df.columns),
    )


def test_model_too_large_to_inline_produces_same_scores(
    spark, awkward_data, monkeypatch
):
    df = training_leads(spark, awkward_data).withColumn("fold", fold_number())
    model = NaiveBayes.fit_each(df, "fold", range(5), ne)
    inlined_scores = model.score(df).toArrow()
    monkeypatch.setattr(encoding, "MAX_INLINE_LEVELS", 0)
    assert_same_rows(model.score(df), inlined_scores)


def test_save_overwrites_model_and_preserves_scores(spark, tmp_path):
    df = make_dataframe(spark, SCHEMA, TRAINING_ROWS)
    store = ModelStore(spark, str(tmp_path))
    store.save("m", NaiveBayes.fit(df.withColumn("h", F.lit("old")), predictors=["h"]))
    model = NaiveBayes.fit(df, predictors=["g", "x"])
    store.save("m", model)

    loaded = ModelStore(spark, str(tmp_path)).load("m")
    assert_same_rows(loaded.parameters(), model.parameters())
    assert to_sorted_tuples(loaded.score(df)) == to_sorted_tuples(model.score(df))
    with pytest.raises(SchemaError, match="missing columns: x"):
        loaded.score(df.drop("x"))
    with pytest.raises(UnknownModelError, match="other"):
        store.load("other")
    with pytest.raises(ValueError, match="model name"):
        store.load("../m")
