"""Evaluate the stability of the naive Bayes model across folds, months and feature sets."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import eq, gt, ne

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlight.models.bayes import NaiveBayes
from leadlight.operators.evaluation import area_under_curve, count_by_score
from leadlight.operators.sampling import NUM_FOLDS, SEED, fold_number, train_condition
from leadlight.runtime import create_small_dataframe
from leadlight.schema import TEXT, struct

# Scores equal to this many decimals are tied, so floating-point error can't affect their ranking.
TIE_DECIMALS = 9


def cross_validate(
    df: DataFrame, label: str = "meeting", folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Evaluate each fold with a model fitted on the remaining folds."""
    folds_df = df.withColumn("fold", fold_number(folds, seed))
    return _evaluate_models(
        NaiveBayes.fit_each(folds_df, "fold", range(folds), ne, label), folds_df
    )


def backtest(
    df: DataFrame, months: Sequence[date], label: str = "meeting"
) -> DataFrame:
    """Evaluate each `local_month` with a model fitted on all earlier months."""
    return _evaluate_models(
        NaiveBayes.fit_each(df, "local_month", months, gt, label), df
    )


def compare_feature_sets(
    tables: Mapping[str, DataFrame], label: str = "meeting"
) -> DataFrame:
    """Fit and evaluate one model per `feature_set`, using the same leads and train/test split."""
    is_train = train_condition(next(iter(tables.values())))
    tagged_dfs = (
        df.withColumn("feature_set", F.lit(name)) for name, df in tables.items()
    )
    df = reduce(DataFrame.unionByName, tagged_dfs)
    models = NaiveBayes.fit_each(
        df.filter(is_train), "feature_set", list(tables), eq, label
    )
    return _evaluate_models(models, df.filter(~is_train))


def compare_on_holdout(
    models: Mapping[str, NaiveBayes], holdout_df: DataFrame
) -> DataFrame:
    """Return the training row count and metrics on a shared holdout set for each `model_role`."""
    scored_dfs = (
        model.score(holdout_df).select(
            F.lit(role).alias("model_role"), "score", model.label
        )
        for role, model in models.items()
    )
    scored_df = reduce(DataFrame.union, scored_dfs).toDF("model_role", "score", "label")
    score_key = F.rint(F.col("score") * 10**TIE_DECIMALS)
    counts_df = count_by_score(
        scored_df, ["model_role"], score_key, "label", score_sum=F.col("score")
    )
    sizes = (
        F.when(F.col("model_role") == role, models[role].training_rows())
        for role in models
    )
    return (
        create_small_dataframe(
            holdout_df.sparkSession, zip(models), struct(model_role=TEXT)
        )
        .join(
            area_under_curve(counts_df, ["model_role"], "score_sum"),
            "model_role",
            "left",
        )
        .select(
            "model_role",
            F.coalesce(*sizes).alias("train_rows"),
            F.col("leads").alias("test_rows"),
            "meetings",
            (F.col("score_sum") / F.col("leads")).alias("mean_score"),
            "auc",
        )
        .fillna(0, ["train_rows", "test_rows", "meetings"])
    )


def _evaluate_models(models: NaiveBayes, df: DataFrame) -> DataFrame:
    counts_df = count_by_score(
        models.score(df),
        [models.by],
        F.rint(F.col("score") * 10**TIE_DECIMALS),
        models.label,
        correct=(F.col("predicted") == F.col(models.label)).cast("int"),
        score_sum=F.col("score"),
    )
    metrics_df = area_under_curve(counts_df, [models.by], "correct", "score_sum")
    return metrics_df.filter(models.training_rows() > 0).select(
        models.by,
        models.training_rows().alias("train_rows"),
        F.col("leads").alias("test_rows"),
        "meetings",
        (F.col("correct") / F.col("leads")).alias("accuracy"),
        (F.col("score_sum") / F.col("leads")).alias("mean_score"),
        "auc",
    )
