"""Queries that fit, tune, save and evaluate the four classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadlight.models import tuning, validation
from leadlight.models.bayes import NaiveBayes
from leadlight.models.elastic_net import (
    DEFAULT_L1_RATIO,
    PathStep,
    select_one_se_step,
    fit_regularisation_paths,
)
from leadlight.models.store import ModelStore
from leadlight.models.svm import SupportVectorMachine
from leadlight.models.tree import DEFAULT_COMPLEXITY, DecisionTree
from leadlight.operators.encoding import Vocabulary, drop_incomplete_rows, is_complete
from leadlight.operators.features import (
    build_point_in_time_features,
    build_lead_features,
)
from leadlight.operators.leads import Cohort, local_month
from leadlight.operators.sampling import (
    NUM_FOLDS,
    IS_TRAIN,
    filter_holdout_rows,
    train_rows,
    with_split,
)
from leadlight.operators.selection import FeatureCorrelations
from leadlight.plans.training import (
    DEPLOYED_MODEL,
    publish_bayes,
    refresh_model,
    selected_matrix,
    train_and_compare,
    train_on_any_columns,
)
from leadlight.queries.crm import COHORT
from leadlight.queries.preparation import training_leads
from leadlight.runtime import materialize, new_scratch_path, run_concurrently
from leadlight.sources.feed import get_latest_records, parse_feed
from leadlight.sources.tables import read_crm, read_table, table_path

MIXING_VALUES = (0.2, 0.5, 0.8)
COMPLEXITY_VALUES = (0.01, 0.015, 0.03, 0.05, 0.1, 1.0)
MAX_SURROGATES = 5


def create_deployed_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Create a model store containing the deployed model, fitted on the training data."""
    store = ModelStore(spark, new_scratch_path(spark, "models"))
    publish_bayes(training_leads(spark, data_dir), store)
    return store


def new_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each lead in the scoring feed."""
    return get_latest_records(
        parse_feed(read_table(spark, data_dir, "scoring_feed", spread=True))
    )


def _prepare_split_and_vocabulary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Vocabulary]:
    leads = training_leads(spark, data_dir)
    split, vocabulary = run_concurrently(
        spark, lambda: with_split(leads), lambda: Vocabulary.fit(leads)
    )
    return split, vocabulary


def _fit_cross_validated_paths(
    spark: SparkSession, data_dir: str, l1_ratios: Sequence[float] = (DEFAULT_L1_RATIO,)
) -> tuple[list[list[PathStep]], DataFrame]:
    split, vocabulary = _prepare_split_and_vocabulary(spark, data_dir)
    paths = fit_regularisation_paths(
        train_rows(split), vocabulary, mixings=l1_ratios, folds=NUM_FOLDS
    )
    return paths, drop_incomplete_rows(filter_holdout_rows(split))


def _prepare_tree_and_holdout(
    spark: SparkSession, data_dir: str, complexity: float
) -> tuple[DecisionTree, DataFrame]:
    split, vocabulary = _prepare_split_and_vocabulary(spark, data_dir)
    complete_df = drop_incomplete_rows(split)
    tree = DecisionTree.fit(train_rows(complete_df), vocabulary, complexity=complexity)
    return tree, filter_holdout_rows(complete_df)


def bayes_model_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the deployed meeting model, then reload it and return its parameters."""
    return (
        create_deployed_model_store(spark, data_dir).load(DEPLOYED_MODEL).parameters()
    )


def bayes_holdout_scores(
    spark: SparkSession, data_dir: str, label: str = "meeting"
) -> DataFrame:
    """Return the naive Bayes probability, predicted class and true label for each holdout lead."""
    split = with_split(training_leads(spark, data_dir))
    scored = NaiveBayes.fit(train_rows(split), label).score(filter_holdout_rows(split))
    return scored.select("lead_id", label, "score", "predicted")


def bayes_opportunity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return naive Bayes holdout scores for the `opportunity` label."""
    return bayes_holdout_scores(spark, data_dir, "opportunity")


def bayes_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's accuracy and AUC for each of five deterministic folds."""
    return validation.cross_validate(training_leads(spark, data_dir)).drop("mean_score")


def bayes_time_backtest(
    spark: SparkSession, data_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Backtest the deployed model on each cohort month, retraining on all earlier months."""
    features = build_lead_features(
        read_crm(spark, data_dir), cohort, [local_month(cohort.time_zone)]
    )
    return validation.backtest(materialize(features), cohort.local_months).drop(
        "accuracy"
    )


def bayes_leakage_check(
    spark: SparkSession, data_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Compare holdout metrics for full-history and point-in-time features.

    The gap measures data leakage: performance that won't carry over to production scoring.
    """
    crm = read_crm(spark, data_dir)
    full_history_df, point_in_time_df = run_concurrently(
        spark,
        lambda: materialize(build_lead_features(crm, cohort)),
        lambda: materialize(build_point_in_time_features(crm, cohort)),
    )
    return validation.compare_feature_sets(
        {"hindsight": full_history_df, "first_scored": point_in_time_df}
    )


def bayes_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three predictors with the largest effect on each new lead's score."""
    model = NaiveBayes.fit(train_rows(with_split(training_leads(spark, data_dir))))
    return model.reasons(new_leads(spark, data_dir))


def model_store_roundtrip(
    spark: SparkSession, data_dir: str, step: int = 5
) -> DataFrame:
    """Save and reload naive Bayes and one elastic-net path step, then score the new leads."""
    train_df = training_leads(spark, data_dir)
    store, [[path_step]] = run_concurrently(
        spark,
        lambda: create_deployed_model_store(spark, data_dir),
        lambda: fit_regularisation_paths(
            train_df, Vocabulary.fit(train_df), steps=[step]
        ),
    )
    store.save("enet", path_step.model(spark))

    leads = new_leads(spark, data_dir)
    for name in (DEPLOYED_MODEL, "enet"):
        scored = store.load(name).score(leads)
        leads = scored.withColumnRenamed("score", f"{name}_score").drop("predicted")
    is_complete_col = is_complete(leads).alias("is_complete")
    return leads.select("lead_id", is_complete_col, "bayes_score", "enet_score")


def enet_coefficient_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients along the regularisation path, fitted on all complete leads."""
    leads = training_leads(spark, data_dir)
    [path] = fit_regularisation_paths(leads, Vocabulary.fit(leads))
    return tuning.coefficient_table(spark, path)


def enet_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold deviance per penalty, flagging the one-standard-error rule's selection."""
    [path], _ = _fit_cross_validated_paths(spark, data_dir)
    return tuning.penalty_table(spark, path)


def enet_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the complete holdout leads with the elastic net at the cross-validated penalty."""
    [path], holdout = _fit_cross_validated_paths(spark, data_dir)
    scored = select_one_se_step(path).model(spark).score(holdout)
    return scored.select("lead_id", "meeting", "score", "predicted")


def enet_mixing_search(
    spark: SparkSession, data_dir: str, l1_ratios: Sequence[float] = MIXING_VALUES
) -> DataFrame:
    """Compare elastic-net L1 ratios, each at its own cross-validated penalty."""
    paths, _ = _fit_cross_validated_paths(spark, data_dir, l1_ratios)
    return tuning.mixing_table(spark, paths)


def tree_nodes(
    spark: SparkSession, data_dir: str, complexity: float = DEFAULT_COMPLEXITY
) -> DataFrame:
    """Return the split rules and per-node counts of the pruned classification tree."""
    tree, _ = _prepare_tree_and_holdout(spark, data_dir, complexity)
    return tree.describe(spark)


def tree_pruning_table(
    spark: SparkSession,
    data_dir: str,
    complexities: Sequence[float] = COMPLEXITY_VALUES,
) -> DataFrame:
    """Return the tree's size and errors at each complexity value, for choosing a pruning level."""
    tree, holdout = _prepare_tree_and_holdout(spark, data_dir, min(complexities))
    return tuning.pruning_table(tree, holdout, complexities)


def tree_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nested subtree's ten-fold error, for tuning pruning without the holdout set."""
    split, vocabulary = _prepare_split_and_vocabulary(spark, data_dir)
    return tuning.cross_validate_pruning(
        train_rows(drop_incomplete_rows(split)), vocabulary
    )


def tree_holdout_scores(
    spark: SparkSession, data_dir: str, complexity: float = DEFAULT_COMPLEXITY
) -> DataFrame:
    """Return the pruned tree's leaf node and score for each complete holdout lead."""
    tree, holdout = _prepare_tree_and_holdout(spark, data_dir, complexity)
    return tree.score(holdout).select(
        "lead_id", "meeting", "node", "score", "predicted"
    )


def tree_surrogate_scores(
    spark: SparkSession, data_dir: str, complexity: float = DEFAULT_COMPLEXITY
) -> DataFrame:
    """Fit a tree and score every holdout lead, using surrogate splits to handle missing values."""
    split, vocabulary = _prepare_split_and_vocabulary(spark, data_dir)
    tree = DecisionTree.fit(
        train_rows(split), vocabulary, complexity=complexity, surrogates=MAX_SURROGATES
    )
    scored = tree.score(
        filter_holdout_rows(split).withColumn("is_complete", is_complete(split))
    )
    return scored.select(
        "lead_id", "meeting", "is_complete", "node", "score", "predicted"
    )


def svm_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RBF-kernel SVM's decision value for each complete holdout lead."""
    split = with_split(training_leads(spark, data_dir))
    selected = FeatureCorrelations.fit(split, where=IS_TRAIN).select()
    matrix = selected_matrix(split, selected)
    scored = SupportVectorMachine.fit(train_rows(matrix)).score(
        filter_holdout_rows(matrix)
    )
    return scored.select("lead_id", "meeting", "score", "predicted")


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job on the archived CSV export and compare the four models."""
    export_path = table_path(data_dir, "training_csv")
    return train_and_compare(spark, export_path, new_scratch_path(spark, "training"))


def train_on_inferred_columns(
    spark: SparkSession, data_dir: str, label: str = "opportunity"
) -> DataFrame:
    """Run the full training job for `label`, inferring the schema from the CSV export."""
    export_path = table_path(data_dir, "training_csv")
    return train_on_any_columns(
        spark, export_path, new_scratch_path(spark, "training"), label=label
    )


def model_refresh_promotion(
    spark: SparkSession, data_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Fit a candidate on the CRM cohort and promote it if it outperforms the deployed model."""
    return refresh_model(
        spark,
        data_dir,
        cohort,
        create_deployed_model_store(spark, data_dir),
        DEPLOYED_MODEL,
    )
