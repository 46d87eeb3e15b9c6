"""Hyperparameter tuning reports for elastic net penalty and mixing, and for tree pruning."""

from collections.abc import Iterable, Sequence
from itertools import pairwise
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlight.models.elastic_net import PathStep, select_one_se_step
from leadlight.models.tree import ROOT_NODE_ID, DecisionTree
from leadlight.operators.encoding import Vocabulary
from leadlight.operators.sampling import fold_number
from leadlight.runtime import create_small_dataframe
from leadlight.schema import BOOLEAN, DOUBLE, INT, LONG, TEXT, struct


def coefficient_table(spark: SparkSession, path: Sequence[PathStep]) -> DataFrame:
    """Return coefficients per step and feature, including zeros; empty if a class was absent."""
    records = [
        (fit.step, feature, fit.penalty, coefficient)
        for fit in path
        if fit.saw_both_labels
        for feature, coefficient in fit.coefficients().items()
    ]
    schema = struct(step=INT, feature=TEXT, penalty=DOUBLE, coefficient=DOUBLE)
    return create_small_dataframe(spark, records, schema)


def penalty_table(spark: SparkSession, path: Sequence[PathStep]) -> DataFrame:
    """Return cross-validated deviance per step, flagging the one-standard-error selection."""
    records = [
        (
            fit.step,
            fit.penalty,
            fit.mean_deviance,
            fit.std_error,
            fit is select_one_se_step(path),
        )
        for fit in path
    ]
    schema = struct(
        step=INT, penalty=DOUBLE, mean_deviance=DOUBLE, std_error=DOUBLE, chosen=BOOLEAN
    )
    return create_small_dataframe(spark, records, schema)


def mixing_table(spark: SparkSession, paths: Sequence[Sequence[PathStep]]) -> DataFrame:
    """Return the selected step for each mixing value.

    `best` flags the lowest deviance, with ties broken by the lower mixing value.
    """
    selected_fits = [select_one_se_step(path) for path in paths]
    best_fit = min(selected_fits, key=lambda fit: (fit.mean_deviance, fit.mixing))
    records = [
        (
            round(100 * fit.mixing),
            fit.penalty * 2**fit.step,
            fit.step,
            fit.mean_deviance,
            int(np.count_nonzero(fit.weights[1:])),
            fit is best_fit,
        )
        for fit in selected_fits
    ]
    schema = struct(
        mixing_percent=INT,
        top_penalty=DOUBLE,
        chosen_step=INT,
        mean_deviance=DOUBLE,
        nonzero_features=INT,
        best=BOOLEAN,
    )
    return create_small_dataframe(spark, records, schema)


def pruning_table(
    tree: DecisionTree,
    holdout_df: DataFrame,
    complexities: Sequence[float],
    label: str = "meeting",
) -> DataFrame:
    """Return the tree's leaf and error counts after further pruning at each complexity.

    The pruned trees are nested, so the holdout set is scored once and counted by leaf and label.
    """
    leaf_counts = (
        tree.score(holdout_df).groupBy("node", label).agg(F.count("*")).collect()
    )
    records = []
    for complexity in complexities:
        pruned_tree = tree.pruned(complexity)
        records.append(
            (
                round(1000 * complexity),
                len(pruned_tree.leaves),
                pruned_tree.nodes[ROOT_NODE_ID].errors,
                pruned_tree.errors,
                sum(count for _, _, count in leaf_counts),
                _count_errors(pruned_tree, leaf_counts),
            )
        )
    schema = struct(
        cp_per_mille=INT,
        leaves=INT,
        root_errors=LONG,
        train_errors=LONG,
        test_rows=LONG,
        test_errors=LONG,
    )
    return create_small_dataframe(holdout_df.sparkSession, records, schema)


def cross_validate_pruning(
    df: DataFrame,
    vocabulary: Vocabulary,
    label: str = "meeting",
    folds: int = 10,
    lowest: float = 0.01,
) -> DataFrame:
    """Cross-validate each nested subtree and select one by the one-standard-error rule.

    A subtree is optimal over a range of complexities, so each fold's tree is pruned at the
    geometric midpoint of that range. All trees train in the same jobs; one more evaluates them.
    """
    full_tree, *cv_trees = DecisionTree.fit_with_folds(
        df, vocabulary, folds, label, lowest
    )
    leaf = F.coalesce(
        *(F.when(F.col("fold") == i, tree.leaf()) for i, tree in enumerate(cv_trees))
    )
    grouped = df.withColumn("fold", fold_number(folds)).groupBy(
        "fold", leaf.alias("node"), label
    )
    fold_counts = [[] for _ in cv_trees]
    for fold, *leaf_count in grouped.count().collect():
        fold_counts[fold].append(leaf_count)

    num_rows = full_tree.nodes[ROOT_NODE_ID].rows
    complexities, subtrees = zip(*full_tree.subtrees(lowest))
    midpoints = [*(sqrt(low * high) for low, high in pairwise(complexities)), 1.0]
    cv_errors = [
        sum(
            _count_errors(tree.pruned(cp), counts)
            for tree, counts in zip(cv_trees, fold_counts)
        )
        for cp in midpoints
    ]
    std_errors = [
        sqrt(errors * (1 - errors / max(num_rows, 1))) for errors in cv_errors
    ]
    threshold = min(cv_errors) + std_errors[cv_errors.index(min(cv_errors))]
    min_leaves = min(
        len(tree.leaves)
        for tree, errors in zip(subtrees, cv_errors)
        if errors <= threshold
    )
    records = [
        (
            len(tree.leaves),
            float(cp),
            num_rows,
            tree.errors,
            errors,
            se,
            len(tree.leaves) == min_leaves,
        )
        for cp, tree, errors, se in zip(complexities, subtrees, cv_errors, std_errors)
    ]
    schema = struct(
        leaves=INT,
        complexity=DOUBLE,
        train_rows=LONG,
        train_errors=LONG,
        cv_errors=LONG,
        std_error=DOUBLE,
        chosen=BOOLEAN,
    )
    return create_small_dataframe(df.sparkSession, records if num_rows else [], schema)


def _count_errors(
    pruned_tree: DecisionTree, leaf_counts: Iterable[Sequence[int]]
) -> int:
    """Count a pruned tree's errors from the original tree's (leaf, true label, count) records."""
    return sum(
        count
        for node_id, true_label, count in leaf_counts
        if pruned_tree.nodes[pruned_tree.leaf_above(node_id)].majority != true_label
    )
