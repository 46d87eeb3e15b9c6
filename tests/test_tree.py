"""Tests comparing the decision tree with a brute-force reference implementation."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from leadlight.models import splits
from leadlight.models.tree import ROOT_NODE_ID, DecisionTree
from leadlight.models.tuning import cross_validate_pruning
from leadlight.operators.encoding import Vocabulary
from leadlight.operators.sampling import fold_number
from leadlight.queries import models
from tests.support import (
    make_dataframe,
    get_physical_plan,
    load_training_frame,
    to_sorted_tuples,
)


def impurity(labels):
    return labels.sum() * (1 - labels.mean())


def enumerate_splits(pdf):
    """Yield a left-child mask for every numeric threshold and categorical level subset."""
    for column in ("x", "z"):
        yield from (
            pdf[column].to_numpy() <= threshold for threshold in set(pdf[column])
        )
    levels = sorted(set(pdf["g"]))
    for size in range(1, len(levels)):
        yield from (
            pdf["g"].isin(left_levels).to_numpy()
            for left_levels in combinations(levels, size)
        )


def brute_force_leaves(pdf, leaf_cost):
    """Grow a full tree by exhaustive search, prune it and return (rows, meetings) per leaf."""
    labels = pdf["meeting"].to_numpy()
    single_leaf = [(len(labels), labels.sum())]
    valid_splits = [
        mask for mask in enumerate_splits(pdf) if 7 <= mask.sum() <= len(pdf) - 7
    ]
    if len(pdf) < 20 or not valid_splits:
        return single_leaf
    left_mask = min(
        valid_splits, key=lambda mask: impurity(labels[mask]) + impurity(labels[~mask])
    )
    subtree_leaves = brute_force_leaves(pdf[left_mask], leaf_cost) + brute_force_leaves(
        pdf[~left_mask], leaf_cost
    )

    def compute_cost(leaves):
        return sum(
            min(positives, size - positives) + leaf_cost for size, positives in leaves
        )

    return (
        subtree_leaves
        if compute_cost(subtree_leaves) < compute_cost(single_leaf) - 1e-9
        else single_leaf
    )


def get_decision_path(nodes, lead):
    """Return the node IDs on a lead's root-to-leaf path, following the rules in `nodes`."""
    path = [ROOT_NODE_ID]
    while (node := nodes[path[-1]]).predictor:
        value = lead[node.predictor]
        goes_left = (
            value in node.left_levels
            if node.threshold is None
            else value <= node.threshold
        )
        path.append(2 * path[-1] + (not goes_left))
    return path


@pytest.mark.parametrize("complexity", [0.015, 0.05])
def test_early_stopping_matches_pruned_full_tree(spark, complexity):
    rng = np.random.default_rng(5)
    row_count = 900
    leads_pdf = pd.DataFrame(
        {
            "lead_id": np.arange(row_count).astype(str),
            "x": rng.integers(-40, 40, row_count),
            "z": rng.integers(0, 60, row_count),
            "g": rng.choice(list("abcde"), row_count),
        }
    )
    # No single split helps on this XOR target, so stopping at an unhelpful one would miss the tree.
    xor_signal = (leads_pdf["x"] > 0) ^ (leads_pdf["z"] > 20) ^ (leads_pdf["g"] == "c")
    leads_pdf["meeting"] = (
        rng.random(row_count) < np.where(xor_signal, 0.7, 0.05)
    ).astype(int)
    leads_df = spark.createDataFrame(leads_pdf)
    tree = DecisionTree.fit(
        leads_df, Vocabulary.fit(leads_df, ["x", "z", "g"]), complexity=complexity
    )
    expected = brute_force_leaves(
        leads_pdf, complexity * tree.nodes[ROOT_NODE_ID].errors
    )
    assert len(expected) > 3
    assert sorted(tree.nodes[leaf][:2] for leaf in tree.leaves) == sorted(expected)


def test_reported_rules_reproduce_node_counts_and_holdout_scores(spark, awkward_data):
    leads_pdf = load_training_frame(awkward_data).query("complete")
    nodes = {row.node: row for row in models.tree_nodes(spark, awkward_data).collect()}
    paths = leads_pdf.apply(lambda lead: get_decision_path(nodes, lead), axis=1)
    labels_by_node = (
        leads_pdf.assign(node=paths)
        .query("train")
        .explode("node")
        .groupby("node")["meeting"]
    )
    expected_counts = {
        node: (len(labels), labels.sum()) for node, labels in labels_by_node
    }
    assert expected_counts == {
        node: (row.train_rows, row.meetings) for node, row in nodes.items()
    }

    scored_rows = models.tree_holdout_scores(spark, awkward_data).collect()
    expected_scores = {
        i: (path[-1], nodes[path[-1]].probability)
        for i, path in paths[~leads_pdf.train].items()
    }
    assert {
        row.lead_id: (row.node, row.score) for row in scored_rows
    } == expected_scores

    pruning_table = sorted(models.tree_pruning_table(spark, awkward_data).collect())
    assert [row.cp_per_mille for row in pruning_table] == [10, 15, 30, 50, 100, 1000]
    assert (
        pruning_table[1].leaves == (len(nodes) + 1) // 2
        and pruning_table[-1].leaves == 1
    )
    assert pruning_table[1][4:] == (
        len(scored_rows),
        sum(row.predicted != row.meeting for row in scored_rows),
    )
    for entry in pruning_table:
        leaf_cost = entry.cp_per_mille * entry.root_errors
        costs = [
            1000 * row.train_errors + leaf_cost * row.leaves for row in pruning_table
        ]
        assert costs[pruning_table.index(entry)] == min(costs)


@pytest.mark.parametrize("rows_per_task", [30, 1_000_000])
def test_shifting_predictor_changes_only_threshold(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(splits, "MAX_ROWS_PER_TASK", rows_per_task)
    for shift in (0, 10**12):
        df = spark.range(2_000).selectExpr(
            "string(id) AS lead_id",
            f"id % 400 + {shift} AS x",
            "int(id % 400 >= 200) AS meeting",
        )
        tree = DecisionTree.fit(df, Vocabulary.fit(df, ["x"]))
        assert (tree.nodes[ROOT_NODE_ID].rules[0].threshold, tree.errors) == (
            199 + shift,
            0,
        )
        assert to_sorted_tuples(tree.score(df).groupBy("node").count()) == [
            (2, 1_000),
            (3, 1_000),
        ]
    assert "Arrow" not in get_physical_plan(tree.score(df))


def test_categorical_split_adds_levels_to_meet_min_leaf_size(spark):
    samples = [("a", 1)] * 6 + [("b", 1)] + [("b", 0)] * 999 + [("c", 0)] * 2
    rows = [(str(n), *sample) for n, sample in enumerate(samples)]
    df = make_dataframe(spark, "lead_id string, g string, meeting int", rows)
    tree = DecisionTree.fit(df, Vocabulary.fit(df, ["g"]))
    assert (tree.describe(spark).first().left_levels, tree.errors) == (["a", "c"], 3)


def test_categorical_split_maximizes_gain_over_valid_subsets():
    rng = np.random.default_rng(0)
    for _ in range(500):
        counts = rng.choice([1, 2, 3, 4, 5, 6, 8, 15, 200], rng.integers(2, 9))
        positives = rng.binomial(counts, rng.choice([0.02, 0.3, 0.95], len(counts)))
        subsets = np.arange(2 ** len(counts))[:, None] >> np.arange(len(counts)) & 1
        subsets = subsets[np.minimum(subsets @ counts, (1 - subsets) @ counts) >= 7]
        purity = sum(
            (side @ positives) ** 2 / (side @ counts) for side in (subsets, 1 - subsets)
        )
        best_gain = np.max(purity - positives.sum() ** 2 / counts.sum(), initial=0)
        assert counts.sum() < 20 or splits.purest_division(counts, positives)[
            0
        ] == pytest.approx(best_gain)


def test_cross_validation_matches_independent_fold_fits(spark):
    df = spark.range(600).selectExpr(
        "string(id) AS lead_id",
        "id % 30 AS x",
        "int(pmod(hash(id), 10) < if(x < 10, 9, if(x < 25, 1, 7))) AS meeting",
    )
    vocabulary = Vocabulary.fit(df, ["x"])
    cv_results = sorted(
        cross_validate_pruning(df, vocabulary, folds=2, lowest=0.1).collect()
    )
    assert [row.leaves for row in cv_results] == [1, 2, 3] and cv_results[
        -1
    ].complexity == 0.1
    for smaller, larger in zip(cv_results, cv_results[1:]):
        error_reduction = smaller.train_errors - larger.train_errors
        assert smaller.complexity == pytest.approx(
            error_reduction / cv_results[0].train_errors
        )

    cp_midpoints = [
        1,
        *(
            (a.complexity * b.complexity) ** 0.5
            for a, b in zip(cv_results, cv_results[1:])
        ),
    ]
    expected_errors = np.zeros(3)
    for fold in range(2):
        tree = DecisionTree.fit(
            df.where(fold_number(2) != fold), vocabulary, complexity=0.1
        )
        scored_dfs = (
            tree.pruned(cp).score(df.where(fold_number(2) == fold))
            for cp in cp_midpoints
        )
        expected_errors += [
            scored_df.where("predicted != meeting").count() for scored_df in scored_dfs
        ]
    assert [row.cv_errors for row in cv_results] == expected_errors.tolist()
    assert [row.std_error for row in cv_results] == pytest.approx(
        np.sqrt(expected_errors * (1 - expected_errors / 600))
    )
    assert [row.chosen for row in cv_results] == [False, False, True]


def test_missing_numeric_values_use_best_available_surrogate(spark):
    df = spark.range(1_000).selectExpr(
        "string(id) AS lead_id",
        "int(id >= 700) AS meeting",
        "if(id % 25 = 0, NULL, id) AS x",
        "int(id < 700 != (id % 10 = 1)) AS mirror",
        "if(id < 700 != (id % 5 = 2), 'low', 'high') AS g",
    )
    tree = DecisionTree.fit(df, Vocabulary.fit(df, ["x", "mirror", "g"]), surrogates=5)
    assert [rule.column for rule in tree.nodes[ROOT_NODE_ID].rules] == [0, 1, 2]
    assert [tree.nodes[leaf][:2] for leaf in (2, 3)] == [(700, 0), (300, 300)]

    cases = [
        (900, 1, "low", 1.0),
        (None, 0, "low", 1.0),
        (None, 1, "high", 0.0),
        (None, None, "high", 1.0),
        (None, None, "unseen", 0.0),
    ]
    scored_df = tree.score(
        make_dataframe(spark, "x long, mirror int, g string, wanted double", cases)
    )
    assert [row.score - row.wanted for row in scored_df.collect()] == [0] * len(cases)
