"""A Gini classification tree with cost-complexity pruning and surrogate splits.

Implements CART (Breiman, Friedman, Olshen and Stone, 1984), as MLlib's tree supports neither
feature. Training is level-wise: one Spark job per level routes rows to the frontier nodes and
finds the best split for each. Cross-validation trees are trained in the same jobs.

A node is split only if the split could survive pruning. Its error count must exceed the cost of
one leaf, so at most 1 / complexity nodes are split per level, regardless of dataset size.
The result is equivalent to growing the full tree and then pruning it.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from leadlight.functions.expressions import map_lookup
from leadlight.functions.scores import classify
from leadlight.models.splits import (
    AGREEMENT,
    PURITY,
    SplitCandidate,
    CodedRows,
    SplitRule,
    RowSelector,
    find_best_splits,
)
from leadlight.operators.blocks import CachedBlocks, packed
from leadlight.operators.encoding import Vocabulary, predictor_level
from leadlight.operators.sampling import fold_number
from leadlight.runtime import create_small_dataframe
from leadlight.schema import DOUBLE, LONG, TEXT, struct

DEFAULT_COMPLEXITY = 0.015
MIN_ROWS_TO_SPLIT = 20
MAX_DEPTH = 30
ROOT_NODE_ID = 1

# Larger blocks contain more repeated values, so there are fewer partial counts to shuffle.
ROWS_PER_BLOCK = 10_000
# Node k of tree t has the global key t * KEYS_PER_TREE + k. Tree 0 is trained on all rows, and
# tree t holds out fold t - 1.
KEYS_PER_TREE = 2 ** (MAX_DEPTH + 1)


class Node(NamedTuple):
    """A node's training row counts and, for internal nodes, its split rules.

    Rows follow the first of `rules` whose predictor is present, falling back to the larger child.
    """

    rows: int = 0
    positives: int = 0
    rules: tuple[SplitRule, ...] = ()
    larger_is_left: bool = False

    @property
    def majority(self) -> int:
        """The majority class, with ties resolved to 0."""
        return int(2 * self.positives > self.rows)

    @property
    def errors(self) -> int:
        """The number of rows misclassified by predicting the majority class."""
        return min(self.positives, self.rows - self.positives)

    @property
    def probability(self) -> float | None:
        """The fraction of rows with label 1, or None for an empty node."""
        return self.positives / self.rows if self.rows else None


@dataclass(frozen=True)
class DecisionTree:
    """A binary tree keyed by node ID: the root is 1, and node k has children 2k and 2k + 1."""

    vocabulary: Vocabulary
    nodes: dict[int, Node]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        vocabulary: Vocabulary,
        label: str = "meeting",
        complexity: float = DEFAULT_COMPLEXITY,
        surrogates: int = 0,
    ) -> "DecisionTree":
        """Grow and prune a tree, with up to `surrogates` surrogate rules per numeric split."""
        with _build_encoded_blocks(df, vocabulary, label, F.lit(0)) as blocks:
            [nodes] = _grow_trees(
                blocks, 1, len(vocabulary.numeric), complexity, surrogates
            )
        return cls(vocabulary, nodes).pruned(complexity)

    @classmethod
    def fit_with_folds(
        cls,
        df: DataFrame,
        vocabulary: Vocabulary,
        folds: int,
        label: str = "meeting",
        complexity: float = DEFAULT_COMPLEXITY,
    ) -> list["DecisionTree"]:
        """Return a tree fitted on all rows, followed by one per fold with that fold held out."""
        with _build_encoded_blocks(df, vocabulary, label, fold_number(folds)) as blocks:
            forest = _grow_trees(
                blocks, 1 + folds, len(vocabulary.numeric), complexity, 0
            )
        return [cls(vocabulary, nodes).pruned(complexity) for nodes in forest]

    @property
    def leaves(self) -> list[int]:
        """The IDs of the leaf nodes."""
        return [node_id for node_id, node in self.nodes.items() if not node.rules]

    def leaf_above(self, node_id: int) -> int:
        """Return the ID of the ancestor leaf that a pruned node was collapsed into."""
        while node_id not in self.nodes:
            node_id //= 2
        return node_id

    @property
    def errors(self) -> int:
        """The number of misclassified training rows."""
        return sum(self.nodes[leaf].errors for leaf in self.leaves)

    def pruned(self, complexity: float | Fraction) -> "DecisionTree":
        """Return the smallest subtree that minimises errors + complexity * root errors * leaves."""
        return replace(self, nodes=_prune(self.nodes, complexity))

    def subtrees(
        self, min_complexity: float
    ) -> Iterator[tuple[Fraction, "DecisionTree"]]:
        """Yield the pruning path from `min_complexity` as (lowest complexity, subtree) pairs."""
        complexity = Fraction(str(min_complexity))
        while True:
            tree = self.pruned(complexity)
            yield complexity, tree
            if len(tree.nodes) == 1:
                return
            stats = {leaf: (tree.nodes[leaf].errors, 1) for leaf in tree.leaves}
            gains_per_leaf = []
            for node_id in sorted(tree.nodes.keys() - stats.keys(), reverse=True):
                errors, leaves = map(
                    sum, zip(stats[2 * node_id], stats[2 * node_id + 1])
                )
                stats[node_id] = errors, leaves
                gains_per_leaf.append(
                    Fraction(tree.nodes[node_id].errors - errors, leaves - 1)
                )
            complexity = min(gains_per_leaf) / tree.nodes[ROOT_NODE_ID].errors

    def leaf(self, node_id: int = ROOT_NODE_ID) -> Column:
        """Build a column of the leaf ID reached from `node_id`, reading only split predictors."""
        node = self.nodes[node_id]
        if not node.rules:
            return F.lit(node_id).cast("long")
        goes_left = F.coalesce(
            *map(self._goes_left, node.rules), F.lit(node.larger_is_left)
        )
        return F.when(goes_left, self.leaf(2 * node_id)).otherwise(
            self.leaf(2 * node_id + 1)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the predictors with `node` (leaf ID), `score` (probability) and `predicted`."""
        leaf_scores = {str(leaf): self.nodes[leaf].probability for leaf in self.leaves}
        return (
            df.withColumn("node", self.leaf())
            .drop(*self.vocabulary.predictors)
            .withColumn(
                "score", map_lookup(F.col("node").cast("string"), leaf_scores, "double")
            )
            .withColumn("predicted", classify(F.col("score")))
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with the `threshold` or `left_levels` of its left branch."""

        def describe_rule(
            rule: SplitRule,
        ) -> tuple[str, float | None, list[str] | None]:
            predictor = self.vocabulary.predictors[rule.column]
            if rule.threshold is not None:
                return predictor, rule.threshold, None
            return (
                predictor,
                None,
                [self.vocabulary.levels[predictor][i] for i in rule.levels],
            )

        records = [
            (node_id, node.rows, node.positives, node.probability)
            + (describe_rule(node.rules[0]) if node.rules else (None, None, None))
            for node_id, node in sorted(self.nodes.items())
            if node.rows
        ]
        schema = struct(
            node=LONG,
            train_rows=LONG,
            meetings=LONG,
            probability=DOUBLE,
            predictor=TEXT,
            threshold=DOUBLE,
            left_levels=ArrayType(TEXT),
        )
        return create_small_dataframe(spark, records, schema)

    def _goes_left(self, rule: SplitRule) -> Column:
        """Build a rule's left-branch predicate, which is null for a missing numeric value."""
        predictor = self.vocabulary.predictors[rule.column]
        if rule.threshold is None:
            rule_levels = {
                self.vocabulary.levels[predictor][i]: True for i in rule.levels
            }
            matches = map_lookup(
                predictor_level(predictor), rule_levels, "boolean"
            ).isNotNull()
        else:
            matches = F.expr(f"nanvl(double(`{predictor}`), NULL)") <= rule.threshold
        return ~matches if rule.flipped else matches


Forest = Sequence[dict[int, Node]]


def _build_encoded_blocks(
    df: DataFrame, vocabulary: Vocabulary, label: str, fold: Column
) -> AbstractContextManager[CachedBlocks]:
    encoded_df, features = vocabulary.coded(df)
    vector = F.concat(F.array(label, fold).cast("array<double>"), features)
    return packed(
        encoded_df, vector, lambda matrix: tuple(CodedRows.of(matrix)), ROWS_PER_BLOCK
    )


def _grow_trees(
    blocks: CachedBlocks,
    num_trees: int,
    num_numeric: int,
    complexity: float,
    surrogates: int,
) -> Forest:
    """Grow the trees level by level until no new split could survive pruning."""
    if complexity <= 0:
        raise ValueError(
            "the complexity must be positive; it bounds the size of the tree"
        )
    forest = [{ROOT_NODE_ID: Node()} for _ in range(num_trees)]
    frontier = uncounted = [
        tree * KEYS_PER_TREE + ROOT_NODE_ID for tree in range(num_trees)
    ]
    while True:
        _count_node_rows(blocks, forest, uncounted)
        if not (splittable := _find_splittable_leaves(forest, frontier, complexity)):
            return forest
        splits = find_best_splits(
            blocks, _make_row_selector(forest, splittable), num_numeric, PURITY
        )
        surrogate_rules = _find_surrogate_splits(
            blocks, forest, splits, num_numeric, surrogates
        )

        frontier, uncounted = [], []
        for key, [split] in splits.items():
            tree, node_id = divmod(key, KEYS_PER_TREE)
            node = forest[tree][node_id]
            left = Node(*split.left)
            right = Node(*split.right)
            rules = (split.rule, *surrogate_rules.get(key, ()))
            forest[tree][node_id] = node._replace(
                rules=rules, larger_is_left=left.rows > right.rows
            )
            forest[tree].update({2 * node_id: left, 2 * node_id + 1: right})
            frontier += [key + node_id, key + node_id + 1]
            if left.rows + right.rows < node.rows:
                uncounted += frontier[-2:]


def _find_splittable_leaves(
    forest: Forest, frontier: Sequence[int], complexity: float
) -> set[int]:
    """Return the keys of eligible frontier leaves whose split could survive pruning."""
    keys = set()
    for tree, nodes in enumerate(forest):
        frontier_ids = {
            key % KEYS_PER_TREE for key in frontier if key // KEYS_PER_TREE == tree
        }
        for node_id in frontier_ids & _prune(nodes, complexity, frontier_ids).keys():
            can_split = (
                nodes[node_id].rows >= MIN_ROWS_TO_SPLIT and node_id < 2**MAX_DEPTH
            )
            if can_split and nodes[node_id].errors > _leaf_cost(nodes, complexity):
                keys.add(tree * KEYS_PER_TREE + node_id)
    return keys


def _make_row_selector(forest: Forest, keys: Collection[int]) -> RowSelector:
    """Build a selector that yields the training row indices and labels of the given leaves."""

    def select_rows(block: CodedRows) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for tree in {key // KEYS_PER_TREE for key in keys}:
            for leaf, indices in _route_to_leaves(
                forest[tree], block, np.flatnonzero(block.folds != tree - 1)
            ):
                if (key := tree * KEYS_PER_TREE + leaf) in keys:
                    yield key, indices, block.labels[indices]

    return select_rows


def _count_node_rows(blocks: CachedBlocks, forest: Forest, keys: Sequence[int]) -> None:
    """Update row counts in place for roots and for children of splits with missing values."""
    select_rows = _make_row_selector(forest, keys)

    def count_block(block: tuple) -> np.ndarray:
        counts = np.zeros((len(keys), 2))
        for key, indices, labels in select_rows(CodedRows(*block)):
            counts[keys.index(key)] = len(indices), labels.sum()
        return counts

    for key, counts in zip(
        keys, blocks.total(count_block, (len(keys), 2)) if keys else ()
    ):
        forest[key // KEYS_PER_TREE][key % KEYS_PER_TREE] = Node(*map(int, counts))


def _find_surrogate_splits(
    blocks: CachedBlocks,
    forest: Forest,
    splits: dict[int, list[SplitCandidate]],
    num_numeric: int,
    limit: int,
) -> dict[int, list[SplitRule]]:
    """Find the best surrogates for each new numeric split, using rows where its value is present.

    A surrogate is kept only if its agreement beats routing every row to the larger child.
    """
    rules = {
        key: split.rule
        for key, [split] in splits.items()
        if split.rule.column < num_numeric
    }
    baselines = {
        key: max(split.left[0], split.right[0]) for key, [split] in splits.items()
    }
    if not (limit and rules):
        return {}
    select_rows = _make_row_selector(forest, rules)

    def select_routed(block: CodedRows) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for key, indices, _ in select_rows(block):
            left = rules[key].goes_left(
                block.values[block.cells[rules[key].column, indices]]
            )
            yield key, indices[~np.isnan(left)], left[~np.isnan(left)] == 1

    surrogates = {}
    for key, candidates in find_best_splits(
        blocks, select_routed, num_numeric, AGREEMENT, limit + 1
    ).items():
        eligible = (
            split for split in candidates if split.rule.column != rules[key].column
        )
        surrogates[key] = [
            split.rule for split in eligible if split.merit > baselines[key]
        ][:limit]
    return surrogates


def _leaf_cost(nodes: dict[int, Node], complexity: float | Fraction) -> Fraction:
    return Fraction(str(complexity)) * nodes[ROOT_NODE_ID].errors


def _prune(
    nodes: dict[int, Node],
    complexity: float | Fraction,
    frontier_ids: Collection[int] = (),
) -> dict[int, Node]:
    """Return the minimum-cost subtree, assuming leaves in `frontier_ids` can be split perfectly."""
    leaf_cost = _leaf_cost(nodes, complexity)

    def prune_node(node_id: int) -> tuple[Fraction, dict[int, Node]]:
        node = nodes[node_id]
        cost = leaf_cost + (
            min(node.errors, leaf_cost) if node_id in frontier_ids else node.errors
        )
        if node.rules:
            (left_cost, left), (right_cost, right) = prune_node(
                2 * node_id
            ), prune_node(2 * node_id + 1)
            if left_cost + right_cost < cost:
                return left_cost + right_cost, {node_id: node, **left, **right}
        return cost, {node_id: node._replace(rules=())}

    return prune_node(ROOT_NODE_ID)[1]


def _route_to_leaves(
    nodes: dict[int, Node],
    block: CodedRows,
    indices: np.ndarray,
    node_id: int = ROOT_NODE_ID,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf ID under `node_id` with the indices of the rows routed to it."""
    node = nodes[node_id]
    if not node.rules:
        yield node_id, indices
        return
    left = np.full(len(indices), np.nan)
    for rule in node.rules:
        unrouted = np.isnan(left)
        left[unrouted] = rule.goes_left(
            block.values[block.cells[rule.column, indices[unrouted]]]
        )
    left = np.where(np.isnan(left), node.larger_is_left, left == 1)
    yield from _route_to_leaves(nodes, block, indices[left], 2 * node_id)
    yield from _route_to_leaves(nodes, block, indices[~left], 2 * node_id + 1)
