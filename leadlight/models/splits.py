"""Distributed split search for the open nodes of a decision tree.

Rows are counted per node, predictor and distinct value. Tasks then search numeric predictors using
cumulative sums and categorical predictors using each level's positive rate. Only the best rules
are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from leadlight.operators.blocks import MAX_ROWS_PER_TASK, CachedBlocks
from leadlight.operators.skew import (
    group_sum,
    with_window_measures,
    position,
    running_sum,
    top_n_per_group,
)
from leadlight.runtime import checkpoint
from leadlight.schema import BOOLEAN, DOUBLE, LONG, struct

MIN_ROWS_PER_CHILD = 7

_COUNTS_SCHEMA = struct(node=LONG, column=LONG, value=DOUBLE, rows=LONG, positives=LONG)
_CANDIDATES_SCHEMA = struct(
    node=LONG,
    column=LONG,
    threshold=DOUBLE,
    levels=ArrayType(LONG),
    flipped=BOOLEAN,
    merit=DOUBLE,
    left_rows=LONG,
    left_positives=LONG,
    right_rows=LONG,
    right_positives=LONG,
)


class SplitRule(NamedTuple):
    """Routes values up to `threshold`, or level indices in `levels`, left (right if `flipped`)."""

    column: int
    threshold: float | None = None
    levels: tuple[int, ...] = ()
    flipped: bool = False

    def goes_left(self, values: np.ndarray) -> np.ndarray:
        """Return 1 for values routed left, 0 for values routed right and NaN for missing values."""
        if self.threshold is None:
            matches = np.isin(np.nan_to_num(values).astype(int), self.levels)
        else:
            matches = values <= self.threshold
        return np.where(np.isnan(values), np.nan, matches != self.flipped)


class SplitCandidate(NamedTuple):
    """A rule, its score, and the (rows, positives) counts of matching and non-matching rows."""

    rule: SplitRule
    merit: float
    left: tuple[int, int]
    right: tuple[int, int]


class CodedRows(NamedTuple):
    """A dictionary-encoded training block. Predictor c of row r is `values[cells[c, r]]`."""

    labels: np.ndarray
    folds: np.ndarray
    cells: np.ndarray
    values: np.ndarray
    column_of_value: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "CodedRows":
        """Encode a matrix whose columns are the label, the fold and the predictors."""
        labels, folds, *predictors = matrix.T
        distinct, indices = zip(
            *(np.unique(column, return_inverse=True) for column in predictors)
        )
        sizes = np.array([len(values) for values in distinct])
        cells = (indices + (sizes.cumsum() - sizes)[:, None]).astype(np.int32)
        columns = np.repeat(np.arange(len(sizes)), sizes)
        return cls(
            labels == 1,
            folds.astype(np.int16),
            cells,
            np.concatenate(distinct),
            columns,
        )


# Yields (node key, row indices in the block, positive mask for those rows) per node to search.
RowSelector = Callable[[CodedRows], Iterable[tuple[int, np.ndarray, np.ndarray]]]


class SplitCriterion(NamedTuple):
    """Scoring functions for numeric and categorical splits.

    `rate` takes the row and positive counts on each side of the thresholds and returns scores and
    flip flags. `divide` takes per-level counts and returns a score, a level mask and a flip flag.
    """

    rate: Callable[..., tuple[np.ndarray, np.ndarray]]
    divide: Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray, bool]]


def purity(
    left: np.ndarray,
    left_ones: np.ndarray,
    right: np.ndarray,
    right_ones: np.ndarray,
    least: int = MIN_ROWS_PER_CHILD,
) -> tuple[np.ndarray, np.ndarray]:
    """Score splits by Gini gain, or 0 if a child has under `least` rows. No split is flipped."""
    rate_diff = left_ones / np.maximum(left, 1) - right_ones / np.maximum(right, 1)
    gain = (
        (np.minimum(left, right) >= least)
        * left
        / (left + right)
        * right
        * rate_diff**2
    )
    return gain, np.zeros_like(gain, bool)


def agreement(
    low: np.ndarray, low_lefts: np.ndarray, high: np.ndarray, high_lefts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the rows where each surrogate agrees with the primary split, flipping it if better."""
    unflipped = low_lefts + high - high_lefts
    flipped = high_lefts + low - low_lefts
    return np.maximum(unflipped, flipped), flipped > unflipped


def purest_division(
    rows: np.ndarray, positives: np.ndarray
) -> tuple[float, np.ndarray, bool]:
    """Find the valid categorical split with the highest Gini gain and select its smaller side.

    For two classes the optimal split is a prefix of the levels sorted by positive rate. If that
    leaves a child too small, the best valid split may instead be a short prefix or suffix plus
    any one other level, or a subset of rare levels.
    """
    total_rows = rows.sum()
    total_positives = positives.sum()

    def gain(
        left: np.ndarray, left_positives: np.ndarray, least: int = MIN_ROWS_PER_CHILD
    ) -> np.ndarray:
        return purity(
            left,
            left_positives,
            total_rows - left,
            total_positives - left_positives,
            least,
        )[0]

    order = np.argsort(positives / rows, kind="stable")
    prefix_sums = rows[order].cumsum(), positives[order].cumsum()
    subsets = [order[: gain(*prefix_sums).argmax() + 1]]
    if gain(*prefix_sums, least=1).max() > gain(*prefix_sums).max():
        for ranked, sign in ((order, -1), (order[::-1], 1)):
            subsets += _best_level_subsets(ranked, rows, sign * positives)
            for size in range(
                np.searchsorted(rows[ranked].cumsum(), MIN_ROWS_PER_CHILD) + 1
            ):
                prefix, rest = np.split(ranked, [size])
                extended_gains = gain(
                    rows[prefix].sum() + rows[rest],
                    positives[prefix].sum() + positives[rest],
                )
                subsets.append(
                    np.append(
                        prefix,
                        rest[extended_gains == extended_gains.max(initial=0)][:1],
                    )
                )
    gains = [gain(rows[subset].sum(), positives[subset].sum()) for subset in subsets]
    level_mask = np.isin(np.arange(len(rows)), subsets[np.argmax(gains)])
    return (
        max(gains),
        level_mask if 2 * rows[level_mask].sum() <= total_rows else ~level_mask,
        False,
    )


def closest_division(
    rows: np.ndarray, lefts: np.ndarray
) -> tuple[float, np.ndarray, bool]:
    """Route each level by majority vote and select those routed against the overall majority."""
    rights = rows - lefts
    left_is_larger = bool(lefts.sum() > rights.sum())
    minority_mask = rights > lefts if left_is_larger else lefts > rights
    return np.maximum(lefts, rights).sum(), minority_mask, left_is_larger


PURITY = SplitCriterion(purity, purest_division)
AGREEMENT = SplitCriterion(agreement, closest_division)


def find_best_splits(
    blocks: CachedBlocks,
    select: RowSelector,
    first_categorical: int,
    criterion: SplitCriterion,
    top_n: int = 1,
) -> dict[int, list[SplitCandidate]]:
    """Return the best rule for each of the `top_n` predictors per selected node, best first.

    Predictors from index `first_categorical` on are categorical. Rules scoring 0 are omitted.
    """
    counts_df = blocks.to_rows(
        partial(_compute_block_histogram, select), _COUNTS_SCHEMA
    )

    def search_group(group: pa.Table) -> pa.Table:
        return _search_node_splits(group, first_categorical, criterion)[:top_n]

    if blocks.row_count <= MAX_ROWS_PER_TASK:
        best_df = counts_df.groupBy("node").applyInArrow(
            search_group, _CANDIDATES_SCHEMA
        )
    else:
        ranges = _range_partition_counts(counts_df, first_categorical).groupBy(
            "node", "column", "stretch"
        )
        scored_df = ranges.applyInArrow(search_group, _CANDIDATES_SCHEMA).withColumn(
            "demerit", -F.col("merit")
        )
        best_per_column_df = top_n_per_group(
            scored_df, ["node", "column"], ["demerit", "threshold"], 1
        )
        best_df = top_n_per_group(
            best_per_column_df, ["node"], ["demerit", "column"], top_n
        )

    candidates_by_node = defaultdict(list)
    for row in sorted(best_df.collect(), key=lambda row: (-row.merit, row.column)):
        rule = SplitRule(
            row.column, row.threshold, tuple(row.levels or ()), row.flipped
        )
        child_counts = (row.left_rows, row.left_positives), (
            row.right_rows,
            row.right_positives,
        )
        candidates_by_node[row.node].append(
            SplitCandidate(rule, row.merit, *child_counts)
        )
    return candidates_by_node


def _compute_block_histogram(select: RowSelector, fields: tuple) -> list[np.ndarray]:
    """Count a block's selected rows and positives per node, column and non-missing value."""
    block = CodedRows(*fields)
    histograms = []
    not_missing = ~np.isnan(block.values)
    for node, rows, is_positive in select(block):
        cells = block.cells[:, rows]
        counts = np.bincount(cells.ravel(), minlength=len(not_missing))
        positives = np.bincount(
            cells[:, is_positive].ravel(), minlength=len(not_missing)
        )
        observed = np.flatnonzero(counts * not_missing)
        per_value = (block.column_of_value, block.values, counts, positives)
        histograms.append(
            [np.full(len(observed), node), *(array[observed] for array in per_value)]
        )
    return [np.concatenate(parts) for parts in zip(*histograms)]


def _range_partition_counts(counts: DataFrame, first_categorical: int) -> DataFrame:
    """Aggregate the counts and partition each numeric predictor's values into task-sized ranges.

    Every value carries cumulative and total counts, so each range can be searched independently.
    """
    count_cols = ("rows", "positives")
    totals_df = counts.groupBy("node", "column", "value").agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )
    measures = {f"left_{name}": running_sum(name) for name in count_cols}
    measures |= {f"all_{name}": group_sum(name) for name in count_cols}
    cumulative_df = with_window_measures(
        checkpoint(totals_df), ["node", "column"], ["value"], nth=position(), **measures
    )
    is_numeric = F.col("column") < first_categorical
    return cumulative_df.withColumn(
        "stretch", F.when(is_numeric, F.expr(f"nth DIV {MAX_ROWS_PER_TASK}"))
    )


def _search_node_splits(
    counts: pa.Table, first_categorical: int, criterion: SplitCriterion
) -> pa.Table:
    """Return the best rule for each column in one node's counts, best first."""
    keys = ["column", "value"]
    measures = [
        name for name in counts.column_names if name.endswith(("rows", "positives"))
    ]
    histogram = counts.group_by(keys, use_threads=False).aggregate(
        [(c, "sum") for c in measures]
    )
    histogram = histogram.sort_by([(key, "ascending") for key in keys])
    columns, offsets = np.unique(histogram["column"].to_numpy(), return_index=True)
    parts = (np.split(array.to_numpy(), offsets[1:]) for array in histogram.columns[1:])

    candidates = []
    for column, values, rows, positives, *window_sums in zip(columns, *parts):
        if column >= first_categorical:
            score, level_mask, flipped = criterion.divide(rows, positives)
            child_counts = [
                array[mask].sum()
                for mask in (level_mask, ~level_mask)
                for array in (rows, positives)
            ]
            candidates.append(
                (
                    column,
                    None,
                    values[level_mask].astype(int),
                    flipped,
                    float(score),
                    *child_counts,
                )
            )
            continue
        left = window_sums[:2] or [rows.cumsum(), positives.cumsum()]
        totals = window_sums[2:] or [rows.sum(), positives.sum()]
        child_counts = np.array([*left, totals[0] - left[0], totals[1] - left[1]])
        scores, flips = criterion.rate(*child_counts)
        scores = np.where(child_counts[2] > 0, scores, 0.0)
        best_idx = scores.argmax()
        candidates.append(
            (
                column,
                values[best_idx],
                None,
                flips[best_idx],
                scores[best_idx],
                *child_counts[:, best_idx],
            )
        )

    node = counts["node"][0].as_py()
    records = [
        dict(zip(_CANDIDATES_SCHEMA.names, (node, *candidate)))
        for candidate in candidates
    ]
    ranked = sorted(
        (record for record in records if record["merit"] > 0),
        key=lambda record: -record["merit"],
    )
    return pa.Table.from_pylist(ranked, to_arrow_schema(_CANDIDATES_SCHEMA))


def _best_level_subsets(
    ranked: np.ndarray, rows: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Find the highest-scoring subset of rare levels per candidate child size (0/1 knapsack)."""
    capacity = 2 * (MIN_ROWS_PER_CHILD - 1)
    best = {0: (0, [])}
    for size in range(1, MIN_ROWS_PER_CHILD):
        for level in ranked[rows[ranked] == size][: capacity // size]:
            for row_count, (score, subset) in list(best.items()):
                candidate = (score + scores[level], [*subset, level])
                if row_count + size <= capacity:
                    best[row_count + size] = max(
                        best.get(row_count + size, candidate), candidate
                    )
    return [
        np.array(subset)
        for row_count, (_, subset) in best.items()
        if row_count >= MIN_ROWS_PER_CHILD
    ]
