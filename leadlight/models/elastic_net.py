"""Elastic-net logistic regression along a regularisation path, with cross-validation.

Three L1 ratios, eight penalties and five folds plus a refit give 144 models. MLlib would scan the
data a few dozen times for each. Here every scan computes the loss and gradient of all unconverged
models at once, so the grid search needs only as many scans as its slowest model. With
high-cardinality predictors the models are fitted in groups to bound the optimiser's memory use.

The path follows Friedman, Hastie and Tibshirani (2010).
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlight.functions.expressions import sql_double
from leadlight.functions.scores import classify, inverse_logit
from leadlight.models.quasi_newton import minimize
from leadlight.operators.blocks import CachedBlocks, packed
from leadlight.operators.encoding import (
    Vocabulary,
    drop_incomplete_rows,
    look_up_levels,
)
from leadlight.operators.sampling import SEED, fold_number
from leadlight.runtime import create_small_dataframe
from leadlight.schema import DOUBLE, TEXT, require_columns, struct

DEFAULT_L1_RATIO = 0.2
PATH_STEPS = range(8)
INTERCEPT = "(intercept)"
# Limit on coefficients optimised at once. Each takes about 300 bytes including optimiser history.
COEFFICIENTS_PER_GROUP = 3_000_000


@dataclass(frozen=True)
class ElasticNet:
    """A fitted model on the original feature scale. `table` holds the categorical coefficients."""

    table: DataFrame
    text: list[str]
    numeric: dict[str, float]
    intercept: float

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the probability `score` and class `predicted`; null if a numeric input is missing."""
        require_columns(rows, [*self.numeric, *self.text])
        terms = [sql_double(self.intercept)]
        terms += [
            f"{sql_double(weight)} * `{name}`" for name, weight in self.numeric.items()
        ]
        terms += [f"coalesce(coefficients[{i}], 0D)" for i in range(len(self.text))]
        log_odds = F.expr(" + ".join(terms))
        return (
            look_up_levels(rows, self.table, self.text, "coefficient")
            .select(*rows.columns, inverse_logit(log_odds).alias("score"))
            .withColumn("predicted", classify(F.col("score")))
        )


@dataclass(frozen=True)
class PathStep:
    """The fit at one penalty, with the validation deviance of each fold if cross-validated.

    `weights` holds the intercept, then the numeric predictors, then every level of every
    categorical predictor, in vocabulary order. Reference levels have a weight of 0.
    """

    vocabulary: Vocabulary
    mixing: float
    step: int
    penalty: float
    weights: np.ndarray
    deviances: np.ndarray
    saw_both_labels: bool

    @property
    def mean_deviance(self) -> float | None:
        """The unweighted mean deviance across folds, or None without cross-validation."""
        return float(self.deviances.mean()) if len(self.deviances) else None

    @property
    def std_error(self) -> float | None:
        """The standard error of the mean deviance, or None without cross-validation."""
        num_folds = len(self.deviances)
        return (
            float(self.deviances.std(ddof=1)) / math.sqrt(num_folds)
            if num_folds
            else None
        )

    def coefficients(self) -> dict[str, float]:
        """Return the intercept and feature coefficients, keyed by name."""
        weights = iter(self.weights.tolist())
        by_name = dict(zip([INTERCEPT, *self.vocabulary.numeric], weights))
        for predictor, levels in self.vocabulary.levels.items():
            _, *dummies = zip(levels, weights)
            by_name.update((predictor + level, weight) for level, weight in dummies)
        return by_name

    def model(self, spark: SparkSession) -> ElasticNet:
        """Convert this fit to a model that can score rows and be saved."""
        weights = iter(self.weights.tolist())
        intercept = next(weights)
        numeric = dict(zip(self.vocabulary.numeric, weights))
        records = [
            (predictor, level, next(weights))
            for predictor, levels in self.vocabulary.levels.items()
            for level in levels
        ]
        lookup_df = create_small_dataframe(
            spark, records, struct(predictor=TEXT, level=TEXT, coefficient=DOUBLE)
        )
        return ElasticNet(lookup_df, list(self.vocabulary.levels), numeric, intercept)


def select_one_se_step(path: Sequence[PathStep]) -> PathStep:
    """Return the most penalised step within one standard error of the lowest mean deviance."""
    if path[0].mean_deviance is None:
        return path[0]
    best = min(path, key=lambda step: step.mean_deviance)
    return next(
        step
        for step in path
        if step.mean_deviance <= best.mean_deviance + best.std_error
    )


def fit_regularisation_paths(
    rows: DataFrame,
    vocabulary: Vocabulary,
    label: str = "meeting",
    mixings: Sequence[float] = (DEFAULT_L1_RATIO,),
    steps: Sequence[int] = PATH_STEPS,
    folds: int = 0,
    seed: int = SEED,
) -> list[list[PathStep]]:
    """Fit a regularisation path for each L1 ratio in `mixings`, using only complete rows.

    Step k uses 1 / 2^k of the smallest penalty that zeroes all feature coefficients. With `folds`,
    each step is also cross-validated, standardising features on each training split separately.
    """
    if not all(0 < l1_ratio < 1 for l1_ratio in mixings):
        raise ValueError("a mixing value must lie strictly between 0 and 1")
    layout = _Layout.of(vocabulary)
    fold = fold_number(folds, seed) if folds else F.lit(0)
    encoded_df, features = vocabulary.coded(
        drop_incomplete_rows(rows, vocabulary.predictors)
    )
    row_vector = F.concat(F.array(label, fold).cast("array<double>"), features)

    with packed(encoded_df, row_vector, layout.pack) as blocks:
        splits = _summarise_training_splits(blocks, layout, folds)
        max_l1 = np.abs(splits[0].covariance * splits[0].scale).max()
        grid = [
            (l1_ratio, step, max_l1 / l1_ratio / 2**step)
            for l1_ratio in mixings
            for step in steps
        ]
        weights, deviances = _fit_grid(blocks, layout, splits, grid)

    has_both_labels = bool(0 < splits[0].rate < 1)
    fits = [
        PathStep(
            vocabulary,
            l1_ratio,
            step,
            float(penalty),
            weights[i, 0],
            deviances[i, 1:],
            has_both_labels,
        )
        for i, (l1_ratio, step, penalty) in enumerate(grid)
    ]
    return [[fit for fit in fits if fit.mixing == l1_ratio] for l1_ratio in mixings]


@dataclass(frozen=True)
class _Layout:
    """A block's design matrix layout: dense numeric values and one column index per categorical.

    Each block lists the `columns` present in it and indexes into those, so its cost doesn't grow
    with the total number of levels.
    """

    dense_width: int
    first_columns: np.ndarray
    width: int

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "_Layout":
        offsets = np.cumsum(
            [1 + len(vocabulary.numeric), *map(len, vocabulary.levels.values())]
        )
        return cls(int(offsets[0]), offsets[:-1], int(offsets[-1]))

    def pack(self, matrix: np.ndarray) -> dict[str, np.ndarray]:
        label, fold, *_ = columns = matrix.T
        numeric, levels = np.split(columns[2:], [self.dense_width - 1])
        dummies = (np.nan_to_num(levels) + self.first_columns[:, None]).astype(np.intp)
        present_columns = np.union1d(np.arange(self.dense_width), dummies)
        return {
            "label": label.copy(),
            "fold": fold.astype(np.int16),
            "dense": np.vstack([np.ones_like(label), numeric]),
            "columns": present_columns,
            "dummies": np.searchsorted(present_columns, dummies).astype(np.int32, "C"),
        }

    def margins(self, block: dict[str, np.ndarray], weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of features and weights for each model and row."""
        weights = weights.take(block["columns"], axis=1)
        margins = weights[:, : self.dense_width] @ block["dense"]
        for columns in block["dummies"]:
            margins += weights.take(columns, axis=1)
        return margins

    def feature_sums(
        self, block: dict[str, np.ndarray], row_weights: np.ndarray
    ) -> np.ndarray:
        """Compute the block's column sums, weighted by each model's row weights."""
        columns = block["dummies"].ravel().astype(np.intp)
        num_categorical = len(block["dummies"])
        sums = np.empty((len(row_weights), len(block["columns"])))
        for model, weights in enumerate(row_weights):
            sums[model] = np.bincount(
                columns, np.tile(weights, num_categorical), sums.shape[1]
            )
        sums[:, : self.dense_width] = row_weights @ block["dense"].T
        return sums


@dataclass(frozen=True)
class _TrainingSplit:
    """Standardisation statistics for the rows outside one fold, or for all rows if it is -1."""

    without_fold: int
    rows: float
    rate: float
    mean: np.ndarray
    scale: np.ndarray
    covariance: np.ndarray


def _summarise_training_splits(
    blocks: CachedBlocks, layout: _Layout, folds: int
) -> list[_TrainingSplit]:
    """Summarise the full dataset, then each split that has both training and validation rows."""
    if not blocks.row_count:
        return [_TrainingSplit(-1, 0, 0, *np.zeros((3, layout.width)))]
    val_folds = np.arange(-1, folds)[:, None]

    def sum_features(block: dict[str, np.ndarray]) -> np.ndarray:
        is_train = (block["fold"] != val_folds).astype(float)
        return np.stack(
            [
                layout.feature_sums(block, w)
                for w in (is_train, is_train * block["label"])
            ]
        )

    shape = (2, len(val_folds), layout.width)
    totals, positive_totals = blocks.total(sum_features, shape, itemgetter("columns"))
    row_counts = totals[:, :1]
    mean = totals / row_counts.clip(1)
    positive_mean = positive_totals / row_counts.clip(1)
    dense_mean = mean[:, : layout.dense_width]

    def sum_squares(block: dict[str, np.ndarray]) -> np.ndarray:
        deviations = block["dense"] - dense_mean[:, :, None]
        return np.einsum("sfr,sr->sf", deviations**2, block["fold"] != val_folds)

    variance = mean * (1 - mean)
    variance[:, : layout.dense_width] = blocks.total(
        sum_squares, dense_mean.shape
    ) / row_counts.clip(1)
    variance[:, layout.first_columns] = 0
    scale = np.divide(
        1, np.sqrt(variance), out=np.zeros_like(variance), where=variance > 0
    )
    covariance = positive_mean - mean * positive_mean[:, :1]
    return [
        _TrainingSplit(
            i - 1,
            row_counts[i, 0],
            positive_mean[i, 0],
            mean[i],
            scale[i],
            covariance[i],
        )
        for i in range(folds + 1)
        if i == 0 or 0 < row_counts[i, 0] < blocks.row_count
    ]


def _fit_grid(
    blocks: CachedBlocks,
    layout: _Layout,
    splits: list[_TrainingSplit],
    grid: list[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each grid point on each split; return original-scale weights and validation deviances."""
    if not blocks.row_count:
        return np.zeros((len(grid), 1, layout.width)), np.zeros((len(grid), 1))
    group_size = max(1, COEFFICIENTS_PER_GROUP // layout.width)
    groups = itertools.batched(itertools.product(grid, splits), group_size)
    results = [_fit_group(blocks, layout, pairs) for pairs in groups]
    weights, deviances = map(np.concatenate, zip(*results))
    return weights.reshape(len(grid), len(splits), -1), deviances.reshape(len(grid), -1)


def _fit_group(
    blocks: CachedBlocks,
    layout: _Layout,
    pairs: Sequence[tuple[tuple[float, int, float], _TrainingSplit]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit (grid point, split) pairs using shared scans and return their weights and deviances."""
    l1_ratio, _, penalty = np.array([point for point, _ in pairs]).T[:, :, None]
    val_folds, row_counts, positive_rate = np.array(
        [(s.without_fold, s.rows, s.rate) for _, s in pairs]
    ).T
    mean = np.array([split.mean for _, split in pairs])
    scale = np.array([split.scale for _, split in pairs])

    def unstandardise(coefficients: np.ndarray, models: np.ndarray) -> np.ndarray:
        weights = coefficients * scale[models]
        weights[:, 0] = coefficients[:, 0] - (weights * mean[models]).sum(axis=1)
        return weights

    def evaluate(
        coefficients: np.ndarray, models: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = unstandardise(coefficients, models)
        val_fold = val_folds[models, None]

        def evaluate_block(block: dict[str, np.ndarray]) -> np.ndarray:
            margin = layout.margins(block, weights)
            is_train = block["fold"] != val_fold
            softplus = np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin)))
            loss = softplus - block["label"] * margin
            residual = (np.exp(margin - softplus) - block["label"]) * is_train
            losses = [(loss * is_train).sum(axis=1), (loss * ~is_train).sum(axis=1)]
            return np.column_stack([layout.feature_sums(block, residual), *losses])

        shape = (len(models), layout.width + 2)
        totals = blocks.total(
            evaluate_block, shape, lambda block: np.append(block["columns"], [-2, -1])
        )
        raw_gradient = totals[:, :-2] / row_counts[models, None]
        gradient = (raw_gradient - raw_gradient[:, :1] * mean[models]) * scale[models]
        gradient[:, 0] = raw_gradient[:, 0]
        return totals[:, -2] / row_counts[models], gradient, totals[:, -1]

    initial_coefs = np.zeros_like(mean)
    initial_coefs[:, 0] = np.log(
        positive_rate.clip(1e-12) / (1 - positive_rate).clip(1e-12)
    )
    fitted_coefs, val_loss = minimize(
        evaluate, initial_coefs, penalty * l1_ratio, penalty * (1 - l1_ratio)
    )
    deviances = 2 * val_loss / (blocks.row_count - row_counts).clip(1)
    return unstandardise(fitted_coefs, np.arange(len(pairs))), deviances
