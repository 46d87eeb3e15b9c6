"""A soft-margin support-vector classifier with an RBF kernel.

An exact kernel SVM compares all pairs of rows. This one uses the Nystroem approximation with a
fixed number of landmark rows (Williams and Seeger, 2001) and solves the primal problem by Newton's
method with a smoothed hinge loss (Chapelle, 2007). The fit uses every training row and takes
fewer than ten scans, compared with a hundred for a gradient method.
"""

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlight.functions.scores import classify
from leadlight.operators.blocks import CachedBlocks, packed, with_computed_columns
from leadlight.schema import DOUBLE, struct

COST = 1.0
NUM_LANDMARKS = 512
# Half-width of the hinge loss's smoothed region per Newton step; later steps reuse the last value.
HINGE_SMOOTHING_WIDTHS = (1.5, 0.5, 0.25, 0.1)
TOLERANCE = 1e-5
MAX_NEWTON_STEPS = 100
# Each scan also evaluates these fractions of the step, in case the full step overshoots.
LINE_SEARCH_STEP_SIZES = 0.5 ** np.arange(12)


@dataclass(frozen=True)
class SupportVectorMachine:
    """A fitted SVM whose decision function is `intercept + kernel(x, landmarks) @ weights`."""

    landmarks: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str = "meeting",
        cost: float = COST,
        landmarks: int = NUM_LANDMARKS,
    ) -> "SupportVectorMachine":
        """Fit on the `features` column, an array of standardised values per lead."""
        row_vector = F.concat(F.array(2.0 * F.col(label) - 1), "features")
        with packed(df, row_vector) as blocks:
            if not blocks.row_count:
                return cls(np.empty((0, 0)), np.empty(0), 0.0)
            landmark_points = _choose_landmarks(df, blocks.row_count, landmarks)
            solution = _fit_weights(blocks, landmark_points, cost)
        return cls(landmark_points, solution[1:], float(solution[0]))

    def score(self, df: DataFrame) -> DataFrame:
        """Replace `features` with the decision value `score` and the class `predicted`."""

        def compute_decision_values(points: np.ndarray) -> list[np.ndarray]:
            # Unlike BLAS, einsum sums each row in the same order, so equal features score equally.
            dot_products = np.einsum("rf,lf->rl", points, self.landmarks)
            kernel = _rbf_kernel(points, self.landmarks, dot_products)
            return [np.einsum("rl,l->r", kernel, self.weights) + self.intercept]

        scored_df = with_computed_columns(
            df, "features", compute_decision_values, struct(score=DOUBLE)
        )
        return scored_df.withColumn("predicted", classify(F.col("score"), cutoff=0.0))


def _rbf_kernel(
    points: np.ndarray, landmarks: np.ndarray, dot_products: np.ndarray
) -> np.ndarray:
    """Compute exp(-d / p) for squared distance d and p features, using precomputed dot products."""
    squared_distances = (
        (points**2).sum(axis=1)[:, None] + (landmarks**2).sum(axis=1) - 2 * dot_products
    )
    return np.exp(squared_distances.clip(0) / -max(landmarks.shape[1], 1))


def _choose_landmarks(df: DataFrame, row_count: int, num_landmarks: int) -> np.ndarray:
    """Return the features of the leads with the lowest hashes, prefiltered to avoid a full sort."""
    uniform_hash = F.xxhash64("lead_id") / 2.0**64 + 0.5
    candidates_df = df.filter(uniform_hash <= (2 * num_landmarks + 50) / row_count)
    landmark_rows = (
        candidates_df.orderBy(uniform_hash, "lead_id")
        .select("features")
        .take(num_landmarks)
    )
    return np.array([row.features for row in landmark_rows], dtype=float)


def _fit_weights(
    blocks: CachedBlocks, landmarks: np.ndarray, cost: float
) -> np.ndarray:
    """Fit the intercept and landmark weights by minimising ||w||^2 / 2 + cost * hinge loss."""
    # In this basis the kernel norm is the Euclidean norm, and duplicate landmarks drop out.
    eigenvalues, eigenvectors = np.linalg.eigh(
        _rbf_kernel(landmarks, landmarks, landmarks @ landmarks.T)
    )
    nonzero = eigenvalues > 1e-8
    basis = np.pad(eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero]), (1, 0))
    basis[0, 0] = 1
    l2 = (np.arange(basis.shape[1]) > 0).astype(float)

    coefs = step = np.zeros(basis.shape[1])
    widths = itertools.chain(
        HINGE_SMOOTHING_WIDTHS, itertools.repeat(HINGE_SMOOTHING_WIDTHS[-1])
    )
    for width in itertools.islice(widths, MAX_NEWTON_STEPS):
        trials = coefs[:, None] + step[:, None] * LINE_SEARCH_STEP_SIZES
        losses, loss_gradient, hessian = _evaluate_hinge_loss(
            blocks, landmarks, basis @ trials, width
        )
        objectives = l2 @ trials**2 / 2 + cost * losses
        if objectives[0] > objectives[-1] * (1 + 1e-12):
            coefs = trials[:, objectives.argmin()]
            step = np.zeros_like(step)
            continue
        coefs = trials[:, 0]
        gradient = l2 * coefs + cost * basis.T @ loss_gradient
        step = -np.linalg.solve(
            np.eye(len(coefs)) + cost * basis.T @ hessian @ basis, gradient
        )
        if width == HINGE_SMOOTHING_WIDTHS[-1] and -gradient @ step <= TOLERANCE * (
            1 + objectives[0]
        ):
            return basis @ coefs
    raise RuntimeError(
        f"the support-vector machine did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _evaluate_hinge_loss(
    blocks: CachedBlocks, landmarks: np.ndarray, trials: np.ndarray, width: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each trial's smoothed hinge loss, and the gradient and Hessian at the first trial."""

    def evaluate_block(block: np.ndarray) -> np.ndarray:
        labels, points = block[:, :1], block[:, 1:]
        design = np.hstack(
            [np.ones_like(labels), _rbf_kernel(points, landmarks, points @ landmarks.T)]
        )
        slack = 1 - labels * (design @ trials)
        derivative = ((slack + width) / (2 * width)).clip(0, 1)
        losses = (width * derivative**2 + (slack - width).clip(0)).sum(axis=0)
        quadratic_rows = design[np.abs(slack[:, 0]) < width]
        hessian = quadratic_rows.T @ quadratic_rows / (2 * width)
        return np.concatenate(
            [losses, -(labels[:, 0] * derivative[:, 0]) @ design, hessian.ravel()]
        )

    num_coefs, num_trials = trials.shape
    totals = blocks.total(
        evaluate_block, (num_trials + num_coefs + num_coefs * num_coefs,)
    )
    losses, gradient, hessian = np.split(totals, [num_trials, num_trials + num_coefs])
    return losses, gradient, hessian.reshape(num_coefs, num_coefs)
