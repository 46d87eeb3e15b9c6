"""Batched minimisation of elastic-net objectives, with all models sharing each scan of the data.

Uses the orthant-wise limited-memory quasi-Newton method (OWL-QN; Andrew and Gao, 2007). Arrays
have one row per model, and the first column is the unpenalised intercept.
"""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

# Convergence threshold for the duality gap, relative to the objective. It must be this tight for
# the validation deviance to be accurate on small samples.
TOLERANCE = 1e-5
MAX_SCANS = 1_000
HISTORY_SIZE = 10

# Maps (coefficients, model indices) to each model's loss, gradient and validation loss.
LossEvaluator = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def minimize(
    evaluate: LossEvaluator, initial_coefs: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise loss + l1 |b| + l2 b^2 / 2 for each model and return b and the validation loss."""
    penalised = np.arange(initial_coefs.shape[1]) > 0
    l1, l2 = l1 * penalised, l2.clip(1e-12) * penalised

    def compute_penalty(coefs: np.ndarray, models: np.ndarray) -> np.ndarray:
        return (l1[models] * np.abs(coefs) + l2[models] / 2 * coefs**2).sum(axis=1)

    def compute_duality_gap(models: np.ndarray) -> np.ndarray:
        coefs, grad = solution[models], gradient[models]
        conjugate = _soft_threshold(grad, l1[models])[:, 1:] ** 2 / (2 * l2[models, 1:])
        # The intercept is unpenalised, so approximate its curvature as a tenth of the objective.
        intercept_gap = grad[:, 0] ** 2 / (0.2 * objective[models] + 1e-12)
        return (
            compute_penalty(coefs, models)
            + ((coefs * grad)[:, 1:] + conjugate).sum(axis=1)
            + intercept_gap
        )

    solution, models = initial_coefs.copy(), np.arange(len(initial_coefs))
    objective, gradient, val_loss = evaluate(solution, models)
    objective += compute_penalty(solution, models)
    step_size = np.ones((len(initial_coefs), 1))
    history = deque(maxlen=HISTORY_SIZE)
    for _ in range(MAX_SCANS):
        unconverged = (
            compute_duality_gap(models) > TOLERANCE * objective[models] + 1e-10
        )
        if not unconverged.any():
            return solution, val_loss
        if not unconverged.all():
            models = models[unconverged]
            history = deque((pair[:, unconverged] for pair in history), HISTORY_SIZE)

        coefs, active_l1 = solution[models], l1[models]
        smooth_grad = gradient[models] + l2[models] * coefs
        pseudo_grad = np.where(
            coefs == 0,
            _soft_threshold(smooth_grad, active_l1),
            smooth_grad + active_l1 * np.sign(coefs),
        )
        orthant = np.sign(np.where(coefs == 0, -pseudo_grad, coefs))
        trial = coefs - step_size[models] * _quasi_newton_step(
            pseudo_grad, history, (orthant != 0) | ~penalised
        )
        trial[(trial * orthant < 0) & penalised] = 0

        loss, trial_gradient, trial_val_loss = evaluate(trial, models)
        coef_delta = trial - coefs
        history.append(
            np.stack(
                [
                    coef_delta,
                    trial_gradient - gradient[models] + l2[models] * coef_delta,
                ]
            )
        )
        trial_objective = loss + compute_penalty(trial, models)
        accepted = trial_objective <= objective[models]
        step_size[models] = np.where(accepted[:, None], 1, step_size[models] / 2)
        updated = models[accepted]
        solution[updated], gradient[updated] = trial[accepted], trial_gradient[accepted]
        objective[updated], val_loss[updated] = (
            trial_objective[accepted],
            trial_val_loss[accepted],
        )
    raise RuntimeError(f"the elastic net did not converge in {MAX_SCANS} scans")


def _soft_threshold(values: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    return values - values.clip(-threshold, threshold)


def _quasi_newton_step(
    gradient: np.ndarray, history: Sequence[np.ndarray], free_mask: np.ndarray
) -> np.ndarray:
    """Compute the step for the free coefficients using the L-BFGS two-loop recursion."""

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("mc,mc->m", left, right)[:, None]

    step = gradient.copy()
    scale = np.full((len(gradient), 1), 2.0)
    corrections = []
    for coef_delta, grad_delta in reversed(history):
        grad_delta = grad_delta * free_mask
        curvature = dot(coef_delta, grad_delta)
        is_convex = curvature > 1e-30
        if not corrections:
            np.divide(
                curvature, dot(grad_delta, grad_delta), out=scale, where=is_convex
            )
        curvature[~is_convex] = np.inf
        alpha = dot(coef_delta, step) / curvature
        step -= alpha * grad_delta
        corrections.append((coef_delta, grad_delta, curvature, alpha))
    step *= scale
    for coef_delta, grad_delta, curvature, alpha in reversed(corrections):
        step += coef_delta * (alpha - dot(grad_delta, step) / curvature)
    return step * free_mask
