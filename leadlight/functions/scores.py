"""Column functions for probabilities, binary classification and correlation significance."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlight.functions.expressions import evaluate_once

DEFAULT_CUTOFF = 0.5

# Up to this many degrees of freedom, Student's t-distribution is computed from its exact series.
MAX_SERIES_DEGREES_OF_FREEDOM = 400


def inverse_logit(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def classify(score: Column, cutoff: float = DEFAULT_CUTOFF) -> Column:
    """Return 1 if the score is strictly above the cutoff, otherwise 0."""
    return (score > cutoff).cast("int")


def is_probability(score: Column) -> Column:
    """Check whether the score is in [0, 1], returning false for NaN and null for null."""
    return score.between(0.0, 1.0)


def is_finite(score: Column) -> Column:
    """Check whether the score is neither NaN nor infinite, returning null for null."""
    return F.abs(score) < math.inf


def correlation_p_value(r: Column, sample_size: int) -> Column:
    """Compute the two-sided p-value of a Pearson correlation over at least three observations.

    Uses the finite series for Student's t-distribution (Abramowitz and Stegun, 26.7.3-4).
    For large degrees of freedom d, the tail probability depends almost entirely on
    (d - 1/2) ln(1 - r^2), so above MAX_SERIES_DEGREES_OF_FREEDOM the test is rescaled to that
    limit. The approximation is accurate to within 1e-6.
    """
    dof = min(sample_size - 2, MAX_SERIES_DEGREES_OF_FREEDOM)
    odd = dof % 2
    coeffs = [1.0]
    for k in range(1, dof // 2):
        coeffs.append(coeffs[-1] * (2 * k - 1 + odd) / (2 * k + odd))
    horner_coeffs = F.from_json(F.lit(str(coeffs[: dof // 2][::-1])), "array<double>")

    def tail_probability(unexplained_var: Column) -> Column:
        series = F.aggregate(
            horner_coeffs, F.lit(0.0), lambda acc, x: acc * unexplained_var + x
        )
        abs_r = F.sqrt(1 - unexplained_var)
        if odd:
            return 1 - (F.asin(abs_r) + abs_r * F.sqrt(unexplained_var) * series) * (
                2 / math.pi
            )
        return 1 - abs_r * series

    p_value = evaluate_once(
        F.exp(F.log1p(-r * r) * ((sample_size - 2.5) / (dof - 0.5))), tail_probability
    )
    # `log1p` returns null for a perfect correlation; `greatest` turns that null into 0.
    return F.least(F.greatest(p_value, F.lit(0.0)), F.lit(1.0))
