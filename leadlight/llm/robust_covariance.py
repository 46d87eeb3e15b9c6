"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

Each concentration step (C-step) selects the fraction of a group closest to its current estimate
and recomputes the mean and covariance from it. The determinant never increases (Rousseeuw and
Van Driessen, 1999). Each step aggregates all groups at once and stores the estimates in a table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlight.functions.expressions import constant, sql_double
from leadlight.llm.staging import StagingArea, broadcast_if_small

# Histogram bins per natural-log unit of distance. Binning avoids sorting a group's points.
BINS_PER_LOG_UNIT = 64
# Resolution of the grid used for the initial quartiles, in steps per standard deviation floor.
STEPS_PER_FLOOR = 4
# Iteration stops when no group's log-determinant decreases by more than this.
TOLERANCE = 0.01
# The final reweighting step uses all points within this chi-square quantile.
REWEIGHTING_QUANTILE = 0.975

# Per-stratum computations use higher-order array functions. With a column per matrix entry and
# pivot, planning and compiling each step would take far more time and memory than running it.
_CLOSEST_MOMENTS_SQL = """aggregate(
    bins,
    named_struct('closer', 0D, 'totals', array_repeat(0D, size(bins[0].moments))),
    (taken, own) -> if(taken.closer >= wanted, taken, named_struct(
        'closer', taken.closer + own.moments[0],
        'totals', zip_with(taken.totals, own.moments, (total, more) ->
            total + least((wanted - taken.closer) / own.moments[0], 1D) * more))),
    taken -> taken.totals)"""
_COVARIANCE_SQL = """transform(places, (line, i) -> transform(line, (place, j) ->
    widening * (moments[place] - moments[1 + i] * moments[1 + j] / moments[0]) / moments[0]
    + if(i = j, least_variances[i], 0D)))"""
# The sweep operator. Sweeping every pivot yields the negated inverse.
_SWEEP_OPERATOR_SQL = """aggregate(
    sequence(0, size(covariance) - 1),
    named_struct('log_det', 0D, 'cells', covariance),
    (matrix, p) -> named_struct(
        'log_det', matrix.log_det + ln(matrix.cells[p][p]),
        'cells', transform(matrix.cells, (line, i) -> transform(line, (cell, j) -> CASE
            WHEN i = p AND j = p THEN -1 / cell
            WHEN i = p OR j = p THEN cell / matrix.cells[p][p]
            ELSE cell - line[p] * matrix.cells[p][j] / matrix.cells[p][p] END))))"""
_PRECISION_MATRIX_SQL = """flatten(transform(swept.cells, (line, i) ->
    transform(slice(line, 1 + i, size(line)), cell -> -cell)))"""


def chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    half_x, shape = x / 2, dof / 2
    terms = range(100 + int(x))
    return sum(
        exp((shape + n) * log(half_x) - half_x - lgamma(shape + n + 1)) for n in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared Mahalanobis distance enclosing `probability` of a normal distribution."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for points with a `stratum` key and coordinates `x0`, `x1` and so on.

    Tolerates an outlier fraction of up to `1 - support`. The squares of `floors` are added to the
    variances to keep the matrix invertible when most points have the same value in a coordinate.
    """

    floors: Sequence[float]
    support: float = 0.75
    max_steps: int = 20

    def fit(
        self, points: DataFrame, staging: StagingArea, min_points: int = 1
    ) -> DataFrame:
        """Estimate `center` and `precision` for each stratum with at least `min_points` points."""

        def join_estimates(estimates: DataFrame) -> DataFrame:
            return points.join(broadcast_if_small(estimates, self.row_bytes), "stratum")

        estimates = staging.table(self._start(points, min_points))
        for _ in range(self.max_steps):
            estimates = staging.table(self._concentrate(join_estimates(estimates)))
            if estimates.filter(
                F.col("previous") - F.col("log_det") > TOLERANCE
            ).isEmpty():
                break
        max_distance = chi_square_quantile(REWEIGHTING_QUANTILE, len(self.floors))
        inliers = join_estimates(estimates).filter(self.distance() <= max_distance)
        moments = inliers.groupBy("stratum", "log_det").agg(self._moments())
        return staging.table(
            self._estimate(moments, REWEIGHTING_QUANTILE).drop("previous")
        )

    def distance(self) -> Column:
        """Return the squared Mahalanobis distance for points joined with their estimates."""
        terms = (
            f"{1 + (i != j)} * precision[{idx}] * (x{i} - center[{i}]) * (x{j} - center[{j}])"
            for idx, (i, j) in enumerate(self._cells)
        )
        return F.expr(" + ".join(terms))

    @property
    def row_bytes(self) -> int:
        """Approximate size of one estimate row, in bytes."""
        return 128 + 8 * (len(self.floors) + len(self._cells))

    @property
    def _cells(self) -> list[tuple[int, int]]:
        """Upper-triangle matrix indices, in the order used by `precision`."""
        return list(combinations_with_replacement(range(len(self.floors)), 2))

    def _start(self, points: DataFrame, min_points: int) -> DataFrame:
        """Initialize at the medians, with scales from the nearer, more outlier-robust quartile."""
        axes = range(len(self.floors))
        steps = [floor / STEPS_PER_FLOOR for floor in self.floors]
        quantized = F.array(
            *(F.rint(F.col(f"x{i}") / step) * step for i, step in enumerate(steps))
        )
        quartiles = (
            F.expr(
                f"percentile(if(axis = {i}, x, NULL), array(0.25, 0.5, 0.75), count) AS q{i}"
            )
            for i in axes
        )
        scales = (f"least(q{i}[1] - q{i}[0], q{i}[2] - q{i}[1]) / 0.6745" for i in axes)
        variances = [
            f"pow({scale}, 2) + {sql_double(floor**2)}"
            for scale, floor in zip(scales, self.floors)
        ]
        diagonal = (f"1 / ({variances[i]})" if i == j else "0D" for i, j in self._cells)
        return (
            points.select("stratum", F.posexplode(quantized).alias("axis", "x"))
            .groupBy("stratum", "axis", "x")
            .count()
            .groupBy("stratum")
            .agg((F.sum("count") / len(axes)).alias("n"), *quartiles)
            .filter(F.col("n") >= min_points)
            .selectExpr(
                "stratum",
                f"array({', '.join(f'q{i}[1]' for i in axes)}) AS center",
                f"array({', '.join(diagonal)}) AS precision",
                "double('inf') AS log_det",
            )
        )

    def _moments(self) -> Column:
        """Aggregate the point count, coordinate sums and pairwise product sums into an array."""
        sums = [f"sum(x{i})" for i in range(len(self.floors))]
        sums += [f"sum(x{i} * x{j})" for i, j in self._cells]
        return F.expr(f"array(double(count(*)), {', '.join(sums)}) AS moments")

    def _concentrate(self, points_with_estimates: DataFrame) -> DataFrame:
        """Re-estimate from the closest points, giving the boundary bin a fractional weight."""
        bin_index = F.floor(F.log1p(self.distance()) * BINS_PER_LOG_UNIT)
        moments = (
            points_with_estimates.withColumn("bin", bin_index)
            .groupBy("stratum", "log_det", "bin")
            .agg(self._moments())
            .groupBy("stratum", "log_det")
            .agg(
                F.expr("sort_array(collect_list(struct(bin, moments))) AS bins"),
                F.expr(f"ceil(sum(moments[0]) * {sql_double(self.support)}) AS wanted"),
            )
            .selectExpr("stratum", "log_det", f"{_CLOSEST_MOMENTS_SQL} AS moments")
        )
        return self._estimate(moments, self.support)

    def _estimate(self, moments: DataFrame, fraction: float) -> DataFrame:
        """Compute the center and precision matrix from the moments of the central `fraction`."""
        n_dims = len(self.floors)
        # Correct for the variance lost by truncating a normal distribution to its central part.
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, n_dims), n_dims + 2
        )
        moment_indices = [
            [
                1 + n_dims + self._cells.index((min(i, j), max(i, j)))
                for j in range(n_dims)
            ]
            for i in range(n_dims)
        ]
        constants = {
            "widening": F.lit(consistency_factor),
            "places": constant(moment_indices, "array<array<int>>"),
            "least_variances": constant(
                [floor**2 for floor in self.floors], "array<double>"
            ),
        }
        return (
            moments.withColumns(constants)
            .selectExpr(
                "stratum", "log_det", "moments", f"{_COVARIANCE_SQL} AS covariance"
            )
            .selectExpr(
                "stratum", "log_det", "moments", f"{_SWEEP_OPERATOR_SQL} AS swept"
            )
            .selectExpr(
                "stratum",
                f"transform(slice(moments, 2, {n_dims}), total -> total / moments[0]) AS center",
                "log_det AS previous",
                "swept.log_det",
                f"{_PRECISION_MATRIX_SQL} AS precision",
            )
        )
