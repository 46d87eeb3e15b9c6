"""Feature selection: drop near-zero-variance features, then one of each highly correlated pair.

The variance filter works on value counts and handles any cardinality. A dummy variable must
cover roughly 5% of the rows to pass, so at most 20 per predictor remain and the correlation
matrix stays small regardless of data size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlight.functions.expressions import isolate_codegen, sql_double, sql_text
from leadlight.functions.scores import correlation_p_value
from leadlight.operators.blocks import as_matrix
from leadlight.operators.encoding import feature_name, is_complete, aggregate_by_value
from leadlight.operators.skew import top_n_per_group
from leadlight.runtime import checkpoint, create_small_dataframe
from leadlight.schema import DOUBLE, INT, PREDICTORS, TEXT, struct

FREQUENCY_RATIO_CUTOFF = 19
UNIQUE_PERCENT_CUTOFF = 10
CORRELATION_CUTOFF = 0.9
SIGNIFICANCE_LEVEL = 0.01

# Tolerances for treating two mean correlations as tied, and a correlation as perfect.
MEAN_TIE_TOLERANCE = 1e-9
PERFECT_CORRELATION_TOLERANCE = 1e-12


class Feature(NamedTuple):
    """A numeric predictor or dummy variable, with its mean and sample standard deviation."""

    name: str
    predictor: str
    level: str | None
    mean: float
    deviation: float = 1.0

    def sql(self) -> str:
        """Return the SQL expression for the feature's z-score."""
        value = f"`{self.predictor}`"
        if self.level is not None:
            value = f"coalesce({value}, '') = {sql_text(self.level)}"
        return f"(double({value}) - {sql_double(self.mean)}) / {sql_double(self.deviation)}"


def standardize_features(features: Sequence[Feature]) -> Column:
    """Return an array column of standardized feature values."""
    values = F.expr(f"array({', '.join(feature.sql() for feature in features)})")
    return isolate_codegen(values.cast("array<double>"))


def build_variance_report(
    df: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
    where: str = "true",
    ratio_cutoff: float = FREQUENCY_RATIO_CUTOFF,
    unique_cutoff: float = UNIQUE_PERCENT_CUTOFF,
) -> DataFrame:
    """Report each feature's mean, frequency statistics and near-zero-variance flag (`flagged`).

    Levels come from all rows, while values are counted only in complete rows matching `where`.
    A dummy's zero count is derived from its count of ones, so the design matrix is never built.
    """
    marked_df = df.withColumn("counted", is_complete(df, predictors) & F.expr(where))
    counts = checkpoint(
        aggregate_by_value(marked_df, predictors, F.count_if("counted").alias("rows"))
    )
    totals = counts.groupBy("predictor").agg(
        F.sum("rows").alias("n"),
        F.min("level").alias("baseline"),
        F.count_if(F.col("rows") > 0).alias("seen_values"),
        F.sum(F.col("rows") * F.col("value")).alias("value_sum"),
    )
    numeric_counts = counts.filter("level IS NULL").withColumn("rarity", -F.col("rows"))
    top_numeric_counts = (
        top_n_per_group(numeric_counts, ["predictor"], ["rarity"], 2)
        .groupBy("predictor", "level")
        .agg(
            F.max("rows").alias("rows"),
            (F.sum("rows") - F.max("rows")).alias("runner_up"),
        )
    )
    features = (
        top_numeric_counts.unionByName(
            counts.filter("level IS NOT NULL"), allowMissingColumns=True
        )
        .join(F.broadcast(totals), "predictor")
        .filter("n > 0 AND (level IS NULL OR level > baseline)")
    )

    other_count = F.coalesce("runner_up", F.col("n") - F.col("rows"))
    top_count = F.greatest("rows", other_count)
    second_count = F.least("rows", other_count)
    num_distinct = (
        F.when(F.isnull("level"), F.col("seen_values"))
        .when(second_count > 0, 2)
        .otherwise(1)
    )
    freq_ratio = F.coalesce(F.try_divide(top_count, second_count), F.lit(0.0))
    pct_unique = 100 * num_distinct / F.col("n")
    return features.select(
        "predictor",
        "level",
        feature_name(),
        (F.coalesce("value_sum", "rows") / F.col("n")).alias("mean"),
        num_distinct.alias("distinct_values"),
        freq_ratio.alias("freq_ratio"),
        pct_unique.alias("pct_unique"),
        (
            (num_distinct == 1)
            | ((freq_ratio > ratio_cutoff) & (pct_unique <= unique_cutoff))
        ).alias("flagged"),
    )


@dataclass(frozen=True)
class FeatureCorrelations:
    """The features that pass the variance filter, and the Pearson `r` of each ordered pair."""

    features: list[Feature]
    observations: int
    pairs: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, predictors: Sequence[str] = PREDICTORS, where: str = "true"
    ) -> "FeatureCorrelations":
        """Compute correlations over complete rows matching `where`, using levels from all rows."""
        retained_df = build_variance_report(df, predictors, where).filter(
            ~F.col("flagged")
        )
        feature_rows = retained_df.select(
            "feature", "predictor", "level", "mean"
        ).collect()
        centred_features = sorted(Feature(*row) for row in feature_rows)
        complete_df = df.filter(is_complete(df, predictors) & F.expr(where))
        observations, products = _compute_cross_products(complete_df, centred_features)
        norms = np.sqrt(products.diagonal())
        r = ((products + products.T) / 2 / np.outer(norms, norms)).clip(-1, 1)
        np.fill_diagonal(r, 1)
        features = [
            feature._replace(deviation=float(norm / np.sqrt(observations - 1)))
            for feature, norm in zip(centred_features, norms)
        ]
        pairs = [
            (features[i].name, features[j].name, corr)
            for (i, j), corr in np.ndenumerate(r)
        ]
        schema = struct(feature_a=TEXT, feature_b=TEXT, r=DOUBLE)
        return cls(
            features,
            observations,
            create_small_dataframe(df.sparkSession, pairs, schema),
        )

    def redundancy(self, cutoff: float = CORRELATION_CUTOFF) -> DataFrame:
        """Report whether each feature is `dropped` for being highly correlated with another.

        For each pair above the cutoff, drop the feature with the higher mean absolute correlation,
        or the one whose name sorts last on a tie. Means are not recomputed after a drop.
        """
        abs_r = F.abs("r")
        means = self.pairs.withColumns(
            {
                "own": F.avg(abs_r).over(Window.partitionBy("feature_a")),
                "partner": F.avg(abs_r).over(Window.partitionBy("feature_b")),
            }
        )
        is_correlated = (abs_r > cutoff) & (F.col("feature_a") != F.col("feature_b"))
        mean_diff = F.col("own") - F.col("partner")
        sorts_last = F.col("feature_a") > F.col("feature_b")
        should_drop = F.when(
            F.abs(mean_diff) < MEAN_TIE_TOLERANCE, sorts_last
        ).otherwise(mean_diff > 0)
        return means.groupBy(F.col("feature_a").alias("feature")).agg(
            F.max("own").alias("mean_abs_r"),
            F.count_if(is_correlated).cast("int").alias("close_partners"),
            F.bool_or(is_correlated & should_drop).alias("dropped"),
        )

    def significance(self, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
        """Run a two-sided t-test on each pair in the upper triangle of the correlation matrix.

        The result is empty if there are fewer than three observations.
        """
        n, r = self.observations, F.col("r")
        is_imperfect = 1 - F.abs(r) > PERFECT_CORRELATION_TOLERANCE
        p_value = F.when(is_imperfect, correlation_p_value(r, max(n, 3))).otherwise(0.0)
        upper_triangle = self.pairs.filter("feature_a <= feature_b")
        results = upper_triangle.filter(F.lit(n >= 3)).select(
            "feature_a",
            "feature_b",
            F.lit(n).cast("long").alias("n"),
            r,
            F.when(is_imperfect, r * F.sqrt((n - 2) / (1 - r * r))).alias("t"),
            p_value.alias("p_value"),
        )
        return results.withColumn("significant", F.col("p_value") <= alpha)

    def select(self, cutoff: float = CORRELATION_CUTOFF) -> list[Feature]:
        """Return the features that also pass the correlation filter, sorted by name."""
        dropped = {
            row.feature for row in self.redundancy(cutoff).filter("dropped").collect()
        }
        return [feature for feature in self.features if feature.name not in dropped]


def build_scaling_report(spark: SparkSession, features: Sequence[Feature]) -> DataFrame:
    """Report each feature's index in the standardized array, mean and standard deviation."""
    records = [(i, f.name, f.mean, f.deviation) for i, f in enumerate(features)]
    schema = struct(position=INT, feature=TEXT, mean=DOUBLE, deviation=DOUBLE)
    return create_small_dataframe(spark, records, schema)


def _compute_cross_products(
    df: DataFrame, features: Sequence[Feature]
) -> tuple[int, np.ndarray]:
    """Return the row count and the cross-product (Gram) matrix of the centred features."""
    size = len(features) + 1

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            matrix = as_matrix(batch.column(0))
            products += matrix.T @ matrix
        yield pa.record_batch(
            {"cell": np.arange(size * size), "product": products.ravel()}
        )

    # Prepend a constant 1 so that cell (0, 0) holds the row count.
    vectors = df.select(
        F.array_prepend(standardize_features(features), 1.0).alias("numbers")
    )
    sums = (
        vectors.mapInArrow(compute_partial_products, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    products = sums.toArrow().sort_by("cell").column(1).to_numpy()
    products = products.reshape(size, size) if len(products) else np.zeros((size, size))
    return int(products[0, 0]), products[1:, 1:]
