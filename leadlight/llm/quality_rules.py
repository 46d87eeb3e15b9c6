"""Flag documents that are structural outliers for their language and source.

Everything here runs as DataFrame operations; no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlight.llm.robust_covariance import RobustCovariance, chi_square_quantile
from leadlight.llm.staging import StagingArea, broadcast_if_small
from leadlight.llm.text_statistics import text_statistics
from leadlight.runtime import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Feature expressions, transformed to be approximately normal. Each maps to a minimum scale, so
# that small deviations are not flagged as outliers in a source with very low variance.
COORDINATES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_distinct_words / n_words)": 0.05,
    "sqrt(n_symbols / n_words)": 0.05,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_words)": 0.08,
    "sqrt(n_repeat_words / n_words)": 0.15,
}


def evaluate_structure_rules(
    documents: DataFrame,
    *,
    groups: Sequence[str] = ("lang", "source"),
    significance: float = 1e-6,
    min_group: int = 50,
) -> DataFrame:
    """Return `doc_id`, text statistics, `base_failed`, `kept` and `distance` for each row.

    A text fails the base rules if it is too short (including null or blank) or too repetitive.
    Other texts are kept unless their squared Mahalanobis `distance` from the group's robust
    estimate has a p-value below `significance`.

    Estimates are fitted on the distinct vectors that pass the base rules, so duplicates count once.
    A group with fewer than `min_group` vectors falls back to the next coarser one: the language,
    then the corpus. If that is also too small, `distance` is null and the text is kept. Null is a
    valid group key, duplicate rows get the same result, and other columns are ignored.
    """
    strata = F.array(
        *(
            F.xxhash64(
                F.lit(depth),
                *(F.struct(F.isnull(name), name) for name in groups[:depth]),
            )
            for depth in range(len(groups), -1, -1)
        )
    )
    estimator = RobustCovariance(list(COORDINATES.values()))
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    features = {
        f"x{i}": F.when(~base_failed, F.expr(sql)) for i, sql in enumerate(COORDINATES)
    }

    with StagingArea(documents.sparkSession) as staging:
        counts = F.inline(F.array(text_statistics(F.col("text"))))
        doc_stats = staging.table(
            documents.select(strata.alias("strata"), "doc_id", counts)
        )
        with_features = doc_stats.withColumns(features)
        points = with_features.filter(~base_failed).select(
            F.explode("strata").alias("stratum"), *features
        )
        estimates = estimator.fit(staging.table(points.distinct()), staging, min_group)
        finest_estimates = staging.table(_select_finest_estimates(doc_stats, estimates))

        threshold = chi_square_quantile(1 - significance, len(COORDINATES))
        with_estimates = with_features.join(
            broadcast_if_small(finest_estimates, estimator.row_bytes), "strata", "left"
        )
        return materialize(
            with_estimates.withColumn("distance", estimator.distance()).select(
                *doc_stats.columns[1:],
                base_failed.alias("base_failed"),
                (
                    ~base_failed & (F.coalesce("distance", F.lit(0.0)) <= threshold)
                ).alias("kept"),
                "distance",
            )
        )


def _select_finest_estimates(doc_stats: DataFrame, estimates: DataFrame) -> DataFrame:
    """Select the finest-grained available estimate for each distinct `strata` array."""
    return (
        doc_stats.select("strata")
        .distinct()
        .select("strata", F.posexplode("strata").alias("coarseness", "stratum"))
        .join(estimates, "stratum")
        .groupBy("strata")
        .agg(
            *(
                F.min_by(name, "coarseness").alias(name)
                for name in ("center", "precision")
            )
        )
    )
