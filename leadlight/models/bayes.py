"""Naive Bayes over mixed predictors: categorical likelihoods for text, Gaussian for numbers.

MLlib's NaiveBayes uses one distribution family for all features, so this model is built from
aggregates. It consists of sufficient statistics, which can be merged: all folds of a
cross-validation come from one scan, and a stream updates the model without rereading leads.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from leadlight.functions.expressions import isolate_codegen, constant
from leadlight.functions.scores import classify, inverse_logit
from leadlight.operators.encoding import (
    look_up_levels,
    aggregate_by_level,
    aggregate_by_numeric_predictor,
)
from leadlight.runtime import checkpoint
from leadlight.schema import (
    DEPLOYED_PREDICTORS,
    require_columns,
    split_predictors_by_type,
)

CLASSES = (0, 1)
# Fallbacks for a zero level probability, and for a zero or undefined standard deviation.
PROBABILITY_FLOOR = 0.001
STDDEV_FLOOR = 0.001
# Scores below this are reported as 0.
MIN_SCORE = 1e-300

# A model's class counts, and the per-class Gaussian parameters of each numeric predictor.
SUMMARY_SCHEMA = """struct<n0: bigint, n1: bigint, curves: array<struct<
    mean0: double, mean1: double, width0: double, width1: double, peak_ratio: double
>>>"""
HAS_BOTH_LABELS_SQL = "_model.n0 > 0 AND _model.n1 > 0"


def compute_class_statistics(
    df: DataFrame, label: str, predictors: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute class counts, means and sums of squared deviations per `by`, `predictor` and `level`.

    A numeric predictor has one row, with a null level. So does the label, whose counts are the
    class sizes.
    """
    counts, moments = [], []
    for c in CLASSES:
        value = f"if(`{label}` = {c}, value, NULL)"
        counts.append(f"count_if(`{label}` = {c}) AS n{c}")
        moments += [
            f"count({value}) AS n{c}",
            f"avg({value}) AS mean{c}",
            f"var_pop({value}) * count({value}) AS squares{c}",
        ]
    numeric_cols, text_cols = split_predictors_by_type(df, predictors)
    numeric_stats = aggregate_by_numeric_predictor(
        df, [label, *numeric_cols], *map(F.expr, moments), by=by
    )
    level_stats = aggregate_by_level(df, text_cols, *map(F.expr, counts), by=by)
    return level_stats.unionByName(numeric_stats, allowMissingColumns=True)


def merge_statistics(statistics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine the statistics of a few disjoint sets of rows into those of their union."""
    agg_exprs = []
    for c in CLASSES:
        pooled_mean = f"sum(n{c} * mean{c}) / nullif(sum(n{c}), 0)"
        partials = f"collect_list(if(mean{c} IS NULL, NULL, struct(n{c} AS n, mean{c} AS mean)))"
        between_group_squares = f"aggregate({partials}, 0D, (total, p) -> total + p.n * pow(p.mean - {pooled_mean}, 2))"
        agg_exprs += [
            f"sum(n{c}) AS n{c}",
            f"{pooled_mean} AS mean{c}",
            f"sum(squares{c}) + {between_group_squares} AS squares{c}",
        ]
    return statistics.groupBy(*by, "predictor", "level").agg(*map(F.expr, agg_exprs))


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model or, if `by` is set, one model per value of that low-cardinality column.

    Statistics stay in the `table` DataFrame, so a text predictor may have any number of levels.
    """

    table: DataFrame
    label: str
    numeric: list[str]
    text: list[str]
    by: str | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str = "meeting",
        predictors: Sequence[str] = DEPLOYED_PREDICTORS,
    ) -> "NaiveBayes":
        """Fit in one scan. A missing numeric value is skipped for that predictor only."""
        numeric_cols, text_cols = split_predictors_by_type(df, predictors)
        return cls(
            checkpoint(compute_class_statistics(df, label, predictors)),
            label,
            numeric_cols,
            text_cols,
        )

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        by: str,
        groups: Sequence,
        training_filter: Callable[[Column, Column], Column],
        label: str = "meeting",
        predictors: Sequence[str] = DEPLOYED_PREDICTORS,
    ) -> "NaiveBayes":
        """Fit one model per group in one scan, on rows passing `training_filter(group, row_group)`."""
        numeric_cols, text_cols = split_predictors_by_type(df, predictors)
        target_groups = F.filter(
            F.lit(list(groups)), lambda group: training_filter(group, F.col(by))
        )
        group_stats = compute_class_statistics(df, label, predictors, [by])
        merged_stats = merge_statistics(
            group_stats.withColumn(by, F.explode(target_groups)), [by]
        )
        return cls(checkpoint(merged_stats), label, numeric_cols, text_cols, by)

    def training_rows(self) -> Column:
        """Return the training row count, or null where there is no model."""
        return self._summary["n0"] + self._summary["n1"]

    def parameters(self) -> DataFrame:
        """Return the prior, level probabilities and Gaussian parameters for each observed label."""
        stack_args = ", ".join(
            f"{c}, _model.n{c}, n{c}, mean{c}, squares{c}" for c in CLASSES
        )
        class_stats = self.table.withColumn("_model", self._summary).selectExpr(
            *self._keys,
            "predictor",
            "level",
            "_model.n0 + _model.n1 AS all_rows",
            f"stack(2, {stack_args}) AS (label, label_rows, n, mean, squares)",
        )
        is_numeric = F.col("predictor").isin(self.numeric)
        probability = F.expr("n / if(level IS NULL, all_rows, label_rows)")
        stddev = F.expr(
            f"if(n > 1 AND squares > 0, sqrt(squares / (n - 1)), {STDDEV_FLOOR})"
        )
        return class_stats.filter("label_rows > 0").select(
            *self._keys,
            "predictor",
            F.coalesce("level", F.lit("")).alias("level"),
            "label",
            "n",
            F.when(~is_numeric, probability).alias("share"),
            F.when(is_numeric, F.col("mean")).alias("mean"),
            F.when(is_numeric, stddev).alias("deviation"),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1, and `predicted`, the most likely class.

        Likelihoods are combined in log space, so that tiny densities don't underflow.
        """
        effects = (
            f"coalesce(effects[{i}], 0D)" for i in range(len(self.numeric + self.text))
        )
        log_odds = F.expr(f"ln(_model.n1 / _model.n0) + {' + '.join(effects)}")
        single_class_score = F.expr("if(_model.n1 > 0, 1D, 0D)")
        posterior = F.when(
            F.expr(HAS_BOTH_LABELS_SQL), inverse_logit(log_odds)
        ).otherwise(single_class_score)
        score = F.col("score")
        return (
            self._with_effects(df)
            .select(*df.columns, posterior.alias("score"))
            .withColumn("score", F.when(score < MIN_SCORE, 0.0).otherwise(score))
            .withColumn("predicted", classify(score))
        )

    def reasons(self, df: DataFrame, count: int = 3) -> DataFrame:
        """Return each lead's top `count` predictors by absolute effect, with their values.

        Effects that tie to nine decimal places are ordered by predictor name.
        """
        # Predictors with a null effect get the highest sort key (`weakness`), so they sort last.
        candidates = ", ".join(
            f"struct(coalesce(-rint(1e9 * abs(effects[{i}])), 1D) AS weakness, "
            f"'{name}' AS predictor, coalesce(string(`{name}`), '') AS shown_value, "
            f"effects[{i}] AS effect)"
            for i, name in enumerate(self.numeric + self.text)
        )
        top_reasons = F.slice(F.sort_array(F.expr(f"array({candidates})")), 1, count)
        return (
            self._with_effects(df)
            .filter(HAS_BOTH_LABELS_SQL)
            .select(
                "lead_id",
                F.posexplode(isolate_codegen(top_reasons)).alias("index", "reason"),
            )
            .selectExpr("lead_id", "index + 1 AS place", "reason.*")
            .filter("effect IS NOT NULL")
            .drop("weakness")
        )

    def _with_effects(self, df: DataFrame) -> DataFrame:
        """Add `effects`: each predictor's log-likelihood ratio of label 1 to label 0.

        Numeric predictors come first. A missing number or an unseen level has a null effect.
        """
        require_columns(df, [*self.numeric, *self.text])
        prob0, prob1 = (
            f"if(n{c} > 0, n{c} / _model.n{c}, {PROBABILITY_FLOOR})" for c in CLASSES
        )
        level_stats = self.table.filter("level IS NOT NULL").withColumn(
            "_model", self._summary
        )
        level_effects = level_stats.selectExpr("*", f"ln({prob1} / {prob0}) AS effect")

        def log_density_ratio_sql(index: int, name: str) -> str:
            gaussian = f"_model.curves[{index}]"
            z0, z1 = (
                f"(`{name}` - {gaussian}.mean{c}) / {gaussian}.width{c}"
                for c in CLASSES
            )
            return f"{gaussian}.peak_ratio + (pow({z0}, 2) - pow({z1}, 2)) / 2"

        log_ratios = itertools.starmap(log_density_ratio_sql, enumerate(self.numeric))
        numeric_effects = isolate_codegen(F.expr(f"array({', '.join(log_ratios)})"))
        return (
            look_up_levels(df, level_effects, self.text, "effect", self._keys)
            .withColumn("_model", self._summary)
            .withColumn("effects", F.concat(numeric_effects, "effects"))
        )

    @property
    def _keys(self) -> list[str]:
        return [self.by] if self.by else []

    @cached_property
    def _summary(self) -> Column:
        """The summary of each row's model, as a SUMMARY_SCHEMA struct."""
        moments = defaultdict(dict)
        key = F.concat_ws("", *self._keys)
        for row in self.table.filter("level IS NULL").withColumn("_key", key).collect():
            moments[row["_key"]][row.predictor] = row
        summaries = {
            model_key: {
                "n0": stats[self.label].n0,
                "n1": stats[self.label].n1,
                "curves": [_gaussian_parameters(stats[name]) for name in self.numeric],
            }
            for model_key, stats in moments.items()
        }
        return F.try_element_at(
            constant(summaries, f"map<string, {SUMMARY_SCHEMA}>"), key
        )


def _gaussian_parameters(moments: Row) -> dict[str, float] | None:
    """Return a numeric predictor's per-class Gaussian parameters, or None if a class has no values."""
    if not (moments.n0 and moments.n1):
        return None
    stddev0 = math.sqrt(moments.squares0 / max(moments.n0 - 1, 1)) or STDDEV_FLOOR
    stddev1 = math.sqrt(moments.squares1 / max(moments.n1 - 1, 1)) or STDDEV_FLOOR
    return {
        "mean0": moments.mean0,
        "mean1": moments.mean1,
        "width0": stddev0,
        "width1": stddev1,
        "peak_ratio": math.log(stddev0 / stddev1),
    }
