"""Exact evaluation metrics for how well scores predict meetings.

Ranking metrics first aggregate to one row per distinct score, then run over slices of each model,
so neither a large model nor a large number of tied scores skews a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlight.functions.scores import (
    DEFAULT_CUTOFF,
    classify,
    inverse_logit,
    is_finite,
)
from leadlight.operators import leads as lead
from leadlight.operators.skew import (
    group_sum,
    last_per_key,
    with_window_measures,
    position,
    running_sum,
)
from leadlight.runtime import checkpoint, materialize

# The product of two row counts can overflow a 64-bit integer.
DECIMAL_COUNT_TYPE = "decimal(19, 0)"


def label_predictions(
    predictions: DataFrame, leads: DataFrame, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Join finite raw scores to each lead's `meeting` label and add `score` and `predicted`."""
    raw_score = F.col("raw_score")
    score = F.when(F.col("link") == "logit", inverse_logit(raw_score)).otherwise(
        raw_score
    )
    outcomes = leads.select(lead.lead_id(), lead.meeting())
    labelled = predictions.filter(is_finite(raw_score)).join(outcomes, "lead_id")
    return labelled.select(
        "model_name",
        "lead_id",
        raw_score,
        score.alias("score"),
        classify(score, cutoff).alias("predicted"),
        "meeting",
    )


def confusion_matrix(
    df: DataFrame, group_cols: Sequence[str] = ("model_name",), label: str = "meeting"
) -> DataFrame:
    """Compute confusion matrix counts and eleven derived metrics per group and `positive_label`.

    A metric is null when its denominator is zero.
    """
    cells = df.groupBy(*group_cols).agg(
        *(
            F.expr(
                f"count_if(predicted = {pred} AND `{label}` = {actual}) AS said{pred}_was{actual}"
            )
            for pred in (0, 1)
            for actual in (0, 1)
        )
    )
    counts = cells.selectExpr(
        *group_cols,
        """stack(2,
            1, said1_was1, said1_was0, said0_was1, said0_was0,
            0, said0_was0, said0_was1, said1_was0, said1_was1
        ) AS (positive_label, tp, fp, fn, tn)""",
    )
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    accuracy = (tp + tn) / n
    prevalence = (tp + fn) / n
    detection_prevalence = (tp + fp) / n
    expected_accuracy = prevalence * detection_prevalence + (1 - prevalence) * (
        1 - detection_prevalence
    )
    sensitivity = F.try_divide(tp, tp + fn)
    specificity = F.try_divide(tn, tn + fp)
    return counts.withColumns(
        {
            "accuracy": accuracy,
            "no_information_rate": F.greatest(prevalence, 1 - prevalence),
            "kappa": F.try_divide(accuracy - expected_accuracy, 1 - expected_accuracy),
            "sensitivity": sensitivity,
            "specificity": specificity,
            "ppv": F.try_divide(tp, tp + fp),
            "npv": F.try_divide(tn, tn + fn),
            "prevalence": prevalence,
            "detection_rate": tp / n,
            "detection_prevalence": detection_prevalence,
            "balanced_accuracy": (sensitivity + specificity) / 2,
        }
    )


def count_by_score(
    df: DataFrame,
    group_cols: Sequence[str],
    score: Column,
    label: str = "meeting",
    **sum_exprs: Column,
) -> DataFrame:
    """Sum `positives`, `negatives` and `sum_exprs` per group and distinct score (`cutoff`)."""
    exprs = {"positives": F.col(label), "negatives": 1 - F.col(label), **sum_exprs}
    grouped = df.groupBy(*group_cols, score.alias("cutoff"))
    return checkpoint(
        grouped.agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
    )


def area_under_curve(
    counts: DataFrame, group_cols: Sequence[str], *sum_cols: str
) -> DataFrame:
    """Compute `leads`, `meetings`, `sum_cols` totals and `auc` per `count_by_score` group.

    AUC is the fraction of (positive, negative) pairs that the scores rank correctly, with ties
    counting as half. Pairs are counted in integer arithmetic. AUC is null if a class is absent.
    """
    ranked = _window_by_descending_cutoff(
        counts, group_cols, tp=running_sum("positives")
    )
    concordant_x2 = F.col("negatives").cast(DECIMAL_COUNT_TYPE) * (
        2 * F.col("tp") - F.col("positives")
    )
    total_pairs_x2 = F.sum("negatives").cast(DECIMAL_COUNT_TYPE) * (
        2 * F.sum("positives")
    )
    return ranked.groupBy(*group_cols).agg(
        (F.sum("positives") + F.sum("negatives")).alias("leads"),
        F.sum("positives").alias("meetings"),
        *(F.sum(name).alias(name) for name in sum_cols),
        F.try_divide(
            F.sum(concordant_x2).cast("double"), total_pairs_x2.cast("double")
        ).alias("auc"),
    )


def roc_curve(
    counts: DataFrame, group_cols: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Return ROC points per `count_by_score` group: the origin, then each cutoff, descending."""
    points = _roc_points(counts, group_cols)
    # Explode each group's first point to also emit the origin, avoiding a second pass.
    point_numbers = F.when(F.col("point_no") == 1, F.lit([0, 1])).otherwise(
        F.array("point_no")
    )
    is_after_origin = F.col("point_no") > 0
    tp = F.when(is_after_origin, F.col("tp")).otherwise(0)
    fp = F.when(is_after_origin, F.col("fp")).otherwise(0)
    return points.withColumn("point_no", F.explode(point_numbers)).select(
        *group_cols,
        "point_no",
        F.when(is_after_origin, F.col("cutoff")).alias("cutoff"),
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp, "all_positives").alias("tpr"),
        F.try_divide(fp, "all_negatives").alias("fpr"),
    )


def find_best_cutoff(
    counts: DataFrame, group_cols: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Find the highest cutoff maximising Youden's J (TPR - FPR) per group with both classes."""
    tp, fp = F.col("tp"), F.col("fp")
    positives = F.col("all_positives")
    negatives = F.col("all_negatives")
    points = _roc_points(counts, group_cols).filter((positives > 0) & (negatives > 0))
    candidates = points.select(
        *group_cols,
        (
            tp.cast(DECIMAL_COUNT_TYPE) * negatives
            - fp.cast(DECIMAL_COUNT_TYPE) * positives
        ).alias("separation"),
        "cutoff",
        (tp / positives).alias("tpr"),
        (fp / negatives).alias("fpr"),
        (tp + fp).alias("flagged_leads"),
        (tp / (tp + fp)).alias("meeting_rate"),
    )
    return last_per_key(candidates, group_cols, ["separation", "cutoff"]).drop(
        "separation"
    )


def rank_models(predictions: DataFrame) -> DataFrame:
    """Rank models by AUC on the leads every model scored, and report AUC on their own leads."""
    with_model_count = predictions.withColumn(
        "models", F.count("*").over(Window.partitionBy("lead_id"))
    )
    counts = count_by_score(
        with_model_count, ["model_name", "models"], F.col("raw_score")
    )
    is_common = F.col("models") == counts.select("model_name").distinct().count()
    scopes = F.when(is_common, F.lit(["own", "common"])).otherwise(F.lit(["own"]))
    counts_by_scope = checkpoint(
        counts.withColumn("scope", F.explode(scopes))
        .groupBy("model_name", "scope", "cutoff")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )

    def get_metric(scope: str, metric: str) -> Column:
        return F.max(F.when(F.col("scope") == scope, F.col(metric)))

    model_metrics = (
        area_under_curve(counts_by_scope, ["model_name", "scope"])
        .groupBy("model_name")
        .agg(
            get_metric("own", "leads").alias("leads"),
            get_metric("own", "auc").alias("auc"),
            F.coalesce(get_metric("common", "leads"), F.lit(0)).alias("common_leads"),
            get_metric("common", "auc").alias("common_auc"),
        )
    )
    is_comparable = F.isnotnull("common_auc")
    rank = F.rank().over(
        Window.partitionBy(is_comparable).orderBy(F.desc("common_auc"))
    )
    return model_metrics.withColumn("place", F.when(is_comparable, rank))


def decile_lift(predictions: DataFrame) -> DataFrame:
    """Compute meetings, lift and cumulative gain per model and score decile."""
    scores = materialize(
        predictions.selectExpr(
            "model_name", "-raw_score AS descending", "lead_id", "meeting"
        )
    )
    ranked = with_window_measures(
        scores,
        ["model_name"],
        ["descending", "lead_id"],
        place=position(),
        n=group_sum(F.lit(1)),
    )
    deciles = ranked.groupBy(
        "model_name", F.expr("int(10 * (place - 1) div n + 1)").alias("decile")
    ).agg(F.count("*").alias("leads"), F.sum("meeting").alias("meetings"))
    model_window = Window.partitionBy("model_name")
    total_meetings = F.sum("meetings").over(model_window)
    overall_rate = total_meetings / F.sum("leads").over(model_window)
    cumulative_meetings = F.sum("meetings").over(model_window.orderBy("decile"))
    return deciles.withColumns(
        {
            "lift": F.try_divide(F.col("meetings") / F.col("leads"), overall_rate),
            "captured_share": F.try_divide(cumulative_meetings, total_meetings),
        }
    )


def _roc_points(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return _window_by_descending_cutoff(
        counts,
        group_cols,
        point_no=position(),
        tp=running_sum("positives"),
        fp=running_sum("negatives"),
        all_positives=group_sum("positives"),
        all_negatives=group_sum("negatives"),
    )


def _window_by_descending_cutoff(
    counts: DataFrame, group_cols: Sequence[str], **measures
) -> DataFrame:
    with_sort_key = counts.withColumn("descending", -F.col("cutoff"))
    return with_window_measures(with_sort_key, group_cols, ["descending"], **measures)
