"""Score log monitoring: current scores, call lists, rescoring, calibration and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlight.functions.scores import DEFAULT_CUTOFF, classify, is_probability
from leadlight.operators import leads as lead
from leadlight.operators.encoding import aggregate_by_value
from leadlight.operators.evaluation import area_under_curve, count_by_score
from leadlight.operators.leads import filter_live_leads
from leadlight.operators.skew import (
    with_window_measures,
    position,
    previous,
    top_n_per_group,
)
from leadlight.runtime import checkpoint, create_small_dataframe
from leadlight.schema import PREDICTORS, TEXT, split_predictors_by_type, struct

CALL_LIST_LENGTH = 100
CALIBRATION_BANDS = 10
# For drift, numeric values are capped at TOP_BIN and bin shares are floored at MIN_BIN_SHARE.
TOP_BIN = 10
MIN_BIN_SHARE = 0.0001


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return log rows with a non-null `lead_id` and a score between 0 and 1."""
    return score_log.filter(F.isnotnull("lead_id") & is_probability(F.col("score")))


def get_current_scores(score_log: DataFrame) -> DataFrame:
    """Return `score` and `batch_no` from each lead's latest valid log row (highest `id`)."""
    latest_cols = [F.max_by(name, "id").alias(name) for name in ("score", "batch_no")]
    return filter_valid_scores(score_log).groupBy("lead_id").agg(*latest_cols)


def merge_scores(stored_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Upsert one new score per lead into the stored scores, unless the stored batch is newer.

    Each row includes its `outcome` (inserted, updated or kept) and its `previous_score`.
    """
    existing = stored_scores.selectExpr(
        "lead_id", "score AS previous_score", "batch_no AS previous_batch_no"
    )
    joined = existing.join(
        new_scores.select("lead_id", "score", "batch_no"), "lead_id", "full"
    )
    keep_existing = F.isnull("score") | (F.col("previous_batch_no") > F.col("batch_no"))
    outcome = F.when(keep_existing, "kept").when(F.isnull("previous_score"), "inserted")
    return joined.select(
        "lead_id",
        F.when(keep_existing, F.col("previous_score"))
        .otherwise(F.col("score"))
        .alias("score"),
        F.when(keep_existing, F.col("previous_batch_no"))
        .otherwise(F.col("batch_no"))
        .alias("batch_no"),
        outcome.otherwise("updated").alias("outcome"),
        "previous_score",
    )


def find_leads_due_for_scoring(
    leads: DataFrame, members: DataFrame, score_log: DataFrame
) -> DataFrame:
    """Return live leads that have never been scored or were touched since their last score."""
    score_stats = (
        filter_valid_scores(score_log)
        .groupBy("lead_id")
        .agg(F.max("created_at").alias("last_scored"), F.count("*").alias("scores"))
    )
    last_touches = members.groupBy("lead_id").agg(
        F.max("created_date").alias("last_touched")
    )
    is_stale = F.isnotnull("last_touched") & (
        F.isnull("last_scored") | (F.col("last_touched") > F.col("last_scored"))
    )
    reason = F.when(F.isnull("scores"), "never_scored").when(is_stale, "touched_since")
    return (
        filter_live_leads(leads)
        .select(lead.lead_id())
        .join(score_stats, "lead_id", "left")
        .join(last_touches, "lead_id", "left")
        .select("lead_id", reason.alias("reason"), "last_scored", "last_touched")
        .filter(F.isnotnull("reason"))
    )


def compute_score_changes(
    score_log: DataFrame, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each valid rescore with the lead's previous score and any crossing of `cutoff`."""
    history = with_window_measures(
        filter_valid_scores(score_log).select("id", "lead_id", "batch_no", "score"),
        ["lead_id"],
        ["id"],
        scoring_no=position(),
        previous_score=previous("score"),
    )
    class_change = classify(F.col("score"), cutoff) - classify(
        F.col("previous_score"), cutoff
    )
    return history.filter("scoring_no > 1").select(
        F.col("id").alias("log_id"),
        "lead_id",
        "batch_no",
        "scoring_no",
        "score",
        "previous_score",
        F.when(class_change > 0, "up")
        .when(class_change < 0, "down")
        .otherwise("none")
        .alias("crossed"),
    )


def build_call_lists(
    leads: DataFrame, score_log: DataFrame, limit: int = CALL_LIST_LENGTH
) -> DataFrame:
    """Return each country's top `limit` live leads without a meeting, ranked by score."""
    without_meeting = (
        filter_live_leads(leads)
        .filter(lead.meeting() == 0)
        .select(lead.lead_id(), lead.country())
    )
    scored = without_meeting.join(get_current_scores(score_log), "lead_id").withColumn(
        "descending", -F.col("score")
    )
    top_leads = top_n_per_group(scored, ["country"], ["descending", "lead_id"], limit)
    return top_leads.select("lead_id", "country", "place", "score")


def compute_calibration(
    leads: DataFrame, score_log: DataFrame, num_bands: int = CALIBRATION_BANDS
) -> DataFrame:
    """Compare live leads' first scores with their observed outcomes, per score band."""
    first_scores = (
        filter_valid_scores(score_log)
        .groupBy("lead_id")
        .agg(F.min_by("score", "id").alias("score"))
    )
    band = F.least(F.floor(num_bands * F.col("score")), F.lit(num_bands - 1)).cast(
        "int"
    )
    return (
        first_scores.join(_select_outcomes(leads), "lead_id")
        .groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("leads"),
            F.sum("meeting").alias("meetings"),
            F.avg("score").alias("mean_score"),
            F.avg("meeting").alias("meeting_rate"),
            F.avg((F.col("score") - F.col("meeting")) ** 2).alias("brier"),
        )
    )


def compute_batch_metrics(leads: DataFrame, score_log: DataFrame) -> DataFrame:
    """Compute the live lead count, meeting count, mean score and AUC per scoring batch."""
    scores = (
        filter_valid_scores(score_log)
        .filter(F.isnotnull("batch_no"))
        .groupBy("batch_no", "lead_id")
        .agg(F.max_by("score", "id").alias("score"))
        .join(_select_outcomes(leads), "lead_id")
    )
    counts = count_by_score(
        scores, ["batch_no"], F.col("score"), score_sum=F.col("score")
    )
    return area_under_curve(counts, ["batch_no"], "score_sum").selectExpr(
        "batch_no", "leads", "meetings", "score_sum / leads AS mean_score", "auc"
    )


def compute_daily_volumes(
    score_log: DataFrame, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute total, invalid and above-cutoff row counts and the mean score per UTC day."""
    valid_score = F.when(
        F.isnotnull("lead_id") & is_probability(F.col("score")), F.col("score")
    )
    return (
        score_log.filter(F.isnotnull("created_at"))
        .groupBy(F.col("created_at").cast("date").alias("score_date"))
        .agg(
            F.count("*").alias("log_rows"),
            F.count_if(valid_score.isNull()).alias("bad_rows"),
            F.count_if(valid_score > cutoff).alias("above_cutoff"),
            F.avg(valid_score).alias("mean_score"),
        )
    )


def merge_daily_volumes(volumes: DataFrame) -> DataFrame:
    """Merge partial aggregates from `compute_daily_volumes` into one row per day."""
    valid_count = F.col("log_rows") - F.col("bad_rows")
    return volumes.groupBy("score_date").agg(
        *(F.sum(name).alias(name) for name in ("log_rows", "bad_rows", "above_cutoff")),
        F.try_divide(
            F.sum(valid_count * F.col("mean_score")), F.sum(valid_count)
        ).alias("mean_score"),
    )


def compute_population_stability(
    training: DataFrame, new_leads: DataFrame, predictors: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Compute each predictor's population stability index (PSI), new leads vs. training data."""
    numeric_cols, text_cols = split_predictors_by_type(training, predictors)
    bin_exprs = [
        *text_cols,
        *(f"if(`{c}` > {TOP_BIN}, {TOP_BIN}, `{c}`) AS `{c}`" for c in numeric_cols),
    ]
    combined = training.selectExpr(*bin_exprs, "false AS is_new").union(
        new_leads.selectExpr(*bin_exprs, "true")
    )
    count_exprs = F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias(
        "old"
    )
    bin_counts = checkpoint(aggregate_by_value(combined, predictors, *count_exprs))
    totals = bin_counts.groupBy("predictor").agg(
        F.sum("new").alias("all_new"), F.sum("old").alias("all_old")
    )

    def bin_share(population: str) -> Column:
        raw_share = F.try_divide(population, f"all_{population}")
        return F.when(raw_share < MIN_BIN_SHARE, MIN_BIN_SHARE).otherwise(raw_share)

    drift = (
        bin_counts.join(F.broadcast(totals), "predictor")
        .groupBy("predictor")
        .agg(
            F.count("*").alias("bins"),
            F.sum(F.when(F.col("old") == 0, F.col("new"))).alias("unseen_leads"),
            F.sum(
                (bin_share("new") - bin_share("old"))
                * F.log(bin_share("new") / bin_share("old"))
            ).alias("psi"),
        )
    )
    predictors_df = create_small_dataframe(
        training.sparkSession, zip(predictors), struct(predictor=TEXT)
    )
    return predictors_df.join(drift, "predictor", "left").fillna(
        0, ["bins", "unseen_leads"]
    )


def _select_outcomes(leads: DataFrame) -> DataFrame:
    return filter_live_leads(leads).select(lead.lead_id(), lead.meeting())
