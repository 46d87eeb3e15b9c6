"""Estimates from fixed-size sketches and samples, for tables too large to rank or count in full.

Each task aggregates its rows into one sketch per group, so only sketches are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlight.functions.companies import clean_company_name
from leadlight.functions.expressions import sql_double
from leadlight.functions.scores import is_probability
from leadlight.operators.leads import lead_id, filter_live_leads
from leadlight.operators.touches import with_campaign_name
from leadlight.sources.tables import CrmTables

# The quantile sketch's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Evenly spaced quantiles that approximate the score distribution per model and label. Including
# sketch error, TPR and FPR are accurate to within 0.0004, and therefore AUC to within 0.0008.
NUM_SCORE_QUANTILES = 2_000
# The distinct-count sketch keeps 2^14 hashes: exact up to that count, with 0.8% error above it.
DISTINCT_SKETCH_BITS = 14
# Expected samples per heavy hitter; the probability of fewer than half as many is below 1e-14.
HEAVY_HITTER_EXPECTED_SAMPLES = 200

TIER_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def estimate_auc(predictions: DataFrame) -> DataFrame:
    """Return exact `leads` and `meetings` counts and an `auc` accurate to 0.001 for each model."""
    area = (
        (F.col("fpr") - F.col("fpr_before")) * (F.col("tpr") + F.col("tpr_before")) / 2
    )
    has_both_labels = (F.col("meetings") > 0) & (F.col("meetings") < F.col("leads"))
    return (
        _estimate_roc_segments(predictions)
        .groupBy("model_name", "leads", "meetings")
        .agg(F.when(has_both_labels, F.least(F.sum(area), F.lit(1.0))).alias("auc"))
    )


def estimate_roc_points(predictions: DataFrame) -> DataFrame:
    """Interpolate the TPR at false-positive rates of 1% to 99% for each model with both labels."""
    target_fpr = F.col("fpr_percent") / 100
    segment_percents = F.filter(
        F.sequence(F.lit(1), F.lit(99)),
        lambda percent: (percent / 100 > F.col("fpr_before"))
        & (percent / 100 <= F.col("fpr")),
    )
    weight = (target_fpr - F.col("fpr_before")) / (F.col("fpr") - F.col("fpr_before"))
    interpolated_tpr = F.col("tpr_before") + weight * (
        F.col("tpr") - F.col("tpr_before")
    )
    return (
        _estimate_roc_segments(predictions)
        .filter("meetings > 0 AND fpr > fpr_before")
        .withColumn("fpr_percent", F.explode(segment_percents))
        .select(
            "model_name", "fpr_percent", F.least(interpolated_tpr, "tpr").alias("tpr")
        )
    )


def _estimate_roc_segments(predictions: DataFrame) -> DataFrame:
    """Estimate the line segments of each model's ROC curve from its score quantiles."""
    midpoints = (
        sql_double((k + 0.5) / NUM_SCORE_QUANTILES) for k in range(NUM_SCORE_QUANTILES)
    )
    quantile_levels = F.expr(f"array({', '.join(midpoints)})")
    sketches = predictions.groupBy("model_name", "meeting").agg(
        F.count("*").alias("rows"),
        F.percentile_approx("raw_score", quantile_levels, PERCENTILE_ACCURACY).alias(
            "scores"
        ),
    )
    model_window = Window.partitionBy("model_name")
    quantile_scores = sketches.select(
        "model_name",
        "meeting",
        "scores",
        F.sum("rows").over(model_window).alias("leads"),
        F.sum(F.col("rows") * F.col("meeting")).over(model_window).alias("meetings"),
    ).withColumn("score", F.explode("scores"))
    counts = quantile_scores.groupBy("model_name", "leads", "meetings", "score").agg(
        F.sum("meeting").alias("positives"),
        F.sum(1 - F.col("meeting")).alias("negatives"),
    )
    running_window = model_window.orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    tp = F.sum("positives").over(running_window)
    fp = F.sum("negatives").over(running_window)
    return counts.withColumns(
        {
            "tpr": tp / NUM_SCORE_QUANTILES,
            "fpr": fp / NUM_SCORE_QUANTILES,
            "tpr_before": (tp - F.col("positives")) / NUM_SCORE_QUANTILES,
            "fpr_before": (fp - F.col("negatives")) / NUM_SCORE_QUANTILES,
        }
    )


def estimate_monthly_score_quantiles(
    log: DataFrame, percentiles: Sequence[int] = TIER_PERCENTILES
) -> DataFrame:
    """Return the count and approximate percentiles of valid logged scores per UTC month."""
    quantile_levels = [percentile / 100 for percentile in percentiles]
    monthly_stats = (
        log.filter(F.isnotnull("created_at") & is_probability(F.col("score")))
        .groupBy(
            F.trunc(F.col("created_at").cast("date"), "month").alias("score_month")
        )
        .agg(
            F.count("*").alias("scores"),
            F.percentile_approx("score", quantile_levels, PERCENTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    tiers = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "quantiles")).alias(
        "pct", "score"
    )
    return monthly_stats.select("*", tiers).select(
        "score_month", "pct", "scores", "score"
    )


def estimate_campaign_reach(crm: CrmTables) -> DataFrame:
    """Count each campaign's live-lead touches, distinct leads and approximate distinct companies.

    Touches are pre-aggregated by campaign and lead so that a hot lead does not skew the join. A
    theta sketch keeps the smallest hashes, so duplicates and row order do not affect its estimate.
    """
    company_hash = F.when(
        F.isnotnull("company"), F.xxhash64(clean_company_name(F.col("company")))
    )
    leads = filter_live_leads(crm.leads).select(
        lead_id(), company_hash.alias("company")
    )
    campaign_leads = (
        crm.members.groupBy("campaign_id", "lead_id").count().join(leads, "lead_id")
    )
    company_sketch = F.theta_sketch_agg("company", DISTINCT_SKETCH_BITS)
    reach = campaign_leads.groupBy("campaign_id").agg(
        F.sum("count").alias("touches"),
        F.count("*").alias("leads"),
        F.theta_sketch_estimate(company_sketch).alias("companies"),
    )
    enriched = with_campaign_name(reach, crm.campaigns)
    return enriched.select(
        "campaign_id", "campaign_name", "touches", "leads", "companies"
    )


def find_frequent_companies(leads: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find cleaned company names covering at least `min_support` of live leads with a company.

    Names with at least half that support in a sample become candidates, at most about
    2 / `min_support` of them. One scan then counts only those, so the long tail is never shuffled.
    """
    leads_with_company = filter_live_leads(leads).filter(F.isnotnull("company"))
    total = leads_with_company.count()
    clean_name = clean_company_name(F.col("company")).alias("clean_name")
    fraction = HEAVY_HITTER_EXPECTED_SAMPLES / max(
        HEAVY_HITTER_EXPECTED_SAMPLES, min_support * total
    )
    sample_counts = (
        leads_with_company.sample(fraction, seed=0).groupBy(clean_name).count()
    )
    candidates = sample_counts.filter(
        F.col("count") >= fraction * total * min_support / 2
    )
    return (
        leads_with_company.select(clean_name)
        .join(F.broadcast(candidates), "clean_name", "left_semi")
        .groupBy("clean_name")
        .agg(
            F.count("*").alias("leads"), F.lit(total).cast("long").alias("total_leads")
        )
        .filter(F.try_divide("leads", "total_leads") >= min_support)
    )
