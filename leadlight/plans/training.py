"""Training jobs: publish and refresh the deployed model, and compare all four classifiers."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlight.models.bayes import NaiveBayes
from leadlight.models.elastic_net import select_one_se_step, fit_regularisation_paths
from leadlight.models.store import ModelStore
from leadlight.models.svm import SupportVectorMachine
from leadlight.models.tree import DecisionTree
from leadlight.models.validation import compare_on_holdout
from leadlight.operators.encoding import Vocabulary, drop_incomplete_rows
from leadlight.operators.evaluation import (
    area_under_curve,
    confusion_matrix,
    count_by_score,
    roc_curve,
)
from leadlight.operators.features import build_lead_features
from leadlight.operators.leads import Cohort
from leadlight.operators.sampling import (
    NUM_FOLDS,
    IS_TRAIN,
    filter_holdout_rows,
    train_rows,
    with_split,
)
from leadlight.operators.selection import (
    Feature,
    FeatureCorrelations,
    build_scaling_report,
    standardize_features,
)
from leadlight.operators.skew import first_per_key
from leadlight.runtime import materialize, create_small_dataframe, run_concurrently
from leadlight.schema import (
    DEPLOYED_PREDICTORS,
    LABELS,
    PREDICTORS,
    TEXT,
    SchemaError,
    split_predictors_by_type,
    struct,
)
from leadlight.sources.stored import write_table
from leadlight.sources.tables import read_validated_crm
from leadlight.sources.training_csv import (
    filter_accepted_lines,
    parse_with_inferred_types,
    parse_lines,
    plain_name,
    profile_columns,
    read_lines,
    rejected_lines,
)

DEPLOYED_MODEL = "bayes"

Scorer = Callable[[DataFrame], DataFrame]


def publish_bayes(
    features: DataFrame,
    store: ModelStore,
    name: str = DEPLOYED_MODEL,
    label: str = "meeting",
) -> None:
    """Fit naive Bayes on the training split of a feature table and save it under `name`."""
    store.save(name, NaiveBayes.fit(train_rows(with_split(features)), label))


def refresh_model(
    spark: SparkSession, crm_dir: str, cohort: Cohort, store: ModelStore, name: str
) -> DataFrame:
    """Fit a candidate on the cohort and save it under `name` if it outperforms the current model.

    Both models are evaluated by AUC on the cohort's holdout set. A tie or a null AUC keeps the
    current model. Returns one row per model, with a `deployed` flag marking the one now in use.
    """
    current = store.load(name)
    split = with_split(
        materialize(build_lead_features(read_validated_crm(spark, crm_dir), cohort))
    )
    models = {"current": current}
    train_df = train_rows(split)
    if not train_df.isEmpty():
        models["candidate"] = NaiveBayes.fit(
            train_df, current.label, current.numeric + current.text
        )
    report = materialize(compare_on_holdout(models, filter_holdout_rows(split)))
    aucs = {row.model_role: row.auc for row in report.dropna(subset="auc").collect()}
    best_role = (
        "candidate"
        if len(aucs) == 2 and aucs["candidate"] > aucs["current"]
        else "current"
    )
    if best_role == "candidate":
        store.save(name, models[best_role])
    return report.withColumn("deployed", F.col("model_role") == best_role)


def load_training_export(
    spark: SparkSession, export_path: str, quarantine: str
) -> DataFrame:
    """Load feature rows from a CSV export, quarantining rejected lines with location and reason."""
    return _quarantine_and_filter_lines(
        parse_lines(read_lines(spark, export_path)), quarantine
    )


def load_deduplicated_leads(
    spark: SparkSession, export_path: str, quarantine: str
) -> DataFrame:
    """Load a CSV export from any producer, keeping each lead's first row by file, then line."""
    return _deduplicate_leads(load_training_export(spark, export_path, quarantine))


def selected_matrix(
    split: DataFrame,
    selected: Sequence[Feature],
    label: str = "meeting",
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Return each complete lead with its selected, standardised `features`."""
    features = standardize_features(selected).alias("features")
    return drop_incomplete_rows(split, predictors).select(
        "lead_id", "split_name", label, features
    )


def write_selected_matrices(features: DataFrame, output: str) -> DataFrame:
    """Write the train and test feature matrices and return their union.

    Feature selection and scaling are fitted on the training split only.
    """
    spark = features.sparkSession
    split = with_split(features)
    selected = FeatureCorrelations.fit(split, where=IS_TRAIN).select()
    matrix = selected_matrix(split, selected)
    train_df, test_df, _ = run_concurrently(
        spark,
        partial(write_table, train_rows(matrix), f"{output}/train"),
        partial(write_table, filter_holdout_rows(matrix), f"{output}/test"),
        partial(
            write_table, build_scaling_report(spark, selected), f"{output}/features"
        ),
    )
    return train_df.union(test_df)


def train_and_compare(
    spark: SparkSession, export_path: str, output: str, label: str = "meeting"
) -> DataFrame:
    """Fit four classifiers on a feature table CSV export and compare them on the same holdout set.

    `export_path` is a directory of CSV files or a .parquet archive of their lines. Writes the
    quarantine table, the feature and correlation reports, the two deployable models, and each
    model's confusion statistics and ROC points under `output`. Returns one row per model.
    """
    leads = load_deduplicated_leads(spark, export_path, f"{output}/quarantine")
    summary = _fit_and_evaluate_models(
        leads, label, PREDICTORS, DEPLOYED_PREDICTORS, output
    )
    return write_table(summary, f"{output}/comparison")


def train_on_any_columns(
    spark: SparkSession,
    export_path: str,
    output: str,
    key: str = "lead_id",
    label: str = "meeting",
    excluded_columns: Sequence[str] = LABELS,
    bayes_predictors: Sequence[str] = DEPLOYED_PREDICTORS,
) -> DataFrame:
    """Like `train_and_compare`, but infer the schema from the export's header and values.

    Every non-empty column is a predictor, except `key`, `label` and `excluded_columns`. Naive Bayes
    uses the `bayes_predictors` that are available. A single malformed value makes a column
    categorical; the inferred types are written to the `schema` table.
    """
    lines = read_lines(spark, export_path)
    key = plain_name(key)
    label = plain_name(label)
    profile = sorted(write_table(profile_columns(lines), f"{output}/schema").collect())
    types = {plain_name(column.column_name): column.inferred_type for column in profile}
    if len(types) < len(profile) or not {key, label} <= types.keys():
        raise SchemaError(
            f"the export needs distinct columns, with {key} and {label} among them"
        )
    ignored = {key, "lead_id", label, *map(plain_name, excluded_columns)}
    predictors = [
        name
        for name, dtype in types.items()
        if name not in ignored and dtype != "empty"
    ]
    bayes_columns = [
        name for name in map(plain_name, bayes_predictors) if name in predictors
    ]

    valid_df = _quarantine_and_filter_lines(
        parse_with_inferred_types(lines, types, key, label), f"{output}/quarantine"
    )
    leads = _deduplicate_leads(valid_df.withColumn("lead_id", F.col(key)))
    summary = _fit_and_evaluate_models(leads, label, predictors, bayes_columns, output)
    predictors_by_type = zip(
        ("numeric", "text"),
        *(split_predictors_by_type(leads, p) for p in (bayes_columns, predictors)),
    )
    is_bayes = F.col("model_name") == "bayes"
    predictor_counts = [
        F.when(is_bayes, len(bayes_names))
        .otherwise(len(all_names))
        .alias(f"{dtype}_predictors")
        for dtype, bayes_names, all_names in predictors_by_type
    ]
    summary = summary.select("model_name", *predictor_counts, *summary.columns[1:])
    return write_table(
        summary.withColumnRenamed("meetings", "positives"), f"{output}/comparison"
    )


def compare_models(
    scores: Mapping[str, DataFrame], output: str, label: str = "meeting"
) -> DataFrame:
    """Write each model's confusion statistics and ROC points, and return its counts and AUC."""
    model_dfs = (
        df.withColumn("model_name", F.lit(name)) for name, df in scores.items()
    )
    scored = reduce(DataFrame.unionByName, model_dfs)
    counts = count_by_score(scored, ["model_name"], F.col("score"), label)
    confusion_df, _, auc_df = run_concurrently(
        scored.sparkSession,
        lambda: write_table(
            confusion_matrix(scored, label=label), f"{output}/confusion"
        ),
        lambda: write_table(roc_curve(counts), f"{output}/roc"),
        lambda: area_under_curve(counts, ["model_name"]),
    )
    metrics = auc_df.join(confusion_df.filter("positive_label = 1"), "model_name")
    model_names = create_small_dataframe(
        scored.sparkSession, zip(scores), struct(model_name=TEXT)
    )
    count_columns = ["test_rows", "meetings", "tp", "fp", "fn", "tn"]
    return (
        model_names.join(
            metrics.withColumnRenamed("leads", "test_rows"), "model_name", "left"
        )
        .fillna(0, count_columns)
        .select("model_name", *count_columns, F.round("auc", 3).alias("auc"))
    )


def _quarantine_and_filter_lines(parsed: DataFrame, quarantine: str) -> DataFrame:
    parsed = materialize(parsed)
    write_table(rejected_lines(parsed), quarantine)
    return filter_accepted_lines(parsed)


def _deduplicate_leads(df: DataFrame) -> DataFrame:
    return first_per_key(df, ["lead_id"], ["file_name", "line_no"]).drop(
        "file_name", "line_no"
    )


def _fit_and_evaluate_models(
    leads: DataFrame,
    label: str,
    predictors: Sequence[str],
    bayes_columns: Sequence[str],
    output: str,
) -> DataFrame:
    """Split the leads, fit the four models concurrently and evaluate them on complete test rows."""
    spark = leads.sparkSession
    leads = materialize(leads.select("lead_id", label, *predictors))
    split, vocabulary = run_concurrently(
        spark, partial(with_split, leads), partial(Vocabulary.fit, leads, predictors)
    )
    train_df = train_rows(split)
    types = dict(leads.select(*predictors).dtypes)
    save_model = partial(
        ModelStore(spark, f"{output}/models").save, label=label, predictor_types=types
    )

    def fit_bayes() -> Scorer:
        model = NaiveBayes.fit(train_df, label, bayes_columns)
        save_model("bayes", model)
        return model.score

    def fit_enet() -> Scorer:
        [path] = fit_regularisation_paths(train_df, vocabulary, label, folds=NUM_FOLDS)
        model = select_one_se_step(path).model(spark)
        save_model("enet", model)
        return model.score

    def fit_tree() -> Scorer:
        return DecisionTree.fit(
            drop_incomplete_rows(train_df, predictors), vocabulary, label
        ).score

    def fit_svm() -> Scorer:
        correlations = FeatureCorrelations.fit(split, predictors, IS_TRAIN)
        selected = correlations.select()
        write_table(correlations.significance(), f"{output}/correlations")
        write_table(build_scaling_report(spark, selected), f"{output}/features")
        build_matrix = partial(
            selected_matrix, selected=selected, label=label, predictors=predictors
        )
        model = SupportVectorMachine.fit(build_matrix(train_df), label)
        return lambda df: model.score(build_matrix(df))

    def fit_and_score_holdout(fit: Callable[[], Scorer]) -> DataFrame:
        scored = fit()(drop_incomplete_rows(filter_holdout_rows(split), predictors))
        return materialize(scored.select(label, "score", "predicted"))

    trainers = {"bayes": fit_bayes, "enet": fit_enet, "tree": fit_tree, "svm": fit_svm}
    scores = run_concurrently(
        spark, *(partial(fit_and_score_holdout, fit) for fit in trainers.values())
    )
    comparison = compare_models(dict(zip(trainers, scores)), output, label)
    train_size = F.lit(train_df.count()).cast("long").alias("train_rows")
    return comparison.select("model_name", train_size, *comparison.columns[1:])
