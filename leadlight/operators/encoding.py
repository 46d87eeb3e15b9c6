"""Feature encoding: numeric predictors pass through, and text predictors are dummy-encoded.

Null text is treated as the level "". Each predictor's first level in code point order is dropped
as its baseline, so unseen levels and the baseline both encode as all zeros.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlight.functions.expressions import isolate_codegen, constant, map_lookup
from leadlight.operators.skew import with_window_measures, position
from leadlight.runtime import checkpoint, materialize, create_small_dataframe
from leadlight.schema import DOUBLE, PREDICTORS, TEXT, split_predictors_by_type, struct

# Lookup tables with up to this many levels are inlined in the query plan; larger ones are joined.
MAX_INLINE_LEVELS = 20_000


def select_target(
    rows: DataFrame, label: str, predictors: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Select the lead ID, label and predictors, filling null text with the level ""."""
    _, text = split_predictors_by_type(rows, predictors)
    return rows.select("lead_id", label, *predictors).fillna("", text)


def is_complete(rows: DataFrame, predictors: Sequence[str] = PREDICTORS) -> Column:
    """Build a predicate that is true when all numeric predictors are non-null."""
    numeric, _ = split_predictors_by_type(rows, predictors)
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in numeric) or "true")


def drop_incomplete_rows(
    rows: DataFrame, predictors: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Drop rows with a null numeric predictor. Null text predictors are allowed."""
    return rows.filter(is_complete(rows, predictors))


def level_array(text: Sequence[str]) -> Column:
    """Build an array column with the level of each text predictor."""
    levels_sql = ", ".join(f"coalesce(`{name}`, '')" for name in text)
    return F.expr(f"array({levels_sql})" if text else "CAST(array() AS array<string>)")


def numeric_array(numeric: Sequence[str]) -> Column:
    """Build an array column with each numeric predictor cast to double."""
    values_sql = ", ".join(f"double(`{name}`)" for name in numeric)
    return F.expr(
        f"array({values_sql})" if numeric else "CAST(array() AS array<double>)"
    )


def aggregate_by_level(
    rows: DataFrame, text: Sequence[str], *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per `by`, text `predictor` and `level`, covering all predictors in one scan."""
    long_df = rows.select(
        "*", F.posexplode(level_array(text)).alias("predictor", "level")
    )
    return _resolve_predictor_names(
        long_df.groupBy(*by, "predictor", "level").agg(*aggregates), text
    )


def aggregate_by_numeric_predictor(
    rows: DataFrame, numeric: Sequence[str], *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per `by` and numeric `predictor`. `aggregates` and `by` may reference `value`."""
    long_df = rows.select(
        "*", F.posexplode(numeric_array(numeric)).alias("predictor", "value")
    )
    return _resolve_predictor_names(
        long_df.groupBy(*by, "predictor").agg(*aggregates), numeric
    )


def aggregate_by_value(
    rows: DataFrame, predictors: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate per `predictor` and either its `level` (text) or its `value` (numeric)."""
    numeric, text = split_predictors_by_type(rows, predictors)
    numeric_df = aggregate_by_numeric_predictor(
        rows, numeric, *aggregates, by=["value"]
    )
    return aggregate_by_level(rows, text, *aggregates).unionByName(
        numeric_df, allowMissingColumns=True
    )


def feature_name() -> Column:
    """Build the feature name: the predictor name, with the level appended for text predictors."""
    return F.concat_ws("", "predictor", "level").alias("feature")


def level_statistics(
    rows: DataFrame, label: str, predictors: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Compute the zero-based `level_no`, `rows` and `positives` per text predictor and level."""
    _, text = split_predictors_by_type(rows, predictors)
    counts_df = aggregate_by_level(
        rows, text, F.count("*").alias("rows"), F.sum(label).alias("positives")
    )
    numbered_df = with_window_measures(
        checkpoint(counts_df), ["predictor"], ["level"], level_no=position()
    )
    return numbered_df.withColumn("level_no", (F.col("level_no") - 1).cast("int"))


def fit_levels(rows: DataFrame, predictors: Sequence[str] = PREDICTORS) -> DataFrame:
    """Return the distinct `predictor` and `level` pairs with an `is_baseline` flag."""
    levels = checkpoint(_distinct_levels(rows, predictors))
    baselines_df = levels.groupBy("predictor").agg(F.min("level").alias("baseline"))
    joined_df = levels.join(F.broadcast(baselines_df), "predictor")
    return joined_df.selectExpr("predictor", "level", "level = baseline AS is_baseline")


def build_sparse_design_matrix(
    rows: DataFrame,
    levels: DataFrame,
    *extra_cols: str,
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Return the non-zero design matrix entries for complete rows, using the fitted `levels`."""
    numeric, text = split_predictors_by_type(rows, predictors)
    dummies_df = levels.filter(~F.col("is_baseline")).select(
        "predictor", "level", feature_name()
    )
    encoded_df = look_up_levels(
        drop_incomplete_rows(rows, predictors), dummies_df, text, "feature"
    )
    features = F.concat(constant(numeric, "array<string>"), "features")
    values = F.concat(numeric_array(numeric), F.array_repeat(F.lit(1.0), len(text)))
    entries = F.inline(F.arrays_zip(features, values)).alias("feature", "feature_value")
    matrix_df = encoded_df.select("lead_id", entries, *extra_cols)
    return matrix_df.filter("feature IS NOT NULL AND feature_value != 0")


def look_up_levels(
    rows: DataFrame,
    table: DataFrame,
    text: Sequence[str],
    value: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an array column `<value>s` with the `value` looked up for each text predictor's level.

    The lookup table is keyed by `by`, `predictor` and `level`; unseen levels map to null. A small
    table is inlined as literals in one projection. Above MAX_INLINE_LEVELS it stays distributed
    and is joined, relying on Spark to split partitions skewed by frequent levels.
    """
    lookup_df = table.select(
        "predictor", F.concat_ws("=", *by, "level").alias("_level"), value
    )
    join_keys = {name: F.concat_ws("=", *by, predictor_level(name)) for name in text}
    entries = lookup_df.take(MAX_INLINE_LEVELS + 1)
    if len(entries) <= MAX_INLINE_LEVELS:
        dtype = lookup_df.schema[value].dataType.simpleString()
        lookups = {
            name: {k: v for predictor, k, v in entries if predictor == name}
            for name in text
        }
        values = F.array(
            *(map_lookup(join_keys[name], lookups[name], dtype) for name in text)
        )
        return rows.withColumn(f"{value}s", isolate_codegen(values))
    joined_df = rows
    for i, name in enumerate(text):
        levels = lookup_df.filter(F.col("predictor") == name).selectExpr(
            "_level", f"{value} AS _{i}"
        )
        joined_df = joined_df.join(
            levels, join_keys[name] == F.col("_level"), "left"
        ).drop("_level")
    values = F.array(*(f"_{i}" for i in range(len(text))))
    return joined_df.select(*rows.columns, values.alias(f"{value}s"))


@dataclass(frozen=True)
class Vocabulary:
    """Numeric predictor names and sorted text levels, for models that store a value per level."""

    numeric: list[str]
    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls, rows: DataFrame, predictors: Sequence[str] = PREDICTORS
    ) -> "Vocabulary":
        """Collect all distinct levels to the driver. There is one per model coefficient."""
        numeric, text = split_predictors_by_type(rows, predictors)
        pairs = zip(*_distinct_levels(rows, text).toArrow().to_pydict().values())
        levels = {name: [] for name in text}
        for predictor, level in sorted(pairs):
            levels[predictor].append(level)
        return cls(numeric, levels)

    @property
    def predictors(self) -> list[str]:
        """All predictor names, numeric first and then text."""
        return [*self.numeric, *self.levels]

    def coded(self, rows: DataFrame) -> tuple[DataFrame, Column]:
        """Return a DataFrame and an array<double> column of its numeric values and level indices.

        Unseen levels map to null. Small vocabularies are inlined in the query plan; large ones
        are joined.
        """
        indices = {
            name: {level: float(i) for i, level in enumerate(levels)}
            for name, levels in self.levels.items()
        }
        if sum(map(len, indices.values())) <= MAX_INLINE_LEVELS:
            codes = (
                map_lookup(predictor_level(name), lookup, "double")
                for name, lookup in indices.items()
            )
            return rows, isolate_codegen(
                F.concat(numeric_array(self.numeric), F.array(*codes))
            )
        records = (
            (name, *entry)
            for name, lookup in indices.items()
            for entry in lookup.items()
        )
        schema = struct(predictor=TEXT, level=TEXT, position=DOUBLE)
        lookup_df = materialize(
            create_small_dataframe(rows.sparkSession, records, schema)
        )
        joined_df = look_up_levels(rows, lookup_df, list(indices), "position")
        return joined_df, F.concat(numeric_array(self.numeric), "positions")


def predictor_level(predictor: str) -> Column:
    """Return a text predictor's level, replacing null with an empty string."""
    return F.expr(f"coalesce(`{predictor}`, '')")


def _distinct_levels(rows: DataFrame, predictors: Sequence[str]) -> DataFrame:
    _, text = split_predictors_by_type(rows, predictors)
    return aggregate_by_level(rows, text, F.count("*")).select("predictor", "level")


def _resolve_predictor_names(totals: DataFrame, names: Sequence[str]) -> DataFrame:
    """Map predictor indices to names after aggregation, as grouping by index is twice as fast."""
    names_array = constant(list(names), "array<string>")
    return totals.withColumn("predictor", F.get(names_array, "predictor"))
