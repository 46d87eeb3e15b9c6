"""Skew-resistant window functions, joins and deduplication.

A placeholder company, a test lead or a single model can account for a third of a table, and Spark
processes each window partition or join key in one task. These operators detect such hot keys from
a small sample and distribute their rows across many tasks. The sample only affects partitioning;
results are exact regardless of which rows are sampled.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from leadlight.functions.expressions import map_lookup, evaluate_once
from leadlight.runtime import materialize

# Sample this many rows per task, and at least one for every ROWS_PER_SLICE input rows.
# Collected and broadcast data thus scales with the task count, while slice size stays bounded.
SAMPLE_ROWS_PER_TASK = 16
MIN_SAMPLE_ROWS = 1_000
ROWS_PER_SLICE = 2_000_000
# A key is hot if it appears at least this many times in the sample.
HOT_KEY_MIN_SAMPLES = 4
# Maximum size of a broadcast lookup table, including a fixed overhead per row.
MAX_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 64

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice of a group.

    `within` computes a row's value within its slice, and `summary` aggregates a slice to one value.
    `across` computes the carryover from a group's slice summaries, and `combine` merges that
    carryover with the row's value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowMeasure:
    """Build a measure for the group's running sum of a non-null value, through the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=lambda sort_key: F.sum(value),
        across=lambda total, window: F.sum(total).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda local, carryover: local + F.coalesce(carryover, F.lit(0)),
    )


def position() -> WindowMeasure:
    """Build a measure for the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_sum(value: Column | str) -> WindowMeasure:
    """Build a measure for the sum of a value over the whole group."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda sort_key: F.sum(value),
        across=lambda total, window: F.sum(total).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda local, carryover: F.coalesce(carryover, local),
    )


def first_non_null(column: str, *, look_ahead: bool = True) -> WindowMeasure:
    """Build a measure for the group's first non-null value.

    If `look_ahead` is false, the window frame ends at the current row.
    """
    row_frame, slice_frame = (
        (_UNBOUNDED_FRAME, _UNBOUNDED_FRAME)
        if look_ahead
        else (_CUMULATIVE_FRAME, _PRECEDING_FRAME)
    )
    return WindowMeasure(
        within=lambda window: F.first(column, True).over(
            window.rowsBetween(*row_frame)
        ),
        summary=lambda sort_key: F.min_by(
            column, F.when(F.isnotnull(column), sort_key)
        ),
        across=lambda first, window: F.first(first, True).over(
            window.rowsBetween(*slice_frame)
        ),
        combine=lambda local, carryover: F.coalesce(carryover, local),
    )


def previous(column: str) -> WindowMeasure:
    """Build a measure that lags a non-null column by one row; null for the group's first row."""
    return WindowMeasure(
        within=lambda window: F.lag(column).over(window),
        summary=lambda sort_key: F.max_by(column, sort_key),
        across=lambda last, window: F.lag(last).over(window),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for hot groups: sampled rows (`cuts`) and range bounds (`edges`).

    `carried` holds each slice's carryover from the other slices, if precomputed.
    """

    cuts: Sequence[Row]
    edges: Sequence[Column] = ()
    carried: DataFrame | None = None


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slices: SlicePlan | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add each measure as a column, partitioned by `keys` and sorted ascending by `order_by`.

    Null keys form a group, and empty `keys` treats the table as one group. Hot groups are split
    into consecutive slices at sampled rows, and the window runs per slice in a single shuffle.
    Carryover between slices is broadcast as one row per slice. Unless `slices` comes from
    `plan_range_slices`, `rows` is read more than once, so materialize it first if it is expensive.
    """
    slices = slices or SlicePlan(_find_slice_boundaries(rows, keys, order_by))
    if not slices.cuts and keys:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return rows.withColumns(
            {name: m.within(window) for name, m in measures.items()}
        )

    sliced = _assign_slices(rows, keys, order_by, slices)
    carryover = slices.carried
    if carryover is None:
        hot_rows = sliced.filter(_is_sampled_key(slices.cuts))
        carryover = _compute_slice_carryover(
            _summarize_slices(hot_rows, keys, order_by, measures), keys, measures
        )
    window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    return (
        sliced.withColumns({name: m.within(window) for name, m in measures.items()})
        .join(
            F.broadcast(carryover), F.struct(*keys, "_slice") == F.col("_for"), "left"
        )
        .withColumns(
            {
                n: m.combine(F.col(n), F.col(f"_carried_{n}"))
                for n, m in measures.items()
            }
        )
        .drop("_key", "_slice", *carryover.columns)
    )


def plan_range_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    ranges: Sequence[tuple[Column, Column]],
    **measures: WindowMeasure,
) -> list[SlicePlan]:
    """Build a slice plan per range, for calling `with_window_measures` on that range's rows.

    That call must use the same keys, ordering and measures. A range is a (started, ended) pair of
    predicates, each true from some point in the sort order onward. Ranges may overlap. No slice
    crosses a range boundary, so all ranges share one count, one sample and one summary per slice.
    """
    range_filters = [started & ~ended for started, ended in ranges]
    slices = SlicePlan(
        _find_slice_boundaries(rows, keys, order_by, range_filters),
        [*chain.from_iterable(ranges)],
    )
    if not slices.cuts:
        return [slices] * len(ranges)

    range_ids = F.array_compact(
        F.array(*(F.when(cond, i) for i, cond in enumerate(range_filters)))
    )
    hot_rows = _assign_slices(rows, keys, order_by, slices).filter(
        _is_sampled_key(slices.cuts)
    )
    summaries = _summarize_slices(
        hot_rows, keys, order_by, measures, F.first(range_ids).alias("_ranges")
    )
    range_summaries = summaries.withColumn("_range", F.explode("_ranges"))
    carryover = materialize(
        _compute_slice_carryover(range_summaries, keys, measures, "_range"), by="_range"
    )
    return [
        replace(slices, carried=carryover.filter(F.col("_range") == i).drop("_range"))
        for i in range(len(ranges))
    ]


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table with one row per `key`, using a salted, null-safe join.

    A hot key gets one salt per sampled row. Its rows are distributed across the salts and its
    lookup row is replicated for each, so the lookup grows by at most the sample size.
    """
    keyed = rows.withColumn("_key", _key_hash([key]))
    hot_rows = _sample_hot_rows(keyed)
    key_counts = Counter(str(row["_key"]) for row in hot_rows)
    num_salts = map_lookup(F.col("_key").cast("string"), key_counts, "int")
    is_hot = _is_sampled_key(hot_rows)
    # The partition ID spreads duplicate rows across salts and, unlike rand(), is stable on retry.
    salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), num_salts)
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated_lookup = (
        lookup.withColumn("_key", _key_hash([key]))
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), max_salt)))
        .withColumnRenamed(key, "_match")
    )
    join_cond = F.col(key).eqNullSafe(F.col("_match")) & (
        F.col("_salt") == F.col("_copy")
    )
    salted = keyed.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    return salted.join(replicated_lookup, join_cond, how).drop(
        "_key", "_salt", "_copy", "_match"
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast limit."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    is_small: bool | None = None,
) -> DataFrame:
    """Join a lookup table with one row per non-null `key`: broadcast if small, otherwise salted.

    The table's size is estimated unless `is_small` supplies the result of `fits_broadcast`.
    """
    if fits_broadcast(lookup) if is_small is None else is_small:
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, how)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row by `order_by`, using map-side aggregation."""
    return _select_row_per_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by `order_by`, using map-side aggregation."""
    return _select_row_per_key(rows, keys, order_by, F.max_by)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return each group's first `n` rows by ascending `order_by`, with row numbers in `place`."""
    map_side_limit = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(map_side_limit):
        # Spark limits each task's output to `n` rows per group before the shuffle.
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked = rows.withColumn("place", F.row_number().over(window))
    else:
        ranked = with_window_measures(rows, keys, order_by, place=position())
    return ranked.filter(F.col("place") <= n).withColumn(
        "place", F.col("place").cast("int")
    )


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    non_key_cols = F.struct(*(name for name in rows.columns if name not in keys))
    deduped = rows.groupBy(*keys).agg(
        agg_func(non_key_cols, F.struct(*order_by)).alias("_row")
    )
    return deduped.select(*keys, "_row.*").select(*rows.columns)


def _sample_size(spark: SparkSession, rows: int) -> int:
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_size = SAMPLE_ROWS_PER_TASK * max(
        num_partitions, spark.sparkContext.defaultParallelism
    )
    return max(target_size, MIN_SAMPLE_ROWS, rows // ROWS_PER_SLICE)


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _sample_rows(rows: DataFrame, subsets: Sequence[Column]) -> DataFrame:
    """Take a bounded sample of all rows, or sample each subset at no less than its own rate."""

    def sample_fraction(row_count: int) -> float:
        target_size = _sample_size(rows.sparkSession, row_count)
        return target_size / max(target_size, row_count)

    if not subsets:
        return rows.sample(sample_fraction(rows.count()), seed=0)
    sizes = rows.agg(*map(F.count_if, subsets)).first()
    fractions = [
        F.when(subset, sample_fraction(size)) for subset, size in zip(subsets, sizes)
    ]
    return rows.filter(F.rand(seed=0) < F.greatest(F.lit(0.0), *fractions))


def _sample_hot_rows(
    keyed: DataFrame, *columns: Column, subsets: Sequence[Column] = ()
) -> list[Row]:
    """Collect a bounded sample and return `_key` and `columns` for its rows with hot keys."""
    sample = _sample_rows(keyed, subsets).select("_key", *columns).collect()
    key_counts = Counter(row["_key"] for row in sample)
    return [row for row in sample if key_counts[row["_key"]] >= HOT_KEY_MIN_SAMPLES]


def _find_slice_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    subsets: Sequence[Column] = (),
) -> list[Row]:
    """Return the `_key` and JSON-encoded sort key (`place`) of each sampled row in a hot group."""
    sort_key = F.to_json(F.struct("_key", *order_by)).alias("place")
    return _sample_hot_rows(
        rows.withColumn("_key", _key_hash(keys)), sort_key, subsets=subsets
    )


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], slices: SlicePlan
) -> DataFrame:
    """Add the `_key` hash and, for rows in hot groups, the `_slice` index."""
    keyed = rows.withColumn("_key", _key_hash(keys))
    slice_index = _search_slice_index(keyed, F.struct("_key", *order_by), slices.cuts)
    for edge in slices.edges:
        slice_index += edge.cast("int")
    return keyed.withColumn("_slice", F.when(_is_sampled_key(slices.cuts), slice_index))


def _summarize_slices(
    hot_rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate to one row per slice, with each measure's summary and any `extra_aggs`."""
    summaries = [
        m.summary(F.struct(*order_by)).alias(name) for name, m in measures.items()
    ]
    return hot_rows.groupBy(*keys, "_slice").agg(
        F.max("_key").alias("_key"), *summaries, *extra_aggs
    )


def _compute_slice_carryover(
    summaries: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    *extra_keys: str,
) -> DataFrame:
    """Compute each slice's carryover from the rest of its group, partitioned by `extra_keys`."""
    group_window = Window.partitionBy(*extra_keys, "_key", *keys).orderBy("_slice")
    return summaries.select(
        *extra_keys,
        F.struct(*keys, "_slice").alias("_for"),
        *(
            m.across(F.col(n), group_window).alias(f"_carried_{n}")
            for n, m in measures.items()
        ),
    )


def _is_sampled_key(sample: Sequence[Row]) -> Column:
    hashes = ", ".join(f"{key}L" for key in sorted({row["_key"] for row in sample}))
    return F.expr(f"_key IN ({hashes})") if hashes else F.lit(False)


def _search_slice_index(
    keyed: DataFrame, place: Column, boundaries: Sequence[Row]
) -> Column:
    """Count the boundaries at or before a row's sort key (`place`) using binary search."""
    array_type = ArrayType(keyed.select(place).schema[0].dataType)
    sorted_bounds = F.sort_array(
        F.from_json(F.lit(f"[{','.join(row.place for row in boundaries)}]"), array_type)
    )
    strides = F.lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def binary_search(sort_key: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return F.when(
                F.try_element_at(sorted_bounds, next_index) <= sort_key, next_index
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)

    return evaluate_once(place, binary_search)
