"""Tests that skew-handling operators match native Spark results and distribute hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadlight.operators import skew
from tests.support import assert_same_rows, get_physical_plan

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data (one third hot key, one third null key) with ties and sparse values."""
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 2000) END AS key",
        "nullif(pmod(hash(id), 5), 0) AS time",
        "if(pmod(hash(id, 1), 900) = 0, id, NULL) AS sparse",
    )


@pytest.fixture
def plain_shuffles(spark):
    """Disable AQE and auto-broadcast joins so that tasks reflect the shuffle partitioning."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def largest_task_share(df):
    """Return the fraction of rows processed by the largest task in the final stage."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("keys", [["key"], ["key", "time"], ["id"], []])
def test_sliced_windows_match_native_windows(rows, keys):
    window = Window.partitionBy(*keys).orderBy("time", "id")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cases = {
        "place": (skew.position(), F.row_number().over(window)),
        "running": (skew.running_sum("id"), F.sum("id").over(window)),
        "total": (skew.group_sum("sparse"), F.sum("sparse").over(full_window)),
        "before": (skew.previous("id"), F.lag("id").over(window)),
        "first": (
            skew.first_non_null("sparse"),
            F.first("sparse", True).over(full_window),
        ),
        "so_far": (
            skew.first_non_null("sparse", look_ahead=False),
            F.first("sparse", True).over(window),
        ),
    }
    measures = {name: measure for name, (measure, _) in cases.items()}
    expected_df = rows.withColumns(
        {name: column for name, (_, column) in cases.items()}
    )
    assert_same_rows(
        skew.with_window_measures(rows, keys, ["time", "id"], **measures), expected_df
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_handle_empty_input(rows, keys):
    assert (
        skew.with_window_measures(
            rows.limit(0), keys, ["id"], place=skew.position()
        ).collect()
        == []
    )


@pytest.mark.usefixtures("plain_shuffles")
def test_sliced_windows_distribute_hot_keys(rows):
    ranked_df = skew.with_window_measures(
        rows, ["key"], ["time", "id"], place=skew.position()
    )
    assert largest_task_share(ranked_df) < 0.2


@pytest.mark.usefixtures("plain_shuffles")
@pytest.mark.parametrize("keys", [["key"], ["id"]])
def test_shared_range_slices_match_native_windows_without_skew(rows, keys):
    """Cover overlapping, nested, tiny and empty ranges, with every row duplicated."""
    duplicated_df = rows.union(rows)
    bounds = [(0, 20_000), (9_000, ROW_COUNT), (12_001, 12_400), (7, 7)]
    window = Window.partitionBy(*keys).orderBy("id")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    native_columns = {
        "place": F.row_number().over(window),
        "first": F.first("sparse", True).over(full_window),
    }
    measures = {"place": skew.position(), "first": skew.first_non_null("sparse")}
    ranges = [(F.col("id") >= start, F.col("id") >= end) for start, end in bounds]
    range_slices = skew.plan_range_slices(
        duplicated_df, keys, ["id"], ranges, **measures
    )
    for (reached_start, reached_end), slices in zip(ranges, range_slices, strict=True):
        range_df = duplicated_df.where(reached_start & ~reached_end)
        actual_df = skew.with_window_measures(
            range_df, keys, ["id"], slices, **measures
        )
        assert_same_rows(actual_df, range_df.withColumns(native_columns))
        assert range_df.isEmpty() or largest_task_share(actual_df) < 0.2


@pytest.mark.usefixtures("plain_shuffles")
def test_salted_join_matches_unsalted_join_and_distributes_hot_keys(rows):
    counts_df = rows.groupBy("key").count().where("key IS DISTINCT FROM '2'")
    joined_df = skew.salted_join(rows, counts_df, "key", "left")
    expected_count = F.when(
        ~F.col("key").eqNullSafe("2"), F.count("*").over(Window.partitionBy("key"))
    )
    assert_same_rows(joined_df, rows.withColumn("count", expected_count))
    assert largest_task_share(joined_df) < 0.2


@pytest.mark.usefixtures("plain_shuffles")
def test_salted_join_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(ROW_COUNT, numPartitions=64).select(
        F.lpad("id", 0, "").alias("key")
    )
    assert (
        largest_task_share(
            skew.salted_join(duplicates_df, duplicates_df.distinct(), "key")
        )
        < 0.3
    )


@pytest.mark.usefixtures("plain_shuffles")
@pytest.mark.parametrize("limit", [skew.MAX_BROADCAST_BYTES, 1_000])
def test_lookup_join_broadcasts_only_within_size_limit(rows, monkeypatch, limit):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    counts_df = rows.groupBy("key").count().where("key != '2'")
    joined_df = skew.lookup_join(rows, counts_df, "key")
    expected_df = rows.join(counts_df, "key")
    assert ("BroadcastExchange" in get_physical_plan(joined_df)) == (limit > 1_000)
    assert_same_rows(joined_df.select(expected_df.columns), expected_df)
    assert largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize("count", [3, 2_000])
def test_top_n_per_group_matches_row_number_filter(rows, count):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("time", "id"))
    expected_df = rows.withColumn("place", row_number).where(F.col("place") <= count)
    assert_same_rows(
        skew.top_n_per_group(rows, ["key"], ["time", "id"], count), expected_df
    )


def test_small_top_n_applies_limit_before_shuffle(rows):
    plan = get_physical_plan(skew.top_n_per_group(rows, ["key"], ["id"], 100))
    assert "row_number(), 100, Partial" in plan
