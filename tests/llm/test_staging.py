"""Tests for staging tables and joins prefiltered by an ID bitmap."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from leadlight.llm import staging
from leadlight.runtime import CHECKPOINT_SETTING
from tests.support import assert_same_rows, make_dataframe


@pytest.mark.parametrize("words", [1, staging.SIEVE_WORDS])
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_prefiltered_join_is_exact_despite_bitmap_collisions(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr(staging, "SIEVE_WORDS", words)
    ids = [None, -(2**63), 2**63 - 1, *range(-200, 200), 7, 7]
    left_df = make_dataframe(
        spark, "doc_id long, _word string", [(n, "mine") for n in ids]
    )
    right_df = make_dataframe(
        spark, "doc_id long, note long", [(n, n) for n in ids[:3] + ids[3::9]]
    )
    assert_same_rows(
        staging.join_with_prefilter(left_df, right_df, how),
        left_df.join(right_df, "doc_id", how),
    )


def test_staging_area_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    original_setting = spark.conf.get(staging.SHUFFLE_CLEANUP_CONF)
    with staging.StagingArea(spark) as staging_area:
        path = Path(urlparse(staging_area.table(spark.range(3)).inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
    assert (
        not path.exists()
        and spark.conf.get(staging.SHUFFLE_CLEANUP_CONF) == original_setting
    )
