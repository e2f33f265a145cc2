"""Tests that key prefilters keep all matching rows and drop most others before the shuffle."""

import pytest

from aeromart.operators import screen
from tests.compare import rows_of


def rows_and_keys(spark):
    """Return int-keyed rows and bigint lookup keys, with a null key on both sides."""
    df = spark.range(5_000).selectExpr("int(nullif(id, 0)) AS key", "id")
    return df, spark.range(0, 5_000, 10).selectExpr("nullif(id, 0) AS key")


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, either_size):
    df, keys_df = rows_and_keys(spark)
    candidate_ids = [
        row_id for (row_id,) in rows_of(screen.prefilter_by_keys(df, keys_df), "id")
    ]
    assert set(range(0, 5_000, 10)) <= set(candidate_ids) and len(candidate_ids) < 550
    assert screen.prefilter_by_keys(df, keys_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("how", "join"), [("semi", screen.semi_join), ("anti", screen.anti_join)]
)
def test_joins_are_exact_when_filter_is_saturated(
    spark, either_size, monkeypatch, how, join
):
    monkeypatch.setattr(screen, "MAX_WORDS", 16)
    df, keys_df = rows_and_keys(spark)
    assert rows_of(join(df, keys_df)) == rows_of(df.join(keys_df, "key", how))
