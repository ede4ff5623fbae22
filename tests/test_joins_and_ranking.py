"""Tests for the join and ranking operators that keep partitions balanced under key skew."""

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.joins import (
    Sized,
    limit_to_broadcast_budget,
    lookup_join,
    sparse_lookup_join,
)
from tallyloom.operators.ranking import most_common, number_rows, top_k, with_position
from tallyloom.operators.words import explode_word_pairs
from tallyloom.runtime.settings import BROADCAST_BYTES, overridden
from tallyloom.runtime.small import create_local_df
from tests.support import get_physical_plan, collect_sorted_rows


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return 900 rows, of which 80% have key 0 and some have a null key."""
    return spark.range(900).selectExpr(
        "id", "CASE WHEN id % 5 > 0 THEN 0 WHEN id % 7 > 0 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, skewed, at_any_scale, how):
    lookup_df = spark.range(0, 500, 2).selectExpr(
        "id AS key", "concat('v', id) AS value"
    )
    assert collect_sorted_rows(
        lookup_join(skewed, lookup_df, "key", how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize("first_key", [0, 1], ids=["matched", "unmatched"])
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, skewed, as_if_large, first_key
):
    lookup_df = spark.range(first_key, 900).selectExpr("id AS key")
    assert get_max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.8
    for key_counts_df in (None, skewed.groupBy("key").count()):
        assert (
            get_max_partition_fraction(
                lookup_join(skewed, lookup_df, "key", "left", key_counts_df)
            )
            < 0.55
        )


def test_lookup_join_distributes_duplicate_rows_and_preserves_input_columns(
    spark, as_if_large
):
    duplicates_df = spark.range(0, 900, 1, 30).selectExpr(
        "0L AS key", "1 AS _salt", "2 AS _uses", "map(3, 4) AS `a.b`"
    )
    joined_df = lookup_join(
        duplicates_df, spark.range(5).selectExpr("id AS key"), "key"
    )
    assert get_max_partition_fraction(joined_df) < 0.6
    assert tuple(joined_df.first()) == (0, 1, 2, {3: 4})


def test_limit_to_broadcast_budget_keeps_frequent_keys(spark):
    table = Sized.measure(
        spark.range(0, 500, 2).selectExpr("id AS key", "IF(id = 0, 720, 1) AS n")
    )
    with overridden(spark, {BROADCAST_BYTES: str(table.bytes // 2)}):
        assert collect_sorted_rows(limit_to_broadcast_budget(table, "n")) == [(0, 720)]


def test_long_values_count_against_the_broadcast_budget(spark):
    short_df, long_df = (
        spark.range(10).selectExpr("id", f"repeat('x', {size}) AS text")
        for size in (1, 1000)
    )
    with overridden(spark, {BROADCAST_BYTES: "5000"}):
        assert Sized.measure(short_df).fits
        assert not Sized.measure(long_df).fits


def test_rows_are_numbered_across_partitions_and_stay_sorted(spark, as_if_large):
    numbered_df, row_count = number_rows(spark.range(100), [F.desc("id")], start=1)
    assert row_count == 100
    assert [tuple(row) for row in numbered_df.collect()] == [
        (99 - i, i + 1) for i in range(100)
    ]


def test_with_position_matches_row_number_window_without_skew(skewed, as_if_large):
    ranked_df = with_position(skewed, ["id"], ["key"], start=1)
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(
        skewed.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY id)")
    )
    assert get_max_partition_fraction(ranked_df) < 0.45


def test_top_k_limits_before_shuffle_or_falls_back_to_sort(spark, skewed):
    group_limit_df = top_k(skewed, 3, ["id"], ["key"])
    assert "row_number(), 3, Partial" in get_physical_plan(group_limit_df)
    with overridden(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        fallback_df = top_k(skewed, 3, ["id"], ["key"])
    assert "Window" not in get_physical_plan(fallback_df)
    assert collect_sorted_rows(fallback_df) == collect_sorted_rows(group_limit_df)


def test_most_common_breaks_ties_by_key(spark):
    counts_df = create_local_df(
        spark, [("c", 2), ("b", 2), ("a", 1), ("d", 5)], "word string, n bigint"
    )
    assert collect_sorted_rows(most_common(counts_df, "word", 2)) == [
        ("b", 2, 2),
        ("d", 5, 1),
    ]


def test_word_pairs_from_long_line_are_distributed_across_partitions(
    spark, as_if_large
):
    pairs_df = explode_word_pairs(
        create_local_df(spark, [(" ".join(map(str, range(90))),)], "line string"),
        "line",
    )
    assert pairs_df.distinct().count() == 90 * 89 // 2
    assert get_max_partition_fraction(pairs_df) < 0.4


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_lookup_join_prefilters_shuffle_input_when_over_broadcast_budget(
    spark, monkeypatch, how
):
    df = spark.range(5000).selectExpr(
        "struct(nullif(id, 0) AS id) AS key", "id AS _word"
    )
    lookup = Sized.measure(
        df.filter("_word % 25 = 0").selectExpr("key", "-_word AS value")
    )
    expected = collect_sorted_rows(df.join(lookup.frame, "key", how))
    left_inputs = {}
    original_join = type(df).join

    def join_spy(left, right, on, join_type):
        left_inputs[on] = left
        return original_join(left, right, on, join_type)

    monkeypatch.setattr(type(df), "join", join_spy)
    with overridden(spark, {BROADCAST_BYTES: str(lookup.bytes // 4)}):
        assert (
            collect_sorted_rows(sparse_lookup_join(df, lookup, "key", how)) == expected
        )
    assert lookup.rows <= left_inputs["key"].count() < 3 * lookup.rows
