"""Tests that skew-aware joins match plain joins and spread hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, count, repeat, spark_partition_id, when

from purser.operators import joins
from purser.operators.joins import skew_join, lookup, with_group_aggregates
from purser.operators.labels import join_labels
from purser.operators.reshape import align_columns, fill_missing_keys, union_tables
from tests.compare import assert_same_rows, get_executed_plan

LEFT_KEYS = [1] * 20 + [2] * 2 + [3] * 6 + [4] * 9 + [5] + [None] * 8
RIGHT_KEYS = [1] * 2 + [2] * 20 + [3] * 6 + [5] + [6] * 9 + [None] * 5


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark, nothing_is_small, monkeypatch):
    """Return a DataFrame with key 0 in half its rows and a DataFrame of unique keys."""
    monkeypatch.setattr(joins, "HOT_ROWS_PER_SALT", 1000 / 64)
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 500).alias("key")
    return spark.range(6400, numPartitions=64).select(key), spark.range(500).toDF("key")


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_matches_nested_loop_join(frame, how):
    left = list(enumerate(LEFT_KEYS))
    right = list(enumerate(RIGHT_KEYS))
    expected = []
    for a, key in left:
        matches = [b for b, right_key in right if key is not None and right_key == key]
        expected += [(key, a, b) for b in matches or ([None] if how == "left" else [])]
    dfs = frame(left, "a int, key int"), frame(right, "b int, key int")
    assert_same_rows(skew_join(*dfs, "key", how), expected)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_uses_null_safe_equality(frame, how):
    table = {1: "one", None: "none", 6: "six"}
    dfs = frame(zip(LEFT_KEYS), "key int"), frame(table.items(), "key int, name string")
    expected = [
        (key, table.get(key)) for key in LEFT_KEYS if how == "left" or key in table
    ]
    assert_same_rows(lookup(*dfs, ["key"], how), expected)


@pytest.mark.parametrize("limit, is_broadcast", [("10m", True), ("1k", False)])
def test_lookup_broadcasts_only_when_measured_size_is_within_threshold(
    spark, limit, is_broadcast
):
    lookup_df = spark.range(10).withColumn(
        "text", repeat(col("id").cast("string"), 1000)
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        plan = get_executed_plan(lookup(spark.range(1000), lookup_df, ["id"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ("BroadcastExchange" in plan) == is_broadcast


@pytest.mark.parametrize(
    "join",
    [
        lambda df, keys_df: skew_join(df, keys_df, "key"),
        lambda df, keys_df: skew_join(keys_df, df, "key"),
        lambda df, keys_df: lookup(df, keys_df, ["key"]),
        lambda df, keys_df: with_group_aggregates(df, ["key"], rows_of_key=count("*")),
    ],
    ids=["hot on the left", "hot on the right", "lookup", "group totals"],
)
def test_hot_key_is_spread_across_partitions(skewed, join):
    df, keys_df = skewed
    assert max_partition_fraction(df.join(keys_df, "key")) > 0.5
    assert max_partition_fraction(join(df, keys_df)) < 0.25


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("sizes", [(600, 500), (500, 600)])
def test_many_to_many_join_of_single_partition_inputs_is_balanced(spark, sizes):
    left, right = (
        spark.range(n, numPartitions=1).selectExpr("id div 1000 AS key") for n in sizes
    )
    joined = skew_join(left, right, "key")
    assert joined.count() == 300_000
    assert max_partition_fraction(joined) < 0.4


def test_skew_join_rejects_mismatched_key_types(frame):
    with pytest.raises(ValueError, match="different types"):
        skew_join(frame([], "key int"), frame([], "key string"), "key")


def test_join_labels_enforces_unique_keys_when_requested(frame):
    df = frame([(1,), (2,)], "key int")
    labels = frame(zip([1, None, None, 7, 7], "abcde"), "key int, label string")
    joined = join_labels(df, labels.filter("label < 'e'"), "key", unique=True)
    assert_same_rows(joined, [(1, "a"), (2, None)])
    with pytest.raises(ValueError, match="key 7 has 2 labels"):
        join_labels(df, labels, "key", unique=True)


def test_align_columns_matches_by_normalised_name(frame):
    df = frame([("x", 1, True)], "NAME string, PassengerId int, extra boolean")
    assert align_columns(df, ["passenger_id", "name"]).first().asDict() == {
        "passenger_id": 1,
        "name": "x",
    }
    with pytest.raises(ValueError, match="lacks the columns age, fare"):
        align_columns(df, ["name", "age", "fare"])


def test_union_widens_types_only_when_requested(frame):
    left = frame([(1, "a")], "n int, t string")
    right = frame([("b", 2.5)], "t string, n double")
    assert_same_rows(union_tables(left, right, widen=True), [(1.0, "a"), (2.5, "b")])
    with pytest.raises(ValueError, match="types of n"):
        union_tables(left, right)


def test_fill_missing_keys_adds_default_rows(frame):
    summary = frame([("a", 2, 0.5)], "key string, n bigint, mean double")
    filled = fill_missing_keys(summary, ["key"], [("a",), ("b",)], zeros=["n"])
    assert_same_rows(filled, [("a", 2, 0.5), ("b", 0, None)])
