import pytest
from pyspark.sql.functions import col

from purser.operators.categories import (
    with_weighted_sample,
    with_target_encoding,
    with_strata,
)
from tests.compare import assert_same_rows


def test_target_encoding_shrinks_towards_global_mean(frame):
    train_df = frame(
        [("a", 1.0)] * 5 + [(None, 0.0)] * 5 + [("b", None)], "key string, y double"
    )
    df = frame(zip(["a", None, "b", "new"]), "key string")
    encoded_df = with_target_encoding(df, train_df, ["key"], {"code": col("y")})
    assert_same_rows(encoded_df, [("a", 0.75), (None, 0.25), ("b", 0.5), ("new", 0.5)])


def test_similar_rare_categories_share_a_stratum(frame):
    rows = [("frequent", 1.0)] * 8 + [("rare", 5.0), ("odd", 6.0), (None, 0.0)]
    result_df = with_strata(
        frame(rows, "key string, x double"), "key", col("x"), 4, "stratum"
    )
    expected = [("frequent", 1), ("rare", 4), ("odd", 4), (None, None)]
    assert_same_rows(result_df.select("key", "stratum").distinct(), expected)


@pytest.mark.usefixtures("either_size")
def test_samples_values_in_proportion_to_weights(frame):
    weights_df = frame(
        [(1, "a", 1), (1, "b", 3), (2, "c", 9)], "g int, value string, weight long"
    )
    expected = [
        (1, 0.01, "a"),
        (1, 0.25, "b"),
        (1, 0.99, "b"),
        (2, 0.5, "c"),
        (3, 0.5, None),
    ]
    df = frame([row[:2] for row in expected], "g int, luck double")
    assert_same_rows(
        with_weighted_sample(df, weights_df, ["g"], col("luck"), "drawn"), expected
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_sampling_from_large_table_scans_input_once(spark, frame):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    weights_df = frame([(1, "a", 1), (1, "b", 3)], "g int, value string, weight long")
    df = frame([(1, i / 100) for i in range(100)], "g int, luck double")
    df = df.mapInArrow(count_rows, df.schema)
    sampled_rows = with_weighted_sample(
        df, weights_df, ["g"], col("luck"), "drawn"
    ).collect()
    assert [row.drawn for row in sorted(sampled_rows)] == ["a"] * 25 + ["b"] * 75
    assert rows_read.value == 100
