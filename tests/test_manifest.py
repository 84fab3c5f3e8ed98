"""Tests for the manifest pipeline rules, using synthetic passengers and hand-computed results."""

import random
from math import nan

import pytest

from purser.functions.features import bucketize
from purser.plans.manifest.charts import build_chart_data
from purser.plans.manifest.cleaning import (
    clean_and_deduplicate,
    clean_passengers,
    fit_manifest_fill_values,
    merge_and_clean,
)
from purser.plans.manifest.features import with_features
from purser.plans.manifest.merging import INPUT_TABLES, load_inputs, merge
from purser.plans.manifest.report import MEASURE_TYPES, build_report
from purser.schema import COLUMNS, ID, INPUT_COLUMNS
from tests.compare import assert_matches_statement, assert_same_rows
from tests.tables import make_edge_case_tables, format_csv, passenger, write_data_folder

FILL_VALUES = {"age": 18.0, "fare": 10.0, "cabin": "F", "embarked": " k"}


def compute_feature_values(frame, feature, schema, rows):
    return [
        row[feature] for row in with_features(frame(rows, schema), [feature]).collect()
    ]


def test_label_join_fans_out_only_unlabelled_rows(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        passengers_labelled=[passenger(1, survived="0")],
        passengers_unlabelled=[passenger(2), passenger(3), passenger(None)],
        survival_labels=[passenger(key, survived=" 1") for key in (1, 2, 2, 9, None)],
    )
    merged = merge(load_inputs(spark, data_dir), mark_source=True)
    backfilled = [(2, " 1"), (2, " 1"), (3, None), (None, None)]
    assert_same_rows(
        merged.select(ID, "survived", "label_source"),
        [(1, "0", "observed"), *[(*row, "backfilled") for row in backfilled]],
    )


def test_fill_values_weight_rows_by_label_count(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        passengers_labelled=[
            passenger(1, age="5", fare=None),
            passenger(2, age="6", fare="x"),
        ],
        passengers_unlabelled=[passenger(3, age="70", fare="nan", embarked=" k")],
        survival_labels=[passenger(3)] * 3,
    )
    fill_values = fit_manifest_fill_values(load_inputs(spark, data_dir))
    assert fill_values == {
        "age": 70.0,
        "fare": 0.0,
        "cabin": "Unknown",
        "embarked": " k",
    }


def test_clean_avoids_join_explosion_when_key_is_hot_on_both_sides(spark, tmp_path):
    num_rows = 100_000
    data_dir = write_data_folder(
        tmp_path,
        passengers_unlabelled=[
            passenger(1, age=str(20 + i % 3)) for i in range(num_rows)
        ],
        survival_labels=[passenger(1, survived=str(i % 2)) for i in range(num_rows)],
    )
    cleaned = clean_passengers(spark, data_dir)
    assert_same_rows(cleaned.select(ID, "survived", "age"), [(1, 0, 20.0)])


@pytest.mark.parametrize("through", ["sex", "fare", "embarked"])
def test_fused_merge_and_clean_matches_sequential_steps(spark, awkward_dir, through):
    inputs = load_inputs(spark, awkward_dir)
    columns = COLUMNS[: COLUMNS.index(through) + 1]
    fused = merge_and_clean(inputs, FILL_VALUES, through)
    assert_same_rows(
        fused.select(*columns),
        clean_and_deduplicate(merge(inputs), FILL_VALUES).select(*columns),
    )


def test_cleaning_reordered_csv_input_matches_parquet_input(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables()
    rng = random.Random(1)
    for kind, name in INPUT_TABLES.items():
        rng.shuffle(tables[name])
        (tmp_path / name).mkdir()
        for part in range(3):
            csv_text = format_csv(INPUT_COLUMNS[kind][::-1], tables[name][part::3])
            (tmp_path / name / f"{part}.csv").write_bytes(csv_text.encode())
    cleaned = clean_passengers(spark, str(tmp_path))
    assert_matches_statement(cleaned, "clean_passengers", awkward_dir)


def test_family_size_is_null_on_null_input_or_overflow(frame):
    rows = [(0, 0), (1, 2), (1, -1), (None, 0), (2**31 - 1, 0)]
    schema = "sibsp int, parch int"
    assert compute_feature_values(frame, "family_size", schema, rows) == [
        1,
        4,
        1,
        None,
        None,
    ]
    assert compute_feature_values(frame, "is_alone", schema, rows) == [1, 0, 1, 0, 0]


def test_title_is_extracted_between_comma_and_next_period(frame):
    titles = {
        "Avo, Mr. Bel": "Mr",
        "Ohm,\t the Countess . of (Isk)": "the Countess",
        "Jun, Kel, Dr. Lom": "Kel, Dr",
        "Mab,. Nir, MISS. Olo": "MISS",
        "no title": "",
        None: None,
    }
    assert compute_feature_values(frame, "title", "name string", zip(titles)) == list(
        titles.values()
    )


def test_deck_is_first_character_of_known_cabin(frame):
    decks = {
        "C23 C25": "C",
        " f7": " ",
        "unknown": "u",
        "Unknown": "Unknown",
        None: "Unknown",
    }
    assert compute_feature_values(frame, "deck", "cabin string", zip(decks)) == list(
        decks.values()
    )


def test_bucket_lower_bounds_are_inclusive(frame):
    ages = {
        -1: "Child",
        12.99: "Child",
        13: "Teen",
        18: "Adult",
        59.99: "Adult",
        60: "Senior",
    }
    fares = {9.99: "Low", 10: "Medium", 49.99: "Medium", 50: "High"}
    assert compute_feature_values(frame, "age_group", "age double", zip(ages)) == list(
        ages.values()
    )
    assert compute_feature_values(
        frame, "fare_group", "fare double", zip(fares)
    ) == list(fares.values())


@pytest.mark.parametrize(
    "null_label, expected", [(None, "high"), ("unknown", "unknown")]
)
def test_null_and_nan_use_last_bucket_unless_null_label_is_set(
    evaluate, null_label, expected
):
    def to_bucket(value):
        return bucketize(value, [5], ["low", "high"], null_label)

    assert evaluate(to_bucket, [1.0, None, nan], "double") == [
        "low",
        expected,
        expected,
    ]


def test_report_rounds_half_up_and_skips_null_outcomes(frame):
    schema = (
        "survived int, age double, fare double, title string, "
        "sex string, pclass int, embarked string, age_group string, family_size int"
    )
    rows = [(1, 1.0, 0.1, ""), (0, 1.01, 0.15, ""), (None, 3.0, 2.0, None)]
    tables = build_report(
        frame([(*row, "male", 3, "H", "Child", 1) for row in rows], schema)
    )
    assert_same_rows(
        tables.filter("stat_table IN ('survival_by_title', 'fare_by_pclass')"),
        [
            ("survival_by_title", "", 2, 1, 50.0, 1.01, 0.13),
            ("survival_by_title", None, 1, None, None, 3.0, 2.0),
            ("fare_by_pclass", "3", 3, None, None, 1.67, 0.75),
        ],
    )


def test_chart_data_is_sorted_numerically_with_nulls_first(frame):
    measures = ", ".join(map(" ".join, MEASURE_TYPES.items()))
    groups = {"10": 1234.5, "9": None, None: 50.0}
    rows = [
        ("survival_by_pclass", group, 1, 1, rate, 0.0, 0.0)
        for group, rate in groups.items()
    ]
    series = build_chart_data(
        frame(rows, f"stat_table string, group_value string, {measures}")
    )
    assert_same_rows(
        series.select("pos", "label", "value_text"),
        [(1, "None", "50.00"), (2, "9", "0.00"), (3, "10", "1234.50")],
    )
