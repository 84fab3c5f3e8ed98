"""Tests for parsing raw values and the cleaning steps that depend on it."""

from math import nan

import pytest
from pyspark.errors import PySparkException

from purser.functions.cells import is_missing, is_invalid_number, parse_number
from purser.operators.cleaning import canonicalize, cast_columns, normalize_nulls
from purser.operators.imputation import impute
from tests.compare import assert_same_rows
from tests.tables import MISSING_MARKER_LOOKALIKES, MISSING_MARKERS

# Synthetic edge cases for numeric parsing.
VALID_CELLS = {
    "int": {"0": 0, "7": 7, " +03 ": 3, "-2147483648": -(2**31), "0" * 30 + "1": 1},
    "bigint": {"2147483648": 2**31, "-9223372036854775808": -(2**63)},
    "double": {
        "28": 28,
        "7.25": 7.25,
        "5.": 5,
        " -.5 ": -0.5,
        "1.25E+01": 12.5,
        "1e-999": 0,
    },
}
INVALID_CELLS = {
    "int": ["3.0", "1e2", "2147483648", "-", "+-1", "1 2", "\t1", "1\n", "٣", ":", "/"],
    "bigint": ["9223372036854775808", "1L"],
    "double": [
        "7,5",
        "inf",
        "-Infinity",
        "1e999",
        "9" * 400,
        "0x1p3",
        "5d",
        ".",
        "1e",
        "7\n",
    ],
}


def test_is_missing_matches_markers_but_not_lookalikes(evaluate):
    assert all(evaluate(is_missing, MISSING_MARKERS))
    assert set(evaluate(is_missing, [*MISSING_MARKER_LOOKALIKES, "0", "\t"])) == {False}


@pytest.mark.parametrize("number_type", VALID_CELLS)
def test_parses_only_well_formed_finite_numbers(evaluate, number_type):
    parseable = VALID_CELLS[number_type]
    unparseable = INVALID_CELLS[number_type] + MISSING_MARKERS
    actual = evaluate(
        lambda cell: parse_number(cell, number_type), [*parseable, *unparseable]
    )
    assert actual == [*parseable.values(), *[None] * len(unparseable)]


@pytest.mark.parametrize("number_type", VALID_CELLS)
def test_missing_values_are_not_flagged_as_invalid(evaluate, number_type):
    cells = [*VALID_CELLS[number_type], *MISSING_MARKERS, *INVALID_CELLS[number_type]]
    invalid_flags = evaluate(lambda cell: is_invalid_number(cell, number_type), cells)
    assert invalid_flags == [cell in INVALID_CELLS[number_type] for cell in cells]


def test_normalize_nulls_preserves_whitespace_in_other_values(frame):
    df = frame([(" nan ", " a "), ("N/A", "")], "x string, y string")
    assert_same_rows(normalize_nulls(df), [(None, " a "), ("N/A", None)])
    assert_same_rows(
        normalize_nulls(df, ["x"], markers=["N/A"]), [(" nan ", " a "), (None, "")]
    )


def test_strict_cast_error_reports_invalid_value(frame):
    df = frame([("1",), ("none",), ("two",)], "n string")
    assert_same_rows(cast_columns(df, {"n": "int"}), [(1,), (None,), (None,)])
    assert_same_rows(cast_columns(df.limit(2), {"n": "int"}, "fail"), [(1,), (None,)])
    with pytest.raises(PySparkException, match="unreadable n: two"):
        cast_columns(df, {"n": "int"}, "fail").collect()


def test_canonicalize_trims_spaces_but_not_tabs(frame):
    df = frame([(" FeMale ", " ö "), ("\tMALE", None)], "sex string, port string")
    assert_same_rows(
        canonicalize(df, ["sex"], ["port"]), [("female", "Ö"), ("\tmale", None)]
    )


def test_impute_uses_lower_median_and_smallest_mode(frame):
    complete_rows = [(1.0, "b"), (2.0, "b"), (3.0, "a"), (1e10, "a")]
    df = frame([*complete_rows, (None, None), (nan, None)], "x double, code string")
    assert_same_rows(
        impute(df, ["x"], ["code"]), [*complete_rows, (2.0, "a"), (2.0, "a")]
    )


def test_impute_uses_default_for_all_null_column(frame):
    df = frame([(None, None)], "x double, code string")
    assert_same_rows(impute(df, median=["x"]), [(0.0, None)])
    assert_same_rows(impute(df, mode=["code"]), [(None, "Unknown")])
    assert_same_rows(impute(df.limit(0), ["x"], ["code"]), [])
