"""Tests against hand-computed results for a small synthetic dataset.

Cleaning imputes age and fare with 20, cabin with C1 and port with H, and leaves six passengers:

    id    survived  class  sex     age  fare  port  family
    1     1         1      female  40   60    K     2
    2     0         1      male    50   60    K     2
    3     0         3      male    20   10    H     1
    4     1         3      female  10   20    H     1
    5     null      3      male    20   20    H     1
    null  2         null   null    20   20    H     1
"""

from math import sqrt
from typing import NamedTuple

import pytest

from purser.catalog import QUERIES
from purser.schema import LABEL_COLUMNS
from tests.compare import assert_same_rows
from tests.tables import passenger, update, write_data_folder

LABELLED = [
    (1, "1", "1", "Avo, Mrs. Bel", " Female", "40", "1", "0", "a1", "60", "C1", "K"),
    (2, "0", "1", "Avo, Mr. Avo", "male", "50", "1", "0", "A1 ", "60", None, "k"),
    (3, "0", "3", "Cim, Mr. Dor", "male", "20", "0", "0", "LINE", "10", "NaN", "H"),
    (3, "1", "3", "Cim, Mr. Dor", "male", None, "0", "0", "LINE", "10", None, "H"),
    (None, "2", "III", None, None, "old", "0", "0", None, None, None, None),
]
UNLABELLED = [
    (4, "3", "Eli, Miss. Fen", "female", "10", "0", "0", "7", "20", None, "H"),
    (5, "3", "Gal, Dr. Isk", "male", None, "0", "0", "7", "20", None, None),
]
LABELS = [(4, "1"), (4, " 1"), (1, "1"), (2, "1"), (9, "0"), (None, "0")]
UPDATES = [
    *[update(1, 1, 2, sex="female", survived="1", age="41")] * 2,
    update(2, 1, 1),
    update(3, 5, None, age=None, ticket=None),
    update(4, None, 30),
]
LINES = [(1, 1, "Don't go, go!"), (1, 2, "é a"), (2, 1, "a go"), (3, 1, "...")]
DOCUMENTS = [("en", "a bcd"), ("en", "a"), ("en", None), (None, "?")]
FILES = [
    (1, 'PassengerId,Name,Age,Fare\n3000000000,"Bo, bo Cim", 7 ,1.5\n2,,8,NaN\n'),
    (2, "Name"),
]


class ExpectedResult(NamedTuple):
    """Expected rows of a query result, after an optional filter and column projection."""

    rows: list[tuple]
    where: str = "true"
    columns: str = "*"


def rows_to_dicts(columns, rows):
    return [dict(zip(columns, row)) for row in rows]


def test_flags_conflicting_invalid_and_missing_labels(spark, tmp_path):
    labels = [
        (1, "0"),
        (1, "1"),
        (2, "2"),
        (2, None),
        (3, "yes"),
        (3, "+0"),
        (None, "1"),
    ]
    data_dir = write_data_folder(
        tmp_path,
        passengers_unlabelled=map(passenger, (1, 2, 3, 3, None)),
        survival_labels=rows_to_dicts(LABEL_COLUMNS, labels),
    )
    actual = [
        row[-3:] for row in QUERIES["attach_labels_checked"](spark, data_dir).collect()
    ]
    expected = [(None, 2, "conflict"), (None, 2, "invalid"), (None, 0, "absent")]
    assert_same_rows(actual, expected + [(0, 2, "ok")] * 2)


def test_bigrams_span_only_consecutive_lines_of_same_book(spark, tmp_path):
    lines = [(1, 1, "a a a"), (1, 2, "A b a"), (1, 4, "a a"), (1, 5, "!"), (1, 6, "a")]
    lines += [(2, 7, "a, a")]
    data_dir = write_data_folder(
        tmp_path, book_lines=rows_to_dicts(("book_id", "line_no", "line"), lines)
    )
    assert_same_rows(
        QUERIES["word_collocations"](spark, data_dir), [("a", "a", 5, 2, 5 * 7 / 36)]
    )


def test_prunes_redundant_survival_rules(spark, tmp_path):
    groups = {("female", "1"): "11111", ("female", "3"): "11100", (None, "2"): "00000"}
    values = [
        (*group_key, outcome)
        for group_key, outcomes in groups.items()
        for outcome in outcomes
    ]
    overrides = rows_to_dicts(("sex", "pclass", "survived"), values)
    rows = [
        passenger(passenger_id, **fields)
        for passenger_id, fields in enumerate(overrides)
    ]
    rules_df = QUERIES["survival_rules"](
        spark, write_data_folder(tmp_path, passengers_labelled=rows)
    )
    expected = [
        (1, "female", None, 1, 10, 8, 0.8, 1.5),
        (1, None, 1, 1, 5, 5, 1.0, 15 / 8),
        (0, None, 2, 1, 5, 5, 1.0, 15 / 7),
    ]
    assert_same_rows([row[:3] + row[-5:] for row in rules_df.collect()], expected)


def test_recovers_missing_ids_by_closest_name_on_same_ticket(spark, tmp_path):
    rows_with_id = [
        (1, "Anna", "T1"),
        (1, "Anni", "T1"),
        (2, "Bert", "T1"),
        (3, "Bart", "t1 "),
    ]
    rows_without_id = [
        (" ANNÉ", "t1"),
        ("Bort", "T1"),
        ("Bort", "T1"),
        ("Anna", "T2"),
        ("Cy", "LINE"),
    ]
    rows = [
        *rows_with_id,
        (4, "Cy", "LINE"),
        *[(None, *row) for row in rows_without_id],
    ]
    passengers = [
        passenger(passenger_id, name=name, ticket=ticket)
        for passenger_id, name, ticket in rows
    ]
    result_df = QUERIES["recover_missing_ids"](
        spark, write_data_folder(tmp_path, passengers_labelled=passengers)
    )
    expected = [
        (" ANNÉ", "t1", 1, "matched", 1, 1, 1),
        ("Bort", "T1", 2, "ambiguous", None, 1, 2),
        ("Anna", "T2", 1, "unmatched", None, None, 0),
        ("Cy", "LINE", 1, "unmatched", None, None, 0),
    ]
    assert_same_rows(result_df.drop("source"), expected)
