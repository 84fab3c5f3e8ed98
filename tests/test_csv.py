"""Tests for lossless CSV round trips and parsing delivered files written by Python's csv module."""

import csv
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id

from purser.jobs import stages, words
from purser.plans.deliveries.hand_off import round_trip_csv
from purser.plans.deliveries.records import records, rejected_files
from purser.schema import COLUMNS, ID, LABEL_COLUMNS, UNLABELLED_COLUMNS
from purser.sources.csv_files import read_csv, read_raw_records, write_csv
from purser.sources.deliveries import DELIVERY_SCHEMA, FolderDeliveries, TableDeliveries
from purser.sources.tables import read_table
from tests.compare import assert_same_rows, read_csv_records
from tests.tables import format_csv, passenger

CELL_FRAGMENTS = [
    *"a,\"'\\ \t\n\r#\0é\ufeff\u2028\x85\U0001f6a2",
    "\r\n",
    '""',
    "NULL",
    "x" * 300,
]


def generate_fuzz_rows(num_rows, num_columns, seed=0):
    """Generate rows of random values containing CSV special characters."""
    rng = random.Random(seed)

    def random_cell():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(CELL_FRAGMENTS, k=rng.randrange(5)))
        )

    return [tuple(random_cell() for _ in range(num_columns)) for _ in range(num_rows)]


def make_table_deliveries(frame, *deliveries):
    rows = [
        (file_id, folder, f"{file_id}.csv", body)
        for file_id, (folder, body) in enumerate(deliveries)
    ]
    return TableDeliveries(frame(rows, DELIVERY_SCHEMA))


def test_write_then_read_preserves_all_values(spark, frame, tmp_path):
    rows = [
        *generate_fuzz_rows(5000, 3),
        (None, None, None),
        ("", "", ""),
        ("a", "b", "c"),
    ]
    df = frame(rows, "a string, b string, c string")
    assert write_csv(df, str(tmp_path)) == len(rows)
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), rows)
    assert_same_rows(read_table(spark, str(tmp_path)), rows)
    assert_same_rows(read_table(spark, f"{tmp_path}/*.csv"), rows)


def test_round_trip_csv_only_converts_empty_strings_to_null(frame, tmp_path):
    rows = generate_fuzz_rows(2000, 2, seed=1)
    expected = [tuple(cell or None for cell in row) for row in rows]
    round_trip_df = round_trip_csv(
        frame(rows, "a string, b string"), str(tmp_path / "once")
    )
    assert_same_rows(round_trip_df, expected)
    assert_same_rows(round_trip_csv(round_trip_df, str(tmp_path / "twice")), expected)


def test_write_then_read_preserves_numeric_precision(spark, frame, tmp_path):
    rows = [
        (2**63 - 1, 0.1 + 0.2),
        (-1, 5e-324),
        (None, 1.7976931348623157e308),
        (0, None),
    ]
    df = frame(rows, "n bigint, x double")
    write_csv(df, str(tmp_path))
    assert set(read_csv(spark, str(tmp_path), df.schema).collect()) == set(rows)
    assert read_csv(spark, str(tmp_path), infer=True).dtypes == df.dtypes


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_quotes_and_line_breaks_in_external_csv(spark, tmp_path, line_end):
    cells = ['say "hi", twice', "one\ntwo", "one\r\ntwo", "back\\slash\\", " spaces "]
    body = format_csv(
        ["name", "cabin"], [{"name": cell, "cabin": cell} for cell in cells], line_end
    )
    (tmp_path / "file.csv").write_bytes(f"\ufeff{body}".encode())
    df = read_table(spark, str(tmp_path / "file.csv"))
    assert df.columns == ["Name", "Cabin"]
    assert_same_rows(df, zip(cells, cells))


@pytest.mark.parametrize("single_line", [False, True])
@pytest.mark.parametrize(
    "bodies",
    [
        ["PassengerId,Survived\n2,1\r\n3,0\r\n"],
        ["PassengerId,Survived\r\n2,1\n3,0\n"],
        ["PassengerId,Survived\n2,1\n", 'PassengerId,Survived\r\n3,"0"\r\n'],
        ["PassengerId,Survived\n2,1\n", "", "SURVIVED,Note,passenger_id\n0,x,3"],
        [",PassengerId,Survived\n0,2,1\n1,3,0\n"],
    ],
)
def test_reads_files_with_different_headers_and_line_endings(
    spark, tmp_path, bodies, single_line
):
    for index, body in enumerate(bodies):
        (tmp_path / f"{index} [a+b].csv").write_bytes(body.encode())
    df = read_table(spark, str(tmp_path), multiline=not single_line)
    assert df.columns == ["PassengerId", "Survived"]
    assert_same_rows(df, [("2", "1"), ("3", "0")])


def test_merge_preserves_all_labels_and_raises_on_missing_column(spark, tmp_path):
    (tmp_path / "labels").mkdir()
    (tmp_path / "labelled").write_text(format_csv(COLUMNS, [passenger(1)]))
    (tmp_path / "unlabelled").write_text(
        format_csv(UNLABELLED_COLUMNS, map(passenger, (2, 3, 4)))
    )
    (tmp_path / "labels" / "1.csv").write_bytes(b"PassengerId,Survived\r\n2,1\n3,0\r\n")
    (tmp_path / "labels" / "2.csv").write_bytes(b"Survived,PassengerId\n1,4\r\n")
    paths = [
        str(tmp_path / name) for name in ("labelled", "unlabelled", "labels", "merged")
    ]
    stages.merge(spark, *paths)
    outcomes = {
        row[ID]: row["survived"] for row in read_csv_records(tmp_path / "merged")
    }
    assert outcomes == {"1": "0", "2": "1", "3": "0", "4": "1"}

    (tmp_path / "labels" / "3.csv").write_bytes(b"PassengerId\n5\n")
    with pytest.raises(ValueError, match="labels input lacks the columns survived"):
        stages.merge(spark, *paths)


def test_quotes_in_unquoted_fields_are_literal(spark, tmp_path):
    (tmp_path / "file.csv").write_text(
        'a.b,c\n5 ft 3",x\nsay "no" twice,2020-01-01\n2020-01-01\n'
    )
    expected = [
        ('5 ft 3"', "x"),
        ('say "no" twice', "2020-01-01"),
        ("2020-01-01", None),
    ]
    assert_same_rows(read_table(spark, str(tmp_path)), expected)


def test_read_csv_detects_line_ending_and_rejects_mixed_endings(spark, tmp_path):
    def write_and_read(name, body):
        (tmp_path / name).write_bytes(body)
        return read_csv(spark, str(tmp_path / name), infer=True)

    assert write_and_read("crlf", b"a,b\r\n1,2\r\n").dtypes == [
        ("a", "int"),
        ("b", "int"),
    ]
    for name, body in {"one": b"a,b\n1,x\r\n", "other": b"a,b\r\n1,x\n2,y\n"}.items():
        with pytest.raises(SparkRuntimeException, match="mixes LF and CRLF"):
            write_and_read(name, body).collect()


def test_large_file_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "n\n" + "".join(f"{n}\n" for n in range(20_000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    raw_df = read_raw_records(session, [str(tmp_path)], multiline=False)
    assert raw_df.select(spark_partition_id()).distinct().count() > 5
    df = read_table(session, str(tmp_path), multiline=False)
    assert sorted(int(row.n) for row in df.collect()) == list(range(20_000))


def test_word_count_includes_all_fields_regardless_of_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text(',name\n0,"One ""two""\nthree"\n')
    (tmp_path / "in" / "2.csv").write_bytes(b"note,note\r\none,two,beyond\n")
    words.word_count(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    counts = {row["word"]: row["count"] for row in read_csv_records(tmp_path / "out")}
    assert counts == {"one": "2", "two": "2", "three": "1", "beyond": "1"}


def test_each_delivered_file_is_parsed_with_its_own_header(spark, tmp_path):
    rng, expected = random.Random(2), []
    for index in range(24):
        columns = rng.sample(COLUMNS, rng.randint(2, len(COLUMNS)))
        rows = [
            dict(zip(columns, row))
            for row in generate_fuzz_rows(40, len(columns), seed=index)
        ]
        csv_options = rng.choice(["\n", "\r\n"]), rng.choice(
            [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
        )
        (tmp_path / f"{index}.csv").write_bytes(
            format_csv(columns, rows, *csv_options).encode()
        )
        expected += [[row.get(name) or None for name in COLUMNS] for row in rows]
    files = FolderDeliveries(spark, {"labelled": [str(tmp_path)]})
    assert_same_rows(records(files).select(*COLUMNS), expected)


def test_multi_megabyte_field_is_not_truncated(frame):
    name = 'ab,"\n' * 400_000
    files = make_table_deliveries(
        frame, ("labelled", format_csv(["name"], [{"name": name}]))
    )
    assert [row.name == name for row in records(files).collect()] == [True]


def test_malformed_quotes_do_not_affect_other_files(frame):
    # Synthetic input: the first file is intentionally malformed.
    files = make_table_deliveries(
        frame, ("labelled", 'Name\n"open\nx"y"z\r'), ("labelled", "Name\nfine\n")
    )
    assert [row.name for row in records(files).collect() if row.file_id == 1] == [
        "fine"
    ]


def test_rejected_files_from_folder_preserve_name_and_body(spark, tmp_path):
    bodies = {
        "a [1]+%.csv": "Survived\r\n1",
        "empty.csv": "",
        "fine.csv": "PassengerId,Survived",
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())
    rejected_df = rejected_files(FolderDeliveries(spark, {"labels": [str(tmp_path)]}))
    assert_same_rows(rejected_df.select("file_name", "body"), list(bodies.items())[:2])
    assert (
        rejected_files(FolderDeliveries(spark, {"labels": [f"{tmp_path}/f*"]})).count()
        == 0
    )


def test_rejected_files_include_rejection_reason(frame):
    valid_header = format_csv(LABEL_COLUMNS, [])
    deliveries = [
        ("labels", valid_header),
        ("labels", "passengerid\n"),
        ("labels", ""),
        ("other", valid_header),
    ]
    assert_same_rows(
        rejected_files(make_table_deliveries(frame, *deliveries)).select(
            "file_id", "reason"
        ),
        [
            (1, "lacks Survived"),
            (2, "lacks PassengerId,Survived"),
            (3, "unknown folder"),
        ],
    )
