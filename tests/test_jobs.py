"""End-to-end tests for the output files and reported metrics of the batch jobs."""

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from purser import cli
from purser.jobs import maintenance, paths, stages, words
from purser.jobs.analyses import ANALYSES, analyse
from purser.jobs.chain import run_all
from purser.plans.manifest.charts import CHARTS
from purser.plans.manifest.merging import INPUT_TABLES
from purser.plans.manifest.report import REPORT_TABLES, read_report
from purser.schema import (
    CLEANED_SCHEMA,
    ID,
    INPUT_COLUMNS,
    MERGED_SCHEMA,
    PROCESSED_SCHEMA,
)
from purser.sources.csv_files import read_csv
from purser.statements import has_statement
from tests.compare import (
    assert_matches_statement,
    assert_same_rows,
    run_statement,
    statement_rows,
    read_csv_records,
)
from tests.tables import (
    make_edge_case_tables,
    format_csv,
    passenger,
    write_manifest_files,
    write_data_folder,
)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("stages")


@pytest.fixture(scope="module")
def reports(spark, input_paths, output):
    """Run the five stages in order on the edge-case tables and return their reports."""
    return {
        "merge": stages.merge(spark, *input_paths, f"{output}/merged"),
        "clean": stages.clean(spark, f"{output}/merged", f"{output}/cleaned"),
        "process": stages.process(spark, f"{output}/cleaned", f"{output}/processed"),
        "stats": stages.stats(spark, f"{output}/processed", f"{output}/stats"),
        "charts": stages.charts(spark, f"{output}/stats", f"{output}/charts"),
    }


def write_csv_input(folder: Path, kind: str) -> str:
    path = folder / f"{kind}.csv"
    rows = make_edge_case_tables()[INPUT_TABLES[kind]]
    path.write_bytes(format_csv(INPUT_COLUMNS[kind][::-1], rows, "\r\n").encode())
    return str(path)


@pytest.mark.usefixtures("reports")
@pytest.mark.parametrize(
    "folder, schema, name",
    [
        ("merged", MERGED_SCHEMA, "merge_passengers"),
        ("cleaned", CLEANED_SCHEMA, "clean_passengers"),
        ("processed", PROCESSED_SCHEMA, "process_passengers"),
    ],
)
def test_stage_output_matches_reference_query(
    spark, awkward_dir, output, folder, schema, name
):
    assert_matches_statement(
        read_csv(spark, f"{output}/{folder}", schema), name, awkward_dir
    )


@pytest.mark.usefixtures("reports")
def test_run_all_matches_individual_stage_outputs(spark, input_paths, output, tmp_path):
    run_all(spark, *input_paths, str(tmp_path))
    folders = ["merged", "cleaned", "processed"]
    folders += [f"stats/{name}" for name in REPORT_TABLES] + [
        f"charts/{c.name}" for c in CHARTS
    ]
    for folder in folders:
        actual, expected = (
            map(dict.items, read_csv_records(root / folder))
            for root in (tmp_path, output)
        )
        assert_same_rows(actual, expected)


@pytest.mark.usefixtures("reports")
def test_merge_reads_csv_inputs_and_overwrites_output(spark, output, tmp_path):
    (tmp_path / "merged").mkdir()
    (tmp_path / "merged" / "stale.csv").write_text("passenger_id\n1\n")
    inputs = [write_csv_input(tmp_path, kind) for kind in INPUT_TABLES]
    stages.merge(spark, *inputs, str(tmp_path / "merged"))
    assert_same_rows(
        *[
            map(dict.items, read_csv_records(root / "merged"))
            for root in (tmp_path, output)
        ]
    )


def test_stages_use_parquet_for_paths_with_parquet_suffix(
    spark, awkward_dir, input_paths, reports, tmp_path
):
    merged, cleaned, processed = (f"{tmp_path}/{index}.parquet" for index in range(3))
    assert stages.merge(spark, *input_paths, merged) == reports["merge"]
    assert stages.clean(spark, merged, cleaned) == reports["clean"]
    assert stages.process(spark, cleaned, processed) == reports["process"]
    assert_matches_statement(
        spark.read.parquet(processed), "process_passengers", awkward_dir
    )


@pytest.mark.usefixtures("reports")
def test_process_fails_on_uncleaned_input(spark, output, tmp_path):
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        stages.process(spark, f"{output}/merged", str(tmp_path))


def test_show_prints_previews_with_same_reports(
    spark, input_paths, reports, tmp_path, capsys
):
    merged, cleaned, processed, stats_dir = (
        f"{tmp_path}/{index}" for index in range(4)
    )
    assert stages.merge(spark, *input_paths, merged, show=True) == reports["merge"]
    assert "|-- age: string" in capsys.readouterr().out
    assert stages.clean(spark, merged, cleaned, show=True) == reports["clean"]
    assert "|-- age: double" in capsys.readouterr().out
    assert stages.process(spark, cleaned, processed, show=True) == reports["process"]
    stdout = capsys.readouterr().out
    assert (
        "|-- ticket: string" in stdout and "|deck" in stdout and "|ticket" not in stdout
    )
    assert stages.stats(spark, processed, stats_dir, show=True) == reports["stats"]
    assert set(REPORT_TABLES) <= set(capsys.readouterr().out.splitlines())


def test_external_csv_report_matches_reference_query(spark, awkward_dir, tmp_path):
    write_manifest_files(tmp_path, make_edge_case_tables()["manifest_files"])
    report = stages.process(
        spark, f"{tmp_path}/labelled", f"{tmp_path}/out", single_line=True
    )
    assert report["input_rows"] == report["processed_rows"] > 0
    assert report["set_aside_files"] == 3 and report["set_aside_lines"] > 4
    stages.stats(spark, f"{tmp_path}/out", f"{tmp_path}/stats", single_line=True)
    tables = read_report(spark, f"{tmp_path}/stats")
    assert_matches_statement(tables, "external_csv_report", awkward_dir)


@pytest.mark.parametrize("single_line", [False, True])
def test_stats_accepts_column_name_variants(spark, tmp_path, single_line):
    (tmp_path / "in.csv").write_bytes(
        b"Fare,Age,Survived,Title,FamilySize,AgeGroup,Embarked,Pclass,Sex,PassengerId\r\n"
        b"10,30,1,Mrs,2,Adult,H,1,female,1\n20,,0,Mrs,2,Senior,H,1,female,2\r\n5,5\n"
    )
    report = stages.stats(
        spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", single_line=single_line
    )
    assert (
        report["input_rows"],
        report["set_aside_files"],
        report["set_aside_lines"],
    ) == (2, 0, 1)
    [row] = read_csv_records(tmp_path / "out" / "survival_by_family_size")
    assert list(row.values()) == ["2", "2", "1", "50.0", "30.0", "15.0"]
    with pytest.raises(ValueError, match="has all of the columns"):
        stages.process(spark, f"{tmp_path}/in.csv", f"{tmp_path}/other")


def test_merge_fails_on_missing_column(spark, input_paths, tmp_path):
    _, unlabelled, labels = input_paths
    with pytest.raises(ValueError, match="labelled input lacks the columns survived"):
        stages.merge(spark, unlabelled, unlabelled, labels, str(tmp_path / "merged"))


@pytest.mark.usefixtures("reports")
def test_strict_clean_fails_before_writing_output(spark, output, tmp_path):
    with pytest.raises(stages.UnreadableCellsError):
        stages.clean(spark, f"{output}/merged", str(tmp_path / "cleaned"), strict=True)
    assert not (tmp_path / "cleaned").exists()


@pytest.mark.parametrize(
    "job", [stages.clean, stages.process, stages.export, words.word_count]
)
def test_job_refuses_to_overwrite_input(spark, tmp_path, job):
    input_path = write_csv_input(tmp_path, "labelled")
    with pytest.raises(ValueError, match="would replace the input"):
        job(spark, input_path, f"file:{tmp_path}/")
    assert Path(input_path).exists()


@pytest.mark.usefixtures("reports")
def test_charts_job_refuses_to_overwrite_stats_tables(spark, output):
    with pytest.raises(ValueError, match="would replace the input"):
        stages.charts(spark, f"{output}/stats", f"{output}/stats")


def test_quarantined_and_typed_rows_reconcile_with_merged_rows(
    spark, output, reports, tmp_path
):
    report = stages.quarantine(spark, f"{output}/merged", str(tmp_path))
    assert (
        report["typed_rows"] + report["quarantine_rows"]
        == reports["merge"]["merged_rows"]
    )
    quarantined = read_csv_records(tmp_path / "quarantine")
    failures = [
        name for row in quarantined for name in row.pop("failing_columns").split(",")
    ]
    assert len(failures) == reports["clean"]["unreadable_cells"]
    merged = read_csv_records(output / "merged")
    assert all(row in merged for row in quarantined)
    assert {row["survived"] for row in read_csv_records(tmp_path / "typed")} <= {
        "",
        "-1",
        "0",
        "1",
        "2",
    }


@pytest.mark.usefixtures("reports", "nothing_is_small")
def test_export_is_sorted_by_position_across_files(
    spark, awkward_dir, output, tmp_path, capsys
):
    stages.export(spark, f"{output}/processed", str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) > 1
    expected = sorted(statement_rows("sorted_passenger_export", awkward_dir))
    exported = [(int(row["position"]), row[ID]) for row in read_csv_records(tmp_path)]
    assert exported == [(row.position, str(row[ID] or "")) for row in expected]
    assert "only showing top 20 rows" in capsys.readouterr().out


def test_analyses_run_on_processed_output(
    spark, awkward_dir, output, reports, tmp_path
):
    row_counts = analyse(spark, f"{output}/processed", str(tmp_path))["table_rows"]
    assert row_counts["passenger_segments"] == reports["process"]["processed_rows"]
    for name in filter(has_statement, ANALYSES):
        columns, rows = run_statement(name, awkward_dir)
        schema = ", ".join(map(" ".join, columns))
        assert_same_rows(read_csv(spark, str(tmp_path / name), schema), rows)


def test_word_count_writes_sorted_counts_for_csv_input(
    spark, awkward_dir, tmp_path, capsys
):
    words.word_count(
        spark, write_csv_input(tmp_path, "unlabelled"), str(tmp_path / "count")
    )
    actual = [
        (row["word"], int(row["count"])) for row in read_csv_records(tmp_path / "count")
    ]
    assert actual == sorted(
        statement_rows("word_count", awkward_dir), key=lambda r: (-r[1], r[0])
    )
    assert "only showing top 30 rows" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job", [words.word_mean, words.word_median, words.word_standard_deviation]
)
def test_word_statistic_is_written_and_returned(
    spark, awkward_dir, input_paths, tmp_path, job
):
    expected = pytest.approx(statement_rows(job.__name__, awkward_dir)[0].asDict())
    assert job(spark, input_paths[1], str(tmp_path)) == expected
    [record] = read_csv_records(tmp_path)
    assert {name: float(text) for name, text in record.items()} == expected


def test_word_report_does_not_overwrite_existing_output(spark, tmp_path, capsys):
    (tmp_path / "book.txt").write_bytes("Don't stop,\r\n\ncafé!".encode())
    args = spark, str(tmp_path / "book.txt"), str(tmp_path / "report")
    assert words.word_report(*args) == {"word_mean": 4, "word_median": 4, "word_sd": 0}
    with pytest.raises(FileExistsError):
        words.word_report(*args)
    report_text = "".join(
        path.read_text() for path in (tmp_path / "report").glob("*.txt")
    )
    assert report_text == "WordMean: 4.0000\nWordMedian: 4.0\nWordSD: 0.0000\n"
    assert capsys.readouterr().out == report_text


def test_saved_model_is_reused_to_predict_labels_for_merge(spark, tmp_path):
    def write_inputs(name, labelled):
        unlabelled = [
            passenger(101, sex="female", name="Avo, Dame. Cim"),
            passenger(102, age=None),
        ]
        folder = write_data_folder(
            tmp_path / name,
            passengers_labelled=labelled,
            passengers_unlabelled=unlabelled,
        )
        return [f"{folder}/{table}.parquet" for table in INPUT_TABLES.values()]

    men = [passenger(key, survived="1") for key in range(20)]
    women = [passenger(key, survived="0", sex="female") for key in range(20, 40)]
    first = write_inputs("first", men + women)
    later = write_inputs("later", [])
    model = str(tmp_path / "model")
    labels = str(tmp_path / "labels")
    reports = [
        maintenance.predict(spark, *inputs, model, labels) for inputs in (first, later)
    ]
    assert reports == [
        {"model_reused": reused, "label_rows": 2} for reused in (False, True)
    ]

    stages.merge(spark, *later[:2], labels, str(tmp_path / "merged"))
    outcomes = {
        row[ID]: row["survived"] for row in read_csv_records(tmp_path / "merged")
    }
    assert outcomes == {"101": "0", "102": "1"}


def test_cli_uses_default_paths():
    args = vars(
        cli.build_argument_parser().parse_args(["clean", "elsewhere", "--strict"])
    )
    assert args == {
        "job": stages.clean,
        "merged": "elsewhere",
        "output": paths.CLEANED,
        "strict": True,
        "single_line": False,
        "show": False,
    }


def test_cli_writes_query_result_and_prints_report(
    spark, awkward_dir, tmp_path, capsys
):
    output = str(tmp_path / "top.parquet")
    cli.main(["query", "top_words", awkward_dir, output])
    assert json.loads(capsys.readouterr().out)["query"] == "top_words"
    assert_matches_statement(spark.read.parquet(output), "top_words", awkward_dir)
    assert cli.show(spark, output)["rows"] == 30
