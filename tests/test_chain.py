"""Tests for running and resuming the staged pipeline on folders of delivered files."""

import shutil

import pytest

from purser.jobs import stages
from purser.jobs.chain import chain
from purser.plans.manifest.report import read_report
from purser.schema import INPUT_COLUMNS
from tests.compare import assert_matches_statement
from tests.tables import make_edge_case_tables, write_manifest_files


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    root = tmp_path_factory.mktemp("delivered")
    write_manifest_files(root, make_edge_case_tables()["manifest_files"])
    return [root / kind for kind in INPUT_COLUMNS]


@pytest.fixture(scope="module")
def first_run(spark, folders, tmp_path_factory):
    output = tmp_path_factory.mktemp("chain")
    return output, chain(spark, *map(str, folders), str(output))


@pytest.fixture
def output(first_run, tmp_path):
    """Copy the output of a completed run and return the new path."""
    return shutil.copytree(first_run[0], tmp_path / "output")


@pytest.fixture
def redone(spark, folders, output):
    """Return a function that reruns the pipeline on `output` and lists the recomputed stages."""

    def rerun(**options):
        reports = chain(spark, *map(str, folders), str(output), **options)
        return [stage for stage, report in reports.items() if not report["reused"]]

    return rerun


def assert_report_matches_expected(spark, output, data_dir):
    tables = read_report(spark, str(output / "stats"))
    assert_matches_statement(tables, "manifest_files_to_stats", data_dir)


def test_completed_run_is_reused(redone):
    assert redone() == []


def test_rerunning_stage_invalidates_downstream_stages(redone):
    assert redone(stage="stats") == ["stats"]
    assert redone() == ["charts"]


def test_stage_with_incomplete_output_is_recomputed(output, redone):
    (output / "charts" / "fare_by_pclass" / "_SUCCESS").unlink()
    assert redone() == ["charts"]


def test_changing_input_files_invalidates_all_stages(spark, folders, output):
    with pytest.raises(ValueError, match="needs stage 'merge'"):
        chain(
            spark,
            *map(str, folders[:2]),
            f"{folders[2]}/3*.csv",
            str(output),
            stage="clean",
        )
