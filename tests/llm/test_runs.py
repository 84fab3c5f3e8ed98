import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from purser.llm.runs import run_stages


def keep_even(spark, docs, data_dir):
    return docs.filter("doc_id % 2 = 0")


def drop_listed(spark, docs, data_dir):
    return docs.join(
        spark.read.parquet(f"{data_dir}/listed.parquet"), "doc_id", "left_anti"
    )


def fail(spark, docs, data_dir):
    return docs.filter(assert_true(col("doc_id") < 4).isNull())


@pytest.fixture
def write(spark, tmp_path):
    def write_table(name, num_rows):
        spark.range(num_rows).toDF("doc_id").write.parquet(
            f"{tmp_path}/{name}.parquet", "overwrite"
        )

    return write_table


@pytest.fixture
def run(spark, tmp_path, write):
    write("documents", 10)
    write("listed", 1)

    def run_pipeline(second_stage=drop_listed):
        stages = [("even", keep_even), ("unlisted", second_stage)]
        output_dir = f"{tmp_path}/output"
        report = run_stages(
            spark, stages, str(tmp_path), output_dir, other_tables=["listed"]
        ).values()
        assert all(
            spark.read.parquet(stage["folder"]).count() == stage["rows"]
            for stage in report
        )
        return [(stage["rows"], stage["reused"]) for stage in report]

    return run_pipeline


def test_failed_run_resumes_after_last_completed_stage(run):
    with pytest.raises(PySparkException):
        run(fail)
    assert run() == [(5, True), (4, False)]
    assert run(fail) == [(5, True), (4, True)]


def test_any_input_change_reruns_all_stages(run, write):
    run()
    write("listed", 3)
    assert run() == [(5, False), (3, False)]
    write("documents", 0)
    assert run() == [(0, False), (0, False)]


def test_missing_success_marker_reruns_stage_and_downstream_stages(run, tmp_path):
    run()
    [marker] = tmp_path.glob("output/even-*/_SUCCESS")
    marker.unlink()
    assert run() == [(5, False), (4, False)]
