import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from purser.operators import joins
from purser.plans.manifest.merging import INPUT_TABLES
from purser.session import build_session
from purser.sources import scratch
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "purser tests",
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Prevent tasks from importing the package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from tuples and a DDL schema string."""

    def create_df(rows, ddl):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture(scope="session")
def evaluate(frame):
    """Apply a column function to a list of inputs and collect the results."""

    def apply_function(function, inputs, input_type="string"):
        df = frame([(value,) for value in inputs], f"input {input_type}")
        return [row[0] for row in df.select(function(df["input"])).collect()]

    return apply_function


@pytest.fixture(scope="session")
def sample_dir():
    """A sample data folder with about 13,000 passengers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A small data folder of edge-case values, keys and files."""
    return tables.write_data_folder(
        tmp_path_factory.mktemp("awkward"), **tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data folder whose tables have no rows."""
    return tables.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty data folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable small-table optimizations so that small inputs exercise the large-data code paths."""
    monkeypatch.setattr(scratch, "SMALL_TABLE_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_ROWS_PER_SALT", 3 / 64)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["as_small", "as_large"])
def either_size(request):
    """Run a test once with the default settings and once with `nothing_is_small`."""
    if request.param == "as_large":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture(scope="session")
def input_paths(awkward_dir):
    """Job input paths for the edge-case labelled, unlabelled and label tables."""
    return [f"{awkward_dir}/{name}.parquet" for name in INPUT_TABLES.values()]
