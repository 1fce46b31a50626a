import os
from pathlib import Path

import pytest

from farfield.session import build_session
from tests.datasets import Dataset, write_awkward_tables, write_empty_tables
from tests.support import run_concurrently, sorted_rows

DATASET_WRITERS = {"awkward": write_awkward_tables, "empty": write_empty_tables}
# The JVM's optimizing JIT compiler is not worth its overhead for thousands of tiny queries.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward,empty",
        help="data to run the analyses on: awkward, empty, or folders relative to TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        metafunc.parametrize(
            "dataset",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        # Without its native library, Hadoop spawns a process for every local file, including checksum files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("farfield-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def dataset(request, tmp_path_factory):
    if request.param not in DATASET_WRITERS:
        return Dataset(Path(os.environ["TEST_DATA_DIR"]) / request.param)
    folder = tmp_path_factory.mktemp(request.param)
    DATASET_WRITERS[request.param](folder)
    return Dataset(folder)


@pytest.fixture(scope="session")
def rows_from(request, spark, dataset):
    """Return a function that fetches the sorted result rows of an analysis listed in a test's ``runs`` marker."""
    marks = (
        mark for item in request.session.items for mark in item.iter_markers("runs")
    )
    analyses = (analysis for mark in marks for analysis in mark.args[0])
    futures = run_concurrently(
        lambda analysis: analysis(spark, dataset.folder).toArrow(), analyses
    )
    return lambda analysis: sorted_rows(futures[analysis].result())
