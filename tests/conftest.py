import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import awkward
from tillstream.operators.timeline import MIN_CHUNK_ROWS_SETTING
from tillstream.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # A half-hour UTC offset and daylight saving time expose any dependence on local time.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Small enough that hot keys in the test tables are split into chunks.
        MIN_CHUNK_ROWS_SETTING: "20",
        # Without Hadoop's native library, each local file write spawns one or more subprocesses, so write fewer files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    # The tests run hundreds of short jobs, which finish before the JVM's C2 JIT compiler would pay off.
    os.environ.setdefault(
        "_JAVA_OPTIONS", "-Xmx4g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = build_session("tillstream-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to a dataset large enough to evaluate sketch and model accuracy."""
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="module")
def side_by_side(request):
    """Yield a helper that runs `task(**params)` concurrently for each selected case of a parametrized test.

    Small jobs spend most of their time waiting. The helper returns futures keyed by each case's parameter value tuple.
    """
    pool = ThreadPoolExecutor(4)

    def submit_cases(test_func, task):
        cases = (
            item.callspec.params
            for item in request.session.items
            if item.function is test_func
        )
        return {tuple(params.values()): pool.submit(task, **params) for params in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
