import os
import sys
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from parcelhouse.session import configure
from tests import awkward
from tests.support import Snapshot

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Enlarge the code caches: the tests compile thousands of query plans, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    # Without its native library, Hadoop spawns a subprocess for every file it writes.
    "spark.driver.defaultJavaOptions": (
        "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
    ),
    # The tables are hundreds of small files on local disk, where checksum files and vectored reads only add overhead.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.parquet.hadoop.vectored.io.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.files.openCostInBytes": "1m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    dir_settings = {
        "spark.checkpoint.dir": f"{base_dir}/shared",
        "spark.sql.warehouse.dir": f"{base_dir}/warehouse",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS | dir_settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the sample data directory, skipping dependent tests if TEST_DATA_DIR is not set."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def sample(data_dir: str) -> Snapshot:
    """Return the sample snapshot, which covers a few thousand packages over two years."""
    return Snapshot(os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> Snapshot:
    """Write a snapshot of a few dozen rows, nearly all of them edge cases."""
    return Snapshot.write(tmp_path_factory.mktemp("odd"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Snapshot:
    """Write a snapshot in which every table is empty."""
    return Snapshot.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd", "sample"])
def snapshot(request: pytest.FixtureRequest) -> Snapshot:
    return request.getfixturevalue(request.param)
