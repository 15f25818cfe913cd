"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 16

# Performance tuning only. Values already set on the session take precedence.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default a partition is split only above 256 MB and five times the median, which leaves straggler tasks.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Unlike the default INT96, this encoding has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session. Every reader calls this."""
    # Spark would otherwise start one file listing task per date partition of a stored table.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    for key, value in (DEFAULT_SETTINGS | listing_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Dates, hours and months are computed in UTC, so always override the session time zone.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the input split size, unless the session already sets one.

    Scan data is ten times larger in memory than on disk, so sorting Spark's default 128 MB split causes a spill.
    """
    key = "spark.sql.files.maxPartitionBytes"
    with settings(spark, {} if spark.conf.get(key, None) else {key: "16m"}):
        yield


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a Spark action to a thread pool. Wait for all submitted actions on exit."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle.

    If any action fails, the first exception is raised after all actions have finished.
    """
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
