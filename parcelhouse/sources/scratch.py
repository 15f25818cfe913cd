"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.sources.files import Folder
from parcelhouse.sources.tables import Layout, Table

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelhouse-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def published(
    rows: DataFrame,
    name: str,
    target_dir: str | None,
    layout: Layout = Layout(),
    grouped: bool = False,
) -> DataFrame:
    """Overwrite table `name` in `target_dir` and read it back. Use a scratch table if `target_dir` is not set."""
    spark = rows.sparkSession
    path = f"{target_dir}/{name}" if target_dir else scratch_path(spark, name)
    return Table(spark, path, layout).replace(rows, grouped=grouped).read()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to the checkpoint directory and reading it back.

    This truncates the lineage and, unlike `checkpoint()`, gives the optimizer accurate size statistics for later joins.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, "rows"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose output files are deleted on exit."""
    with Folder(spark, get_checkpoint_dir(spark)).temporary_child() as temp_dir:
        yield lambda rows: _write_and_read_back(rows, f"{temp_dir}/{uuid4().hex}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
