"""Read the raw tables with explicit schemas."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.session import configure
from parcelhouse.sources.files import Folder
from parcelhouse.sources.schemas import RAW_TABLES, to_ddl
from parcelhouse.sources.tables import Table

# Timestamp of the year-end snapshot, used as the default as-of time for queries.
SNAPSHOT_TIME = datetime(2024, 12, 31, 12, tzinfo=UTC)


def snapshot_path(folder: str, name: str) -> str:
    """Return a table's path in a snapshot, which may be a Parquet file or a directory of Parquet files."""
    return f"{folder}/{name}.parquet"


class RawTables:
    """Access the raw tables in a directory by name, e.g. `raw["packages"]`.

    A name resolves to the stored table `<folder>/<name>` maintained by the ingest jobs if it exists, falling
    back to the plain Parquet data at `<folder>/<name>.parquet`. Keyword arguments override tables by name.
    """

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        self.spark = configure(spark)
        self.folder = folder
        self._stand_ins = overrides
        self._tables = dict(overrides)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def __contains__(self, name: str) -> bool:
        snapshot = Folder(self.spark, snapshot_path(self.folder, name))
        return name in self._tables or self._stored(name).exists() or snapshot.exists()

    def replacing(self, **overrides: DataFrame) -> "RawTables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return RawTables(self.spark, self.folder, **(self._stand_ins | overrides))

    def maintained(self, name: str) -> Table | None:
        """Return the stored table for `name`, or None if it is missing or overridden.

        Jobs can use it to read individual date partitions instead of the full table.
        """
        table = self._stored(name)
        return table if name not in self._stand_ins and table.exists() else None

    def _stored(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def _read(self, name: str) -> DataFrame:
        columns = RAW_TABLES[name]
        table = self._stored(name)
        if table.exists():
            return table.read().select(*columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(
            snapshot_path(self.folder, name)
        )
