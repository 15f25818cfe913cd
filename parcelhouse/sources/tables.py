"""Versioned Parquet tables with atomic commits.

Overwriting a directory in place leaves a partial table if the job fails. Instead, every write goes to a
new directory and is committed by publishing a small manifest that lists the table's directories:

    <table>/data/write=<id>/<day column>=<day>/part-*.parquet
    <table>/versions/<number>.json

Files are never overwritten or deleted, so a job can read the table it is replacing, and readers of
older versions keep their files until the storage retention policy expires them.
"""

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.functions.times import to_utc, timestamp_literal
from parcelhouse.session import configure, run_concurrently
from parcelhouse.sources.files import Folder
from parcelhouse.sources.schemas import Columns, to_ddl

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Enough shuffle partitions that few days share one; AQE then coalesces and splits them by size.
_DAY_PARTITIONS = 1_024

# The high-water mark of each writer. Markers are committed with the data, which makes retries idempotent.
CommitMarkers = Mapping[str, int]
_LOAD_MARKER_PREFIX = "load "


def make_run_marker(writer_id: str, run_time: datetime) -> CommitMarkers:
    """Build the commit marker for a writer whose runs are identified by run time."""
    return {writer_id: round(to_utc(run_time).timestamp() * 1_000_000)}


def make_load_marker(landing_dir: str, run_time: datetime) -> CommitMarkers:
    """Build the commit marker for a landing directory load. Tables retain only those with the latest run time."""
    return make_run_marker(f"{_LOAD_MARKER_PREFIX}{landing_dir}", run_time)


class OutOfOrderRunError(ValueError):
    """A load's run time precedes that of a committed load. Nothing was loaded; rerun with a later run time."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This write was not committed, and the job is safe to retry."""


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table.

    day: the date partition column; if omitted, the table is unpartitioned.
    day_from: a SQL expression that derives the partition date, for rows that lack the column.
    cluster_by: the sort order within each file, which lets filters on these columns skip row groups.
    columns: the declared schema, which lets a table that was never written be read as empty.
    compression: the Parquet codec; defaults to the session's.
    """

    day: str | None = None
    day_from: str | None = None
    cluster_by: tuple[str, ...] = ()
    columns: Columns | None = None
    compression: str | None = None

    def grouped(self, df: DataFrame) -> DataFrame:
        """Rebalance by day, so a small partition gets one task and a large one is split across several."""
        aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        return df.hint(
            "rebalance", *([_DAY_PARTITIONS, self.day] if aqe_enabled else [self.day])
        )


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 represents a table that was never written.

    `trimmed_writes` lists the writes that have only some of their partitions still in the table.
    """

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    trimmed_writes: list[str] = field(default_factory=list)

    @property
    def folder_days(self) -> list[str]:
        """The partition day of each directory; a day appears once for every write that added to it."""
        return [_parse_partition_day(name) for name in self.folders]

    @property
    def days(self) -> list[str]:
        """The distinct non-null days of a partitioned table, in ascending order."""
        return sorted(set(self.folder_days) - {_NULL_PARTITION}, key=_day_sort_key)

    def days_spanning(
        self, start_date: str | None, end_date: str | None = None
    ) -> list[str]:
        """Return the partition days that may overlap the date range. Monthly partitions are named by their first day."""
        days = self.days
        start_index = (
            bisect_right(days, _day_sort_key(start_date), key=_day_sort_key)
            if start_date
            else 0
        )
        end_index = (
            bisect_right(days, _day_sort_key(end_date), key=_day_sort_key)
            if end_date
            else len(days)
        )
        return days[max(start_index - 1, 0) : end_index]

    def paths(self, days: Collection[str] | None = None) -> list[str]:
        """Return the directories for `days`, or the minimal set of directories covering the whole table."""
        if days is not None:
            return [name for name in self.folders if _parse_partition_day(name) in days]
        trimmed = set(self.trimmed_writes)
        return sorted(
            {
                name if _parse_write_id(name) in trimmed else _parse_write_id(name)
                for name in self.folders
            }
        )

    def has_reached(self, markers: CommitMarkers | None) -> bool:
        """Return whether `markers` is non-empty and every writer in it has committed at least that far.

        Raises OutOfOrderRunError for a load older than the latest one: it would be indistinguishable from a
        retry, and incremental jobs that filter on load time would never see its rows.
        """
        if min(_filter_load_markers(markers or {}).values(), default=math.inf) < max(
            _filter_load_markers(self.marks).values(), default=-math.inf
        ):
            raise OutOfOrderRunError(
                "The table already holds a load with a later run time."
            )
        return bool(markers) and all(
            writer in self.marks and self.marks[writer] >= markers[writer]
            for writer in markers
        )

    def followed_by(
        self, columns: Columns, folders: list[str], markers: CommitMarkers | None
    ) -> "Version":
        dropped = set(self.folders) - set(folders)
        trimmed = {*self.trimmed_writes, *map(_parse_write_id, dropped)} & set(
            map(_parse_write_id, folders)
        )
        markers = {**self.marks, **(markers or {})}
        latest_load = max(_filter_load_markers(markers).values(), default=None)
        markers = {
            writer: position
            for writer, position in markers.items()
            if position == latest_load or not writer.startswith(_LOAD_MARKER_PREFIX)
        }
        return Version(
            self.number + 1, dict(columns), folders, markers, sorted(trimmed)
        )


class Table:
    """A versioned Parquet table. Partition days are YYYY-MM-DD strings. Reading does not require a layout."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self.spark = configure(spark)
        self.path = path.rstrip("/")
        self.layout = layout
        self._versions = Folder(spark, f"{self.path}/versions")

    def exists(self) -> bool:
        return self._has_version(1)

    def version(self, number: int | None = None) -> Version:
        """Load the version with the given number, defaulting to the latest."""
        number = self._latest_number() if number is None else number
        return (
            Version(**json.loads(self._versions.read_text(_version_file_name(number))))
            if number
            else Version()
        )

    def read(
        self, days: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the given version, defaulting to the latest. `days` prunes partitions before any file listing."""
        version = version or self.version()
        columns = version.columns or self.layout.columns
        if not columns:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        folders = [f"{self.path}/data/{name}" for name in version.paths(days)]
        if not folders:
            null_columns = (
                F.lit(None).cast(data_type).alias(name)
                for name, data_type in columns.items()
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*folders).select(*columns)

    def between(
        self, column: str, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read an inclusive time range with partition pruning. The partition day must derive from `column`."""
        version = self.version()
        dates = (bound and to_utc(bound).date().isoformat() for bound in (start, end))
        df = self.read(version.days_spanning(*dates), version)
        df = df.filter(F.col(column) >= timestamp_literal(start)) if start else df
        return df.filter(F.col(column) <= timestamp_literal(end)) if end else df

    def day(self) -> Column:
        """Return the expression for a row's partition day."""
        return (
            F.expr(self.layout.day_from)
            if self.layout.day_from
            else F.col(self.layout.day)
        )

    def days_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition days in `df`. The result is bounded by the date range, not the row count."""
        return {
            day or _NULL_PARTITION
            for (day,) in df.select(self.day().cast("string")).distinct().collect()
        }

    def is_on(self, days: Collection[str]) -> Column:
        """Return a predicate matching rows whose partition day is in `days`."""
        return F.coalesce(self.day().cast("string"), F.lit(_NULL_PARTITION)).isin(
            list(days)
        )

    def replace(
        self, df: DataFrame, markers: CommitMarkers | None = None, grouped: bool = False
    ) -> "Table":
        """Overwrite the whole table. Set `grouped` to skip the shuffle if `df` is already partitioned by day."""
        base = self.version()
        return self._publish(
            base.followed_by(dict(df.dtypes), self._write(df, grouped), markers)
        )

    def append(self, df: DataFrame, markers: CommitMarkers | None = None) -> "Table":
        """Append `df`, unless the markers show that an earlier attempt already committed it."""
        return self.replace_days(df, (), markers)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[str],
        markers: CommitMarkers | None = None,
        base: Version | None = None,
    ) -> "Table":
        """Atomically drop the partitions in `days` and append `df`, whose rows may belong to any partition.

        Pass the version that `df` was derived from as `base`, so that a concurrent write raises an
        error instead of causing a lost update.
        """
        base = base or self.version()
        if base.has_reached(markers):
            return self
        columns = self._columns_with(df, base)
        folders = [
            name for name in base.folders if _parse_partition_day(name) not in days
        ] + self._write(df)
        return (
            self
            if folders == base.folders
            else self._publish(base.followed_by(columns, folders, markers))
        )

    def superseded_folders(self, kept_versions: int = 1) -> list[str]:
        """List the data directories referenced only by older versions, for a retention policy to expire."""
        if kept_versions < 1:
            raise ValueError("At least the latest version must be kept.")
        versions = [
            self.version(number) for number in range(1, self._latest_number() + 1)
        ]
        retained_folders = {
            name for version in versions[-kept_versions:] for name in version.folders
        }
        all_folders = {name for version in versions for name in version.folders}
        return [
            f"{self.path}/data/{name}"
            for name in sorted(all_folders - retained_folders)
        ]

    def _columns_with(self, df: DataFrame, base: Version) -> Columns:
        """Validate the schema of `df` and merge it with the table's. Undeclared columns are null where missing."""
        incoming = dict(df.dtypes)
        declared = self.layout.columns or {}
        existing = {**declared, **base.columns}
        if declared.keys() - incoming.keys() or any(
            existing.get(name, data_type) != data_type
            for name, data_type in incoming.items()
        ):
            raise ValueError(
                f"The table at {self.path} has the columns {existing}, not {incoming}."
            )
        return existing | incoming

    def _has_version(self, number: int) -> bool:
        return self._versions.holds(_version_file_name(number))

    def _latest_number(self) -> int:
        """Binary search for the latest version number. Numbers are contiguous, and a stream can create thousands."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._has_version(number),
        )

    def _write(self, df: DataFrame, grouped: bool = False) -> list[str]:
        """Stage `df` in new directories, invisible to readers until committed, and return their relative paths."""
        write_id = f"write=w{uuid4().hex}"
        path = f"{self.path}/data/{write_id}"
        day = self.layout.day
        cluster_by = self.layout.cluster_by
        if day is None:
            sorted_df = df.sortWithinPartitions(*cluster_by) if cluster_by else df
            sorted_df.write.parquet(path, compression=self.layout.compression)
            return [write_id]
        dated_df = df.withColumn(day, self.day())
        sorted_df = (
            dated_df if grouped else self.layout.grouped(dated_df)
        ).sortWithinPartitions(day, *cluster_by)
        sorted_df.write.partitionBy(day).parquet(
            path, compression=self.layout.compression
        )
        return [
            f"{write_id}/{partition}" for partition in Folder(self.spark, path).names()
        ]

    def _publish(self, version: Version) -> "Table":
        if not self._versions.publish_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        ):
            raise ConcurrentWriteError(
                f"Version {version.number} of {self.path} was published by another writer."
            )
        return self


def replace_tables(
    folder: str, dfs_by_name: Mapping[str, DataFrame]
) -> dict[str, Table]:
    """Overwrite several unpartitioned tables under `folder` concurrently. Each table commits independently."""
    spark = next(iter(dfs_by_name.values())).sparkSession
    writes = [
        partial(Table(spark, f"{folder}/{name}").replace, df)
        for name, df in dfs_by_name.items()
    ]
    return dict(zip(dfs_by_name, run_concurrently(spark, writes), strict=True))


def _filter_load_markers(markers: CommitMarkers) -> CommitMarkers:
    return {
        writer: position
        for writer, position in markers.items()
        if writer.startswith(_LOAD_MARKER_PREFIX)
    }


def _day_sort_key(day: str) -> tuple[int, str]:
    return len(day), day


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]
