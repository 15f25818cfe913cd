"""Key lookups with partition pruning for tables partitioned by day."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.operators.joins import having_match, key_range_filter
from parcelhouse.sources.tables import ConcurrentWriteError, Layout, Table, Version

# Keys that differ only in this many trailing characters share an index entry. Ids are sequential, so a
# thousand consecutive ids span only a few days and the index is much smaller than the key column.
_SHARED_SUFFIX = 3

# Compact the index into a single folder after this many appends.
_MAX_WRITES = 32

_LAYOUT = Layout(cluster_by=("prefix",), columns={"prefix": "string", "day": "string"})
_INDEXED_VERSION_KEY = "table version"


class DayIndex:
    """A secondary index that maps each key prefix to the day partitions it has appeared in.

    New table folders are indexed on read, so writers do not need to maintain the index. Stale entries
    may cause an unnecessary partition scan but never an incorrect result.
    """

    def __init__(self, table: Table, key: str):
        self._table, self._key = table, key
        self._entries = Table(table.spark, f"{table.path}/days_by_{key}", _LAYOUT)

    def rows_with(self, keys: DataFrame, version: Version | None = None) -> DataFrame:
        """Return the rows of `version` (default: latest) whose key is in `keys`, which should be cheap to scan."""
        version = version or self._table.version()
        prefixes = keys.select(self._prefix())
        days = (
            having_match(self._entries_for(version), prefixes, "prefix")
            .select("day")
            .distinct()
        )
        candidate_rows = self._table.read({day for (day,) in days.collect()}, version)
        return having_match(
            candidate_rows.filter(key_range_filter(keys, self._key)), keys, self._key
        )

    def _entries_for(self, version: Version) -> DataFrame:
        """Update the index to cover `version` and return its entries, reusing any update another job commits first."""
        while (
            indexed_version := (base := self._entries.version()).marks.get(
                _INDEXED_VERSION_KEY, 0
            )
        ) < version.number:
            new_rows = self._table.read(
                version=get_version_delta(self._table, indexed_version, version)
            )
            day = F.regexp_extract(F.input_file_name(), r"=([^/=]*)/[^/]*$", 1)
            entries = new_rows.select(self._prefix(), day.alias("day"))
            days_to_compact = (
                base.folder_days if len(base.folders) >= _MAX_WRITES else ()
            )
            entries = entries.union(
                self._entries.read(days_to_compact, base)
            ).distinct()
            with suppress(ConcurrentWriteError):
                self._entries.replace_days(
                    entries,
                    days_to_compact,
                    {_INDEXED_VERSION_KEY: version.number},
                    base,
                )
        return self._entries.read(version=base)

    def _prefix(self) -> Column:
        key = F.col(self._key).cast("string")
        return F.left(key, F.length(key) - _SHARED_SUFFIX).alias("prefix")


def get_version_delta(table: Table, since_version: int, version: Version) -> Version:
    """Return `version` restricted to the folders added after version number `since_version`."""
    existing_folders = set(table.version(since_version).folders)
    return replace(
        version,
        folders=[name for name in version.folders if name not in existing_folders],
    )
