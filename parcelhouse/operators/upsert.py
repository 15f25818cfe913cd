"""Upserts by key into a date-partitioned table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.operators.day_index import DayIndex
from parcelhouse.operators.joins import lacking_match, union_by_name
from parcelhouse.sources.scratch import workspace
from parcelhouse.sources.tables import CommitMarkers, Table


def upsert(
    table: Table,
    updates: DataFrame,
    key: str,
    markers: CommitMarkers | None = None,
    resolve: Callable[[DataFrame], DataFrame] | None = None,
) -> Table:
    """Write `updates` to the table, replacing all existing rows with the same key. The key must not be null.

    If `resolve` is given, it receives the union of the new and existing rows for those keys, and its
    result is written instead.

    Only the date partitions listed in the key's index are read, and only those that lose an existing row are
    rewritten; rows for other partitions are appended as new files. A row whose date changes moves between
    partitions atomically, so readers never see it duplicated or missing.
    """
    base_version = table.version()
    if base_version.has_reached(markers):
        return table
    if not base_version.folders:
        return table.replace_days(
            resolve(updates) if resolve else updates, (), markers, base_version
        )

    with workspace(table.spark) as checkpoint:
        updates = checkpoint(updates)
        existing = DayIndex(table, key).rows_with(updates, base_version)
        resolved = resolve(union_by_name([existing, updates])) if resolve else updates
        combined = union_by_name(
            [
                existing.withColumn("_had", F.lit(1)),
                resolved.withColumn("_gets", F.lit(1)),
            ]
        )
        count_exprs = (F.count(name).alias(name) for name in ("_had", "_gets"))
        row_counts = checkpoint(
            combined.groupBy(*combined.drop("_had", "_gets").columns).agg(*count_exprs)
        )

        days_to_rewrite = table.days_of(
            row_counts.filter(F.col("_gets") < F.col("_had"))
        )
        insert_count = F.col("_gets") - F.when(
            table.is_on(days_to_rewrite), 0
        ).otherwise(F.col("_had"))
        inserts = row_counts.withColumn(
            "_gets", F.explode(F.array_repeat(F.lit(1), insert_count.cast("int")))
        )
        output = union_by_name(
            [
                lacking_match(table.read(days_to_rewrite, base_version), updates, key),
                inserts.drop("_had", "_gets"),
            ]
        )
        return table.replace_days(output, days_to_rewrite, markers, base_version)
