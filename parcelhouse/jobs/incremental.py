"""Incremental fact table updates between full rebuilds.

There are two strategies. The high-water mark strategy adds only rows later than the latest stored row;
it is cheap but misses late-arriving data and updates. The change-based strategy recomputes every package
affected by newly loaded rows, so it misses no package or scan. With either, dimension changes and the
running transit days of unaffected packages are not refreshed until the next full rebuild.

Both first filter the raw tables to the affected packages, so deduplication and joins process the
increment rather than the full history. For raw tables maintained by the ingest jobs, they read only new
directories and those packages' date partitions. `load_run` records the run that last wrote each row.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.operators.day_index import DayIndex, get_version_delta
from parcelhouse.operators.joins import cross_join_summaries
from parcelhouse.operators.sieve import bloom_semi_join
from parcelhouse.operators.upsert import upsert
from parcelhouse.plans.views import Views
from parcelhouse.sources import layouts
from parcelhouse.sources.raw import RawTables
from parcelhouse.sources.schemas import LOADED_AT
from parcelhouse.sources.scratch import Materializer, workspace
from parcelhouse.sources.tables import CommitMarkers, Table

_INCREMENTAL_SOURCES = ("packages", "tracking_events")


def get_high_water_mark(table: Table, time_column: str) -> Column | None:
    """Return the latest stored timestamp, reading only the last date partition, or None if the table is empty."""
    partition_dates = table.version().days
    if not partition_dates:
        return None
    (max_micros,) = (
        table.read(partition_dates[-1:]).agg(F.unix_micros(F.max(time_column))).first()
    )
    return F.timestamp_micros(F.lit(max_micros))


def upsert_newer_rows(
    table: Table,
    df: DataFrame,
    key: str,
    time_column: str,
    high_water_mark: Column | None,
    markers: CommitMarkers | None = None,
) -> Table:
    """Upsert rows strictly later than `high_water_mark`, or overwrite the table with all rows if it is None.

    The input should already be clustered by date, as the facts are.
    """
    if high_water_mark is None:
        return table.replace(df, markers, grouped=True)
    return upsert(table, df.filter(F.col(time_column) > high_water_mark), key, markers)


def extend_delivery_facts(raw: RawTables, table_path: str, as_of: datetime) -> Table:
    """Add packages created after the high-water mark, or run a full build if the table is empty."""
    table = Table(raw.spark, table_path, layouts.FACT_DELIVERIES)
    return _extend_fact_table(
        table,
        raw,
        "packages",
        "created_at",
        lambda tables: Views(tables, as_of).plan_delivery_facts(grouped=True),
    )


def extend_event_facts(raw: RawTables, table_path: str, as_of: datetime) -> Table:
    """Add events later than the high-water mark, or run a full build if the table is empty.

    A single scan timestamped years in the future blocks further additions until the next full rebuild.
    """
    table = Table(raw.spark, table_path, layouts.FACT_TRACKING_EVENTS)
    return _extend_fact_table(
        table,
        raw,
        "tracking_events",
        "event_timestamp",
        lambda tables: Views(tables, as_of).event_facts,
    )


def apply_delivery_changes(
    raw: RawTables, table_path: str, as_of: datetime
) -> DataFrame:
    """Upsert every package affected since the last processed load times, stored in the table's commit markers.

    Returns the stored table with this run's effect on each row in `change_kind`: 'inserted', 'updated' or 'kept'.
    """
    table = Table(raw.spark, table_path, layouts.FACT_DELIVERIES)
    base_version = table.version()
    load_run, (new_rows, markers) = base_version.number + 1, _read_new_loads(
        raw, base_version.marks
    )

    def classify_changes(combined_df: DataFrame) -> DataFrame:
        # A package has at most two rows here: the existing row and the incoming row.
        is_update = F.count("*").over(Window.partitionBy("package_id")) > 1
        classified_df = combined_df.withColumn(
            "change_kind", F.when(is_update, "updated").otherwise("inserted")
        )
        return classified_df.filter(F.col("load_run") == load_run)

    if not base_version.folders:
        facts = Views(raw, as_of).delivery_facts.withColumn(
            "change_kind", F.lit("inserted")
        )
        table.replace(_with_load_run(facts, load_run), markers)
    elif any(source in markers for source in new_rows):
        with workspace(raw.spark) as materialize:
            affected_ids = materialize(find_affected_packages(raw, new_rows))
            facts = Views(
                filter_to_packages(raw, affected_ids, materialize), as_of
            ).delivery_facts
            upsert(
                table,
                _with_load_run(facts, load_run),
                "package_id",
                markers,
                resolve=classify_changes,
            )
    change_kind = F.when(F.col("load_run") == load_run, F.col("change_kind")).otherwise(
        "kept"
    )
    return table.read().withColumn("change_kind", change_kind)


def find_affected_packages(
    raw: RawTables, new_rows: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the IDs of packages that have a new row or are referenced by any version of a newly loaded event."""
    event_versions = _lookup_rows_by_key(
        raw, "tracking_events", new_rows["tracking_events"], "event_id"
    )
    return (
        new_rows["packages"]
        .select("package_id")
        .union(event_versions.select("package_id"))
        .distinct()
    )


def filter_to_packages(
    raw: RawTables, package_ids: DataFrame, materialize: Materializer
) -> RawTables:
    """Filter the raw package and event tables to the rows relevant to the given packages.

    Includes every version of each event that ever referenced one of these packages, because a later
    version may have reassigned the event to another package.
    """
    event_ids = materialize(
        _lookup_rows_by_key(raw, "tracking_events", package_ids, "package_id").select(
            "event_id"
        )
    )
    return raw.replacing(
        packages=materialize(
            _lookup_rows_by_key(raw, "packages", package_ids, "package_id")
        ),
        tracking_events=materialize(
            _lookup_rows_by_key(raw, "tracking_events", event_ids, "event_id")
        ),
    )


def _lookup_rows_by_key(
    raw: RawTables, source: str, keys: DataFrame, join_key: str
) -> DataFrame:
    table = raw.maintained(source)
    return (
        DayIndex(table, join_key).rows_with(keys)
        if table
        else bloom_semi_join(raw[source], keys, join_key)
    )


def _extend_fact_table(
    table: Table,
    raw: RawTables,
    source: str,
    time_column: str,
    build_facts: Callable[[RawTables], DataFrame],
) -> Table:
    load_run = table.version().number + 1
    high_water_mark = get_high_water_mark(table, time_column)
    key = raw[source].columns[0]
    with workspace(raw.spark) as materialize:
        if high_water_mark is not None:
            raw_table = raw.maintained(source)
            recent_df = (
                raw_table.read(
                    raw_table.version().days_spanning(table.version().days[-1])
                )
                if raw_table
                else raw[source]
            )
            affected_ids = materialize(
                recent_df.filter(F.col(time_column) > high_water_mark)
                .select("package_id")
                .distinct()
            )
            raw = filter_to_packages(raw, affected_ids, materialize)
        return upsert_newer_rows(
            table,
            _with_load_run(build_facts(raw), load_run),
            key,
            time_column,
            high_water_mark,
        )


def _with_load_run(facts: DataFrame, load_run: int) -> DataFrame:
    return facts.withColumn("load_run", F.lit(load_run).cast("bigint"))


def _read_new_loads(
    raw: RawTables, last_markers: CommitMarkers
) -> tuple[dict[str, DataFrame], CommitMarkers]:
    """Return each source's rows loaded since `last_markers`, and updated commit markers that cover those rows.

    Sources load on different schedules, so each tracks its own load time and, for maintained tables, its version.
    """
    new_rows, markers = {}, {}
    for source in _INCREMENTAL_SOURCES:
        if table := raw.maintained(source):
            version = table.version()
            version_key = f"{source} version"
            source_df = table.read(
                version=get_version_delta(
                    table, last_markers.get(version_key, 0), version
                )
            )
            markers[version_key] = version.number
        else:
            source_df = raw[source]
        is_new = (
            F.col(LOADED_AT) > F.timestamp_micros(F.lit(last_markers[source]))
            if source in last_markers
            else F.lit(True)
        )
        new_rows[source] = source_df.filter(is_new)
    max_load_times = cross_join_summaries(
        *(
            df.agg(F.unix_micros(F.max(LOADED_AT)).alias(name))
            for name, df in new_rows.items()
        )
    )
    return new_rows, markers | {
        source: micros
        for source, micros in max_load_times.first().asDict().items()
        if micros is not None
    }
