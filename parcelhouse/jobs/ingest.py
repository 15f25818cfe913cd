"""Ingest landed files and weather responses into the raw tables.

Every load commits atomically, so an interruption never loses stored rows, and every load can be
retried with the same run time. An append with an earlier run time than the table's latest raises
`OutOfOrderRunError`. Rejected input is quarantined in `<table>_rejected`.

A new package or event table is seeded from `history`, which defaults to the plain Parquet data at
`<table>.parquet`, because readers use the new table instead of that data once it exists.
"""

from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.functions.measures import or_zero
from parcelhouse.functions.times import to_utc, timestamp_literal
from parcelhouse.operators.current import last_row, get_rows_with_duplicate_ids
from parcelhouse.operators.joins import cross_join_summaries, union_by_name
from parcelhouse.operators.upsert import upsert
from parcelhouse.session import run_concurrently
from parcelhouse.sources import layouts, schemas
from parcelhouse.sources.files import Folder
from parcelhouse.sources.landing import (
    EVENT_FEED,
    PACKAGE_FEED,
    Feed,
    parse_valid_rows,
    has_landed_files,
    is_valid,
    read_landed,
    rejected_rows,
)
from parcelhouse.sources.schemas import LOADED_AT
from parcelhouse.sources.scratch import cached
from parcelhouse.sources.tables import CommitMarkers, Table, make_load_marker
from parcelhouse.sources.weather import parse_weather_responses, to_weather_rows

# Commit marker key for the latest table version known to have no duplicate IDs.
_DEDUPLICATED_VERSION_KEY = "deduplicated version"


def fill_load_time(df: DataFrame, run_time: datetime) -> DataFrame:
    """Fill missing load timestamps with the run time."""
    existing_load_time = F.col(LOADED_AT) if LOADED_AT in df.columns else F.lit(None)
    return df.withColumn(
        LOADED_AT, F.coalesce(existing_load_time, timestamp_literal(run_time))
    )


def get_rejects_table(spark: SparkSession, table_path: str, feed: Feed) -> Table:
    """Return the quarantine table that holds a table's rejected rows."""
    return Table(spark, f"{table_path.rstrip('/')}_rejected", feed.rejects_layout)


def validate_and_quarantine(
    landed_df: DataFrame,
    feed: Feed,
    table_path: str,
    run_time: datetime,
    markers: CommitMarkers,
) -> DataFrame:
    """Quarantine invalid rows with their validation errors and return the valid rows, parsed and with a load time."""
    get_rejects_table(landed_df.sparkSession, table_path, feed).append(
        fill_load_time(rejected_rows(landed_df, feed), run_time), markers
    )
    return fill_load_time(parse_valid_rows(landed_df, feed), run_time)


def ingest_packages(
    spark: SparkSession,
    landing: str,
    table_path: str,
    run_time: datetime,
    history: DataFrame | None = None,
) -> Table:
    """Upsert valid landed packages into the raw table, keeping only the latest row per package.

    Only date partitions containing a duplicated package are rewritten. Stored rows with a null ID count as one package.
    """
    table = Table(spark, table_path, layouts.RAW_PACKAGES)
    base_version = table.version()
    incoming_df = _get_rows_to_ingest(table, landing, PACKAGE_FEED, run_time, history)
    if incoming_df is None:
        return table
    deduplicate = partial(last_row, keys=["package_id"], order=[LOADED_AT])
    markers = {_DEDUPLICATED_VERSION_KEY: base_version.number + 1}
    if base_version.marks.get(_DEDUPLICATED_VERSION_KEY) == base_version.number:
        # There have been no other writes since the last load, so only incoming IDs can have duplicates.
        return upsert(table, incoming_df, "package_id", markers, resolve=deduplicate)
    affected_dates = (
        table.days_of(
            get_rows_with_duplicate_ids(
                table.read(version=base_version).unionByName(incoming_df)
            )
        )
        if base_version.folders
        else set()
    )
    return table.replace_days(
        deduplicate(table.read(affected_dates, base_version).unionByName(incoming_df)),
        affected_dates,
        markers,
        base_version,
    )


def ingest_events(
    spark: SparkSession,
    landing: str,
    table_path: str,
    run_time: datetime,
    history: DataFrame | None = None,
) -> Table:
    """Append the valid landed scans to the raw table, at most once per landing directory and run time."""
    table = Table(spark, table_path, layouts.RAW_EVENTS)
    markers = make_load_marker(landing, run_time)
    if table.version().has_reached(markers):
        return table
    incoming_df = _get_rows_to_ingest(table, landing, EVENT_FEED, run_time, history)
    return table if incoming_df is None else table.append(incoming_df, markers)


def validate_event_load(
    table: Table, landed_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Return a one-row summary of table and load row counts, plus event statistics for the run date."""
    run_date_events = table.read([to_utc(run_time).date().isoformat()])
    is_valid_row = is_valid(EVENT_FEED)
    return cross_join_summaries(
        table.read().agg(F.count("*").alias("stored_rows")),
        landed_df.agg(
            F.count_if(is_valid_row).alias("appended_rows"),
            F.count_if(~is_valid_row).alias("rejected_rows"),
        ),
        run_date_events.agg(
            F.count("*").alias("total_events"),
            F.count_distinct("package_id").alias("unique_packages"),
            F.min("event_timestamp").alias("earliest_event"),
            F.max("event_timestamp").alias("latest_event"),
        ),
    )


def ingest_weather(
    landing: str, locations: DataFrame, table_path: str, run_time: datetime
) -> Table:
    """Append valid weather responses for active facilities, at most once per landing directory and run time."""
    spark = locations.sparkSession
    markers = make_load_marker(landing, run_time)
    table = Table(spark, table_path, layouts.RAW_WEATHER)
    if table.version().has_reached(markers) or not has_landed_files(spark, landing):
        return table
    payloads = spark.read.schema(schemas.to_ddl(schemas.WEATHER_PAYLOADS)).parquet(
        landing
    )
    rejects_table = Table(spark, f"{table.path}_rejected", layouts.REJECTED_WEATHER)
    with cached(parse_weather_responses(payloads, locations)) as responses:
        rejects_table.append(
            fill_load_time(
                responses.filter(F.col("problem").isNotNull()).drop("readings"),
                run_time,
            ),
            markers,
        )
        return table.append(
            to_weather_rows(responses).select(*schemas.WEATHER), markers
        )


def backfill_packages(
    spark: SparkSession,
    landing: str,
    table_path: str,
    start_date: date,
    end_date: date,
    run_time: datetime,
    history: DataFrame | None = None,
) -> set[str]:
    """Overwrite each partition in the inclusive date range that has valid landed rows, and return those dates."""
    if start_date > end_date:
        raise ValueError(f"The first day, {start_date}, is after the last, {end_date}.")
    table = Table(spark, table_path, layouts.RAW_PACKAGES)
    if (initial_df := _get_initial_rows(table, history, run_time)) is not None:
        table.replace(initial_df)
    if (landed_df := _load_landed_rows(table, landing, PACKAGE_FEED, run_time)) is None:
        return set()
    backfill_df = landed_df.filter(table.day().between(start_date, end_date))
    restated_dates = table.days_of(backfill_df)
    table.replace_days(backfill_df, restated_dates)
    return restated_dates


def summarize_package_partitions(
    table: Table, restated_dates: Collection[str] = ()
) -> DataFrame:
    """Summarize each date partition of the raw package table and flag those that were restated."""
    grouped_by_date = table.read().groupBy(table.day().alias("created_date"))
    return grouped_by_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("package_id").alias("distinct_packages"),
        F.sum(or_zero("shipping_cost")).alias("total_cost"),
        F.max(LOADED_AT).alias("last_loaded_at"),
    ).withColumn(
        "restated", F.col("created_date").cast("string").isin(list(restated_dates))
    )


def quarantine(
    spark: SparkSession, landing: str, feed: Feed, target_dir: str
) -> DataFrame:
    """Split landed rows into `accepted` and `rejected` tables, and count validation errors by file and column."""
    landed_df = read_landed(spark, landing, feed)
    accepted_df, rejected_df = run_concurrently(
        spark,
        [
            lambda: Table(spark, f"{target_dir}/accepted")
            .replace(parse_valid_rows(landed_df, feed))
            .read(),
            lambda: Table(spark, f"{target_dir}/rejected")
            .replace(rejected_rows(landed_df, feed))
            .read(),
        ],
    )
    file_names = accepted_df.select("file_name").union(rejected_df.select("file_name"))
    file_row_counts = file_names.groupBy("file_name").agg(
        F.count("*").alias("file_rows")
    )
    errors = rejected_df.select("file_name", F.inline("problems"))
    error_counts = errors.groupBy(*errors.columns).agg(F.count("*").alias("bad_rows"))
    return error_counts.join(file_row_counts, "file_name").select(
        F.lit(feed.name).alias("source_table"), "*"
    )


def _get_rows_to_ingest(
    table: Table,
    landing: str,
    feed: Feed,
    run_time: datetime,
    history: DataFrame | None,
) -> DataFrame | None:
    candidate_dfs = (
        _get_initial_rows(table, history, run_time),
        _load_landed_rows(table, landing, feed, run_time),
    )
    available_dfs = [df for df in candidate_dfs if df is not None]
    return union_by_name(available_dfs) if available_dfs else None


def _get_initial_rows(
    table: Table, history: DataFrame | None, run_time: datetime
) -> DataFrame | None:
    """Return the historical rows to seed a new table with, or None if it already exists or has no history."""
    if table.exists():
        return None
    if history is None and Folder(table.spark, f"{table.path}.parquet").exists():
        history = table.spark.read.schema(schemas.to_ddl(table.layout.columns)).parquet(
            f"{table.path}.parquet"
        )
    return None if history is None else fill_load_time(history, run_time)


def _load_landed_rows(
    table: Table, landing: str, feed: Feed, run_time: datetime
) -> DataFrame | None:
    """Read landed files, quarantine invalid rows and return the valid ones, or None if there are no files."""
    if not has_landed_files(table.spark, landing):
        return None
    landed_df = read_landed(table.spark, landing, feed)
    return validate_and_quarantine(
        landed_df, feed, table.path, run_time, make_load_marker(landing, run_time)
    ).drop("file_name")
