"""Streaming queries that process all available messages in a snapshot directory, then stop.

Tables and checkpoints are stored under `work_dir`, so a rerun with the same one processes only new files.
If it is omitted, they go to a new directory in the cluster's shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.operators.current import current_rows
from parcelhouse.sources.raw import RawTables, snapshot_path
from parcelhouse.sources.schemas import TRACKING_MESSAGES, to_ddl
from parcelhouse.sources.scratch import scratch_path
from parcelhouse.streaming import sinks
from parcelhouse.streaming.messages import read_messages
from parcelhouse.streaming.reconciliation import reconcile
from parcelhouse.streaming.runner import drain


def stream_ingest_tracking_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest valid messages into the stream table and return it. Invalid ones go to a sibling dead-letter table."""
    return _drain_and_read(
        sinks.StreamTable(spark, _path(spark, work_dir, "tracking_events_stream")),
        data_dir,
    )


def stream_distinct_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the stream table with broker redeliveries deduplicated. Deliberately republished events are kept."""
    return _drain_and_read(
        sinks.DistinctMessages(spark, _path(spark, work_dir, "distinct_messages")),
        data_dir,
    )


def stream_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return every invalid message with its rejection reason."""
    return _drain_and_read(
        sinks.DeadLetters(spark, _path(spark, work_dir, "dead_letters")), data_dir
    )


def stream_merge_to_main(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert valid messages into the main event table and return it. A new table is seeded with current raw events."""
    sink = sinks.MainEvents(spark, _path(spark, work_dir, "tracking_events"))
    if not sink.table.exists():
        sink.table.replace(current_rows(RawTables(spark, data_dir)["tracking_events"]))
    return _drain_and_read(sink, data_dir)


def stream_dedup_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the streamed events deduplicated by event ID."""
    return _drain_and_read(
        sinks.DeduplicatedFeed(spark, _path(spark, work_dir, "event_feed")), data_dir
    )


def stream_package_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest scan and delivery status of each streamed package."""
    return _drain_and_read(
        sinks.PackageStatus(spark, _path(spark, work_dir, "package_status")), data_dir
    )


def stream_hourly_scan_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count scans, deliveries and exceptions per location and hour."""
    return _drain_and_read(
        sinks.HourlyCounts(spark, _path(spark, work_dir, "hourly_scan_counts")),
        data_dir,
    )


def reconcile_stream_with_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are missing from, or differ between, the stream and the batch loads. Runs as a batch job."""
    events = RawTables(spark, data_dir)["tracking_events"]
    messages = spark.read.schema(to_ddl(TRACKING_MESSAGES)).parquet(
        snapshot_path(data_dir, "tracking_messages")
    )
    return reconcile(messages, events)


def _path(spark: SparkSession, work_dir: str | None, table_name: str) -> str:
    return f"{work_dir or scratch_path(spark, 'stream')}/{table_name}"


def _drain_and_read(sink: sinks.TableSink, data_dir: str) -> DataFrame:
    drain(
        read_messages(sink.table.spark, snapshot_path(data_dir, "tracking_messages")),
        sink,
        sink.progress_dir,
    )
    return sink.read()
