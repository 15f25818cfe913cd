"""Streaming table sinks. Each sink is called with a micro-batch and its commit markers.

Scans arrive days late and some are dated years ahead, so no watermark could evict state without
losing events. State is therefore kept in tables partitioned by day, not on the executors. Each batch is
merged into the affected partitions, and the result does not depend on message order or batch
boundaries.
"""

from abc import ABC, abstractmethod
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.functions.text import upper_code
from parcelhouse.jobs.ingest import validate_and_quarantine, get_rejects_table
from parcelhouse.operators.current import current_rows, first_row
from parcelhouse.operators.joins import (
    having_match,
    lacking_match,
    union_by_name,
    key_range_filter,
)
from parcelhouse.operators.upsert import upsert
from parcelhouse.plans.deliveries import is_delivery_scan, is_exception_scan
from parcelhouse.sources import layouts, schemas
from parcelhouse.sources.landing import EVENT_FEED
from parcelhouse.sources.scratch import cached, workspace
from parcelhouse.sources.tables import Layout, CommitMarkers, Table
from parcelhouse.streaming.messages import (
    dead_letters,
    parse_messages,
    select_valid_events,
)

_MESSAGE_FIELDS = {"message_id": "bigint", "publish_time": "timestamp"}


class TableSink(ABC):
    """Base class for sinks that maintain the table at `path`, with a sibling checkpoint directory."""

    LAYOUT: Layout

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, self.LAYOUT)
        self.progress_dir = f"{self.table.path}_progress"

    @abstractmethod
    def __call__(self, batch_df: DataFrame, markers: CommitMarkers, /) -> None:
        """Write one micro-batch."""

    def read(self) -> DataFrame:
        return self.table.read()


class DeadLetters(TableSink):
    """Appends every invalid message, unchanged, with its rejection reason."""

    LAYOUT = Layout(
        "publish_date",
        "to_date(publish_time)",
        columns=schemas.TRACKING_MESSAGES | {"reason": "string"},
    )

    def __call__(self, messages: DataFrame, markers: CommitMarkers) -> None:
        self.table.append(dead_letters(parse_messages(messages)), markers)


class StreamTable(TableSink):
    """Appends valid messages as event rows, including redeliveries. Invalid ones go to a dead-letter table."""

    LAYOUT = Layout(
        "event_date",
        cluster_by=("package_id",),
        columns=_MESSAGE_FIELDS | schemas.EVENT_FIELDS | {"event_date": "date"},
    )

    def __init__(
        self, spark: SparkSession, path: str, dead_letter_path: str | None = None
    ):
        super().__init__(spark, path)
        self.dead_letters = DeadLetters(
            spark, dead_letter_path or f"{self.table.path}_dead_letters"
        ).table

    def __call__(self, messages: DataFrame, markers: CommitMarkers) -> None:
        with cached(parse_messages(messages)) as parsed_df:
            self._add(
                self.table,
                select_valid_events(parsed_df).withColumn(
                    "event_date", F.to_date("event_timestamp")
                ),
                markers,
            )
            self._add(self.dead_letters, dead_letters(parsed_df), markers)

    def _add(self, table: Table, df: DataFrame, markers: CommitMarkers) -> None:
        table.append(df, markers)


class DistinctMessages(StreamTable):
    """Writes the stream and dead-letter tables deduplicated by message ID, however late a message or redelivery is.

    A redelivery keeps the original publish time, so only the batch's own partitions can contain duplicates.
    """

    LAYOUT = Layout(
        "publish_date",
        "to_date(publish_time)",
        ("message_id",),
        StreamTable.LAYOUT.columns,
    )

    def _add(self, table: Table, df: DataFrame, markers: CommitMarkers) -> None:
        base = table.version()
        if base.folders:
            existing_df = table.read(table.days_of(df), base).filter(
                key_range_filter(df, "message_id")
            )
            df = lacking_match(df, existing_df, "message_id")
        table.replace_days(df.distinct(), (), markers, base)


class MainEvents(TableSink):
    """Upserts into the main event table by event ID, using each message's publish time as its load time."""

    LAYOUT = layouts.RAW_EVENTS

    def __call__(self, messages: DataFrame, markers: CommitMarkers) -> None:
        events = select_valid_events(parse_messages(messages)).withColumnRenamed(
            "publish_time", schemas.LOADED_AT
        )
        upsert(
            self.table,
            events.select(*schemas.TRACKING_EVENTS),
            "event_id",
            markers,
            resolve=current_rows,
        )


class DeduplicatedFeed(TableSink):
    """Deduplicates events by event ID, keeping the earliest published message."""

    LAYOUT = Layout(
        "publish_date",
        "to_date(publish_time)",
        ("event_id",),
        schemas.EVENT_FIELDS | _MESSAGE_FIELDS,
    )

    def __call__(self, messages: DataFrame, markers: CommitMarkers) -> None:
        keep_first_published = partial(
            first_row, keys=["event_id"], order=["publish_time", "message_id"]
        )
        upsert(
            self.table,
            select_valid_events(parse_messages(messages)),
            "event_id",
            markers,
            resolve=keep_first_published,
        )


class PackageStatus(TableSink):
    """Maintains each package's latest scan, first event time, delivery time and last publish time."""

    # Field order matters: it is the sort key that selects the latest scan.
    LATEST_SCAN = {
        "event_timestamp": "timestamp",
        "event_id": "string",
        "message_id": "bigint",
        "event_type": "string",
        "location_id": "string",
    }
    TIMES = {"first_event_at": F.min, "delivered_at": F.max, "last_published_at": F.max}
    LAYOUT = Layout(
        "last_published_date",
        "to_date(last_published_at)",
        ("package_id",),
        {"package_id": "string"} | LATEST_SCAN | dict.fromkeys(TIMES, "timestamp"),
    )

    def __call__(self, messages: DataFrame, markers: CommitMarkers) -> None:
        statuses = _parse_and_clean_events(messages).select(
            "package_id",
            *self.LATEST_SCAN,
            F.col("event_timestamp").alias("first_event_at"),
            F.when(is_delivery_scan(), F.col("event_timestamp")).alias("delivered_at"),
            F.col("publish_time").alias("last_published_at"),
        )
        upsert(self.table, statuses, "package_id", markers, resolve=self._combine)

    def read(self) -> DataFrame:
        scan_columns = ("event_id", "event_type", "event_timestamp", "location_id")
        return self.table.read().select("package_id", *scan_columns, *self.TIMES)

    def _combine(self, statuses: DataFrame) -> DataFrame:
        aggregated_df = statuses.groupBy("package_id").agg(
            F.max(F.struct(*self.LATEST_SCAN)).alias("latest"),
            *(agg_func(name).alias(name) for name, agg_func in self.TIMES.items()),
        )
        return aggregated_df.select("package_id", "latest.*", *self.TIMES)


class HourlyCounts(TableSink):
    """Maintains exact distinct counts of scans, deliveries and exceptions per location and clock hour.

    The `cell` column is the composite key of hour and location. The `<path>_seen` state table records the
    events for each key, and is used to recompute the counts for the keys in each batch.
    """

    CELL = {"cell": "string", "location_id": "string", "hour_start": "timestamp"}
    COUNTS = {"scans": "bigint", "deliveries": "bigint", "exceptions": "bigint"}
    LAYOUT = Layout("day", "to_date(hour_start)", ("cell",), CELL | COUNTS)
    SEEN_LAYOUT = replace(
        LAYOUT,
        columns=CELL
        | {"event_id": "string", "delivery": "boolean", "exception": "boolean"},
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.seen = Table(spark, f"{self.table.path}_seen", self.SEEN_LAYOUT)

    def __call__(self, messages: DataFrame, markers: CommitMarkers) -> None:
        hour_start = F.date_trunc("hour", "event_timestamp")
        batch_events = _parse_and_clean_events(messages).select(
            F.concat_ws(" ", hour_start.cast("string"), "location_id").alias("cell"),
            "location_id",
            hour_start.alias("hour_start"),
            "event_id",
            is_delivery_scan().alias("delivery"),
            is_exception_scan().alias("exception"),
        )
        with workspace(self.table.spark) as materialize:
            batch_events = materialize(batch_events.distinct())
            affected_partitions_df = self.seen.append(batch_events, markers).read(
                self.seen.days_of(batch_events)
            )
            counts = (
                having_match(affected_partitions_df, batch_events, "cell")
                .groupBy(*self.CELL, "event_id")
                .agg(
                    F.bool_or("delivery").alias("delivery"),
                    F.bool_or("exception").alias("exception"),
                )
                .groupBy(*self.CELL)
                .agg(
                    F.count("*").alias("scans"),
                    F.count_if("delivery").alias("deliveries"),
                    F.count_if("exception").alias("exceptions"),
                )
            )
            upsert(self.table, counts, "cell", markers)

    def read(self) -> DataFrame:
        return self.table.read().drop("cell")


class LandedEvents(TableSink):
    """Appends valid, typed rows from landed scan files with their file name and load time, and quarantines the rest.

    The load time is `run_time`, defaulting to the time at which the batch is written.
    """

    LAYOUT = replace(
        layouts.RAW_EVENTS, columns=schemas.TRACKING_EVENTS | {"file_name": "string"}
    )

    def __init__(
        self, spark: SparkSession, path: str, run_time: datetime | None = None
    ):
        super().__init__(spark, path)
        self.rejects = get_rejects_table(spark, path, EVENT_FEED)
        self.run_time = run_time

    def __call__(self, landed_df: DataFrame, markers: CommitMarkers) -> None:
        self.table.append(
            validate_and_quarantine(
                landed_df,
                EVENT_FEED,
                self.table.path,
                self.run_time or datetime.now(UTC),
                markers,
            ),
            markers,
        )

    def files(self) -> DataFrame:
        """Return each landed file's loaded and rejected row counts and the time range of its loaded events."""
        combined_df = union_by_name(
            [self.table.read(), self.rejects.read().select("file_name")]
        )
        return combined_df.groupBy("file_name").agg(
            F.count("event_timestamp").alias("loaded_rows"),
            F.count_if(F.isnull("event_timestamp")).alias("rejected_rows"),
            F.min("event_timestamp").alias("earliest_event"),
            F.max("event_timestamp").alias("latest_event"),
        )


def _parse_and_clean_events(messages: DataFrame) -> DataFrame:
    return select_valid_events(parse_messages(messages)).withColumn(
        "event_type", upper_code("event_type")
    )
