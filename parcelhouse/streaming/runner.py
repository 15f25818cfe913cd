"""Read file streams and write their micro-batches to tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelhouse.session import configure
from parcelhouse.sources.landing import EVENT_FEED, with_file_name
from parcelhouse.sources.schemas import Columns, to_ddl
from parcelhouse.sources.tables import CommitMarkers

# Writes one micro-batch. It must commit the markers to every table that it modifies.
Sink = Callable[[DataFrame, CommitMarkers], None]


def read_file_stream(
    spark: SparkSession,
    source: str,
    columns: Columns,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream. `source` may be a directory or a single file."""
    reader = configure(spark).readStream.schema(to_ddl(columns))
    # By default Spark ignores files a week older than the newest, which would drop late-arriving files.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark treats a plain path as a directory, but a glob can match either a file or a directory.
    parent, separator, name = source.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def landed_event_stream(
    spark: SparkSession, landing: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read landed scan files as a stream of unvalidated rows."""
    return with_file_name(
        read_file_stream(spark, landing, EVENT_FEED.landed_columns, files_per_batch)
    )


def start_stream(
    stream: DataFrame, sink: Sink, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start writing to the sink, triggering every `interval` (e.g. '1 minute') or with `availableNow` if omitted.

    Spark replays an interrupted micro-batch on restart. The commit markers identify the batch, so tables
    that already committed it skip it and the others apply it.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint: it survives restarts and changes with a new checkpoint directory.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        sink(batch_df, {f"stream {query_id}": batch_id})

    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def drain(stream: DataFrame, sink: Sink, checkpoint_dir: str) -> None:
    """Write all input not yet processed under this checkpoint to the sink, then stop."""
    start_stream(stream, sink, checkpoint_dir).awaitTermination()
