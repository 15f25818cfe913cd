"""Tests that streaming output is independent of input order, batching and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from parcelhouse.operators.current import current_rows
from parcelhouse.sources.raw import SNAPSHOT_TIME, RawTables
from parcelhouse.streaming import sinks
from parcelhouse.streaming.messages import read_messages
from parcelhouse.streaming.runner import drain, landed_event_stream, start_stream
from tests import awkward
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    index_by_key,
    write_input_table,
    message,
    make_scan_event,
    stopping_before,
)

SINKS = {
    "stream_ingest_tracking_events": sinks.StreamTable,
    "stream_distinct_messages": sinks.DistinctMessages,
    "stream_dead_letters": sinks.DeadLetters,
    "stream_merge_to_main": sinks.MainEvents,
    "stream_dedup_events": sinks.DeduplicatedFeed,
    "stream_package_status": sinks.PackageStatus,
    "stream_hourly_scan_counts": sinks.HourlyCounts,
}


@pytest.mark.parametrize("name", SINKS)
def test_output_is_independent_of_order_batching_and_restarts(
    spark, odd, tmp_path, name
):
    sink = SINKS[name](spark, f"{tmp_path}/table")
    if name == "stream_merge_to_main":
        sink.table.replace(current_rows(RawTables(spark, odd.path)["tracking_events"]))
    # Each of the four files contains a different message for the same event, plus some dead-letter messages.
    batches = [awkward.TRACKING_MESSAGES[start::4] for start in range(4)]
    random.Random(name).shuffle(batches)

    def ingest_batches(*indices: int) -> None:
        for i in indices:
            write_input_table(
                tmp_path / "topic" / f"{i}.parquet", "tracking_messages", batches[i]
            )
        drain(
            read_messages(spark, f"{tmp_path}/topic", files_per_batch=1),
            sink,
            sink.progress_dir,
        )

    ingest_batches(0)
    with stopping_before("table"):
        ingest_batches(1)
    ingest_batches(2, 3)
    assert_same_rows(sink.read(), odd.expected(name))


def test_retry_completes_partially_written_batch_without_duplicates(
    spark, odd, tmp_path
):
    sink = sinks.StreamTable(
        spark, f"{tmp_path}/events", dead_letter_path=f"{tmp_path}/letters"
    )
    messages = read_messages(spark, f"{odd.path}/tracking_messages.parquet")
    with stopping_before("letters"):
        drain(messages, sink, sink.progress_dir)
    assert sink.table.exists()
    drain(messages, sink, sink.progress_dir)
    assert_same_rows(sink.read(), odd.expected("stream_ingest_tracking_events"))
    assert_same_rows(sink.dead_letters.read(), odd.expected("stream_dead_letters"))


def test_two_streams_can_write_to_same_table(spark, odd, tmp_path):
    sink = sinks.DeadLetters(spark, f"{tmp_path}/letters")
    messages = read_messages(spark, f"{odd.path}/tracking_messages.parquet")
    drain(messages, sink, f"{tmp_path}/one")
    streaming_query = start_stream(
        messages, sink, f"{tmp_path}/other", interval="100 milliseconds"
    )
    streaming_query.processAllAvailable()
    streaming_query.stop()
    assert_same_rows(sink.read(), odd.expected("stream_dead_letters") * 2)


def test_deduplicates_redeliveries_across_restarts_despite_clock_skew(spark, tmp_path):
    sink = sinks.DistinctMessages(spark, f"{tmp_path}/events")
    future_message = message(
        1,
        "2024-12-30T00:00:00",
        make_scan_event("future", "P", "in_transit", "2031-01-01T00:00:00"),
    )
    past_message = message(
        2,
        "2024-12-30T23:00:00",
        make_scan_event("past", "P", "in_transit", "2018-01-01T00:00:00"),
    )
    for i, messages in enumerate(
        [
            [future_message, future_message],
            [past_message],
            [future_message, past_message],
        ]
    ):
        write_input_table(
            tmp_path / "topic" / f"{i}.parquet", "tracking_messages", messages
        )
        drain(read_messages(spark, f"{tmp_path}/topic"), sink, sink.progress_dir)
    assert set(index_by_key(sink.read(), "event_id")) == {"future", "past"}


@pytest.mark.parametrize("order", ["old new old", "new old new"])
def test_retains_messages_published_weeks_apart_in_any_arrival_order(
    spark, tmp_path, order
):
    sink = sinks.DistinctMessages(spark, f"{tmp_path}/events")
    publish_dates = {"old": "2024-11-01", "new": "2024-12-30"}
    for i, label in enumerate(order.split()):
        timestamp = f"{publish_dates[label]}T00:00:00"
        first_id = 10 * (label == "new")
        messages = [
            message(
                first_id,
                timestamp,
                make_scan_event(label, "P", "in_transit", timestamp),
            ),
            message(first_id + 1, timestamp, label),
        ]
        write_input_table(
            tmp_path / "topic" / f"{i}.parquet", "tracking_messages", messages
        )
        drain(read_messages(spark, f"{tmp_path}/topic"), sink, sink.progress_dir)
    assert (
        set(index_by_key(sink.read(), "event_id"))
        == set(index_by_key(sink.dead_letters.read(), "payload"))
        == {"old", "new"}
    )


def test_stateful_stream_recovers_from_failure_after_batch_write(spark, tmp_path):
    sink = sinks.DistinctMessages(spark, f"{tmp_path}/events")
    first_message, second_message = (
        message(
            n,
            "2024-12-30T00:00:00",
            make_scan_event(f"E{n}", "P", "x", "2024-12-30T00:00:00"),
        )
        for n in (1, 2)
    )

    def write_then_fail(batch_df, writer_offsets) -> None:
        sink(batch_df, writer_offsets)
        raise SimulatedJobFailure("killed after storing")

    write_input_table(
        tmp_path / "topic" / "1.parquet", "tracking_messages", [first_message]
    )
    messages = read_messages(spark, f"{tmp_path}/topic")
    with pytest.raises(StreamingQueryException, match="killed after storing"):
        drain(messages, write_then_fail, sink.progress_dir)
    write_input_table(
        tmp_path / "topic" / "2.parquet",
        "tracking_messages",
        [first_message, second_message],
    )
    drain(messages, sink, sink.progress_dir)
    assert set(index_by_key(sink.read(), "event_id")) == {"E1", "E2"}


def test_landed_files_are_loaded_exactly_once(spark, tmp_path):
    sink = sinks.LandedEvents(spark, f"{tmp_path}/tracking_events", SNAPSHOT_TIME)

    def run_stream() -> None:
        drain(
            landed_event_stream(spark, f"{tmp_path}/landing"), sink, sink.progress_dir
        )

    write_input_table(
        tmp_path / "landing" / "first.parquet", "event_drops", awkward.EVENT_DROPS[::2]
    )
    with stopping_before("tracking_events"):
        run_stream()
    write_input_table(
        tmp_path / "landing" / "second.parquet",
        "event_drops",
        awkward.EVENT_DROPS[1::2],
    )
    run_stream()
    version = sink.table.version()
    run_stream()
    assert sink.table.version() == version
    counts = sorted(
        sink.files().select("file_name", "loaded_rows", "rejected_rows").collect()
    )
    assert counts == [("a", 2, 0), ("all-bad", 0, 2), ("b", 2, 0)]
    assert RawTables(spark, str(tmp_path))["tracking_events"].count() == 4
