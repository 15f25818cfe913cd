"""Read scan messages as a stream and split them into valid events and dead letters.

A message stream is any DataFrame with `message_id`, `publish_time` and a JSON `payload`, so a message
broker source can replace the file source by selecting these three columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.functions.json_values import prevent_inlining, parse_json_object
from parcelhouse.functions.measures import case_when, alias_columns
from parcelhouse.functions.times import iso_timestamp
from parcelhouse.sources.schemas import (
    EVENT_FIELDS,
    REQUIRED_EVENT_FIELDS,
    TRACKING_MESSAGES,
    to_ddl,
)
from parcelhouse.streaming.runner import read_file_stream

_EVENT_SCHEMA = to_ddl(EVENT_FIELDS | {"event_timestamp": "string"})
_REQUIRED_FIELDS_STRING_SCHEMA = to_ddl(dict.fromkeys(REQUIRED_EVENT_FIELDS, "string"))


def read_messages(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet message files at `source` as a stream."""
    return read_file_stream(spark, source, TRACKING_MESSAGES, files_per_batch)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse payloads into typed event fields and add a rejection `reason`, which is null for valid messages."""
    payload = F.col("payload")
    parse_failed = F.col("event").isNull()
    parsed_df = messages.withColumn(
        "event", prevent_inlining(parse_json_object(payload, _EVENT_SCHEMA))
    )
    # Reparse only the payloads that failed, without their coordinates, to classify the error.
    parsed_df = parsed_df.withColumn(
        "rest",
        prevent_inlining(
            F.when(
                parse_failed, parse_json_object(payload, _REQUIRED_FIELDS_STRING_SCHEMA)
            )
        ),
    )
    fields = {name: F.col(f"event.{name}") for name in EVENT_FIELDS}
    fields["event_timestamp"] = iso_timestamp(fields["event_timestamp"])
    required_values = [
        F.coalesce(f"event.{name}", f"rest.{name}") for name in REQUIRED_EVENT_FIELDS
    ]
    reason = case_when(
        [
            (parse_failed & F.col("rest").isNull(), "malformed"),
            *((value.isNull(), "missing_field") for value in required_values),
            (fields["event_timestamp"].isNull(), "bad_value"),
        ]
    )
    return parsed_df.select(
        *TRACKING_MESSAGES, *alias_columns(fields), reason.alias("reason")
    )


def select_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Return the message ID, publish time and event fields of each valid message."""
    return parsed_df.filter(F.col("reason").isNull()).drop("payload", "reason")


def dead_letters(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid messages, unchanged, with their rejection reason."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *TRACKING_MESSAGES, "reason"
    )
