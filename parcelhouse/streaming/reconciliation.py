"""Reconcile streamed scan events against batch-loaded ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.measures import case_when
from parcelhouse.operators.current import current_rows, last_row
from parcelhouse.sources.schemas import EVENT_FIELDS, LOADED_AT
from parcelhouse.streaming.messages import parse_messages, select_valid_events

_COMPARED_COLUMNS = [name for name in EVENT_FIELDS if name != "event_id"]


def reconcile(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row with a `finding` for each event whose latest valid message and current raw row disagree.

    An event is 'stream_only' if it was never loaded, and 'different' if values mismatch (see `differing_columns`).
    It is 'load_only' if it was never streamed despite being loaded at or after the first publish time. Both
    sides are deduplicated on the join key, so the join reuses their partitioning.
    """
    streamed_df = last_row(
        select_valid_events(parse_messages(messages)),
        ["event_id"],
        ["publish_time", "message_id"],
    )
    joined_df = streamed_df.alias("streamed").join(
        current_rows(events).alias("loaded"), "event_id", "full"
    )

    mismatches = (
        F.when(~F.col(f"streamed.{name}").eqNullSafe(F.col(f"loaded.{name}")), name)
        for name in _COMPARED_COLUMNS
    )
    differing_columns = F.concat_ws(",", *mismatches)
    first_publish_time = messages.agg(F.min("publish_time")).scalar()
    finding = case_when(
        [
            (F.col(LOADED_AT).isNull(), "stream_only"),
            (
                F.col("publish_time").isNull(),
                F.when(F.col(LOADED_AT) >= first_publish_time, "load_only"),
            ),
            (differing_columns != "", "different"),
        ]
    )
    findings = joined_df.withColumn("finding", finding).filter(
        F.col("finding").isNotNull()
    )
    return findings.select(
        "event_id",
        F.coalesce("loaded.package_id", "streamed.package_id").alias("package_id"),
        "finding",
        F.when(F.col("finding") == "different", differing_columns).alias(
            "differing_columns"
        ),
        "publish_time",
        LOADED_AT,
    )
