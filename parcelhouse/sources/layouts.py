"""Partitioning and clustering for each stored table, based on the columns that queries filter on."""

from parcelhouse.sources import schemas
from parcelhouse.sources.tables import Layout

# The largest tables are mostly IDs and hexadecimal keys, which compress poorly with the default codec.
_HIGH_COMPRESSION_CODEC = "zstd"

RAW_PACKAGES = Layout(
    "created_date",
    "to_date(created_at)",
    ("status", "service_type"),
    schemas.PACKAGES,
    _HIGH_COMPRESSION_CODEC,
)
RAW_EVENTS = Layout(
    "event_date",
    "to_date(event_timestamp)",
    ("event_type", "package_id"),
    schemas.TRACKING_EVENTS,
    _HIGH_COMPRESSION_CODEC,
)
RAW_WEATHER = Layout("date", cluster_by=("location_id",), columns=schemas.WEATHER)
REJECTED_WEATHER = Layout(
    "load_date",
    "to_date(_loaded_at)",
    columns=schemas.WEATHER_PAYLOADS
    | {"problem": "string", schemas.LOADED_AT: "timestamp"},
)

# Accounts span many years with few opened per day, so partition by month to avoid tiny partitions.
DIM_CUSTOMERS = Layout(
    "valid_from_month", "trunc(valid_from, 'month')", ("valid_from",)
)

STAGED_EVENTS = Layout(compression=_HIGH_COMPRESSION_CODEC)

FACT_DELIVERIES = Layout(
    "created_date",
    cluster_by=("service_type", "origin_state", "destination_state"),
    compression=_HIGH_COMPRESSION_CODEC,
)
FACT_TRACKING_EVENTS = Layout(
    "event_date",
    cluster_by=("event_type", "package_id"),
    compression=_HIGH_COMPRESSION_CODEC,
)
DELIVERY_PREDICTIONS = Layout("created_date", cluster_by=("package_id",))
