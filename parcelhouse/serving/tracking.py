"""Package tracking queries. Both accept either current scans or the tracking events fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.operators.current import last_row
from parcelhouse.operators.joins import look_up, select_and_rename
from parcelhouse.operators.ordering import SlicedOrder
from parcelhouse.plans.staging import SCAN_ORDER, scan_order

_SCAN_COLUMNS = "event_id package_id event_type event_timestamp location_id driver_id notes latitude longitude".split()
_DETAIL_COLUMNS = """
    event_type event_timestamp location_id location_city location_state driver_id notes latitude longitude
""".split()


def scan_history(
    scans: DataFrame,
    locations: DataFrame,
    package_id: str | None = None,
    order: SlicedOrder | None = None,
) -> DataFrame:
    """Return scans with their sequence number, city and state, optionally filtered to one package.

    Pass `order` when `scans` is expensive to compute and the ordering can be planned from the raw table instead.
    """
    scans = scans.selectExpr(*_SCAN_COLUMNS)
    if package_id is not None:
        scans = scans.filter(F.col("package_id") == package_id)
    numbered = (order or scan_order(scans)).with_position(
        scans, "position", size="total_events"
    )
    return _with_location(numbered, locations).select(
        "event_id", "package_id", "position", "total_events", *_DETAIL_COLUMNS
    )


def latest_scans(
    scans: DataFrame, locations: DataFrame, package_id: str | None = None
) -> DataFrame:
    """Return each package's latest scan with its city and state, optionally filtered to one package."""
    scans = scans.selectExpr(*_SCAN_COLUMNS)
    if package_id is not None:
        scans = scans.filter(F.col("package_id") == package_id)
    latest = last_row(scans, ["package_id"], SCAN_ORDER)
    return _with_location(latest, locations).select(
        "package_id", "event_id", *_DETAIL_COLUMNS
    )


def _with_location(scans: DataFrame, locations: DataFrame) -> DataFrame:
    lookup_df = select_and_rename(
        locations,
        {
            "location_id": "location_id",
            "city": "location_city",
            "state": "location_state",
        },
    )
    return look_up(scans, lookup_df, "location_id")
