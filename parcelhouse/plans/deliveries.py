"""Packages enriched with origin and destination attributes and aggregated tracking scans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.codes import MAX_PLAUSIBLE_TRANSIT_HOURS
from parcelhouse.functions.measures import case_when, or_zero
from parcelhouse.functions.times import days_between, whole_hours
from parcelhouse.operators.joins import select_with_prefix, look_up
from parcelhouse.plans.staging import SCAN_ORDER

ENRICHED_COLUMNS = """
    package_id tracking_number sender_customer_id recipient_customer_id origin_location_id destination_location_id
    origin_city origin_state origin_region destination_city destination_state destination_region
    weight_lbs volume_cubic_in service_type status is_on_time
    created_at created_date estimated_delivery_date actual_delivery_date transit_days
    shipping_cost declared_value signature_required is_fragile is_hazardous
    total_tracking_events exception_count first_event_at last_event_at
    delivered_at delivery_driver_id delivery_vehicle_id days_late actual_transit_hours route_type
""".split()


def is_delivery_scan() -> Column:
    return F.col("event_type") == "DELIVERED"


def is_exception_scan() -> Column:
    """Check whether the event type contains EXCEPTION or DELAY.

    Unlisted event types can match, and of the listed problem types only a delay does.
    """
    return F.col("event_type").contains("EXCEPTION") | F.col("event_type").contains(
        "DELAY"
    )


def is_plausible_delivery() -> Column:
    """Check whether a package has a delivery scan and a transit time within the plausible range."""
    return F.col("delivered_at").isNotNull() & F.col("actual_transit_hours").between(
        0, MAX_PLAUSIBLE_TRANSIT_HOURS
    )


def route_type() -> Column:
    """Classify a route as local (same region), else intrastate (same state), else interstate. Nulls never match."""
    same_region = F.col("origin_region") == F.col("destination_region")
    same_state = F.col("origin_state") == F.col("destination_state")
    return case_when([(same_region, "local"), (same_state, "intrastate")], "interstate")


def with_endpoints(
    packages: DataFrame, locations: DataFrame, *attributes: str
) -> DataFrame:
    """Add location attributes as `origin_<attribute>` and `destination_<attribute>`; null if unknown."""
    for role in ("origin", "destination"):
        packages = look_up(
            packages,
            select_with_prefix(locations, role, "location_id", *attributes),
            f"{role}_location_id",
        )
    return packages


def with_scan_summary(
    packages: DataFrame, scans: DataFrame, *delivery_columns: str
) -> DataFrame:
    """Add scan counts and timestamps, transit hours, and `delivery_<column>` from the latest delivery scan.

    A single aggregation reduces the scans to one row per package before the join, so heavily scanned
    packages do not cause join skew.
    """
    event_time = F.col("event_timestamp")
    latest_delivery = F.max(
        F.when(is_delivery_scan(), F.struct(*SCAN_ORDER, *delivery_columns))
    )
    summary = scans.groupBy("package_id").agg(
        F.count("*").alias("total_tracking_events"),
        F.count_if(is_exception_scan()).alias("exception_count"),
        F.min(event_time).alias("first_event_at"),
        F.max(event_time).alias("last_event_at"),
        F.max(F.when(is_delivery_scan(), event_time)).alias("delivered_at"),
        *(latest_delivery[name].alias(f"delivery_{name}") for name in delivery_columns),
    )
    return packages.join(summary, "package_id", "left").withColumns(
        {
            "total_tracking_events": or_zero("total_tracking_events"),
            "exception_count": or_zero("exception_count"),
            "actual_transit_hours": whole_hours(
                "created_at", F.coalesce("delivered_at", "last_event_at")
            ),
        }
    )


def enrich_deliveries(
    packages: DataFrame, scans: DataFrame, locations: DataFrame, *attributes: str
) -> DataFrame:
    """Enrich each staged package with its endpoints, scan summary, delivery scan, days late and route type.

    `attributes` are additional location columns to fetch for the origin and destination in the same joins.
    """
    # Scans are joined first, while packages are still partitioned by id from their deduplication.
    deliveries = with_scan_summary(packages, scans, "driver_id", "vehicle_id")
    deliveries = with_endpoints(
        deliveries, locations, "city", "state", "region", *attributes
    )
    days_late = days_between("estimated_delivery_date", "actual_delivery_date")
    return deliveries.withColumns({"days_late": days_late, "route_type": route_type()})
