"""Data quality check suites for the raw tables, staging models and warehouse."""

from parcelhouse import codes
from parcelhouse.quality.checks import (
    accepted_values,
    between,
    exists,
    key,
    not_null,
    relationships,
    row_count,
)

# These suites expect normalised codes. On raw tables they show how much cleaning is needed; on staged
# tables they show which violations remain after cleaning.
LOAD_EXPECTATIONS = {
    "packages": [
        row_count(1, 10_000_000),
        exists("package_id"),
        *key("package_id"),
        *not_null(
            "tracking_number",
            "sender_customer_id",
            "recipient_customer_id",
            "service_type",
        ),
        accepted_values("service_type", codes.SERVICE_TYPES),
        accepted_values(
            "status", (*codes.PACKAGE_STATUSES, "picked_up", "label_created")
        ),
        between("weight_lbs", 0, codes.MAX_WEIGHT_LBS),
        between("shipping_cost", 0, codes.MAX_SHIPPING_COST),
    ],
    "tracking_events": [
        row_count(1, 100_000_000),
        exists("event_id"),
        *key("event_id"),
        *not_null("package_id", "event_type", "event_timestamp"),
        accepted_values("event_type", codes.EVENT_TYPES),
    ],
}

# The id column of each raw table.
RAW_IDS = {
    "packages": "package_id",
    "tracking_events": "event_id",
    "customers": "customer_id",
    "locations": "location_id",
    "drivers": "driver_id",
    "vehicles": "vehicle_id",
}

SOURCE_TESTS = {f"raw_{table}": key(id_column) for table, id_column in RAW_IDS.items()}

_CUSTOMER_CODE_CHECKS = [
    accepted_values("customer_type", codes.CUSTOMER_TYPES),
    accepted_values("tier", codes.CUSTOMER_TIERS),
]

STAGING_TESTS = {
    "stg_packages": [
        *key("package_id"),
        *not_null("tracking_number", "sender_customer_id", "recipient_customer_id"),
        accepted_values("service_type", codes.SERVICE_TYPES),
        accepted_values("status", codes.PACKAGE_STATUSES),
        between("weight_lbs", 0, codes.MAX_WEIGHT_LBS),
    ],
    "stg_tracking_events": [
        *key("event_id"),
        *not_null("package_id", "event_type", "event_timestamp"),
    ],
    "stg_customers": [*key("customer_id"), *_CUSTOMER_CODE_CHECKS],
    "stg_locations": [
        *key("location_id"),
        accepted_values("location_type", codes.LOCATION_TYPES),
    ],
    "stg_drivers": [
        *key("driver_id"),
        accepted_values("status", codes.DRIVER_STATUSES),
    ],
    "stg_vehicles": [
        *key("vehicle_id"),
        accepted_values("status", codes.VEHICLE_STATUSES),
    ],
}

WAREHOUSE_TESTS = {
    "dim_customers": [
        *key("customer_key"),
        *not_null("customer_id"),
        *_CUSTOMER_CODE_CHECKS,
    ],
    "dim_locations": key("location_key", "location_id"),
    "dim_drivers": key("driver_key", "driver_id"),
    "dim_date": key("date_key", "full_date"),
    "fact_deliveries": [
        *key("package_id", "package_key"),
        relationships(
            "sender_customer_key", "dim_customers", "customer_key", severity="warn"
        ),
    ],
    "fact_tracking_events": [*key("event_key", sift=True), *not_null("package_id")],
    "ftr_delivery_predictions": key("package_id"),
    "ftr_customer_segments": key("customer_id"),
    "ftr_route_performance": key("route_key"),
}
