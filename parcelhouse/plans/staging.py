"""Staging models: deduplicate each raw table to the latest record per id and clean its columns.

`through` names the last raw column that a caller needs; later columns are pruned from the table scan and
the shuffle. The free-text columns come last and are by far the widest, so most callers skip them.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.measures import fill_null, or_zero
from parcelhouse.functions.text import extract_digits, lower_code, trimmed, upper_code
from parcelhouse.functions.times import date_literal, days_between, whole_hours
from parcelhouse.operators.current import current_rows
from parcelhouse.operators.ordering import SlicedOrder

# Sort keys for a package's tracking events.
SCAN_ORDER = ("event_timestamp", "event_id")

DEFAULT_COUNTRY = "US"

# Minimum parallelism for tracking events, even when only a few executors have started.
_MIN_TASKS = 8

CleaningRules = Mapping[str, Callable[[str], Column]]


def _default_false(column: str) -> Column:
    return fill_null(column, False)


def _default_true(column: str) -> Column:
    return fill_null(column, True)


def _clean_country(column: str) -> Column:
    return fill_null(upper_code(column), DEFAULT_COUNTRY)


def _fill_volume(column: str) -> Column:
    return or_zero(
        F.coalesce(column, F.col("length_in") * F.col("width_in") * F.col("height_in"))
    )


PACKAGE_RULES = {
    "weight_lbs": or_zero,
    "length_in": or_zero,
    "width_in": or_zero,
    "height_in": or_zero,
    "volume_cubic_in": _fill_volume,
    "service_type": upper_code,
    "status": lower_code,
    "shipping_cost": or_zero,
    "signature_required": _default_false,
    "is_fragile": _default_false,
    "is_hazardous": _default_false,
}
EVENT_RULES = {"event_type": upper_code}
CUSTOMER_RULES = {
    "customer_type": lower_code,
    "name": trimmed,
    "email": lower_code,
    "address_street": trimmed,
    "address_city": trimmed,
    "address_state": upper_code,
    "address_zip_code": trimmed,
    "address_country": _clean_country,
    "tier": lower_code,
    "is_active": _default_true,
}
LOCATION_RULES = {
    "location_type": lower_code,
    "name": trimmed,
    "address": trimmed,
    "city": trimmed,
    "state": upper_code,
    "zip_code": trimmed,
    "country": _clean_country,
    "region": lower_code,
    "is_active": _default_true,
}
FLEET_RULES = {"status": F.lower}

_PACKAGE_COLUMNS = """
    package_id tracking_number sender_customer_id recipient_customer_id origin_location_id destination_location_id
    weight_lbs length_in width_in height_in volume_cubic_in service_type status
    created_at created_date estimated_delivery_date actual_delivery_date is_on_time transit_days
    shipping_cost declared_value signature_required is_fragile is_hazardous special_instructions _loaded_at
""".split()
_EVENT_COLUMNS = """
    event_id package_id location_id driver_id vehicle_id event_type
    event_timestamp event_date event_hour hours_since_last_event latitude longitude notes _loaded_at
""".split()
_CUSTOMER_COLUMNS = """
    customer_id customer_type name email phone_normalized phone_original
    address_street address_city address_state address_zip_code address_country
    created_at created_date tier is_active _loaded_at
""".split()


def clean_current_rows(
    raw_df: DataFrame,
    rules: CleaningRules,
    through: str | None = None,
    sift: bool = False,
) -> DataFrame:
    """Return the latest record per id, with each column's cleaning rule evaluated against the raw values."""
    latest_df = current_rows(raw_df, through, sift)
    return latest_df.withColumns(
        {name: rules[name](name) for name in latest_df.columns if name in rules}
    )


def stage_packages(
    packages: DataFrame,
    as_of: datetime,
    through: str | None = None,
    rules: CleaningRules = PACKAGE_RULES,
    sift: bool = False,
) -> DataFrame:
    """Stage packages with defaults, the on-time flag and transit days (counted up to `as_of` if undelivered)."""
    staged_df = clean_current_rows(packages, rules, through, sift).withColumns(
        {
            "created_date": F.to_date("created_at"),
            "is_on_time": F.col("actual_delivery_date")
            <= F.col("estimated_delivery_date"),
            "transit_days": days_between(
                "created_at", F.coalesce("actual_delivery_date", date_literal(as_of))
            ),
        }
    )
    return staged_df.selectExpr(*sorted(staged_df.columns, key=_PACKAGE_COLUMNS.index))


def scan_order(events: DataFrame) -> SlicedOrder:
    """Plan the per-package event ordering, sliced to handle skew from packages with very many events."""
    return SlicedOrder.plan(events, SCAN_ORDER, group="package_id")


def stage_tracking_events(events: DataFrame) -> DataFrame:
    """Stage tracking events with their date, hour and whole hours since the package's previous event.

    Nearly every event is shuffled only once, and each output partition covers one contiguous time range.
    """
    # Wider time ranges mean fewer packages cross a partition boundary.
    num_tasks = max(events.sparkSession.sparkContext.defaultParallelism, _MIN_TASKS)
    time_order = SlicedOrder.plan(events, SCAN_ORDER, tasks=num_tasks)
    staged_df = time_order.with_previous_time(
        clean_current_rows(events, EVENT_RULES, sift=True), "previous_at", "package_id"
    )
    return staged_df.withColumns(
        {
            "event_date": F.to_date("event_timestamp"),
            "event_hour": F.hour("event_timestamp").cast("bigint"),
            "hours_since_last_event": whole_hours("previous_at", "event_timestamp"),
        }
    ).selectExpr(*_EVENT_COLUMNS)


def stage_customers(customers: DataFrame) -> DataFrame:
    """Stage customers with normalised contact details and addresses."""
    derived_columns = {
        "phone_normalized": extract_digits("phone"),
        "phone_original": F.col("phone"),
        "created_date": F.to_date("created_at"),
    }
    return (
        clean_current_rows(customers, CUSTOMER_RULES)
        .withColumns(derived_columns)
        .selectExpr(*_CUSTOMER_COLUMNS)
    )


def stage_locations(locations: DataFrame) -> DataFrame:
    """Stage facilities and addresses, normalising codes and defaulting `is_active` to true."""
    return clean_current_rows(locations, LOCATION_RULES)


def stage_fleet(drivers_or_vehicles: DataFrame) -> DataFrame:
    """Stage drivers or vehicles. The status is lower-cased but not trimmed."""
    return clean_current_rows(drivers_or_vehicles, FLEET_RULES)
