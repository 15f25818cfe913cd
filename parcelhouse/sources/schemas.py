"""Explicit schemas for all input tables, with columns in table order. Schemas are never inferred."""

from collections.abc import Mapping

Columns = Mapping[str, str]

LOADED_AT = "_loaded_at"

PACKAGE_FIELDS = {
    "package_id": "string",
    "tracking_number": "string",
    "sender_customer_id": "string",
    "recipient_customer_id": "string",
    "origin_location_id": "string",
    "destination_location_id": "string",
    "weight_lbs": "double",
    "length_in": "double",
    "width_in": "double",
    "height_in": "double",
    "volume_cubic_in": "double",
    "service_type": "string",
    "created_at": "timestamp",
    "estimated_delivery_date": "date",
    "actual_delivery_date": "date",
    "status": "string",
    "shipping_cost": "double",
    "declared_value": "double",
    "signature_required": "boolean",
    "is_fragile": "boolean",
    "is_hazardous": "boolean",
    "special_instructions": "string",
}
PACKAGES = PACKAGE_FIELDS | {LOADED_AT: "timestamp"}

EVENT_FIELDS = {
    "event_id": "string",
    "package_id": "string",
    "location_id": "string",
    "event_type": "string",
    "event_timestamp": "timestamp",
    "driver_id": "string",
    "vehicle_id": "string",
    "notes": "string",
    "latitude": "double",
    "longitude": "double",
}
TRACKING_EVENTS = EVENT_FIELDS | {LOADED_AT: "timestamp"}

# Landed rows and messages are rejected if any required field is missing.
REQUIRED_PACKAGE_FIELDS = (
    "package_id",
    "tracking_number",
    "sender_customer_id",
    "recipient_customer_id",
    "origin_location_id",
    "destination_location_id",
    "weight_lbs",
    "service_type",
    "created_at",
    "estimated_delivery_date",
    "status",
)
REQUIRED_EVENT_FIELDS = ("event_id", "package_id", "event_type", "event_timestamp")

CUSTOMERS = {
    "customer_id": "string",
    "customer_type": "string",
    "name": "string",
    "email": "string",
    "phone": "string",
    "address_street": "string",
    "address_city": "string",
    "address_state": "string",
    "address_zip_code": "string",
    "address_country": "string",
    "created_at": "timestamp",
    "tier": "string",
    "is_active": "boolean",
    LOADED_AT: "timestamp",
}

LOCATIONS = {
    "location_id": "string",
    "location_type": "string",
    "name": "string",
    "address": "string",
    "city": "string",
    "state": "string",
    "zip_code": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
    "timezone": "string",
    "region": "string",
    "is_active": "boolean",
    LOADED_AT: "timestamp",
}

DRIVERS = {
    "driver_id": "string",
    "first_name": "string",
    "last_name": "string",
    "license_number": "string",
    "license_state": "string",
    "hire_date": "date",
    "home_facility_id": "string",
    "status": "string",
    "phone": "string",
    "email": "string",
    "years_experience": "bigint",
    "certifications": "string",
    LOADED_AT: "timestamp",
}

VEHICLES = {
    "vehicle_id": "string",
    "vehicle_type": "string",
    "make": "string",
    "model": "string",
    "year": "bigint",
    "capacity_lbs": "double",
    "capacity_cubic_ft": "double",
    "assigned_facility_id": "string",
    "license_plate": "string",
    "vin": "string",
    "fuel_type": "string",
    "status": "string",
    "last_maintenance_date": "date",
    "mileage": "bigint",
    LOADED_AT: "timestamp",
}

TRACKING_MESSAGES = {
    "message_id": "bigint",
    "publish_time": "timestamp",
    "payload": "string",
}

WEATHER_PAYLOADS = {
    "location_id": "string",
    "request_date": "date",
    "fetched_at": "timestamp",
    "http_status": "bigint",
    "body": "string",
}

WEATHER = {
    "location_id": "string",
    "date": "date",
    "condition": "string",
    "temperature_f": "double",
    "humidity_pct": "bigint",
    "wind_speed_mph": "double",
    "precipitation_in": "double",
    "visibility_miles": "double",
    "delay_probability": "double",
    "expected_delay_hours": "double",
    LOADED_AT: "timestamp",
}

LANE_RATES = {
    "rate_id": "bigint",
    "from_location_id": "string",
    "to_location_id": "string",
    "vehicle_type": "string",
    "cents_per_lb": "bigint",
    "minutes": "bigint",
}

HUB_LIMITS = {"location_id": "string", "max_daily_lbs": "double"}

STATE_CODES = {
    "state_code": "string",
    "state_name": "string",
    "region": "string",
    "timezone": "string",
}

STATUS_CODES = {
    "status_code": "string",
    "status_name": "string",
    "status_category": "string",
    "is_terminal": "boolean",
    "display_order": "bigint",
}

RAW_TABLES = {
    "packages": PACKAGES,
    "tracking_events": TRACKING_EVENTS,
    "customers": CUSTOMERS,
    "locations": LOCATIONS,
    "drivers": DRIVERS,
    "vehicles": VEHICLES,
    "weather_payloads": WEATHER_PAYLOADS,
    "weather": WEATHER,
    "lane_rates": LANE_RATES,
    "hub_limits": HUB_LIMITS,
    "state_codes": STATE_CODES,
    "status_codes": STATUS_CODES,
}


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
