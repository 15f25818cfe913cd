"""Carrier reference codes, in normalized form, and business constants."""

SERVICE_TYPES = ("GROUND", "EXPRESS", "NEXT_DAY", "FREIGHT")
PACKAGE_STATUSES = (
    "delivered",
    "in_transit",
    "out_for_delivery",
    "exception",
    "returned",
    "lost",
)
CLOSED_STATUSES = ("delivered", "returned", "lost")

CUSTOMER_TYPES = ("business", "residential")
CUSTOMER_TIERS = ("bronze", "silver", "gold", "platinum")

FACILITY_TYPES = ("hub", "distribution_center")
LOCATION_TYPES = (
    *FACILITY_TYPES,
    "pickup_point",
    "customer_address",
    "airport",
    "ground_hub",
)

DRIVER_STATUSES = ("active", "inactive", "on_leave")
VEHICLE_STATUSES = ("active", "maintenance", "retired")

# Event types for a delivery without exceptions, in chronological order.
DELIVERY_STEPS = (
    "ORDER_PLACED",
    "LABEL_CREATED",
    "PICKED_UP",
    "ARRIVED_AT_ORIGIN_HUB",
    "DEPARTED_ORIGIN_HUB",
    "IN_TRANSIT",
    "ARRIVED_AT_DESTINATION_HUB",
    "OUT_FOR_DELIVERY",
    "DELIVERED",
)
TROUBLE_EVENTS = (
    "WEATHER_DELAY",
    "ADDRESS_ISSUE",
    "RECIPIENT_UNAVAILABLE",
    "CUSTOMS_HOLD",
    "MECHANICAL_ISSUE",
    "REROUTED",
)
RETURN_EVENTS = ("RETURN_INITIATED", "RETURNED_TO_SENDER")
EVENT_TYPES = (*DELIVERY_STEPS, *TROUBLE_EVENTS, *RETURN_EVENTS)

# Composite key that identifies a route.
ROUTE_KEYS = ("origin_region", "destination_region", "service_type")

# Defaults for routes with no history.
DEFAULT_TRANSIT_HOURS = 48.0
DEFAULT_TRANSIT_STD_HOURS = 12.0
DEFAULT_ON_TIME_RATE = 0.85

# Transit times that are negative or above this limit are caused by scanner clock skew.
MAX_PLAUSIBLE_TRANSIT_HOURS = 720

# Packages above this weight are handled more slowly.
HEAVY_PACKAGE_LBS = 50

# Values above these limits are treated as data errors.
MAX_WEIGHT_LBS = 10_000
MAX_SHIPPING_COST = 100_000
