"""A small snapshot of edge-case rows. All data is synthetic, including the corrupted text."""

import json

from parcelhouse.codes import DELIVERY_STEPS
from tests.support import (
    customer,
    location,
    message,
    package,
    make_scan_event,
    make_weather_response,
)

NBSP = "\N{NO-BREAK SPACE}"
EARLY_LOAD_TIME = "2024-11-20T06:00:00"
LATE_LOAD_TIME = "2024-12-31T06:00:00"
HUB_ID = "LOC00000001"
EXAMPLE_PACKAGE_ID = "PKG000000000042"


def make_hourly_scans(
    package_id: str,
    event_types: list[str],
    day: str = "2024-12-10",
    **overrides: object,
) -> list[dict]:
    """Build one scan event per event type, an hour apart and starting at 11:00."""
    return [
        make_scan_event(
            f"{package_id}-{hour}",
            package_id,
            event_type.lower(),
            f"{day}T{hour}:00:00",
            **overrides,
        )
        for hour, event_type in enumerate(event_types, 11)
    ]


PACKAGES = [
    package(EXAMPLE_PACKAGE_ID, sender_customer_id="CUST00000001"),
    package(EXAMPLE_PACKAGE_ID, sender_customer_id="CUST00000001"),
    package(
        EXAMPLE_PACKAGE_ID,
        status="in_transit",
        created_at="2024-11-19T10:00:00",
        _loaded_at=EARLY_LOAD_TIME,
    ),
    package("tied", shipping_cost=None, special_instructions="z"),
    package("tied", shipping_cost=3.0, special_instructions=None),
    package("tied", shipping_cost=3.0, special_instructions=""),
    package(None),
    package(None, weight_lbs=None),
    package("", special_instructions="NULL"),
    package(
        "padded",
        service_type=f"\t Next_Day{NBSP}",
        status=" DELIVERED\n",
        special_instructions=' a,"b"\r\n\\ ',
    ),
    package(
        "no-volume",
        volume_cubic_in=None,
        actual_delivery_date="2024-12-15",
        weight_lbs=1.0,
    ),
    package(
        "no-side",
        volume_cubic_in=None,
        height_in=None,
        actual_delivery_date="2024-12-16",
        weight_lbs=20.0,
    ),
    package(
        "negative",
        weight_lbs=-1.0,
        shipping_cost=-0.01,
        service_type="same_day",
        status="unheard of",
    ),
    package("zero", weight_lbs=0.0, shipping_cost=0.0, service_type=""),
    package(
        "huge",
        weight_lbs=10_001.0,
        shipping_cost=100_001.0,
        service_type="freight",
        status="exception",
    ),
    package(
        "strangers",
        sender_customer_id=None,
        recipient_customer_id="nobody",
        origin_location_id="nowhere",
    ),
    package(
        "orphan",
        sender_customer_id="c1",
        recipient_customer_id="c1",
        destination_location_id="no-region",
    ),
    package(
        "same-state",
        destination_location_id="L3",
        status="returned",
        actual_delivery_date=None,
    ),
    package(
        "local",
        destination_location_id=HUB_ID,
        created_at="2023-12-10T10:00:00",
        _loaded_at=EARLY_LOAD_TIME,
    ),
    package(
        "before-calendar",
        created_at="2019-12-28T23:59:59.999999",
        sender_customer_id="C3",
        _loaded_at=EARLY_LOAD_TIME,
    ),
    package(
        "on-week-edge",
        created_at="2024-12-24T12:00:00",
        status="in_transit",
        actual_delivery_date=None,
    ),
    package(
        "off-week-edge",
        created_at="2024-12-24T11:59:59.999999",
        status="lost",
        actual_delivery_date=None,
    ),
    package(
        "weekend",
        created_at="2024-12-28T09:30:00",
        status="picked_up",
        weight_lbs=51.0,
        _loaded_at=LATE_LOAD_TIME,
    ),
    package("at-midnight", created_at="2024-12-11T00:10:00"),
    package(
        "holiday",
        created_at="2024-11-28T08:00:00",
        actual_delivery_date="2031-01-01",
        service_type="express",
    ),
]

TRACKING_EVENTS = [
    *make_hourly_scans(
        EXAMPLE_PACKAGE_ID, DELIVERY_STEPS, driver_id="D1", vehicle_id="V1"
    ),
    *make_hourly_scans(
        EXAMPLE_PACKAGE_ID,
        DELIVERY_STEPS[:2],
        day="2024-11-19",
        _loaded_at=EARLY_LOAD_TIME,
    ),
    *make_hourly_scans(
        "huge", [*DELIVERY_STEPS[:4], "WEATHER_DELAY"], location_id=HUB_ID
    ),
    *make_hourly_scans(
        "same-state",
        [*DELIVERY_STEPS[:5], "RETURN_INITIATED", "RETURNED_TO_SENDER"],
        day="2024-12-11",
    ),
    *make_hourly_scans(
        "weekend", [*reversed(DELIVERY_STEPS[:3])], day="2024-12-28", location_id=None
    ),
    make_scan_event(
        "same-time-a",
        "tied",
        " Delivered",
        "2024-12-12T09:59:59",
        driver_id="D1",
        location_id="L2",
    ),
    make_scan_event(
        "same-time-b",
        "tied",
        f"delivered{NBSP}",
        "2024-12-12T09:59:59",
        driver_id="D2",
        location_id=HUB_ID,
    ),
    make_scan_event(
        "after-delivery",
        "tied",
        "sort_exception",
        "2024-12-13T00:00:00",
        location_id="nowhere",
    ),
    make_scan_event(
        "moved", "local", "delivered", "2023-12-12T10:00:00", _loaded_at=EARLY_LOAD_TIME
    ),
    make_scan_event(
        "moved", "padded", "delivered", "2024-12-11T10:00:00", driver_id="stranger"
    ),
    make_scan_event(
        "disagrees",
        "zero",
        "in_transit",
        "2024-12-11T10:00:00",
        notes=None,
        latitude=9.0,
    ),
    make_scan_event(
        "disagrees", "zero", "in_transit", "2024-12-11T10:00:00", notes="", latitude=1.0
    ),
    make_scan_event("years-ahead", "negative", "delivered", "2031-04-01T00:00:00"),
    make_scan_event("years-behind", "no-side", "delivered", "2018-04-01T00:30:00"),
    make_scan_event("clock-behind", "at-midnight", "delivered", "2024-12-10T23:50:00"),
    make_scan_event(
        "left-early",
        "unknown",
        "departed_origin_hub",
        "2024-12-10T08:00:00",
        location_id=HUB_ID,
    ),
    make_scan_event(
        "arrived",
        "unknown",
        "arrived_at_origin_hub",
        "2024-12-10T09:00:00",
        location_id=HUB_ID,
    ),
    make_scan_event(
        "left-at-once",
        "unknown",
        "departed_origin_hub",
        "2024-12-10T09:00:00",
        location_id=HUB_ID,
    ),
    make_scan_event(
        "went-on", "unknown", "in_transit", "2024-12-10T09:00:59", location_id="L2"
    ),
    make_scan_event("no-route", "strangers", "picked_up", "2024-12-10T12:00:00"),
    make_scan_event(
        "blank-package",
        "",
        "picked_up",
        "2024-12-31T01:00:00",
        _loaded_at=LATE_LOAD_TIME,
    ),
]

CUSTOMERS = [
    customer("C1", tier=" Silver ", _loaded_at="2024-01-01T00:00:00"),
    customer("C1", tier="silver", is_active=None, _loaded_at="2024-02-01T00:00:00"),
    customer("C1", tier=None, _loaded_at="2024-03-01T00:00:00"),
    customer("C1", tier=None, _loaded_at="2024-04-01T00:00:00"),
    customer("C1", tier="silver", email=" One@Example.com", phone="(555) 010-0001"),
    customer(
        "C2",
        customer_type="RESIDENTIAL ",
        email="one@example.com",
        phone="555.010.0002",
        address_country=" ca",
    ),
    customer("C2", customer_type="RESIDENTIAL ", email=None),
    customer(
        "C3",
        email="no at sign",
        phone="5550100002",
        address_state="zz",
        created_at="2024-07-01T00:00:00",
    ),
    customer(
        "C4",
        email="no at sign",
        phone="000-000-0000",
        address_state=None,
        tier="diamond",
    ),
    customer(
        "C5", email="", phone="0000000000", name=f"{NBSP} ", customer_type="charity"
    ),
    customer("CUST00000001", email="zoë@example.com", phone="n/a", address_state=" bb"),
]

LOCATIONS = [
    location("L1", region="west", _loaded_at="2024-01-01T00:00:00"),
    location(
        "L1", region=" South", state="aa ", city=f"Testville{NBSP}", is_active=False
    ),
    location(
        "L2",
        region="west",
        state="BB",
        location_type="Distribution_Center",
        longitude=-120.0,
        is_active=None,
    ),
    location("L3", region="midwest", location_type="locker", latitude=None),
    location("no-region", region=None, state="ZZ", location_type="customer_address"),
    location(HUB_ID),
    location(HUB_ID),
]

DRIVERS = [
    {
        "driver_id": driver_id,
        "first_name": " Test",
        "last_name": "Person ",
        "status": status,
        "_loaded_at": loaded_at,
    }
    for driver_id, status, loaded_at in [
        ("D1", "inactive", EARLY_LOAD_TIME),
        ("D1", "active", LATE_LOAD_TIME),
        ("D2", "Active", LATE_LOAD_TIME),
        ("D3", "active ", LATE_LOAD_TIME),
        ("D4", None, LATE_LOAD_TIME),
    ]
]

VEHICLES = [
    {
        "vehicle_id": vehicle_id,
        "vehicle_type": "cargo_van",
        "assigned_facility_id": "L1",
        "_loaded_at": LATE_LOAD_TIME,
    }
    | fields
    for vehicle_id, fields in [
        ("V1", {"status": "ACTIVE", "capacity_lbs": 1400.0}),
        ("V1", {"status": "retired", "capacity_lbs": None}),
        ("V2", {"status": "sold"}),
    ]
]

PACKAGE_DROPS = [
    package("new", created_at="2024-12-10T23:30:00-05:00", file_name="a"),
    package("new", created_at="2024-12-10T23:30:00-05:00", file_name="b"),
    package(
        "local",
        created_at="2024-12-09T10:00:00.25Z",
        status="lost",
        actual_delivery_date=None,
        file_name="a",
    ),
    package("out-of-range", created_at="2024-12-16T00:00:00", file_name="clean"),
    package(None, weight_lbs=None, created_at="", file_name="a"),
    package(
        "bad-day",
        created_at="2024-02-30T08:00:00",
        estimated_delivery_date="2024-12-1",
        file_name="b",
    ),
    package(
        "bad-form",
        created_at="2024-12-10 08:00:00",
        actual_delivery_date="",
        file_name="b",
    ),
    package("bad-form", created_at="2024-12-10T08:00:00\n", file_name="b"),
]

EVENT_DROPS = [
    make_scan_event(
        "landed", "new", "delivered", "2024-12-31T01:00:00+01:30", file_name="a"
    ),
    make_scan_event(
        "today", EXAMPLE_PACKAGE_ID, "rerouted", "2024-12-31T11:00:00", file_name="a"
    ),
    make_scan_event(
        "today", EXAMPLE_PACKAGE_ID, "rerouted", "2024-12-31T11:00:00", file_name="b"
    ),
    make_scan_event("", "strangers", "", "2024-12-30T20:00:00-05:00", file_name="b"),
    make_scan_event(
        None, None, "delivered", "2024-12-31T24:00:00", file_name="all-bad"
    ),
    make_scan_event("no-time", "zero", None, None, file_name="all-bad"),
]

_FIRST_EVENT = make_scan_event(
    "streamed",
    "P",
    " delivered",
    "2024-12-29T10:59:59.999999Z",
    latitude=40,
    extra={"a": [1]},
)
_VALID_PAYLOAD = json.dumps(_FIRST_EVENT)

TRACKING_MESSAGES = [
    message(1, "2024-12-29T11:00:00", _FIRST_EVENT),
    message(1, "2024-12-29T11:00:00", _FIRST_EVENT),
    message(2, "2024-12-29T11:00:00", _FIRST_EVENT | {"event_type": "weather_delay"}),
    message(
        3,
        "2024-12-31T11:00:00",
        _FIRST_EVENT | {"event_timestamp": "2024-12-28T10:00:00", "location_id": None},
    ),
    message(
        4,
        "2024-12-29T12:00:00",
        make_scan_event(
            "future", "Q", "in_transit", "2031-01-01T00:00:00+01:30", notes='é"\n'
        ),
    ),
    message(
        5,
        "2024-12-30T12:00:00",
        make_scan_event(
            "late", "Q", "picked_up", "2024-12-01T00:00:00", longitude=-1.5e2
        ),
    ),
    message(
        6,
        "2024-12-30T12:00:00",
        make_scan_event("moved", "padded", "delivered", "2024-12-12T10:00:00"),
    ),
    message(
        7,
        "2024-12-01T00:00:00",
        make_scan_event("arrived", "unknown", "in_transit", "2024-12-01T00:00:00"),
    ),
    message(
        8,
        "2024-12-20T06:00:00",
        make_scan_event(
            "went-on", "unknown", "rerouted", "2024-12-10T09:30:00", location_id="L3"
        ),
    ),
    *(
        message(message_id, "2024-12-30T00:00:00", payload)
        for message_id, payload in enumerate(
            [
                None,
                "",
                "null",
                "42",
                '"text"',
                "{}",
                f"[{_VALID_PAYLOAD}]",
                _VALID_PAYLOAD[:-1],
                f"{_VALID_PAYLOAD} and more",
                f"{_VALID_PAYLOAD},{_VALID_PAYLOAD}",
                _VALID_PAYLOAD + "]}",
                _VALID_PAYLOAD + '],"x":[1',
                _VALID_PAYLOAD + '],"complete":true} junk',
                '1,2],"objects":[' + _VALID_PAYLOAD,
                _VALID_PAYLOAD + "}",
                _VALID_PAYLOAD.replace('"', "'"),
                _FIRST_EVENT | {"package_id": None, "latitude": "no fix"},
                _FIRST_EVENT | {"latitude": "40.5"},
                _FIRST_EVENT | {"latitude": "NaN"},
                _FIRST_EVENT | {"longitude": ""},
                _FIRST_EVENT | {"longitude": True},
                _FIRST_EVENT | {"longitude": [1]},
                _FIRST_EVENT | {"event_timestamp": "2024-12-29"},
                _FIRST_EVENT | {"event_timestamp": 1735470000},
            ],
            100,
        )
    ),
]

_MILD_WEATHER = {
    "weathercode": [2],
    "temperature_2m_max": [10.3],
    "temperature_2m_min": [0.2],
    "precipitation_sum": [0.127],
}

WEATHER_PAYLOADS = [
    make_weather_response("L1", "2024-12-10", _MILD_WEATHER),
    make_weather_response("L1", "2024-12-10", _MILD_WEATHER),
    make_weather_response("L1", "2024-12-10", _MILD_WEATHER | {"weathercode": [73]}),
    make_weather_response(
        "L1",
        "2024-12-10",
        _MILD_WEATHER | {"weathercode": [95]},
        fetched_at="2024-12-10T09:00:00",
        http_status=500,
    ),
    make_weather_response(
        HUB_ID,
        "2024-12-10",
        _MILD_WEATHER | {"weathercode": [99], "temperature_2m_min": [-50.8]},
    ),
    make_weather_response(HUB_ID, "2024-03-01", {"time": ["2024-03-01"]}),
    make_weather_response(
        HUB_ID,
        "2024-08-31",
        _MILD_WEATHER | {"weathercode": [None], "precipitation_sum": [12, "ignored"]},
    ),
    make_weather_response(HUB_ID, "2024-11-30", _MILD_WEATHER | {"weathercode": [7]}),
    make_weather_response("L2", "2024-12-10", _MILD_WEATHER),
    make_weather_response("nowhere", "2024-12-10", _MILD_WEATHER),
    *(
        make_weather_response(
            HUB_ID, "2024-12-11", _MILD_WEATHER | {"weathercode": value}
        )
        for value in ([], None)
    ),
    *(
        make_weather_response(
            HUB_ID, "2024-12-11", _MILD_WEATHER | {"temperature_2m_max": value}
        )
        for value in ([], None, [None], ["3"])
    ),
    *(make_weather_response(HUB_ID, "2024-12-11", daily) for daily in ({}, None)),
    *(
        make_weather_response(HUB_ID, "2024-12-11", body=body)
        for body in (None, "", '{"daily": {"weathercode": [1]', "[]")
    ),
    make_weather_response(HUB_ID, "2024-12-11", _MILD_WEATHER, http_status=None),
]

TABLES = {
    "packages": PACKAGES,
    "tracking_events": TRACKING_EVENTS,
    "customers": CUSTOMERS,
    "locations": LOCATIONS,
    "drivers": DRIVERS,
    "vehicles": VEHICLES,
    "package_drops": PACKAGE_DROPS,
    "event_drops": EVENT_DROPS,
    "tracking_messages": TRACKING_MESSAGES,
    "weather_payloads": WEATHER_PAYLOADS,
    "state_codes": [
        {
            "state_code": code,
            "state_name": f"State {code}",
            "region": "west",
            "timezone": "UTC",
        }
        for code in ("AA", "BB")
    ],
    "status_codes": [
        {
            "status_code": "delivered",
            "status_name": 'Delivered, "in hand"',
            "status_category": "completed",
            "is_terminal": True,
            "display_order": 1,
        }
    ],
}
