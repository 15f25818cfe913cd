"""Tests for line-haul route optimization."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from parcelhouse.analytics.queries import route_network_optimization
from parcelhouse.analytics.routing import ROUTING_KEYS
from parcelhouse.operators.allocation import allocate_whole_containers
from tests.support import (
    Snapshot,
    at,
    index_by_key,
    location,
    package,
    collect_rows,
    make_scan_event,
)

# Average daily freight weight, computed independently of the routing code.
DAILY_POUNDS_SQL = """
    SELECT sum(weight_lbs) FILTER (weight_lbs > 0) / (max(created_at::DATE) - min(created_at::DATE) + 1) AS lbs
    FROM packages
    WHERE package_id IN (
        SELECT package_id FROM tracking_events
        WHERE location_id IS NOT NULL AND event_type IN ('ARRIVED_AT_ORIGIN_HUB', 'ARRIVED_AT_DESTINATION_HUB')
        GROUP BY package_id HAVING count(DISTINCT event_type) = 2
    )
"""


@pytest.fixture(scope="module")
def network(tmp_path_factory) -> Snapshot:
    """Build a snapshot with ten days of packages for one origin-destination pair.

    Each transfer hub maps to (transit hours, cents per pound, pounds per package, daily limit in pounds).
    """
    hubs = {
        "dear": (40, 30, 100.0, 9e9),
        "dearer": (41, 40, 150.0, 9e9),
        "good": (30, 20, 50.0, 500.0),
        "slow": (60, 10, 20_000.0, 9e9),
        "closed": (10, 2, -1.0, 9e9),
    }
    packages = []
    scans = []
    lanes = []
    start = at("2024-12-10T12:00:00")
    for hub, (hours, cents, lbs, _) in hubs.items():
        lanes += [
            ("A", hub, "truck", cents // 2),
            (hub, "B", "truck", cents // 2),
            ("A", hub, "ship", 0),
        ]
        lanes += [(hub, "B", "ship", 0)]
        for i in range(20):
            package_id = f"{hub} {i}"
            packages.append(
                package(
                    package_id,
                    weight_lbs=lbs,
                    created_at=start - timedelta(days=i % 10),
                )
            )
            scans += [
                make_scan_event(
                    f"{package_id} a",
                    package_id,
                    "arrived_at_origin_hub",
                    start,
                    location_id="A",
                ),
                make_scan_event(
                    f"{package_id} b", package_id, "in_transit", start, location_id=hub
                ),
                make_scan_event(
                    f"{package_id} c",
                    package_id,
                    "arrived_at_destination_hub",
                    start + timedelta(hours=hours),
                    location_id="B",
                ),
            ]
    fleet = [
        ("giant", "A", "Active", 1e12),
        ("small", "A", "active", 250.5),
        ("scrap", "A", "retired", 9_000),
        ("away", "B", "active", 9_000),
    ]

    def make_rows(
        columns: str, values: list[tuple], **common_fields: object
    ) -> list[dict]:
        return [
            dict(zip(columns.split(), row, strict=True)) | common_fields
            for row in values
        ]

    return Snapshot.write(
        tmp_path_factory.mktemp("network"),
        packages=packages,
        tracking_events=scans,
        locations=[
            location(location_id, is_active=location_id != "closed")
            for location_id in ("A", "B", *hubs)
        ],
        vehicles=make_rows(
            "vehicle_id assigned_facility_id status capacity_lbs",
            fleet,
            vehicle_type="truck",
        ),
        lane_rates=make_rows(
            "from_location_id to_location_id vehicle_type cents_per_lb", lanes
        ),
        hub_limits=make_rows(
            "location_id max_daily_lbs",
            [(hub, hub_spec[-1]) for hub, hub_spec in hubs.items()],
        ),
    )


def test_allocates_capacity_by_largest_saving_and_reports_shortfall(spark, network):
    plan = index_by_key(
        route_network_optimization(spark, network.path),
        "current_hub_id",
        "transfer_hub_id",
        "vehicle_id",
    )
    assert {key: row["assigned_lbs"] for key, row in plan.items()} == {
        ("slow", "slow", "giant"): 40_000,
        ("dearer", "good", "small"): 250.5,
        ("dearer", "good", None): 49.5,
        ("good", "good", None): 100,
        ("dear", "dear", None): 200,
        ("closed", "closed", None): 0,
    }
    assert plan["closed", "closed", None]["unweighed_packages"] == 20


def test_reroutes_to_slower_hub_only_within_extra_hours(spark, network):
    plan_df = route_network_optimization(spark, network.path, extra_hours=20)
    hub_assignments = dict(
        plan_df.select("current_hub_id", "transfer_hub_id").collect()
    )
    assert hub_assignments == {
        "dear": "slow",
        "dearer": "slow",
        "good": "good",
        "slow": "slow",
        "closed": "closed",
    }


def test_plan_preserves_total_freight_and_satisfies_constraints(spark, sample):
    plan = collect_rows(route_network_optimization(spark, sample.path))
    staged_tables = {
        "packages": sample.expected("stg_packages"),
        "tracking_events": sample.expected("stg_tracking_events"),
    }
    (expected,) = sample.run_sql(DAILY_POUNDS_SQL, **staged_tables)
    assert sum(row["assigned_lbs"] for row in plan) == pytest.approx(expected["lbs"])

    vehicles = index_by_key(sample.expected("stg_vehicles"), "vehicle_id")
    lbs_by_vehicle = Counter()
    stops_by_vehicle = defaultdict(set)
    current_hub_lbs = Counter()
    planned_hub_lbs = Counter()
    for row in plan:
        current_hub_lbs[row["current_hub_id"]] += row["assigned_lbs"]
        planned_hub_lbs[row["transfer_hub_id"]] += row["assigned_lbs"]
        if vehicle := vehicles.get(row["vehicle_id"]):
            lbs_by_vehicle[row["vehicle_id"]] += row["assigned_lbs"]
            stops_by_vehicle[row["vehicle_id"]].add(row["next_stop_id"])
            assert vehicle["assigned_facility_id"] == row["origin_hub_id"]
            assert vehicle["vehicle_type"] == row["vehicle_type"]
    assert {len(next_stops) for next_stops in stops_by_vehicle.values()} == {1}
    assert all(
        lbs <= vehicles[vehicle_id]["capacity_lbs"]
        for vehicle_id, lbs in lbs_by_vehicle.items()
    )
    hub_limits = {
        row["location_id"]: row["max_daily_lbs"]
        for row in sample.expected("hub_limits")
    }
    assert all(
        lbs <= max(current_hub_lbs[hub], hub_limits.get(hub, 0)) + 1e-6
        for hub, lbs in planned_hub_lbs.items()
    )

    routings = {
        tuple(row[column] for column in ROUTING_KEYS): row for row in plan
    }.values()
    for metric in ("hours", "cents_per_lb"):
        savings = [
            row[f"current_{metric}"] - row[f"planned_{metric}"]
            for row in routings
            if row[f"current_{metric}"]
        ]
        assert min(savings) >= 0 < max(savings)


def test_allocates_whole_containers_until_each_load_is_covered(spark):
    load_rows = [("g", "large", 19.0), ("g", "little", 1.0)]
    loads_df = spark.createDataFrame(
        load_rows, "pool string, load string, amount double"
    )
    container_rows = [
        ("g", name, capacity)
        for name, capacity in zip("abcde", (10.0, 6.0, 5.0, 4.0, 3.0))
    ]
    containers_df = spark.createDataFrame(
        container_rows, "pool string, box string, amount double"
    )
    allocations = dict(
        allocate_whole_containers(loads_df, "load", containers_df, "box", "pool")
        .select("box", "load")
        .collect()
    )
    assert allocations == {"a": "large", "b": "large", "c": "little", "d": "large"}


def test_empty_input_returns_empty_plan(spark, empty):
    assert route_network_optimization(spark, empty.path).isEmpty()
