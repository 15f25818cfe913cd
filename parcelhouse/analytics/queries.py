"""Analytics queries that run against a directory of raw tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.analytics import deliveries, facilities, network, volume, weather
from parcelhouse.analytics.conformance import check_sequence_conformance
from parcelhouse.analytics.identity import resolve_identity_groups
from parcelhouse.analytics.loyalty import compute_repeat_business
from parcelhouse.analytics.pricing import audit_shipping_rates
from parcelhouse.analytics.routing import plan_network
from parcelhouse.operators.current import current_rows
from parcelhouse.plans.deliveries import with_scan_summary
from parcelhouse.plans.dimensions import driver_dimension
from parcelhouse.plans.staging import stage_fleet
from parcelhouse.plans.views import Views
from parcelhouse.sources.raw import SNAPSHOT_TIME, RawTables
from parcelhouse.sources.weather import filter_active_facilities

MAIN_HUB = "LOC00000001"


def daily_volume_vs_expected(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2023, 1, 1),
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Compare daily package volume to the volume expected from weekday, quarter and holiday seasonality."""
    return volume.compare_volume_to_expected(
        Views.over(spark, data_dir).packages, start_date, end_date
    )


def dim_date_with_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily shipped and delivered package counts, for calendar dashboards."""
    return volume.build_calendar_with_volume(Views.over(spark, data_dir).packages)


def monthly_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, revenue and on-time rate by month, service and customer tier, with year-over-year volume."""
    views = Views.over(spark, data_dir)
    return volume.compute_monthly_service_levels(views.packages, views.customers)


def shipping_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each package's rate card price to its billed cost."""
    return audit_shipping_rates(RawTables(spark, data_dir)["packages"])


def event_sequence_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each package has the scans expected for its status and whether they are in order."""
    views = Views.over(spark, data_dir)
    return check_sequence_conformance(views.packages, views.scans())


def weather_fetch_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated active hubs and distribution centers with coordinates for weather API requests."""
    active_facilities = current_rows(
        filter_active_facilities(RawTables(spark, data_dir)["locations"]),
        through="longitude",
    )
    return active_facilities.select(
        "location_id", "latitude", "longitude", "city", "state"
    )


def weather_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facility weather by region and season."""
    views = Views.over(spark, data_dir)
    return weather.aggregate_weather_by_season(
        _load_daily_weather(views.raw), views.locations
    )


def weather_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delays predicted from origin hub weather to observed delays."""
    views = Views.over(spark, data_dir)
    return weather.aggregate_delays_by_weather(
        views.packages, views.scans(), _load_daily_weather(views.raw)
    )


def facility_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report package dwell times per origin hub and month."""
    views = Views.over(spark, data_dir)
    return facilities.compute_dwell_times(views.scans(), views.locations)


def approx_packages_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct package count per location, by month and overall."""
    return facilities.estimate_packages_per_location(
        RawTables(spark, data_dir)["tracking_events"]
    )


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deliveries, on-time rate, working days and vehicles used for each delivery driver."""
    views = Views.over(spark, data_dir)
    package_deliveries = with_scan_summary(
        views.packages, views.scans(through="vehicle_id"), "driver_id", "vehicle_id"
    )
    return deliveries.compute_driver_metrics(
        package_deliveries, driver_dimension(views.raw["drivers"])
    )


def approx_lane_transit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail transit hours for each state-to-state lane and service."""
    return deliveries.compute_lane_quantiles(Views.over(spark, data_dir).deliveries)


def fastest_paths_from_hub(
    spark: SparkSession, data_dir: str, hub: str = MAIN_HUB
) -> DataFrame:
    """Find the fastest path over observed lanes from a hub to every reachable location."""
    return network.find_fastest_paths(
        network.package_moves(RawTables(spark, data_dir)["tracking_events"]), hub
    )


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each location's importance to package flow using PageRank."""
    return network.compute_location_pagerank(
        network.package_moves(RawTables(spark, data_dir)["tracking_events"])
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email or phone number."""
    return resolve_identity_groups(Views.over(spark, data_dir).customers)


def route_network_optimization(
    spark: SparkSession, data_dir: str, extra_hours: int = 0
) -> DataFrame:
    """Reroute hub-to-hub freight via cheaper, previously used transfer hubs and assign it to the origin hub's fleet.

    An alternative hub may be at most `extra_hours` slower than the current one.
    """
    views = Views.over(spark, data_dir)
    fleet = stage_fleet(views.raw["vehicles"])
    rates = views.raw["lane_rates"]
    limits = views.raw["hub_limits"]
    return plan_network(
        views.packages,
        views.scans(),
        views.locations,
        fleet,
        rates,
        limits,
        extra_hours,
    )


def repeat_business_by_first_delivery(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report sender repeat rates by first-package outcome: on time, late, exception, returned or lost."""
    return compute_repeat_business(Views.over(spark, data_dir, as_of).packages, as_of)


def _load_daily_weather(raw_tables: RawTables) -> DataFrame:
    return weather.build_daily_weather(
        raw_tables["weather_payloads"], raw_tables["locations"]
    )
