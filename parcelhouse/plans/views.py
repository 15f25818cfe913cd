"""Warehouse models as lazy views over the raw tables, for use without a materialised warehouse."""

from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from parcelhouse.operators.current import get_loads_for_matching_ids
from parcelhouse.plans import dimensions, facts, staging
from parcelhouse.plans.customers import customer_metrics
from parcelhouse.plans.deliveries import with_endpoints, with_scan_summary
from parcelhouse.sources.raw import SNAPSHOT_TIME, RawTables


class Views:
    """Exposes each model as a lazy DataFrame that reads only the raw tables and columns it needs."""

    def __init__(self, raw: RawTables, as_of: datetime):
        self.raw = raw
        self.as_of = as_of

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
    ) -> Self:
        """Create views over the raw tables in `data_dir`."""
        return cls(RawTables(spark, data_dir), as_of)

    def narrowed(self, **conditions: Column) -> Self:
        """Return views with each named raw table filtered to the ids that match its condition in any load."""
        filtered_tables = {
            name: get_loads_for_matching_ids(self.raw[name], condition)
            for name, condition in conditions.items()
        }
        return type(self)(self.raw.replacing(**filtered_tables), self.as_of)

    def scans(self, through: str = "event_timestamp") -> DataFrame:
        """Return deduplicated events with a normalised type. Omits the time since the previous event to avoid its shuffle."""
        return staging.clean_current_rows(
            self.raw["tracking_events"], staging.EVENT_RULES, through
        )

    @cached_property
    def packages(self) -> DataFrame:
        """Staged packages without their free-text instructions."""
        return staging.stage_packages(
            self.raw["packages"], self.as_of, through="is_hazardous"
        )

    @cached_property
    def customers(self) -> DataFrame:
        return staging.stage_customers(self.raw["customers"])

    @cached_property
    def locations(self) -> DataFrame:
        return staging.stage_locations(self.raw["locations"])

    @cached_property
    def routed_packages(self) -> DataFrame:
        """Packages with origin and destination states and regions: the delivery facts that need no tracking events."""
        return with_endpoints(self.packages, self.locations, "state", "region")

    @cached_property
    def deliveries(self) -> DataFrame:
        """Routed packages with their scan summary and transit hours."""
        return with_endpoints(
            with_scan_summary(self.packages, self.scans()),
            self.locations,
            "state",
            "region",
        )

    @cached_property
    def customer_metrics(self) -> DataFrame:
        return customer_metrics(self.customers, self.packages, self.as_of)

    @cached_property
    def delivery_facts(self) -> DataFrame:
        return self.plan_delivery_facts()

    def plan_delivery_facts(self, grouped: bool = False) -> DataFrame:
        """Build the delivery facts. Set `grouped` to cluster rows by date ahead of a partitioned write."""
        return facts.delivery_facts(
            self.packages,
            self.scans(through="vehicle_id"),
            self.raw["customers"],
            dimensions.location_dimension(self.locations),
            self.raw["drivers"],
            self.as_of,
            loads=(self.raw["packages"], self.raw["tracking_events"]),
            grouped=grouped,
        )

    @cached_property
    def event_facts(self) -> DataFrame:
        return facts.event_facts(
            staging.stage_tracking_events(self.raw["tracking_events"]),
            dimensions.location_dimension(self.locations),
            self.raw["drivers"],
            self.as_of,
            loads=self.raw["tracking_events"],
        )
