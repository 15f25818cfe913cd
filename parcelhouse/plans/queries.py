"""Entry points that build each warehouse model from a directory of raw tables.

Staging and intermediate models are lazy. Dimensions and facts overwrite the table of the same name in
`target_dir`, or are written to a scratch table if it is not set, and return the written data.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.plans import dimensions, staging
from parcelhouse.plans.customers import build_customer_history
from parcelhouse.plans.deliveries import ENRICHED_COLUMNS, enrich_deliveries
from parcelhouse.plans.views import Views
from parcelhouse.sources import layouts
from parcelhouse.sources.raw import SNAPSHOT_TIME, RawTables
from parcelhouse.sources.scratch import published


def stg_packages(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the latest cleaned record per package, with defaults, the on-time flag and transit days."""
    return staging.stage_packages(RawTables(spark, data_dir)["packages"], as_of)


def stg_tracking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record per tracking event, with the hours since the package's previous event."""
    return staging.stage_tracking_events(RawTables(spark, data_dir)["tracking_events"])


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record per customer."""
    return Views.over(spark, data_dir).customers


def stg_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record per facility or address."""
    return Views.over(spark, data_dir).locations


def stg_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per delivery driver."""
    return staging.stage_fleet(RawTables(spark, data_dir)["drivers"])


def stg_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per fleet vehicle."""
    return staging.stage_fleet(RawTables(spark, data_dir)["vehicles"])


def int_deliveries_enriched(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Enrich each package with its origin, destination, scan summary, delivery scan, lateness and route type."""
    views = Views.over(spark, data_dir, as_of)
    deliveries = enrich_deliveries(
        views.packages, views.scans(through="vehicle_id"), views.locations
    )
    return deliveries.selectExpr(*ENRICHED_COLUMNS)


def int_customer_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return lifetime and recent metrics per customer, covering packages sent, spend and packages received."""
    return Views.over(spark, data_dir, as_of).customer_metrics


def dim_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    target_dir: str | None = None,
) -> DataFrame:
    """Build and write the customer dimension, with shipping metrics and validity columns."""
    customers = dimensions.customer_dimension(
        Views.over(spark, data_dir, as_of).customer_metrics
    )
    return published(customers, "dim_customers", target_dir, layouts.DIM_CUSTOMERS)


def dim_customers_history(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build and write the SCD Type 2 customer history, one row per version with its validity period."""
    return published(
        build_customer_history(RawTables(spark, data_dir)["customers"]),
        "dim_customers_history",
        target_dir,
    )


def dim_locations(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build and write the location dimension, with a facility flag."""
    return published(
        dimensions.location_dimension(Views.over(spark, data_dir).locations),
        "dim_locations",
        target_dir,
    )


def dim_drivers(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build and write the delivery driver dimension, with full names and an active flag."""
    return published(
        dimensions.driver_dimension(RawTables(spark, data_dir)["drivers"]),
        "dim_drivers",
        target_dir,
    )


def fact_deliveries(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    target_dir: str | None = None,
) -> DataFrame:
    """Build and write the delivery fact table, one row per package, partitioned by creation date."""
    facts = Views.over(spark, data_dir, as_of).plan_delivery_facts(grouped=True)
    return published(
        facts, "fact_deliveries", target_dir, layouts.FACT_DELIVERIES, grouped=True
    )


def fact_tracking_events(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    target_dir: str | None = None,
) -> DataFrame:
    """Build and write the tracking event fact table, one row per event, partitioned by event date."""
    facts = Views.over(spark, data_dir, as_of).event_facts
    return published(
        facts,
        "fact_tracking_events",
        target_dir,
        layouts.FACT_TRACKING_EVENTS,
        grouped=True,
    )
