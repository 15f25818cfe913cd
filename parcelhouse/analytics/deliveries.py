"""Delivery metrics by driver and lane, and package enrichment from code lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.features.routes import PERCENTILE_ACCURACY
from parcelhouse.functions.measures import alias_columns, on_time_rate, or_zero
from parcelhouse.operators.joins import look_up

LANE_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def compute_driver_metrics(deliveries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Compute metrics for every delivery driver, attributing each package to the driver on its latest delivery scan."""
    metrics = {
        "deliveries": F.count("*"),
        "late_deliveries": F.count_if(~F.col("is_on_time")),
        "on_time_rate": on_time_rate(),
        "delivery_days": F.count_distinct(F.to_date("delivered_at")),
        "vehicles_used": F.count_distinct("delivery_vehicle_id"),
        "total_weight_lbs": F.sum("weight_lbs"),
    }
    driver_deliveries = deliveries.filter(F.col("delivery_driver_id").isNotNull())
    driver_stats = driver_deliveries.groupBy(
        F.col("delivery_driver_id").alias("driver_id")
    ).agg(*alias_columns(metrics))
    return (
        drivers.select("driver_id", "full_name", "home_facility_id")
        .join(driver_stats, "driver_id", "left")
        .withColumns(
            {name: or_zero(name) for name in metrics if name != "on_time_rate"}
        )
    )


def compute_lane_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate median and tail transit hours per state pair and service using mergeable, bounded-size sketches."""
    hours = F.col("actual_transit_hours")
    quantiles = F.percentile_approx(
        hours, list(LANE_QUANTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        deliveries.filter(hours.isNotNull())
        .groupBy("origin_state", "destination_state", "service_type")
        .agg(
            F.count("*").alias("packages"),
            F.min(hours).alias("min_hours"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LANE_QUANTILES)
            ),
            F.max(hours).alias("max_hours"),
        )
    )


def enrich_packages_with_codes(
    packages: DataFrame, status_codes: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Join status and origin state attributes to routed packages. Unmatched codes get null attributes."""
    statuses = status_codes.withColumnRenamed("status_code", "status")
    states = state_codes.withColumnsRenamed(
        {
            "state_code": "origin_state",
            "region": "state_region",
            "timezone": "state_timezone",
        }
    )
    enriched = look_up(look_up(packages, statuses, "status"), states, "origin_state")
    return enriched.select("package_id", *statuses.columns, *states.columns)
