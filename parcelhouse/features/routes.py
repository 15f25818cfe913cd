"""Current and point-in-time route performance features."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse import codes
from parcelhouse.codes import ROUTE_KEYS
from parcelhouse.functions.measures import (
    case_when,
    alias_columns,
    on_time_rate,
    fill_null,
    or_zero,
)
from parcelhouse.functions.text import surrogate_key
from parcelhouse.functions.times import in_last_days, timestamp_literal
from parcelhouse.operators.joins import look_up
from parcelhouse.plans.deliveries import is_plausible_delivery
from parcelhouse.sources.scratch import materialize

# Minimum on-time rate for each tier, in descending order.
PERFORMANCE_TIERS = {"excellent": 0.95, "good": 0.9, "average": 0.8}

# `percentile_approx` returns observed values with a relative rank error of at most 1 / accuracy.
PERCENTILE_ACCURACY = 1_000


def route_performance(deliveries: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate volume, transit time, on-time rate, exceptions and revenue by route, excluding null transit hours."""
    transit_hours = F.col("actual_transit_hours").cast("double")
    is_on_time = F.col("is_on_time")
    percentiles = F.percentile_approx(transit_hours, [0.5, 0.9], PERCENTILE_ACCURACY)
    exceptions_per_package = F.round(F.avg("exception_count"), 4)
    tier_cases = [
        (on_time_rate() >= min_rate, tier)
        for tier, min_rate in PERFORMANCE_TIERS.items()
    ]
    agg_exprs = {
        "total_packages": F.count("*"),
        **{
            f"packages_{days}d": F.count_if(in_last_days("created_at", days, as_of))
            for days in (7, 30, 90)
        },
        "avg_transit_hours": F.round(F.avg(transit_hours), 2),
        "median_transit_hours": percentiles[0],
        "p90_transit_hours": percentiles[1],
        "std_transit_hours": F.round(F.stddev_samp(transit_hours), 2),
        "min_transit_hours": F.min(transit_hours),
        "max_transit_hours": F.max(transit_hours),
        "on_time_count": F.count_if(is_on_time),
        "late_count": F.count_if(~is_on_time),
        "delivered_count": F.count(is_on_time),
        "on_time_rate": F.round(on_time_rate(), 4),
        "total_exceptions": F.sum("exception_count"),
        "avg_exceptions_per_package": exceptions_per_package,
        "exception_rate": exceptions_per_package,
        "avg_shipping_cost": F.round(F.avg("shipping_cost"), 2),
        "total_revenue": F.round(F.sum("shipping_cost"), 2),
        "avg_weight_lbs": F.round(F.avg("weight_lbs"), 2),
        "total_weight_lbs": F.round(F.sum("weight_lbs"), 2),
        "performance_tier": case_when(tier_cases, "needs_improvement"),
    }
    route_metrics = (
        deliveries.filter(transit_hours.isNotNull())
        .groupBy(*ROUTE_KEYS)
        .agg(*alias_columns(agg_exprs))
    )
    return route_metrics.select(
        surrogate_key(*ROUTE_KEYS).alias("route_key"),
        *ROUTE_KEYS,
        F.concat("origin_region", F.lit(" → "), "destination_region").alias(
            "route_name"
        ),
        *agg_exprs,
        timestamp_literal(as_of).alias("_computed_at"),
    )


def build_point_in_time_route_features(deliveries: DataFrame) -> DataFrame:
    """Build route features for each package from other deliveries in the 7 and 30 days before its creation.

    Deliveries are pre-aggregated by route and date, and each row is exploded across the following 30
    days. This allows an equi-join on route and date instead of a range join. Scanner clock skew can
    place a delivery inside its own lookback window, so its contribution is subtracted from the totals.
    """
    metric_exprs = {
        "packages": F.lit(1),
        "hours": F.col("actual_transit_hours"),
        "dated": F.col("is_on_time").isNotNull().cast("int"),
        "on_time": or_zero(F.col("is_on_time").cast("int")),
    }
    delivered_on = F.when(is_plausible_delivery(), F.to_date("delivered_at")).alias(
        "delivered_on"
    )
    packages = materialize(
        deliveries.select(
            "package_id",
            *ROUTE_KEYS,
            "created_date",
            delivered_on,
            *alias_columns(metric_exprs),
        )
    )

    def value_in_window(metric: str, days: int) -> Column:
        return F.when(
            F.datediff("created_date", "delivered_on").between(1, days), F.col(metric)
        ).otherwise(0)

    def sum_excluding_self(metric: str, days: int) -> Column:
        return F.greatest(
            or_zero(f"{metric}_{days}d") - value_in_window(metric, days), F.lit(0)
        )

    daily_totals = packages.groupBy(*ROUTE_KEYS, "delivered_on").agg(
        *(F.sum(metric).alias(metric) for metric in metric_exprs)
    )
    following_dates = F.sequence(
        F.date_add("delivered_on", 1), F.date_add("delivered_on", 30)
    )
    window_groups = daily_totals.withColumn(
        "created_date", F.explode(following_dates)
    ).groupBy(*ROUTE_KEYS, "created_date")
    window_totals = window_groups.agg(
        *(
            F.sum(value_in_window(metric, days)).alias(f"{metric}_{days}d")
            for metric in metric_exprs
            for days in (7, 30)
        )
    )

    avg_hours_7d, avg_hours_30d = (
        F.try_divide(
            sum_excluding_self("hours", days), sum_excluding_self("packages", days)
        )
        for days in (7, 30)
    )
    on_time_rate_30d = F.try_divide(
        sum_excluding_self("on_time", 30), sum_excluding_self("dated", 30)
    )
    return look_up(
        packages, materialize(window_totals), [*ROUTE_KEYS, "created_date"]
    ).select(
        "package_id",
        "created_date",
        *(
            sum_excluding_self("packages", days).alias(f"route_volume_{days}d")
            for days in (7, 30)
        ),
        F.coalesce(
            avg_hours_7d, avg_hours_30d, F.lit(codes.DEFAULT_TRANSIT_HOURS)
        ).alias("route_avg_transit_hours_7d"),
        fill_null(avg_hours_30d, codes.DEFAULT_TRANSIT_HOURS).alias(
            "route_avg_transit_hours_30d"
        ),
        fill_null(on_time_rate_30d, codes.DEFAULT_ON_TIME_RATE).alias(
            "route_on_time_rate_30d"
        ),
    )
