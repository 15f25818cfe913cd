"""Daily feature tables. Cheaper than the full tables because they use dates and statuses, not tracking events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse import codes
from parcelhouse.codes import ROUTE_KEYS
from parcelhouse.features.customers import ChurnThresholds, ValueThresholds
from parcelhouse.functions import times
from parcelhouse.functions.measures import on_time_rate, fill_null, or_zero, share
from parcelhouse.operators.joins import look_up

DAILY_VALUE_THRESHOLDS = ValueThresholds((30, 90), (10, 50), (200, 1000))
DAILY_CHURN_THRESHOLDS = ChurnThresholds({180: 0.8, 90: 0.5, 60: 0.3}, active=0.1)


def compute_route_stats_7d(packages: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each route's volume and the mean and standard deviation of its transit hours over the last 7 days."""
    transit_hours = _elapsed_transit_hours(as_of)
    # The date filter is implied by the timestamp filter, but enables partition pruning on stored tables.
    recent_packages = packages.filter(
        times.in_last_days("created_at", 7, as_of) & _created_within_days(7, as_of)
    )
    return recent_packages.groupBy(*ROUTE_KEYS).agg(
        F.avg(transit_hours).alias("mean"),
        F.stddev_samp(transit_hours).alias("spread"),
        F.count("*").alias("volume"),
    )


def build_delivery_features(
    packages: DataFrame, route_stats_7d: DataFrame, as_of: datetime
) -> DataFrame:
    """Build calendar and transit time features per routed package, joined with `compute_route_stats_7d` output."""
    return look_up(packages, route_stats_7d, ROUTE_KEYS).select(
        "package_id",
        "weight_lbs",
        "volume_cubic_in",
        "service_type",
        "origin_state",
        "origin_region",
        "destination_state",
        "destination_region",
        F.dayofweek("created_date").cast("bigint").alias("day_of_week"),
        times.is_weekend("created_date").alias("is_weekend"),
        F.month("created_date").cast("bigint").alias("month"),
        times.is_peak_season("created_date").alias("is_peak_season"),
        fill_null("mean", codes.DEFAULT_TRANSIT_HOURS).alias(
            "route_avg_transit_hours_7d"
        ),
        fill_null("spread", codes.DEFAULT_TRANSIT_STD_HOURS).alias(
            "route_std_transit_hours_7d"
        ),
        or_zero("volume").alias("route_volume_7d"),
        _elapsed_transit_hours(as_of).alias("actual_transit_hours"),
        times.timestamp_literal(as_of).alias("_computed_at"),
    )


def build_customer_features(packages: DataFrame, as_of: datetime) -> DataFrame:
    """Build calendar-day window metrics, a 1-3 value score and churn risk per sender, including unknown senders."""
    cost = F.col("shipping_cost")
    service_type = F.col("service_type")
    age_days = _age_in_days(as_of)
    sender_metrics = packages.groupBy(
        F.col("sender_customer_id").alias("customer_id")
    ).agg(
        *(
            F.count_if(age_days <= days).alias(f"total_packages_{days}d")
            for days in (30, 90, 365)
        ),
        *(
            or_zero(F.sum(F.when(age_days <= days, cost))).alias(f"total_spend_{days}d")
            for days in (30, 90)
        ),
        F.avg(cost).alias("avg_order_value"),
        share(service_type == "EXPRESS").alias("pct_express_shipments"),
        share(service_type == "NEXT_DAY").alias("pct_next_day_shipments"),
        or_zero(
            F.try_divide(F.max(age_days) - F.min(age_days), F.count("*") - 1)
        ).alias("avg_days_between_orders"),
        F.min(age_days).alias("days_since_last_order"),
    )
    days_inactive = F.col("days_since_last_order")
    value_score = DAILY_VALUE_THRESHOLDS.score(
        days_inactive, F.col("total_packages_365d"), F.col("total_spend_90d")
    )
    return sender_metrics.withColumns(
        {
            "customer_value_score": value_score,
            "churn_risk_score": DAILY_CHURN_THRESHOLDS.risk(days_inactive),
            "_computed_at": times.timestamp_literal(as_of),
        }
    )


def build_route_features(packages: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate volume, transit time, on-time rate, revenue and exception rate by route."""
    return packages.groupBy(*ROUTE_KEYS).agg(
        F.count("*").alias("total_packages"),
        *(
            F.count_if(_created_within_days(days, as_of)).alias(f"packages_{days}d")
            for days in (7, 30)
        ),
        F.avg(_hours_from_creation_to(F.col("actual_delivery_date"))).alias(
            "avg_transit_hours"
        ),
        on_time_rate().alias("on_time_rate"),
        F.avg("shipping_cost").alias("avg_shipping_cost"),
        F.sum("shipping_cost").alias("total_revenue"),
        share(F.col("status") == "exception").alias("exception_rate"),
        times.timestamp_literal(as_of).alias("_computed_at"),
    )


def _hours_from_creation_to(end_date: Column) -> Column:
    """Return the whole hours from package creation to the start of `end_date`."""
    return times.whole_hours("created_at", end_date.cast("timestamp"))


def _elapsed_transit_hours(as_of: datetime) -> Column:
    """Return the hours from creation to the delivery date, or to the `as_of` date for undelivered packages."""
    return _hours_from_creation_to(
        F.coalesce("actual_delivery_date", times.date_literal(as_of))
    )


def _age_in_days(as_of: datetime) -> Column:
    return times.days_between("created_date", times.date_literal(as_of))


def _created_within_days(days: int, as_of: datetime) -> Column:
    return F.col("created_date") >= F.date_sub(times.date_literal(as_of), days)
