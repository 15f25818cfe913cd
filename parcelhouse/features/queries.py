"""Queries that build the feature tables from a directory of raw tables.

Queries that accept `target_dir` overwrite the table of the same name in that directory, or write to a
scratch table if it is omitted, and return the persisted result.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.codes import CLOSED_STATUSES, ROUTE_KEYS
from parcelhouse.features import daily
from parcelhouse.features.deliveries import predict_transit_hours, quote_transit_hours
from parcelhouse.features.registry import assemble_features, describe_features
from parcelhouse.features.routes import build_point_in_time_route_features
from parcelhouse.features.views import FeatureViews
from parcelhouse.functions import times
from parcelhouse.functions.text import upper_code
from parcelhouse.plans.deliveries import with_endpoints
from parcelhouse.plans.views import Views
from parcelhouse.sources import layouts
from parcelhouse.sources.landing import (
    EVENT_FEED,
    PACKAGE_FEED,
    parse_valid_rows,
    read_landed,
)
from parcelhouse.sources.raw import SNAPSHOT_TIME, snapshot_path
from parcelhouse.sources.scratch import materialize, published


def ftr_delivery_predictions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    target_dir: str | None = None,
) -> DataFrame:
    """Build package, calendar and route history features for each package, along with the prediction targets."""
    features = FeatureViews.over(spark, data_dir, as_of).delivery_predictions
    return published(
        features, "ftr_delivery_predictions", target_dir, layouts.DELIVERY_PREDICTIONS
    )


def ftr_customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    target_dir: str | None = None,
) -> DataFrame:
    """Build shipping metrics, value score, churn risk and segment for each customer."""
    features = FeatureViews.over(spark, data_dir, as_of).customer_segments
    return published(features, "ftr_customer_segments", target_dir)


def ftr_route_performance(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    target_dir: str | None = None,
) -> DataFrame:
    """Build performance metrics and a tier for each route. Only the persisted table includes `_computed_at`."""
    features = FeatureViews.over(spark, data_dir, as_of).route_performance
    return published(features, "ftr_route_performance", target_dir).drop("_computed_at")


def daily_delivery_features(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    target_dir: str | None = None,
) -> DataFrame:
    """Build the daily features for each package, using dates rather than tracking events."""
    packages = Views.over(spark, data_dir, as_of).routed_packages
    features = daily.build_delivery_features(
        packages, materialize(daily.compute_route_stats_7d(packages, as_of)), as_of
    )
    return published(features, "daily_delivery_features", target_dir)


def daily_customer_features(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    target_dir: str | None = None,
) -> DataFrame:
    """Build the daily features for each sender."""
    features = daily.build_customer_features(
        Views.over(spark, data_dir, as_of).packages, as_of
    )
    return published(features, "daily_customer_features", target_dir)


def daily_route_features(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    target_dir: str | None = None,
) -> DataFrame:
    """Build the daily features for each route, using dates and statuses rather than tracking events."""
    features = daily.build_route_features(
        Views.over(spark, data_dir, as_of).routed_packages, as_of
    )
    return published(features, "daily_route_features", target_dir)


def predict_transit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict transit hours for each open package."""
    views = Views.over(spark, data_dir)
    open_packages = views.routed_packages.filter(
        ~F.col("status").isin(*CLOSED_STATUSES)
    )
    return predict_transit_hours(open_packages, views.deliveries)


def quote_transit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote transit hours for each valid package record in the landing zone, using data available before booking."""
    views = Views.over(spark, data_dir)
    valid_packages = parse_valid_rows(
        read_landed(spark, snapshot_path(data_dir, PACKAGE_FEED.name), PACKAGE_FEED),
        PACKAGE_FEED,
    )
    requests = with_endpoints(valid_packages, views.locations, "region").select(
        "file_name",
        "package_id",
        "weight_lbs",
        upper_code("service_type").alias("service_type"),
        "origin_region",
        "destination_region",
        times.is_weekend("created_at").alias("is_weekend"),
        times.is_peak_season("created_at").alias("is_peak_season"),
    )
    return quote_transit_hours(requests, views.deliveries)


def route_features_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time route features from history before each package's creation, for training without leakage."""
    return build_point_in_time_route_features(Views.over(spark, data_dir).deliveries)


def assemble_registered_features(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return all registered features for each package in the landing zone's tracking event files."""
    views = FeatureViews.over(spark, data_dir, as_of)
    landed_events = read_landed(
        spark, snapshot_path(data_dir, EVENT_FEED.name), EVENT_FEED
    )
    entity_keys = views.routed_packages.select(
        "package_id", F.col("sender_customer_id").alias("customer_id"), *ROUTE_KEYS
    )
    requests = (
        landed_events.select("package_id")
        .dropna()
        .distinct()
        .join(entity_keys, "package_id", "left")
    )
    return assemble_features(requests, views.feature_tables).drop(
        "customer_id", *ROUTE_KEYS
    )


def feature_catalog(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """List each registered feature with its metadata and its null count in the source table."""
    return describe_features(FeatureViews.over(spark, data_dir, as_of).feature_tables)
