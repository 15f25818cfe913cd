"""Feature retrieval from the feature tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.codes import ROUTE_KEYS
from parcelhouse.functions.times import in_date_range
from parcelhouse.operators.joins import having_match

# Below this volume, the sample is too small for a route's rates to be reliable.
MIN_ROUTE_PACKAGES = 100

_CUSTOMER_COLUMNS = """
    customer_id customer_type tier total_packages_30d total_packages_90d total_spend_30d total_spend_90d
    avg_order_value pct_express_shipments days_since_last_order customer_value_score churn_risk_score customer_segment
""".split()
_PACKAGE_COLUMNS = """
    package_id weight_lbs volume_cubic_in service_type origin_region destination_region
    day_of_week is_weekend is_holiday is_peak_season
    route_avg_transit_hours_7d route_avg_transit_hours_30d route_on_time_rate_7d actual_transit_hours
""".split()
_ROUTE_COLUMNS = """
    total_packages packages_7d packages_30d avg_transit_hours median_transit_hours p90_transit_hours
    on_time_rate exception_rate avg_shipping_cost performance_tier
""".split()


def get_customer_features(segments: DataFrame, customer_id: str) -> DataFrame:
    """Return a customer's features, or an empty DataFrame if the customer is not found."""
    return segments.filter(F.col("customer_id") == customer_id).selectExpr(
        *_CUSTOMER_COLUMNS
    )


def get_customer_features_batch(segments: DataFrame, requests: DataFrame) -> DataFrame:
    """Return features for the customers in `requests.customer_id`, omitting unknown IDs.

    The IDs are passed as a DataFrame, so the batch can be any size.
    """
    return having_match(segments, requests, "customer_id").selectExpr(
        *_CUSTOMER_COLUMNS
    )


def get_package_features(predictions: DataFrame, package_id: str) -> DataFrame:
    """Return a package's features, or an empty DataFrame if the package is not found."""
    return predictions.filter(F.col("package_id") == package_id).selectExpr(
        *_PACKAGE_COLUMNS
    )


def get_route_features(
    routes: DataFrame, origin_region: str, destination_region: str, service_type: str
) -> DataFrame:
    """Return a route's features, or an empty DataFrame if the route is not found. Routes are directional."""
    for key, value in zip(
        ROUTE_KEYS, (origin_region, destination_region, service_type), strict=True
    ):
        routes = routes.filter(F.col(key) == value)
    return routes.select(*ROUTE_KEYS, *_ROUTE_COLUMNS)


def get_training_rows(
    predictions: DataFrame, first_date: date, last_date: date, limit: int | None = None
) -> DataFrame:
    """Return labelled packages created in the date range. If `limit` is set, keep the lowest package IDs."""
    labelled = predictions.filter(F.col("actual_transit_hours").isNotNull())
    df = labelled.filter(in_date_range("created_date", first_date, last_date)).select(
        *_PACKAGE_COLUMNS, "is_on_time"
    )
    return df if limit is None else df.orderBy("package_id").limit(limit)


def get_routes_by_volume(
    routes: DataFrame, min_packages: int = MIN_ROUTE_PACKAGES
) -> DataFrame:
    """Return routes with at least `min_packages` packages, ranked by descending volume."""
    metrics = "total_packages packages_30d avg_transit_hours on_time_rate exception_rate performance_tier".split()
    high_volume = routes.filter(F.col("total_packages") >= min_packages)
    return _rank_routes(
        high_volume.select(*ROUTE_KEYS, *metrics), F.desc("total_packages")
    )


def get_routes_below_target(routes: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return high-volume routes with an on-time rate below `threshold`, lowest rate first."""
    metrics = "total_packages on_time_rate exception_rate avg_transit_hours performance_tier".split()
    below_target = routes.filter(
        (F.col("total_packages") >= MIN_ROUTE_PACKAGES)
        & (F.col("on_time_rate") < threshold)
    )
    return _rank_routes(
        below_target.select(*ROUTE_KEYS, *metrics), F.asc("on_time_rate")
    )


def _rank_routes(routes: DataFrame, order: Column) -> DataFrame:
    # An unpartitioned window is safe: region pairs times service types is a few hundred rows at any package volume.
    return routes.withColumn(
        "position",
        F.row_number().over(Window.orderBy(order, *ROUTE_KEYS)).cast("bigint"),
    )
