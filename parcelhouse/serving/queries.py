"""Serving queries. The default arguments are example values.

If `warehouse_dir` is given, queries read the stored fact and feature tables as of that warehouse build.
Otherwise, results are computed from the raw tables, and point lookups read only the rows for the requested ID.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.features.deliveries import delivery_prediction_features, route_history
from parcelhouse.features.views import FeatureViews
from parcelhouse.jobs.warehouse import build_scratch_warehouse
from parcelhouse.plans.staging import scan_order
from parcelhouse.serving import features
from parcelhouse.serving.deliveries import (
    DeliveryFilter,
    get_delivery_page,
    find_delivery,
    summarize_deliveries,
)
from parcelhouse.serving.stored import look_up_packages, read_stored_model
from parcelhouse.serving.tracking import latest_scans, scan_history
from parcelhouse.sources.landing import PACKAGE_FEED, read_landed
from parcelhouse.sources.raw import SNAPSHOT_TIME, RawTables, snapshot_path

EXAMPLE_PACKAGE = "PKG000000000042"
EXAMPLE_CUSTOMER = "CUST00000001"
EXAMPLE_FILTER = DeliveryFilter(
    "delivered", "GROUND", first_date=date(2024, 1, 1), last_date=date(2024, 12, 15)
)

# Maps each stored model to the view that provides its serving columns.
_VIEWS = {
    "fact_deliveries": lambda views: views.routed_packages,
    "fact_tracking_events": lambda views: views.scans(through="longitude"),
    "dim_locations": lambda views: views.locations,
    "ftr_customer_segments": lambda views: views.customer_segments,
    "ftr_delivery_predictions": lambda views: views.delivery_predictions,
    "ftr_route_performance": lambda views: views.route_performance,
}


def serve_from_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the delivery, latest scan and features for each landed package ID.

    If `warehouse_dir` is not given, a scratch warehouse is built first.
    """
    warehouse_root = warehouse_dir or build_scratch_warehouse(
        RawTables(spark, data_dir), as_of
    )
    return look_up_packages(warehouse_root, _read_landed_packages(spark, data_dir))


def delivery_lookup(
    spark: SparkSession,
    data_dir: str,
    package_id: str = EXAMPLE_PACKAGE,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Look up a delivery by package ID."""
    return find_delivery(
        _model("fact_deliveries", spark, data_dir, warehouse_dir, as_of), package_id
    )


def list_deliveries(
    spark: SparkSession,
    data_dir: str,
    wanted: DeliveryFilter = EXAMPLE_FILTER,
    limit: int = 100,
    offset: int = 20,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return a page of matching deliveries, newest first, with the total match count."""
    return get_delivery_page(
        _model("fact_deliveries", spark, data_dir, warehouse_dir, as_of),
        wanted,
        limit,
        offset,
    )


def delivery_summary(
    spark: SparkSession,
    data_dir: str,
    first_date: date | None = date(2024, 1, 1),
    last_date: date | None = date(2024, 12, 31),
    as_of: datetime = SNAPSHOT_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Summarize volume, on-time performance and revenue for packages created in the date range."""
    return summarize_deliveries(
        _model("fact_deliveries", spark, data_dir, warehouse_dir, as_of),
        first_date,
        last_date,
    )


def tracking_history(
    spark: SparkSession,
    data_dir: str,
    package_id: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return scans with their sequence number, city and state, optionally filtered to one package."""
    scans, locations = _read_scans_and_locations(
        spark, data_dir, warehouse_dir, package_id
    )
    is_full_recompute = warehouse_dir is None and package_id is None
    order = (
        scan_order(RawTables(spark, data_dir)["tracking_events"])
        if is_full_recompute
        else None
    )
    return scan_history(scans, locations, package_id, order)


def latest_tracking_event(
    spark: SparkSession,
    data_dir: str,
    package_id: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the latest scan and its location for each package, optionally filtered to one package."""
    return latest_scans(
        *_read_scans_and_locations(spark, data_dir, warehouse_dir, package_id),
        package_id,
    )


def customer_features_lookup(
    spark: SparkSession,
    data_dir: str,
    customer_id: str = EXAMPLE_CUSTOMER,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Look up a customer's features, which are derived only from the packages they sent."""
    is_sender = F.col("sender_customer_id") == customer_id
    segments = _model(
        "ftr_customer_segments",
        spark,
        data_dir,
        warehouse_dir,
        as_of,
        packages=is_sender,
    )
    return features.get_customer_features(segments, customer_id)


def customer_features_batch(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return features for every customer who sent a landed package."""
    requests = _read_landed_packages(spark, data_dir).select(
        F.col("sender_customer_id").alias("customer_id")
    )
    segments = _model("ftr_customer_segments", spark, data_dir, warehouse_dir, as_of)
    return features.get_customer_features_batch(segments, requests)


def delivery_features_lookup(
    spark: SparkSession,
    data_dir: str,
    package_id: str = EXAMPLE_PACKAGE,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Look up a package's prediction features. Without a warehouse, computing route history reads all packages."""
    if warehouse_dir:
        return features.get_package_features(
            read_stored_model(spark, warehouse_dir, "ftr_delivery_predictions"),
            package_id,
        )
    views = FeatureViews.over(spark, data_dir, as_of)
    filtered_deliveries = views.narrowed(
        tracking_events=F.col("package_id") == package_id
    ).deliveries
    predictions = delivery_prediction_features(
        filtered_deliveries, route_history(views.deliveries, as_of), as_of
    )
    return features.get_package_features(predictions, package_id)


def delivery_training_set(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2024, 1, 1),
    last_date: date = date(2024, 11, 30),
    limit: int | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return labelled rows for training a delivery-time model."""
    predictions = _model(
        "ftr_delivery_predictions", spark, data_dir, warehouse_dir, as_of
    )
    return features.get_training_rows(predictions, first_date, last_date, limit)


def route_features_lookup(
    spark: SparkSession,
    data_dir: str,
    origin_region: str = "south",
    destination_region: str = "west",
    service_type: str = "GROUND",
    as_of: datetime = SNAPSHOT_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Look up a route's performance features."""
    routes = _model("ftr_route_performance", spark, data_dir, warehouse_dir, as_of)
    return features.get_route_features(
        routes, origin_region, destination_region, service_type
    )


def busy_routes(
    spark: SparkSession,
    data_dir: str,
    min_packages: int = features.MIN_ROUTE_PACKAGES,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return routes with at least `min_packages` packages, ranked by descending volume."""
    routes = _model("ftr_route_performance", spark, data_dir, warehouse_dir, as_of)
    return features.get_routes_by_volume(routes, min_packages)


def underperforming_routes(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.8,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return high-volume routes with an on-time rate below `threshold`, lowest rate first."""
    routes = _model("ftr_route_performance", spark, data_dir, warehouse_dir, as_of)
    return features.get_routes_below_target(routes, threshold)


def _model(
    name: str,
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    as_of: datetime = SNAPSHOT_TIME,
    **source_filters: Column,
) -> DataFrame:
    """Read a stored model or, without a warehouse, compute it from the raw tables filtered by `source_filters`."""
    if warehouse_dir:
        return read_stored_model(spark, warehouse_dir, name)
    return _VIEWS[name](
        FeatureViews.over(spark, data_dir, as_of).narrowed(**source_filters)
    )


def _read_scans_and_locations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    package_id: str | None,
) -> tuple[DataFrame, DataFrame]:
    source_filters = (
        {}
        if package_id is None
        else {"tracking_events": F.col("package_id") == package_id}
    )
    scans = _model(
        "fact_tracking_events", spark, data_dir, warehouse_dir, **source_filters
    )
    return scans, _model("dim_locations", spark, data_dir, warehouse_dir)


def _read_landed_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, snapshot_path(data_dir, PACKAGE_FEED.name), PACKAGE_FEED)
