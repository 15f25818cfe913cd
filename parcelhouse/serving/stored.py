"""Serving lookups against a built warehouse, without reading the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.codes import ROUTE_KEYS
from parcelhouse.functions.measures import or_zero
from parcelhouse.jobs.warehouse import get_model_table
from parcelhouse.operators.joins import look_up, look_up_nullable_key, select_and_rename
from parcelhouse.operators.sieve import bloom_semi_join
from parcelhouse.plans.staging import SCAN_ORDER
from parcelhouse.sources.scratch import materialize

_RESPONSE_COLUMNS = """
    package_id delivery_found status service_type sender_customer_id estimated_delivery_date
    total_events latest_event_id latest_event_type latest_event_at latest_city latest_state
    route_avg_transit_hours_7d customer_segment churn_risk_score performance_tier
""".split()


def read_stored_model(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read a model's table as of the latest warehouse build."""
    return get_model_table(spark, warehouse_dir, name).read()


def look_up_packages(warehouse_dir: str, requests: DataFrame) -> DataFrame:
    """Return the delivery, latest scan, and package and sender features for each distinct requested `package_id`.

    Values missing from the warehouse are null. Large tables are pre-filtered with a Bloom filter, so little
    more than the requested rows is shuffled even when the ID list is too large to broadcast.
    """
    spark = requests.sparkSession
    ids = materialize(requests.select("package_id").dropna().distinct())

    def read_model(name: str, *columns: str) -> DataFrame:
        return read_stored_model(spark, warehouse_dir, name).select(*columns)

    def read_by_ids(name: str, *columns: str) -> DataFrame:
        return bloom_semi_join(
            read_model(name, "package_id", *columns), ids, "package_id"
        )

    latest_scan = F.max(F.struct(*SCAN_ORDER, "event_type", "location_id"))
    scans = read_by_ids(
        "fact_tracking_events", *SCAN_ORDER, "event_type", "location_id"
    ).groupBy("package_id")
    scans = scans.agg(
        F.count("*").alias("total_events"),
        latest_scan["event_id"].alias("latest_event_id"),
        latest_scan["event_type"].alias("latest_event_type"),
        latest_scan["event_timestamp"].alias("latest_event_at"),
        latest_scan["location_id"].alias("location_id"),
    )
    deliveries = read_by_ids(
        "fact_deliveries",
        "status",
        "sender_customer_id",
        "estimated_delivery_date",
        *ROUTE_KEYS
    )
    predictions = read_by_ids("ftr_delivery_predictions", "route_avg_transit_hours_7d")
    locations = read_model("dim_locations", "location_id", "city", "state")
    locations = select_and_rename(
        locations,
        {"location_id": "location_id", "city": "latest_city", "state": "latest_state"},
    )
    senders = read_model(
        "ftr_customer_segments", "customer_id", "customer_segment", "churn_risk_score"
    )
    senders = senders.withColumnRenamed("customer_id", "sender_customer_id")

    result = ids
    for right_df in (
        deliveries.withColumn("delivery_found", F.lit(True)),
        scans,
        predictions,
    ):
        result = result.join(right_df, "package_id", "left")
    result = look_up_nullable_key(result, locations, "location_id", row_id="package_id")
    result = look_up_nullable_key(
        result, senders, "sender_customer_id", row_id="package_id"
    )
    result = look_up(
        result,
        read_model("ftr_route_performance", *ROUTE_KEYS, "performance_tier"),
        ROUTE_KEYS,
    )
    filled_columns = {
        "delivery_found": F.col("delivery_found").isNotNull(),
        "total_events": or_zero("total_events"),
    }
    return result.withColumns(filled_columns).select(*_RESPONSE_COLUMNS)
