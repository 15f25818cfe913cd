"""Job that rebuilds the three daily feature tables from the warehouse."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.features import daily
from parcelhouse.functions.measures import or_zero
from parcelhouse.functions.times import timestamp_literal
from parcelhouse.operators.joins import union_by_name
from parcelhouse.plans.deliveries import with_endpoints
from parcelhouse.sources.scratch import workspace
from parcelhouse.sources.tables import Table, replace_tables

# The only delivery fact columns that this job reads.
FACT_COLUMNS = """
    package_id sender_customer_id origin_location_id destination_location_id weight_lbs volume_cubic_in
    service_type status shipping_cost created_at created_date actual_delivery_date is_on_time
""".split()


def refresh_daily_features(
    spark: SparkSession, warehouse_dir: str, feature_dir: str, run_time: datetime
) -> dict[str, Table]:
    """Overwrite the daily feature tables. Regions come from the location dimension, which may be newer than the facts."""
    facts = (
        Table(spark, f"{warehouse_dir}/fact_deliveries")
        .read()
        .selectExpr(*FACT_COLUMNS)
    )
    packages = with_endpoints(
        facts, Table(spark, f"{warehouse_dir}/dim_locations").read(), "state", "region"
    )
    with workspace(spark) as materialize:
        # Materialize the stats so Spark knows their size and broadcasts them instead of shuffling packages by route.
        route_stats_7d = materialize(daily.compute_route_stats_7d(packages, run_time))
        feature_dfs = {
            "daily_delivery_features": daily.build_delivery_features(
                packages, route_stats_7d, run_time
            ),
            "daily_customer_features": daily.build_customer_features(facts, run_time),
            "daily_route_features": daily.build_route_features(packages, run_time),
        }
        return replace_tables(feature_dir, feature_dfs)


def compute_feature_coverage(tables: dict[str, Table], run_time: datetime) -> DataFrame:
    """Compute the package count and revenue covered by each stored daily feature table."""

    def summarize_coverage(
        table_name: str, package_count: Column, revenue: Column
    ) -> DataFrame:
        return (
            tables[table_name]
            .read()
            .agg(
                F.lit(table_name).alias("table_name"),
                F.count("*").alias("row_count"),
                or_zero(package_count).alias("packages_covered"),
                revenue.cast("double").alias("revenue_covered"),
                F.coalesce(F.max("_computed_at"), timestamp_literal(run_time)).alias(
                    "computed_at"
                ),
            )
        )

    return union_by_name(
        [
            summarize_coverage("daily_delivery_features", F.count("*"), F.lit(None)),
            summarize_coverage(
                "daily_customer_features",
                F.sum("total_packages_365d"),
                or_zero(F.sum("total_spend_90d")),
            ),
            summarize_coverage(
                "daily_route_features",
                F.sum("total_packages"),
                or_zero(F.sum("total_revenue")),
            ),
        ]
    )
