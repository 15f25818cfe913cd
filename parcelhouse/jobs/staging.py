"""Frequent rebuild of the four main staging tables, for consumers that need fresher data than the daily build."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.measures import or_zero
from parcelhouse.functions.times import timestamp_literal
from parcelhouse.plans import staging
from parcelhouse.sources.raw import RawTables
from parcelhouse.sources.tables import Table, replace_tables

# This job stays closer to the source than the warehouse build: it does not derive volume or normalize status.
LIGHT_PACKAGE_RULES = staging.PACKAGE_RULES | {
    "volume_cubic_in": or_zero,
    "status": F.col,
}


def with_transformed_at(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run time as `_transformed_at`, which the data quality job uses to check freshness."""
    return df.withColumn("_transformed_at", timestamp_literal(run_time))


def rebuild_staging(
    raw: RawTables, staging_dir: str, run_time: datetime
) -> dict[str, Table]:
    """Overwrite the four staging tables, with `_transformed_at` set to the run time, and return them by name."""
    staged_dfs = {
        "stg_packages": staging.stage_packages(
            raw["packages"], run_time, rules=LIGHT_PACKAGE_RULES
        ),
        "stg_tracking_events": staging.stage_tracking_events(raw["tracking_events"]),
        "stg_customers": staging.stage_customers(raw["customers"]),
        "stg_locations": staging.stage_locations(raw["locations"]),
    }
    return replace_tables(
        staging_dir,
        {name: with_transformed_at(df, run_time) for name, df in staged_dfs.items()},
    )
