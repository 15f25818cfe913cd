"""Entry points that run each batch job end to end on a snapshot directory and read back its output.

The snapshot is never modified. Jobs write under `work_dir`, which defaults to a new directory in the
cluster's shared scratch space, so these functions are safe trial runs of the scheduled jobs.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.jobs import daily, exports, features, ingest, quality, warehouse
from parcelhouse.jobs.staging import rebuild_staging
from parcelhouse.operators.joins import union_by_name
from parcelhouse.plans.dimensions import location_dimension
from parcelhouse.plans.views import Views
from parcelhouse.session import run_concurrently
from parcelhouse.sources import formats, layouts, schemas
from parcelhouse.sources.landing import EVENT_FEED, PACKAGE_FEED, read_landed
from parcelhouse.sources.raw import SNAPSHOT_TIME, RawTables, snapshot_path
from parcelhouse.sources.scratch import scratch_path
from parcelhouse.sources.tables import Table, replace_tables


def ingest_raw_packages(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest the landing files and return the raw package table, with the latest record per package."""
    path = f"{work_dir or scratch_path(spark, 'raw')}/packages"
    landing_dir = snapshot_path(data_dir, PACKAGE_FEED.name)
    history_df = RawTables(spark, data_dir)["packages"]
    return ingest.ingest_packages(spark, landing_dir, path, run_time, history_df).read()


def ingest_tracking_events(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Append the landed events to the raw event table and return a one-row validation summary."""
    path = f"{work_dir or scratch_path(spark, 'raw')}/tracking_events"
    landing_dir = snapshot_path(data_dir, EVENT_FEED.name)
    history_df = RawTables(spark, data_dir)["tracking_events"]
    table = ingest.ingest_events(spark, landing_dir, path, run_time, history_df)
    return ingest.validate_event_load(
        table, read_landed(spark, landing_dir, EVENT_FEED), run_time
    )


def ingest_weather_data(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest the weather payloads for active hubs and distribution centers and return the raw weather table."""
    path = f"{work_dir or scratch_path(spark, 'raw')}/weather"
    landing_dir = snapshot_path(data_dir, "weather_payloads")
    locations = RawTables(spark, data_dir)["locations"]
    return ingest.ingest_weather(landing_dir, locations, path, run_time).read()


def backfill_package_days(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 12, 9),
    end_date: date = date(2024, 12, 15),
    run_time: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill a date range of the raw package table from landing files and summarize every date partition."""
    table = Table(
        spark,
        f"{work_dir or scratch_path(spark, 'raw')}/packages",
        layouts.RAW_PACKAGES,
    )
    landing_dir = snapshot_path(data_dir, PACKAGE_FEED.name)
    history_df = RawTables(spark, data_dir)["packages"]
    backfilled = ingest.backfill_packages(
        spark, landing_dir, table.path, start_date, end_date, run_time, history_df
    )
    return ingest.summarize_package_partitions(table, backfilled)


def quarantine_landed_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split landed rows into accepted and rejected sets and report rejection reasons by file and column."""
    root = work_dir or scratch_path(spark, "quarantine")
    tasks = [
        partial(
            ingest.quarantine,
            spark,
            snapshot_path(data_dir, feed.name),
            feed,
            f"{root}/{feed.name}",
        )
        for feed in (PACKAGE_FEED, EVENT_FEED)
    ]
    return union_by_name(run_concurrently(spark, tasks))


def raw_to_staging(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Rebuild the four staging tables and return the staged packages."""
    tables = rebuild_staging(
        RawTables(spark, data_dir), work_dir or scratch_path(spark, "staging"), run_time
    )
    return tables["stg_packages"].read()


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Build and test every model, and return row, key and date partition counts for the published tables."""
    raw = RawTables(spark, data_dir)
    root = work_dir or scratch_path(spark, "warehouse")
    model_dfs = warehouse.build_models(raw, root, run_time)
    warehouse.check_models(raw, model_dfs, root, run_time)
    return warehouse.build_table_inventory(model_dfs)


def data_quality_checks(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run quality checks on staged packages, tracking events and customers, then publish and return the results.

    If `warehouse_dir` is not given, these three staging tables are built first.
    """
    model_names = [f"stg_{source}" for source in quality.CHECKED_SOURCES]
    root = warehouse_dir or warehouse.build_scratch_warehouse(
        RawTables(spark, data_dir), run_time, model_names
    )
    alert_dir = f"{work_dir or scratch_path(spark, 'quality')}/alerts"
    return quality.check_staging(spark, f"{root}/staging", alert_dir, run_time).results


def raw_validation_checkpoint(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Validate raw packages and tracking events, counting the failing rows for each load expectation."""
    run = quality.validate_loads(
        RawTables(spark, data_dir),
        work_dir or scratch_path(spark, "validations"),
        run_time,
    )
    return _to_expectation_results(run.results)


def staged_validation_checkpoint(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the load expectations on staged packages and tracking events to find issues left after cleaning."""
    views = Views.over(spark, data_dir, run_time)
    staged_dfs = {"packages": views.packages, "tracking_events": views.scans()}
    run = quality.validate_loads(
        staged_dfs, work_dir or scratch_path(spark, "validations"), run_time
    )
    return _to_expectation_results(run.results)


def compute_features(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute the daily features from the delivery facts and location dimension, and report their coverage.

    If `warehouse_dir` is not given, those two tables are written first, with only the columns the job reads.
    """
    root = work_dir or scratch_path(spark, "features")
    source_dir = f"{warehouse_dir}/warehouse" if warehouse_dir else f"{root}/inputs"
    if not warehouse_dir:
        views = Views.over(spark, data_dir, run_time)
        facts = views.packages.selectExpr(*features.FACT_COLUMNS)
        locations = location_dimension(views.locations)
        replace_tables(
            source_dir, {"fact_deliveries": facts, "dim_locations": locations}
        )
    tables = features.refresh_daily_features(
        spark, source_dir, f"{root}/features", run_time
    )
    return features.compute_feature_coverage(tables, run_time)


def daily_batch_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the full daily pipeline and summarize the resulting delivery facts by service and status."""
    root = work_dir or scratch_path(spark, "daily")
    landing_dirs = (
        snapshot_path(data_dir, feed.name) for feed in (PACKAGE_FEED, EVENT_FEED)
    )
    daily.run_day(RawTables(spark, data_dir), *landing_dirs, root, run_time)
    return daily.day_summary(spark, root, run_time)


def export_and_restore_packages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the raw packages in every format and return the rows restored from each export."""
    export_paths = exports.back_up(
        RawTables(spark, data_dir)["packages"],
        work_dir or scratch_path(spark, "backup"),
    )
    return union_by_name(
        formats.read_export(spark, path, fmt, schemas.PACKAGES).select(
            F.lit(fmt).alias("file_format"), "*"
        )
        for fmt, path in export_paths.items()
    )


def export_event_replay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export all tracking events with a global, time-ordered sequence number and return the exported rows."""
    path = f"{work_dir or scratch_path(spark, 'export')}/replay"
    return exports.export_replay(RawTables(spark, data_dir)["tracking_events"], path)


def _to_expectation_results(results: DataFrame) -> DataFrame:
    return results.select(
        F.col("model").alias("table_name"),
        F.when(F.col("test") == "accepted_values", "in_set")
        .otherwise(F.col("test"))
        .alias("expectation"),
        "column_name",
        "total_rows",
        F.col("offending_rows").alias("unexpected_count"),
        (F.col("status") == "pass").alias("success"),
    )
