"""Entry points that run data quality checks and profiles on a directory of raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.functions.measures import or_zero
from parcelhouse.jobs.warehouse import get_model_table, build_scratch_warehouse
from parcelhouse.operators.current import get_distinct_ids
from parcelhouse.operators.distributions import describe, compute_histograms
from parcelhouse.operators.joins import union_by_name
from parcelhouse.plans import staging
from parcelhouse.plans.views import Views
from parcelhouse.quality import profiles, suites, violations
from parcelhouse.quality.checks import run_checks
from parcelhouse.quality.report import freshness
from parcelhouse.sources.raw import SNAPSHOT_TIME, RawTables

# Tables to profile, mapped to their categorical columns.
CATEGORY_COLUMNS = {
    "packages": ("service_type", "status"),
    "tracking_events": ("event_type",),
    "customers": ("customer_type", "tier"),
    "locations": ("location_type",),
}
RELOADED_TABLES = ("packages", "tracking_events", "customers")
HISTOGRAM_BINS = {"weight_lbs": 50, "events_per_package": 30}
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Check the age of each source's latest load against its warning and error thresholds."""
    return freshness(RawTables(spark, data_dir), as_of)


def staging_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the source and staging test suites. Use `checks.all_passed` for the overall result."""
    views = Views.over(spark, data_dir)
    models = {f"raw_{table}": views.raw[table] for table in suites.RAW_IDS} | {
        "stg_packages": views.packages,
        "stg_tracking_events": views.scans(),
        "stg_customers": views.customers,
        "stg_locations": views.locations,
        "stg_drivers": staging.stage_fleet(views.raw["drivers"]),
        "stg_vehicles": staging.stage_fleet(views.raw["vehicles"]),
    }
    return run_checks(suites.SOURCE_TESTS | suites.STAGING_TESTS, models).drop(
        "offending_rows"
    )


def warehouse_model_tests(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Test the stored dimension, fact and feature tables. Builds a scratch warehouse if `warehouse_dir` is not set."""
    warehouse_root = warehouse_dir or build_scratch_warehouse(
        RawTables(spark, data_dir), as_of, suites.WAREHOUSE_TESTS
    )
    models = {
        name: get_model_table(spark, warehouse_root, name).read()
        for name in suites.WAREHOUSE_TESTS
    }
    return run_checks(suites.WAREHOUSE_TESTS, models).drop("offending_rows")


def value_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with a negative amount, a malformed email, an unknown state or an implausible transit time."""
    views = Views.over(spark, data_dir)
    return violations.find_rule_violations(
        views.deliveries, views.customers, views.locations, views.raw["state_codes"]
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, with counts that distinguish reloads, exact duplicates and changed records."""
    raw = RawTables(spark, data_dir)
    return union_by_name(
        violations.find_duplicate_ids(raw[table], table) for table in RELOADED_TABLES
    )


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified raw package rows with a null `package_id`."""
    return RawTables(spark, data_dir)["packages"].filter(F.col("package_id").isNull())


def orphan_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw package rows whose sender is missing from the customers table."""
    raw = RawTables(spark, data_dir)
    return violations.find_packages_without_sender(raw["packages"], raw["customers"])


def orphan_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender and recipient ids referenced by packages but missing from the customers table."""
    raw = RawTables(spark, data_dir)
    return violations.find_orphan_customer_ids(raw["packages"], raw["customers"])


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the main raw tables."""
    raw = RawTables(spark, data_dir)
    return union_by_name(
        profiles.count_nulls_per_column(raw[table], table) for table in CATEGORY_COLUMNS
    )


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in each reloaded raw table."""
    raw = RawTables(spark, data_dir)
    return union_by_name(
        profiles.count_duplicate_rows(raw[table], table) for table in RELOADED_TABLES
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and share of each raw categorical value."""
    raw = RawTables(spark, data_dir)
    return union_by_name(
        profiles.value_counts(raw[table], table, columns)
        for table, columns in CATEGORY_COLUMNS.items()
    )


def top_customer_states(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the states with the most customers."""
    customers = staging.clean_current_rows(
        RawTables(spark, data_dir)["customers"], staging.CUSTOMER_RULES, "address_state"
    )
    return profiles.get_top_states(customers, limit)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and exact quartiles of package weight and events per package."""
    raw = RawTables(spark, data_dir)
    summary_stats = describe(
        profiles.package_measures(raw["packages"], raw["tracking_events"]), QUARTILES
    )
    measures = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(HISTOGRAM_BINS))).alias("measure")
    )
    return measures.join(summary_stats, "measure", "left").withColumn(
        "value_count", or_zero("value_count")
    )


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of package weight and events per package."""
    raw = RawTables(spark, data_dir)
    return compute_histograms(
        profiles.package_measures(raw["packages"], raw["tracking_events"]),
        HISTOGRAM_BINS,
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of packages, customers, tracking events and locations."""
    views = Views.over(spark, data_dir)
    return profiles.summarize_staged_tables(
        views.packages,
        views.customers,
        get_distinct_ids(views.raw["tracking_events"]),
        views.locations,
    )
