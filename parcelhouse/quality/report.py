"""Daily data quality report for the staged tables and freshness checks for the raw tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.codes import SERVICE_TYPES
from parcelhouse.functions.measures import case_when, or_zero
from parcelhouse.functions.times import timestamp_literal, whole_hours
from parcelhouse.operators.joins import lacking_match, union_by_name
from parcelhouse.sources.raw import RawTables
from parcelhouse.sources.schemas import LOADED_AT

MAX_STAGING_AGE_HOURS = 24

# (warn_after, error_after) thresholds, in hours, for the age of each source's latest load.
FRESHNESS_LIMITS = {
    "packages": (12, 24),
    "tracking_events": (2, 6),
    "customers": (24, 48),
    "locations": (24, 48),
}

_MICROSECONDS_PER_HOUR = 3_600_000_000


def build_staging_quality_report(
    packages: DataFrame, events: DataFrame, customers: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per staging check, with the observed value and a PASS, WARN or FAIL status."""
    age_hours = whole_hours(F.max("_transformed_at"), timestamp_literal(as_of))
    package_checks = [
        *_primary_key_checks("package_id"),
        _expect_zero("weight", F.count_if(F.col("weight_lbs") < 0), "FAIL"),
        _expect_zero(
            "service_type",
            F.count_if(~F.col("service_type").isin(*SERVICE_TYPES)),
            "WARN",
        ),
        _check_result(
            "freshness", age_hours, age_hours > MAX_STAGING_AGE_HOURS, "WARN"
        ),
    ]
    event_checks = [
        *_primary_key_checks("event_id"),
        _expect_zero(
            "timestamp", F.count_if(F.col("event_timestamp").isNull()), "FAIL"
        ),
    ]
    return union_by_name(
        [
            _evaluate_checks("stg_packages", packages, package_checks),
            _evaluate_checks("stg_tracking_events", events, event_checks),
            _count_orphans(
                "orphan_packages",
                packages.select(F.col("sender_customer_id").alias("customer_id")),
                customers,
            ),
            _count_orphans("orphan_events", events.select("package_id"), packages),
        ]
    )


def freshness(
    raw: RawTables,
    as_of: datetime,
    thresholds: Mapping[str, tuple[int, int]] = FRESHNESS_LIMITS,
) -> DataFrame:
    """Check the age of each source's latest load against its thresholds. An empty source gets the status 'error'."""
    age_micros = F.unix_micros(timestamp_literal(as_of)) - F.unix_micros(
        F.max(LOADED_AT)
    )
    latest_loads = union_by_name(
        raw[table].agg(
            F.lit(table).alias("table_name"),
            F.max(LOADED_AT).alias("last_loaded_at"),
            (age_micros / _MICROSECONDS_PER_HOUR).alias("age_hours"),
            F.lit(warn_after).cast("bigint").alias("warn_after_hours"),
            F.lit(error_after).cast("bigint").alias("error_after_hours"),
        )
        for table, (warn_after, error_after) in thresholds.items()
    )
    age_hours = F.col("age_hours")
    status_cases = [
        (age_hours <= F.col("warn_after_hours"), "pass"),
        (age_hours <= F.col("error_after_hours"), "warn"),
    ]
    return latest_loads.withColumn("status", case_when(status_cases, "error"))


def _check_result(
    name: str, observed: Column, is_violated: Column, severity: str
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        observed.alias("observed"),
        F.when(is_violated, severity).otherwise("PASS").alias("status"),
    )


def _expect_zero(name: str, count: Column, severity: str) -> Column:
    return _check_result(name, count, count > 0, severity)


def _primary_key_checks(id_column: str) -> list[Column]:
    row_count = F.count("*")
    return [
        _check_result("row_count", row_count, row_count == 0, "FAIL"),
        _expect_zero("null_pk", row_count - F.count(id_column), "FAIL"),
        _expect_zero("uniqueness", row_count - F.count_distinct(id_column), "FAIL"),
    ]


def _evaluate_checks(subject: str, df: DataFrame, checks: list[Column]) -> DataFrame:
    return df.agg(F.array(*checks).alias("findings")).select(
        F.lit(subject).alias("subject"), F.inline("findings")
    )


def _count_orphans(
    name: str, foreign_keys: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Count rows whose foreign key has no parent. Keys are pre-aggregated so that a hot key does not skew the join."""
    (join_key,) = foreign_keys.columns
    unmatched_df = lacking_match(
        foreign_keys.groupBy(join_key).count(), parent_df, join_key
    )
    return _evaluate_checks(
        "referential_integrity",
        unmatched_df,
        [_expect_zero(name, or_zero(F.sum("count")), "WARN")],
    )
