"""Tests for physical plan properties that determine performance on large and skewed tables."""

import re
from collections import Counter
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.catalog import discover_queries
from parcelhouse.operators.joins import (
    having_match,
    lacking_match,
    look_up,
    look_up_nullable_key,
)
from parcelhouse.plans import queries as plans
from parcelhouse.plans.staging import stage_tracking_events
from parcelhouse.plans.views import Views
from parcelhouse.serving import queries as serving
from parcelhouse.serving.deliveries import summarize_deliveries
from parcelhouse.session import settings
from tests.support import assert_same_rows, create_df, make_scan_event

# Simulate cluster scale: disable automatic broadcast joins and lower the thresholds for splitting skewed partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}

# Route-level aggregates fit under this broadcast threshold, but package-level tables do not.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "20k"}


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("\n+- == Initial Plan ==")[0]
        )


@pytest.mark.parametrize("join", [look_up, having_match, lacking_match])
def test_skew_join_applies_when_right_side_is_grouped_by_join_key(spark, join):
    with settings(spark, LARGE_SCALE_CONF):
        join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
        skewed_df = spark.range(60_000, numPartitions=8).select("id", join_key)
        assert "skew=true" in get_final_plan(
            join(skewed_df, spark.range(100).groupBy(join_key).count(), "key")
        )


def test_null_join_keys_are_distributed_without_aqe_and_never_match(spark):
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        df = spark.range(3_200).withColumn("key", F.when(F.col("id") == 7, 1))
        lookup_df = spark.range(10).selectExpr("id AS key", "true AS found")
        joined_rows = (
            look_up_nullable_key(df, lookup_df, "key", row_id="id")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert [row.id for row in joined_rows if row.found] == [7]
    assert (
        len(joined_rows) == 3_200
        and max(Counter(row.task for row in joined_rows).values()) < 200
    )


def test_skewed_package_events_are_split_across_partitions(spark):
    template_df = create_df(
        spark,
        [make_scan_event("E", "P", "in_transit", "2024-12-10T00:00:00")],
        "tracking_events",
    )
    number = F.col("number")
    events_df = (
        template_df.withColumn(
            "number", F.explode(F.sequence(F.lit(1), F.lit(150_000)))
        )
        .withColumn("event_id", number.cast("string"))
        .withColumn(
            "package_id",
            F.when(number % 3 == 0, "hot").otherwise(
                F.floor(number / 9).cast("string")
            ),
        )
        .drop("number")
    )
    with settings(spark, LARGE_SCALE_CONF):
        staged_df = stage_tracking_events(events_df).withColumn(
            "task", F.spark_partition_id()
        )
        partition_counts = (
            staged_df.filter("package_id = 'hot'")
            .groupBy("task")
            .agg(F.count("hours_since_last_event"))
            .collect()
        )
    assert sum(gap_count for _, gap_count in partition_counts) == 50_000 - 1
    assert max(gap_count for _, gap_count in partition_counts) < 20_000


def test_delivery_facts_are_correct_without_broadcast_joins(spark, odd):
    with settings(spark, LARGE_SCALE_CONF):
        facts_df = Views.over(spark, odd.path).delivery_facts
        assert not re.search(
            "Broadcast|CartesianProduct|Python", get_final_plan(facts_df)
        )
        assert_same_rows(facts_df, odd.expected("fact_deliveries"))


def test_lookup_pushes_filter_down_to_scan(spark, odd):
    assert "EqualTo(package_id,tied)" in get_final_plan(
        serving.delivery_lookup(spark, odd.path, "tied")
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (serving.tracking_history, "package_id,tied"),
        (serving.latest_tracking_event, "package_id,tied"),
        (serving.customer_features_lookup, "sender_customer_id,C1"),
    ],
)
def test_lookup_filters_before_deduplication(spark, odd, query, pushed):
    plan = get_final_plan(query(spark, odd.path, pushed.partition(",")[2]))
    assert f"EqualTo({pushed})" in plan and re.search(
        r"LessThanOrEqual\((event|package)_id,", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "ftr_delivery_predictions",
        "predict_transit_time",
        "quote_transit_time",
        "delivery_training_set",
        "daily_delivery_features",
        "transit_time_model",
    ],
)
def test_packages_are_not_shuffled_by_route_or_service(spark, sample, name):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), patch(
        "parcelhouse.features.queries.published", lambda df, *_: df
    ):
        plan = get_final_plan(discover_queries()[name](spark, sample.path))
    assert re.search(r"BroadcastHashJoin \[[^\]]*service_type", plan)
    assert not re.search(r"Exchange hashpartitioning\([^)]*service_type", plan)


@pytest.mark.parametrize("facts", ["delivery_facts", "event_facts"])
def test_foreign_key_existence_checks_do_not_shuffle_facts(spark, sample, facts):
    with settings(
        spark,
        LOW_BROADCAST_THRESHOLD_CONF | {"spark.sql.autoBroadcastJoinThreshold": "3k"},
    ):
        plan = get_final_plan(getattr(Views.over(spark, sample.path), facts))
    assert re.search(r"BroadcastHashJoin \[.*driver_id", plan)
    assert not re.search(
        r"Exchange hashpartitioning\(coalesce|customers\.parquet|drivers\.parquet", plan
    )


def test_unused_free_text_columns_are_pruned(spark, odd):
    assert not re.search(
        "notes|special_instructions",
        get_final_plan(plans.int_deliveries_enriched(spark, odd.path)),
    )


def test_joins_for_unused_columns_are_eliminated(spark, odd):
    plan = get_final_plan(
        Views.over(spark, odd.path).delivery_facts.select("package_id", "status")
    )
    assert "Join" not in plan


def test_date_filter_prunes_partitions(spark, odd):
    summary_df = summarize_deliveries(
        plans.fact_deliveries(spark, odd.path), date(2024, 12, 24)
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*created_date#\d+ >= 2024-12-24",
        get_final_plan(summary_df),
    )
