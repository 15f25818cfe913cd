"""Tests that warehouse jobs limit shuffle volume and storage without changing results. All rows are synthetic."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from parcelhouse.jobs.incremental import filter_to_packages
from parcelhouse.jobs.ingest import ingest_events
from parcelhouse.jobs.models import PUBLISHED_MODELS
from parcelhouse.jobs.warehouse import (
    build_models,
    get_model_table,
    build_table_inventory,
)
from parcelhouse.operators.current import current_rows
from parcelhouse.plans.queries import fact_tracking_events, stg_tracking_events
from parcelhouse.quality.checks import run_checks
from parcelhouse.quality.suites import WAREHOUSE_TESTS
from parcelhouse.serving.stored import look_up_packages
from parcelhouse.session import settings
from parcelhouse.sources.raw import SNAPSHOT_TIME, RawTables
from parcelhouse.sources.scratch import materialize
from tests.support import (
    Snapshot,
    assert_same_rows,
    index_by_key,
    package,
    make_scan_event,
)

NUM_SCANS = 12_000
FULL_AND_FINGERPRINT_PASSES = 2
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Measure the block's shuffle write `rows` and `bytes` with automatic broadcast joins disabled."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    shuffle_metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(spark, NO_BROADCAST_CONF):
            yield shuffle_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        stage_metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage)
        shuffle_metrics.update(
            rows=stage_metrics.shuffleWriteRecords(),
            bytes=stage_metrics.shuffleWriteBytes(),
        )


@pytest.fixture(scope="module")
def network(tmp_path_factory) -> Snapshot:
    """Write a snapshot with 20 scans per package, skewed to one hub. A few corrections change a scan's package and date."""
    location_ids = ["hub"] * 91 + [
        "door 1",
        "door 2",
        "door 3",
        "door 4",
        "nowhere",
        None,
    ]
    scans = [
        make_scan_event(
            f"E{n}",
            f"P{n // 20}",
            "in_transit",
            f"2024-12-{10 + n % 7}T0{n % 2}:00:00",
            location_id=location_ids[n % 97],
        )
        for n in range(NUM_SCANS)
    ]
    correction = {
        "package_id": "P1",
        "event_timestamp": "2024-12-01T00:00:00",
        "_loaded_at": "2024-12-30T00:00:00",
    }
    locations = [
        {"location_id": name, "state": name, "region": "west"}
        for name in location_ids[90:95]
    ]
    return Snapshot.write(
        tmp_path_factory.mktemp("network"),
        packages=[package("P1")],
        tracking_events=scans + [row | correction for row in scans[::100]],
        locations=locations,
    )


@pytest.fixture(scope="module")
def keyed_facts(spark):
    """Return fact rows with long string keys, including two nulls and one key that occurs three times."""
    event_key = F.when(
        F.col("id") > 1, F.md5(F.greatest("id", F.lit(4)).cast("string"))
    ).alias("event_key")
    return spark.range(50_000).select(
        event_key, F.col("id").alias("package_id"), F.current_date().alias("event_date")
    )


def test_package_filter_does_not_shuffle_unrelated_scans(spark, network):
    package_ids_df = spark.sql("SELECT 'P5' AS package_id")
    with shuffled(spark) as shuffle_metrics:
        filtered_tables = filter_to_packages(
            RawTables(spark, network.path), package_ids_df, materialize
        )
    assert sorted(
        row.event_id for row in filtered_tables["tracking_events"].collect()
    ) == [f"E{n}" for n in (100, *range(100, 120))]
    assert 0 < shuffle_metrics["rows"] < NUM_SCANS / 10


def test_prefilter_over_broadcast_limit_preserves_results(spark, network):
    events_df = RawTables(spark, network.path)["tracking_events"]
    with patch("parcelhouse.operators.sieve.BROADCAST_ROWS", 3), patch(
        "parcelhouse.operators.joins.TASK_ROWS", 1_000
    ):
        assert_same_rows(current_rows(events_df, sift=True), current_rows(events_df))


def test_event_gaps_are_computed_across_time_buckets(spark, network):
    assert_same_rows(
        stg_tracking_events(spark, network.path),
        network.expected("stg_tracking_events"),
    )


def test_ingested_scans_need_one_more_full_shuffle_and_use_zstd_at_every_step(
    spark, network, tmp_path
):
    raw = RawTables(spark, network.path)
    events_table = ingest_events(
        spark,
        f"{tmp_path}/none",
        f"{tmp_path}/raw_events",
        SNAPSHOT_TIME,
        raw["tracking_events"],
    )
    with shuffled(spark) as shuffle_metrics:
        raw = raw.replacing(tracking_events=events_table.read())
        build_models(raw, str(tmp_path), SNAPSHOT_TIME, ["fact_tracking_events"])
    assert shuffle_metrics["rows"] // NUM_SCANS == FULL_AND_FINGERPRINT_PASSES
    footers = [
        pq.read_metadata(path) for path in tmp_path.glob("**/*_events/**/*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_inventory_counts_long_keys_exactly_without_shuffling_them(spark, keyed_facts):
    with shuffled(spark) as shuffle_metrics:
        (row,) = build_table_inventory({"fact_tracking_events": keyed_facts}).collect()
    assert (row.row_count, row.distinct_keys, row.null_keys, row.stored_days) == (
        50_000,
        49_996,
        2,
        1,
    )
    assert 0 < shuffle_metrics["bytes"] < 16 * row.row_count


def test_detects_duplicates_without_shuffling_long_keys(spark, keyed_facts):
    table_name = "fact_tracking_events"
    with shuffled(spark) as shuffle_metrics:
        results = index_by_key(
            run_checks(
                {table_name: WAREHOUSE_TESTS[table_name]}, {table_name: keyed_facts}
            ),
            "column_name",
            "test",
        )
    assert {
        check: (row["failures"], row["offending_rows"], row["total_rows"])
        for check, row in results.items()
    } == {
        ("event_key", "unique"): (1, 3, 50_000),
        ("event_key", "not_null"): (2, 2, 50_000),
        ("package_id", "not_null"): (0, 0, 50_000),
    }
    assert 0 < shuffle_metrics["bytes"] < 16 * 50_000


def test_package_lookup_does_not_shuffle_unrelated_scans(spark, network, tmp_path):
    build_models(
        RawTables(spark, network.path), str(tmp_path), SNAPSHOT_TIME, PUBLISHED_MODELS
    )
    assert (
        get_model_table(spark, str(tmp_path), "fact_tracking_events").read().count()
        == NUM_SCANS
    )
    with shuffled(spark) as shuffle_metrics:
        (row,) = look_up_packages(
            str(tmp_path), spark.sql("SELECT 'P1' AS package_id")
        ).collect()
    assert (row.delivery_found, row.total_events) == (True, 140)
    assert 0 < shuffle_metrics["rows"] < NUM_SCANS / 10


@pytest.mark.parametrize("broadcast_rows", [2, 1_000])
def test_scan_facts_need_one_full_shuffle_regardless_of_location_count(
    spark, network, broadcast_rows
):
    with patch("parcelhouse.plans.facts.BROADCAST_ROWS", broadcast_rows), shuffled(
        spark
    ) as shuffle_metrics:
        facts_df = fact_tracking_events(spark, network.path)
    assert_same_rows(facts_df, network.expected("fact_tracking_events"))
    assert shuffle_metrics["rows"] // NUM_SCANS == FULL_AND_FINGERPRINT_PASSES
    assert (
        len(facts_df.inputFiles())
        <= 3 * facts_df.select("event_date").distinct().count()
    )
