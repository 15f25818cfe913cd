"""Check that approximate and rounded results are within their stated tolerances of the exact values."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parcelhouse.analytics.facilities import estimate_packages_per_location
from parcelhouse.analytics.queries import (
    approx_lane_transit_quantiles,
    approx_packages_per_location,
)
from parcelhouse.codes import ROUTE_KEYS
from parcelhouse.features.queries import ftr_route_performance, predict_transit_time
from parcelhouse.serving.queries import route_features_lookup
from tests.support import assert_same_rows, at, index_by_key, collect_rows


def group_timed_deliveries(snapshot, *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in snapshot.expected("int_deliveries_enriched"):
        if row["actual_transit_hours"] is not None:
            groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def get_hours_near_quantile(
    deliveries: list[dict], quantile: float, rank_error: float
) -> list[int]:
    hours = sorted(row["actual_transit_hours"] for row in deliveries)
    return hours[
        math.ceil((quantile - rank_error) * len(hours))
        - 1 : math.ceil((quantile + rank_error) * len(hours))
    ]


def test_route_performance(spark, snapshot):
    routes_df = ftr_route_performance(spark, snapshot.path)
    expected = snapshot.expected("route_figures")
    assert_same_rows(routes_df.select(*expected[0]), expected)
    assert None not in index_by_key(routes_df, "route_key")
    groups = group_timed_deliveries(snapshot, *ROUTE_KEYS)
    for key, route in index_by_key(routes_df, *ROUTE_KEYS).items():
        assert route["median_transit_hours"] in get_hours_near_quantile(
            groups[key], 0.5, 0.01
        )
        assert route["p90_transit_hours"] in get_hours_near_quantile(
            groups[key], 0.9, 0.01
        )
        for column in ("shipping_cost", "weight_lbs"):
            mean = sum(row[column] for row in groups[key]) / len(groups[key])
            assert route[f"avg_{column}"] == pytest.approx(mean, abs=0.00501)


def test_route_lookup_matches_feature_table_row(spark, odd):
    (actual,) = collect_rows(route_features_lookup(spark, odd.path))
    assert (
        actual.items()
        <= index_by_key(ftr_route_performance(spark, odd.path), *ROUTE_KEYS)[
            "south", "west", "GROUND"
        ].items()
    )
    assert route_features_lookup(spark, odd.path, "west", "south").isEmpty()


def test_transit_predictions(spark, snapshot):
    predictions = collect_rows(predict_transit_time(spark, snapshot.path))
    expected = index_by_key(
        snapshot.expected("unrounded_transit_predictions"), "package_id"
    )
    for row in predictions:
        hours = row.pop("predicted_transit_hours")
        exact_hours = expected[row["package_id"]].pop("predicted_transit_hours")
        assert hours == round(hours, 2) == pytest.approx(exact_hours, abs=0.00501)
    assert_same_rows(predictions, list(expected.values()))


def test_lane_quantiles(spark, snapshot):
    key_columns = ("origin_state", "destination_state", "service_type")
    lanes = index_by_key(
        approx_lane_transit_quantiles(spark, snapshot.path), *key_columns
    )
    groups = group_timed_deliveries(snapshot, *key_columns)
    assert lanes.keys() == groups.keys()
    for key, lane in lanes.items():
        hours = [row["actual_transit_hours"] for row in groups[key]]
        assert (lane["packages"], lane["min_hours"], lane["max_hours"]) == (
            len(hours),
            min(hours),
            max(hours),
        )
        for percentile in (50, 90, 99):
            assert lane[f"p{percentile}_hours"] in get_hours_near_quantile(
                groups[key], percentile / 100, 0.005
            )


def test_packages_per_location(spark, snapshot):
    scanned_ids = defaultdict(list)
    for row in snapshot.expected("tracking_events"):
        if row["location_id"] is not None:
            for period in (f"{row['event_timestamp']:%Y-%m}", "all"):
                scanned_ids[row["location_id"], period].append(row["package_id"])
    estimates = index_by_key(
        approx_packages_per_location(spark, snapshot.path), "location_id", "period"
    )
    assert {key: row["scan_rows"] for key, row in estimates.items()} == {
        key: len(ids) for key, ids in scanned_ids.items()
    }
    for key, ids in scanned_ids.items():
        assert estimates[key]["approx_packages"] == pytest.approx(
            len(set(ids)), rel=0.05, abs=2
        )


def test_high_cardinality_estimates_are_accurate_and_unaffected_by_duplicates_or_partitioning(
    spark,
):
    # Location n has 2 ** n packages: those where floor(log2(id)) == n.
    events_df = spark.range(1, 2**17).select(
        F.floor(F.log2(F.col("id") + 0.5)).cast("string").alias("location_id"),
        F.col("id").cast("string").alias("package_id"),
        F.lit(at("2024-01-01T00:00:00")).alias("event_timestamp"),
    )
    estimates = collect_rows(estimate_packages_per_location(events_df.coalesce(1)))
    for row in estimates:
        assert row["approx_packages"] == pytest.approx(
            2 ** int(row["location_id"]), rel=0.03
        )
    actual_df = estimate_packages_per_location(
        events_df.union(events_df).repartition(13)
    )
    assert_same_rows(
        actual_df, [row | {"scan_rows": 2 * row["scan_rows"]} for row in estimates]
    )


@pytest.mark.parametrize(
    "query",
    [
        ftr_route_performance,
        predict_transit_time,
        approx_lane_transit_quantiles,
        approx_packages_per_location,
    ],
)
def test_empty_tables_return_no_rows(spark, empty, query):
    assert query(spark, empty.path).isEmpty()
