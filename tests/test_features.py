"""Test quotes, the feature catalog and point-in-time features against hand-computed rows."""

import pytest

from parcelhouse.analytics.deliveries import enrich_packages_with_codes
from parcelhouse.features import queries
from parcelhouse.features.deliveries import quote_transit_hours
from parcelhouse.features.registry import (
    FEATURES,
    Feature,
    FeatureRegistry,
    describe_features,
)
from parcelhouse.plans.views import Views
from tests.support import (
    Snapshot,
    assert_same_rows,
    index_by_key,
    location,
    package,
    collect_rows,
    make_scan_event,
)

ROUTE_SCHEMA = "origin_region string, destination_region string, service_type string"


def test_point_in_time_features_use_actual_delivery_date_and_exclude_own_delivery(
    spark, tmp_path
):
    creation_times = {
        "early": "10T00:10",
        "same day": "10T08:00",
        "day 7": "16T08:00",
        "day 8": "17T08:00",
    }
    packages = [
        package(package_id, created_at=f"2024-12-{time}:00")
        for package_id, time in creation_times.items()
    ]
    scans = [make_scan_event("E", "early", "delivered", "2024-12-09T23:50:00")]
    snapshot = Snapshot.write(
        tmp_path,
        packages=packages,
        tracking_events=scans,
        locations=map(location, ["L1", "L2"]),
    )
    features_df = queries.route_features_point_in_time(spark, snapshot.path).drop(
        "created_date"
    )
    assert sorted(features_df.collect()) == [
        ("day 7", 1, 1, 0.0, 0.0, 1.0),
        ("day 8", 0, 1, 0.0, 0.0, 1.0),
        ("early", 0, 0, 48.0, 48.0, 0.85),
        ("same day", 1, 1, 0.0, 0.0, 1.0),
    ]


def test_every_valid_landing_row_gets_a_quote(spark, snapshot):
    def sort_key(row: dict) -> str:
        return str(list(row.values())[:-1])

    quotes = sorted(
        collect_rows(queries.quote_transit_time(spark, snapshot.path)), key=sort_key
    )
    expected = sorted(snapshot.expected("unrounded_transit_quotes"), key=sort_key)
    for quote, unrounded in zip(quotes, expected, strict=True):
        hours = quote.pop("quoted_hours")
        assert (
            hours
            == round(hours, 2)
            == pytest.approx(unrounded.pop("quoted_hours"), abs=0.00501)
        )
    assert_same_rows(quotes, expected)


def test_quote_request_does_not_require_id_date_or_flags(spark):
    history_rows = [
        ("a", "b", "GROUND", 10),
        ("a", "b", "GROUND", 30),
        ("a", "a", "GROUND", 0),
        (None, "b", "GROUND", 5),
    ]
    deliveries_df = spark.createDataFrame(
        history_rows, f"{ROUTE_SCHEMA}, actual_transit_hours bigint"
    )
    request_rows = [
        ("a", "b", "GROUND", 51.0),
        ("a", "a", "GROUND", 50.0),
        (None, "b", "GROUND", 1.0),
    ]
    requests_df = spark.createDataFrame(
        request_rows, f"{ROUTE_SCHEMA}, weight_lbs double"
    )

    def collect_quotes(df) -> list[tuple]:
        return sorted(
            quote_transit_hours(df, deliveries_df)
            .select("history_packages", "quoted_hours")
            .collect()
        )

    assert collect_quotes(requests_df) == [(0, 48.0), (1, 48.0), (2, 21.0)]
    assert collect_quotes(requests_df.selectExpr("*", "true AS is_weekend")) == [
        (0, 52.8),
        (1, 52.8),
        (2, 23.1),
    ]


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_feature_catalog_counts_null_source_rows(spark, request, tables):
    snapshot = request.getfixturevalue(tables)
    catalog = index_by_key(
        queries.feature_catalog(spark, snapshot.path), "feature_name"
    )
    assert catalog.keys() == {feature.name for feature in FEATURES}
    for entry in catalog.values():
        rows = snapshot.expected(
            entry["source_table"].replace("ftr_route_performance", "route_figures")
        )
        values = [row[entry["source_column"]] for row in rows]
        assert (entry["source_rows"], entry["null_rows"]) == (
            len(values),
            values.count(None),
        )
        assert entry["description"]
    non_numeric_types = {
        name: entry["feature_type"]
        for name, entry in catalog.items()
        if entry["feature_type"] != "numeric"
    }
    assert non_numeric_types == {
        "customer_segment": "categorical",
        "is_weekend": "boolean",
        "is_peak_season": "boolean",
    }
    assert catalog["is_peak_season"]["tags"] == "package,time,seasonal"


def test_registry_finds_lists_and_replaces_features(spark):
    registry = FeatureRegistry()
    assert (registry.find("is_weekend").type, registry.find("unknown")) == (
        "boolean",
        None,
    )
    assert registry.entities() == ["customer", "package", "route"]
    for column in ("old", "id"):
        registry.register(Feature("route_number", "route", "numbers", column, 0))
    assert registry.names("route") == [
        "route_avg_transit_hours",
        "route_on_time_rate",
        "route_number",
    ]
    (entry,) = describe_features(
        {"numbers": spark.range(3)}, [registry.find("route_number")]
    ).collect()
    assert (
        entry.source_column,
        entry.source_rows,
        FeatureRegistry().find("route_number"),
    ) == ("id", 3, None)


def test_code_enrichment_adds_labels_and_keeps_unmatched_packages(spark, odd):
    views = Views.over(spark, odd.path)
    enriched_df = enrich_packages_with_codes(
        views.routed_packages, views.raw["status_codes"], views.raw["state_codes"]
    )
    actual = index_by_key(enriched_df, "package_id")
    assert (
        actual.keys() == index_by_key(odd.expected("stg_packages"), "package_id").keys()
    )
    assert {
        row["status_category"]
        for row in actual.values()
        if row["status"] == "delivered"
    } == {"completed"}
    assert {
        row["status_category"]
        for row in actual.values()
        if row["status"] != "delivered"
    } == {None}
    assert {
        row["state_name"] for row in actual.values() if row["origin_state"] == "AA"
    } == {"State AA"}
