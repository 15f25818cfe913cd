"""Tests for the parameters of the serving queries and the feature registry."""

import shutil
from datetime import date

import pytest

from parcelhouse.cli import main
from parcelhouse.features.registry import (
    FEATURES,
    Feature,
    assemble_features,
    select_features,
)
from parcelhouse.jobs import queries as jobs
from parcelhouse.jobs.warehouse import get_model_table, build_scratch_warehouse
from parcelhouse.plans import queries as plans
from parcelhouse.quality.queries import warehouse_model_tests
from parcelhouse.serving import queries
from parcelhouse.serving.deliveries import (
    DeliveryFilter,
    get_delivery_page,
    find_delivery,
    summarize_deliveries,
)
from parcelhouse.serving.tracking import latest_scans, scan_history
from parcelhouse.sources import layouts
from parcelhouse.sources.raw import SNAPSHOT_TIME, RawTables
from tests.support import assert_same_rows, index_by_key, create_df


@pytest.fixture(scope="module")
def facts(spark, odd):
    return plans.fact_deliveries(spark, odd.path)


@pytest.fixture(scope="module")
def warehouse(spark, odd) -> str:
    return build_scratch_warehouse(RawTables(spark, odd.path), SNAPSHOT_TIME)


@pytest.fixture(scope="module")
def requests_only(odd, tmp_path_factory) -> str:
    """Return a snapshot directory containing only request data, with no raw tables."""
    requests_dir = tmp_path_factory.mktemp("requests")
    shutil.copy(f"{odd.path}/package_drops.parquet", requests_dir)
    return str(requests_dir)


@pytest.mark.parametrize(
    ("query", "arguments"),
    [
        (queries.delivery_lookup, ["tied"]),
        (queries.list_deliveries, [DeliveryFilter(), 5, 2]),
        (queries.delivery_summary, []),
        (queries.tracking_history, []),
        (queries.tracking_history, ["tied"]),
        (queries.tracking_history, ["local"]),
        (queries.latest_tracking_event, ["padded"]),
        (queries.customer_features_lookup, ["C1"]),
        (queries.customer_features_batch, []),
        (queries.delivery_features_lookup, ["tied"]),
        (queries.delivery_training_set, [date(2024, 1, 1), date(2024, 12, 31)]),
        (queries.route_features_lookup, []),
        (queries.busy_routes, [1]),
        (queries.underperforming_routes, []),
        (jobs.compute_features, []),
        (jobs.data_quality_checks, []),
    ],
)
def test_warehouse_only_results_match_raw_table_results(
    spark, odd, warehouse, requests_only, query, arguments
):
    warehouse_df = query(spark, requests_only, *arguments, warehouse_dir=warehouse)
    assert_same_rows(warehouse_df, query(spark, odd.path, *arguments))


def test_cli_serves_from_warehouse(spark, odd, warehouse, requests_only, tmp_path):
    command = [
        "query",
        requests_only,
        "serve_from_warehouse",
        "--warehouse-dir",
        warehouse,
    ]
    assert main([*command, "--output", f"{tmp_path}/answers"]) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/answers"), odd.expected("serve_from_warehouse")
    )
    with pytest.raises(SystemExit, match="takes no package_id"):
        main([*command, "--package-id", "tied"])


def test_duplicate_key_in_fact_table_fails_uniqueness_check(
    spark, warehouse, requests_only, tmp_path
):
    warehouse_copy = str(shutil.copytree(warehouse, tmp_path / "copy"))
    fact_table = get_model_table(
        spark, warehouse_copy, "fact_deliveries", layouts.FACT_DELIVERIES
    )
    fact_table.append(fact_table.read().filter("package_id = 'tied'"))
    results_df = warehouse_model_tests(
        spark, requests_only, warehouse_dir=warehouse_copy
    )
    failed_df = results_df.filter(
        "model = 'fact_deliveries' AND status = 'fail'"
    ).select("column_name", "test", "failures")
    assert sorted(failed_df.collect()) == [
        ("package_id", "unique", 1),
        ("package_key", "unique", 1),
    ]


@pytest.mark.parametrize(
    ("package_id", "rows"),
    [("tied", 1), ("", 1), ("TIED", 0), ("tied ", 0), ("' OR ''='", 0)],
)
def test_package_id_is_matched_as_exact_literal(facts, package_id, rows):
    assert find_delivery(facts, package_id).count() == rows


@pytest.mark.parametrize(
    ("wanted", "ids"),
    [
        (DeliveryFilter(service_type=""), {"zero"}),
        (
            DeliveryFilter(
                status="returned", origin_state="AA", destination_state="AA"
            ),
            {"same-state"},
        ),
        (DeliveryFilter(status="returned", destination_state="BB"), set()),
        (DeliveryFilter(first_date=date(2024, 12, 28)), {"weekend"}),
        (DeliveryFilter(last_date=date(2023, 12, 10)), {"local", "before-calendar"}),
    ],
)
def test_applies_only_specified_filters(facts, wanted, ids):
    actual = index_by_key(get_delivery_page(facts, wanted), "package_id")
    assert {
        package_id: row["total_matches"] for package_id, row in actual.items()
    } == dict.fromkeys(ids, len(ids))


@pytest.mark.parametrize(("limit", "offset"), [(0, 0), (1_001, 0), (10, -1)])
def test_rejects_invalid_pagination(facts, limit, offset):
    with pytest.raises(ValueError, match="must"):
        get_delivery_page(facts, limit=limit, offset=offset)


def test_summary_without_date_range_includes_all_packages(facts):
    assert summarize_deliveries(facts).first().total_packages == facts.count()


def test_serves_single_package_scans_from_fact_table(spark, odd):
    tables = plans.fact_tracking_events(spark, odd.path), plans.dim_locations(
        spark, odd.path
    )
    for query, statement_name in [
        (scan_history, "tracking_history"),
        (latest_scans, "latest_tracking_event"),
    ]:
        expected = [
            row for row in odd.expected(statement_name) if row["package_id"] == "tied"
        ]
        assert_same_rows(query(*tables, "tied"), expected)


def test_history_excludes_scan_reassigned_to_another_package(spark, odd):
    assert queries.tracking_history(spark, odd.path, "local").isEmpty()


def test_training_set_respects_limit(spark, odd):
    training_df = queries.delivery_training_set(
        spark, odd.path, date(2024, 12, 11), date(2024, 12, 28), limit=1
    )
    assert list(index_by_key(training_df, "package_id")) == ["at-midnight"]


def test_route_thresholds_are_configurable(spark, sample):
    routes = sample.expected("route_figures")
    assert queries.busy_routes(spark, sample.path, min_packages=1).count() == len(
        routes
    )
    busy_routes = sample.expected("busy_routes")
    assert queries.underperforming_routes(
        spark, sample.path, threshold=1.1
    ).count() == len(busy_routes)


def test_features_are_selected_by_entity_or_any_tag():
    def get_feature_names(**filters) -> set[str]:
        return {feature.name for feature in select_features(**filters)}

    assert select_features() == list(FEATURES)
    assert (
        get_feature_names(entity="route")
        == get_feature_names(tags=["route"])
        == {"route_avg_transit_hours", "route_on_time_rate"}
    )
    assert get_feature_names(tags=["risk", "seasonal"]) == {
        "customer_churn_risk",
        "is_peak_season",
    }
    assert get_feature_names(entity="package", tags=["time"]) == {
        "is_weekend",
        "is_peak_season",
    }


def test_custom_feature_uses_default_when_null_or_missing(spark):
    scores_df = spark.createDataFrame(
        [("a", 9), ("b", None)], "customer_id string, score bigint"
    )
    requests_df = create_df(
        spark,
        [{"customer_id": customer_id} for customer_id in ("a", "b", "c", None)],
        {"customer_id": "string"},
    )
    features_df = assemble_features(
        requests_df,
        {"scores": scores_df},
        [Feature("loyalty", "customer", "scores", "score", -1)],
    )
    assert dict(features_df.collect()) == {"a": 9, "b": -1, "c": -1, None: -1}
