"""Tests for data quality checks and profiles against a plain Python reference, and for the quality report."""

import json
import math
from collections import Counter
from datetime import timedelta

import pytest

from parcelhouse.jobs import queries as jobs
from parcelhouse.jobs.quality import check_staging, validate_loads
from parcelhouse.jobs.staging import rebuild_staging
from parcelhouse.quality import checks, queries, suites
from parcelhouse.quality.profiles import count_nulls_per_column
from parcelhouse.sources.raw import SNAPSHOT_TIME, RawTables
from parcelhouse.sources.tables import Table
from tests.support import (
    Snapshot,
    at,
    index_by_key,
    customer,
    create_df,
    package,
    make_scan_event,
)


def find_invalid_values(check: checks.Check, rows: list[dict]) -> list:
    if check.test == "row_count":
        return [] if check.arguments[0] <= len(rows) <= check.arguments[1] else ["size"]
    values = [row[check.column] for row in rows]
    value_counts = Counter(values)
    is_invalid = {
        "unique": lambda value: value_counts[value] > 1,
        "accepted_values": lambda value: value not in check.arguments,
        "between": lambda value: not check.arguments[0] <= value <= check.arguments[1],
    }.get(check.test, lambda value: False)
    return [
        value
        for value in values
        if (check.test == "not_null" if value is None else is_invalid(value))
    ]


def assert_test_results(
    results_df, check_suites: checks.Suites, get_model_rows
) -> None:
    expected = {}
    for model, suite in check_suites.items():
        rows = get_model_rows(model)
        for check in suite:
            invalid_values = find_invalid_values(check, rows)
            failures = len(
                set(invalid_values) if check.test == "unique" else invalid_values
            )
            expected[model, check.column, check.test] = (
                failures,
                len(rows),
                "fail" if failures else "pass",
            )
    actual = index_by_key(results_df, "model", "column_name", "test")
    assert {
        key: (row["failures"], row["total_rows"], row["status"])
        for key, row in actual.items()
    } == expected


def test_staging_model_tests(spark, snapshot):
    check_suites = suites.SOURCE_TESTS | suites.STAGING_TESTS
    assert sum(map(len, check_suites.values())) == 38
    results_df = queries.staging_model_tests(spark, snapshot.path)
    assert_test_results(
        results_df,
        check_suites,
        lambda model: snapshot.expected(model.removeprefix("raw_")),
    )


def test_warehouse_model_tests(spark, snapshot):
    def get_model_rows(model: str) -> list[dict]:
        if model == "ftr_route_performance":
            return [
                {"route_key": i}
                for i, _ in enumerate(snapshot.expected("route_figures"))
            ]
        return snapshot.expected(model)

    assert sum(map(len, suites.WAREHOUSE_TESTS.values())) == 31
    assert_test_results(
        queries.warehouse_model_tests(spark, snapshot.path),
        suites.WAREHOUSE_TESTS,
        get_model_rows,
    )


@pytest.mark.parametrize(
    ("query", "prefix"),
    [(jobs.raw_validation_checkpoint, ""), (jobs.staged_validation_checkpoint, "stg_")],
)
def test_load_expectations(spark, snapshot, query, prefix):
    expected = []
    for table, suite in suites.LOAD_EXPECTATIONS.items():
        rows = snapshot.expected(prefix + table)
        for check in suite:
            invalid_count = len(find_invalid_values(check, rows))
            check_name = "in_set" if check.test == "accepted_values" else check.test
            expected.append(
                (
                    table,
                    check_name,
                    check.column,
                    len(rows),
                    invalid_count,
                    invalid_count == 0,
                )
            )
    assert len(expected) == 20
    assert sorted(map(tuple, query(spark, snapshot.path).collect())) == sorted(expected)


def test_relationship_violation_can_warn_without_failing(spark):
    tables = {
        "child": create_df(
            spark,
            [{"parent": value} for value in ("a", "gone", "gone", None)],
            {"parent": "string"},
        ),
        "parent": create_df(
            spark, [{"id": "a"}, {"id": "a"}, {"id": None}], {"id": "string"}
        ),
    }
    results_df = checks.run_checks(
        {"child": [checks.relationships("parent", "parent", "id", severity="warn")]},
        tables,
    )
    assert results_df.select("failures", "total_rows", "status").collect() == [
        (2, 4, "warn")
    ]
    assert checks.all_passed(results_df)
    assert not checks.all_passed(
        checks.run_checks(
            {"child": [checks.relationships("parent", "parent", "id")]}, tables
        )
    )


def test_missing_column_fails_exists_check_without_masking_other_checks(spark):
    suite = [
        checks.exists("absent"),
        checks.between("absent", 0, 1),
        checks.row_count(1, 2),
        *checks.key("id"),
    ]
    results_df = checks.run_checks({"numbers": suite}, {"numbers": spark.range(3)})
    assert {row.test for row in results_df.collect() if row.status == "fail"} == {
        "exists",
        "row_count",
    }
    assert results_df.count() == len(suite)


def test_checks_report_on_empty_tables(spark, empty):
    assert (
        queries.staging_model_tests(spark, empty.path)
        .filter("total_rows = 0 AND status = 'pass'")
        .count()
        == 38
    )


def test_rejects_unknown_check(spark):
    with pytest.raises(ValueError, match="no check named"):
        checks.run_checks(
            {"numbers": [checks.Check("prime", "id")]}, {"numbers": spark.range(3)}
        )


def test_validation_results_are_stored_by_run_timestamp(spark, odd, tmp_path):
    assert not validate_loads(
        RawTables(spark, odd.path), str(tmp_path), SNAPSHOT_TIME
    ).passed
    assert (
        Table(spark, f"{tmp_path}/load_expectations-20241231T120000Z").read().count()
        == 20
    )


def test_null_profile(spark, snapshot):
    expected = []
    for table in queries.CATEGORY_COLUMNS:
        rows = snapshot.expected(table)
        for column in rows[0]:
            null_count = sum(
                row[column] is None or row[column] != row[column] for row in rows
            )
            expected.append(
                (table, column, null_count, len(rows), null_count / len(rows))
            )
    assert len(expected) == 62
    assert sorted(
        map(tuple, queries.null_profile(spark, snapshot.path).collect())
    ) == sorted(expected)


def test_nan_counts_as_null_and_empty_table_has_no_null_rate(spark):
    df = create_df(
        spark,
        [{"x": math.nan}, {"x": None}, {"x": math.inf}, {"x": 0.0}],
        {"x": "double"},
    )
    assert count_nulls_per_column(df, "t").collect() == [("t", "x", 2, 4, 0.5)]
    assert count_nulls_per_column(df.limit(0), "t").collect() == [
        ("t", "x", 0, 0, None)
    ]


@pytest.mark.parametrize(
    ("hours", "status"),
    [(-1, "pass"), (12, "pass"), (12.01, "warn"), (24, "warn"), (24.01, "error")],
)
def test_freshness_status_changes_only_above_threshold(spark, odd, hours, status):
    as_of = at("2024-12-31T06:00:00") + timedelta(hours=hours)
    assert (
        index_by_key(queries.source_freshness(spark, odd.path, as_of), "table_name")[
            "packages"
        ]["status"]
        == status
    )


@pytest.mark.parametrize(("weight", "passed"), [(1.0, True), (-1.0, False)])
def test_quality_report_matches_check_results_and_is_idempotent(
    spark, tmp_path, weight, passed
):
    snapshot = Snapshot.write(
        tmp_path / "raw",
        packages=[package("P", weight_lbs=weight)],
        tracking_events=[
            make_scan_event("E", "unknown", "delivered", "2024-12-10T00:00:00")
        ],
        customers=[customer("C1")],
    )
    rebuild_staging(
        RawTables(spark, snapshot.path),
        f"{tmp_path}/staging",
        SNAPSHOT_TIME - timedelta(hours=25),
    )
    for _ in range(2):
        assert (
            check_staging(
                spark, f"{tmp_path}/staging", f"{tmp_path}/alerts", SNAPSHOT_TIME
            ).passed
            is passed
        )
    (report,) = (
        json.loads(path.read_text()) for path in (tmp_path / "alerts").glob("*.json")
    )
    assert (report["job"], report["time"]) == (
        "data_quality_checks",
        "2024-12-31T12:00:00+00:00",
    )
    assert (report["checks_passed"], len(report["checks"])) == (passed, 12)
    assert {
        row["check_name"] for row in report["checks"] if row["status"] == "WARN"
    } == {"freshness", "orphan_events"}
