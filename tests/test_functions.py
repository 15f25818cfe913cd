"""Test column expressions and business rules against manually verified values."""

import sys
from datetime import date

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelhouse.analytics.pricing import compute_weight_cost
from parcelhouse.analytics.volume import calendar_weight
from parcelhouse.features.customers import (
    CHURN_THRESHOLDS,
    VALUE_THRESHOLDS,
    customer_segments,
)
from parcelhouse.features.daily import DAILY_CHURN_THRESHOLDS, DAILY_VALUE_THRESHOLDS
from parcelhouse.features.routes import route_performance
from parcelhouse.functions import text, times
from parcelhouse.functions.json_values import parse_json_object
from parcelhouse.functions.measures import great_circle_miles
from parcelhouse.plans.views import Views
from parcelhouse.sources.raw import SNAPSHOT_TIME
from tests.support import (
    Snapshot,
    at,
    index_by_key,
    customer,
    create_df,
    location,
    package,
    collect_rows,
    make_scan_event,
)

X = "x"


def evaluate(spark, expression: Column, data_type: str, values: list) -> list:
    df = create_df(spark, [{X: value} for value in values], {X: data_type})
    return [
        row["result"] for row in collect_rows(df.select(expression.alias("result")))
    ]


def test_trimming_removes_all_unicode_whitespace_and_nothing_else(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = "".join(
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and chr(code) not in separators
    )
    content = "\N{ZERO WIDTH SPACE}a b"
    assert evaluate(
        spark,
        text.trimmed(X),
        "string",
        [whitespace + content + whitespace, whitespace, None],
    ) == [content, "", None]


def test_extracts_digits_from_phone_numbers(spark):
    # Fictitious phone numbers.
    phones = ["555-010-4567", "(555) 010-4567", "555.010.4567", "n/a", None]
    assert evaluate(spark, text.extract_digits(X), "string", phones) == [
        "5550104567"
    ] * 3 + ["", None]


def test_surrogate_keys_do_not_collide_on_nulls_or_separators(spark):
    pairs = [
        ("a-b", "c"),
        ("a", "b-c"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("null", "a"),
        ('a","b', "c"),
    ]
    df = spark.createDataFrame(pairs, "left string, right string")
    assert df.select(text.surrogate_key("left", "right")).distinct().count() == len(
        pairs
    )


def test_whole_hours_truncate_toward_zero(spark):
    end_times = [
        "2024-06-18T14:00:00",
        "2024-06-15T10:59:59.999999",
        "2024-06-15T09:00:01",
        "2024-06-15T07:30:00",
    ]
    hours = times.whole_hours(F.lit(at("2024-06-15T10:00:00")), X)
    assert evaluate(spark, hours, "timestamp", end_times) == [76, 0, 0, -2]


def test_parses_only_valid_iso_timestamps(spark):
    valid = {
        "2024-02-29T23:59:59": at("2024-02-29T23:59:59"),
        "2024-01-01T00:00:00.5Z": at("2024-01-01T00:00:00.5"),
        "2024-01-01T00:00:00.123456789+01:30": at("2023-12-31T22:30:00.123456"),
    }
    invalid = [
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01",
        " 2024-01-01T00:00:00",
        "now",
        "",
    ]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert (
        evaluate(spark, times.iso_timestamp(F.col(X)), "string", [*valid, *invalid])
        == expected
    )


def test_seasons_start_in_december(spark):
    days = [date(2024, month, 1) for month in (12, *range(1, 12))]
    assert evaluate(spark, times.season(X), "date", days) == [
        season for season in times.SEASONS for _ in range(3)
    ]


def test_duplicate_json_key_uses_last_value(spark):
    documents = ['{"a": 1, "a": 2}', ' {"A": 1} ', '{"a": 01}']
    assert evaluate(
        spark, parse_json_object(F.col(X), "a double"), "string", documents
    ) == [{"a": 2.0}, {"a": None}, None]


def test_great_circle_distance_for_quarter_equator_and_invalid_coordinates(spark):
    schema = dict.fromkeys(
        ("a_latitude", "a_longitude", "b_latitude", "b_longitude"), "double"
    )
    rows = [
        dict.fromkeys(schema, 0.0) | {"b_longitude": longitude}
        for longitude in (90.0, None, float("inf"))
    ]
    miles = [
        row[0]
        for row in create_df(spark, rows, schema)
        .select(great_circle_miles("a", "b"))
        .collect()
    ]
    assert miles == [pytest.approx(6218.5, abs=0.1), None, None]


def test_weight_bands_include_their_upper_bound(spark):
    costs = evaluate(
        spark,
        compute_weight_cost(F.col(X)),
        "double",
        [0.1, 1.0, 1.1, 5.0, 6.0, 20.0, 30.0],
    )
    assert costs == pytest.approx([3, 3, 5, 5, 8.5, 15.5, 18])


def test_calendar_weights(spark):
    days = [
        "2023-03-01",
        "2023-12-31",
        "2024-07-04",
        "2024-07-11",
        "2024-07-12",
        "2024-11-28",
    ]
    expected = [1.3, 0.6 * 1.5, 1.3 * 1.8, 1.3 * 0.9, 1.3, 1.3 * 1.5 * 2 * 1.8]
    assert evaluate(spark, calendar_weight(X), "date", days) == pytest.approx(expected)


def test_churn_risk_thresholds(spark):
    days_inactive = [None, 200, 180, 100, 70, 45, 30]
    assert evaluate(
        spark, CHURN_THRESHOLDS.risk(F.col(X)), "bigint", days_inactive
    ) == [0.9, 0.85, 0.6, 0.6, 0.4, 0.2, 0.05]
    assert evaluate(
        spark, DAILY_CHURN_THRESHOLDS.risk(F.col(X)), "bigint", days_inactive[1:]
    ) == [0.8, 0.5, 0.5, 0.3, 0.1, 0.1]


@pytest.mark.parametrize(
    ("scale", "figures", "score"),
    [
        (DAILY_VALUE_THRESHOLDS, (10, 60, 2000.0), 3.0),
        (DAILY_VALUE_THRESHOLDS, (45, 20, 500.0), 2.0),
        (DAILY_VALUE_THRESHOLDS, (100, 5, 50.0), 1.0),
        (VALUE_THRESHOLDS, (7, 50, 4999.999999999), 5.0),
        (VALUE_THRESHOLDS, (None, 0, 0.0), 1.0),
    ],
)
def test_value_scores(spark, scale, figures, score):
    assert spark.range(1).select(scale.score(*map(F.lit, figures))).first()[0] == score


def test_every_customer_segment_is_reachable(spark, tmp_path):
    # Expected segment -> (package count, cost per package, ship date).
    profiles = {
        "champion": (20, 500.0, "2024-10-15"),
        "loyal": (1, 5000.0, "2024-12-01"),
        "potential_loyalist": (1, 5000.0, "2024-11-30"),
        "recent": (1, 5.0, "2024-12-30"),
        "at_risk": (1, 1000.0, "2024-01-01"),
        "lost": (1, 999.99, "2024-01-01"),
        "new": (0, 0.0, ""),
        "regular": (2, 5.0, "2024-09-01"),
    }
    packages = [
        package(
            f"{segment}{i}",
            sender_customer_id=segment,
            shipping_cost=cost,
            created_at=f"{day}T00:00:00",
        )
        for segment, (count, cost, day) in profiles.items()
        for i in range(count)
    ]
    views = Views.over(
        spark,
        Snapshot.write(
            tmp_path, packages=packages, customers=[*map(customer, profiles)]
        ).path,
    )
    segments = index_by_key(
        customer_segments(views.customer_metrics, SNAPSHOT_TIME), "customer_id"
    )
    assert {
        customer_id: row["customer_segment"] for customer_id, row in segments.items()
    } == {segment: segment for segment in profiles}


def test_route_tiers_include_their_lower_bound(spark, tmp_path):
    late_counts = {"EXCELLENT": 1, "GOOD": 2, "AVERAGE": 4, "NEEDS_IMPROVEMENT": 5}
    packages = [
        package(
            f"{tier}{i}",
            service_type=tier,
            actual_delivery_date=f"2024-12-{16 if i < late_count else 15}",
        )
        for tier, late_count in late_counts.items()
        for i in range(20)
    ]
    scans = [
        make_scan_event(
            row["package_id"], row["package_id"], "delivered", "2024-12-14T10:00:00"
        )
        for row in packages
    ]
    snapshot = Snapshot.write(
        tmp_path, packages=packages, tracking_events=scans, locations=[location("L1")]
    )
    routes = index_by_key(
        route_performance(Views.over(spark, snapshot.path).deliveries, SNAPSHOT_TIME),
        "service_type",
    )
    assert {
        service: row["performance_tier"].upper() for service, row in routes.items()
    } == {t: t for t in late_counts}
