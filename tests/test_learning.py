"""Test model accuracy on the holdout set and check for data leakage from after the cutoff."""

import json
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from parcelhouse.learning import deliveries, queries
from parcelhouse.learning.queries import HOLDOUT_START
from parcelhouse.plans.views import Views
from tests.support import Snapshot, at, index_by_key, customer, package, collect_rows


def compute_auc(rows: list[dict], label_column: str, score_column: str) -> float:
    """Return ROC AUC: the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    positive, negative = (
        np.array([row[score_column] for row in rows if row[label_column] is value])
        for value in (True, False)
    )
    return float(np.mean(np.sign(positive[:, None] - negative) / 2 + 0.5))


def delay_deliveries_from_cutoff(sample: Snapshot, output_dir) -> Snapshot:
    """Copy the sample, changing the outcomes of holdout packages and delaying their scans by one day."""
    packages = sample.expected("current_packages")
    scans = sample.expected("current_events")
    holdout_ids = {
        row["package_id"] for row in packages if row["created_at"] >= HOLDOUT_START
    }
    for row in packages:
        if row["package_id"] in holdout_ids:
            row |= {"status": "lost", "actual_delivery_date": date(2025, 6, 1)}
    for row in scans:
        if row["package_id"] in holdout_ids:
            row["event_timestamp"] += timedelta(days=1)
    return Snapshot.write(
        output_dir,
        packages=packages,
        tracking_events=scans,
        locations=sample.expected("locations"),
    )


def test_transit_time_model(spark, sample, tmp_path):
    scored = index_by_key(
        queries.transit_time_model(spark, sample.path, model_dir=f"{tmp_path}/model"),
        "package_id",
    )
    valid_rows = [
        row
        for row in sample.expected("int_deliveries_enriched")
        if row["delivered_at"] and 0 <= row["actual_transit_hours"] <= 720
    ]
    train, holdout = (
        [row for row in valid_rows if (row["created_at"] < HOLDOUT_START) is is_train]
        for is_train in (True, False)
    )
    assert scored.keys() == {row["package_id"] for row in holdout}
    for service in {row["service_type"] for row in holdout}:
        baseline_rows = [
            row for row in train if row["service_type"] == service
        ] or train
        baselines = [
            scored[row["package_id"]]["baseline_hours"]
            for row in holdout
            if row["service_type"] == service
        ]
        assert np.allclose(
            baselines, np.mean([row["actual_transit_hours"] for row in baseline_rows])
        )

    mae, baseline_mae = (
        np.mean(
            [
                abs(scored[row["package_id"]][column] - row["actual_transit_hours"])
                for row in holdout
            ]
        )
        for column in ("predicted_hours", "baseline_hours")
    )
    assert mae <= 0.7 * baseline_mae
    metrics = json.loads((tmp_path / "model/metrics.json").read_text())
    assert metrics == pytest.approx(
        {"mean_absolute_error": mae, "baseline_mean_absolute_error": baseline_mae}
    )

    delayed_snapshot = delay_deliveries_from_cutoff(sample, tmp_path / "other")
    rescored = index_by_key(
        queries.transit_time_model(spark, delayed_snapshot.path), "package_id"
    )
    common_ids = rescored.keys() & scored.keys()
    assert len(common_ids) > 500
    assert all(
        rescored[package_id]["predicted_hours"] == scored[package_id]["predicted_hours"]
        for package_id in common_ids
    )


def test_late_delivery_model(spark, sample, tmp_path):
    scored = index_by_key(
        queries.late_delivery_model(spark, sample.path, model_dir=f"{tmp_path}/model"),
        "package_id",
    )
    holdout = [
        row
        for row in sample.expected("stg_packages")
        if row["created_at"] >= HOLDOUT_START
    ]
    expected_labels = {
        row["package_id"]: None if row["is_on_time"] is None else not row["is_on_time"]
        for row in holdout
    }
    assert {
        package_id: row["is_late"] for package_id, row in scored.items()
    } == expected_labels
    auc = compute_auc(list(scored.values()), "is_late", "late_probability")
    assert auc >= 0.85
    metrics = json.loads((tmp_path / "model/metrics.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=1e-3)

    rescored = queries.late_delivery_model(
        spark, delay_deliveries_from_cutoff(sample, tmp_path / "other").path
    ).collect()
    probabilities = {
        package_id: row["late_probability"] for package_id, row in scored.items()
    }
    assert {row.package_id: row.late_probability for row in rescored} == probabilities


def test_customer_churn_model(spark, sample, tmp_path):
    scored = index_by_key(
        queries.customer_churn_model(spark, sample.path), "customer_id"
    )
    packages = sample.expected("current_packages")
    customers = sample.expected("customers")
    prior_packages = [row for row in packages if row["created_at"] < HOLDOUT_START]
    horizon_packages = [
        row
        for row in packages
        if timedelta(0) <= row["created_at"] - HOLDOUT_START < timedelta(days=90)
    ]
    prior_counts = Counter(row["sender_customer_id"] for row in prior_packages)
    retained_ids = {row["sender_customer_id"] for row in horizon_packages}
    known_senders = prior_counts.keys() & {row["customer_id"] for row in customers}
    expected = {
        customer_id: (prior_counts[customer_id], customer_id not in retained_ids)
        for customer_id in known_senders
    }
    assert {
        customer_id: (row["prior_packages"], row["churned"])
        for customer_id, row in scored.items()
    } == expected
    assert compute_auc(list(scored.values()), "churned", "churn_probability") >= 0.82

    rescored_df = queries.customer_churn_model(
        spark,
        Snapshot.write(tmp_path, packages=prior_packages, customers=customers).path,
    )
    probabilities = {
        customer_id: row["churn_probability"] for customer_id, row in scored.items()
    }
    assert {
        row.customer_id: row.churn_probability for row in rescored_df.collect()
    } == probabilities


def test_customer_clusters(spark, sample, tmp_path):
    rows = collect_rows(
        queries.customer_clusters(spark, sample.path, model_dir=str(tmp_path))
    )
    metrics = sample.expected("int_customer_metrics")
    senders = index_by_key(
        [row for row in metrics if row["lifetime_packages_sent"]], "customer_id"
    )
    assert senders.keys() == index_by_key(rows, "customer_id").keys()
    features = np.array(
        [[row["days_since_last_order"], row["packages"], row["spend"]] for row in rows]
    )
    rfm_columns = ("days_since_last_order", "lifetime_packages_sent", "lifetime_spend")
    assert np.allclose(
        features,
        [
            [senders[row["customer_id"]][column] for column in rfm_columns]
            for row in rows
        ],
    )

    points, labels = np.log1p(np.maximum(features, 0)), np.array(
        [row["cluster"] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.97
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 0.28 * (points**2).sum()
    assert np.allclose(
        json.loads((tmp_path / "clusters.json").read_text())["centres"],
        centroids,
        atol=0.05,
    )


@pytest.mark.parametrize("distinct", [1, 5, 6])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, tmp_path, distinct):
    customer_ids = [f"C{i}" for i in range(3 * distinct)]
    costs = {
        customer_id: 9.0 * (i % distinct) for i, customer_id in enumerate(customer_ids)
    }
    packages = [
        package(customer_id, sender_customer_id=customer_id, shipping_cost=cost)
        for customer_id, cost in costs.items()
    ]
    snapshot = Snapshot.write(
        tmp_path, packages=packages, customers=[*map(customer, customer_ids)]
    )
    assignments = {
        (row.spend, row.cluster)
        for row in queries.customer_clusters(spark, snapshot.path).collect()
    }
    assert len(assignments) == distinct
    assert {cluster for _, cluster in assignments} == set(range(min(distinct, 5)))


MODELS = [
    queries.transit_time_model,
    queries.late_delivery_model,
    queries.customer_churn_model,
    queries.customer_clusters,
]


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_edge_cases_and_empty_tables(spark, odd, empty, tmp_path, model):
    outputs = [
        row[-1] for row in model(spark, odd.path, model_dir=str(tmp_path)).collect()
    ]
    assert outputs and all(0 <= output <= 720 for output in outputs)
    assert model(spark, empty.path).isEmpty()
    with pytest.raises(FileExistsError):
        model(spark, odd.path, model_dir=str(tmp_path))


def test_saved_models_score_bookings_without_outcome_columns(spark, odd, tmp_path):
    views = Views.over(spark, odd.path)
    bookings_df = views.packages.drop(
        "status", "actual_delivery_date", "is_on_time", "transit_days"
    )
    for fit, add_features, score in [
        (
            queries.transit_time_model,
            deliveries.with_transit_inputs,
            deliveries.score_transit_hours,
        ),
        (
            queries.late_delivery_model,
            deliveries.with_lateness_inputs,
            deliveries.score_lateness,
        ),
    ]:
        model_dir = f"{tmp_path}/{fit.__name__}"
        holdout_scores = {
            row[0]: row[-1]
            for row in fit(
                spark, odd.path, at("2024-12-11T00:00:00"), model_dir
            ).collect()
        }
        booking_scores = {
            row.package_id: row[-1]
            for row in score(
                add_features(bookings_df, views.locations), model_dir
            ).collect()
        }
        assert holdout_scores and holdout_scores.items() < booking_scores.items()


def test_packages_are_scored_without_training_data(spark, tmp_path):
    snapshot = Snapshot.write(
        tmp_path, packages=[package("first ever", weight_lbs=float("nan"))]
    )
    assert queries.late_delivery_model(spark, snapshot.path).collect() == [
        ("first ever", False, 0.5)
    ]
