"""Definitions of the materialized warehouse models, with their dependencies and storage layouts."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.features.customers import customer_segments
from parcelhouse.features.deliveries import delivery_prediction_features, route_history
from parcelhouse.features.routes import route_performance
from parcelhouse.plans import dimensions, facts, staging
from parcelhouse.plans.customers import customer_metrics
from parcelhouse.sources import layouts
from parcelhouse.sources.tables import Layout

# Maps each model name prefix to its layer directory.
LAYERS = {
    "stg": "staging",
    "int": "staging",
    "dim": "warehouse",
    "fact": "warehouse",
    "ftr": "features",
}

# Models that analysts and applications read, mapped to their date partition column, if any.
PUBLISHED_MODELS = {
    "dim_customers": None,
    "dim_locations": None,
    "dim_drivers": None,
    "dim_date": None,
    "fact_deliveries": layouts.FACT_DELIVERIES.day,
    "fact_tracking_events": layouts.FACT_TRACKING_EVENTS.day,
    "ftr_delivery_predictions": layouts.DELIVERY_PREDICTIONS.day,
    "ftr_customer_segments": None,
    "ftr_route_performance": None,
}


@dataclass(frozen=True)
class Model:
    """A model definition. `plan` takes one DataFrame per name in `inputs`, each an upstream model or a raw table.

    `increment` is the (key, time column) pair used to update a fact table incrementally.
    `grouped` indicates that the plan already clusters its rows by the layout's partition date.
    """

    plan: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    layout: Layout = Layout()
    increment: tuple[str, str] | None = None
    grouped: bool = False


def get_model_layer(name: str) -> str:
    return LAYERS[name.partition("_")[0]]


def define_warehouse_models(spark: SparkSession, as_of: datetime) -> dict[str, Model]:
    """Return all models in dependency order. Staging is materialized so raw data is deduplicated only once."""
    return {
        "stg_packages": Model(
            partial(staging.stage_packages, as_of=as_of, sift=True), ("packages",)
        ),
        "stg_tracking_events": Model(
            staging.stage_tracking_events, ("tracking_events",), layouts.STAGED_EVENTS
        ),
        "stg_customers": Model(staging.stage_customers, ("customers",)),
        "stg_locations": Model(staging.stage_locations, ("locations",)),
        "stg_drivers": Model(staging.stage_fleet, ("drivers",)),
        "stg_vehicles": Model(staging.stage_fleet, ("vehicles",)),
        "int_customer_metrics": Model(
            partial(customer_metrics, as_of=as_of), ("stg_customers", "stg_packages")
        ),
        "dim_customers": Model(
            dimensions.customer_dimension,
            ("int_customer_metrics",),
            layouts.DIM_CUSTOMERS,
        ),
        "dim_locations": Model(dimensions.location_dimension, ("stg_locations",)),
        "dim_drivers": Model(dimensions.driver_dimension, ("drivers",)),
        "dim_date": Model(partial(dimensions.date_dimension, spark)),
        "fact_deliveries": Model(
            partial(facts.delivery_facts, as_of=as_of, grouped=True),
            (
                "stg_packages",
                "stg_tracking_events",
                "dim_customers",
                "dim_locations",
                "dim_drivers",
            ),
            layouts.FACT_DELIVERIES,
            increment=("package_id", "created_at"),
            grouped=True,
        ),
        "fact_tracking_events": Model(
            partial(facts.event_facts, as_of=as_of),
            ("stg_tracking_events", "dim_locations", "dim_drivers"),
            layouts.FACT_TRACKING_EVENTS,
            increment=("event_id", "event_timestamp"),
            grouped=True,
        ),
        # Materialized so Spark knows its size and broadcasts it instead of shuffling the facts by route.
        "int_route_history": Model(
            partial(route_history, as_of=as_of), ("fact_deliveries",)
        ),
        "ftr_delivery_predictions": Model(
            partial(delivery_prediction_features, as_of=as_of),
            ("fact_deliveries", "int_route_history"),
            layouts.DELIVERY_PREDICTIONS,
        ),
        "ftr_customer_segments": Model(
            partial(customer_segments, as_of=as_of), ("int_customer_metrics",)
        ),
        "ftr_route_performance": Model(
            partial(route_performance, as_of=as_of), ("fact_deliveries",)
        ),
    }


def select_with_upstream(
    models: dict[str, Model], selection: Collection[str]
) -> dict[str, Model]:
    """Return the selected models and all their upstream dependencies."""
    if unknown_names := set(selection) - set(models):
        raise ValueError(f"There is no model named {', '.join(sorted(unknown_names))}.")
    required_names = set(selection)
    for name in reversed(models):
        if name in required_names:
            required_names.update(models[name].inputs)
    return {name: model for name, model in models.items() if name in required_names}
