"""Fact tables of the star schema. Natural keys are kept alongside surrogate keys, so serving a fact needs no join."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.text import surrogate_key
from parcelhouse.functions.times import date_key, timestamp_literal
from parcelhouse.operators.joins import (
    BROADCAST_ROWS,
    apply_join_strategy,
    lacking_match,
    look_up,
    look_up_nullable_key,
)
from parcelhouse.plans.deliveries import enrich_deliveries
from parcelhouse.session import run_concurrently
from parcelhouse.sources import layouts
from parcelhouse.sources.scratch import materialize

_DELIVERY_COLUMNS = """
    package_key package_id tracking_number
    sender_customer_id recipient_customer_id origin_location_id destination_location_id
    sender_customer_key recipient_customer_key origin_location_key destination_location_key
    driver_key ship_date_key delivery_date_key
    service_type status route_type origin_state destination_state origin_region destination_region
    weight_lbs volume_cubic_in transit_days actual_transit_hours shipping_cost declared_value
    total_tracking_events exception_count days_late is_on_time signature_required is_fragile is_hazardous
    created_at created_date estimated_delivery_date actual_delivery_date delivered_at _updated_at
""".split()

_EVENT_COLUMNS = """
    event_key event_id package_id location_id driver_id location_key driver_key event_date_key
    event_type event_timestamp event_date event_hour location_state location_region
    hours_since_last_event latitude longitude notes _updated_at
""".split()

# Maps each surrogate key to its natural key. Until after the last shuffle, the surrogate key column only holds a flag
# for whether the id exists in the dimension: the keys are wider than the rest of the row, and do not compress.
_DELIVERY_REFERENCES = {
    "sender_customer_key": "sender_customer_id",
    "recipient_customer_key": "recipient_customer_id",
    "origin_location_key": "origin_location_id",
    "destination_location_key": "destination_location_id",
    "driver_key": "delivery_driver_id",
}
_EVENT_REFERENCES = {"location_key": "location_id", "driver_key": "driver_id"}


def delivery_facts(
    packages: DataFrame,
    scans: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
    drivers: DataFrame,
    as_of: datetime,
    loads: tuple[DataFrame, DataFrame] | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Build one fact row per staged package from staged scans and three dimensions. Orphan ids get null keys.

    Pass the raw packages and scans as `loads` when the staged ones are expensive to compute. With `grouped`, the
    output is clustered by date, ready to be written.
    """
    package_loads, scan_loads = loads or (packages, scans)
    orphan_checks = [
        partial(
            _find_orphan_ids,
            customers,
            "customer_id",
            package_loads,
            "sender_customer_id",
            "recipient_customer_id",
        ),
        partial(_find_orphan_ids, drivers, "driver_id", scan_loads, "driver_id"),
    ]
    orphan_customer_ids, orphan_driver_ids = run_concurrently(
        packages.sparkSession, orphan_checks
    )
    location_lookup = locations.withColumn("location_key", F.lit(True))
    if (
        location_lookup.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        != "-1"
    ):
        location_lookup = apply_join_strategy(location_lookup, location_lookup.count())
    facts = enrich_deliveries(packages, scans, location_lookup, "location_key")
    for role in ("sender", "recipient"):
        facts = _with_match_flag(
            facts,
            f"{role}_customer_key",
            f"{role}_customer_id",
            orphan_customer_ids,
            "package_id",
        )
    facts = _with_match_flag(
        facts, "driver_key", "delivery_driver_id", orphan_driver_ids, "package_id"
    )
    facts = layouts.FACT_DELIVERIES.grouped(facts) if grouped else facts
    derived_columns = _keys(_DELIVERY_REFERENCES) | {
        "package_key": surrogate_key("package_id"),
        "ship_date_key": date_key("created_date"),
        "delivery_date_key": date_key("actual_delivery_date"),
        "_updated_at": timestamp_literal(as_of),
    }
    return facts.withColumns(derived_columns).selectExpr(*_DELIVERY_COLUMNS)


def event_facts(
    events: DataFrame,
    locations: DataFrame,
    drivers: DataFrame,
    as_of: datetime,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Build one fact row per staged event, with location and driver keys. Orphan ids get null keys.

    Pass the raw events as `loads` when the staged ones are expensive to compute. Staged events are range
    partitioned by time, and the facts preserve that clustering, ready to be written by date.
    """
    loads = events if loads is None else loads
    orphan_driver_ids = _find_orphan_ids(drivers, "driver_id", loads, "driver_id")
    orphan_count = orphan_driver_ids.count()
    facts = _with_location_attributes(events, locations, loads)
    facts = _with_match_flag(
        facts,
        "driver_key",
        "driver_id",
        apply_join_strategy(orphan_driver_ids, orphan_count),
        "event_id",
    )
    if orphan_count > BROADCAST_ROWS:
        facts = layouts.FACT_TRACKING_EVENTS.grouped(facts)
    derived_columns = _keys(_EVENT_REFERENCES) | {
        "event_key": surrogate_key("event_id"),
        "event_date_key": date_key("event_date"),
        "_updated_at": timestamp_literal(as_of),
    }
    return facts.withColumns(derived_columns).selectExpr(*_EVENT_COLUMNS)


def _with_location_attributes(
    events: DataFrame, locations: DataFrame, loads: DataFrame
) -> DataFrame:
    """Add location attributes to each event, keeping the events clustered by date.

    If there are too many locations to broadcast, only the hot ones (those with the most events) are broadcast.
    Only the events at the remaining locations are shuffled.
    """
    location_lookup = locations.select(
        "location_id", F.lit(True).alias("location_key"), "state", "region"
    )
    location_lookup = location_lookup.withColumnsRenamed(
        {"state": "location_state", "region": "location_region"}
    )
    location_count = location_lookup.count()
    if location_count <= BROADCAST_ROWS:
        return look_up(events, F.broadcast(location_lookup), "location_id")
    location_stats = materialize(
        look_up(
            location_lookup, loads.groupBy("location_id").count(), "location_id"
        ).fillna(0, "count")
    )
    (hot_threshold,) = location_stats.approxQuantile(
        "count", [1 - BROADCAST_ROWS / location_count], relativeError=1e-4
    )
    hot_locations = F.broadcast(
        location_stats.filter(F.col("count") > hot_threshold).drop("count")
    )
    cold_locations = (
        location_stats.filter(F.col("count") <= hot_threshold)
        .drop("count")
        .hint("shuffle_hash")
    )
    cold_events = look_up_nullable_key(
        events.join(hot_locations, "location_id", "left_anti"),
        cold_locations,
        "location_id",
        "event_id",
    )
    return events.join(hot_locations, "location_id").unionByName(
        layouts.FACT_TRACKING_EVENTS.grouped(cold_events)
    )


def _find_orphan_ids(
    dimension: DataFrame, key: str, rows: DataFrame, *references: str
) -> DataFrame:
    """Return the distinct ids referenced by `rows` that are missing from the dimension.

    A surrogate key is a hash of its id, so a fact only needs the orphan ids rather than the whole dimension.
    Materializing them gives Spark their size, so it can broadcast a small result and avoid shuffling the facts.
    """
    referenced_ids = (
        rows.select(F.explode(F.array(*references)).alias(key)).dropna().distinct()
    )
    return materialize(lacking_match(referenced_ids, dimension, key))


def _with_match_flag(
    facts: DataFrame,
    flag_col: str,
    foreign_key: str,
    orphan_ids: DataFrame,
    row_id: str,
) -> DataFrame:
    # Grouping tells the optimizer that the ids are unique, so it can eliminate the join when the key is not selected.
    orphan_lookup = (
        orphan_ids.toDF(foreign_key)
        .groupBy(foreign_key)
        .agg(F.count("*").alias("_unknown"))
    )
    facts = look_up_nullable_key(facts, orphan_lookup, foreign_key, row_id)
    has_match = F.col(foreign_key).isNotNull() & F.col("_unknown").isNull()
    return facts.withColumn(flag_col, has_match).drop("_unknown")


def _keys(references: Mapping[str, str]) -> dict[str, Column]:
    return {
        key_col: F.when(F.col(key_col), surrogate_key(id_col))
        for key_col, id_col in references.items()
    }
