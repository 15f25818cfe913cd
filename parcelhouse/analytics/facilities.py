"""Package dwell time and throughput per facility."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions.measures import alias_columns
from parcelhouse.functions.times import whole_minutes
from parcelhouse.operators.joins import look_up, prepare_for_skew_join
from parcelhouse.sources.scratch import materialize

# Log2 of the maximum number of HyperLogLog registers. This value gives a standard error of 0.8%.
SKETCH_PRECISION = 14


def compute_hub_visits(scans: DataFrame) -> DataFrame:
    """Return the first arrival per package and origin hub, with the minutes until the next departure, if any."""
    visit_keys = ["package_id", "location_id"]
    event_time = F.col("event_timestamp")
    is_arrival, is_departure = (
        F.col("event_type") == name
        for name in ("ARRIVED_AT_ORIGIN_HUB", "DEPARTED_ORIGIN_HUB")
    )
    # Both sides of the join use this small subset, so materialize it to avoid reading all scans twice.
    hub_scans = materialize(
        scans.filter(is_arrival | is_departure)
        .select(*visit_keys, "event_type", event_time)
        .dropna()
    )
    arrivals = (
        hub_scans.filter(is_arrival)
        .groupBy(*visit_keys)
        .agg(F.min(event_time).alias("arrived_at"))
    )
    departed_at = F.min(
        F.when(is_departure & (event_time >= F.col("arrived_at")), event_time)
    )
    return (
        hub_scans.join(prepare_for_skew_join(arrivals), visit_keys)
        .groupBy(*visit_keys, "arrived_at")
        .agg(whole_minutes("arrived_at", departed_at).alias("dwell"))
    )


def compute_dwell_times(scans: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute visit counts and dwell minutes per origin hub and month, including an exact 90th percentile.

    Visits are pre-aggregated into a histogram, so the percentile window holds one row per distinct
    dwell time instead of one row per visit.
    """
    dwell = F.col("dwell")
    group_keys = ["location_id", "month"]
    histogram = (
        compute_hub_visits(scans)
        .groupBy("location_id", F.trunc("arrived_at", "month").alias("month"), dwell)
        .agg(F.count("*").alias("visits"), F.count(dwell).alias("closed"))
    )
    month_window = Window.partitionBy(*group_keys)
    reaches_p90 = 10 * F.sum("closed").over(month_window.orderBy(dwell)) >= 9 * F.sum(
        "closed"
    ).over(month_window)
    metrics = {
        "visits": F.sum("visits"),
        "open_visits": F.sum("visits") - F.sum("closed"),
        "avg_dwell_minutes": F.try_divide(
            F.sum(dwell * F.col("closed")), F.sum("closed")
        ),
        "p90_dwell_minutes": F.min(F.when(F.col("covers_90_percent"), dwell)),
        "max_dwell_minutes": F.max(dwell),
    }
    monthly_stats = (
        histogram.withColumn("covers_90_percent", reaches_p90)
        .groupBy(*group_keys)
        .agg(*alias_columns(metrics))
    )
    regions = locations.select("location_id", "region")
    return look_up(monthly_stats, regions, "location_id").select(
        *group_keys, "region", *metrics
    )


def estimate_packages_per_location(events: DataFrame) -> DataFrame:
    """Count scan rows and estimate distinct packages per location, by month and overall (period 'all').

    Scans are aggregated in a single pass into monthly HyperLogLog sketches, which are merged for the totals.
    """
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("package_id"), SKETCH_PRECISION)
    monthly_sketches = (
        events.filter(F.col("location_id").isNotNull())
        .groupBy("location_id", F.trunc("event_timestamp", "month").alias("month"))
        .agg(F.count("*").alias("scan_rows"), sketch.alias("sketch"))
    )
    period_sketches = (
        monthly_sketches.withColumn(
            "period",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("location_id", "period")
        .agg(
            F.sum("scan_rows").alias("scan_rows"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    # An unmerged sketch's estimate depends on insertion order. Merging it with itself keeps
    # only the registers, so the estimate depends only on the set of packages.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return period_sketches.select(
        "location_id", "period", "scan_rows", estimate.alias("approx_packages")
    )
