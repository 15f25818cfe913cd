"""Graph analytics on the location network derived from consecutive package scans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions.times import whole_minutes
from parcelhouse.operators.current import current_rows
from parcelhouse.operators.graphs import page_rank, shortest_paths
from parcelhouse.operators.joins import select_and_rename
from parcelhouse.plans.staging import scan_order

PAGERANK_ITERATIONS = 20


def package_moves(raw_events: DataFrame) -> DataFrame:
    """Return one row per location change between a package's consecutive scans, with the elapsed minutes.

    Scans without a location are ignored.
    """
    scans = current_rows(raw_events, through="event_timestamp").filter(
        F.col("location_id").isNotNull()
    )
    scans = scan_order(raw_events).with_previous(
        scans, "before", F.struct("location_id", "event_timestamp")
    )
    return scans.filter(F.col("before.location_id") != F.col("location_id")).select(
        F.col("before.location_id").alias("source"),
        F.col("location_id").alias("target"),
        whole_minutes("before.event_timestamp", "event_timestamp").alias("minutes"),
    )


def compute_lane_costs(moves: DataFrame) -> DataFrame:
    """Compute the exact lower median minutes per lane. The window holds distinct durations, not individual moves."""
    lane_window = Window.partitionBy("source", "target")
    reaches_median = 2 * F.sum("count").over(lane_window.orderBy("minutes")) >= F.sum(
        "count"
    ).over(lane_window)
    histogram = (
        moves.groupBy("source", "target", "minutes")
        .count()
        .withColumn("reaches_middle", reaches_median)
    )
    return (
        histogram.filter("reaches_middle")
        .groupBy("source", "target")
        .agg(F.min("minutes").alias("cost"))
    )


def find_fastest_paths(moves: DataFrame, hub: str) -> DataFrame:
    """Find the shortest path by transit time from a hub to every reachable location."""
    column_mapping = {
        "node": "location_id",
        "cost": "total_minutes",
        "hops": "hops",
        "previous": "previous_location_id",
    }
    return select_and_rename(
        shortest_paths(compute_lane_costs(moves), hub), column_mapping
    )


def compute_location_pagerank(
    moves: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute each location's PageRank centrality, weighting lanes by move count."""
    lanes = moves.groupBy("source", "target").agg(F.count("*").alias("weight"))
    column_mapping = {
        "node": "location_id",
        "weight_in": "moves_in",
        "weight_out": "moves_out",
        "score": "flow_score",
    }
    return select_and_rename(page_rank(lanes, iterations), column_mapping)
