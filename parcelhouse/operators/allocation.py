"""Allocation of loads to containers without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions.measures import or_zero
from parcelhouse.operators.joins import look_up, union_by_name
from parcelhouse.operators.ordering import MIN_SLICE_ROWS, SlicedOrder
from parcelhouse.sources.scratch import materialize


def allocate_whole_containers(
    loads: DataFrame,
    load_id: str,
    containers: DataFrame,
    container_id: str,
    group_col: str,
) -> DataFrame:
    """Within each group, assign whole containers to loads until every load is covered or no containers remain.

    Both DataFrames must have a positive `amount`. The result has one row per allocated container, with its
    `amount`, its size rank within the group (`place`) and its assigned load.

    Each iteration processes loads in descending order of shortfall. A load takes as many of the largest free
    containers as it would need if all were as large as the first, so it never receives an unneeded container.
    """
    sortable = materialize(
        containers.select(
            group_col, container_id, "amount", (-F.col("amount")).alias("largest_first")
        )
    )
    ranked = SlicedOrder.plan(
        sortable, ["largest_first", container_id], group_col
    ).with_position(sortable, "place")
    ranked = materialize(ranked.drop("largest_first"))

    allocations = ranked.withColumn(
        load_id, F.lit(None).cast(loads.schema[load_id].dataType)
    ).limit(0)
    loads = materialize(
        loads.select(group_col, load_id, F.col("amount").alias("needed"))
    )
    while True:
        allocated_capacity = allocations.groupBy(load_id).agg(
            F.sum("amount").alias("room")
        )
        max_allocated_ranks = allocations.groupBy(group_col).agg(
            F.max("place").alias("taken")
        )
        free = (
            look_up(ranked, max_allocated_ranks, group_col)
            .filter(F.col("place") > or_zero("taken"))
            .groupBy(group_col)
        )
        free = free.agg(
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            F.max("amount").alias("largest"),
        )

        shortfall = F.col("needed") - or_zero("room")
        n_containers = F.least(F.ceil(shortfall / F.col("largest")), "last")
        offset = (
            F.sum(n_containers).over(
                Window.partitionBy(group_col).orderBy(shortfall.desc(), load_id)
            )
            - n_containers
        )
        pending = (
            look_up(loads, allocated_capacity, load_id)
            .filter(shortfall > 0)
            .join(free, group_col)
        )
        pending = pending.withColumn("start", F.col("first") + offset).filter(
            F.col("start") <= F.col("last")
        )
        ranks = F.sequence("start", F.least(F.col("start") + n_containers - 1, "last"))
        assignments = materialize(
            pending.filter(n_containers > 0).select(
                group_col, load_id, F.explode(ranks).alias("place")
            )
        )
        if assignments.isEmpty():
            return allocations
        allocations = materialize(
            allocations.unionByName(ranked.join(assignments, [group_col, "place"]))
        )


def allocate_in_order(
    loads: DataFrame,
    load_order: Sequence[str],
    containers: DataFrame,
    container_order: Sequence[str],
    group_col: str,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Within each group, allocate loads to containers in their sort orders, filling each container before the next.

    Both DataFrames must have a positive integer or decimal `amount` and share no other column except `group_col`.
    The result has one row per load and container holding part of it, with the allocated quantity as `amount`.
    Any quantity exceeding the total capacity is returned with null container columns.

    The cumulative sums of loads and containers split a common axis into intervals, each belonging to one
    load and one container. The result therefore has no more rows than the two inputs combined.
    """

    def add_running_totals(
        df: DataFrame, order: Sequence[str], position_col: str
    ) -> DataFrame:
        sliced_order = SlicedOrder.plan(df, order, group_col, min_slice_rows)
        return sliced_order.with_sums(
            df, {position_col: F.lit(1), "end": F.col("amount")}
        ).drop("amount")

    loads = add_running_totals(materialize(loads), load_order, "load")
    containers = add_running_totals(
        materialize(containers), container_order, "container"
    )
    endpoints = union_by_name(
        [
            loads.select(group_col, "end", "load"),
            containers.select(group_col, "end", "container"),
        ]
    )
    boundaries = materialize(
        endpoints.groupBy(group_col, "end").agg(
            *(F.count(name).alias(name) for name in ("load", "container"))
        )
    )

    boundary_order = SlicedOrder.plan(boundaries, ["end"], group_col, min_slice_rows)
    intervals = boundary_order.with_sums(
        boundaries,
        {"loads_ended": F.col("load"), "containers_ended": F.col("container")},
    )
    intervals = boundary_order.with_previous(intervals, "start", F.col("end")).select(
        group_col,
        (F.col("loads_ended") - F.col("load") + 1).alias("load"),
        (F.col("containers_ended") - F.col("container") + 1).alias("container"),
        (F.col("end") - or_zero("start")).alias("amount"),
    )
    load_intervals = intervals.join(loads.drop("end"), [group_col, "load"])
    return look_up(
        load_intervals, containers.drop("end"), [group_col, "container"]
    ).drop("load", "container")
