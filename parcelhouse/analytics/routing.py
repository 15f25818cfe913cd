"""Line-haul planning for an average day: select cheaper transfer hubs where available and assign loads to vehicles.

A flow is all packages of one service between an origin hub and a destination hub. A routing is the subset of
a flow that used one transfer hub. A routing can only be reassigned to a hub already observed for its flow, so
every choice is based on measured transit times. Costs come from lane rates, and hub capacity limits apply.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions.measures import is_finite, alias_columns, or_zero
from parcelhouse.functions.times import whole_minutes
from parcelhouse.operators.allocation import (
    allocate_whole_containers,
    allocate_in_order,
)
from parcelhouse.operators.current import first_row
from parcelhouse.operators.joins import (
    having_match,
    look_up,
    select_and_rename,
    union_by_name,
)
from parcelhouse.operators.ordering import SlicedOrder
from parcelhouse.plans.staging import SCAN_ORDER
from parcelhouse.sources.scratch import materialize

FLOW_KEYS = ("origin_hub_id", "destination_hub_id", "service_type")
ROUTING_KEYS = (*FLOW_KEYS, "current_hub_id")

# Pseudo-count that shrinks a routing's transit time toward its flow's median, so small samples are not favored by chance.
PRIOR_PACKAGES = 5

# Loads are allocated with exact decimal arithmetic, to a billionth of a pound.
_WEIGHT_DECIMAL_TYPE = "decimal(28, 9)"

_PLAN_COLUMNS = """
    transfer_hub_id next_stop_id packages untimed_packages unweighed_packages daily_lbs
    current_hours planned_hours current_cents_per_lb planned_cents_per_lb vehicle_type vehicle_id assigned_lbs
""".split()


def plan_network(
    packages: DataFrame,
    scans: DataFrame,
    locations: DataFrame,
    vehicles: DataFrame,
    lane_rates: DataFrame,
    hub_limits: DataFrame,
    extra_hours: int = 0,
) -> DataFrame:
    """Return one row per routing and vehicle, with the pounds assigned to that vehicle on an average day.

    A routing's cost never increases, and its transit time increases by at most `extra_hours`. Each vehicle has
    one next stop. The vehicle is null for load that has no vehicle left at its origin or no listed lanes.
    """
    fleet = vehicles.filter((F.col("status") == "active") & (F.col("capacity_lbs") > 0))
    fleet = fleet.withColumnRenamed("assigned_facility_id", "origin_hub_id")
    routings = materialize(
        with_rates(
            materialize(aggregate_observed_routings(packages, scans)), lane_rates, fleet
        )
    )
    planned_routings = materialize(
        choose_transfer_hubs(routings, locations, hub_limits, extra_hours)
    )
    return assign_vehicle_loads(planned_routings, fleet).select(
        *ROUTING_KEYS, *_PLAN_COLUMNS
    )


def aggregate_observed_routings(packages: DataFrame, scans: DataFrame) -> DataFrame:
    """Aggregate package count, weight, median hub-to-hub hours and date range per routing.

    The transfer hub is null if none was scanned. Packages with invalid measurements are still counted: those with
    a negative transit time are also reported as untimed, and those without a positive, finite weight as unweighed.
    """

    def get_first_scan(event_type: str) -> Column:
        return F.min(
            F.when(
                F.col("event_type") == event_type, F.struct(*SCAN_ORDER, "location_id")
            )
        )

    stop_events = {
        "origin": "ARRIVED_AT_ORIGIN_HUB",
        "current": "IN_TRANSIT",
        "destination": "ARRIVED_AT_DESTINATION_HUB",
    }
    trips = (
        scans.filter(
            F.col("location_id").isNotNull()
            & F.col("event_type").isin(*stop_events.values())
        )
        .groupBy("package_id")
        .agg(
            *(
                get_first_scan(event_type).alias(stop)
                for stop, event_type in stop_events.items()
            )
        )
        .dropna(subset=["origin", "destination"])
    )
    hours = whole_minutes("origin.event_timestamp", "destination.event_timestamp") / 60
    weight = F.col("weight_lbs")
    has_valid_weight = is_finite(weight) & (weight > 0)
    return (
        packages.join(trips, "package_id")
        .groupBy(
            *(
                F.col(f"{stop}.location_id").alias(f"{stop}_hub_id")
                for stop in stop_events
            ),
            "service_type",
        )
        .agg(
            F.count("*").alias("packages"),
            F.count_if(hours < 0).alias("untimed_packages"),
            F.count_if(~has_valid_weight).alias("unweighed_packages"),
            or_zero(F.sum(F.when(has_valid_weight, weight))).alias("lbs"),
            F.median(F.when(hours >= 0, hours)).alias("median_hours"),
            F.min("created_date").alias("first_date"),
            F.max("created_date").alias("last_date"),
        )
    )


def with_rates(
    routings: DataFrame, lane_rates: DataFrame, fleet: DataFrame
) -> DataFrame:
    """Add each routing's `daily_lbs` and `current_hours`, and the rate and vehicle type of its cheapest trip.

    Daily averages use the overall date range across all routings. A trip consists of an inbound and an outbound
    lane at the transfer hub, both using the same vehicle type, which must be available at the origin.
    """
    lanes = lane_rates.groupBy(
        "from_location_id", "to_location_id", "vehicle_type"
    ).agg(F.min("cents_per_lb"))
    inbound = lanes.toDF("origin_hub_id", "current_hub_id", "vehicle_type", "cents_in")
    outbound = lanes.toDF(
        "current_hub_id", "destination_hub_id", "vehicle_type", "cents_out"
    )
    hub_keys = ["origin_hub_id", "current_hub_id", "destination_hub_id"]
    trips = (
        routings.select(*hub_keys)
        .join(
            having_match(inbound, fleet, ["origin_hub_id", "vehicle_type"]),
            hub_keys[:2],
        )
        .join(outbound, [*hub_keys[1:], "vehicle_type"])
        .select(
            *hub_keys,
            (F.col("cents_in") + F.col("cents_out")).alias("current_cents_per_lb"),
            "vehicle_type",
        )
    )

    num_days = routings.agg(
        F.datediff(F.max("last_date"), F.min("first_date")) + 1
    ).scalar()
    sample_size = F.col("packages") - F.col("untimed_packages")
    flow_hours = F.percentile("median_hours", 0.5, sample_size).over(
        Window.partitionBy(*FLOW_KEYS)
    )
    smoothed_hours = (
        sample_size * or_zero("median_hours") + PRIOR_PACKAGES * flow_hours
    ) / (sample_size + PRIOR_PACKAGES)
    routing_stats = routings.withColumn(
        "daily_lbs", F.col("lbs") / num_days
    ).withColumn("current_hours", smoothed_hours)
    return look_up(
        routing_stats, first_row(trips, hub_keys, ["current_cents_per_lb"]), hub_keys
    )


def choose_transfer_hubs(
    routings: DataFrame,
    locations: DataFrame,
    hub_limits: DataFrame,
    extra_hours: int = 0,
) -> DataFrame:
    """Reassign each routing to its flow's cheapest eligible hub and add the planned metrics.

    A hub is eligible if it is active, at most `extra_hours` slower and has spare capacity (its limit minus its
    current load). Each hub accepts reassignments in descending order of savings per pound.
    """
    routings = routings.withColumn("routing", F.to_json(F.struct(*ROUTING_KEYS)))
    current_loads = routings.groupBy("current_hub_id").agg(
        F.sum("daily_lbs").alias("present_lbs")
    )
    active_hubs = having_match(hub_limits, locations.filter("is_active"), "location_id")
    limits = select_and_rename(
        active_hubs, {"location_id": "current_hub_id", "max_daily_lbs": "limit"}
    )
    spare_capacity = current_loads.join(limits, "current_hub_id").select(
        "current_hub_id", F.expr("`limit` - present_lbs AS room")
    )

    plan_defaults = {
        "planned_cents_per_lb": F.col("current_cents_per_lb"),
        "planned_hours": F.col("current_hours"),
        "transfer_hub_id": F.col("current_hub_id"),
        "vehicle_type": F.col("vehicle_type"),
    }
    current_option = F.struct(*alias_columns(plan_defaults), "room")
    rate = F.col("current_cents_per_lb")
    flow_window = Window.partitionBy(*FLOW_KEYS).orderBy("current_hours")
    tolerance_window = flow_window.rangeBetween(Window.unboundedPreceding, extra_hours)
    best_option = F.min(
        F.when(rate.isNotNull() & (F.col("room") > 0), current_option)
    ).over(tolerance_window)
    candidates = look_up(routings, spare_capacity, "current_hub_id").withColumn(
        "best", best_option
    )
    candidates = candidates.withColumn(
        "best", F.when(rate.isNull() | (F.col("best") < current_option), F.col("best"))
    )

    reassignments = candidates.filter(
        F.col("daily_lbs") <= F.col("best.room")
    ).withColumns(
        {
            "wanted_hub_id": F.col("best.transfer_hub_id"),
            "change": or_zero(F.col("best.planned_cents_per_lb") - rate),
        }
    )
    reassignments = materialize(
        reassignments.select("routing", "wanted_hub_id", "change", "daily_lbs", "best")
    )
    priority_order = SlicedOrder.plan(
        reassignments, ["change", "routing"], "wanted_hub_id"
    )
    accepted = priority_order.with_sums(
        reassignments, {"taken": F.col("daily_lbs")}
    ).filter(F.col("taken") <= F.col("best.room"))

    planned_routings = look_up(routings, accepted.select("routing", "best"), "routing")
    return planned_routings.withColumns(
        {
            name: F.coalesce(f"best.{name}", default)
            for name, default in plan_defaults.items()
        }
    ).drop("best")


def assign_vehicle_loads(routings: DataFrame, fleet: DataFrame) -> DataFrame:
    """Allocate each routing's `daily_lbs` to vehicles of the matching type at its origin, as `assigned_lbs`.

    The next stop with the heaviest load gets the largest vehicles, as many as it needs. The next stop is the
    transfer hub, or the destination if the transfer hub is the origin.
    """
    next_stop = F.coalesce(
        F.nullif("transfer_hub_id", "origin_hub_id"), "destination_hub_id"
    )
    pool_key = F.to_json(F.struct("origin_hub_id", "vehicle_type"))
    amount = F.col("daily_lbs").try_cast(_WEIGHT_DECIMAL_TYPE)
    routings = routings.withColumns({"next_stop_id": next_stop, "amount": amount})
    routings = routings.withColumn("load_id", F.concat(pool_key, "next_stop_id"))
    is_assignable = F.col("vehicle_type").isNotNull() & (or_zero("amount") > 0)

    demands = (
        routings.filter(is_assignable)
        .groupBy(pool_key.alias("pool"), "load_id")
        .agg(F.sum("daily_lbs").alias("amount"))
    )
    vehicles = fleet.select(
        pool_key.alias("pool"), "vehicle_id", F.col("capacity_lbs").alias("amount")
    )
    assigned_vehicles = allocate_whole_containers(
        demands, "load_id", vehicles, "vehicle_id", "pool"
    )
    capacities = assigned_vehicles.select(
        "load_id",
        "vehicle_id",
        F.col("amount").try_cast(_WEIGHT_DECIMAL_TYPE).alias("amount"),
        "place",
    )
    allocations = allocate_in_order(
        routings.filter(is_assignable),
        ["routing"],
        capacities.dropna(),
        ["place"],
        "load_id",
    )
    assigned_lbs = F.coalesce(F.col("amount").cast("double"), "daily_lbs")
    return union_by_name([allocations, routings.filter(~is_assignable)]).withColumn(
        "assigned_lbs", assigned_lbs
    )
