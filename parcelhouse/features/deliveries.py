"""Per-package features for predicting delivery times, and a rule-based prediction from them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse import codes
from parcelhouse.codes import ROUTE_KEYS
from parcelhouse.functions import times
from parcelhouse.functions.measures import alias_columns, fill_null, or_zero, share
from parcelhouse.operators.joins import look_up
from parcelhouse.plans.deliveries import route_type
from parcelhouse.sources.scratch import materialize

# How much longer a package takes when it is booked at a weekend, in peak season, or is heavy.
WEEKEND_FACTOR = 1.1
PEAK_SEASON_FACTOR = 1.2
HEAVY_FACTOR = 1.05

_ROUTE_DEFAULTS = {
    "avg_transit_hours": codes.DEFAULT_TRANSIT_HOURS,
    "std_transit_hours": codes.DEFAULT_TRANSIT_STD_HOURS,
    "on_time_rate": codes.DEFAULT_ON_TIME_RATE,
}

_PACKAGE_FEATURES = """
    package_id created_date weight_lbs volume_cubic_in service_type signature_required is_fragile is_hazardous
    origin_state origin_region destination_state destination_region
""".split()

# All that the prediction features read of a delivery.
PREDICTION_INPUTS = (
    *_PACKAGE_FEATURES,
    "created_at",
    "actual_transit_hours",
    "is_on_time",
)


def route_history(deliveries: DataFrame, as_of: datetime) -> DataFrame:
    """Per route, transit and punctuality figures over all time, 7 days and 30 days, from a single aggregate."""
    windows = {"all": F.lit(True)} | {
        f"{days}d": times.in_last_days("created_at", days, as_of) for days in (7, 30)
    }
    figures = {}
    for window, inside in windows.items():
        hours = F.when(inside, F.col("actual_transit_hours"))
        figures[f"avg_transit_hours_{window}"] = F.avg(hours)
        figures[f"std_transit_hours_{window}"] = F.stddev_samp(hours)
        figures[f"on_time_rate_{window}"] = share(F.when(inside, F.col("is_on_time")))
        figures[f"volume_{window}"] = F.count(hours)
    return (
        deliveries.filter(F.col("actual_transit_hours").isNotNull())
        .groupBy(*ROUTE_KEYS)
        .agg(*alias_columns(figures))
    )


def delivery_prediction_features(
    deliveries: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Package, calendar and route features of every delivery, with the two prediction targets.

    Each figure of the `route_history` falls back from its window to all time, and from there to a constant.
    """
    route_features = {
        f"route_{name}_all": fill_null(f"{name}_all", value)
        for name, value in _ROUTE_DEFAULTS.items()
    }
    for window in ("7d", "30d"):
        for name, value in _ROUTE_DEFAULTS.items():
            route_features[f"route_{name}_{window}"] = F.coalesce(
                f"{name}_{window}", f"{name}_all", F.lit(value)
            )
        route_features[f"route_volume_{window}"] = or_zero(f"volume_{window}")
    del route_features["route_std_transit_hours_30d"]

    return look_up(deliveries, history, ROUTE_KEYS).select(
        *_PACKAGE_FEATURES,
        route_type().alias("route_type"),
        *alias_columns(_calendar_features("created_date")),
        *alias_columns(route_features),
        "actual_transit_hours",
        "is_on_time",
        times.timestamp_literal(as_of).alias("_computed_at"),
    )


def predict_transit_hours(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The mean transit hours of each requested package's route, raised for weekend, peak season and weight."""
    base_hours = fill_null("_mean_hours", codes.DEFAULT_TRANSIT_HOURS)
    predicted = _apply_transit_factors(
        base_hours,
        times.is_weekend("created_date"),
        times.is_peak_season("created_date"),
    )
    return look_up(
        requests, _compute_route_transit_stats(deliveries), ROUTE_KEYS
    ).select(
        "package_id",
        *ROUTE_KEYS,
        or_zero("_packages").alias("history_packages"),
        base_hours.alias("base_hours"),
        F.col("_std_hours").alias("history_std_hours"),
        predicted.alias("predicted_transit_hours"),
    )


def quote_transit_hours(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add `history_packages` and `quoted_hours` to requests for packages that need not exist yet.

    A request has a `weight_lbs`, a `service_type` and both regions. `is_weekend` and `is_peak_season` are false
    where they are null or left out. A route without history, or with a mean of no time, gets the default hours.
    """
    flags = (
        F.col(name) if name in requests.columns else F.lit(False)
        for name in ("is_weekend", "is_peak_season")
    )
    base_hours = fill_null(
        F.nullif("_mean_hours", F.lit(0)), codes.DEFAULT_TRANSIT_HOURS
    )
    return look_up(
        requests, _compute_route_transit_stats(deliveries), ROUTE_KEYS
    ).select(
        *requests.columns,
        or_zero("_packages").alias("history_packages"),
        _apply_transit_factors(base_hours, *flags).alias("quoted_hours"),
    )


def _compute_route_transit_stats(deliveries: DataFrame) -> DataFrame:
    """Stored, its size is known, so it is broadcast and no request is shuffled by route."""
    hours = F.col("actual_transit_hours")
    figures = {
        "_packages": F.count(hours),
        "_mean_hours": F.avg(hours),
        "_std_hours": F.stddev_samp(hours),
    }
    return materialize(deliveries.groupBy(*ROUTE_KEYS).agg(*alias_columns(figures)))


def _apply_transit_factors(
    hours: Column, is_weekend: Column, is_peak_season: Column
) -> Column:
    is_heavy = F.col("weight_lbs") > codes.HEAVY_PACKAGE_LBS
    factors = (
        (is_weekend, WEEKEND_FACTOR),
        (is_peak_season, PEAK_SEASON_FACTOR),
        (is_heavy, HEAVY_FACTOR),
    )
    for applies, factor in factors:
        hours = hours * F.when(applies, factor).otherwise(1.0)
    return F.round(hours, 2)


def _calendar_features(day: str) -> dict[str, Column]:
    """What the date dimension says of the day, without joining it. A day that it lacks is no peak day."""
    listed = times.in_calendar(day)
    return {
        "day_of_week": F.when(listed, F.dayofweek(day)).cast("bigint"),
        "is_weekend": F.when(listed, times.is_weekend(day)),
        "is_holiday": F.when(listed, times.is_holiday(day)),
        "month": F.when(listed, F.month(day)).cast("bigint"),
        "is_peak_season": listed & times.is_peak_season(day),
    }
