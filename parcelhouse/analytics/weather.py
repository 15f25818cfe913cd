"""Facility weather summaries and the impact of weather on deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.measures import fill_null
from parcelhouse.functions.times import season
from parcelhouse.operators.current import last_row
from parcelhouse.operators.joins import look_up
from parcelhouse.plans.staging import SCAN_ORDER
from parcelhouse.sources.weather import (
    DELAYS_BY_CONDITION,
    RARE_CONDITIONS,
    map_code_to_condition,
    delay_columns,
    parse_weather_responses,
    to_weather_rows,
)


def build_daily_weather(payloads: DataFrame, raw_locations: DataFrame) -> DataFrame:
    """Return one row per facility and date from the most recently fetched valid response."""
    value_cols = (
        "weather_code",
        "condition",
        "temperature_f",
        "precipitation_in",
        "delay_probability",
    )
    valid_weather = to_weather_rows(parse_weather_responses(payloads, raw_locations))
    records = valid_weather.select(
        "location_id", "date", "fetched_at", "body", *value_cols
    )
    return last_row(records, ["location_id", "date"], ["fetched_at", "body"]).drop(
        "fetched_at", "body"
    )


def aggregate_weather_by_season(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate day counts, temperature, precipitation and expected delay by region, season and condition.

    Rare weather codes are included in the condition mapping.
    """
    condition = map_code_to_condition(
        F.col("weather_code"), RARE_CONDITIONS, F.col("condition")
    )
    return (
        look_up(weather, locations.select("location_id", "region"), "location_id")
        .groupBy("region", season("date").alias("season"), condition.alias("condition"))
        .agg(
            F.count("*").alias("location_days"),
            F.avg("temperature_f").alias("avg_temperature_f"),
            F.sum("precipitation_in").alias("total_precipitation_in"),
        )
        .withColumns(delay_columns("condition", DELAYS_BY_CONDITION))
    )


def aggregate_delays_by_weather(
    packages: DataFrame, scans: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compare predicted and observed delay rates by the weather on the day a package first reached its origin hub."""
    is_arrival, is_weather_delay = (
        F.col("event_type") == name
        for name in ("ARRIVED_AT_ORIGIN_HUB", "WEATHER_DELAY")
    )
    first_arrival = F.min(F.when(is_arrival, F.struct(*SCAN_ORDER, "location_id")))
    arrivals = (
        scans.filter(is_arrival | is_weather_delay)
        .groupBy("package_id")
        .agg(
            first_arrival.alias("arrival"), F.bool_or(is_weather_delay).alias("delayed")
        )
        .filter(F.col("arrival").isNotNull())
    )
    # Pre-aggregate to one row per hub and day so high-volume hubs do not skew the weather join.
    daily_hub_stats = (
        packages.join(arrivals, "package_id")
        .groupBy(
            "arrival.location_id", F.to_date("arrival.event_timestamp").alias("date")
        )
        .agg(
            F.count("*").alias("packages"),
            F.count_if("delayed").alias("delayed"),
            F.count_if("is_on_time").alias("on_time"),
            F.count("is_on_time").alias("dated"),
        )
    )
    total_packages = F.sum("packages")
    return (
        daily_hub_stats.join(weather, ["location_id", "date"], "left")
        .groupBy(fill_null("condition", "unknown").alias("condition"))
        .agg(
            total_packages.alias("packages"),
            F.sum("delayed").alias("delayed_packages"),
            (F.sum("delayed") / total_packages).alias("observed_delay_rate"),
            (
                F.sum(F.col("delay_probability") * F.col("packages")) / total_packages
            ).alias("predicted_delay_rate"),
            F.try_divide(F.sum("on_time"), F.sum("dated")).alias("on_time_rate"),
        )
    )
