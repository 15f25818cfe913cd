"""Daily weather per facility, parsed from weather API JSON responses."""

from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.codes import FACILITY_TYPES
from parcelhouse.functions.json_values import (
    prevent_inlining,
    extract_first_number,
    has_elements,
    parse_json_object,
)
from parcelhouse.functions.measures import decode, case_when, fill_null
from parcelhouse.operators.joins import having_match
from parcelhouse.sources.schemas import LOADED_AT, WEATHER, WEATHER_PAYLOADS

# WMO weather codes for each condition the daily load recognizes. Any other code maps to "clear".
LOAD_CONDITIONS = {
    "partly_cloudy": (1, 2),
    "cloudy": (3,),
    "fog": (45, 48),
    "light_rain": (51, 61),
    "rain": (53, 63, 80),
    "heavy_rain": (55, 65, 81),
    "snow": (71, 73),
    "heavy_snow": (75,),
    "thunderstorm": (95, 96),
}
# Rare codes that reports distinguish but the daily load maps to "clear".
RARE_CONDITIONS = {
    "snow": (77, 85),
    "heavy_rain": (82,),
    "heavy_snow": (86,),
    "thunderstorm": (99,),
}

# (delay probability, expected delay hours) for each condition.
DELAYS_BY_CONDITION = {
    "clear": (0.02, 0.0),
    "partly_cloudy": (0.03, 0.0),
    "cloudy": (0.05, 0.0),
    "fog": (0.15, 2.0),
    "light_rain": (0.1, 1.0),
    "rain": (0.2, 2.0),
    "heavy_rain": (0.35, 4.0),
    "snow": (0.4, 4.0),
    "heavy_snow": (0.7, 12.0),
    "thunderstorm": (0.5, 6.0),
}
# Overrides for codes that the daily load rates as more severe than the rest of their condition.
DELAYS_BY_CODE = {2: (0.05, 0.0), 73: (0.5, 6.0)}

# The daily readings in a response, with the default used when a key is absent.
READING_DEFAULTS = {
    "weathercode": 0,
    "temperature_2m_max": 70,
    "temperature_2m_min": 50,
    "precipitation_sum": 0,
}

# Defaults for fields that the API does not report.
UNREPORTED_FIELD_DEFAULTS = {
    "humidity_pct": 50,
    "wind_speed_mph": 10.0,
    "visibility_miles": 10.0,
}

_DECIMAL_TYPE = "decimal(30,15)"


def filter_active_facilities(locations: DataFrame) -> DataFrame:
    """Filter locations to active hubs and distribution centers, using the raw values as loaded."""
    return locations.filter(
        F.col("is_active") & F.col("location_type").isin(*FACILITY_TYPES)
    )


def parse_weather_responses(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Parse the responses for active facilities into `readings`, setting `problem` on invalid ones."""
    responses = having_match(
        payloads, filter_active_facilities(locations), "location_id"
    )
    # Keep values as JSON strings to distinguish absent keys from nulls and preserve decimal precision.
    daily = parse_json_object(F.col("body"), "daily map<string,string>")["daily"]
    responses = responses.withColumn("daily", prevent_inlining(daily))
    json_arrays = {
        name: F.when(F.map_contains_key("daily", name), F.col("daily")[name]).otherwise(
            f"[{default}]"
        )
        for name, default in READING_DEFAULTS.items()
    }
    readings = F.struct(
        *(
            extract_first_number(json_array).alias(name)
            for name, json_array in json_arrays.items()
        )
    )
    is_complete = has_elements(json_arrays["weathercode"])
    for measurement in sorted(json_arrays.keys() - {"weathercode"}):
        is_complete &= F.col(f"readings.{measurement}") != ""
    problem = case_when(
        [
            (~F.col("http_status").eqNullSafe(200), "failed_request"),
            (~fill_null(F.size("daily") > 0, False), "no_daily_values"),
            (~fill_null(is_complete, False), "bad_reading"),
        ]
    )
    responses = responses.withColumn("readings", prevent_inlining(readings))
    return responses.select(*WEATHER_PAYLOADS, "readings", problem.alias("problem"))


def to_weather_rows(responses: DataFrame) -> DataFrame:
    """Filter to valid responses and add the raw weather table's columns and `weather_code`."""
    valid_df = responses.filter(F.col("problem").isNull()).withColumn(
        "weather_code", _cast_reading("weathercode", "double")
    )
    valid_df = valid_df.withColumn(
        "condition",
        map_code_to_condition(F.col("weather_code"), LOAD_CONDITIONS, "clear"),
    )
    by_code = delay_columns("weather_code", DELAYS_BY_CODE)
    by_condition = delay_columns("condition", DELAYS_BY_CONDITION)
    return valid_df.withColumns(
        {
            "date": F.col("request_date"),
            "temperature_f": _round_as_decimal(_mean_temperature_f, 1),
            "precipitation_in": _round_as_decimal(_precipitation_inches, 2),
            **{
                name: F.lit(value).cast(WEATHER[name])
                for name, value in UNREPORTED_FIELD_DEFAULTS.items()
            },
            **{name: F.coalesce(by_code[name], by_condition[name]) for name in by_code},
            LOADED_AT: F.col("fetched_at"),
        }
    ).drop("readings", "problem")


def map_code_to_condition(
    code: Column, conditions: Mapping[str, tuple[int, ...]], default: object
) -> Column:
    """Map a weather code to its condition, or to `default` if it is not listed."""
    return case_when(
        ((code.isin(*codes), condition) for condition, codes in conditions.items()),
        default,
    )


def delay_columns(
    column: str, delays: Mapping[object, tuple[float, float]]
) -> dict[str, Column]:
    """Look up the delay probability and hours for a code or condition column; unmapped values yield null."""
    return {
        "delay_probability": decode(
            F.col(column),
            {key: probability for key, (probability, _) in delays.items()},
        ),
        "expected_delay_hours": decode(
            F.col(column), {key: hours for key, (_, hours) in delays.items()}
        ),
    }


def _cast_reading(name: str, data_type: str) -> Column:
    return F.col(f"readings.{name}").try_cast(data_type)


def _mean_temperature_f(data_type: str) -> Column:
    """Average the daily high and low and convert to Fahrenheit. The factor 0.9 is the usual 1.8, halved."""
    return (
        _cast_reading("temperature_2m_max", data_type)
        + _cast_reading("temperature_2m_min", data_type)
    ) * Decimal("0.9") + 32


def _precipitation_inches(data_type: str) -> Column:
    return _cast_reading("precipitation_sum", data_type) / Decimal("25.4")


def _round_as_decimal(build_expr: Callable[[str], Column], scale: int) -> Column:
    """Round in decimal arithmetic so that ties are exact, falling back to double on overflow."""
    return F.coalesce(
        F.round(build_expr(_DECIMAL_TYPE), scale).cast("double"),
        F.round(build_expr("double"), scale),
    )
