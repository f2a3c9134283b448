"""Enrich trips by joining stored weather API responses instead of calling the API for each row.

The join key is a *slot*: a clock hour and a grid cell of 0.1 degrees latitude by 0.1 degrees longitude.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import HOUR, epoch_seconds, truncate_to_hour, in_months
from tripmart.functions.geo import grid_index
from tripmart.operators.asof import join_as_of
from tripmart.operators.dedup import least_row
from tripmart.operators.joins import Lookup
from tripmart.schema import UNKNOWN, WEATHER_DIM
from tripmart.sources.tables import read_table
from tripmart.star.clean import fill_missing

ZERO_CELSIUS_IN_KELVIN = 273.15
CELLS_PER_DEGREE = 10

# Defaults used when a lookup fails or a response omits a field.
WEATHER_DEFAULTS = {
    "temperature_c": 0.0,
    "precipitation_mm": 0.0,
    "weather_condition": UNKNOWN,
}

CELL_KEY = ("cell_lat", "cell_lng")
SLOT_KEY = ("hour_start", *CELL_KEY)
START_COLUMNS = ("started_at", "start_lat", "start_lng")
REQUEST_COLUMNS = ("observed_at", "latitude", "longitude")

_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def slot_columns(time_col: str, lat_col: str, lng_col: str) -> dict[str, Column]:
    """Return the ``SLOT_KEY`` column expressions for a timestamp and coordinates."""
    return dict(
        zip(
            SLOT_KEY,
            (
                truncate_to_hour(time_col),
                grid_index(lat_col, CELLS_PER_DEGREE),
                grid_index(lng_col, CELLS_PER_DEGREE),
            ),
        )
    )


def _extract_number(path: str) -> Column:
    # Strings stay quoted when serialized back to JSON, so only JSON numbers cast successfully.
    return F.to_json(F.try_variant_get("parsed", path, "variant")).try_cast("double")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into its timestamp, coordinates, ``outcome`` and weather fields.

    The outcome is ``failed`` if the HTTP status is not 200, ``malformed`` if the payload is not a single complete
    JSON value with a numeric temperature, and ``ok`` otherwise. Responses that are not ``ok`` get default weather.
    For duplicate JSON keys, the last value is used. As a side effect, this enables the session setting that Spark
    needs to accept duplicate keys.
    """
    responses.sparkSession.conf.set(_DUPLICATE_KEYS_SETTING, True)
    is_http_ok = F.equal_null("http_status", F.lit(200))
    # The parser ignores content after the first JSON value, so append a sentinel to detect trailing content.
    # The sentinel is the payload's own hash, which prevents the payload from spoofing it.
    sentinel = F.xxhash64("payload").cast("string")
    wrapped_payload = F.when(
        is_http_ok, F.concat(F.lit("["), "payload", F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_complete = F.try_variant_get("parsed", "$[1]", "string") == sentinel
    weather_exprs = {
        "temperature_c": F.when(
            is_complete, _extract_number("$[0].main.temp") - ZERO_CELSIUS_IN_KELVIN
        ),
        "precipitation_mm": _extract_number("$[0].rain.1h"),
        "weather_condition": F.try_variant_get(
            "parsed", "$[0].weather[0].main", "string"
        ),
    }
    is_ok = F.isnotnull("temperature_c")
    return (
        responses.withColumn("parsed", F.try_parse_json(wrapped_payload))
        # The generator blocks predicate pushdown, which would repeat the parsing for each filter.
        .select(
            "*",
            F.inline(
                F.array(
                    F.struct(
                        *(expr.alias(name) for name, expr in weather_exprs.items())
                    )
                )
            ),
        )
        .select(
            "response_id",
            *REQUEST_COLUMNS,
            F.when(is_ok, "ok")
            .when(is_http_ok, "malformed")
            .otherwise("failed")
            .alias("outcome"),
            *(F.when(is_ok, F.col(name)).alias(name) for name in WEATHER_DEFAULTS),
        )
        .fillna(WEATHER_DEFAULTS)
    )


def select_valid_observations(responses: DataFrame) -> DataFrame:
    """Return the slot key, ``observed_at``, ``response_id`` and weather fields of the ``ok`` responses."""
    valid_df = (
        parse_responses(responses)
        .filter("outcome = 'ok'")
        .withColumns(slot_columns(*REQUEST_COLUMNS))
    )
    return valid_df.select(*SLOT_KEY, "observed_at", "response_id", *WEATHER_DEFAULTS)


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed ``weather_responses`` and apply :func:`select_valid_observations`."""
    return select_valid_observations(read_table(spark, data_dir, "weather_responses"))


def weather_by_slot(observations: DataFrame) -> DataFrame:
    """Return the earliest observation per slot, breaking ties by lowest ``response_id``."""
    return least_row(
        observations.dropna(subset=SLOT_KEY),
        SLOT_KEY,
        prefer=["observed_at", "response_id"],
    )


def build_weather_lookup(
    responses: DataFrame, months: Collection[str] | None = None
) -> Lookup:
    """Parse responses once into a reusable lookup keyed by slot. Responses outside ``months`` are not parsed."""
    if months is not None:
        responses = responses.filter(in_months("observed_at", months))
    return Lookup(weather_by_slot(select_valid_observations(responses)))


def read_weather_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    """Read all landed ``weather_responses`` and apply :func:`build_weather_lookup`."""
    return build_weather_lookup(read_table(spark, data_dir, "weather_responses"))


def with_start_weather(trips: DataFrame, weather_lookup: Lookup) -> DataFrame:
    """Join each trip to the observation for its ``START_COLUMNS`` slot. Unmatched trips get nulls."""
    return weather_lookup.join_to(
        trips.withColumns(slot_columns(*START_COLUMNS)), SLOT_KEY
    ).drop(*SLOT_KEY)


def select_trip_starts(trips: DataFrame) -> DataFrame:
    """Select ``START_COLUMNS`` for trips with a start time, filling missing coordinates with 0."""
    return fill_missing(trips.select(*START_COLUMNS).filter("started_at IS NOT NULL"))


def build_weather(
    trips: DataFrame, weather_lookup: Lookup, known: DataFrame | None = None
) -> DataFrame:
    """Build the weather dimension, excluding timestamps already in ``known``.

    The dimension is keyed by timestamp only, so trips with the same start time use their lowest coordinate pair.
    """
    trip_starts = least_row(select_trip_starts(trips), ["started_at"])
    if known is not None:
        trip_starts = trip_starts.join(
            known.toDF("started_at"), "started_at", "left_anti"
        )
    enriched_df = with_start_weather(trip_starts, weather_lookup).withColumnRenamed(
        "started_at", "time_id"
    )
    return enriched_df.select(*WEATHER_DIM.columns).fillna(WEATHER_DEFAULTS)


def find_pending_lookups(trips: DataFrame, responses: DataFrame) -> DataFrame:
    """Return slots that have trip starts but no valid response, with a count of failed attempts for each."""
    trip_slots = (
        select_trip_starts(trips)
        .distinct()
        .withColumns(slot_columns(*START_COLUMNS))
        .select(*SLOT_KEY, "started_at")
    )
    response_slots = (
        parse_responses(responses)
        .withColumns(slot_columns(*REQUEST_COLUMNS))
        .select(*SLOT_KEY, "outcome")
    )
    is_valid = F.col("outcome") == "ok"
    return (
        trip_slots.unionByName(response_slots, allowMissingColumns=True)
        .groupBy(*SLOT_KEY)
        .agg(
            F.count("started_at").alias("lookups"),
            epoch_seconds(F.min("started_at")).alias("first_epoch_seconds"),
            F.count_if(~is_valid).alias("failed_responses"),
            F.count_if(is_valid).alias("usable_responses"),
        )
        .filter("lookups > 0 AND usable_responses = 0")
        .drop("usable_responses")
    )


def with_latest_weather(
    rides: DataFrame, observations: DataFrame, max_age_seconds: int = 3 * HOUR
) -> DataFrame:
    """As-of join each ride to the latest observation in its start cell that is at most ``max_age_seconds`` old."""
    ride_starts = rides.withColumns(slot_columns(*START_COLUMNS)).select(
        "ride_id", "started_at", *CELL_KEY
    )
    weather_history = least_row(
        observations.drop("hour_start"),
        [*CELL_KEY, "observed_at"],
        prefer=["response_id"],
    )
    joined_df = join_as_of(
        ride_starts,
        weather_history,
        CELL_KEY,
        "started_at",
        "observed_at",
        max_age_seconds,
    )
    return joined_df.select(
        F.col("ride_id").alias("trip_id"),
        "response_id",
        "observed_at",
        *WEATHER_DEFAULTS,
    )
