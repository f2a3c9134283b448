"""Pre-load validation of the warehouse's schema, key and length constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.rules import all_matching_rules, any_of, first_matching_rule
from tripmart.functions.trips import duration_seconds
from tripmart.schema import SIDES, STATIONS_DIM, TRIPS_FACT, Table


def validate_schema(table: Table, df: DataFrame) -> None:
    """Raise ``ValueError`` unless ``df`` matches the table's declared column names, order and types."""
    expected = list(table.spark_types.items())
    if df.dtypes != expected:
        raise ValueError(
            f"{table.name} is declared as {expected}, but was offered {df.dtypes}"
        )


def cast_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Reorder and cast columns to match the table schema. Values that cannot be cast become null."""
    return df.select(
        *(
            F.col(name).try_cast(dtype).alias(name)
            for name, dtype in table.spark_types.items()
        )
    )


def rejection_reason(table: Table) -> Column:
    """Return a row's rejection reason (a null key, or an overlong id or name), or null if it is valid."""
    length_violations = {
        f"long_{name}": F.length(name) > limit
        for name, limit in table.max_lengths.items()
        if name.endswith(("_id", "_name"))
    }
    return first_matching_rule(
        {"null_key": any_of(map(F.isnull, table.key)), **length_violations}
    )


def invalid_key_conditions() -> dict[str, Column]:
    """Return named conditions that flag raw trips with a null ride id or an overlong id or name."""

    def exceeds_max_length(station_column: str) -> Column:
        limit = STATIONS_DIM.max_lengths[station_column]
        return any_of(F.length(f"{side}_{station_column}") > limit for side in SIDES)

    return {
        "null_key": F.isnull("ride_id"),
        "long_ride_id": F.length("ride_id") > TRIPS_FACT.max_lengths["trip_id"],
        "long_station_id": exceeds_max_length("station_id"),
        "long_station_name": exceeds_max_length("station_name"),
    }


def violated_constraints() -> Column:
    """Return the names of all warehouse constraints that a raw trip violates."""
    return all_matching_rules(
        {
            **invalid_key_conditions(),
            "duration_overflow": ~duration_seconds().between(-(2**31), 2**31 - 1),
        }
    )
