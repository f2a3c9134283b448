"""Schema definitions for raw trips and the six warehouse tables."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import NamedTuple

UNKNOWN = "Unknown"

# Trip CSV fields, in file order. Columns are mapped by position, never by header name.
TRIP_FIELDS = {
    "ride_id": "string",
    "rideable_type": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "start_station_name": "string",
    "start_station_id": "string",
    "end_station_name": "string",
    "end_station_id": "string",
    "start_lat": "double",
    "start_lng": "double",
    "end_lat": "double",
    "end_lng": "double",
    "member_casual": "string",
}

# Maps the station and coordinate column prefix of each ride endpoint to its timestamp column.
SIDES = {"start": "started_at", "end": "ended_at"}

_VARCHAR = re.compile(r"varchar\((\d+)\)")


def to_ddl(columns: dict[str, str]) -> str:
    """Render column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    Attributes:
        name: Table name in the warehouse.
        key: Primary key columns.
        month_of: A date or timestamp column. If set, the table is partitioned by that column's month and
            each file holds a sorted, non-overlapping range of its values.
        columns: Column names and SQL types, in order, for tables with a fixed schema.
        daily: Whether months are subpartitioned by day, so that changing a row rewrites only that day.
        lineage: Additional columns that record data lineage. Each job populates those it has values for,
            and reads include them only on request.
    """

    name: str
    key: tuple[str, ...] = ()
    month_of: str | None = None
    columns: dict[str, str] = field(default_factory=dict, hash=False)
    daily: bool = False
    lineage: dict[str, str] = field(default_factory=dict, hash=False)

    @property
    def key_decides_month(self) -> bool:
        """Whether the key determines the month partition, allowing partition pruning on key lookups."""
        return self.month_of in self.key

    @property
    def spark_types(self) -> dict[str, str]:
        """The Spark type of each declared column, with ``varchar(n)`` mapped to ``string``."""
        return {
            name: _VARCHAR.sub("string", dtype) for name, dtype in self.columns.items()
        }

    @property
    def max_lengths(self) -> dict[str, int]:
        """The maximum length of each ``varchar`` column, in characters."""
        matches = {
            name: _VARCHAR.fullmatch(dtype) for name, dtype in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}


STATIONS_DIM = Table(
    "stations_dim",
    key=("station_id",),
    columns={
        "station_id": "varchar(255)",
        "station_name": "varchar(255)",
        "latitude": "double",
        "longitude": "double",
    },
    lineage={"loaded_at": "timestamp_ntz"},
)
USERS_DIM = Table(
    "users_dim",
    key=("user_id",),
    columns={"user_id": "varchar(255)", "birth_year": "int", "gender": "varchar(50)"},
)
TIME_DIM = Table(
    "time_dim",
    key=("time_id",),
    month_of="time_id",
    columns={
        "time_id": "timestamp_ntz",
        "year": "int",
        "month": "int",
        "day": "int",
        "hour": "int",
        "day_of_week": "int",
        "is_weekend": "boolean",
    },
)
BIKES_DIM = Table(
    "bikes_dim",
    key=("bike_id",),
    columns={
        "bike_id": "varchar(255)",
        "bike_type": "varchar(50)",
        "manufacturer": "varchar(255)",
        "purchase_date": "date",
    },
)
WEATHER_DIM = Table(
    "weather_dim",
    key=("time_id",),
    month_of="time_id",
    columns={
        "time_id": "timestamp_ntz",
        "temperature_c": "double",
        "precipitation_mm": "double",
        "weather_condition": "varchar(255)",
    },
)
TRIPS_FACT = Table(
    "trips_fact",
    key=("trip_id",),
    month_of="start_time_id",
    columns={
        "trip_id": "varchar(255)",
        "start_station_id": "varchar(255)",
        "end_station_id": "varchar(255)",
        "start_time_id": "timestamp_ntz",
        "end_time_id": "timestamp_ntz",
        "user_id": "varchar(255)",
        "bike_id": "varchar(255)",
        "trip_duration_seconds": "int",
        "trip_distance_km": "double",
        "user_type": "varchar(50)",
    },
    daily=True,
    lineage={
        "loaded_at": "timestamp_ntz",
        "source_file": "string",
        "download_id": "bigint",
        "first_landed_at": "timestamp_ntz",
        "last_landed_at": "timestamp_ntz",
    },
)

DIMENSIONS = (STATIONS_DIM, USERS_DIM, TIME_DIM, BIKES_DIM, WEATHER_DIM)
STAR_TABLES = (*DIMENSIONS, TRIPS_FACT)


class ForeignKey(NamedTuple):
    """A column of ``table`` that references the primary key of ``target``."""

    table: Table
    column: str
    target: Table

    @property
    def name(self) -> str:
        return f"{self.table.name}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey(TRIPS_FACT, "start_station_id", STATIONS_DIM),
    ForeignKey(TRIPS_FACT, "end_station_id", STATIONS_DIM),
    ForeignKey(TRIPS_FACT, "start_time_id", TIME_DIM),
    ForeignKey(TRIPS_FACT, "end_time_id", TIME_DIM),
    ForeignKey(TRIPS_FACT, "user_id", USERS_DIM),
    ForeignKey(TRIPS_FACT, "bike_id", BIKES_DIM),
    ForeignKey(WEATHER_DIM, "time_id", TIME_DIM),
)

# Maps Spark type names to standard SQL where they differ.
_STANDARD_TYPES = {"timestamp_ntz": "timestamp", "double": "double precision"}


def create_statement(table: Table) -> str:
    """Build the standard SQL ``CREATE TABLE`` statement, with keys, for a database copy of a star schema table."""
    clauses = [
        f'"{name}" {_STANDARD_TYPES.get(dtype, dtype).upper()}'
        for name, dtype in table.columns.items()
    ]
    clauses.append(f"PRIMARY KEY ({', '.join(table.key)})")
    for key in FOREIGN_KEYS:
        if key.table == table:
            clauses.append(
                f"FOREIGN KEY ({key.column}) REFERENCES {key.target.name} ({', '.join(key.target.key)})"
            )
    return f"CREATE TABLE {table.name} ({', '.join(clauses)})"
