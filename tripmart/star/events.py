"""Derive station departure and arrival events from rides."""

from __future__ import annotations

from pyspark.sql import DataFrame


def select_departures(rides: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``station_id``, ``started_at`` and ``extra_columns`` for rides with a start station and start time."""
    departures = rides.filter("start_station_id IS NOT NULL AND started_at IS NOT NULL")
    return departures.selectExpr(
        "start_station_id AS station_id", "started_at", *extra_columns
    )


def build_dock_events(rides: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot rides into ``(station_id, event_at, is_arrival)`` events, dropping any with a null station or time."""
    stack_expr = (
        "stack(2, start_station_id, started_at, false, end_station_id, ended_at, true)"
    )
    events = rides.selectExpr(
        f"{stack_expr} AS (station_id, event_at, is_arrival)", *extra_columns
    )
    return events.filter("station_id IS NOT NULL AND event_at IS NOT NULL")
