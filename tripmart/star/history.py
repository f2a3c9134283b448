"""Track station name history as a Type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.dedup import least_row
from tripmart.operators.joins import Lookup
from tripmart.schema import Table

STATION_NAME_HISTORY = Table("station_name_history", key=("station_id", "version"))


def build_name_history(rides: DataFrame) -> DataFrame:
    """Build numbered versions of each start station's name, each valid until the next version's start date.

    Each day uses its most frequent name, so an occasional misspelling does not create a version. The window
    functions process only one row per station and day, regardless of ride volume.
    """
    named_starts = rides.select(
        F.col("start_station_id").alias("station_id"),
        F.to_date("started_at").alias("valid_from"),
        F.col("start_station_name").alias("station_name"),
    ).dropna()
    name_counts = named_starts.groupBy(*named_starts.columns).count()
    daily_names = least_row(
        name_counts, ["station_id", "valid_from"], prefer=[F.desc("count")]
    )

    station_window = Window.partitionBy("station_id").orderBy("valid_from")
    return (
        daily_names.withColumn(
            "previous_name", F.lag("station_name").over(station_window)
        )
        .filter("station_name IS DISTINCT FROM previous_name")
        .select(
            "station_id",
            F.row_number().over(station_window).alias("version"),
            "station_name",
            "valid_from",
            F.lead("valid_from").over(station_window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def with_effective_station_name(rides: DataFrame, history: DataFrame) -> DataFrame:
    """Look up each ride's start station ``version`` and ``station_name`` as of the trip date, or nulls if unmatched.

    A range join would pair each ride with every version of its station. Instead, versions are forward-filled
    across each station's dates and then equi-joined to the rides on station and date.
    """
    join_keys = ["station_id", "trip_date"]
    starts = rides.select("ride_id", "start_station_id", F.to_date("started_at")).toDF(
        "trip_id", *join_keys
    )
    versions = history.select(
        "station_id", "valid_from", F.struct("version", "station_name")
    ).toDF(*join_keys, "entry")
    daily_versions = (
        starts.select(join_keys)
        .dropna()
        .distinct()
        .join(versions, join_keys, "full")
        .withColumn(
            "entry",
            F.max("entry").over(Window.partitionBy("station_id").orderBy("trip_date")),
        )
        .select(*join_keys, "entry.*")
    )
    return (
        Lookup(daily_versions)
        .join_to(starts, join_keys)
        .select(*starts.columns, "version", "station_name")
    )
