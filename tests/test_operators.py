import math
import random
from collections import Counter
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.plans import FORCE_LARGE_TABLE_CONF
from tests.support.rows import at
from tripmart.operators.asof import join_as_of
from tripmart.operators.joins import (
    BROADCAST_BYTES_SETTING,
    SALT_COLUMN,
    ROWS_PER_SALT_SETTING,
    Lookup,
    salt_hot_keys,
)
from tripmart.operators.literals import create_small_dataframe
from tripmart.operators.nearest import find_nearest_site
from tripmart.operators.quantiles import exact_percentiles
from tripmart.operators.runs import merge_intervals


def timestamp_at_second(offset_seconds):
    return at("2024-01-01") + timedelta(seconds=offset_seconds)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("as_if_huge")
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 40 + [None] * 9 + ["unmatched"] * 5 + ["rare"]
    df = create_small_dataframe(
        spark, zip(keys, range(len(keys))), "key string, number int"
    )
    lookup_df = create_small_dataframe(
        spark,
        zip(["hot", "hot", "rare", None, "unused"], range(5)),
        "key string, value int",
    )
    assert_same_rows(
        Lookup(lookup_df).join_to(df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salting_distributes_hot_key_evenly_and_replicates_only_its_lookup_row(
    spark, settings
):
    settings({ROWS_PER_SALT_SETTING: "1000"})
    df = spark.range(30_000).select("id", F.expr("if(id < 10000, -1, id) AS key"))
    salted_df, salted_lookup_df = salt_hot_keys(
        df, df.select("key").distinct(), ["key"]
    )
    assert (
        salted_df.groupBy("key", SALT_COLUMN).count().agg(F.max("count")).first()[0]
        < 1200
    )
    assert salted_lookup_df.count() == 20_000 + 10


def test_lookup_broadcast_depends_on_measured_bytes_not_row_count(spark, settings):
    settings({BROADCAST_BYTES_SETTING: "1000"})
    assert Lookup(spark.range(3).withColumn("text", F.lit("x"))).is_small
    assert not Lookup(spark.range(3).withColumn("text", F.lit("x" * 400))).is_small


@pytest.mark.parametrize("slice_rows", ["3", "1000"])
def test_as_of_join_matches_brute_force(spark, settings, slice_rows):
    settings({ROWS_PER_SALT_SETTING: slice_rows})
    rng = random.Random(1)
    history = {
        (rng.choice(["a", "b", None]), timestamp_at_second(rng.randrange(400) / 2))
        for _ in range(40)
    }
    rows = [
        (
            row_id,
            rng.choice(["a", "b", "c", None]),
            timestamp_at_second(rng.randrange(420) / 2),
        )
        for row_id in range(400)
    ]

    def find_latest_match(key, time):
        candidates = (
            seen_at
            for history_key, seen_at in history
            if key
            and history_key == key
            and 0 <= (time - seen_at).total_seconds() <= 10
        )
        return max(candidates, default=None)

    joined_df = join_as_of(
        create_small_dataframe(
            spark,
            [*rows, (-1, "a", None)],
            "number int, key string, time timestamp_ntz",
        ),
        create_small_dataframe(spark, history, "key string, seen timestamp_ntz"),
        ["key"],
        "time",
        "seen",
        max_age_seconds=10,
    )
    assert_same_rows(
        joined_df,
        [(-1, "a", None, None), *((*row, find_latest_match(*row[1:])) for row in rows)],
    )


@pytest.mark.usefixtures("as_if_huge")
def test_as_of_join_handles_skewed_timestamps_on_both_sides(spark):
    rng = random.Random(9)
    history = {
        timestamp_at_second(rng.randrange(8_500, 11_500) / 1000) for _ in range(60)
    }
    times = [
        *history,
        *(timestamp_at_second(rng.randrange(8_000, 23_000) / 1000) for _ in range(200)),
        *[timestamp_at_second(10.5)] * 30,
    ]
    joined_df = join_as_of(
        create_small_dataframe(
            spark, [(1, time) for time in times], "key int, time timestamp_ntz"
        ),
        create_small_dataframe(
            spark, [(1, seen_at) for seen_at in history], "key int, seen timestamp_ntz"
        ),
        ["key"],
        "time",
        "seen",
        max_age_seconds=10,
    )
    candidates = {
        time: [
            seen_at
            for seen_at in history
            if 0 <= (time - seen_at).total_seconds() <= 10
        ]
        for time in times
    }
    assert_same_rows(
        joined_df, [(1, time, max(candidates[time], default=None)) for time in times]
    )


def test_percentiles_are_exact_over_a_wide_range_of_values(spark):
    rng = random.Random(2)
    sizes = (1, 2, 100, 333)
    groups = {
        size: sorted(
            rng.choice([7, rng.randrange(-(10**7), 10**7)]) for _ in range(size)
        )
        for size in sizes
    }
    df = create_small_dataframe(
        spark,
        [(size, value) for size in groups for value in groups[size]],
        "size int, value bigint",
    )
    percentiles = (1, 7, 50, 99, 100)
    expected = [
        (size, size, *(groups[size][(size * p + 99) // 100 - 1] for p in percentiles))
        for size in groups
    ]
    assert_same_rows(
        exact_percentiles(df, ["size"], "value", {f"p{p}": p for p in percentiles}),
        expected,
    )


CENTRES = [(40.7, -74.0), (0.0, 0.0), (-16.5, 180.0), (89.99, 0.0)]


@pytest.mark.parametrize(
    "centre, sites_per_cube, changed",
    [*product(CENTRES, [400, 20], [{}]), (CENTRES[0], 100, FORCE_LARGE_TABLE_CONF)],
)
def test_nearest_site_matches_brute_force(
    spark, settings, centre, sites_per_cube, changed
):
    settings(changed)
    rng = random.Random(4)

    def sample_point(spread):
        longitude = centre[1] + rng.uniform(-spread, spread) / math.cos(
            math.radians(centre[0])
        )
        return (
            min(90.0, centre[0] + rng.uniform(-spread, spread)),
            (longitude + 180) % 360 - 180,
        )

    def great_circle_metres(point_a, point_b):
        points_rad = [
            [math.radians(degrees) for degrees in point] for point in (point_a, point_b)
        ]
        vectors = [
            (
                math.cos(lat) * math.cos(lng),
                math.cos(lat) * math.sin(lng),
                math.sin(lat),
            )
            for lat, lng in points_rad
        ]
        return 2 * 6_371_000 * math.asin(math.dist(*vectors) / 2)

    sites = [sample_point(0.009) for _ in range(12)] * 2 + [
        sample_point(0.0005) for _ in range(300)
    ]
    points = [sample_point(0.015) for _ in range(300)]
    expected = []
    for point_id, point in enumerate(points):
        distance, site_id = min(
            (great_circle_metres(point, position), site_id)
            for site_id, position in enumerate(sites)
        )
        expected.append(
            (point_id, site_id, distance) if distance <= 500 else (point_id, None, None)
        )
    assert 0 < Counter(site_id for _, site_id, _ in expected)[None] < len(points)

    def make_positions_df(positions, id_column):
        rows = [(index, *position) for index, position in enumerate(positions)]
        return create_small_dataframe(
            spark, rows, f"{id_column} int, latitude double, longitude double"
        )

    nearest_df = find_nearest_site(
        make_positions_df(points, "point"),
        "point",
        make_positions_df(sites, "site"),
        "site",
        500,
        sites_per_cube,
    )
    assert_same_rows(nearest_df, expected)


def test_merges_nested_intervals_and_intervals_within_max_gap(spark):
    intervals = [
        (0, 100, 5),
        (20, 30, 2),
        (110, 110, 1),
        (120, 120, 1),
        (130.000001, 131, 2),
    ]
    schema = "key int, first_at timestamp_ntz, last_at timestamp_ntz, events bigint"
    merged_df = merge_intervals(
        create_small_dataframe(
            spark,
            [
                (1, timestamp_at_second(start), timestamp_at_second(end), n)
                for start, end, n in intervals
            ],
            schema,
        ),
        ["key"],
        10,
    )
    assert_same_rows(
        merged_df,
        [
            (1, timestamp_at_second(0), timestamp_at_second(120), 9),
            (1, timestamp_at_second(130.000001), timestamp_at_second(131), 2),
        ],
    )
