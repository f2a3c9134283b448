import bisect
from collections import Counter, defaultdict

from tests.support import plain
from tests.support.compare import sql_rows
from tripmart.reports import queries, sketches
from tripmart.star.sql import DURATION, RIDES


def route_of(row):
    route = row["start_station_id"], row["end_station_id"]
    return None if None in route else route


def assert_heavy_routes(result_rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {(start, end): count for start, end, count, _ in result_rows}
    assert len(estimates) == len(result_rows) and all(
        row.total_rows == total for row in result_rows
    )
    assert {
        route for route, count in exact_counts.items() if count >= 0.001 * total
    } <= set(estimates)
    for route, estimate in estimates.items():
        assert (
            exact_counts[route] >= 0.0008 * total
            and abs(estimate - exact_counts[route]) <= 0.0002 * total
        )


def test_approx_quantiles_are_observed_durations_within_rank_error(spark, any_dir):
    select_body = f"coalesce(start_station_id, 'Unknown'), list_sort(list({DURATION})) FROM rides WHERE {DURATION} >= 0"
    durations = dict(sql_rows(f"WITH {RIDES} SELECT {select_body} GROUP BY 1", any_dir))
    estimates = queries.approx_duration_quantiles(spark, any_dir).collect()

    assert sorted(row[:2] for row in estimates) == sorted(
        (station, len(observed)) for station, observed in durations.items()
    )
    for station, trip_count, *values in estimates:
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            indices = range(
                bisect.bisect_left(durations[station], value),
                bisect.bisect(durations[station], value),
            )
            assert any(
                abs(index + 1 - quantile * trip_count) <= 0.01 * trip_count + 1
                for index in indices
            )


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    rows_by_period = defaultdict(list)
    for row in plain.read_table_rows(any_dir, "trip_records"):
        if row["started_at"]:
            for period in (
                f"{row['started_at']:%Y-%m-%d}",
                f"{row['started_at']:%Y-%m}",
                "ALL",
            ):
                rows_by_period[period].append((row["ride_id"], route_of(row)))
    estimates = queries.approx_distinct_routes(spark, any_dir).collect()

    assert sorted(row[:2] for row in estimates) == sorted(
        (period, len(rows)) for period, rows in rows_by_period.items()
    )
    for period, _, *approx_counts in estimates:
        for estimate, values in zip(approx_counts, zip(*rows_by_period[period])):
            exact_count = len(set(values) - {None})
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_heavy_route_estimates_are_within_error_bounds(spark, any_dir):
    exact_counts = Counter(
        filter(None, map(route_of, plain.read_table_rows(any_dir, "trip_records")))
    )
    assert_heavy_routes(
        queries.approx_heavy_routes(spark, any_dir).collect(), exact_counts
    )


def test_finds_heavy_routes_when_cardinality_exceeds_sketch_capacity(spark):
    # Route n has 2n + 1 rows, so counts span both frequency thresholds; the other half of the rows have unique routes.
    route_expr = "if(id < 490000, floor(sqrt(id)), id)"
    records_df = spark.range(1_000_000).selectExpr(
        f"string({route_expr}) AS start_station_id", "'x' AS end_station_id"
    )
    exact_counts = Counter({(str(n), "x"): 2 * n + 1 for n in range(700)})
    exact_counts.update((str(n), "x") for n in range(490_000, 1_000_000))
    assert_heavy_routes(
        sketches.find_frequent_routes(records_df.repartition(4)).collect(), exact_counts
    )
