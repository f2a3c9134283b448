from pathlib import Path

import pytest

from tests.support.compare import sorted_rows
from tests.support.rows import (
    csv_text,
    make_trip_record,
    make_weather_response,
    write_tables,
    make_zip,
)
from tripmart import cli, commands
from tripmart.schema import STAR_TABLES

RIDES_PER_STATION_SQL = "SELECT start_station_id, count(*) AS rides FROM trips_fact GROUP BY start_station_id"


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a CLI command and returns its sorted result rows."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        assert cli.main([*map(str, args), "--save", output_path]) == 0
        return sorted_rows(spark.read.parquet(output_path))

    return run_command


@pytest.fixture
def archives(tmp_path):
    archive_dir = tmp_path / "archives"
    archive_dir.mkdir()
    february_trip = make_trip_record("c", started_at="2024-02-05", start_station_id="B")
    (archive_dir / "202401.zip").write_bytes(
        make_zip(
            (
                "rides.csv",
                csv_text(
                    make_trip_record("a"), make_trip_record("a"), make_trip_record("b")
                ),
            )
        )
    )
    (archive_dir / "202402.zip").write_bytes(
        make_zip(("rides.csv", csv_text(make_trip_record("b"), february_trip)))
    )
    return archive_dir


def test_running_stages_individually_builds_queryable_tables(run, archives, tmp_path):
    raw, star, warehouse = (tmp_path / name for name in ("raw", "star", "warehouse"))
    weather = f"{write_tables(tmp_path, weather_responses=[make_weather_response(1, condition='Fog')])}/weather_responses.parquet"

    assert [row[0] for row in run("ingest", archives, raw)] == [
        "202401.zip",
        "202402.zip",
    ]
    assert dict(run("transform", raw, star, "--weather", weather))["trips_fact"] == 3
    assert ("trips_fact", 3, 0, 3) in run("load", star, warehouse)

    assert run("sql", warehouse, RIDES_PER_STATION_SQL) == [("A", 2), ("B", 1)]
    assert run("sql", warehouse, "SELECT weather_condition FROM weather_dim") == [
        ("Fog",),
        ("Unknown",),
    ]
    assert {
        key: bad_rows for _, key, _, bad_rows in run("audit", warehouse) if bad_rows
    } == {"trips_fact.end_time_id": 3}


def test_each_monthly_run_adds_new_rides_in_new_version(run, archives, tmp_path):
    monthly_counts = [
        run("run-all", archives, tmp_path, "--month", month, "--conformed")
        for month in ("202401", "202402")
    ]
    assert [dict(counts)["trips_fact"] for counts in monthly_counts] == [2, 3]
    assert run(
        "sql", tmp_path / "warehouse", RIDES_PER_STATION_SQL, "--version", 1
    ) == [("A", 2)]
    assert {bad_rows for *_, bad_rows in run("audit", tmp_path / "warehouse")} == {0}
    assert run("compact", tmp_path / "warehouse") == []


def test_transform_watch_and_relay_accept_csv_files(run, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "one.csv").write_text(csv_text(make_trip_record("a")))
    (input_dir / "two.csv").write_text(
        csv_text(make_trip_record("a"), make_trip_record("b"))
    )
    assert (
        dict(run("transform", input_dir / "o*.csv", tmp_path / "star"))["trips_fact"]
        == 1
    )
    assert run("watch", input_dir, tmp_path / "warehouse") == [(2,)]
    assert run("relay", input_dir, tmp_path / "relayed") == [(2,)]


def test_catalog_registration_and_maintenance_commands(spark, run, tmp_path):
    star = tmp_path / "star"
    warehouse = tmp_path / "warehouse"
    spark.sql("CREATE DATABASE dashboards")
    for ride_id in "ab":
        (tmp_path / f"{ride_id}.csv").write_text(csv_text(make_trip_record(ride_id)))
        run("transform", tmp_path / f"{ride_id}.csv", star)
        run("load", star, warehouse, "--database", "dashboards")
    assert sorted_rows(spark.table("dashboards.trips_fact").select("trip_id")) == [
        ("a",),
        ("b",),
    ]

    assert run("compact", warehouse) == [("trips_fact", "2024-01-08")]
    bucketed_tables = run(
        "bucket", warehouse, tmp_path / "copies", "--buckets", 2, "--prefix", "copy_"
    )
    assert [spark.table(name).count() for (name,) in bucketed_tables] == [1, 2]
    unused_listings = [
        run("unused", warehouse, "--kept-versions", retained_versions)
        for retained_versions in (1, 2)
    ]
    assert [
        sum("/trips_fact/" in path for (path,) in listing)
        for listing in unused_listings
    ] == [2, 0]


def test_ddl_returns_create_statement_for_each_table(run):
    assert {statement.split()[2] for (statement,) in run("ddl")} == {
        table.name for table in STAR_TABLES
    }


def test_failed_load_exits_with_status_one(spark, tmp_path):
    assert (
        cli.main(["load", str(tmp_path / "no such star"), str(tmp_path / "warehouse")])
        == 1
    )


def test_missing_directory_or_version_exits_with_status_two(spark, tmp_path, caplog):
    assert cli.main(["run-all", str(tmp_path / "no such folder"), str(tmp_path)]) == 2
    assert cli.main(["sql", str(tmp_path), "SELECT 1", "--version", "7"]) == 2
    assert "has no version 7" in caplog.text


def test_query_accepts_parameters_as_options_and_prints_rows(spark, odd_dir, capsys):
    assert (
        cli.main(
            ["query", "ingest_one_month", odd_dir, "--month", "202402", "--show", "3"]
        )
        == 0
    )
    assert capsys.readouterr().out.count("202402-c.csv.zip") == 3


def test_every_command_and_query_prints_help(capsys):
    subcommands = [[name.replace("_", "-")] for name in cli.discover_jobs(commands)]
    for command in [
        *subcommands,
        ["query"],
        *(["query", name] for name in cli.discover_jobs(*cli.QUERY_MODULES)),
    ]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*command, "--help"])
        assert command[-1] in capsys.readouterr().out


def test_readme_lists_every_command_and_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    names = [
        *(name.replace("_", "-") for name in cli.discover_jobs(commands)),
        *cli.discover_jobs(*cli.QUERY_MODULES),
    ]
    assert [name for name in names if f"`{name}`" not in readme] == []
