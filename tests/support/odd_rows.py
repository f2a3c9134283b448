"""Small synthetic input tables covering ties, boundary values and malformed data."""

import csv
import math
import random
from datetime import timedelta

from tests.support.rows import (
    at,
    csv_line,
    csv_text,
    make_download,
    make_landed_lines,
    make_trip_record,
    make_weather_response,
    make_zip,
)
from tripmart.schema import TRIP_FIELDS
from tripmart.sources.csv_files import HEADER

# (id, name, latitude, longitude). Some share a location; others are near the date line, a pole or the equator.
STATIONS = [
    ("A", "Ash St", 40.71, -74.01),
    ("B", "Birch St", 40.72, -74.02),
    ("10.10", 'Cedar "Old", Pier', 40.712, -74.012),
    ("10.1", 'Cedar "Old", Pier', 40.712, -74.012),
    ("a", "ash st ", 40.7101, -74.0101),
    ("É", "Élm Row", 40.699, -73.999),
    ("\U0001f6b2", "\uff21 Wharf", -0.001, 0.001),
    ("\uff21", "\U0001f6b2 Wharf", -16.5, 179.999),
    ("P", "Pole", 89.999, 10.0),
    ("Unknown", "Unknown", 40.73, -74.03),
    ("", "", 40.74, -74.04),
    ("x" * 256, "\U0001f6b2" * 255, 40.75, -74.05),
    ("\U0001f6b2" * 255, "n" * 256, 40.76, -74.06),
]

# (source_file, landed_at). Two files land together, one lands exactly at a monthly run's time, and one is redelivered.
DELIVERIES = [
    ("one.csv", "2024-02-01 06:00:00"),
    ("two.csv", "2024-02-01 06:00:00"),
    ("three.csv", "2024-03-01 12:00:00"),
    ("four.csv", "2024-03-01 12:00:00.000001"),
    ("five.csv", "2024-03-10 02:30:00"),
    ("one.csv", "2024-04-01 08:00:00"),
]

# 02:30 on 10 March 2024 does not exist in New York (daylight saving gap).
EDGE_CASE_TIMES = [
    None,
    "1970-01-01",
    "1969-12-31 23:59:59.500",
    "2024-03-10 02:30:00",
    "2099-12-31 23:59:59",
]
EDGE_CASE_COORDINATES = [None, math.nan, 0.0, -0.0, 415.5, -90.0, 180.0]
DURATIONS = [
    -5,
    0,
    0.5,
    1,
    59,
    60,
    300,
    302,
    305,
    305.000001,
    600,
    900,
    3600,
    10800,
    10801,
    86400,
    86401,
]


def _random_record(rng, ride_id):
    start, end = rng.choices(
        STATIONS, weights=[12, 6, 3, 3] + [1] * (len(STATIONS) - 4), k=2
    )
    day = at("2024-01-25") + timedelta(
        days=rng.choice([6, 7, 45, rng.randrange(67), rng.randrange(67)])
    )
    started_at = day + timedelta(
        hours=rng.choice([0, 2, 8, 23]),
        seconds=rng.choice([0, 5, 5.001, 600, 1200.5, 3599]),
    )
    source_file, landed_at = rng.choice(DELIVERIES)
    row = make_trip_record(
        ride_id,
        rideable_type=rng.choice(
            ["classic_bike", "electric_bike", "Electric_Bike", "ALL", "Unknown"]
        ),
        started_at=started_at,
        ended_at=started_at + timedelta(seconds=rng.choice(DURATIONS)),
        member_casual=rng.choice(["member", "member", "casual", "Member", "member "]),
        source_file=source_file,
        landed_at=landed_at,
        **dict(
            zip(
                ("start_station_id", "start_station_name", "start_lat", "start_lng"),
                start,
            )
        ),
        **dict(zip(("end_station_id", "end_station_name", "end_lat", "end_lng"), end)),
    )
    if rng.random() < 0.25:
        end_lng = (end[3] + rng.randrange(3) / 1024 + 180) % 360 - 180
        row |= {
            "end_station_id": None,
            "end_lat": end[2] - rng.choice([0, 1, 4, 5]) / 1024,
            "end_lng": end_lng,
        }
    if rng.random() < 0.15:
        row |= {
            "start_lat": start[2] - rng.random() / 500,
            "start_station_name": rng.choice(STATIONS)[1],
        }
    return row


def _corrupt_record(rng, row):
    column = rng.choice(list(TRIP_FIELDS))
    values_by_type = {
        "timestamp_ntz": [at(time) for time in EDGE_CASE_TIMES],
        "double": EDGE_CASE_COORDINATES,
        "string": [None],
    }
    return row | {column: rng.choice(values_by_type[TRIP_FIELDS[column]])}


def make_edge_case_records(seed=1, rides=700):
    rng = random.Random(seed)
    ride_ids = (
        [f"r{i}" for i in range(rides)]
        + ["R1", "r1 ", "", "é", "y" * 255, "y" * 256]
        + ["hot"] * 40
    )
    rows = [_random_record(rng, ride_id) for ride_id in ride_ids]
    rows = [_corrupt_record(rng, row) if rng.random() < 0.3 else row for row in rows]
    for original in rng.sample(rows, rides // 3):
        source_file, landed_at = rng.choice(DELIVERIES)
        redelivered = original | {
            "source_file": source_file,
            "landed_at": at(landed_at),
        }
        rows.append(
            rng.choice(
                [
                    original,
                    redelivered,
                    _corrupt_record(rng, original),
                    _corrupt_record(rng, redelivered),
                ]
            )
        )
    rows += [
        make_trip_record(
            "antipodal",
            start_lat=41.36,
            start_lng=-44.63,
            end_lat=-41.36,
            end_lng=135.37,
        ),
        make_trip_record(
            "no fix", start_lat=0.0, start_lng=0.0, end_lat=0.0, end_lng=-0.0
        ),
        make_trip_record(
            "just in time",
            started_at=at("2024-02-01 06:00:00") - timedelta(days=60),
            source_file="one.csv",
        ),
        make_trip_record(
            "just too late",
            started_at=at("2024-02-01 05:59:59.999") - timedelta(days=60),
            source_file="one.csv",
        ),
        make_trip_record(
            "before 1970",
            started_at="1969-12-31 23:30:00.250",
            ended_at="1970-01-01 00:00:00.100",
        ),
    ]
    rng.shuffle(rows)
    return rows


def make_edge_case_responses(records, seed=2):
    rng = random.Random(seed)
    payloads = [
        None,
        "",
        "null",
        "[]",
        "<html>down</html>",
        '{"main": {"temp": 280',
        '{"main": {"temp": 280}} and more',
        '{"main": {"temp": 280}}, {"main": {"temp": 281}}',
        '[{"main": {"temp": 280}}]',
        "{'main': {'temp': 280}}",
        '{"main": {"temp": "280"}}',
        '{"main": {"temp": true}}',
        '{"main": {"temp": null}, "weather": [{"main": "Rain"}]}',
        '{"Main": {"Temp": 280}}',
        '{"main": 280}',
        '{"main": {"temp": 280}, "weather": [], "rain": {"3h": 2}}',
        '{"main": {"temp": 2.8e2}, "weather": "none", "rain": "none"}',
        ' {"rain": {"1h": 2},\n "weather": [{"main": "rain"}, {"main": "Mist"}], "main": {"temp": 273.15}}\n',
        '{"main": {"temp": 275.5}, "rain": {"1h": "3"}, "weather": [{}, {"main": "Mist"}]}',
    ]
    rows = []
    for response_id, trip in enumerate(
        rng.choices([row for row in records if row["started_at"]], k=len(records) // 2)
    ):
        offset = timedelta(seconds=rng.choice([0, 0, 1, -1, -3600, -10800, -10800.001]))
        row = make_weather_response(
            response_id,
            trip["started_at"] + offset,
            kelvin=rng.randrange(26000, 30000) / 100,
            rain=rng.choice([None, None, 0.4, 3]),
            condition=rng.choice(["Clear", "Rain", "rain"]),
            latitude=trip["start_lat"] or 0.0,
            longitude=trip["start_lng"] or 0.0,
            http_status=rng.choice([200] * 8 + [None, 503]),
        )
        rows.append(
            row | {"payload": payloads[response_id // 4 % len(payloads)]}
            if response_id % 4 == 0
            else row
        )
    rng.shuffle(rows)
    return rows


def make_malformed_lines():
    """Return CSV lines that are deliberately corrupted or otherwise unusual."""
    overrides = [
        {"started_at": "2024-02-30 10:00:00"},
        {"started_at": "2024-01-08T10:00:00"},
        {"started_at": "2024-01-08"},
        {"started_at": "2024-01-08 24:00:00"},
        {"ended_at": "01/08/2024 10:10"},
        {"ended_at": "2024-01-08 10:10:00.123456789"},
        {"ended_at": "2024-01-08 10:10:00 ", "end_lat": "?"},
        {"start_lat": "40,71"},
        {"start_lat": "NaN", "end_lat": "1d"},
        {"start_lng": " -74.01"},
        {"end_lat": "+4.072e1", "end_lng": "-.5", "start_lat": "40."},
        {
            "start_station_name": ' padded, "quoted" \\ ',
            "end_station_name": '"',
            "rideable_type": "\\N",
        },
        {"ride_id": "#hash"},
        {"ride_id": ""},
    ]
    lines = [
        csv_line(make_trip_record(f"damaged{i}") | override)
        for i, override in enumerate(overrides)
    ]
    valid_line = csv_line(make_trip_record("sound"))
    wrong_field_count = [
        valid_line + ",extra",
        valid_line + ",",
        valid_line[:40],
        'cut,"open, quote',
        "one",
        ",,,",
        '""',
    ]
    return [*lines, *wrong_field_count, "", " \t", HEADER]


def make_edge_case_lines(records):
    columns = list(TRIP_FIELDS)
    lines = [csv_line(row) for row in records[:240]]
    quoted_lines = [
        csv_line(row, csv.QUOTE_ALL)
        for row in [dict(zip(columns, columns)), *records[200:300]]
    ]
    return [
        *make_landed_lines(
            "plain.csv", [HEADER, *lines[:100], *make_malformed_lines()]
        ),
        *make_landed_lines(
            "_quoted 100%~é!.csv", quoted_lines, "2024-01-01 02:03:04.5"
        ),
        *make_landed_lines(
            "marked.csv", ["\ufeff" + HEADER.upper().replace(",", ", "), *lines[90:140]]
        ),
        *make_landed_lines(
            "reordered.csv",
            [",".join(reversed(columns)), *lines[130:160]],
            "2024-03-10 02:30:00",
        ),
        *make_landed_lines("a/b=headless.csv", lines[160:200]),
        *make_landed_lines("blank top.csv", ["", *lines[200:220]]),
        *make_landed_lines("no line one.csv", lines[220:240], first_line=2),
        *make_landed_lines(
            "only header.csv", [HEADER.replace("end_lat", "ride_id") + ",extra"]
        ),
    ]


def make_edge_case_downloads(records):
    original_zip = make_zip(
        ("rides.csv", csv_text(*records[:40])),
        ("more/rides.csv", csv_text(*records[40:60])),
    )
    revised = [
        *records[5:58],
        records[58] | {"member_casual": "staff"},
        records[20] | {"end_lat": 1.5},
        records[70],
    ]
    mixed_zip = make_zip(
        ("twice.csv", csv_text(*records[100:110])),
        ("twice.csv", csv_text(*records[110:150], line_end="\r\n")),
        ("../damaged.csv", "\n".join([HEADER, *make_malformed_lines()])),
        ("blank top.csv", "\r\n" + csv_line(records[150])),
        ("empty.csv", ""),
        ("folder.csv/", ""),
        ("__MACOSX/._twice.csv", "resource fork"),
        ("LOUD.CSV", csv_text(records[151])),
        ("notes.txt", "no rides"),
    )
    return [
        make_download(1, "202401-a.csv.zip", original_zip),
        make_download(
            2, "202401-a.csv.zip", make_zip(("between.csv", csv_text(records[80])))
        ),
        make_download(
            3,
            "202401-a.csv.zip",
            make_zip(("all.csv", csv_text(*reversed(revised), line_end="\r\n"))),
        ),
        make_download(4, "202401-a.csv.zip", original_zip[:-30]),
        make_download(5, "202401-b ü.csv.zip", mixed_zip),
        make_download(
            6, "202401-b ü.csv.zip", mixed_zip.replace(b"no rides", b"no rIdes")
        ),
        make_download(7, "202402-c.csv.zip", original_zip),
        make_download(8, "202402-c.csv.zip", original_zip),
        make_download(9, "202403-d.csv.zip", b"<error>denied</error>"),
        make_download(10, "202403-d.csv.zip", b""),
        make_download(
            11, "undated.zip", make_zip(("rides.csv", csv_text(*records[160:200])))
        ),
        make_download(12, "202404-e.csv.zip", make_zip()),
    ]


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    records = make_edge_case_records(seed)
    warehouse_stations = [
        (
            station_id,
            rng.choice([name, name, "Old", None]),
            rng.choice([lat, lat, None, math.nan]),
            lng,
            at(loaded_at),
        )
        for station_id, name, lat, lng in [
            *STATIONS[1:],
            ("gone", "Gone", 40.0, -74.0),
            ("gone too", None, None, None),
        ]
        for loaded_at in rng.choices(["2023-10-01", "2023-11-01"], k=3)
    ]
    bookmarks = [
        (7, "one.csv", at("2024-02-01 06:00:00"), at("2024-02-01 12:05:00")),
        (7, "absent.csv", at("2024-02-01 06:00:00"), at("2024-02-01 12:05:00")),
        (8, "two.csv", at("2024-02-01 06:00:00"), None),
        (9, "two.csv", at("2024-02-02 06:00:00"), at("2024-03-01 12:05:00")),
        (9, "three.csv", at("2024-03-01 12:00:00"), None),
    ]
    station_columns = (
        "station_id",
        "station_name",
        "latitude",
        "longitude",
        "loaded_at",
    )
    return {
        "trip_records": records,
        "weather_responses": make_edge_case_responses(records, seed),
        "trip_csv_lines": make_edge_case_lines(records),
        "trip_archives": make_edge_case_downloads(records),
        "warehouse_stations": [
            dict(zip(station_columns, row)) for row in warehouse_stations
        ],
        "job_bookmarks": [
            dict(zip(("run_id", "source_file", "landed_at", "committed_at"), row))
            for row in bookmarks
        ],
    }
