"""Edge-case test data for a small sensor network.

All data is synthetic, and the malformed payloads and timestamp strings are intentional.
"""

import itertools
import json
import random
from datetime import UTC, date, datetime, timedelta

from hazecast.schemas import WEATHER_VALUE_COLUMNS
from hazecast.sources.responses import WEATHER_ARRAY_FIELDS
from tests.support import INF, NAN, local_at, make_hour_row, utc_at

# Hours from `START` to the first block boundary of an hourly series, and hours between
# consecutive boundaries.
BLOCK_BOUNDARY_HOUR = 77 * 24
BLOCK_HOURS = 90 * 24

INVALID_TIMES = ["", "n/a", "2019-02-30T00:00", " 2019-12-24T00:00", "2019-12-24T24:00"]
PM25_WITHOUT_AQI = [None, NAN, -999.0, 12.05, 985.0, INF]

_WINDOW_START = datetime(2019, 12, 23)


def _stations(rng: random.Random) -> list[tuple]:
    dense_cluster = [
        (48 + rng.gauss(0, 0.01), 11 + rng.gauss(0, 0.01)) for _ in range(150)
    ]
    linear_chain = [(-20.0, 30 + 0.2 * step) for step in range(30)]
    rng.shuffle(linear_chain)
    coordinates = [
        *dense_cluster,
        *linear_chain,
        *[(0.0, 0.0)] * 25,
        *[(10.0, 179.95), (10.0, -179.95), (10.0, 180.0), (89.95, 0.0), (89.96, 170.0)],
        *[(None, 1.0), (NAN, 1.0), (91.0, 0.0), (0.0, -181.0)],
    ]
    return [
        (station_id, f" Zürich {station_id}", *point)
        for station_id, point in enumerate(coordinates, start=1)
    ]


def _readings(rng: random.Random) -> list[tuple]:
    """Generate raw PM2.5 readings.

    Sensor 1 is hourly with a UTC offset change, 2 is high-frequency, 3 is irregular, and 99 is
    missing from the sensors table.
    """
    minutes_by_sensor = {
        1: range(0, 200 * 60, 60),
        2: range(0, 50 * 60, 7),
        3: sorted(rng.sample(range(30, 200 * 60, 30), 120)),
        99: range(0, 600, 60),
    }
    rows = []
    for sensor_id, minutes in minutes_by_sensor.items():
        for minute in minutes:
            local_ts = _WINDOW_START + timedelta(minutes=minute)
            utc_ts = local_ts - timedelta(hours=5 if minute < 9000 else 6)
            time_strings = [
                f"{utc_ts:%Y-%m-%dT%H:%M:%SZ}",
                f"{local_ts:%Y-%m-%dT%H:%M}+05:00",
            ]
            received_at = utc_ts.replace(tzinfo=UTC) + timedelta(
                hours=rng.choice([0, 1, 24, 25])
            )
            value = round(rng.uniform(0, 200), 1)
            versions = [(*time_strings, value)]
            if sensor_id != 1 and rng.random() < 0.4:
                versions += rng.sample(
                    [
                        (*time_strings, value),
                        (*time_strings, value + 1),
                        (*time_strings, rng.choice(PM25_WITHOUT_AQI)),
                        (f"{utc_ts:%Y-%m-%d %H:%M}", time_strings[1], value),
                        (None, time_strings[1], value),
                        (time_strings[0], None, value),
                        (None, None, value),
                        (rng.choice(INVALID_TIMES), time_strings[1], value),
                        (time_strings[0], rng.choice(INVALID_TIMES), value + 2),
                    ],
                    2,
                )
            chunks = ["2019_12", "007", ""]
            rows += [
                (sensor_id, rng.choice(chunks), *row, received_at) for row in versions
            ]
    return [*rows, (4, "2020_01", None, None, NAN, utc_at(0))]


def _weather(rng: random.Random) -> list[tuple]:
    rows = []
    for station_id, hour in itertools.product((1, 2), range(200)):
        time_string = f"{_WINDOW_START + timedelta(hours=hour):%Y-%m-%dT%H:%M}"
        values = [
            rng.choice([0.0, 22.5, 337.5, 360.0, 361.0]) for _ in WEATHER_VALUE_COLUMNS
        ]
        rows.append((station_id, "2019_12", time_string, *values))
        if hour % 17 == 0:
            rows.append((station_id, "2020_01", time_string.replace("T", " "), *values))
            rows.append(
                (station_id, "2019_12", rng.choice([None, *INVALID_TIMES]), *values)
            )
        if hour in (3, 190):
            rows.append((station_id, "2020_01", time_string, NAN, *values[1:]))
    return [
        *rows,
        (1, "2019_12", None, *[None] * 7),
        (1, "2020_01", "2020-01-23T23:59", *values),
    ]


def _results_payload(start: int, count: int) -> str:
    timestamps = (
        _WINDOW_START + timedelta(minutes=15 * step)
        for step in range(start, start + count)
    )
    return json.dumps(
        {
            "results": [
                {
                    "period": {
                        "datetimeFrom": {
                            "local": f"{t:%FT%T}+00:00",
                            "utc": f"{t:%FT%T}Z",
                        }
                    },
                    "value": t.hour + t.day,
                }
                for t in timestamps
            ]
        }
    )


def _pages() -> list[tuple]:
    invalid_results = {
        "results": [
            None,
            {},
            {"value": 1.5, "period": {"datetimeFrom": {"utc": 'a,"b"\n', "local": ""}}},
            {
                "value": None,
                "period": {"datetimeFrom": {"utc": "2020-01-01T04:00+05:00"}},
            },
        ]
    }
    full_page = _results_payload(0, 1000)
    partial_page = _results_payload(1000, 5)
    downloads = {
        (1, 0): [(1, 200, partial_page)],
        (1, 1): [(1, 200, full_page), (2, 200, partial_page)],
        (1, 2): [(1, 200, full_page)],
        (2, 0): [(1, 200, partial_page)],
        (2, 1): [(1, 200, '{"results": null}')],
        (3, 0): [(1, 200, json.dumps(invalid_results, indent=2))],
        (3, 1): [(1, 200, full_page), (3, 200, partial_page)],
        (3, 2): [(1, 200, partial_page), (1, 200, partial_page)],
        (3, 3): [(1, 200, partial_page), (2, 200, partial_page)],
        (4, 0): [(1, 200, partial_page[:-9])],
        (4, 1): [(1, None, None)],
        (4, 2): [(1, 429, "{}")],
        (4, 3): [(1, 200, "{} {}")],
    }
    start = _WINDOW_START.replace(tzinfo=UTC)
    ids = itertools.count(1)
    rows = [
        (
            next(ids),
            sensor_id,
            start,
            start + timedelta(days=31),
            utc_at(fetch_hour),
            *page,
        )
        for (sensor_id, fetch_hour), pages in downloads.items()
        for page in pages
    ]
    return rows + rows[1:3]


def _documents() -> list[tuple]:
    def make_payload(n_hours: int, base_value: float, **overrides) -> str:
        times = [
            f"{_WINDOW_START + timedelta(hours=hour):%FT%R}" for hour in range(n_hours)
        ]
        arrays = {
            name: [base_value + hour for hour in range(n_hours)]
            for name in WEATHER_ARRAY_FIELDS
        }
        return json.dumps({"hourly": {**arrays, "time": times, **overrides}})

    duplicate_times = ["2019-12-23T00:00", "2019-12-23 00:00", "", None]
    responses = [
        (1, 0, 200, make_payload(260, 1)),
        (1, 1, 200, make_payload(250, 2)),
        (1, 1, 200, make_payload(240, 3)),
        (1, 2, 200, make_payload(3, 4, cloud_cover=[1])),
        (1, 3, 200, make_payload(3, 5, time=None)),
        (
            2,
            0,
            200,
            make_payload(4, 6, time=duplicate_times, precipitation=[1, None, 1, 1]),
        ),
        (2, 1, 503, make_payload(3, 7)),
        (3, 0, 200, make_payload(0, 8)),
        (4, 0, 200, make_payload(3, 9)[:-2]),
    ]
    rows = [
        (
            document_id,
            station_id,
            _WINDOW_START.date(),
            date(2020, 1, 23),
            utc_at(fetch_hour),
            status,
            payload,
        )
        for document_id, (station_id, fetch_hour, status, payload) in enumerate(
            responses, start=1
        )
    ]
    return rows + rows[2:3]


def _files() -> list[tuple]:
    file_contents = {
        "a.csv": "datetime_utc,datetime_local,pm25\nu,l,1\nu,l,1.0\n,,\n\nu,l\nu,l,1,2\nu,l,1e3\n",
        "b.csv": '\r\npm25,unit,datetime_utc,pm25\r\n-2.5,x, "u" ,9\r\n1,x,u,\r\nlow,x,u,1\r\n',
        "c.csv": "datetime_local,datetime_utc,pm25\nl,u,1\nl,u,.5\nl,u,7\r",
        "d.csv.bak": "pm25\n5",
        "e.CSV": "pm25\n6",
        "f.csv": "pm25",
        "g.csv": "",
        "h.csv": None,
    }
    return [(file_id, 7, *file) for file_id, file in enumerate(file_contents.items())]


def _weather_files() -> list[tuple]:
    header = ",".join(["datetime_local", *WEATHER_VALUE_COLUMNS])
    file_contents = {
        "a.csv": f"{header}\n2020-01-01T01:00,1,74,3,4,5,6,7\n{header}\n"
        "2020-01-01T01:00,1,74.0,3,4,5,6,7",
        "b.csv": "humidity,,datetime_local\r\n5,0,2020-01-01 00:00+05:00\r\n\r\n"
        "5,1,2020-01-01T00:00\r\n",
        "c.csv": "datetime_local,Pressure,cloud_cover\n,1234567890123456789,2\nsoon,1,\n"
        ",1,clear\n,1",
        "d.CSV": f"{header}\n2020-01-02T00:00,1,2,3,4,5,6,7",
        "e.csv": header,
        "f.csv": None,
    }
    return [(file_id, 4, *file) for file_id, file in enumerate(file_contents.items())]


def _sensor_hours(rng: random.Random) -> list[dict]:
    hours_by_sensor = {
        # Crosses a block boundary.
        11: range(BLOCK_BOUNDARY_HOUR - 130, BLOCK_BOUNDARY_HOUR + 130),
        # Sparse blocks, so lags and the single target span multiple blocks.
        12: [
            *range(40),
            *(block * BLOCK_HOURS + hour for block in (1, 2, 5) for hour in range(4)),
            *range(7 * BLOCK_HOURS, 7 * BLOCK_HOURS + 140),
        ],
        # Both whole-hour and half-hour timestamps, crossing a block boundary.
        13: [BLOCK_BOUNDARY_HOUR - 60 + step / 2 for step in range(260)],
        14: range(25),
        15: range(24),
        16: range(400),
        17: range(110),
        # Before the Unix epoch.
        18: range(-500_000, -499_880),
    }
    ids = itertools.count(1)
    rows = []
    for sensor_id, hours in hours_by_sensor.items():
        pm25 = 60.0
        for hour in hours:
            pm25 = 20.0 if sensor_id == 17 else round(abs(pm25 + rng.gauss(0, 8)), 1)
            overrides = {
                "temperature": rng.uniform(-5, 30),
                "load_no": rng.choice([1, 1, 1, 2]),
            }
            rows.append(make_hour_row(next(ids), sensor_id, hour, pm25, **overrides))
    revisions = [
        (11, BLOCK_BOUNDARY_HOUR - 1, 99.0, {}),
        (11, BLOCK_BOUNDARY_HOUR + 130, 40.0, {"humidity": NAN}),
        (11, BLOCK_BOUNDARY_HOUR - 90, 40.0, {"datetime_utc": None}),
        (12, 39, 150.0, {}),
        (12, 2 * BLOCK_HOURS + 1, None, {}),
        (16, 150, 12.05, {}),
        (16, 151, 30.0, {}),
        (16, 151, 985.0, {}),
        (16, 300, 50.0, {"pressure": None}),
        (19, 0, NAN, {}),
    ]
    rows += [
        make_hour_row(next(ids), *row, load_no=3, **overrides)
        for *row, overrides in revisions
    ]
    rng.shuffle(rows)
    return rows


def _forecasts(rng: random.Random) -> list[tuple]:
    def make_predictions(count: int) -> list[float]:
        return [
            rng.choice([-3.0, 50.5, 100.5, 151.5, rng.uniform(0, 600)])
            for _ in range(count)
        ]

    forecasts = [
        (11, 1, local_at(BLOCK_BOUNDARY_HOUR - 30), make_predictions(72)),
        (11, 2, local_at(BLOCK_BOUNDARY_HOUR - 30), make_predictions(96)),
        (11, 1, local_at(BLOCK_BOUNDARY_HOUR), make_predictions(72)),
        (11, 1, local_at(BLOCK_BOUNDARY_HOUR), None),
        (13, 1, local_at(BLOCK_BOUNDARY_HOUR + 0.5), make_predictions(24)),
        (16, 1, local_at(120), [None, NAN, INF, *make_predictions(69)]),
        (16, 2, local_at(150), make_predictions(72)),
        (16, 2, local_at(9000), []),
        (17, 3, local_at(0), [68.0] * 72),
        (17, 3, local_at(5), [68.0, 69.0]),
    ]
    return [(forecast_id, *row) for forecast_id, row in enumerate(forecasts)]


def make_edge_case_tables() -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(7)
    places = [
        (48, 11),
        (48.15, 11.1),
        (0, 0),
        (10, -180),
        (90, 0),
        (-20, 31.01),
        (None, 0),
        (5, 5),
    ]
    station_by_sensor = {
        1: 1,
        2: 1,
        3: 2,
        4: 3,
        5: 9999,
        11: 181,
        13: 182,
        16: 181,
        17: 181,
        12: 205,
    }
    return {
        "stations": _stations(rng),
        "sensors": [
            *((*pair, "pm25") for pair in station_by_sensor.items()),
            (6, 1, "PM25"),
        ],
        "places": [(place_id, None, *point) for place_id, point in enumerate(places)],
        "measurement_pages": _pages(),
        "weather_documents": _documents(),
        "reading_files": _files(),
        "weather_files": _weather_files(),
        "pm25_readings": _readings(rng),
        "weather_hours": _weather(rng),
        "sensor_hours": _sensor_hours(rng),
        "issued_forecasts": _forecasts(rng),
    }
