"""Generate a small, fully synthetic test dataset of edge cases and boundary values."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dockwatch.plans.defaults import HUB_STATION
from dockwatch.sources.dataset import SCHEMAS
from tests.support import timestamp_at

INT_MAX = 2**31 - 1

# The last two names sort differently by code point than by UTF-16 code unit.
STATIONS = [
    HUB_STATION,
    "",
    " ",
    "Mill",
    "mill",
    "Mill ",
    "Café",
    "Cafe\u0301",
    'a:"b",c/d',
]
STATIONS += [
    "unknown",
    "x" * 300,
    "Pole",
    "Across",
    "Date line",
    "\uff5e",
    "\U0001f6b2",
]

# Points on both sides of the antimeridian and a pole, duplicates, and offsets of about 500 metres.
COORDINATES = [
    (179.9995, 10.0),
    (-179.9995, 10.0),
    (-180.0, 10.001),
    (0.0, 89.999),
    (180.0, 89.999),
]
COORDINATES += [
    (0.0, 0.0),
    (0.0, 0.0),
    (-0.0, 0.0),
    (0.0, 0.004496),
    (0.0, -0.004497),
    (0.0, 0.0089),
]
COORDINATES += [(7.0, 45.0), (7.002, 45.0), (6.998, 45.0)]

# Start times near day and week boundaries, a DST gap, the Unix epoch and the min and max dates.
STARTS = [
    "1969-12-31 23:40",
    "2017-03-26 00:40",
    "2017-03-26 23:30",
    "2017-04-10 11:40",
]
STARTS += [f"2017-04-{day} 23:35" for day in (12, 13, 14, 16, 17, 19, 22, 23)]
STARTS += ["0001-01-01 23:40", "9999-12-30 23:40"]
STEP_SECONDS = [300] * 10
STEP_SECONDS += [
    0,
    1e-6,
    1,
    59,
    60,
    61,
    299.999999,
    300.000001,
    599.9,
    600,
    600.1,
    1800,
]
DELAY_SECONDS = [-3600, 0, 2.5, 3600, 3600.000001, 1e6]

FILES = [f"readings_2017{day}.csv" for day in ("0423", "0501", "0502", "0503", "0507")]
FILES += [
    "Readings_20170504.csv",
    "readings_20170231.csv",
    "readings_20170503.csv.bak",
    "notes.gz",
]
BAD_TIMES = ["", "31-02-2017 06:00:00", "01-05-2017 24:00:00", "01-05-2017 06:00:60"]
BAD_TIMES += [
    "01-05-0000 06:00:00",
    "2017-05-01 06:00:00",
    "01-05-2017 06:00:00 ",
    "1-5-17 6:0:0",
]
BAD_TIMES += [
    "01-05-2017\t06:00:00",
    "01-05-2017 06:00:00\u2028",
    "\u0661-05-2017 06:00:00",
]
EDGE_CASE_NUMBERS = [
    "",
    "00",
    " 0",
    "0.0",
    "-1",
    "+3",
    "007",
    "999999999",
    "1234567890",
    "\uff10",
    "1e3",
]


def write_dataset(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as Parquet and return the dataset path. Omitted tables are written empty."""
    types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "date": pa.date32(),
    }
    types |= {"string": pa.string(), "timestamp_ntz": pa.timestamp("us")}
    for table, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(name, types[sql_type]) for name, sql_type in fields])
        rows = [dict(zip(schema.names, row)) for row in tables.get(table, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    return {
        "readings": readings,
        "feed_lines": _generate_feed_lines(rng, readings),
        "feed_files": [
            (
                name,
                timestamp_at("00:00:00")
                + _seconds(rng.choice([0, 9.999999, 10, 10, 59, 86400])),
            )
            for name in [*FILES[1:], "readings_20170505.csv", "A_first.csv"]
        ],
        "station_register": _generate_register(rng, readings),
        "station_aliases": _generate_aliases(rng),
        "report_requests": _generate_requests(rng),
        "stock_targets": _generate_targets(rng),
    }


def _seconds(seconds: float) -> datetime.timedelta:
    return datetime.timedelta(seconds=seconds)


def _maybe_replace(
    rng: random.Random, value: object, *replacements: object, rate: float = 0.03
) -> object:
    return rng.choice(replacements) if rng.random() < rate else value


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for station in STATIONS:
        change_rate = rng.choice([0.01, 0.2, 0.5])
        bikes = 0
        for start in rng.sample(STARTS, rng.choice([2, 9, 12])):
            time = timestamp_at(start)
            for _ in range(rng.randint(1, 30)):
                bikes = _maybe_replace(
                    rng, bikes, 0, 0, 0, 1, 2, 5, 6, 11, rate=change_rate
                )
                row = (
                    _maybe_replace(rng, "0", "1", "00", "", None),
                    _maybe_replace(rng, station, None, rate=0.01),
                    *_maybe_replace(rng, rng.choice(COORDINATES), (None, 999.0)),
                    _maybe_replace(rng, time, None, rate=0.01),
                    _maybe_replace(
                        rng, bikes, None, -1, 255, INT_MAX, rate=change_rate / 10
                    ),
                    _maybe_replace(rng, 11 - bikes, None, -1, 0, INT_MAX, rate=0.1),
                    rng.randint(1, 3),
                    min(time, timestamp_at("2018-01-01"))
                    + _seconds(rng.choice(DELAY_SECONDS)),
                )
                rows.append(row)
                time += _seconds(rng.choice(STEP_SECONDS))
    rng.shuffle(rows)
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows, start=-50)]
    return rows_with_ids + rng.sample(rows_with_ids, 60) + rows_with_ids[:1] * 40


def _generate_feed_lines(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    lines = [
        "",
        ";;;;;;",
        "0;;;;;0;",
        "0;a;0;0;0;0",
        "0;a;0;0;0;0;0;0",
        "fault " * 3000,
    ]
    lines += [
        '0;"a;b";1;2;01-05-2017 06:00:00;0;1',
        "0;a\x00\x0b\x85b;1;2;1-5-2017 6:0:0;0;1",
    ]
    lines += ["status;station;longitude;latitude;time;bikes;docks"] * 12
    for _, status, station, _, _, time, bikes, docks, _, _ in readings:
        if time and station is not None:
            time += datetime.timedelta(
                days=8 if time.day in (22, 23) and len(station) % 2 else 0
            )
            year = f"{time.year:04d}"
            padded = f"{time:%d-%m}-{year} {time:%H:%M:%S}"
            unpadded = f"{time.day}-{time.month}-{year}  {time.hour}:{time.minute}:{time.second}"
            fields = [
                status or "",
                station,
                _maybe_replace(rng, "-8.5", "", "1.", ".5", "-0", "NaN", "1e3", "12"),
                "51.9",
                _maybe_replace(rng, _maybe_replace(rng, padded, unpadded), *BAD_TIMES),
                _maybe_replace(rng, str(bikes), *EDGE_CASE_NUMBERS, rate=0.05),
                _maybe_replace(rng, str(docks), *EDGE_CASE_NUMBERS),
            ]
            lines += [";".join(fields)] * rng.choice([1, 1, 1, 3])
    rng.shuffle(lines)
    lines.insert(0, "\ufeff0;Mill;1;2;01-05-2017 06:00:00;0;1")
    return [(3 * index, rng.choice(FILES), text) for index, text in enumerate(lines)]


def _generate_register(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    rows = []
    for station, coords in zip(
        [*rng.sample(STATIONS, len(COORDINATES)), "Planned"], [*COORDINATES, (0, 0)]
    ):
        event_times = [row[5] for row in readings if row[2] == station and row[5]]
        times = [
            timestamp_at("2016-01-01"),
            timestamp_at("2017-04-14"),
            *rng.sample(event_times, len(event_times) // 10),
        ]
        for _ in range(rng.choice([2, 8, 30])):
            position = _maybe_replace(
                rng, coords, (None, 1), (999, 999), (float("nan"), 1), rate=0.3
            )
            district = _maybe_replace(
                rng, "North", "South", "unknown", "", None, rate=0.5
            )
            capacity = _maybe_replace(rng, 11, 10, 12, None, -1, INT_MAX, rate=0.4)
            rows.append(
                (station, district, *position, capacity, rng.choice(times), None)
            )
    rng.shuffle(rows)
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _generate_aliases(rng: random.Random) -> list[tuple]:
    chain = ["Mill", *[f"old {suffix}" for suffix in rng.sample(range(99), 40)], "mill"]
    edges = [*zip(chain, chain[1:]), ("Pole", "Pole"), (None, "Pole"), ("Across", None)]
    edges += [
        ("", "\uff5e"),
        ("\uff5e", "\U0001f6b2"),
        ("\U0001f6b2", ""),
        ("no", "readings"),
    ] * 2
    return [
        (*edge, timestamp_at(rng.choice(["2015-01-01", "2016-01-01"])))
        for edge in edges
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    dates = [
        None,
        None,
        datetime.date.min,
        datetime.date.max,
        *[timestamp_at(start).date() for start in STARTS],
    ]
    gaps = [None, -5, 0, 1, 4, 5, 10, 30, 1440, 3000, INT_MAX]
    stations = [*STATIONS, None, "Nowhere"]
    return [
        (
            request_id,
            rng.choice(stations),
            rng.choice(dates),
            rng.choice(dates),
            rng.choice(gaps),
        )
        for request_id in range(400)
    ]


def _generate_targets(rng: random.Random) -> list[tuple]:
    dates = [
        None,
        *[(timestamp_at(start) + _seconds(86400)).date() for start in STARTS],
    ]
    bikes = [None, -1, 0, 0, 1, 2, 3, 6, 11, INT_MAX]
    return [
        (target_id, rng.choice([*STATIONS, None]), rng.choice(dates), rng.choice(bikes))
        for target_id in range(700)
    ]
