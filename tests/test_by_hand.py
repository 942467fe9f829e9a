"""Job tests on small synthetic inputs with hand-computed expected results, each including a boundary case."""

from datetime import date
from math import inf, nan, sqrt
from typing import NamedTuple

import pytest

from airledger.sinks.entry_files import read_site
from airledger.sinks.tables import read_published
from tests.builders import (
    ae31_line,
    at,
    cells,
    feed,
    ozone_record,
    avo_response,
    sensor_row,
    write_tables,
    make_zip,
)
from tests.compare import sorted_rows
from tests.statements import JOBS

TEN = at("10:00:00")
FRIDAY = date(2024, 1, 5)
SATURDAY = date(2024, 1, 6)
STATIONS = [(1, "Yard", ["ae31"], "yard", 10, None, "/out", "in")]


class Case(NamedTuple):
    tables: dict[str, list[tuple]]
    columns: str
    rows: list[tuple]
    where: str = "true"


def csv_file_rows(*lines: str, path: str = "a.csv") -> list[tuple]:
    return [(1, path, line_no, line) for line_no, line in enumerate(lines, 1)]


def ae31_spectrum_line(time_str: str, *channels: object) -> str:
    return ae31_line(at(time_str), "?").replace(" ?", "{}").format(*channels)


def minutes(*rows: tuple, path: str = "a") -> list[tuple]:
    return [
        (1, path, at(time_str), cells(*values.items())) for time_str, values in rows
    ]


def dust(*rows: tuple) -> dict:
    """Build report input tables with the given ``pm25`` values, ``pm1`` fixed at 5.1 and ``pm10`` at 20."""
    archive = [
        sensor_row("yard_avo_hourly-1.parquet", time=time, pm25=float(value))
        for time, value in rows
    ]
    return {"stations": STATIONS, "avo_archive": archive}


def log(*entries: tuple, station_id: int = 1) -> list[tuple]:
    lines = [
        (at(time_str), f"{at(time_str).isoformat()}, {level}, app, {message}", None)
        for time_str, level, message in entries
    ]
    return feed(station_id, lines)


def make_ozone_replies(*exchanges: tuple) -> dict:
    return {
        "ozone_replies": feed(
            1, [(at(f"10:0{n}:00"), *exchange) for n, exchange in enumerate(exchanges)]
        )
    }


def make_datagrams(*rows: tuple) -> dict:
    return {
        "fidas_datagrams": feed(
            1, [(at(time_str), payload) for time_str, payload in rows]
        )
        * 2
    }


def make_staged_ozone_files(*rows: tuple) -> dict:
    text = "\n".join(
        f"{at(time_str)} {ozone_record(at(time_str), value)}"
        for time_str, value in rows
    )
    return {
        "staged_files": [
            (1, path, 1, TEN, make_zip({"49i-1.dat": text}))
            for path in ("a.zip", "again/a.zip")
        ]
    }


# Quartiles of 10 and 14 give IQR fences of 4 and 20, so 4 is on the lower fence and 21 is an outlier.
FIVE_FRIDAYS = dust(
    *(
        (at("10:00:00", 7 * week), value)
        for week, value in enumerate([4, 10, 12, 14, 21])
    )
)
WEEK_END = dust(
    (at("23:00:00"), 1),
    (at("00:00:00", 1), 2),
    (at("23:00:00", 2), 3),
    (at("00:00:00", 3), 4),
)
TWO_GAPS = make_datagrams(
    ("10:00:59", "x"),
    ("10:01:30", " "),
    ("10:02:00", "x"),
    ("10:03:00", "x"),
    ("11:00:00", "x"),
)
FIELDS = [(50, 59, "wide", "a"), (59, 59, "narrow", "b"), (110, None, "bins", "c")]
CALIBRATION = [(at(f"{hour:02d}:00:00"), hour, hour % 2) for hour in range(10)]
HISTORY = [
    5,
    {
        "ts": "2024-01-05T12:00:00+02:00",
        "a": {"b": 1, "c": {}},
        "a_b": 0.5,
        "DTM": [1, 2],
        "on": True,
    },
    {"ts": "no stamp"},
]
PULLS = {
    "avo_pulls": feed(
        1,
        [
            (TEN, avo_response(hourly=HISTORY)),
            (TEN, avo_response(hourly=[HISTORY[1], HISTORY[1] | {"x": "y"}])),
        ],
    )
}


def test_history_flatten_evolves_schema_and_deduplicates_entries(
    spark, tmp_path, target
):
    JOBS["avo_history_flatten"](spark, write_tables(tmp_path / "data", **PULLS), target)
    stored_df = read_site(spark, f"{target}/entries", "north_yard")
    assert sorted_rows(stored_df, "dtm", "a_b", "on", "x") == [
        (TEN, 0.5, True, x) for x in (None, "y")
    ]
    assert sorted_rows(
        read_published(spark, f"{target}/quarantine"), "seq", "element_no"
    ) == [(1, 0), (1, 2)]
