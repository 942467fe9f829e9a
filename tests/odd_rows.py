"""A small dataset of edge cases. All data, including the corrupted text, is synthetic."""

import json
from datetime import datetime, timedelta
from math import inf, nan, sin

from tests.builders import (
    ae31_line,
    ae31_raw_record,
    at,
    aurora_minute,
    aurora_reading,
    cells,
    entry,
    feed,
    ozone_record,
    avo_response,
    sensor_row,
    make_zip,
)

ALL_INSTRUMENTS = ["fidas", "aurora", "ae31", "ozone", "avo"]
# A seq increment large enough to put adjacent rows in different blocks of the sequence operators.
LARGE_SEQ_STEP = 40_000
BEFORE_1970 = datetime(1969, 12, 31, 23, 57, 30)


def with_arrival_times(
    rows: list, interval_seconds: float, start: str = "09:59:00"
) -> list[tuple]:
    """Prepend evenly spaced arrival timestamps to the rows."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        (at(start) + timedelta(seconds=interval_seconds * n), *row)
        for n, row in enumerate(rows)
    ]


def text_file_rows(station_id: int, path: str, lines: list[str]) -> list[tuple]:
    return [(station_id, path, line_no, line) for line_no, line in enumerate(lines, 1)]


STATIONS = [
    (
        1,
        "North Yard",
        ALL_INSTRUMENTS,
        "north_yard",
        10,
        180,
        "/srv/staging/",
        "./in//north",
    ),
    (
        2,
        "Étang",
        ["ozone", "ozone", "Fidas", None],
        "étang_#1",
        1440,
        -330,
        "D:\\acq\\.\\staging",
        "in/etang/",
    ),
    (3, None, None, "north_yard", 50, None, "", ""),
    (4, "Idle", ALL_INSTRUMENTS, None, 0, 0, None, "x"),
    (-5, "Below zero", ["aurora", "fidas", "avo"], "", -60, 0, "/srv", None),
    (6, "Two hours", [], "7", 120, 60, "/srv", "/"),
]

FIDAS_FIELDS = [
    (0, 7, "alarm", None),
    (50, 70, "wide", "a"),
    (59, 59, "narrow", "b"),
    (62, 61, "inverted", "c"),
    (110, None, "size bin", "1/cm³"),
]

PAYLOADS = [
    "=1;2=2>0a",
    "1<sendVal 60=1;61=0.5>AA\r\n",
    "2<sendVal 60=abc;61=0.01;61=0.02>4F3<sendVal 60=3>bb4<send",
    None,
    "",
    "Val 60=4;62=1e999>",
    "C",
    "",
    "D 5 \t< 60 = 5. ; stray ;61=.5; 60 ;=7;a b=2d;62=1=2;63=;64=-0.0;65=+1E-2;>00",
    "6<sendVal>11",
    "7<sendVal 60=1>G1>22",
    "x<sendVal 0=1>00",
    "1234567890123456789<sendVal 0=1>00",
    "8<9<sendVal 60=1>33",
    "007<sendValsendVal 1=NaN;dtm=1;ID=2;é=3;a.b=4;A.B=5;`=6>ff",
    ">44>55",
    " \r\n",
    "10<sendVal 60=\u0661;61=2\x0b>66",
    "11<sendVal 60=1;60>77",
    "12<sendVal 60=9>",
    "8",
]
FIDAS_DATAGRAMS = [
    *feed(1, with_arrival_times(PAYLOADS, 7), first_seq=1020),
    *feed(
        -5, with_arrival_times(PAYLOADS, 1000), first_seq=-100_000, step=LARGE_SEQ_STEP
    ),
    *feed(2, with_arrival_times(["1<sendVal 60=1>", "A", "B", None], 1)),
    *feed(99, with_arrival_times([None, ""], 1)),
]

SERIAL = [
    ("aurora", aurora_reading(at("10:00:05"), 1)),
    ("aurora", aurora_reading(at("10:00:25"), 2, dio="1f")),
    ("aurora", aurora_reading(at("10:00:25"), 2, dio="FFFFFFFF")),
    ("aurora", aurora_reading(at("10:03:55"), " NaN\t", state="nan")),
    ("aurora", aurora_reading(at("10:04:20"), "-.5E1", state="NAN")),
    ("aurora", aurora_reading(at("10:05:20"), "5.", state="-0")),
    ("aurora", aurora_reading(at("10:06:20"), 1.0005)),
    ("aurora", aurora_reading(at("10:07:21"), "1e999")),
    ("aurora", aurora_reading(datetime(2001, 1, 1, 0, 0, 30))),
    ("aurora", aurora_reading(BEFORE_1970)),
    ("aurora", " " + aurora_reading(at("23:59:59", 400)).replace(",", " , ")),
    ("aurora", aurora_reading("2024-02-30 10:00:00")),
    ("aurora", aurora_reading("2024-01-05T10:00:00")),
    ("aurora", aurora_reading("2024-01-05 24:00:00")),
    ("aurora", aurora_reading(at("10:00:00"), "2d")),
    ("aurora", aurora_reading(at("10:00:00"), "")),
    ("aurora", aurora_reading(at("10:00:00"), state="inf")),
    ("aurora", aurora_reading(at("10:00:00"), dio="zz")),
    ("aurora", aurora_reading(at("10:00:00"), dio="123456789")),
    ("aurora", aurora_reading(at("10:00:00")) * 2),
    ("aurora", None),
    ("aurora", " \r\n"),
    ("Aurora", aurora_reading(at("10:00:00"))),
    ("ae31", ae31_raw_record(1000) + "\r\n"),
    ("ae31", "\t" + ae31_raw_record("")),
    ("ae31", ae31_raw_record("1e39")),
    ("ae31", ae31_raw_record(5, n_values=57)),
    ("ae31", None),
    ("ae31", "torn, in\nthe middle é"),
]
SERIAL_LINES = [
    *feed(1, with_arrival_times(SERIAL, 45.35)),
    *feed(-5, with_arrival_times(SERIAL, 600), step=LARGE_SEQ_STEP),
    *feed(99, with_arrival_times(SERIAL, 600.000001)[::-1]),
    *feed(
        3,
        [
            (at("10:00:00.700"), "ae31", ae31_raw_record(3000)),
            (at("10:00:01"), "ae31", ae31_raw_record(4000)),
        ],
    ),
]

_FETCHED = [
    ozone_record(at("10:00:00"), 1),
    "",
    ozone_record(at("10:01:00"), 2, labelled=True) + "\r",
    "10:02 torn",
]
OZONE = [
    ("lrec 20 10", "\n".join(_FETCHED)),
    ("lr00", f"lr00\n{ozone_record(at('10:00:00'))}*\nsum 0c4a\r"),
    ("lr00", ozone_record(at("10:00:00"), 31, "ffffffff")),
    ("lr00", ozone_record(at("10:03:00"), "-0.0", labelled=True).replace(" ", " \t")),
    ("lr00", ozone_record(at("10:03:00"), "0")),
    ("lr00", ozone_record("09:00 01-05-99", "1e999") + "lr00"),
    ("lr00", ozone_record("10:00 02-30-24")),
    ("lr00", ozone_record("9:00 01-05-24")),
    ("lr00", ozone_record(at("10:05:00"), "nan")),
    ("lr00", ozone_record(at("10:05:00"), labelled=True).replace("hio3", "HIO3")),
    ("lr00", None),
    ("LR00", ozone_record(at("10:06:00"))),
    ("no of lrec", None),
    ("mode", "mode remote*"),
    ("mode", "remote"),
    ("mode", "mode *"),
    ("mode", "mode remote \r\n*"),
    ("mode", "mode local"),
    ("range", None),
    ("mode", "mode remote"),
    (
        "lrec 4 4",
        "lrec 4 4\n"
        + "\n".join([*_FETCHED, ozone_record(at("10:01:00"), 7)])
        + "*\nsum 0000",
    ),
    ("no of lrec", "no of lrec 1 recs*"),
    ("lrec 1 1", None),
    ("lrec 1 1\n", ozone_record(at("11:00:00"))),
    (
        "lrec 150 150",
        "\n".join(
            ozone_record(at("00:00:00") + timedelta(minutes=n), n) for n in range(150)
        ),
    ),
    ("set range 1", "set range 1 ok*\nsum 09d7"),
    ("set mode remote", "set mode remote broken*ok"),
    ("set save params", None),
    ("o3", "o3 29.2 ppb*\nsum 0ab4"),
    ("o3", " ö3\t1e1 µg and more"),
    ("o3", "o3 2d ppb"),
    ("o3", "o3 29.2*ppb"),
    ("o3", None),
]
OZONE_REPLIES = [
    *feed(1, with_arrival_times(OZONE, 50.5)),
    *feed(2, with_arrival_times(OZONE, 1500), first_seq=-90_000, step=LARGE_SEQ_STEP),
    *feed(99, with_arrival_times([("lr00", "*")], 1)),
]

_SNAPSHOT = {
    "a": {"b": 1, "c": {}},
    "a_b": "later",
    "x_y": 1,
    "x": {"y": {"z": [1, [2]]}},
}
_SNAPSHOT |= {"N": None, "t": True, "é": '"'}
PULLS = [
    avo_response(
        current=_SNAPSHOT,
        hourly=[
            entry(at("09:00:00")),
            entry(at("10:00:00")),
            entry(at("10:00:00"), 11),
        ],
    ),
    avo_response(
        hourly=[
            entry("2024-01-05T12:00:00+02:00"),
            entry("2024-01-05T03:30:00.5-05:30", 1e-3),
        ],
        daily="none",
    ),
    avo_response(
        "NORTH Yard  ",
        [1],
        monthly=[
            entry(at("00:00:00", -370), "12", co2=True, pr=None, hm=[1], tp={"conc": 1})
        ],
    ),
    avo_response(
        "Étang #1",
        {},
        instant=[
            5,
            None,
            [],
            {},
            entry("2024-02-30T00:00:00Z"),
            entry("2024-01-05T00:00:00"),
        ],
    ),
    avo_response(
        "Étang #1",
        {"p": {"q": 1.5}, "p_q": False},
        daily=[entry(at("00:00:00"), pm10=7), {"ts": 5}],
    ),
    avo_response(
        "../up/and away", daily=[entry(at("00:00:00"))], weekly=[entry(at("00:00:00"))]
    ),
    avo_response(" ", daily=[entry(at("00:00:00"))]),
    avo_response("_hidden" * 50, daily=[entry(BEFORE_1970)]),
    json.dumps(json.loads(avo_response(hourly=[entry(at("09:00:00"), 99)])), indent=2)
    + "\n",
    avo_response(7),
    '{"Name": "x", "historical": {}}',
    '{"name": "x", "historical": []}',
    avo_response(hourly=[entry(at("08:00:00"))]) + " trailing",
    avo_response(hourly=[entry(at("08:00:00"))])[:-9],
    f"[{avo_response()}]",
    "null",
    "<html>down</html>",
    " \n",
    None,
]
AVO_PULLS = [
    *feed(1, with_arrival_times(PULLS, 30_000)),
    *feed(99, with_arrival_times(PULLS[:3], 30_000)),
]

LOG = [
    "  orphaned traceback",
    "2024-01-05T09:53:59, ERROR, app, too early by 1 s",
    "2024-01-05T09:55:00, error, app.ozone, timeout 12, retry 345",
    "Traceback (most recent call last):",
    " ",
    None,
    "  File 'x', line 1, in y, z",
    "2024-01-05T10:00:00, INFO, app, == Start of the collector",
    "2024-01-05T10:00:00, INFO, app, == start in another case",
    "2024-01-05T10:00:00, Critical, , ",
    "2024-01-05T10:00:00, NOTICE, app, unranked",
    "2024-01-05T10:00:00, DEBUG, app, \x1b[32mgreen\x00 é\r\n",
    "2024-01-05T10:30:00, WARNING, app.ozone, timeout 7, retry 0",
    "2024-01-05T10:30:00, ERROR, app.ozone, timeout 7, retry 0",
    "2024-01-05T10:30:00, ERROR, app, == Start failed \u0661",
    " 2024-01-05T10:00:00, ERROR, app, indented",
    "2024-01-05T10:00:00, ERROR1, app, digit in the level",
    "2024-01-05T10:00:00, ERROR, app",
    "2023-02-29T10:00:00, ERROR, app, no such day",
    "2021-01-13T00:00:00, ERROR, app, first second",
    "2025-01-01T00:00:00, ERROR, app, just too late",
    "last words",
]
_FLAGGED_LOG_LINES = [(line, (True, None, False)[n % 3]) for n, line in enumerate(LOG)]
LOG_LINES = [
    *feed(1, with_arrival_times(_FLAGGED_LOG_LINES, 10)),
    *feed(
        -5,
        with_arrival_times([(line, True) for line in LOG], -10),
        first_seq=-100_000,
        step=LARGE_SEQ_STEP,
    ),
    *feed(2, with_arrival_times(_FLAGGED_LOG_LINES[7:9], 10)),
]

_HOURS = [at("00:00:00") + timedelta(hours=n) for n in range(24 * 9)]
_SPIKES = {30: 40.0, 80: -30.0}
_DUST = [
    round(20 + 8 * sin(n / 3.7) + n % 5 + _SPIKES.get(n, 0), 1)
    for n in range(len(_HOURS))
]
AE31 = [
    ' "dtm",id,date,time',
    ae31_line(at("09:00:00"), 1000),
    ae31_line(at("09:30:00"), 3000),
    ae31_line(at("09:30:00"), "3e3", date="5-JAN-2024"),
    ae31_line(at("10:00:00"), 5000),
    ae31_line(at("10:00:00"), "-.5"),
    ae31_line(at("10:00:01"), "0.1"),
    ae31_line(at("10:00:01"), "1e39"),
    ae31_line(at("13:00:00"), "").replace(",700,", ",,"),
    ae31_line(at("00:00:00", 27), 7),
    ae31_line(at("10:00:00"), n_values=57),
    ae31_line(at("10:00:00"), "", n_values=57),
    ae31_line(at("10:00:00"), "x", n_values=57),
    ae31_line(at("10:00:00"), n_values=49),
    ae31_line(at("10:00:00"), "NaN"),
    ae31_line(at("10:00:00")) + "\r",
    ae31_line(at("10:00:00"), date="05-jan-24"),
    ae31_line(at("10:00:00"), date="31-apr-2024"),
    ae31_line(at("10:00:00"), time="24:00"),
    ae31_line("2024-01-05T10:00:60"),
    "2024-01-05T10:00:00,",
    '" "\t',
    "",
]
_HOURLY_AE31_LINES = [
    ae31_line(hour + timedelta(minutes=5), pm25 * 90 + hour.hour)
    for hour, pm25 in zip(_HOURS[:-9], _DUST)
]
AE31_LINES = [
    *text_file_rows(2, "a.csv", AE31),
    *text_file_rows(2, "old copies/a.csv", AE31[1:6]),
    *text_file_rows(2, "header only.csv", AE31[:1]),
    *text_file_rows(99, "a.csv", AE31[10:12]),
    *text_file_rows(99, "b.csv", AE31[13:14]),
    *text_file_rows(99, "unsplit.csv", [AE31[1] + "\n"]),
    *text_file_rows(
        99,
        "c.csv",
        [ae31_line(BEFORE_1970 + timedelta(minutes=n), 0) for n in (0, 90, 200, 300)],
    ),
    *text_file_rows(1, "week.csv", _HOURLY_AE31_LINES),
]

_NORTH_YARD_PATH = "avo/north_yard_avo_hourly-20240105.parquet"
AVO_ARCHIVE = [
    *(
        sensor_row(_NORTH_YARD_PATH, time=hour, pm25=pm25, hm=40.0 + hour.hour % 7)
        for hour, pm25 in zip(_HOURS, _DUST)
    ),
    sensor_row(
        "north_yard__avo_hourly-1_.parquet",
        text="2024-01-05T02:00:00+02:00",
        pm25=_DUST[0],
        hm=40.0,
    ),
    sensor_row(
        "x/étang_#1_avo_hourly-1.parquet", text="junk", dtm=at("09:00:00"), pm25=0.1
    ),
    sensor_row(
        "x/étang_#1_avo_hourly-1.parquet",
        text="2024-01-05T09:00:00Z",
        pm25=0.10000000149011612,
    ),
    sensor_row(
        "x/étang_#1_avo_hourly-2.parquet",
        time=at("09:00:00"),
        dtm=at("11:00:00"),
        pm25=7.0,
    ),
    sensor_row("x/étang_#1_avo_hourly-2.parquet", time=at("09:30:00"), pm25=nan),
    sensor_row("x/étang_#1_avo_hourly-2.parquet", dtm=at("09:30:00"), pm25=nan),
    sensor_row("x/étang_#1_avo_hourly-2.parquet", time=at("15:00:00"), pm25=None),
    sensor_row("x/étang_#1_avo_hourly-2.parquet", time=at("16:00:00"), pm25=inf),
    sensor_row("x/étang_#1_avo_daily-2.parquet", text="2024-01-05T09:00:00"),
    sensor_row("7_avo_monthly-202401.parquet", time=at("00:00:00")),
    sensor_row("north_yard_annex_avo_hourly-1.parquet", time=at("00:00:00")),
    sensor_row("north_yard_avo_weekly-1.parquet", time=at("00:00:00")),
    sensor_row("north_yard_avo_hourly-1.parquet/other.parquet", time=at("00:00:00")),
    sensor_row("___avo_hourly-1.parquet", time=at("00:00:00")),
]

_MINUTE_CELLS = [
    ("0", 0.0),
    ("59", 1.0),
    ("62", 0.01),
    ("110", 2.0),
    ("111", 0.0),
    ("0112", 1.0),
    ("9", nan),
    ("x", 1.0),
]
_MASSES = [
    (0.7 * pm25 - hour.hour % 7 + hour.day % 3) / 1000
    for hour, pm25 in zip(_HOURS[:60], _DUST)
]
FIDAS_ARCHIVE = [
    (2, "a", at("10:00:00"), cells(*_MINUTE_CELLS)),
    (2, "a", at("10:00:00"), cells(*_MINUTE_CELLS)),
    (
        2,
        "copy",
        at("10:00:00"),
        cells(("0", -0.0), *_MINUTE_CELLS[:0:-1], ("63", None), (None, 1.0)),
    ),
    (2, "b", at("10:00:00"), cells(("3", 1.0), ("59", 1.0), ("62", 0.02))),
    (
        2,
        "b",
        at("10:01:02.5"),
        [
            *cells(("62", 1.0), ("62", 0.03), ("62", None), ("1", nan), ("61", inf)),
            None,
        ],
    ),
    (
        2,
        "b",
        at("11:00:00"),
        cells(
            ("110", -1.0),
            ("1234567890", 1.0),
            ("999999999", 0.5),
            ("", 1.0),
            ("dtm", 1.0),
        ),
    ),
    (2, "c", None, cells(("62", 1.0))),
    (2, "d", at("12:00:00"), None),
    (2, "d", at("12:01:00"), []),
    (99, "z", None, cells(("1", None))),
    (99, "y", None, []),
    (2, "e", at("09:59:00"), cells(("60", 1.0))),
    *(
        (1, f"{hour:%d}", hour + timedelta(minutes=1), cells(("62", mass)))
        for hour, mass in zip(_HOURS, _MASSES)
    ),
]

_OZONE_LINES = [
    "pcdate pctime time date flags",
    *(
        f"{at(f'10:{n:02d}:01')} {ozone_record(at(f'10:{n:02d}:00'), o3)}"
        for n, o3 in enumerate([1, 2, 3, 4, 9, 100])
    ),
    f" {at('11:00:00')}\t{ozone_record(at('10:30:00', -1), 5, '80000001', labelled=True)} ",
    f"{at('11:00:00')} {ozone_record(at('11:00:00'), '1e999', '0')}",
    f"{at('10:10:00')} ",
    f"2024-01-05 25:00:00 {ozone_record(at('10:00:00'))}",
    f"{at('10:10:00')} {ozone_record(at('10:00:00'), 'err')}",
    " pcdate indented",
    "\t",
]
_AURORA_LINES = [
    aurora_minute(at("00:00:00"), 1.0005),
    "dtm,ssp1",
    aurora_minute(at("10:09:59"), " nAn"),
    aurora_minute(at("10:10:00"), ""),
    aurora_minute(at("10:10:00"), 2.0625),
    aurora_minute(at("10:20:00"), "-1e999"),
    aurora_minute(BEFORE_1970, 3),
    aurora_minute(at("10:11:00"), "1f"),
    aurora_minute(at("10:11:00")) + ",1",
    aurora_minute(at("10:11:00")).replace("T", " "),
]
_OZONE_ZIP = make_zip(
    {
        "sub/": "",
        "49i-1.dat": "\r\n".join(_OZONE_LINES) + "\r\n",
        "note.txt": b"a\rb\n\n\xff\r",
    }
)
_AURORA_ZIP = make_zip(
    {
        "aurora3000-1.csv": "\n".join(_AURORA_LINES),
        "empty.txt": "",
        "old/49i-1.dat": "\n",
    }
)
STAGED_FILES = [
    (1, "/srv/staging/49i/a.zip", 10, at("11:00:00"), _OZONE_ZIP),
    (1, "/srv/staging/49i/retry/deep/a.zip", 10, at("10:00:00"), _OZONE_ZIP),
    (1, "/srv/staging/./neph//b.zip", 20, at("10:00:00"), _AURORA_ZIP),
    (1, "/srv/staging/cut.zip", None, at("12:00:00"), _OZONE_ZIP[:-30]),
    (
        1,
        "/srv/staging/flipped.zip",
        5,
        at("12:00:00"),
        _OZONE_ZIP.replace(b"a\rb", b"a\rc"),
    ),
    (1, "/srv/staging_old/empty.zip", 0, at("12:00:00"), b""),
    (1, "/srv/staging", 22, at("12:00:00"), make_zip({})),
    (2, "D:\\acq\\staging\\neph\\b.zip", 20, at("10:00:00"), _AURORA_ZIP),
    (2, "D:\\acq\\staging\\49i\\a.zip", 10, at("10:00:00"), _OZONE_ZIP),
    (3, "b.zip", 20, at("10:00:00"), _AURORA_ZIP),
    (4, "/srv/c.parquet", 30, at("10:00:00"), None),
    (-5, "/srv/c.parquet", 30, at("10:00:00"), None),
    (6, "/srv/new/b.zip", None, at("10:00:00"), _AURORA_ZIP),
    (
        99,
        "/srv/staging/c.zip",
        30,
        at("10:00:00"),
        make_zip({"ae31-1.csv": "\r\n".join(AE31)}),
    ),
]

REMOTE_FILES = [
    ("in/north/49i/a.zip", 4, at("11:00:00")),
    ("./in//north/49i/a.zip", 10, at("12:00:00")),
    ("in/north/49i/a.zip", None, at("12:00:00")),
    ("in/north/neph/b.zip", 20, at("11:00:00")),
    ("in\\north\\neph\\b.zip", 19, at("12:00:00")),
    ("in/north/cut.zip", None, at("12:00:00")),
    ("IN/etang/neph/b.zip", 20, at("12:00:00")),
    ("new", 1, at("12:00:00")),
    ("./", 1, at("12:00:00")),
]


_TYPED_COLUMNS = [("dtm", "timestamp"), ("60", "double"), ("odd", None)]
ARCHIVE_FILES = [
    (
        1,
        1,
        "fidas",
        "a",
        None,
        [("dtm", "timestamp_ntz"), ("DTM", "string"), (None, "int"), ("60", None)],
    ),
    (2, 1, "fidas", "b", True, None),
    (3, 1, "fidas", "b", True, _TYPED_COLUMNS),
    (4, 1, "fidas", "c", True, [("60", "float"), *_TYPED_COLUMNS[::-1]]),
    (5, 1, "fidas", "d", False, []),
    (6, 1, "avo", "e", False, []),
    (7, 1, "avo", "f", None, [("", "void")]),
    (8, 2, "avo", "g", True, None),
]


def with_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows[::-1] + rows[::3]


TABLES = {
    "stations": STATIONS,
    "fidas_fields": FIDAS_FIELDS,
    "fidas_datagrams": with_duplicates(FIDAS_DATAGRAMS),
    "serial_lines": with_duplicates(SERIAL_LINES),
    "ozone_replies": with_duplicates(OZONE_REPLIES),
    "avo_pulls": with_duplicates(AVO_PULLS),
    "log_lines": with_duplicates(LOG_LINES),
    "ae31_lines": AE31_LINES,
    "fidas_archive": FIDAS_ARCHIVE,
    "avo_archive": with_duplicates(AVO_ARCHIVE),
    "archive_files": ARCHIVE_FILES,
    "staged_files": STAGED_FILES,
    "remote_files": with_duplicates(REMOTE_FILES),
}
