"""Test data builders for instrument records, zip archives and input tables. All data is synthetic."""

from __future__ import annotations

import io
import json
import os
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airledger.sources.tables import SCHEMAS

FRIDAY = datetime(2024, 1, 5)


def at(time_of_day: str, day_offset: int = 0) -> datetime:
    """Return the datetime at ``time_of_day``, ``day_offset`` days after Friday, 5 January 2024."""
    return datetime.fromisoformat(f"{FRIDAY.date()}T{time_of_day}") + timedelta(
        days=day_offset
    )


def ae31_raw_record(
    value: object = 1000,
    *,
    date: str = "05-jan-2024",
    time: str = "10:00",
    n_values: int = 50,
) -> str:
    return ",".join(
        [
            "700",
            f'"{date}"',
            f'"{time}"',
            *[f" {value}"] * 7,
            *[" 1.5"] * (n_values - 7),
        ]
    )


def ae31_line(dtm: datetime | str, value: object = 1000, **record_kwargs) -> str:
    return f"{dtm if isinstance(dtm, str) else dtm.isoformat()},{ae31_raw_record(value, **record_kwargs)}"


def aurora_reading(
    dtm: datetime | str, value: object = 1.0, state: str = "00", dio: str = "07"
) -> str:
    return ",".join([str(dtm), *[str(value)] * 10, state, dio]) + "\r\n"


def aurora_minute(dtm: datetime, value: object = 1.0) -> str:
    return ",".join([dtm.isoformat(), *[str(value)] * 12])


def ozone_record(
    dtm: datetime | str,
    o3: object = 30.5,
    flags: str = "0C100400",
    labelled: bool = False,
) -> str:
    values = {
        "flags": flags,
        "o3": o3,
        "hio3": 0,
        "cellai": 50900,
        "cellbi": 51700,
        "bncht": 30,
        "lmpt": 53,
    }
    values |= {"o3lt": 0.5, "flowa": 0.4, "flowb": 0.6, "pres": 490}
    fields = [
        f"{name} {value}" if labelled else str(value) for name, value in values.items()
    ]
    return " ".join([dtm if isinstance(dtm, str) else f"{dtm:%H:%M %m-%d-%y}", *fields])


def entry(dtm: datetime | str, pm25: object = 10.5, **overrides) -> dict:
    ts = dtm if isinstance(dtm, str) else f"{dtm.isoformat()}.000Z"
    return {
        "ts": ts,
        "co2": 400,
        "pm1": 5.1,
        "pm25": {"aqius": 40, "conc": pm25},
        "pm10": {"conc": 20},
    } | overrides


def avo_response(
    name: object = "North Yard", current: object = None, **historical
) -> str:
    return json.dumps(
        {"name": name, "historical": historical, "current": current}, ensure_ascii=False
    )


def sensor_row(
    path: str, *, text=None, time=None, dtm=None, pm25=10.0, hm=50.0
) -> tuple:
    return (
        path,
        text,
        time,
        dtm,
        400.0,
        5.1,
        9e4,
        hm,
        20.0,
        1.0,
        2.0,
        pm25,
        3.0,
        4.0,
        20.0,
    )


def cells(*pairs: tuple) -> list[dict]:
    return [{"code": code, "val": val} for code, val in pairs]


def make_zip(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def feed(
    station_id: int, rows: list[tuple], first_seq: int = 1, step: int = 1
) -> list[tuple]:
    """Prefix each row with the station ID and a sequence number."""
    return [(station_id, first_seq + step * n, *row) for n, row in enumerate(rows)]


def append_input_file(folder: Path | str, name: str, rows: list[tuple]) -> None:
    """Append a Parquet file to an input table. Increasing mtimes make streams read the files in append order."""
    schema = pq.read_schema(
        f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet"
    ).remove_metadata()
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_no = len(list(table_dir.iterdir()))
    file = table_dir / f"part-{part_no:04d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        file,
    )
    os.utime(file, (1_700_000_000 + part_no,) * 2)


def write_tables(folder: Path | str, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder`` and return its path. Tables not specified are written empty."""
    for name in SCHEMAS:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def write_raw_file(file: Path, content: str | bytes | dict) -> None:
    """Write text or bytes as is, or a dict of columns as Parquet."""
    file.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, dict):
        pq.write_table(pa.table(content), file)
    else:
        file.write_bytes(content.encode() if isinstance(content, str) else content)


def snapshot(folder: Path | str, pattern: str = "*") -> dict[str, tuple[int, int]]:
    """Map each non-hidden file under ``folder`` to its inode and mtime, so that rewrites can be detected."""
    files = (
        file
        for file in Path(folder).rglob(pattern)
        if file.is_file() and file.name[0] not in "._"
    )
    return {
        str(file.relative_to(folder)): (file.stat().st_ino, file.stat().st_mtime_ns)
        for file in files
    }
