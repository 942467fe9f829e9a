"""Python reference implementations for results that SQL cannot express, mostly because the inputs are zip archives."""

from __future__ import annotations

import io
import math
import re
import zipfile
from collections import defaultdict
from datetime import datetime, timedelta
from fnmatch import fnmatchcase

import numpy as np
import pyarrow.parquet as pq

from airledger.instruments.forms_sql import (
    AURORA_VALUES,
    CHANNELS,
    NUMBER_PATTERN,
    OZONE_NUMBERS,
)
from tests.compare import sorted_rows, run_sql
from tests.statements import SQL

PATTERNS = {"ozone": "49i-*.dat", "aurora": "aurora3000-*.csv", "ae31": "ae31-*.csv"}


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return sorted_rows(pq.read_table(f"{data_dir}/{name}.parquet"), *columns)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def members(zip_bytes: bytes) -> list[tuple[str, list[str]]] | None:
    """Return the name and lines of each archive member, or None if the zip is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
    except zipfile.BadZipFile:
        return None
    if archive.testzip():
        return None
    texts = [
        (name, archive.read(name).decode(errors="replace"))
        for name in archive.namelist()
        if name[-1] != "/"
    ]
    return [
        (name, [re.sub(r"\r?\n\Z", "", line) for line in re.findall(r".*\n|.+", text)])
        for name, text in texts
    ]


def read_zip_lines(data_dir: str) -> list[tuple]:
    return [
        (station, path, member_no, name, line_no, line)
        for station, path, zip_bytes in table(
            data_dir, "staged_files", "station_id", "file_path", "zip_bytes"
        )
        for member_no, (name, lines) in enumerate(members(zip_bytes or b"") or [], 1)
        for line_no, line in enumerate(lines, 1)
    ]


def _parse_time(text: str, fmt: str) -> datetime:
    pattern = re.sub("%.", "[0-9]{2}", fmt.replace("%Y", "[0-9]{4}"))
    return datetime.strptime(_require_match(pattern, text), fmt)


def _require_match(pattern: str, text: str) -> str:
    if not re.fullmatch(pattern, text):
        raise ValueError(text)
    return text


def _parse_ozone(line: str) -> tuple:
    pc_date, pc_time, time, date, *fields = re.findall(r"[^ \t\r\n]+", line)
    flags, *numbers = (
        fields[1::2] if fields[::2] == ["flags", *OZONE_NUMBERS] else fields
    )
    numbers = [
        float(_require_match(NUMBER_PATTERN, text))
        for text, _ in zip(numbers, OZONE_NUMBERS, strict=True)
    ]
    instrument_time = _parse_time(f"{time} {date[:6]}20{date[6:]}", "%H:%M %m-%d-%Y")
    flags = int(_require_match("[0-9a-fA-F]{1,8}", flags), 16)
    return (
        _parse_time(f"{pc_date} {pc_time}", "%Y-%m-%d %H:%M:%S"),
        instrument_time,
        flags,
        *numbers,
    )


def _parse_aurora(line: str) -> tuple:
    timestamp, *fields = (field.strip(" \t\r\n") for field in line.split(","))
    special_values = {"": None, "nan": math.nan}
    values = [
        (
            special_values[text.lower()]
            if text.lower() in special_values
            else float(_require_match(NUMBER_PATTERN, text))
        )
        for text, _ in zip(fields, AURORA_VALUES, strict=True)
    ]
    return (_parse_time(timestamp, "%Y-%m-%dT%H:%M:%S"), *values)


def _parse_ae31(line: str) -> tuple:
    timestamp, _, date, time, *fields = line.split(",")
    values = [
        _require_match(f"({NUMBER_PATTERN})?", text)
        for text, _ in zip(fields, range(50), strict=True)
    ]
    return (
        _parse_time(timestamp, "%Y-%m-%dT%H:%M:%S"),
        datetime.strptime(date, "%d-%b-%Y"),
        _parse_time(time, "%H:%M"),
        *values,
    )


def parse_line(instrument: str, line: str) -> tuple | str:
    """Return the parsed values, or classify the line as ``header``, ``blank`` or ``bad``."""
    line = re.sub('[ "]', "", line) if instrument == "ae31" else line
    if line.startswith("pcdate" if instrument == "ozone" else "dtm,"):
        return "header"
    try:
        return {"ozone": _parse_ozone, "aurora": _parse_aurora, "ae31": _parse_ae31}[
            instrument
        ](line)
    except ValueError:
        return "bad" if line.strip(" \t\r\n") else "blank"


def compiled(data_dir: str, instrument: str) -> list[tuple]:
    lines = [
        (row[0], row[-1])
        for row in read_zip_lines(data_dir)
        if fnmatchcase(row[3], PATTERNS[instrument])
    ]
    parsed = [(station, parse_line(instrument, line)) for station, line in lines]
    return list(
        {(station, *values) for station, values in parsed if isinstance(values, tuple)}
    )


def daily_zip_summary(data_dir: str) -> list[tuple]:
    summary = []
    for instrument, value_idx in (("ozone", 4), ("aurora", 3)):
        daily_rows = group_by_key(
            ((row[0], instrument, row[1].date()), row)
            for row in compiled(data_dir, instrument)
        )
        for key, rows in daily_rows.items():
            times = [row[1] for row in rows]
            values = [
                row[value_idx]
                for row in rows
                if row[value_idx] is not None and math.isfinite(row[value_idx])
            ]
            summary.append(
                (
                    *key,
                    len(rows),
                    min(times),
                    max(times),
                    sum(values) / len(values) if values else None,
                )
            )
    return summary


def readings(data_dir: str) -> list[tuple]:
    stations = table(
        data_dir, "stations", "station_id", "avo_site", "utc_offset_minutes"
    )
    utc_offsets = defaultdict(
        timedelta,
        {station: timedelta(minutes=offset or 0) for station, _, offset in stations},
    )
    local_time_sources = {
        "ae31": (
            CHANNELS,
            sorted_rows(
                run_sql(SQL["ae31_compile"], data_dir), "station_id", "dtm", *CHANNELS
            ),
        ),
        "aurora": (AURORA_VALUES[:6], compiled(data_dir, "aurora")),
        "ozone": (
            ["o3"],
            [(row[0], row[1], row[4]) for row in compiled(data_dir, "ozone")],
        ),
    }
    rows = [
        (station, instrument, name, dtm - utc_offsets[station], value)
        for instrument, (names, wide_rows) in local_time_sources.items()
        for station, dtm, *values in wide_rows
        for name, value in zip(names, values)
    ]
    rows += [
        (s, "fidas", code, dtm, val)
        for s, dtm, code, val in sorted_rows(run_sql(SQL["fidas_compile"], data_dir))
    ]
    stations_by_site = group_by_key((site, station) for station, site, _ in stations)
    pm_columns = ("pm1", "pm25", "pm10")
    avo_rows = sorted_rows(
        run_sql(SQL["avo_compile"], data_dir), "site", "granularity", "dtm", *pm_columns
    )
    rows += [
        (station, "avo", name, dtm, value)
        for site, granularity, dtm, *values in avo_rows
        if granularity == "hourly"
        for station in stations_by_site[site]
        for name, value in zip(pm_columns, values)
    ]
    return list({row for row in rows if row[-1] is not None and math.isfinite(row[-1])})


def compute_despiked_stats(values: list[float]) -> tuple:
    """Iteratively remove IQR outliers. Return the input, outlier and pass counts, then the inlier mean, min and max."""
    remaining, passes = np.array(values), 0
    while True:
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        inliers = remaining[
            (remaining >= q1 - 1.5 * (q3 - q1) - 1e-9)
            & (remaining <= q3 + 1.5 * (q3 - q1) + 1e-9)
        ]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(values) - len(remaining),
                passes,
                *map(float, (remaining.mean(), remaining.min(), remaining.max())),
            )
        remaining, passes = inliers, passes + 1


def reassemble_frames(datagrams: list[tuple]) -> list[tuple]:
    """Scan each station's payloads character by character and return the complete frames and the trailing buffer."""
    frames = []
    for station, rows in group_by_key(
        (row[0], row[1:]) for row in set(datagrams)
    ).items():
        buffer = ""
        for seq, timestamp, payload in sorted(rows):
            frame_no = 0
            for character in payload or "":
                buffer += character
                if re.fullmatch(">[0-9a-fA-F]{2}", buffer[-3:]):
                    frame_no += 1
                    frames.append((station, seq, frame_no, timestamp, buffer))
                    buffer = ""
        frames.append((station, seq, 0, timestamp, buffer))
    return frames


def assert_within_ranks(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    sorted_values, n = sorted(values), len(values)
    low = max(math.floor((quantile - rank_error) * n), 1)
    high = min(math.ceil((quantile + rank_error) * n), n)
    assert sorted_values[low - 1] <= estimate <= sorted_values[high - 1]
