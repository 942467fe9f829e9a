"""Test the jobs that read staged zip files against pure Python reference implementations."""

import math
from collections import Counter
from datetime import datetime, timedelta
from fnmatch import fnmatchcase
from pathlib import Path

import pytest

from airledger.instruments import aurora
from airledger.plans import export, ozone, staged
from airledger.sinks.tables import get_current_version, read_published
from airledger.sources.tables import read_table
from airledger.streaming.zips import stream_zip_ingest
from tests import brute_force
from tests.brute_force import compiled, truncate_to_hour, group_by_key, table
from tests.compare import assert_rows, sorted_rows


def _read_staged_zips(data_dir: str) -> list[tuple]:
    files = table(data_dir, "staged_files", "station_id", "file_path", "zip_bytes")
    return [file for file in files if file[2] is not None]


def test_extract_zip_lines(spark, data_dir, target):
    assert_rows(
        staged.extract_zip_lines(read_table(spark, data_dir, "staged_files"), target),
        brute_force.read_zip_lines(data_dir),
    )
    unreadable = [
        (*row[:2], "unreadable_zip")
        for row in _read_staged_zips(data_dir)
        if brute_force.members(row[2]) is None
    ]
    assert_rows(read_published(spark, f"{target}/unreadable"), unreadable)


def test_zip_check(spark, data_dir):
    expected = []
    for station, path, content in _read_staged_zips(data_dir):
        members = brute_force.members(content)
        parsed_lines = [
            brute_force.parse_line(instrument, line)
            for name, lines in members or []
            for instrument, pattern in brute_force.PATTERNS.items()
            if fnmatchcase(name, pattern)
            for line in lines
        ]
        line_counts = Counter(
            line if isinstance(line, str) else "good" for line in parsed_lines
        )
        counts = (
            [None] * 4
            if members is None
            else [
                len(members),
                line_counts["header"],
                line_counts["good"],
                line_counts["bad"],
            ]
        )
        expected.append((station, path, members is not None, *counts))
    assert_rows(staged.staged_zip_check(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("instrument", "job"),
    [("ozone", staged.ozone_compile), ("aurora", staged.aurora_compile)],
)
def test_compile_is_idempotent(spark, data_dir, target, instrument, job):
    job(spark, data_dir, target)
    assert_rows(job(spark, data_dir, target), compiled(data_dir, instrument))
    invalid_rows = [
        (station, path, line_no, line)
        for station, path, _, name, line_no, line in brute_force.read_zip_lines(
            data_dir
        )
        if fnmatchcase(name, brute_force.PATTERNS[instrument])
        and brute_force.parse_line(instrument, line) == "bad"
    ]
    invalid_rows += [
        (*row[:2], None, None)
        for row in _read_staged_zips(data_dir)
        if brute_force.members(row[2]) is None
    ]
    quarantine = read_published(spark, f"{target}/quarantine")
    assert_rows(
        quarantine.select("station_id", "file_path", "line_no", "line_text"),
        invalid_rows,
    )


def test_interval_export(spark, data_dir, target):
    configured_intervals = dict(
        table(data_dir, "stations", "station_id", "reporting_minutes")
    )
    valid_intervals = {
        station: m
        for station, m in configured_intervals.items()
        if m and m > 0 and 1440 % m == 0
    }

    def get_file_key(station: int, dtm: datetime) -> tuple:
        minutes = valid_intervals.get(station, 60)
        start = dtm - (dtm - datetime.min) % timedelta(minutes=minutes)
        suffix = f"{start:%Y%m%d%H%M}"[
            : 8 if minutes == 1440 else 12 if minutes % 60 else 10
        ]
        return (
            station,
            start,
            minutes,
            f"{start:%Y/%m}" if minutes == 1440 else f"{start:%Y/%m/%d}",
            suffix,
        )

    times_by_file = group_by_key(
        (get_file_key(station, dtm), dtm)
        for station, dtm, *_ in compiled(data_dir, "aurora")
    )
    expected = [
        (*key, len(times), min(times), max(times))
        for key, times in times_by_file.items()
    ]
    assert_rows(export.interval_file_export(spark, data_dir, target), expected)
    assert_rows(
        read_published(spark, f"{target}/unusable_intervals"),
        list(configured_intervals.items() - valid_intervals.items()),
    )


def test_export_is_idempotent_and_writes_three_decimal_places(spark, odd_dir, target):
    first_run = sorted_rows(export.interval_file_export(spark, odd_dir, target))
    assert sorted_rows(export.interval_file_export(spark, odd_dir, target)) == first_run
    file = Path(
        get_current_version(spark, f"{target}/files"),
        "station_id=2/2024/01/aurora3000-20240105.csv",
    )
    assert file.read_text().splitlines()[:5] == [
        aurora.FILE_HEADER,
        "2024-01-05T00:00:00" + ",1.000" * 12,
        "2024-01-05T10:09:59" + ",nan" * 12,
        "2024-01-05T10:10:00" + "," * 12,
        "2024-01-05T10:10:00" + ",2.062" * 12,
    ]


def test_flag_bits(spark, data_dir):
    flags_by_day = group_by_key(
        ((row[0], row[1].date()), (row[1], row[3]))
        for row in compiled(data_dir, "ozone")
    )
    expected = [
        (*key, bit, len(times), len(times) / len(rows), min(times), max(times))
        for key, rows in flags_by_day.items()
        for bit in range(32)
        if (times := [dtm for dtm, flags in rows if flags >> bit & 1])
    ]
    assert_rows(ozone.ozone_flag_bits(spark, data_dir), expected)


def test_despike(spark, data_dir):
    values_by_hour = group_by_key(
        ((row[0], truncate_to_hour(row[1])), row[4])
        for row in compiled(data_dir, "ozone")
        if row[4] < math.inf
    )
    expected = [
        (*key, *brute_force.compute_despiked_stats(values))
        for key, values in values_by_hour.items()
    ]
    assert_rows(ozone.ozone_despike(spark, data_dir), expected)


def test_stream_ingests_zips_across_restarts(spark, data_dir, tmp_path, target):
    incoming_dir = tmp_path / "incoming"
    zips = _read_staged_zips(data_dir)
    for batch_id, batch in enumerate([zips[::2], zips[1::2] + zips[:3]]):
        for n, (station, _, content) in enumerate(batch):
            file = (
                incoming_dir / f"station_id={station}" / f"load {batch_id}" / f"{n}.zip"
            )
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(content)
        summary = stream_zip_ingest(spark, str(incoming_dir), target)

    for instrument in ("ozone", "aurora"):
        assert_rows(
            spark.read.parquet(f"{target}/{instrument}").drop("since"),
            compiled(data_dir, instrument),
        )
    assert_rows(summary, brute_force.daily_zip_summary(data_dir))
