"""Tests that incremental compile and report jobs match a full refresh while processing only changed files."""

import os
import random
from pathlib import Path

import pytest

from airledger.plans import intake, report
from airledger.sinks.tables import read_published
from tests.builders import (
    ae31_line,
    ae31_raw_record,
    at,
    aurora_minute,
    append_input_file,
    entry,
    feed,
    avo_response,
    write_raw_file,
    snapshot,
    write_tables,
    make_zip,
)
from tests.compare import assert_rows, sorted_rows
from tests.statements import JOBS


def _make_station_row(station_id: int, site: str) -> tuple:
    return station_id, None, None, site, None, None, None, None


def _make_sensor_columns(*readings: tuple[int, float]) -> dict:
    days, pm25 = zip(*readings)
    return {
        "ts": [f"{at('10:00:00', day).isoformat()}Z" for day in days],
        "pm25_conc": pm25,
    }


def _corrupt_file(file: Path) -> None:
    """Corrupt a file while preserving its size and timestamps, so tests can detect a job rereading it."""
    original_stat = file.stat()
    file.write_bytes(b"?" * original_stat.st_size)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def _new_partitions(folder: str, before: dict) -> set[str]:
    return {
        "/".join(file.split("/")[1:-1])
        for file in snapshot(folder).keys() - before.keys()
    }


@pytest.mark.parametrize("distinct", [True, False])
def test_output_matches_current_files_after_random_changes(
    spark, tmp_path, target, distinct
):
    rng = random.Random(4)
    raw = tmp_path / "raw"
    files = {}
    for n_changes in (10, 5, 5, 8):
        for _ in range(n_changes):
            station, name = rng.choice([1, 2]), rng.choice("abcd")
            file = raw / f"station_id={station}/{name}.csv"
            times = rng.choices(
                [at("10:00:00"), at("00:00:00", 27), at("10:00:00", 70)],
                k=rng.randrange(5),
            )
            files[file] = [
                (station, time, rng.choice([1, 2, "", "bad"])) for time in times
            ]
            write_raw_file(file, "\n".join(ae31_line(*row[1:]) for row in files[file]))
            if rng.random() < 0.3:
                file.unlink()
                del files[file]
        compiled_df = JOBS["ae31_compile_files"](
            spark, str(raw), target, distinct=distinct
        )
        rows = [
            (*row[:2], row[2] or None)
            for lines in files.values()
            for row in lines
            if row[2] != "bad"
        ]
        assert_rows(
            compiled_df.select("station_id", "dtm", "ir880"),
            list(set(rows)) if distinct else rows,
        )
        bad = [
            (f"file:{file}", n)
            for file, lines in files.items()
            for n, row in enumerate(lines, 1)
            if "bad" in row
        ]
        assert_rows(
            read_published(spark, f"{target}/quarantine").select(
                "file_path", "line_no"
            ),
            bad,
        )


def test_refresh_reads_only_changed_files_and_affected_months(spark, tmp_path, target):
    raw = tmp_path / "raw"
    data_dir = write_tables(
        tmp_path / "data", stations=[_make_station_row(n, "yard") for n in (1, 2)]
    )
    for day in (0, 40, 70):
        write_raw_file(
            raw / f"station_id=1/{day}.csv", ae31_line(at("10:30:00", day), 1000)
        )
        write_raw_file(
            raw / f"yard_avo_hourly-{day}.parquet", _make_sensor_columns((day, 5.0))
        )
    write_raw_file(
        raw / "station_id=1/copy.zip",
        make_zip({"ae31-1.csv": ae31_line(at("10:30:00", 40), 1000)}),
    )

    def refresh() -> tuple[list[tuple], set[str]]:
        before = snapshot(f"{target}/report")
        df = JOBS["hourly_report_files"](
            spark, data_dir, target, folder=str(raw)
        ).filter("station_id = 1")
        return [
            row[1:] for row in sorted_rows(df, "dtm", "ir880", "pm25")
        ], _new_partitions(f"{target}/report", before)

    assert refresh()[0] == [(1.0, 5.0)] * 3
    january_files = [
        file
        for name in ("ae31", "avo")
        for file in Path(target, name).rglob("month=2024-01/*.parquet")
    ]
    assert len(january_files) == 4
    for file in [*january_files, *raw.rglob("*.*")]:
        _corrupt_file(file)

    # Midnight falls in the last hour of February, and copy.zip still contains the deleted file's row.
    write_raw_file(
        raw / "station_id=1/midnight.csv", ae31_line(at("00:00:00", 56), 7000)
    )
    (raw / "station_id=1/40.csv").unlink()
    assert refresh() == (
        [(1.0, 5.0), (1.0, 5.0), (7.0, None), (1.0, 5.0)],
        {"station_id=1/month=2024-02"},
    )
    write_raw_file(raw / "yard_avo_hourly-70.parquet", _make_sensor_columns((70, 6.0)))
    (raw / "station_id=1/70.csv").unlink()
    march_partitions = {f"station_id={station}/month=2024-03" for station in (1, 2)}
    assert refresh() == (
        [(1.0, 5.0), (1.0, 5.0), (7.0, None), (None, 6.0)],
        march_partitions,
    )
    (raw / "yard_avo_hourly-70.parquet").unlink()
    assert refresh() == ([(1.0, 5.0), (1.0, 5.0), (7.0, None)], set())


@pytest.mark.parametrize(
    ("module", "step"), [(intake, "append"), (report, "_rebuild_stale_months")]
)
def test_retractions_are_idempotent_on_retry(
    spark, empty_dir, tmp_path, target, monkeypatch, module, step
):
    raw = tmp_path / "raw/station_id=1"

    def refresh() -> list[tuple]:
        return sorted_rows(
            JOBS["hourly_report_files"](spark, empty_dir, target, folder=str(raw)),
            "ir880",
        )

    def interrupt(*_):
        raise InterruptedError

    for name, day in (("a", 0), ("copy", 0), ("b", 1)):
        write_raw_file(
            raw / f"{name}.csv", ae31_line(at("10:30:00", day), 1000 + 1000 * day)
        )
    assert refresh() == [(1.0,), (2.0,)]
    (raw / "a.csv").unlink()
    (raw / "b.csv").unlink()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, step, interrupt)
        refresh()
    assert refresh() == [(1.0,)]


def test_report_updates_when_station_site_changes(spark, tmp_path, target):
    for site, value in (("yard", 1.0), ("roof", 2.0)):
        write_raw_file(
            tmp_path / f"raw/{site}_avo_hourly-1.parquet",
            _make_sensor_columns((0, value)),
        )
    for site, value in (("yard", 1.0), ("roof", 2.0)):
        data_dir = write_tables(tmp_path / site, stations=[_make_station_row(1, site)])
        result = JOBS["hourly_report_files"](
            spark, data_dir, target, folder=f"{tmp_path}/raw"
        )
        assert sorted_rows(result, "station_id", "pm25") == [(1, value)]


def test_unreadable_file_is_reported_until_fixed(spark, tmp_path, target):
    def write_and_compile(name: str, content: str | dict) -> tuple[int, list[str]]:
        write_raw_file(tmp_path / "raw" / name, content)
        count = JOBS["fidas_compile_files"](
            spark, f"{tmp_path}/raw", target, station_id=1
        ).count()
        return count, [
            Path(row.file_path).name
            for row in read_published(spark, f"{target}/unreadable").collect()
        ]

    minute_data = {"dtm": [at("10:00:00")], "60": [float("nan")], "61": [0.0]}
    assert write_and_compile("a.parquet", "made up for the test, and no Parquet") == (
        0,
        ["a.parquet"],
    )
    assert write_and_compile("b.parquet", minute_data | {"61": [-0.0]}) == (
        2,
        ["a.parquet"],
    )
    assert write_and_compile("a.parquet", minute_data) == (2, [])
    (tmp_path / "raw/a.parquet").unlink()
    assert write_and_compile("b.parquet", "") == (0, ["b.parquet"])


def test_corrected_zip_replaces_its_rows_and_quarantine_records(
    spark, tmp_path, target
):
    for value, malformed_lines in ((1, ["torn"]), (2, [])):
        text = "\n".join([aurora_minute(at("10:00:00"), value), *malformed_lines])
        write_raw_file(tmp_path / "raw/a.zip", make_zip({"aurora3000-1.csv": text}))
        assert sorted_rows(
            JOBS["aurora_compile_files"](spark, f"{tmp_path}/raw", target, 1), "ssp2"
        ) == [(value,)]
        assert read_published(spark, f"{target}/quarantine").count() == len(
            malformed_lines
        )


def test_corrected_line_updates_quarantine_and_long_table(spark, tmp_path, target):
    def run_job(job: str, run_id: int, line: str):
        return JOBS[job](
            spark,
            write_tables(
                tmp_path / f"{job}{run_id}", ae31_lines=[(1, "a.csv", 1, line)]
            ),
            target,
        )

    cases = {
        "torn": [("field_count",)],
        ae31_line("never"): [("bad_stamp",)],
        ae31_line(at("10:00:00")): [],
    }
    for run_id, (line, reasons) in enumerate(cases.items()):
        assert (
            sorted_rows(run_job("ae31_quarantine", run_id, line), "reason") == reasons
        )
    for value in (1000, 3000):
        assert set(
            sorted_rows(
                run_job("readings_long", value, ae31_line(at("10:00:00"), value)), "val"
            )
        ) == {(value,)}


def test_incremental_load_replaces_quarantine_records_only_for_loaded_files(
    spark, tmp_path, target
):
    loads = [
        [(1, "a.csv", 1, "torn"), (1, "b.csv", 1, "torn")],
        [(1, "a.csv", 1, ae31_line(at("10:00:00")))],
    ]
    for run_id, lines in enumerate(loads):
        JOBS["ae31_compile"](
            spark,
            write_tables(tmp_path / str(run_id), ae31_lines=lines),
            target,
            incremental=True,
        )
    assert sorted_rows(read_published(spark, f"{target}/quarantine"), "file_path") == [
        ("b.csv",)
    ]


def test_feed_refresh_skips_processed_files_with_unsafe_site_name(
    spark, tmp_path, target
):
    site = "ж/" * 90
    lines = feed(
        1, [(at("10:30:00", day), "ae31", ae31_raw_record(1000)) for day in (0, 40)]
    )
    pulls = feed(
        1, [(at("11:00:00"), avo_response(site, hourly=[entry(at("10:00:00"), 5)]))]
    )
    data_dir = write_tables(
        tmp_path / "data",
        stations=[_make_station_row(1, site)],
        serial_lines=lines[:1],
        avo_pulls=pulls,
    )
    JOBS["feed_to_report"](spark, data_dir, target)
    for file in Path(target, "incoming").rglob("*.*"):
        _corrupt_file(file)
    before = snapshot(f"{target}/report")
    append_input_file(data_dir, "serial_lines", lines[1:])
    assert sorted_rows(
        JOBS["feed_to_report"](spark, data_dir, target), "ir880", "pm25"
    ) == [(1.0, None), (1.0, 5.0)]
    assert _new_partitions(f"{target}/report", before) == {"station_id=1/month=2024-02"}


def test_contribution_counts_identify_redundant_files(spark, tmp_path, target):
    for name, values in {"a": [1, 1, 2], "copy": [1], "b": [2, 3], "empty": []}.items():
        write_raw_file(
            tmp_path / f"raw/{name}.csv",
            "\n".join(ae31_line(at("10:00:00"), value) for value in values),
        )
    result = sorted_rows(
        JOBS["ae31_contribution_files"](spark, f"{tmp_path}/raw", target, station_id=1)
    )
    counts_by_file = {Path(path).stem: counts for _, path, *counts in result}
    assert counts_by_file == {"a": [3, 2, 0], "b": [2, 2, 1], "copy": [1, 1, 0]}
