"""Tests for reading raw instrument files from nested directories."""

import json
import os
from datetime import UTC
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from airledger.instruments import avo
from airledger.sinks.tables import read_published
from airledger.sources.files import (
    PART_BYTES,
    read_csv_lines,
    read_lines,
    read_pull_files,
)
from airledger.sources.tables import read_table
from tests.builders import (
    ae31_line,
    at,
    aurora_minute,
    entry,
    ozone_record,
    avo_response,
    write_raw_file,
    snapshot,
    make_zip,
)
from tests.compare import assert_rows, sorted_rows
from tests.statements import JOBS


def _utc(time_str: str):
    return at(time_str).replace(tzinfo=UTC)


def test_csv_compile_handles_headers_duplicates_and_both_layouts(
    spark, tmp_path, target
):
    raw_dir = tmp_path / "raw"
    valid_line = ae31_line(at("10:00:00"), 5)
    wide_line = ae31_line(at("10:05:00"), 6, n_values=57)
    write_raw_file(
        raw_dir / "2024/01/a.csv", f"dtm,id\r\n{valid_line}\r\n{wide_line}\r\n"
    )
    write_raw_file(raw_dir / "old copies/A.CSV", valid_line)
    write_raw_file(raw_dir / "notes.txt", "not a data file")
    result = JOBS["ae31_compile_files"](spark, str(raw_dir), target, station_id=7)
    assert sorted_rows(result, "station_id", "dtm", "ir880") == [
        (7, at("10:00:00"), 5.0)
    ]
    quarantine = sorted_rows(
        read_published(spark, f"{target}/quarantine"), "file_path", "line_no", "reason"
    )
    assert quarantine == [(f"file:{raw_dir}/2024/01/a.csv", 3, "field_count")]
    assert sorted_rows(
        JOBS["ae31_compile_files"](spark, str(raw_dir), layout="v61", station_id=7),
        "ir880",
    ) == [(6.0,)]


def test_incremental_compile_reads_only_new_and_modified_files(spark, tmp_path, target):
    def write_and_compile(name: str, value: int, modified_at: int) -> list[float]:
        write_raw_file(tmp_path / "raw" / name, ae31_line(at("10:00:00"), value))
        os.utime(tmp_path / "raw" / name, (modified_at, modified_at))
        result = JOBS["ae31_compile_files"](
            spark, str(tmp_path / "raw"), target, station_id=1, incremental=True
        )
        return [value for (value,) in sorted_rows(result, "ir880")]

    assert (
        write_and_compile("a.csv", 1, 1000)
        == write_and_compile("a.csv", 2, 1000)
        == [1]
    )
    assert write_and_compile("a.csv", 3, 2000) == [3]


def test_large_file_split_across_tasks_preserves_line_numbers(spark, tmp_path):
    n_lines = PART_BYTES // 100
    write_raw_file(
        tmp_path / "a b/large.csv",
        "".join(f"{n:0100d}\r\n" for n in range(1, n_lines + 1)),
    )
    write_raw_file(tmp_path / "a b/small.csv", f"{1:0100d}")
    lines = read_csv_lines(spark, str(tmp_path), station_id=1)
    match_counts = (
        lines.filter("line_text = lpad(line_no, 100, '0')").groupBy("file_path").count()
    )
    assert sorted_rows(match_counts) == [
        (f"file:{tmp_path}/a b/large.csv", n_lines),
        (f"file:{tmp_path}/a b/small.csv", 1),
    ]
    assert lines.count() == n_lines + 1


@pytest.mark.parametrize("part_bytes", [1, 5, PART_BYTES])
def test_read_lines_is_independent_of_split_size(spark, tmp_path, part_bytes):
    write_raw_file(
        tmp_path / "a.csv",
        "\ufefffirst\r\n\n\r\r\né\rx\na longer line\n".encode() + b"\xff\r",
    )
    write_raw_file(tmp_path / "empty.csv", "")
    lines = read_lines(spark, str(tmp_path), "csv", 1, part_bytes)
    expected = ["\ufefffirst", "", "\r", "é\rx", "a longer line", "\ufffd\r"]
    assert sorted_rows(lines, "line_no", "line_text") == list(enumerate(expected, 1))


def test_missing_station_id_raises(spark, tmp_path):
    write_raw_file(tmp_path / "a.csv", "x")
    with pytest.raises(PySparkException, match="No station_id"):
        read_csv_lines(spark, str(tmp_path)).collect()


def test_fidas_compile_handles_mixed_schemas(spark, tmp_path, target):
    raw_dir = tmp_path / "raw/station_id=3"
    write_raw_file(
        raw_dir / "01/a.parquet",
        {"60": [1.0, 2.0], "dtm": [_utc("10:00:00"), None], "id": ["median"] * 2},
    )
    write_raw_file(
        raw_dir / "02/b.parquet",
        {"dtm": [_utc("11:00:00")], "110": [3], "60": pa.array([4.0], pa.float32())},
    )
    write_raw_file(
        raw_dir / "02/cut.parquet", (raw_dir / "02/b.parquet").read_bytes()[:-20]
    )
    write_raw_file(
        raw_dir / "copy/a.parquet",
        {"60": [1.0], "61": pa.array([None], pa.float64()), "dtm": [_utc("10:00:00")]},
    )
    assert sorted_rows(
        JOBS["fidas_compile_files"](spark, str(raw_dir.parent), target)
    ) == [
        (3, at("10:00:00"), "60", 1.0),
        (3, at("11:00:00"), "110", 3.0),
        (3, at("11:00:00"), "60", 4.0),
    ]
    assert read_published(spark, f"{target}/without_time").count() == 1
    assert sorted_rows(read_published(spark, f"{target}/unreadable")) == [
        (3, f"file:{raw_dir}/02/cut.parquet")
    ]


def test_avo_compile_handles_all_file_format_versions(spark, odd_dir, tmp_path, target):
    raw_dir = tmp_path / "raw"
    timestamp = "2024-01-05T10:00:00.000Z"
    write_raw_file(
        raw_dir / "a/north_yard_avo_hourly-1.parquet",
        {"ts": [timestamp, "junk"], "pm25_conc": [0.1, 0.2], "co2": [400, 1]},
    )
    float_columns = {"pm25_conc": pa.array([0.1], pa.float32()), "co2": [400.0]}
    write_raw_file(
        raw_dir / "b/north_yard__avo_hourly-2_.parquet",
        {"ts": [_utc("10:00:00")]} | float_columns,
    )
    write_raw_file(
        raw_dir / "b/%C3%A9tang_%231_avo_daily-3.parquet",
        {"ts": [timestamp], "dtm": [_utc("00:00:00")]} | float_columns,
    )
    write_raw_file(
        raw_dir / "north_yard_annex_avo_hourly-1.parquet", {"ts": [timestamp]}
    )
    write_raw_file(raw_dir / "export.parquet", {"ts": [timestamp]})
    write_raw_file(
        raw_dir / "north_yard_avo_hourly-4.parquet",
        "made up for the test, and no Parquet",
    )

    result = JOBS["avo_compile_files"](spark, odd_dir, target, folder=str(raw_dir))
    assert sorted_rows(result, "site", "granularity", "dtm", "co2") == [
        ("north_yard", "hourly", at("10:00:00"), 400.0),
        ("étang_#1", "daily", at("00:00:00"), 400.0),
    ]
    reasons = sorted_rows(
        read_published(spark, f"{target}/skipped"), "reason", "n_rows"
    )
    assert reasons == [
        ("bad_file_name", 1),
        ("no_time", 1),
        ("site_not_listed", 1),
        ("unreadable_file", 1),
    ]


def test_reads_zips_from_nested_directories(spark, tmp_path, target):
    raw_dir = tmp_path / "raw/station_id=3"
    write_raw_file(raw_dir / "deep/er/a.zip", make_zip({"a.txt": "x\r\ny"}))
    write_raw_file(raw_dir / "cut.zip", make_zip({"a.txt": "x"})[:20])
    write_raw_file(raw_dir / "other.parquet", "no zip")
    lines = JOBS["staged_zip_lines"](spark, str(raw_dir.parent), target)
    assert sorted_rows(lines, "station_id", "line_no", "line_text") == [
        (3, 1, "x"),
        (3, 2, "y"),
    ]
    assert sorted_rows(read_published(spark, f"{target}/unreadable"), "file_path") == [
        (f"file:{raw_dir}/cut.zip",)
    ]


def test_reads_unusually_named_zips_and_quarantines_empty_files(
    spark, tmp_path, target
):
    raw_dir = tmp_path / "raw/station_id=3"

    def write_minute_zip(name: str, minute: int) -> None:
        write_raw_file(
            raw_dir / name,
            make_zip({"aurora3000-1.csv": aurora_minute(at(f"10:0{minute}:00"))}),
        )

    for minute, name in enumerate(
        ["a.zip", "B.ZIP", "_c.zip", "_old/a/b/c/.d [1].zip"]
    ):
        write_minute_zip(name, minute)
    write_raw_file(raw_dir / "empty.zip", b"")
    assert JOBS["staged_zip_lines"](spark, str(raw_dir), target).count() == 4
    assert sorted_rows(
        JOBS["stream_zip_ingest"](spark, str(raw_dir), target), "n_rows"
    ) == [(4,)]
    for rejected_df in (
        read_published(spark, f"{target}/unreadable"),
        spark.read.parquet(f"{target}/quarantine"),
    ):
        assert sorted_rows(rejected_df, "file_path", "reason") == [
            (f"file:{raw_dir}/empty.zip", "unreadable_zip")
        ]
    write_minute_zip("empty.zip", 5)
    assert sorted_rows(
        JOBS["stream_zip_ingest"](spark, str(raw_dir), target), "n_rows"
    ) == [(5,)]


def test_saved_pulls_use_last_value_of_duplicate_json_keys(spark, tmp_path):
    body = avo_response("Ignored", hourly=[entry(at("10:00:00"), 1)]).replace(
        '"conc": 1', '"conc": "x", "conc": 2'
    )
    write_raw_file(tmp_path / "pulls/a.json", body[:-1] + ', "name": "North Yard"}')
    entries = avo.entries(
        avo.validate_pulls(read_pull_files(spark, str(tmp_path), station_id=1))
    )
    assert sorted_rows(entries, "site", "dtm", "pm25_conc") == [
        ("north_yard", at("10:00:00"), 2.0)
    ]


def test_uncompressed_and_zipped_hourly_files_compile_together(spark, tmp_path):
    def make_ozone_line(time_str: str) -> str:
        return f"{at(time_str)} {ozone_record(at(time_str))}\n"

    write_raw_file(
        tmp_path / "49i-1.dat", "pcdate pctime\n" + make_ozone_line("10:00:00")
    )
    write_raw_file(tmp_path / "2024/aurora3000-1.csv", aurora_minute(at("10:00:00"), 2))
    write_raw_file(
        tmp_path / "sent/49i-1.zip",
        make_zip(
            {"49i-1.dat": make_ozone_line("10:00:00") + make_ozone_line("10:01:00")}
        ),
    )
    ozone = JOBS["ozone_compile_files"](spark, str(tmp_path), station_id=1)
    assert sorted_rows(ozone, "dtm") == [(at("10:00:00"),), (at("10:01:00"),)]
    assert sorted_rows(
        JOBS["aurora_compile_files"](spark, str(tmp_path), station_id=1), "ssp2"
    ) == [(2.0,)]


def test_ozone_buffer_files_round_trip(spark, odd_dir, target):
    records = (
        JOBS["ozone_buffer_backfill"](spark, odd_dir, target)
        .drop("seq", "line_no", "download_at")
        .distinct()
    )
    for folder in ("archive", "staging"):
        assert_rows(
            JOBS["ozone_buffer_files"](spark, f"{target}/{folder}"),
            sorted_rows(records),
        )
    assert len(list(Path(target, "staging/station_id=1").iterdir())) == 3


def test_log_import_appends_only_new_lines(spark, tmp_path):
    log_path = tmp_path / "raw/collector.log"
    data_dir = str(tmp_path / "data")
    lines = [
        "2024-01-05T10:00:00, ERROR, app, failed, twice",
        "Traceback",
        "2024-01-05T10:00:01, INFO, app, fine",
    ]
    for n_lines, n_new in ((2, 2), (3, 1), (3, 0)):
        write_raw_file(log_path, "\n".join(lines[:n_lines]) + "\n")
        imported_df = JOBS["import_files"](
            spark,
            data_dir,
            table="log_lines",
            folder=str(log_path.parent),
            station_id=1,
        )
        assert imported_df.count() == n_new
    write_raw_file(
        log_path.with_name("collector.log.1"), "2024-01-04T10:00:00, INFO, app, older"
    )
    JOBS["import_files"](
        spark, data_dir, table="log_lines", folder=str(log_path.parent), station_id=1
    )
    entries = sorted_rows(JOBS["log_entries"](spark, data_dir), "message", "detail")
    assert entries == [("failed, twice", "Traceback"), ("fine", None), ("older", None)]


def test_imports_distinct_logs_with_same_start_timestamp(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    prefix = "2024-01-05T10:00:00, INFO, app, "
    for name, n_new in (("one", 2), ("two", 2), ("two", 0)):
        for file in ("collector.log", "copy.log"):
            write_raw_file(
                tmp_path / name / file, f"{prefix}== Start\n{prefix}{name}\n"
            )
        imported_df = JOBS["import_files"](
            spark,
            data_dir,
            table="log_lines",
            folder=str(tmp_path / name),
            station_id=1,
        )
        assert imported_df.count() == n_new
    assert sorted_rows(
        JOBS["collector_runs"](spark, data_dir), "run_no", "n_entries"
    ) == [(1, 2), (2, 2)]


def test_importing_modified_file_replaces_its_lines(spark, tmp_path):
    file = tmp_path / "raw/a.csv"
    data_dir = str(tmp_path / "data")
    for content, n_new in (("old", 1), ("late\nold", 2), ("late\nold", 0)):
        write_raw_file(file, content)
        imported_df = JOBS["import_files"](
            spark, data_dir, table="ae31_lines", folder=str(file.parent), station_id=1
        )
        assert imported_df.count() == n_new
    assert sorted_rows(
        read_table(spark, data_dir, "ae31_lines"), "line_no", "line_text"
    ) == [(1, "late"), (2, "old")]


def test_recompile_applies_file_changes_and_is_idempotent(
    spark, odd_dir, tmp_path, target
):
    raw_dir = tmp_path / "raw"
    timestamp = at("10:30:00")

    def recompile() -> list[tuple]:
        result = JOBS["report_recompile"](spark, odd_dir, target, folder=str(raw_dir))
        return sorted_rows(result, "station_id", "withdrawn", "ir880_before", "ir880")

    write_raw_file(raw_dir / "station_id=1/a.csv", ae31_line(timestamp, 1000))
    write_raw_file(
        raw_dir / "station_id=2/a.zip",
        make_zip({"ae31-1.csv": ae31_line(timestamp, 500)}),
    )
    assert recompile() == []
    write_raw_file(raw_dir / "station_id=1/a.csv", ae31_line(timestamp, 3000))
    (raw_dir / "station_id=2/a.zip").unlink()
    assert recompile() == [(1, False, 1.0, 3.0), (2, True, 0.5, None)]
    before = snapshot(target)
    assert recompile() == [(1, False, 3.0, 3.0)] and snapshot(target) == before


def test_fidas_import_preserves_per_file_columns(spark, tmp_path):
    raw_dir = tmp_path / "raw files/station_id=3"
    data_dir = str(tmp_path / "data")
    write_raw_file(raw_dir / "a.parquet", {"60": [1.0], "dtm": [_utc("10:00:00")]})
    JOBS["import_files"](spark, data_dir, table="fidas_archive", folder=str(raw_dir))
    write_raw_file(raw_dir / "b.parquet", {"110": [1.0], "dtm": [_utc("11:00:00")]})
    assert (
        JOBS["import_files"](
            spark, data_dir, table="fidas_archive", folder=str(raw_dir)
        ).count()
        == 1
    )
    drift = sorted_rows(
        JOBS["fidas_schema_drift"](spark, data_dir), "code", "difference"
    )
    assert drift == [("110", "added"), ("60", "missing")]


def test_reconciles_imported_staging_and_remote_directories(spark, tmp_path):
    staging = tmp_path / "staging"
    server = tmp_path / "server"
    data_dir = str(tmp_path / "data")
    station = {
        "station_id": 1,
        "staging_root": f"file:{staging}",
        "remote_root": "./in",
    }
    write_raw_file(Path(data_dir, "stations.json"), json.dumps([station], indent=2))
    for name, remote_content in (("a", "whole"), ("b", "who"), ("c", None)):
        write_raw_file(staging / "sub" / name, "whole")
        if remote_content:
            write_raw_file(server / "in/sub" / name, remote_content)
    JOBS["import_files"](
        spark, data_dir, table="staged_files", folder=str(staging), station_id=1
    )
    JOBS["import_files"](spark, data_dir, table="remote_files", folder=str(server))
    statuses = sorted_rows(
        JOBS["transfer_reconcile"](spark, data_dir), "remote_path", "status"
    )
    assert statuses == [
        ("in/sub/a", "done"),
        ("in/sub/b", "size_mismatch"),
        ("in/sub/c", "missing"),
    ]

    write_raw_file(staging / "sub/a", "whole and grown")
    with pytest.raises(FileExistsError):
        JOBS["import_files"](
            spark, data_dir, table="staged_files", folder=str(staging), station_id=1
        )
    current_df = JOBS["transfer_reconcile_files"](
        spark, data_dir, station_id=1, staging=str(staging), server=str(server)
    )
    assert sorted_rows(current_df, "remote_path", "status") == [
        ("in/sub/a", "size_mismatch"),
        *statuses[1:],
    ]


def test_schema_check_reports_differences_from_reference_file(spark, tmp_path):
    write_raw_file(tmp_path / "good.parquet", {"ts": ["x"], "pm1": [1.0]})
    write_raw_file(tmp_path / "a/reordered.parquet", {"pm1": [1.0], "ts": ["x"]})
    write_raw_file(tmp_path / "a/other.parquet", {"ts": [1], "co2": [1.0]})
    write_raw_file(tmp_path / "broken.parquet", "made up for the test, and no Parquet")
    result = JOBS["parquet_schema_check_files"](
        spark, str(tmp_path), known_good=str(tmp_path / "good.parquet")
    )
    assert [(Path(path).stem, *rest) for path, *rest in sorted_rows(result)] == [
        ("other", "co2", "added", None, "double"),
        ("other", "pm1", "missing", "double", None),
        ("other", "ts", "type", "string", "bigint"),
        ("broken", "", "unreadable", None, None),
    ]
