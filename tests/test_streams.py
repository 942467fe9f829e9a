"""Tests for streaming jobs: micro-batch boundaries, late and duplicate rows, restarts and crash recovery."""

import os
import random
import threading
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airledger.instruments import ae31, aurora
from airledger.sinks.journal import AppendOnlyTable
from airledger.streaming.batches import Pace
from tests.builders import (
    ae31_raw_record,
    at,
    aurora_reading,
    append_input_file,
    feed,
    snapshot,
    write_tables,
)
from tests.compare import sorted_rows
from tests.statements import JOBS

BY_SEQ = lambda row: row[1]
BY_ARRIVAL = lambda row: row[2]
ANY_ORDER = lambda row: hash(row[:2]) % 101


def _read_archived_lines(target: str, file: str) -> list[str]:
    """Return the lines of an archived file, asserting that its staged zip has the same content."""
    content = Path(target, "archive", file).read_bytes()
    with zipfile.ZipFile(
        Path(target, "staging", file).with_suffix(".zip")
    ) as staged_zip:
        assert [(name, staged_zip.read(name)) for name in staged_zip.namelist()] == [
            (os.path.basename(file), content)
        ]
    return content.decode().splitlines()


def test_acquisition_upsert_and_compile_share_archive_directory(
    spark, tmp_path, target
):
    hourly_file = Path(
        target,
        "archive/station_id=1/year=2024/month=01/day=05/fidas-2024010510.parquet",
    )
    hourly_file.parent.mkdir(parents=True)
    pq.write_table(
        pa.table({"dtm": [at("10:00:07")], "9": pa.array([0.5], pa.float32())}),
        hourly_file,
    )
    replay_dir = write_tables(
        tmp_path / "replayed", fidas_datagrams=[(1, 1, at("10:30:00"), "1<60=7>00")]
    )
    earlier_rows = [(at("10:00:07"), "9", 0.5), (at("10:30:00"), "60", 7.0)]

    def append_and_run(*datagrams: tuple) -> list[tuple]:
        append_input_file(
            tmp_path,
            "fidas_datagrams",
            [(1, seq, at(time_str), payload) for seq, time_str, payload in datagrams],
        )
        return sorted_rows(
            JOBS["fidas_feed_to_compile"](spark, str(tmp_path), target),
            "dtm",
            "code",
            "val",
        )

    first_run = append_and_run(
        (1, "10:40:00", "1<60=1>00"), (3, "11:00:00", "3<60="), (5, "11:00:01", "4>00")
    )
    assert first_run == [
        earlier_rows[0],
        (at("10:40:00"), "60", 1.0),
        (at("11:00:00"), "60", 4.0),
    ]
    JOBS["fidas_archive_upsert"](spark, replay_dir, target)
    second_run = append_and_run(
        (2, "10:40:05", "2<60=3;110=8>00"), (4, "11:00:00", "<")
    )
    assert second_run == [
        *earlier_rows,
        (at("10:40:00"), "110", 8.0),
        (at("10:40:00"), "60", 2.0),
    ]
    archived_table = pq.ParquetFile(hourly_file).read()
    assert archived_table.column_names == ["110", "60", "9", "checksum", "dtm", "id"]
    assert sorted_rows(archived_table, "id", "checksum") == [("median", "")] * 3
    assert (
        Path(str(hourly_file).replace("/archive/", "/staging/")).read_bytes()
        == hourly_file.read_bytes()
    )


def test_feed_updates_report_after_restart(spark, tmp_path, target):
    lines = feed(
        1,
        [
            (at(f"10:{minute}:00"), "ae31", ae31_raw_record(100 * minute))
            for minute in (10, 30)
        ],
    )
    data_dir = write_tables(tmp_path / "data", serial_lines=lines[1:])
    assert sorted_rows(
        JOBS["feed_to_report"](spark, data_dir, target), "dtm", "ir880"
    ) == [(at("10:00:00"), 3.0)]
    append_input_file(data_dir, "serial_lines", lines)
    assert sorted_rows(
        JOBS["feed_to_report"](spark, data_dir, target), "dtm", "ir880"
    ) == [(at("10:00:00"), 2.0)]


def test_repeated_loads_read_one_file_per_affected_partition(spark, target):
    journal = AppendOnlyTable(target, "dtm", "hour")
    schema = "station_id bigint, dtm timestamp"
    journal.add(
        spark.createDataFrame([(1, at("09:00:00")), (2, at("10:00:00"))], schema)
    )
    for file in snapshot(target):
        Path(target, file).write_text("made up for the test, and no Parquet")
    for minute in range(4):
        clock_reset_row = (1, at("00:00:00", -8000))
        with journal.revising(
            spark.createDataFrame(
                [(1, at(f"10:0{minute}:00")), clock_reset_row], schema
            )
        ) as affected_df:
            assert affected_df.count() == minute + 2
        assert len(snapshot(target)) == 4


def test_long_running_stream_logs_failure_and_restarts(spark, target, caplog):
    session, attempts = spark.newSession(), []

    def fail_once_and_stop() -> None:
        attempts.append(len(attempts))
        if len(attempts) == 1:
            raise InterruptedError("crash made up for the test")
        for query in session.streams.active:
            threading.Thread(target=query.stop).start()

    Pace(every="1 second", restart_seconds=0).repeat(
        session, fail_once_and_stop, target
    )
    assert len(attempts) >= 2 and "crash made up" in caplog.text


def test_silence_alert_stays_open_until_data_resumes(spark, tmp_path, target):
    def append_and_run(*row) -> list[tuple]:
        append_input_file(tmp_path, "serial_lines", [(*row, "ae31", "x")])
        return sorted_rows(JOBS["stream_silence_alerts"](spark, str(tmp_path), target))

    assert (
        append_and_run(1, 1, at("10:00:00"))
        == append_and_run(2, 1, at("10:10:00"))
        == []
    )
    assert append_and_run(2, 2, at("10:10:00.000001")) == [
        (1, "ae31", at("10:00:00"), None)
    ]
    assert append_and_run(1, 2, at("10:15:00")) == [
        (1, "ae31", at("10:00:00"), at("10:15:00"))
    ]


def test_log_routing_level_is_configurable(spark, tmp_path, target):
    lines = [
        f"2024-01-05T10:00:00, {level}, app, text" for level in ("INFO", "WARNING")
    ] + ["stray"]
    append_input_file(
        tmp_path, "log_lines", feed(1, [(at("10:00:00"), line, None) for line in lines])
    )
    filtered_df = JOBS["log_file_routing"](
        spark, str(tmp_path), target, level="warning"
    )
    assert sorted_rows(filtered_df, "log_level") == [("WARNING",)]
    assert sorted_rows(spark.read.parquet(f"{target}/no_entries"), "line_text") == [
        ("stray",)
    ]
    with pytest.raises(ValueError, match="Unknown level"):
        JOBS["log_file_routing"](spark, str(tmp_path), target, level="loud")


@pytest.mark.parametrize(
    "job", ["stream_aurora_closed_minutes", "stream_fidas_closed_minutes"]
)
def test_minute_window_is_emitted_once_when_station_watermark_passes(
    spark, tmp_path, target, job
):
    times = [
        at(time_str)
        for time_str in ("10:00:10", "10:00:20", "10:10:59", "10:11:00", "10:00:30")
    ]
    table_name, value_col, messages = {
        "aurora": (
            "serial_lines",
            "ssp1",
            [(time, "aurora", aurora_reading(time, n)) for n, time in enumerate(times)],
        ),
        "fidas": (
            "fidas_datagrams",
            "median_value",
            [(time, f"1<60={n}>00") for n, time in enumerate(times)],
        ),
    }[job.split("_")[1]]
    rows = feed(1, messages)
    lagging_rows = feed(2, messages)

    def append_and_run(batch: list[tuple]) -> list[tuple]:
        append_input_file(tmp_path, table_name, batch)
        minutes_df = JOBS[job](spark, str(tmp_path), target)
        return sorted_rows(minutes_df, "station_id", "minute_start", value_col)

    assert append_and_run([rows[0], rows[2]]) == []
    assert append_and_run(rows[:4]) == [(1, at("10:00:00"), 0.5)]
    assert append_and_run(rows + lagging_rows) == [
        (1, at("10:00:00"), 0.5),
        (2, at("10:00:00"), 5 / 3 if value_col == "ssp1" else 1),
    ]
    assert sorted_rows(spark.read.parquet(f"{target}/late"), "station_id", "seq") == [
        (1, 5)
    ]


def test_far_future_timestamp_does_not_mark_subsequent_rows_late(
    spark, tmp_path, target
):
    times = [
        at("10:00:00"),
        at("10:00:00", 365),
        *(at(f"10:{minute:02d}:00") for minute in range(1, 60)),
    ]
    rows = feed(1, [(time, "aurora", aurora_reading(time)) for time in times])
    for batch in (rows[:2], rows[2:]):
        append_input_file(tmp_path, "serial_lines", batch)
    minutes_df = JOBS["stream_aurora_closed_minutes"](
        spark, str(tmp_path), target, Pace(files_per_batch=1)
    )
    assert sorted_rows(minutes_df, "minute_start") == [
        (at(f"10:{minute:02d}:00"),) for minute in range(49)
    ]
