"""Tests for listing files with partition pruning and reading schemas from Parquet footers."""

import io
import os
import time
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airledger.plans.inventory import daily_inventory_files
from airledger.sources import station_files
from airledger.sources.footers import stored_columns
from airledger.sources.station_files import StationFilesDataSource, list_station_files
from tests.builders import at, write_raw_file
from tests.compare import sorted_rows

FILES = {
    "station_id=1/2024/01/05/a.zip": (1, date(2024, 1, 5)),
    "station_id=1/2024/01/05/again/_empty [1].zip": (1, date(2024, 1, 5)),
    "station_id=1/2024/01/06/.b": (1, date(2024, 1, 6)),
    "station_id=1/2024/02/daily.csv": (1, date(2024, 2, 1)),
    "station_id=1/2024/02/30/no such day": (1, date(2024, 2, 1)),
    "station_id=1/undated": (1, None),
    "fidas/year=2023/month=12/day=31/station_id=-2/c.parquet": (-2, date(2023, 12, 31)),
    "notes": (None, None),
}


@pytest.fixture
def tree(tmp_path) -> Path:
    for file in FILES:
        write_raw_file(tmp_path / file, "")
    return tmp_path


def test_lists_all_files_with_station_and_date_from_path(spark, tree):
    files_df = list_station_files(spark, str(tree))
    assert files_df.filter("station_id = -2").count() == 1
    expected = sorted(
        (f"file:{tree}/{file}", 0, *partition_values)
        for file, partition_values in FILES.items()
    )
    assert sorted_rows(files_df.drop("modified_at")) == expected


@pytest.mark.parametrize(
    ("condition", "trapped", "numbers"),
    [
        (
            "station_id = 1 and folder_date = date'2024-01-05'",
            ["station_id=3", "station_id=1/2024/01/06"],
            [0, 1],
        ),
        (
            "folder_date > date'2024-01-05'",
            ["station_id=1/2024/01/05", "fidas/year=2023"],
            [2, 3, 4],
        ),
        (
            "station_id in (-2, 5) and folder_date <= date'2023-12-31'",
            ["station_id=1", "fidas/2024"],
            [6],
        ),
        ("station_id = -2 or folder_date is null", [], [5, 6, 7]),
    ],
)
def test_filter_prunes_non_matching_folders(spark, tree, condition, trapped, numbers):
    # A non-UTF-8 entry name makes the listing fail unless these folders are pruned.
    for folder in trapped:
        os.makedirs(os.fsencode(tree / folder) + b"/\xff")
    actual = sorted_rows(list_station_files(spark, str(tree), condition), "path")
    assert actual == sorted((f"file:{tree}/{list(FILES)[index]}",) for index in numbers)


def test_daily_inventory_filters_by_date_range(spark, tree):
    write_raw_file(tree / "station_id=1/2024/01/05/b.ZIP", "four")
    counts_df = daily_inventory_files(
        spark, str(tree), station_id=1, since="2024-01-05", until="2024-01-31"
    )
    assert sorted_rows(counts_df) == [
        (1, date(2024, 1, 5), "zip", 3, 2, 4),
        (1, date(2024, 1, 6), "b", 1, 1, 0),
    ]


def test_stream_reader_skips_old_folders_between_full_scans(tree, monkeypatch):
    today = f"station_id=1/{datetime.now(UTC):%Y/%m/%d}/new.zip"
    listed = []
    list_folder = station_files.folder_entries
    write_raw_file(tree / today, "")
    os.utime(tree / "notes", (1000, 1000))
    monkeypatch.setattr(
        station_files,
        "folder_entries",
        lambda *args: listed.append(args[1]) or list_folder(*args),
    )
    options = {
        "folder": f"file:{tree}",
        "tasks": "2",
        "recent_days": "2",
        "sweep_minutes": "60",
    }
    reader = StationFilesDataSource(options).streamReader(None)
    offsets = [reader.initialOffset()]

    def trigger() -> set[str]:
        listed.clear()
        offsets.append(reader.latestOffset())
        batches = (
            batch
            for partition in reader.partitions(*offsets[-2:])
            for batch in reader.read(partition)
        )
        return {
            path.removeprefix(f"file:{tree}/")
            for batch in batches
            for path in batch["path"].to_pylist()
        }

    assert trigger() == {*FILES, today}
    assert trigger() == {today, "station_id=1/undated"}
    assert not [folder for folder in listed if folder.endswith(("/2024", "year=2023"))]
    monkeypatch.setattr(time, "time", lambda: offsets[1]["at"] + 3600)
    assert trigger() == {*FILES, today}


def test_footer_types_match_spark_dtypes(spark, tmp_path):
    dtypes = [
        pa.int8(),
        pa.int32(),
        pa.int64(),
        pa.uint8(),
        pa.uint32(),
        pa.uint64(),
        pa.float32(),
        pa.float64(),
    ]
    columns = [pa.array([1], dtype) for dtype in dtypes] + [
        pa.array(["a"], pa.large_string())
    ]
    columns += [
        pa.array(["a"]).dictionary_encode(),
        pa.array([[("k", 1)]], pa.map_(pa.string(), pa.uint16())),
    ]
    values = [
        True,
        b"a",
        date.today(),
        at("10:00"),
        datetime.now(UTC),
        Decimal("1.50"),
        ["a"],
        {"x": [1.0]},
    ]
    columns += [pa.array([value]) for value in values]
    table = pa.table(columns, [f"c{index}" for index in range(len(columns))])
    for use_int96 in (False, True):
        file = f"{tmp_path}/{use_int96}.parquet"
        pq.write_table(table, file, use_deprecated_int96_timestamps=use_int96)
        assert stored_columns(pa.OSFile(file)) == spark.read.parquet(file).dtypes


def test_stored_columns_reads_only_footer():
    class ReadTrackingBuffer(io.BytesIO):
        def read(self, size=-1):
            read_offsets.append(self.tell())
            return super().read(size)

    file, read_offsets = ReadTrackingBuffer(), []
    pq.write_table(pa.table({"a": range(1000), "empty": pa.nulls(1000)}), file)
    content = file.getvalue()
    assert stored_columns(pa.PythonFile(file, "r")) == [
        ("a", "bigint"),
        ("empty", "void"),
    ]
    assert (
        min(read_offsets)
        == len(content) - 8 - pq.read_metadata(pa.BufferReader(content)).serialized_size
    )
    for corrupt_content in (
        b"",
        b"PAR1",
        content[:-1],
        content[-40:],
        bytes(len(content)) + content[-8:],
    ):
        assert stored_columns(pa.BufferReader(corrupt_content)) is None
