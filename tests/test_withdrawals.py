"""Tests that file deletions propagate to input tables, the refreshed report and compiled tables' change feeds."""

from collections import Counter
from pathlib import Path

import pytest

from airledger.plans.changes import read_changes
from airledger.sinks import tables
from airledger.sinks.editions import TableSnapshot
from airledger.sources.tables import read_table
from tests.builders import (
    ae31_line,
    at,
    aurora_minute,
    write_raw_file,
    sensor_row,
    snapshot,
    write_tables,
)
from tests.compare import sorted_rows
from tests.statements import JOBS


def _replace_months(
    table: TableSnapshot,
    rows: list[tuple],
    stale_months: str,
    value_schema: str = "val double",
) -> TableSnapshot:
    df = table.spark.createDataFrame(rows, f"month string, {value_schema}")
    return table.replace({(month,) for month in stale_months}, df, ["month"])


def test_change_feed_reconstructs_table_across_skipped_versions_and_interruption(
    spark, tmp_path, target, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def capture_changes() -> list[tuple]:
        return sorted_rows(JOBS["compiled_changes"](spark, str(tmp_path), target))

    table = TableSnapshot.open(spark, f"{tmp_path}/compiled", None)
    table = _replace_months(
        table, [("a", 1.0), ("a", 1.0), ("a", None), ("b", 2.0), ("c", 3.0)], ""
    )
    assert capture_changes() == [(None, 1), (1.0, 2), (2.0, 1), (3.0, 1)]
    for unchanged_file in Path(table.path, table.partitions["c",]).glob("*.parquet"):
        write_raw_file(unchanged_file, "made up for the test, and no Parquet")
    table = _replace_months(table, [("a", 1.0), ("a", None), ("a", 4.0)], "a")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "describe_version", interrupt)
        capture_changes()
    table = _replace_months(table, [], "b")
    assert capture_changes() == [(1.0, -1), (2.0, -1), (4.0, 1)]
    before, totals = snapshot(target), Counter()
    assert capture_changes() == [] and snapshot(target) == before
    for value, change, version in read_changes(spark, target).collect():
        assert version in (1, 3)
        totals[value] += change
    assert totals == Counter([None, 1.0, 3.0, 4.0])

    _replace_months(table, [("a", 1)], "abc", "other int")
    with pytest.raises(ValueError, match="other columns"):
        capture_changes()


def test_change_feed_emits_updates_as_delete_and_insert_and_ignores_moved_rows(
    spark, tmp_path, target
):
    def write_and_compile(**files: list[int]) -> None:
        for name, values in files.items():
            write_raw_file(
                tmp_path / f"raw/aurora3000-{name}.csv",
                "\n".join(aurora_minute(at("10:00"), n) for n in values),
            )
        JOBS["aurora_compile_files"](spark, str(tmp_path / "raw"), target, station_id=1)

    write_and_compile(a=[1, 2], b=[3])
    write_and_compile(a=[5], b=[2, 3])
    assert sorted_rows(
        JOBS["compiled_changes"](spark, target, since="v000001"), "ssp1", "change"
    ) == [(1, -1), (5, 1)]


def test_refresh_removes_missing_files_and_reingests_restored_files(
    spark, tmp_path, target
):
    lines = [
        ("a.csv", 1, 1000),
        ("a.csv", 2, 500),
        ("a.csv", 40, 7000),
        ("b.csv", 40, 7000),
        ("copy.csv", 2, 500),
    ]
    lines = [
        (1, file, day, ae31_line(at("10:30:00", day), value))
        for file, day, value in lines
    ]
    avo_rows = [sensor_row("s_avo_hourly-1.parquet", time=at("10:00", 2))]
    stations = [(1, None, None, "s", *[None] * 4)]
    full_dir = write_tables(
        tmp_path / "whole", stations=stations, ae31_lines=lines, avo_archive=avo_rows
    )
    subset_dir = write_tables(
        tmp_path / "reduced", stations=stations, ae31_lines=lines[-1:]
    )

    def refresh(data_dir: str) -> list[tuple]:
        result = JOBS["report_incremental_refresh"](
            spark, data_dir, target, withdraw_missing=True
        )
        return sorted_rows(result, "ir880", "pm25")

    first_run = refresh(full_dir)
    assert refresh(subset_dir) == [(0.5, None)]
    before = snapshot(target)
    assert refresh(subset_dir) == [(0.5, None)] and snapshot(target) == before
    assert refresh(full_dir) == first_run == [(0.5, 10.0), (1.0, None), (7.0, None)]


def test_import_removes_only_deleted_and_emptied_files_in_source_directory(
    spark, tmp_path
):
    def import_and_read_lines(folder: str, **options) -> list[str]:
        source = {
            "table": "ae31_lines",
            "folder": str(tmp_path / folder),
            "station_id": 1,
        }
        JOBS["import_files"](spark, str(tmp_path / "data"), **source, **options)
        return [
            line
            for (line,) in sorted_rows(
                read_table(spark, str(tmp_path / "data"), "ae31_lines"), "line_text"
            )
        ]

    for file in ("raw/kept", "raw/gone", "raw/emptied", "raw2/other"):
        write_raw_file(tmp_path / f"{file}.csv", Path(file).name)
    import_and_read_lines("raw")
    (tmp_path / "raw/gone.csv").unlink()
    write_raw_file(tmp_path / "raw/emptied.csv", "")
    assert import_and_read_lines("raw2", withdraw_missing=True) == [
        "emptied",
        "gone",
        "kept",
        "other",
    ]
    assert import_and_read_lines("raw", withdraw_missing=True) == ["kept", "other"]


def test_withdraw_missing_matches_decoded_avo_paths_and_rejects_log_table(
    spark, tmp_path
):
    raw_dir = tmp_path / "r%20w"
    data_dir = str(tmp_path / "data")
    options = {"folder": str(raw_dir), "withdraw_missing": True}
    write_raw_file(raw_dir / "a%20b_avo_hourly-1.parquet", {"pm1": [1.0]})
    assert (
        JOBS["import_files"](spark, data_dir, table="avo_archive", **options).count()
        == 1
    )
    (raw_dir / "a%20b_avo_hourly-1.parquet").unlink()
    JOBS["import_files"](spark, data_dir, table="avo_archive", **options)
    assert read_table(spark, data_dir, "avo_archive").count() == 0
    with pytest.raises(ValueError, match="no archive table"):
        JOBS["import_files"](spark, data_dir, table="log_lines", **options)
