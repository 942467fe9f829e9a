"""Check that compiling a directory shuffles full rows once and counts duplicates on write. All files are synthetic."""

import re

import pytest

from airledger.plans import intake
from airledger.sinks.tables import read_published
from tests.builders import ae31_line, at, write_raw_file
from tests.compare import assert_rows, sorted_rows
from tests.statements import JOBS


@pytest.fixture
def shuffles(spark, monkeypatch) -> list[list[str]]:
    """Capture the shuffles in each write of compiled readings, last to first, excluding those keyed on ``file_path``."""
    df_class, captured = type(spark.range(0)), []
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, *args):
        if "_copies" in df.columns:
            plan = df._jdf.queryExecution().executedPlan().toString()
            matches = re.findall(
                r"Exchange (?:rangepartitioning\(.*, (\d+)\)|hashpartitioning\((?!file_path))",
                plan,
            )
            captured.append([f"{n} ranges" if n else "hash" for n in matches])
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return captured


def _make_ae31_text(*values: object) -> str:
    return "\n".join(ae31_line(at("10:00:00"), value) for value in values)


def test_new_existing_and_deleted_rows_share_one_shuffle(
    spark, tmp_path, target, shuffles
):
    write_raw_file(tmp_path / "raw/station_id=1/stays.csv", _make_ae31_text(1, 1, ""))
    for values, expected in (
        ([1, 2, 2, ""], [1, 2, None]),
        ([3], [1, 3, None]),
        ([], [1, None]),
    ):
        write_raw_file(
            tmp_path / "raw/station_id=1/changes.csv", _make_ae31_text(*values)
        )
        compiled_df = JOBS["ae31_compile_files"](spark, f"{tmp_path}/raw", target)
        assert_rows(compiled_df.select("ir880"), [(value,) for value in expected])
    assert shuffles == [["8 ranges"]] * 3


def test_skewed_duplicates_are_preaggregated_before_range_partitioning(
    spark, tmp_path, target, shuffles, monkeypatch
):
    monkeypatch.setattr(intake, "_COPIES_PER_TASK", 10)
    write_raw_file(tmp_path / "raw/station_id=1/stays.csv", _make_ae31_text(1))
    for values, expected in ([1] * 97 + [2], [(1,), (2,)]), ([3] * 5, [(1,), (3,)]):
        write_raw_file(
            tmp_path / "raw/station_id=1/changes.csv", _make_ae31_text(*values)
        )
        assert (
            sorted_rows(
                JOBS["ae31_compile_files"](spark, f"{tmp_path}/raw", target), "ir880"
            )
            == expected
        )
    assert shuffles == [["10 ranges", "hash"], ["11 ranges", "hash"]]


def test_readings_differing_only_in_null_position_are_not_deduplicated(
    spark, tmp_path, target
):
    line = _make_ae31_text(7).replace(",700,", ",,")
    first = line.replace(" 7, 7", ", 7", 1)
    second = line.replace(" 7, 7", " 7,", 1)
    write_raw_file(
        tmp_path / "raw/station_id=1/a.csv", "\n".join([first, second, second])
    )
    compiled_df = JOBS["ae31_compile_files"](spark, f"{tmp_path}/raw", target)
    assert_rows(
        compiled_df.select("device", "uv370", "b470"),
        [(None, None, 7), (None, 7, None)],
    )
    write_raw_file(tmp_path / "raw/station_id=1/a.csv", first)
    compiled_df = JOBS["ae31_compile_files"](spark, f"{tmp_path}/raw", target)
    assert_rows(compiled_df.select("device", "uv370", "b470"), [(None, None, 7)])


def test_signed_zeros_are_deduplicated_and_stored_as_positive_zero(spark, tmp_path):
    for station_id, values in (1, [-0.0, 0.0]), (2, [-0.0]):
        write_raw_file(
            tmp_path / f"raw/station_id={station_id}/a.csv", _make_ae31_text(*values)
        )
        write_raw_file(
            tmp_path / f"raw/station_id={station_id}/a.parquet",
            {"dtm": [at("10:00:00")] * len(values), "60": values},
        )
    readings_df = JOBS["ae31_compile_files"](
        spark, f"{tmp_path}/raw", f"{tmp_path}/ae31"
    )
    JOBS["fidas_compile_files"](spark, f"{tmp_path}/raw", f"{tmp_path}/fidas")
    minutes_df = read_published(spark, f"{tmp_path}/fidas/compiled")
    assert [str(row.ir880) for row in readings_df.collect()] == ["0.0", "0.0"]
    assert [str(row.cells[0].val) for row in minutes_df.collect()] == ["0.0", "0.0"]
