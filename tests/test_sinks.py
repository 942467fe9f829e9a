"""Tests that sinks are idempotent and lose no data when a write is interrupted."""

import zipfile
from math import nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airledger.sinks import tables
from airledger.sinks.files import merge_parquet_files, replacing, write_text_files
from airledger.sinks.tables import (
    append_new,
    new_version,
    publish,
    read_published,
    read_table_or_empty,
)
from tests.builders import snapshot
from tests.compare import assert_rows, sorted_rows

SCHEMA = "part string, n int, val double"


@pytest.mark.parametrize("pruning_limit", [2000, 1])
def test_append_skips_existing_rows(spark, target, monkeypatch, pruning_limit):
    monkeypatch.setattr(tables, "MAX_PRUNED_PARTITIONS", pruning_limit)
    rows = [
        ("a", 1, nan),
        ("a", 1, None),
        ("b/c=%20 d", None, 0.0),
        ("007", 2, 1.0),
        (None, 3, 1.0),
    ]
    for batch in (rows[:3] * 2, rows[:4], rows, rows):
        before = snapshot(target)
        append_new(
            spark.createDataFrame(batch, SCHEMA).distinct(), target, ["part"], ["n"]
        )
        assert before.items() <= snapshot(target).items()
    assert_rows(read_table_or_empty(spark, target, SCHEMA), rows)


def test_append_reads_only_affected_partitions(spark, target):
    append_new(spark.createDataFrame([("a", 1, 1.0)], SCHEMA), target, ["part"], ["n"])
    Path(target, "part=b").mkdir()
    Path(target, "part=b", "unreadable.parquet").write_text(
        "made up for the test, and no Parquet"
    )
    append_new(spark.createDataFrame([("a", 2, 1.0)], SCHEMA), target, ["part"], ["n"])
    assert spark.read.parquet(f"{target}/part=a").count() == 2


def test_append_does_not_commit_orphaned_task_output(spark, target, tmp_path):
    df = spark.createDataFrame([("a", 1, 1.0)], SCHEMA)
    df.coalesce(1).write.partitionBy("part").parquet(
        f"{target}/_temporary/0/task_202401050000_0001_m_000000"
    )
    append_new(df, target, ["part"], ["n"])
    assert sorted_rows(read_table_or_empty(spark, target, SCHEMA)) == [("a", 1, 1.0)]


def test_publish_replaces_table_atomically(spark, target):
    with pytest.raises(FileNotFoundError):
        read_published(spark, target)
    publish(spark.range(3), target)
    with pytest.raises(InterruptedError), new_version(spark, target) as version_dir:
        spark.range(9).write.mode("append").parquet(version_dir)
        raise InterruptedError
    assert read_published(spark, target).count() == 3
    assert (
        sorted_rows(publish(spark.range(5, 6), target))
        == sorted_rows(read_published(spark, target))
        == [(5,)]
    )


def test_large_text_files_are_sorted_and_zipped_with_single_header(spark, tmp_path):
    lines = spark.range(60_000).selectExpr(
        "id", "format_string('a/%d.csv', id % 2) as file", "'é' || id as line"
    )
    write_text_files(
        lines.orderBy(F.rand(1)),
        str(tmp_path / "archive"),
        ["id"],
        "head",
        str(tmp_path / "staging"),
    )
    for n in range(2):
        expected = "".join(
            ["head\n", *(f"é{i}\n" for i in range(n, 60_000, 2))]
        ).encode()
        assert (tmp_path / f"archive/a/{n}.csv").read_bytes() == expected
        with zipfile.ZipFile(tmp_path / f"staging/a/{n}.zip") as staged_zip:
            assert (
                staged_zip.namelist() == [f"{n}.csv"]
                and staged_zip.read(f"{n}.csv") == expected
            )


def test_rejects_path_traversal_in_file_names(spark, target):
    with pytest.raises(PySparkException, match="no plain relative path"):
        write_text_files(
            spark.sql("select '../outside' as file, 'x' as line"), target, []
        )


def test_interrupted_write_preserves_existing_file(tmp_path):
    (tmp_path / "file").write_text("old")
    with pytest.raises(InterruptedError), replacing(
        f"file:{tmp_path}", "file"
    ) as output:
        output.write(b"new")
        raise InterruptedError
    assert (tmp_path / "file").read_text() == "old" and list(tmp_path.iterdir()) == [
        tmp_path / "file"
    ]


def test_merge_rewrites_and_stages_only_files_with_new_rows(spark, tmp_path):
    archive = str(tmp_path / "archive")
    staging = str(tmp_path / "staging")
    schema = "file string, n int, val double"
    existing_rows = [
        ("same.parquet", 1, nan),
        ("same.parquet", 2, None),
        ("grows.parquet", 5, 1.0),
        ("idle.parquet", 1, 1.0),
    ]
    merge_parquet_files(spark.createDataFrame(existing_rows, schema), archive, ["n"])
    before = snapshot(archive)

    incoming_df = spark.createDataFrame(
        [*existing_rows[:2], ("grows.parquet", 4, 2.0), ("new.parquet", 1, 1.0)], schema
    )
    merge_parquet_files(incoming_df, archive, ["n"], staging)
    after = snapshot(archive)
    assert (
        dict(after.items() - before.items()).keys()
        == snapshot(staging).keys()
        == {"grows.parquet", "new.parquet"}
    )
    assert pq.read_table(f"{staging}/grows.parquet").to_pydict() == {
        "n": [4, 5],
        "val": [2.0, 1.0],
    }
    merge_parquet_files(incoming_df, archive, ["n"], staging)
    assert snapshot(archive) == after
