"""Tests for partition files written directly by Spark tasks."""

from pathlib import Path

from airledger.sinks.editions import TableSnapshot
from airledger.sinks.tables import read_published
from tests.compare import assert_rows


def test_snapshot_partitions_match_spark_layout_and_contain_only_parquet(
    spark, tmp_path, target
):
    rows = [
        (site, number)
        for number, site in enumerate(
            ["a", "a", "a%20b", "x/y=z:*", "two words", "..", None]
        )
    ]
    df = spark.createDataFrame(rows, "site string, number int")
    TableSnapshot.open(spark, target, None).replace(set(), df, ["site"], ["number"])
    assert_rows(read_published(spark, target), rows)
    df.write.partitionBy("site").parquet(f"{tmp_path}/by_spark")
    version_dir = Path(target, "written=v000001")
    assert {path.name for path in version_dir.iterdir()} == {
        path.name for path in tmp_path.glob("by_spark/site=*")
    }
    assert {file.suffix for file in version_dir.glob("*/*")} == {".parquet"}
