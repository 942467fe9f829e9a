"""Validate Parquet schemas against a known-good file to catch schema drift before it breaks a compile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.sources.footers import read_parquet_columns
from airledger.sources.tables import read_table


def diff_schemas(files: DataFrame) -> DataFrame:
    """Replace the (name, type) arrays ``stored_columns`` and ``expected_columns`` with one row per difference.

    Column order is ignored, and duplicate names use the last entry. A file with null stored columns is ``unreadable``.
    """

    def index_by_name(array_column: str) -> Column:
        named_columns = F.filter(
            array_column, lambda column: column["column_name"].isNotNull()
        )
        return F.map_from_arrays(named_columns["column_name"], named_columns)

    column_pairs = F.map_zip_with(
        index_by_name("expected_columns"),
        index_by_name("stored_columns"),
        lambda _, expected, found: F.struct(
            expected.alias("expected"), found.alias("found")
        ),
    )
    passthrough_columns = files.drop("stored_columns", "expected_columns").columns
    return (
        files.select(
            *passthrough_columns,
            F.isnull("stored_columns").alias("_fails"),
            F.explode_outer(column_pairs).alias("_name", "_both"),
        )
        .selectExpr(
            *passthrough_columns,
            "coalesce(_name, '') as column_name",
            """case when _fails then 'unreadable'
                    when _both.found <=> _both.expected then null
                    when _both.found is null then 'missing'
                    when _both.expected is null then 'added'
                    else 'type' end as difference""",
            "_both.expected.column_type as expected_type",
            "_both.found.column_type as found_type",
        )
        .filter("difference is not null")
    )


def parquet_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the column names and types of every listed archive file against a baseline file.

    The baseline per station and instrument is the first readable ``known_good`` file, or else the first readable file.
    """
    archive_files = read_table(spark, data_dir, "archive_files")
    group_keys = ["station_id", "instrument"]
    baseline = F.struct(
        F.col("file_id").alias("baseline_id"),
        F.col("stored_columns").alias("expected_columns"),
    )
    baselines = (
        archive_files.filter("stored_columns is not null")
        .groupBy(*group_keys)
        .agg(
            F.min_by(baseline, F.expr("struct(known_good is not true, file_id)")).alias(
                "baseline"
            )
        )
        .select(*group_keys, "baseline.*")
    )
    return diff_schemas(archive_files.join(baselines, group_keys, "left")).select(
        "file_id",
        "column_name",
        *group_keys,
        "file_path",
        "baseline_id",
        "difference",
        "expected_type",
        "found_type",
    )


def parquet_schema_check_files(
    spark: SparkSession, data_dir: str, *, known_good: str
) -> DataFrame:
    """Compare the schemas of the Parquet files under ``data_dir`` against a known-good file.

    Only footers are read. Types are reported using Spark type names.
    """
    baseline = (
        read_parquet_columns(spark, known_good)
        .select(F.to_json("stored_columns").alias("columns"))
        .first()
    )
    if not baseline or not baseline.columns:
        raise ValueError(f"{known_good} is no readable Parquet file.")
    file_schemas = read_parquet_columns(spark, data_dir)
    expected = F.from_json(
        F.lit(baseline.columns), file_schemas.schema["stored_columns"].dataType
    )
    return diff_schemas(file_schemas.withColumn("expected_columns", expected))


JOBS = (parquet_schema_check, parquet_schema_check_files)
