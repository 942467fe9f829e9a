"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airledger import folders
from airledger.operators.columns import spread, with_non_null_keys
from airledger.session import configure

_FEED_BASE_SCHEMA = "station_id bigint, seq bigint, received_at timestamp"

# Reference tables can also be supplied as a JSON array of objects in ``<name>.json``, which is easier to edit.
REFERENCE_TABLES = ("stations", "fidas_fields")
SCHEMAS = {
    "stations": """station_id bigint, station_name string, instruments array<string>, avo_site string,
        reporting_minutes int, utc_offset_minutes int, staging_root string, remote_root string""",
    "fidas_fields": "code_from int, code_to int, field_label string, field_unit string",
    "fidas_datagrams": f"{_FEED_BASE_SCHEMA}, payload string",
    "serial_lines": f"{_FEED_BASE_SCHEMA}, instrument string, line_text string",
    "ozone_replies": f"{_FEED_BASE_SCHEMA}, cmd string, reply string",
    "avo_pulls": f"{_FEED_BASE_SCHEMA}, body string",
    "log_lines": f"{_FEED_BASE_SCHEMA}, line_text string, to_logfile boolean",
    "ae31_lines": "station_id bigint, file_path string, line_no int, line_text string",
    "fidas_archive": """station_id bigint, file_path string, dtm timestamp,
        cells array<struct<code: string, val: double>>""",
    "avo_archive": """file_path string, ts_text string, ts_time timestamp, dtm timestamp,
        co2 double, pm1 double, pr double, hm double, tp double, pm25_aqius double, pm25_aqicn double,
        pm25_conc double, pm10_aqius double, pm10_aqicn double, pm10_conc double""",
    "archive_files": """file_id bigint, station_id bigint, instrument string, file_path string, known_good boolean,
        stored_columns array<struct<column_name: string, column_type: string>>""",
    "staged_files": "station_id bigint, file_path string, size_bytes bigint, staged_at timestamp, zip_bytes binary",
    "remote_files": "remote_path string, size_bytes bigint, listed_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    configure(spark)
    reader = spark.read.schema(SCHEMAS[name])
    if name in REFERENCE_TABLES and folders.exists(spark, f"{data_dir}/{name}.json"):
        table = reader.json(f"{data_dir}/{name}.json", multiLine=True, mode="FAILFAST")
    else:
        table = reader.parquet(f"{data_dir}/{name}.parquet")
    return with_non_null_keys(
        table, [key for key in ("station_id", "seq") if key in table.columns]
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table that is expensive to parse, distributing it across all cores even if it is small."""
    return spread(read_table(spark, data_dir, name))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    # The file stream source requires a folder or a glob. Using a glob also supports single-file tables.
    return read_parquet_stream(
        spark, f"{data_dir}/{{{name}.parquet}}", SCHEMAS[name], files_per_batch
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files at ``path``, regardless of modification time."""
    configure(spark)
    # By default Spark ignores files more than a week older than the newest one, which could drop copied files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "1000000d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
