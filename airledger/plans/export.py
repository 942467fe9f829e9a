"""Export compiled one-minute nephelometer readings in the file layout each station's consumers expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.paths import interval_file_path
from airledger.functions.times import interval_start
from airledger.instruments import aurora
from airledger.plans.staged import compiled, read_staged_members
from airledger.session import resolve_output_folder
from airledger.sinks.files import write_text_files
from airledger.sinks.intervals import report_unusable_intervals, station_intervals
from airledger.sinks.tables import new_version
from airledger.sources.files import read_csv_lines
from airledger.sources.tables import read_table

_FILE_KEY = ["station_id", "file_path"]


def export_intervals(readings: DataFrame, stations: DataFrame, folder: str) -> None:
    """Write one-minute nephelometer readings as one CSV file per station and reporting interval."""
    file_path = interval_file_path(
        aurora.FILE_PREFIX, "csv", "dtm", F.col("interval_minutes")
    )
    with_intervals = readings.transform(station_intervals(stations))
    lines = with_intervals.select(
        file_path.alias("file"), "dtm", aurora.format_minute_line().alias("line")
    )
    write_text_files(lines, folder, ["dtm", "line"], header=aurora.FILE_HEADER)


def list_exported(spark: SparkSession, folder: str, stations: DataFrame) -> DataFrame:
    """Read back the files written by :func:`export_intervals` and return one summary row per file."""
    readings = aurora.minutes(
        aurora.check_minute_lines(read_csv_lines(spark, folder)), *_FILE_KEY
    )
    file_stats = readings.groupBy(*_FILE_KEY).agg(
        F.count("*").alias("n_rows"),
        F.min("dtm").alias("dtm"),
        F.max("dtm").alias("last_dtm"),
    )
    path_pattern = rf"/station_id=-?\d+/([\d/]+)/{aurora.FILE_PREFIX}-(\d+)\.csv\z"
    return file_stats.transform(station_intervals(stations)).select(
        "station_id",
        interval_start("dtm", F.col("interval_minutes")).alias("interval_start"),
        "interval_minutes",
        F.regexp_extract("file_path", path_pattern, 1).alias("folder"),
        F.regexp_extract("file_path", path_pattern, 2).alias("file_key"),
        "n_rows",
        F.col("dtm").alias("first_dtm"),
        "last_dtm",
    )


def interval_file_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export one-minute nephelometer readings as CSV files split by each station's reporting interval."""
    target = resolve_output_folder(spark, target, "export")
    stations = read_table(spark, data_dir, "stations")
    report_unusable_intervals(stations, target)
    with new_version(spark, f"{target}/files") as folder:
        export_intervals(
            compiled(read_staged_members(spark, data_dir), "aurora"), stations, folder
        )
    return list_exported(spark, folder, stations)


JOBS = (interval_file_export,)
