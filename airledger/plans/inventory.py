"""Raw file inventory: per-folder statistics and each file's contribution to a compiled dataset."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.plans import ae31
from airledger.session import resolve_output_folder
from airledger.sinks.tables import read_published
from airledger.sources.station_files import list_folder, list_station_files

_FILE_KEY = ["station_id", "file_path"]


def daily_inventory_files(
    spark: SparkSession,
    data_dir: str,
    station_id: int | None = None,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Count the files and bytes under ``data_dir`` per station, folder date and extension, including empty files.

    ``station_id`` and the inclusive ``since`` and ``until`` dates (``yyyy-mm-dd``) prune the folders that are listed.
    """
    predicate = F.lit(True)
    if station_id is not None:
        predicate &= F.col("station_id") == station_id
    if since:
        predicate &= F.col("folder_date") >= date.fromisoformat(since)
    if until:
        predicate &= F.col("folder_date") <= date.fromisoformat(until)
    extension = F.lower(F.regexp_extract("path", r"\.([A-Za-z0-9]+)\z", 1)).alias(
        "extension"
    )
    return (
        list_station_files(spark, data_dir, predicate)
        .groupBy("station_id", "folder_date", extension)
        .agg(
            F.count("*").alias("n_files"),
            F.expr("count_if(length = 0) as n_empty"),
            F.sum("length").alias("n_bytes"),
        )
    )


def count_file_contributions(lineage: DataFrame) -> DataFrame:
    """Count each source file's compiled rows: total, distinct and exclusive to that file.

    A file with ``n_only_here`` 0 can be removed without data loss, but removing several such files may lose rows.
    """
    occurrences = lineage.groupBy(*_FILE_KEY, "row_id").count()
    row_counts = occurrences.groupBy(_FILE_KEY).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_distinct")
    )
    exclusive_counts = (
        occurrences.groupBy("station_id", "row_id")
        .agg(F.count("*").alias("n_files"), F.min("file_path").alias("file_path"))
        .filter("n_files = 1")
        .groupBy(_FILE_KEY)
        .agg(F.count("*").alias("n_only_here"))
    )
    return row_counts.join(exclusive_counts, _FILE_KEY, "left").fillna(
        0, ["n_only_here"]
    )


def ae31_contribution_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    station_id: int | None = None,
) -> DataFrame:
    """Sync the compiled table with the aethalometer files under ``data_dir`` and report each file's contribution."""
    target = resolve_output_folder(spark, target, "ae31")
    ae31.sync_compiled_table(
        list_folder(spark, data_dir), target, station_id=station_id
    )
    return count_file_contributions(read_published(spark, f"{target}/holders"))


JOBS = (daily_inventory_files, ae31_contribution_files)
