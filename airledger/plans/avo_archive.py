"""Jobs that compile and catalogue the AVO outdoor sensor's Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.paths import encode_file_name
from airledger.functions.times import month_key
from airledger.instruments import avo
from airledger.operators.columns import fingerprint
from airledger.plans.intake import SourceFormat, sync_from_listing
from airledger.session import cached, resolve_output_folder, run_concurrently
from airledger.sinks.editions import TableSnapshot
from airledger.sinks.tables import (
    publish_by_month,
    publish_validation_errors,
    read_published,
)
from airledger.sources.files import PARQUET, read_avo_files
from airledger.sources.station_files import FolderListing, list_folder
from airledger.sources.tables import read_table

_SERIES_KEY = ["site_key", "granularity"]


def with_row_metadata(archive: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the parsed file name fields, the row's ``time`` and a ``listed`` flag for sites found in ``stations``."""
    sites = (
        stations.filter("avo_site is not null")
        .selectExpr("avo_site as site", "true as listed")
        .distinct()
    )
    return (
        avo.with_file_name_parts(archive)
        .join(sites, "site", "left")
        .withColumns(
            {"listed": F.isnotnull("listed"), "time": avo.archived_timestamp()}
        )
    )


def read_rows_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``avo_archive`` table and apply :func:`with_row_metadata`."""
    return with_row_metadata(
        read_table(spark, data_dir, "avo_archive"),
        read_table(spark, data_dir, "stations"),
    )


def filter_valid_rows(described: DataFrame, *extra_cols: str) -> DataFrame:
    """Return measurements with a listed site and a non-null timestamp, including duplicates."""
    return described.filter("listed and time is not null").select(
        *extra_cols,
        "site",
        "granularity",
        F.col("time").alias("dtm"),
        *avo.measure_columns(),
    )


def filter_hourly_rows(
    archive: DataFrame, stations: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return hourly rows that pass :func:`filter_valid_rows`. A coarse path filter is pushed down to the scan."""
    candidates = archive.filter(F.col("file_path").contains("_avo_hourly-"))
    return filter_valid_rows(
        with_row_metadata(candidates, stations).filter("granularity = 'hourly'"),
        *extra_cols,
    )


def compiled(described: DataFrame) -> DataFrame:
    """Return deduplicated measurements. Rounding to 32-bit floats makes duplicates match across schema versions."""
    return filter_valid_rows(described).distinct()


def skipped(described: DataFrame) -> DataFrame:
    """Count the rows excluded from the compiled table, by file and reason."""
    readable = F.col("readable") if "readable" in described.columns else F.lit(True)
    reason = (
        F.when(~readable, "unreadable_file")
        .when(F.isnull("site"), "bad_file_name")
        .when(~F.col("listed"), "site_not_listed")
        .when(F.isnull("time"), "no_time")
    )
    skipped_df = described.select("file_path", reason.alias("reason")).filter(
        "reason is not null"
    )
    return skipped_df.groupBy("file_path", "reason").agg(F.count("*").alias("n_rows"))


def store_compiled(
    described: DataFrame, target: str, incremental: bool = False, distinct: bool = True
) -> DataFrame:
    """Write and return the ``target/compiled`` table, recording skipped row counts in ``target/skipped``."""
    period = F.expr("if(granularity = 'instant', 'month', 'year')")
    with cached(described):
        valid_df = (
            compiled(described) if distinct else filter_valid_rows(described)
        ).withColumn("site_key", encode_file_name("site"))
        loaded_files = described.select("file_path") if incremental else None
        published, _ = run_concurrently(
            described.sparkSession,
            lambda: publish_by_month(
                valid_df,
                f"{target}/compiled",
                _SERIES_KEY,
                incremental=incremental,
                period=period,
            ),
            lambda: publish_validation_errors(
                skipped(described), f"{target}/skipped", loaded_files
            ),
        )
    return published.drop("site_key")


def follow_files(
    listing: FolderListing,
    stations: DataFrame,
    target: str,
    incremental: bool = True,
    distinct: bool = True,
) -> TableSnapshot:
    """Sync ``target/compiled`` with the listed sensor files. A change to the set of sites triggers a full reload."""
    spark = listing.spark

    def read_files(files: DataFrame) -> DataFrame:
        described = with_row_metadata(read_avo_files(spark, files), stations)
        required_cols = [
            "readable",
            "site",
            "granularity",
            "listed",
            "time",
            *avo.MEASURES.values(),
        ]
        partition_cols = [
            encode_file_name("site").alias("site_key"),
            month_key("time", avo.storage_period()).alias("month"),
        ]
        return described.select(
            F.col("path").alias("file_path"), *required_cols, *partition_cols
        )

    def build_rows(described: DataFrame) -> DataFrame:
        # Column order matters: stored rows are identified by a hash of their columns in this order.
        valid_df = filter_valid_rows(described, "file_path", "site_key", "month")
        return valid_df.select(
            "file_path",
            "site",
            "granularity",
            "dtm",
            *avo.MEASURES,
            "site_key",
            "month",
        )

    sites_fingerprint = fingerprint(stations.select("avo_site"))
    source_format = SourceFormat(
        PARQUET,
        read_files,
        build_rows,
        {"skipped": skipped},
        sites_fingerprint,
        [*_SERIES_KEY, "month"],
    )
    return sync_from_listing(listing, source_format, target, incremental, distinct)


def avo_compile_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    incremental: bool = True,
    distinct: bool = True,
    since: str | None = None,
    *,
    folder: str,
) -> DataFrame:
    """Compile sensor files found recursively under ``folder`` for the sites in the ``stations`` table.

    Folders whose date range ends before ``since`` are assumed unchanged and are not listed.
    """
    target = resolve_output_folder(spark, target, "avo")
    stations = read_table(spark, data_dir, "stations")
    snapshot = follow_files(
        list_folder(spark, folder, since), stations, target, incremental, distinct
    )
    return read_published(spark, snapshot.path).drop("site_key", "month")


def avo_compile(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    incremental: bool = False,
    distinct: bool = True,
) -> DataFrame:
    """Compile the raw sensor rows into one clean dataset per listed site and granularity."""
    return store_compiled(
        read_rows_with_metadata(spark, data_dir),
        resolve_output_folder(spark, target, "avo"),
        incremental,
        distinct,
    )


def avo_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sensor file's parsed name fields, schema version (``vintage``), row counts and time range."""
    schema_version = """case when count(ts_time) > 0 then 'timestamp'
                      when count(dtm) > 0 then 'text_and_dtm'
                      else 'text' end"""
    return (
        read_rows_with_metadata(spark, data_dir)
        .groupBy("file_path", "site", "granularity", "file_key", "listed")
        .agg(
            F.expr(schema_version).alias("vintage"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("time")).alias("n_without_time"),
            F.min("time").alias("first_dtm"),
            F.max("time").alias("last_dtm"),
        )
    )


JOBS = (avo_compile_files, avo_compile, avo_file_catalog)
