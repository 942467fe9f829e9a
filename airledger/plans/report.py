"""Hourly report joining black carbon from the aethalometer with particulate matter from the outdoor sensor."""

from __future__ import annotations

import posixpath
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import folders
from airledger.functions.numbers import finite_median
from airledger.functions.paths import encode_file_name
from airledger.functions.times import month_key, right_closed_hour
from airledger.instruments.ae31 import CHANNELS, channel_medians
from airledger.instruments.avo import DUST
from airledger.operators.columns import full_outer_join
from airledger.plans import ae31, avo_archive
from airledger.session import configure, resolve_output_folder, run_concurrently
from airledger.sinks.editions import TableSnapshot, partition_of
from airledger.sinks.tables import (
    get_current_version,
    empty,
    find_current_version,
    publish,
    read_table_metadata,
    read_published,
)
from airledger.sources.station_files import list_folder
from airledger.sources.tables import read_table

KEY = ("station_id", "dtm")
VARIABLES = (*CHANNELS, *DUST)
SCHEMA = "station_id bigint, dtm timestamp, " + ", ".join(
    f"{name} double" for name in VARIABLES
)

_PARTITION_COLUMNS = ("station_id", "month")


def build_report(
    readings: DataFrame, sensor_rows: DataFrame, stations: DataFrame
) -> DataFrame:
    """Join compiled aethalometer readings and sensor rows on station and hour, in micrograms per cubic metre.

    Both sides are aggregated to medians first, so revisions and duplicate readings cannot fan out the join.
    """
    black_carbon = readings.groupBy(
        "station_id", right_closed_hour("dtm").alias("dtm")
    ).agg(*channel_medians())
    dust = (
        sensor_rows.filter("granularity = 'hourly'")
        .groupBy("site", "dtm")
        .agg(*(finite_median(name).alias(name) for name in DUST))
        .join(stations.selectExpr("station_id", "avo_site as site"), "site")
        .drop("site")
    )
    return full_outer_join([black_carbon, dust], KEY)


def read_or_build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly report for downstream analysis jobs.

    If ``data_dir`` is the target of a report job, read the published report without parsing the sources again.
    Otherwise, return a lazy plan over the archives without writing anything.
    """
    if not folders.exists(
        spark, f"{data_dir}/ae31_lines.parquet"
    ) and find_current_version(spark, f"{data_dir}/report"):
        configure(spark)
        return read_published(spark, f"{data_dir}/report")
    stations = read_table(spark, data_dir, "stations")
    sensor_rows = avo_archive.filter_hourly_rows(
        read_table(spark, data_dir, "avo_archive"), stations
    ).distinct()
    return build_report(
        ae31.compile_channels(ae31.read_checked_lines(spark, data_dir)),
        sensor_rows,
        stations,
    )


def hourly_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compile and store both sources from the raw archives, then publish the report."""
    stations, target = read_table(spark, data_dir, "stations"), resolve_output_folder(
        spark, target, "report"
    )
    readings, sensor_rows = run_concurrently(
        spark,
        lambda: ae31.store_compiled(
            ae31.read_checked_lines(spark, data_dir), f"{target}/ae31"
        ),
        lambda: avo_archive.store_compiled(
            avo_archive.read_rows_with_metadata(spark, data_dir), f"{target}/avo"
        ),
    )
    return publish(
        build_report(readings, sensor_rows, stations),
        f"{target}/report",
        ["station_id"],
        ["dtm"],
    )


def hourly_report_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    distinct: bool = True,
    incremental: bool = True,
    since: str | None = None,
    *,
    folder: str,
) -> DataFrame:
    """Build the report from the aethalometer CSV (plain or zipped) and sensor Parquet files under ``folder``.

    Stored tables are synced with the files, including corrections and deletions. An ``incremental`` run reads only new
    or modified files, and rebuilds only the station-month partitions affected by those or by deleted files. If nothing
    has changed, nothing is written. ``distinct`` deduplicates aethalometer rows. Dated folders whose period ends before
    the ``since`` date are assumed to be unchanged and are not listed.
    """
    stations, target = read_table(spark, data_dir, "stations"), resolve_output_folder(
        spark, target, "report"
    )
    listing = list_folder(spark, folder, since)
    ae31_snapshot, avo_snapshot = run_concurrently(
        spark,
        lambda: ae31.sync_compiled_table(
            listing, f"{target}/ae31", incremental=incremental, distinct=distinct
        ),
        lambda: avo_archive.follow_files(
            listing, stations, f"{target}/avo", incremental
        ),
    )
    _rebuild_stale_months(ae31_snapshot, avo_snapshot, stations, f"{target}/report")
    return read_published(spark, f"{target}/report")


def _rebuild_stale_months(
    ae31_snapshot: TableSnapshot,
    avo_snapshot: TableSnapshot,
    stations: DataFrame,
    path: str,
) -> None:
    """Rebuild the station-month partitions whose compiled source folders differ from those in the report metadata."""
    spark = stations.sparkSession
    stations_by_site = defaultdict(list)
    for station, site in stations.select(
        F.col("station_id").cast("string"), encode_file_name("avo_site")
    ).collect():
        stations_by_site[site].append(station)
    avo_partitions = {
        (station, month): (site, granularity, month)
        for site, granularity, month in avo_snapshot.partitions
        if granularity == "hourly"
        for station in stations_by_site[site]
    }
    sources = {
        (*report_key, folder) for report_key, folder in ae31_snapshot.partitions.items()
    }
    sources |= {
        (*report_key, avo_snapshot.partitions[avo_key])
        for report_key, avo_key in avo_partitions.items()
    }
    metadata = read_table_metadata(spark, path)
    stale_keys = {
        source[:2]
        for source in sources.symmetric_difference(
            map(tuple, metadata.get("sources", ()))
        )
    }
    if metadata and not stale_keys:
        return
    report_df = build_report(
        ae31_snapshot.read(stale_keys),
        avo_snapshot.read(map(avo_partitions.get, stale_keys)),
        stations,
    )
    # Keep only stale partitions: a site may serve another station whose month is current and would be incomplete here.
    stale_df = spark.createDataFrame(
        pa.table({"unit": pa.array(stale_keys, pa.list_(pa.string()))})
    )
    rebuilt_df = report_df.withColumn("month", month_key("dtm")).join(
        stale_df, partition_of(_PARTITION_COLUMNS) == stale_df["unit"], "left_semi"
    )
    report_snapshot = TableSnapshot.open(
        spark,
        path,
        posixpath.basename(get_current_version(spark, path)) if metadata else None,
    )
    report_snapshot.replace(
        stale_keys,
        rebuilt_df,
        _PARTITION_COLUMNS,
        ["dtm"],
        hidden=["month"],
        note={"sources": sorted(sources)},
    )


def report_recompile(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    distinct: bool = True,
    *,
    folder: str,
) -> DataFrame:
    """Rebuild the report after file corrections or deletions, and compare each previous row with the new version."""
    target = resolve_output_folder(spark, target, "report")
    path = f"{target}/report"
    previous_df = (
        read_published(spark, path)
        if find_current_version(spark, path)
        else empty(spark, SCHEMA)
    )
    current_df = hourly_report_files(
        spark, data_dir, target, distinct, folder=folder
    ).withColumn("stays", F.lit(True))
    return (
        previous_df.selectExpr(*KEY, "ir880 as ir880_before", "pm25 as pm25_before")
        .join(current_df, list(KEY), "left")
        .selectExpr(
            *KEY,
            "stays is null as withdrawn",
            "ir880_before",
            "pm25_before",
            *VARIABLES,
        )
    )


def summarise_periods(report_df: DataFrame) -> DataFrame:
    """Compute each station's time range, row counts, instrument overlap and maxima from a report."""
    row_maxima = report_df.select(
        *KEY,
        F.greatest(*CHANNELS).alias("black_carbon"),
        F.greatest(*DUST).alias("dust"),
    )
    return row_maxima.groupBy("station_id").agg(
        F.min("dtm").alias("first_dtm"),
        F.max("dtm").alias("last_dtm"),
        F.count("*").alias("n_rows"),
        F.count("black_carbon").alias("n_black_carbon"),
        F.count("dust").alias("n_dust"),
        F.expr("count(black_carbon, dust) as n_both"),
        F.max("black_carbon").alias("max_black_carbon"),
        F.max("dust").alias("max_dust"),
    )


def report_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly report and return each station's time range, row counts, instrument overlap and maxima."""
    return summarise_periods(read_or_build_report(spark, data_dir))


JOBS = (hourly_report, hourly_report_files, report_recompile, report_period)
