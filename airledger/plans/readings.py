"""Combine the archives of all five instruments into one long-format table in UTC, and derive summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.numbers import is_finite
from airledger.functions.times import (
    MINUTES_PER_DAY,
    right_closed_hour,
    shift_to_utc,
    slot_number,
)
from airledger.instruments import ae31, aurora, avo, fidas
from airledger.operators.columns import melt, union_by_name
from airledger.operators.intervals import fill_days
from airledger.plans import avo_archive, fidas_archive, staged
from airledger.plans.ae31 import read_checked_lines, compile_channels
from airledger.session import cut_lineage, resolve_output_folder
from airledger.sinks.tables import find_current_version, publish, read_published
from airledger.sources.tables import read_table
from airledger.sources.zips import is_instrument_member

COLUMNS = ("station_id", "instrument", "variable", "dtm", "val")
# Measured variables per instrument; None selects all particle counter codes.
INSTRUMENT_VARIABLES = {
    "ae31": ae31.CHANNELS,
    "aurora": aurora.SCATTERING,
    "ozone": ("o3",),
    "fidas": None,
    "avo": avo.DUST,
}
SAMPLING_MINUTES = {
    "ae31": ae31.SAMPLING_MINUTES,
    "aurora": 1,
    "ozone": 1,
    "fidas": 1,
    "avo": 60,
}
# Output column -> (instrument, variable, SQL expression that converts the value to its standard unit).
PRIMARY_VARIABLES = {
    "black_carbon": ("ae31", "ir880", f"val / {ae31.NANOGRAMS_PER_MICROGRAM}"),
    "scattering": ("aurora", "ssp2", "val"),
    "ozone": ("ozone", "o3", "val"),
    "pm25_reference": (
        "fidas",
        fidas.MAIN_FIELDS["pm25"],
        f"val * {fidas.MICROGRAMS_PER_MILLIGRAM}",
    ),
    "pm25_sensor": ("avo", "pm25", "val"),
}

_LINEAGE_COLUMNS = ["station_id", "dtm", "file_path"]


def read_observations(
    spark: SparkSession,
    data_dir: str,
    variables: Mapping[str, Sequence[str] | None] = INSTRUMENT_VARIABLES,
) -> DataFrame:
    """Read the finite values of ``variables`` with UTC timestamps and their ``file_path``, keeping duplicates."""
    stations = read_table(spark, data_dir, "stations")
    member_filter = is_instrument_member("aurora") | is_instrument_member("ozone")
    members = cut_lineage(
        staged.read_staged_members(spark, data_dir).filter(member_filter)
    )

    def convert_to_utc(df: DataFrame) -> DataFrame:
        with_offsets = df.join(
            stations.select("station_id", "utc_offset_minutes"), "station_id", "left"
        )
        return with_offsets.withColumn("dtm", shift_to_utc("dtm", "utc_offset_minutes"))

    sensor_rows = avo_archive.filter_hourly_rows(
        read_table(spark, data_dir, "avo_archive"), stations, "file_path"
    )
    wide_dfs = {
        "ae31": convert_to_utc(
            ae31.readings(
                read_checked_lines(spark, data_dir), "station_id", "file_path"
            )
        ),
        "aurora": convert_to_utc(
            staged.parse_valid_rows(members, "aurora", "file_path")
        ),
        "ozone": convert_to_utc(staged.parse_valid_rows(members, "ozone", "file_path")),
        "avo": sensor_rows.join(stations, F.col("site") == F.col("avo_site")),
    }
    long_dfs = {
        instrument: melt(df, _LINEAGE_COLUMNS, variables[instrument])
        for instrument, df in wide_dfs.items()
    }
    long_dfs["fidas"] = _extract_particle_values(
        fidas_archive.read_archive_rows(spark, data_dir), variables["fidas"]
    )
    tagged_dfs = [
        df.withColumn("instrument", F.lit(instrument))
        for instrument, df in long_dfs.items()
    ]
    return (
        union_by_name(tagged_dfs).filter(is_finite("val")).select(*COLUMNS, "file_path")
    )


def _extract_particle_values(
    archive: DataFrame, codes: Sequence[str] | None
) -> DataFrame:
    if codes is not None:
        archive = archive.withColumn(
            "cells", F.filter("cells", lambda cell: cell["code"].isin(*codes))
        )
    return fidas_archive.explode_cells(
        fidas_archive.filter_valid_rows(archive, "file_path")
    ).withColumnRenamed("code", "variable")


def readings_long(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish deduplicated measurements, each with a source file and an ingestion timestamp.

    The table is partitioned by station and instrument. Its files are sorted by time, so a filter
    on ``obs_date`` skips the row groups of other dates. Each run does a full refresh to pick up
    corrected files; unchanged measurements keep their original ``ingest_ts``.
    """
    path = f"{resolve_output_folder(spark, target, 'readings')}/readings"
    readings_df = (
        read_observations(spark, data_dir)
        .groupBy(*COLUMNS)
        .agg(F.min("file_path").alias("src_file"))
        .withColumns({"obs_date": F.to_date("dtm"), "ingest_ts": F.current_timestamp()})
    )
    if find_current_version(spark, path):
        existing_df = read_published(spark, path).selectExpr(
            *COLUMNS, "ingest_ts as known_since"
        )
        readings_df = readings_df.join(existing_df, list(COLUMNS), "left").withColumn(
            "ingest_ts", F.coalesce("known_since", "ingest_ts")
        )
    return publish(
        readings_df.drop("known_since"), path, ["station_id", "instrument"], ["dtm"]
    ).select(*COLUMNS)


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each variable and its lag behind the station's most recent reading."""
    latest_station_dtm = F.max("dtm").over(Window.partitionBy("station_id"))
    return (
        read_observations(spark, data_dir)
        .groupBy("station_id", "instrument", "variable")
        .agg(F.max(F.struct("dtm", "val")).alias("newest"))
        .select("station_id", "instrument", "variable", "newest.*")
        .withColumn(
            "behind_seconds", F.timestamp_diff("SECOND", "dtm", latest_station_dtm)
        )
    )


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fraction of sampling slots with data per station and instrument, including empty days."""
    series_keys = ["station_id", "instrument"]
    slot_minutes = F.create_map(
        *(F.lit(item) for pair in SAMPLING_MINUTES.items() for item in pair)
    )[F.col("instrument")]
    daily_counts = (
        read_observations(spark, data_dir)
        .groupBy(*series_keys, F.to_date("dtm").alias("obs_date"))
        .agg(
            F.count_distinct(slot_number("dtm", slot_minutes))
            .cast("int")
            .alias("filled_slots")
        )
    )
    return (
        fill_days(daily_counts, series_keys, "obs_date")
        .select(
            *series_keys,
            "obs_date",
            (MINUTES_PER_DAY / slot_minutes).cast("int").alias("expected_slots"),
            F.coalesce("filled_slots", F.lit(0)).alias("filled_slots"),
        )
        .withColumn("coverage", F.col("filled_slots") / F.col("expected_slots"))
    )


def all_instruments_hourly(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish hourly medians of each instrument's primary variable as a wide table."""
    variables = {
        instrument: (variable,)
        for instrument, variable, _ in PRIMARY_VARIABLES.values()
    }
    # Outdoor sensor timestamps mark the start of the hour; the other instruments' mark the end of the sample.
    hour_start = F.when(
        F.col("instrument") == "avo", F.date_trunc("hour", "dtm")
    ).otherwise(right_closed_hour("dtm"))
    medians = (
        F.expr(f"median(if(instrument = '{instrument}', {value_expr}, null)) as {name}")
        for name, (instrument, _, value_expr) in PRIMARY_VARIABLES.items()
    )
    readings_df = (
        read_observations(spark, data_dir, variables).select(*COLUMNS).distinct()
    )
    hourly_df = readings_df.groupBy("station_id", hour_start.alias("hour_start")).agg(
        *medians
    )
    return publish(
        hourly_df,
        f"{resolve_output_folder(spark, target, 'readings')}/hourly",
        ["station_id"],
        ["hour_start"],
    )


def instrument_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's daily clock offset from the station computer, in seconds (positive if ahead)."""
    sources = {
        "ae31": compile_channels(read_checked_lines(spark, data_dir)).withColumnRenamed(
            "dtm_ae31", "dtm_instrument"
        ),
        "ozone": staged.compiled(staged.read_staged_members(spark, data_dir), "ozone"),
    }
    offset_expr = "unix_seconds(dtm_instrument) - unix_seconds(dtm) as ahead"
    offset_dfs = [
        df.selectExpr("station_id", f"'{name}' as instrument", "dtm", offset_expr)
        for name, df in sources.items()
    ]
    return (
        union_by_name(offset_dfs)
        .groupBy("station_id", "instrument", F.to_date("dtm").alias("obs_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("ahead").alias("min_offset"),
            F.median("ahead").alias("median_offset"),
            F.max("ahead").alias("max_offset"),
        )
    )


JOBS = (
    readings_long,
    latest_readings,
    daily_completeness,
    all_instruments_hourly,
    instrument_clock_drift,
)
