"""Diurnal variation of dust and black carbon for all days, weekdays, weekends and Sundays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.numbers import is_finite
from airledger.functions.times import day_types
from airledger.instruments.ae31 import CHANNELS, NANOGRAMS_PER_MICROGRAM
from airledger.instruments.avo import DUST
from airledger.operators.boxes import compute_box_statistics, find_outliers
from airledger.operators.columns import melt
from airledger.operators.quantiles import QUARTILES
from airledger.plans import ae31
from airledger.plans.report import VARIABLES, summarise_periods, read_or_build_report
from airledger.session import cut_lineage, resolve_output_folder
from airledger.sinks.tables import publish

BOX_VARIABLES = (*DUST, "ir880")
# Approximate quartiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

_BOX_KEY = ["station_id", "scenario", "variable", "hour_of_day"]


def explode_scenarios(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``scenario`` matching its ``dtm``, adding hour of day and day of week."""
    with_time_parts = df.withColumns(
        {"hour_of_day": F.hour("dtm"), "day_of_week": F.weekday("dtm")}
    )
    return with_time_parts.withColumn("scenario", F.explode(day_types("dtm")))


def _melt_box_values(report: DataFrame) -> DataFrame:
    id_columns = ["station_id", "scenario", "hour_of_day", "dtm"]
    return melt(explode_scenarios(report), id_columns, BOX_VARIABLES).filter(
        "val is not null"
    )


def day_type_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the hourly report into datasets for all days, weekdays, weekends and Sundays."""
    return explode_scenarios(read_or_build_report(spark, data_dir)).select(
        "station_id", "scenario", "dtm", "hour_of_day", "day_of_week", *VARIABLES
    )


def hour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each station's report rows by day type and hour, used for the box plot widths."""
    row_count = F.col("n_rows")
    scenario_total = F.sum(row_count).over(Window.partitionBy("station_id", "scenario"))
    station_total = F.sum(F.when(F.col("scenario") == "all", row_count)).over(
        Window.partitionBy("station_id")
    )
    return (
        explode_scenarios(read_or_build_report(spark, data_dir))
        .groupBy("station_id", "scenario", "hour_of_day")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("share_of_total", row_count / station_total)
        .withColumn("share_of_scenario", row_count / scenario_total)
        .select(
            "station_id",
            "scenario",
            "hour_of_day",
            "n_rows",
            "share_of_scenario",
            "share_of_total",
        )
    )


def diurnal_box_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute exact box plot statistics by day type and hour, and publish them per station with the period covered."""
    report = cut_lineage(read_or_build_report(spark, data_dir))
    box_stats = compute_box_statistics(_melt_box_values(report), _BOX_KEY)
    with_period = box_stats.join(
        summarise_periods(report).select("station_id", "first_dtm", "last_dtm"),
        "station_id",
        "left",
    )
    return publish(
        with_period,
        f"{resolve_output_folder(spark, target, 'diurnal')}/boxes",
        ["station_id"],
    ).select(*box_stats.columns)


def diurnal_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly dust and black carbon values outside the Tukey fences of their group."""
    report = cut_lineage(
        read_or_build_report(spark, data_dir).select(
            "station_id", "dtm", *BOX_VARIABLES
        )
    )
    return find_outliers(_melt_box_values(report), _BOX_KEY).select(
        "station_id",
        "scenario",
        "variable",
        "dtm",
        "val",
        "fence_low",
        "fence_high",
        "side",
    )


def diurnal_box_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate diurnal quartiles of five-minute black carbon across all stations, in µg/m³."""
    readings = explode_scenarios(
        ae31.compile_channels(ae31.read_checked_lines(spark, data_dir))
    )
    return (
        melt(readings, ["scenario", "hour_of_day"], CHANNELS)
        .filter(is_finite("val"))
        .withColumn("val", F.col("val") / NANOGRAMS_PER_MICROGRAM)
        .groupBy("scenario", "variable", "hour_of_day")
        .agg(
            F.count("*").alias("n_values"),
            F.min("val").alias("min_value"),
            F.percentile_approx("val", list(QUARTILES.values()), RANK_ACCURACY).alias(
                "quartiles"
            ),
            F.max("val").alias("max_value"),
        )
        .selectExpr(
            "scenario",
            "variable",
            "hour_of_day",
            "n_values",
            "min_value",
            *(f"quartiles[{i}] as {name}" for i, name in enumerate(QUARTILES)),
            "max_value",
        )
    )


JOBS = (
    day_type_datasets,
    hour_share,
    diurnal_box_report,
    diurnal_outliers,
    diurnal_box_approx,
)
