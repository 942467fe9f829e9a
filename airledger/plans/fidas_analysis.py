"""Statistics and labelled time series for the compiled particle data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.numbers import finite_or_null, is_finite
from airledger.functions.text import full_match
from airledger.instruments import fidas
from airledger.operators.intervals import join_intervals
from airledger.operators.quantiles import QUARTILES, exact_quantiles, count_values
from airledger.plans.fidas_archive import (
    read_archive_rows,
    explode_cells,
    compiled,
    extract_field_values,
)
from airledger.session import cut_lineage, resolve_output_folder
from airledger.sinks.tables import publish
from airledger.sources.tables import read_table

# A KLL sketch of this size retains about 2,400 values and has a rank error below 0.4%.
SKETCH_SIZE = 800

_FIELD_KEY = ["station_id", "code"]
_MAX_CODE = 2**31 - 1


def _read_finite_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_cells(compiled(read_archive_rows(spark, data_dir))).filter(
        is_finite("val")
    )


def label_codes(codes: DataFrame, field_dictionary: DataFrame) -> DataFrame:
    """Look up ``code_from``, ``field_label`` and ``field_unit`` for each ``code`` covered by the field dictionary.

    If ranges overlap, the one with the highest ``code_from`` is used.
    """
    code_ranges = field_dictionary.withColumn(
        "code_to", F.coalesce("code_to", F.lit(_MAX_CODE))
    )
    parsed_codes = codes.select("code", fidas.parse_code_number("code").alias("number"))
    return (
        join_intervals(code_ranges, parsed_codes, [], "code_from", "code_to", "number")
        .groupBy("code")
        .agg(F.max(F.struct("code_from", "field_label", "field_unit")).alias("entry"))
        .select("code", "entry.*")
    )


def fidas_field_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every field code in the archive, keeping codes missing from the dictionary with null labels."""
    counts = cut_lineage(
        explode_cells(read_table(spark, data_dir, "fidas_archive"))
        .filter("code is not null")
        .groupBy(*_FIELD_KEY)
        .agg(F.count("val").alias("n_values"))
    )
    field_dictionary = read_table(spark, data_dir, "fidas_fields")
    return counts.join(
        label_codes(counts.select("code").distinct(), field_dictionary), "code", "left"
    ).select(*_FIELD_KEY, "n_values", "code_from", "field_label", "field_unit")


def fidas_field_series(
    spark: SparkSession, data_dir: str, code: str = "59"
) -> DataFrame:
    """Return the time series of one field with its label and unit for plotting."""
    code_df = spark.range(1, numPartitions=1).select(F.lit(code).alias("code"))
    label_row = label_codes(
        code_df, read_table(spark, data_dir, "fidas_fields")
    ).first()
    label_columns = (
        F.lit(label_row and label_row[name]).cast("string").alias(name)
        for name in ("field_label", "field_unit")
    )
    return extract_field_values(read_archive_rows(spark, data_dir), code).select(
        "*", *label_columns
    )


def fidas_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field per station: counts, mean, standard deviation, min, max and exact quartiles."""
    # Non-finite values are counted as null. An extra cell with a null code on each row provides the row count.
    rows = compiled(read_archive_rows(spark, data_dir)).withColumn(
        "cells", F.expr("concat(cells, array(null))")
    )
    value_counts = cut_lineage(
        count_values(
            explode_cells(rows).withColumn("val", finite_or_null("val")), _FIELD_KEY
        )
    )
    field_stats = value_counts.groupBy(*_FIELD_KEY).agg(
        F.sum("copies").alias("n_cells"),
        F.expr("sum(if(val is null, 0, copies)) as n_values"),
        F.expr("sum(val * copies) / sum(if(val is null, null, copies)) as mean_value"),
        F.min("val").alias("min_value"),
        F.max("val").alias("max_value"),
    )
    station_row_counts = field_stats.filter("code is null").selectExpr(
        "station_id", "n_cells as n_rows"
    )
    finite_counts = value_counts.filter("val is not null")
    sum_of_squares = (
        finite_counts.join(field_stats, _FIELD_KEY)
        .groupBy(*_FIELD_KEY)
        .agg(F.expr("sum(copies * pow(val - mean_value, 2)) squares"))
    )
    return (
        field_stats.filter("code is not null")
        .join(sum_of_squares, _FIELD_KEY, "left")
        .join(
            exact_quantiles(finite_counts, _FIELD_KEY).drop("n_values"),
            _FIELD_KEY,
            "left",
        )
        .join(station_row_counts, "station_id", "left")
        .selectExpr(
            *_FIELD_KEY,
            "n_values",
            "n_cells - n_values as n_not_finite",
            "n_rows - n_cells as n_null",
            "mean_value",
            """case when n_values < 2 then null
                    when min_value = max_value then 0
                    else sqrt(squares / (n_values - 1)) end as std_value""",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def fidas_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mean count and share of each particle size bin."""
    code_number = F.when(full_match("code", r"[1-9]\d{2,8}"), F.col("code").cast("int"))
    hourly_total = F.sum("mean_count").over(
        Window.partitionBy("station_id", "hour_start")
    )
    rows = compiled(read_archive_rows(spark, data_dir)).withColumn(
        "hour_start", F.date_trunc("hour", "dtm")
    )
    return (
        explode_cells(rows)
        .filter(
            is_finite("val")
            & (F.octet_length("code") >= 3)
            & (code_number >= fidas.FIRST_SIZE_BIN)
        )
        .groupBy("station_id", "hour_start", "code")
        .agg(F.count("*").alias("n_values"), F.avg("val").alias("mean_count"))
        .select(
            "station_id",
            "hour_start",
            (code_number - fidas.FIRST_SIZE_BIN).alias("bin_no"),
            "n_values",
            "mean_count",
            F.when(hourly_total > 0, F.col("mean_count") / hourly_total).alias("share"),
        )
    )


def fidas_daily_screened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily dust means and maxima in µg/m³, excluding timestamps with an active alarm."""
    is_mass = F.col("code").isin(*fidas.MASS_CODES)
    is_alarm = F.col("code").isin(*fidas.ALARM_CODES) & (F.col("val") != 0)
    # All versions of a timestamp are pre-aggregated to one row per code before the window is applied.
    has_alarm = F.max(~is_mass).over(Window.partitionBy("station_id", "dtm"))
    return (
        _read_finite_values(spark, data_dir)
        .filter(is_mass | is_alarm)
        .groupBy("station_id", "dtm", "code")
        .agg(
            F.count("*").alias("n"),
            F.sum("val").alias("total"),
            F.max("val").alias("peak"),
        )
        .withColumn("alarmed", has_alarm)
        .filter(is_mass)
        .groupBy("station_id", F.to_date("dtm").alias("obs_date"), "code")
        .agg(
            F.expr("sum(if(alarmed, 0, n)) as n_used"),
            F.expr("sum(if(alarmed, n, 0)) as n_alarmed"),
            F.expr(
                "sum(if(alarmed, null, total)) / sum(if(alarmed, null, n)) as mean_ug"
            ),
            F.expr("max(if(alarmed, null, peak)) as max_ug"),
        )
        .withColumns(
            {
                name: F.col(name) * fidas.MICROGRAMS_PER_MILLIGRAM
                for name in ("mean_ug", "max_ug")
            }
        )
    )


def build_daily_sketches(values: DataFrame) -> DataFrame:
    """Summarise finite values per station, code and day with a count, min, max and bounded-size KLL sketch."""
    return values.groupBy(*_FIELD_KEY, F.to_date("dtm").alias("obs_date")).agg(
        F.count("*").alias("n_values"),
        F.min("val").alias("min_value"),
        F.max("val").alias("max_value"),
        F.kll_sketch_agg_double("val", SKETCH_SIZE).alias("sketch"),
    )


def compute_monthly_quartiles(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches by month. Counts, minima and maxima are exact; quartiles are approximate."""
    return (
        daily_sketches.groupBy(
            "station_id", F.trunc("obs_date", "month").alias("month_start"), "code"
        )
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.sum("n_values").alias("n_values"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        )
        .selectExpr(
            "station_id",
            "month_start",
            "code",
            "n_days",
            "n_values",
            "min_value",
            *(
                f"kll_sketch_get_quantile_double(sketch, {probability}d) as {name}"
                for name, probability in QUARTILES.items()
            ),
            "max_value",
        )
    )


def fidas_monthly_quartiles_approx(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish daily sketches of every field and derive monthly quartiles from the sketches alone."""
    path = f"{resolve_output_folder(spark, target, 'fidas')}/daily_summaries"
    return compute_monthly_quartiles(
        publish(build_daily_sketches(_read_finite_values(spark, data_dir)), path)
    )


JOBS = (
    fidas_field_labels,
    fidas_field_series,
    fidas_profile,
    fidas_size_distribution,
    fidas_daily_screened,
    fidas_monthly_quartiles_approx,
)
