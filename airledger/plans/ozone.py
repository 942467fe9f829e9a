"""Jobs for the ozone analyser's spot values, settings, status flags and despiked hourly means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.numbers import NUMBER_PATTERN, is_finite
from airledger.functions.text import full_match, normalize_whitespace
from airledger.instruments import ozone
from airledger.operators.boxes import despike
from airledger.operators.sequences import Measure, collapse_runs, position_block_id
from airledger.plans.staged import compiled, read_staged_members
from airledger.sources.tables import read_table

FLAG_BITS = 32
WINDOW_HOURS, MIN_WINDOW_HOURS = 8, 6


def ozone_spot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse replies to spot value requests into quantity, value and unit."""
    text = normalize_whitespace(ozone.strip_checksum())
    tokens = F.when(full_match(text, rf"[^ ]+ {NUMBER_PATTERN} .+"), F.split(text, " "))
    return (
        read_table(spark, data_dir, "ozone_replies")
        .filter(F.col("cmd") == ozone.SPOT_COMMAND)
        .withColumn("tokens", tokens)
        .selectExpr(
            "station_id",
            "seq",
            "received_at",
            "upper(get(tokens, 0)) as quantity",
            "double(get(tokens, 1)) as val",
            "get(tokens, 2) as unit",
        )
        .distinct()
    )


def ozone_config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a type 2 history of each analyser's settings, with one row per period of unchanged value."""
    setting_replies = (
        read_table(spark, data_dir, "ozone_replies")
        .filter(F.col("cmd").isin(*ozone.SETTING_COMMANDS))
        .select(
            "station_id", "cmd", "seq", "received_at", ozone.tidied().alias("setting")
        )
        .filter("setting != ''")
        .distinct()
    )
    periods = collapse_runs(
        setting_replies,
        ["station_id", "cmd"],
        ["seq", "received_at", "setting"],
        lambda previous, current: previous["setting"] != current["setting"],
        {"n_replies": Measure(F.lit(1), F.sum)},
        block=position_block_id("seq"),
    )
    return periods.selectExpr(
        "station_id",
        "cmd",
        "first.seq as first_seq",
        "first.setting",
        "first.received_at as valid_from",
        "next.received_at as valid_to",
        "n_replies",
    )


def ozone_setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the commands that change an analyser setting and whether each was acknowledged with ``ok``."""
    return (
        read_table(spark, data_dir, "ozone_replies")
        .filter(F.col("cmd").startswith(ozone.SET_COMMAND_PREFIX))
        .select(
            "station_id", "seq", "received_at", "cmd", ozone.tidied().alias("answer")
        )
        .distinct()
        .withColumn(
            "acknowledged",
            F.array_contains(F.split(normalize_whitespace("answer"), " "), "ok"),
        )
    )


def ozone_flag_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each bit of the status word was set, per station and day."""
    day_keys = ["station_id", "obs_date"]
    flag_counts = (
        compiled(read_staged_members(spark, data_dir), "ozone")
        .groupBy("station_id", F.to_date("dtm").alias("obs_date"), "flags")
        .agg(
            F.count("*").alias("n_set"),
            F.min("dtm").alias("first_dtm"),
            F.max("dtm").alias("last_dtm"),
        )
    )
    # An always-set sentinel bit provides the daily row count, which is the denominator of ``share``.
    set_bits_expr = f"filter(sequence(0, {FLAG_BITS}), bit -> bit = {FLAG_BITS} or getbit(flags, bit) = 1)"
    return (
        flag_counts.withColumn("bit_no", F.explode(F.expr(set_bits_expr)))
        .groupBy(*day_keys, "bit_no")
        .agg(
            F.sum("n_set").alias("n_set"),
            F.min("first_dtm").alias("first_dtm"),
            F.max("last_dtm").alias("last_dtm"),
        )
        .withColumn(
            "share", F.col("n_set") / F.max("n_set").over(Window.partitionBy(*day_keys))
        )
        .filter(F.col("bit_no") < FLAG_BITS)
        .select(*day_keys, "bit_no", "n_set", "share", "first_dtm", "last_dtm")
    )


def ozone_despike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ozone means after iteratively removing outliers beyond the box-plot fences."""
    readings = (
        compiled(read_staged_members(spark, data_dir), "ozone")
        .filter(is_finite("o3"))
        .select(
            "station_id",
            F.date_trunc("hour", "dtm").alias("hour_start"),
            F.col("o3").alias("val"),
        )
    )
    column_mapping = {
        "mean_value": "mean_o3",
        "min_value": "min_o3",
        "max_value": "max_o3",
    }
    return despike(readings, ["station_id", "hour_start"]).withColumnsRenamed(
        column_mapping
    )


def ozone_daily_max_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily maxima of the hourly and rolling eight-hour ozone means, for comparison with limit values.

    A window is assigned to the day of its last hour and requires at least six hourly means.
    """
    return (
        compiled(read_staged_members(spark, data_dir), "ozone")
        .filter(is_finite("o3"))
        .groupBy("station_id", F.date_trunc("hour", "dtm").alias("hour_start"))
        .agg(F.avg("o3").alias("mean"))
        .withColumn("hours_ahead", F.explode(F.lit(list(range(WINDOW_HOURS)))))
        .groupBy(
            "station_id",
            F.timestamp_add("HOUR", "hours_ahead", "hour_start").alias("last_hour"),
        )
        .agg(
            F.expr("max(if(hours_ahead = 0, mean, null)) as of_hour"),
            F.expr(f"if(count(*) >= {MIN_WINDOW_HOURS}, avg(mean), null) as of_window"),
        )
        .filter("of_hour is not null or of_window is not null")
        .groupBy("station_id", F.to_date("last_hour").alias("obs_date"))
        .agg(
            F.count("of_hour").cast("int").alias("n_hours"),
            F.max("of_hour").alias("max_1h"),
            F.count("of_window").cast("int").alias("n_windows"),
            F.max("of_window").alias("max_8h"),
        )
    )


JOBS = (
    ozone_spot_values,
    ozone_config_history,
    ozone_setting_changes,
    ozone_flag_bits,
    ozone_despike,
    ozone_daily_max_8h,
)
