"""Search and summarise the collector logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.text import has_content
from airledger.instruments import collector
from airledger.operators.sequences import with_nearest_non_null, with_running_count
from airledger.sources.tables import read_table


def log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logs into typed entries, each with the traceback lines that follow it."""
    raw_lines = read_table(spark, data_dir, "log_lines").select(
        "station_id", "seq", "line_text"
    )
    parsed_lines = collector.parse_log_entries(
        raw_lines.filter(has_content("line_text")).distinct()
    )
    # Matching a continuation line to its parent entry only needs the entry's seq, so drop the entry text.
    pruned_lines = parsed_lines.selectExpr(
        "station_id", "seq", "if(dtm is null, line_text, null) as stray"
    )
    continuation_lines = (
        with_nearest_non_null(
            pruned_lines,
            ["station_id"],
            "seq",
            F.when(F.isnull("stray"), F.col("seq")),
            "owner",
        )
        .filter("stray is not null and owner is not null")
        .groupBy("station_id", "owner")
        .agg(F.sort_array(F.collect_list(F.struct("seq", "stray"))).alias("strays"))
        .selectExpr("station_id", "owner as seq", "strays.stray as strays")
    )
    return (
        parsed_lines.filter("dtm is not null")
        .join(continuation_lines, ["station_id", "seq"], "left")
        .select(
            *collector.ENTRY_COLUMNS,
            F.array_join("strays", "\n").alias("detail"),
            F.expr("bigint(coalesce(array_size(strays), 0)) as n_detail_lines"),
        )
    )


def log_errors_in_period(
    spark: SparkSession,
    data_dir: str,
    level: str = "ERROR",
    since: str = "2021-01-13",
    until: str = "2025-01-01",
) -> DataFrame:
    """Return the entries at or above ``level`` whose logged timestamp is in ``[since, until)``."""
    in_period = (F.col("dtm") >= F.lit(since).cast("timestamp")) & (
        F.col("dtm") < F.lit(until).cast("timestamp")
    )
    entries = collector.entries(read_table(spark, data_dir, "log_lines"))
    return (
        entries.filter(collector.has_min_level(level) & in_period)
        .select(*collector.ENTRY_COLUMNS)
        .distinct()
    )


def log_error_summary(
    spark: SparkSession, data_dir: str, level: str = "WARNING"
) -> DataFrame:
    """Group warnings and errors by message pattern, with numbers masked, to find the most frequent failures."""
    group_cols = ["log_level", "logger", "pattern"]
    return (
        collector.entries(read_table(spark, data_dir, "log_lines"))
        .filter(collector.has_min_level(level))
        .withColumn("pattern", F.regexp_replace("message", r"\d+", "#"))
        .select(*group_cols, "station_id", "seq", "received_at")
        .distinct()
        .groupBy(*group_cols, "station_id")
        .agg(
            F.count("*").alias("n"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_entries"),
            F.count("*").alias("n_stations"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.expr("min_by(station_id, struct(-n, station_id)) as top_station_id"),
        )
    )


def collector_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each station's log into runs at collector starts, and summarise each run with its last error."""
    entries = (
        collector.entries(read_table(spark, data_dir, "log_lines"))
        .select(
            "station_id",
            "seq",
            "received_at",
            collector.is_start().alias("is_start"),
            F.when(collector.has_min_level("ERROR"), F.col("message")).alias("error"),
        )
        .distinct()
    )
    return (
        with_running_count(entries, ["station_id"], "seq", F.col("is_start"), "run_no")
        .groupBy("station_id", "run_no")
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("n_entries"),
            F.count("error").alias("n_errors"),
            F.expr("max_by(error, if(error is null, null, seq)) as last_error"),
        )
    )


JOBS = (log_entries, log_errors_in_period, log_error_summary, collector_runs)
