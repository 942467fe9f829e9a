"""Instrument feed health checks: empty datagrams, gaps, and related log events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.text import has_content
from airledger.functions.times import slot_number, slot_start
from airledger.instruments import ae31, collector, ozone
from airledger.operators.columns import union_by_name
from airledger.operators.intervals import join_intervals
from airledger.operators.sequences import collapse_runs, position_block_id
from airledger.sources.tables import read_table

_GAP_KEY = ["station_id", "instrument", "gap_start", "gap_end"]


def fidas_incomplete_datagrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty and incomplete particle datagrams per station and hour."""
    kind = F.when(~has_content("payload"), "empty").when(
        F.col("payload").contains(">"), "closing"
    )
    return (
        read_table(spark, data_dir, "fidas_datagrams")
        .select(
            "station_id",
            "seq",
            "received_at",
            kind.otherwise("incomplete").alias("kind"),
        )
        .distinct()
        .groupBy("station_id", F.date_trunc("hour", "received_at").alias("hour_start"))
        .agg(
            F.count("*").alias("n_datagrams"),
            *(
                F.expr(f"count_if(kind = '{name}') as n_{name}")
                for name in ("empty", "incomplete", "closing")
            ),
        )
        .withColumn(
            "incomplete_share", F.expr("(n_empty + n_incomplete) / n_datagrams")
        )
    )


def _read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the arrival times of non-blank messages, including malformed ones, by station and polled instrument."""
    feeds = [
        read_table(spark, data_dir, "fidas_datagrams").selectExpr(
            "*", "'fidas' as instrument", "payload as line_text"
        ),
        read_table(spark, data_dir, "serial_lines").filter(
            "instrument in ('aurora', 'ae31')"
        ),
        read_table(spark, data_dir, "ozone_replies")
        .filter(F.col("cmd") == ozone.POLL_COMMAND)
        .selectExpr("*", "'ozone' as instrument", "reply as line_text"),
    ]
    return (
        union_by_name(feeds)
        .filter(has_content("line_text"))
        .select("station_id", "instrument", "received_at")
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive sampling slots in which an instrument's feed delivered no data."""
    feed_key = ["station_id", "instrument"]
    slot_minutes = F.when(
        F.col("instrument") == "ae31", ae31.SAMPLING_MINUTES
    ).otherwise(1)
    filled_slots = (
        _read_arrivals(spark, data_dir)
        .select(*feed_key, slot_number("received_at", slot_minutes).alias("slot"))
        .distinct()
    )
    runs = collapse_runs(
        filled_slots,
        feed_key,
        ["slot"],
        lambda prev, curr: curr["slot"] - prev["slot"] > 1,
        block=position_block_id("slot"),
    )
    first_empty_slot = F.col("last.slot") + 1
    next_filled_slot = F.col("next.slot")
    return runs.filter("next is not null").select(
        *feed_key,
        slot_start(first_empty_slot, slot_minutes).alias("gap_start"),
        slot_start(next_filled_slot, slot_minutes).alias("gap_end"),
        (next_filled_slot - first_empty_slot).alias("n_slots"),
    )


def gaps_with_errors(
    spark: SparkSession, data_dir: str, margin_minutes: int = 5
) -> DataFrame:
    """Enrich each feed gap with the errors and restarts logged during it or within ``margin_minutes`` of it."""
    is_error = collector.has_min_level("ERROR")
    is_start = collector.is_start()
    # Gaps start and end on minute boundaries, so error bursts can be pre-aggregated to one row per minute.
    events_by_minute = (
        collector.entries(read_table(spark, data_dir, "log_lines"))
        .filter(is_error | is_start)
        .select(*collector.ENTRY_COLUMNS)
        .distinct()
        .groupBy("station_id", slot_number("dtm", 1).alias("minute"))
        .agg(
            F.count_if(is_error).alias("n_errors"),
            F.count_if(is_start).alias("n_restarts"),
            F.min(F.when(is_error, F.struct("dtm", "seq", "message"))).alias("error"),
        )
    )
    gap_windows = feed_gaps(spark, data_dir).withColumns(
        {
            "first_minute": slot_number("gap_start", 1) - margin_minutes,
            "last_minute": slot_number("gap_end", 1) + (margin_minutes - 1),
        }
    )
    return (
        join_intervals(
            gap_windows,
            events_by_minute,
            ["station_id"],
            "first_minute",
            "last_minute",
            "minute",
            "left",
        )
        .groupBy(*_GAP_KEY)
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) as {name}")
                for name in ("n_errors", "n_restarts")
            ),
            F.min("error")["message"].alias("first_error"),
        )
    )


JOBS = (fidas_incomplete_datagrams, feed_gaps, gaps_with_errors)
