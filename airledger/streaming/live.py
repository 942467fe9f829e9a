"""Live views computed directly from the feeds: hourly black carbon, minute-aligned readings, and ozone status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import finite_or_null
from airledger.functions.paths import is_in_station_folder
from airledger.functions.times import right_closed_hour
from airledger.instruments import ae31, aurora, ozone
from airledger.operators.columns import union_by_name
from airledger.session import resolve_output_folder
from airledger.sinks.files import write_parquet_files, write_period_files
from airledger.sinks.journal import AppendOnlyTable, Topic
from airledger.sinks.tables import read_table_or_empty
from airledger.streaming.batches import AVAILABLE_NOW, FEED_KEY, Pace

_HOURS_SCHEMA = "station_id bigint, hour_start timestamp, n_lines bigint, " + ", ".join(
    f"{name} double" for name in ae31.CHANNELS
)
_MINUTES_SCHEMA = """station_id bigint, minute_start timestamp, n_aurora bigint, n_ozone bigint,
    mean_ssp2 double, mean_o3 double"""
_POLL_SCHEMA = (
    "station_id bigint, seq bigint, dtm_instrument timestamp, flags bigint, o3 double"
)
_BOARD_SCHEMA = """station_id bigint, n_polls bigint, n_failed bigint, seq bigint, dtm_instrument timestamp,
    flags bigint, o3 double"""


def stream_ae31_hourly_median(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain black carbon medians, in micrograms per cubic metre, over right-closed hourly windows of arrival time."""
    target = resolve_output_folder(spark, target, "ae31-hours")
    readings_table = AppendOnlyTable(f"{target}/readings", time="hour_start")

    def process_batch(batch: DataFrame, _: int) -> None:
        validated = ae31.check_lines(
            batch.withColumn(
                "line_text", ae31.prepend_arrival_time("received_at", "line_text")
            )
        )
        readings = ae31.readings(validated, *FEED_KEY).withColumn(
            "hour_start", right_closed_hour("dtm")
        )
        with readings_table.revising(
            readings.select(*FEED_KEY, "hour_start", *ae31.CHANNELS)
        ) as affected_days:
            hourly_medians = affected_days.groupBy("station_id", "hour_start").agg(
                F.count("*").alias("n_lines"), *ae31.channel_medians()
            )
            write_period_files(
                hourly_medians,
                f"{target}/hours",
                "ae31",
                "hour_start",
                readings_table.period,
            )

    pace.follow(
        pace.feed(spark, data_dir, "serial_lines").filter("instrument = 'ae31'"),
        process_batch,
        target,
    )
    return read_table_or_empty(spark, f"{target}/hours", _HOURS_SCHEMA)


def stream_live_alignment(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain scattering and ozone means aligned by arrival minute.

    The feeds are unioned rather than joined, so neither waits for the other or loses rows to a watermark.
    """
    target = resolve_output_folder(spark, target, "alignment")
    key_cols = ("instrument", *FEED_KEY)
    readings_table = AppendOnlyTable(f"{target}/readings", time="received_at")

    def process_batch(lines: DataFrame, _: int) -> None:
        scattering = aurora.readings(aurora.validate_readings(lines)).withColumn(
            "instrument", F.lit("aurora")
        )
        ozone_records = ozone.parse_records(
            lines.filter("instrument = 'ozone'")
        ).filter("dtm_instrument is not null")
        combined = union_by_name(
            [
                scattering.select(*key_cols, "received_at", "ssp2"),
                ozone_records.select(*key_cols, "received_at", "o3"),
            ]
        )
        with readings_table.revising(combined) as affected_days:
            minute_means = affected_days.groupBy(
                "station_id",
                F.date_trunc("minute", "received_at").alias("minute_start"),
            ).agg(
                F.count("ssp2").alias("n_aurora"),
                F.count("o3").alias("n_ozone"),
                F.avg(finite_or_null("ssp2")).alias("mean_ssp2"),
                F.avg(finite_or_null("o3")).alias("mean_o3"),
            )
            write_period_files(
                minute_means,
                f"{target}/minutes",
                "aligned",
                "minute_start",
                readings_table.period,
            )

    aurora_lines = pace.feed(spark, data_dir, "serial_lines").filter(
        "instrument = 'aurora'"
    )
    polls = ozone.get_poll_replies(
        pace.feed(spark, data_dir, "ozone_replies")
    ).withColumn("instrument", F.lit("ozone"))
    pace.follow(aurora_lines.unionByName(polls), process_batch, target)
    return read_table_or_empty(spark, f"{target}/minutes", _MINUTES_SCHEMA)


def ozone_board(polls: DataFrame) -> DataFrame:
    """Return each station's total and failed poll counts and its latest record. Expects deduplicated polls."""
    latest_record_expr = (
        "max(if(dtm_instrument is null, null, struct(dtm_instrument, seq, flags, o3)))"
    )
    return (
        polls.groupBy("station_id")
        .agg(
            F.count("*").alias("n_polls"),
            F.count_if(F.isnull("dtm_instrument")).alias("n_failed"),
            F.expr(latest_record_expr).alias("newest"),
        )
        .select(
            "station_id",
            "n_polls",
            "n_failed",
            "newest.seq",
            "newest.dtm_instrument",
            "newest.flags",
            "newest.o3",
        )
    )


def stream_ozone_latest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a status table with each station's latest ozone record and failed poll count.

    One stream deduplicates and publishes the polls. A second aggregates them, keeping one state row per station.
    """
    target = resolve_output_folder(spark, target, "ozone-board")
    topic = Topic(f"{target}/polls", time="received_at")

    def publish_polls(polls: DataFrame, batch_id: int) -> None:
        parsed = ozone.parse_records(polls).select(
            *FEED_KEY, "received_at", "dtm_instrument", "flags", "o3"
        )
        topic.publish(parsed, batch_id)

    def write_status(updates: DataFrame, _: int) -> None:
        updates_with_path = updates.withColumn(
            "file", is_in_station_folder(F.lit("current.parquet"))
        )
        write_parquet_files(updates_with_path, f"{target}/board", [])

    def run_aggregation() -> None:
        station_status = ozone_board(topic.follow(spark, _POLL_SCHEMA))
        pace.run(
            station_status.writeStream.outputMode("update").foreachBatch(write_status),
            f"{target}/aggregator",
        )

    polls = ozone.get_poll_replies(pace.feed(spark, data_dir, "ozone_replies"))
    pace.chain(
        spark,
        lambda: pace.follow(polls, publish_polls, f"{target}/recorder"),
        run_aggregation,
    )
    return read_table_or_empty(spark, f"{target}/board", _BOARD_SCHEMA)


JOBS = (stream_ae31_hourly_median, stream_live_alignment, stream_ozone_latest)
