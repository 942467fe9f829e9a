"""Route the collectors' log lines to persistent log files and to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.paths import is_in_station_folder
from airledger.instruments import collector
from airledger.session import resolve_output_folder, run_concurrently
from airledger.sinks.files import append_batch
from airledger.sinks.journal import AppendOnlyTable, Topic
from airledger.sinks.tables import read_table_or_empty
from airledger.streaming.batches import AVAILABLE_NOW, FEED_KEY, Pace

# The to_logfile flag is ignored for entries below this level.
LOWEST_LEVEL_ON_REQUEST = "INFO"

_ENTRY_SCHEMA = "station_id bigint, seq bigint, dtm timestamp, log_level string, logger string, message string"
_MESSAGE_SCHEMA = "station_id bigint, seq bigint, message_text string"


def log_file_routing(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    level: str = "ERROR",
) -> DataFrame:
    """Append entries at or above ``level``, or flagged ``to_logfile``, to a log partitioned by day and station."""
    target = resolve_output_folder(spark, target, "logs")
    should_retain = collector.has_min_level(level) | (
        F.col("to_logfile") & collector.has_min_level(LOWEST_LEVEL_ON_REQUEST)
    )
    partition_path = F.concat(
        F.date_format("received_at", "'day='yyyy-MM-dd/"), is_in_station_folder()
    )
    seen_table, unparsed_table = (
        AppendOnlyTable(f"{target}/{name}", time="received_at")
        for name in ("seen", "no_entries")
    )

    def append_new_entries(entries: DataFrame, batch_id: int) -> None:
        with seen_table.first_seen(
            entries.select(*collector.ENTRY_COLUMNS, "received_at"), batch_id
        ) as new_entries:
            append_batch(
                new_entries, f"{target}/kept", batch_id, ["seq"], below=partition_path
            )

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        lines = collector.parse_log_entries(batch)
        run_concurrently(
            batch.sparkSession,
            lambda: append_new_entries(lines.filter(should_retain), batch_id),
            lambda: unparsed_table.add(
                lines.filter("dtm is null").select(*batch.columns)
            ),
        )

    pace.follow(pace.feed(spark, data_dir, "log_lines"), route_batch, target)
    return read_table_or_empty(spark, f"{target}/kept", _ENTRY_SCHEMA)


def _get_topic(folder: str) -> Topic:
    return Topic(folder, time="received_at")


def publish_entries(
    log_lines: DataFrame, topic: str, folder: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Publish each log entry to the topic once, unchanged. The topic is an append-only folder."""
    messages = collector.entries(log_lines).selectExpr(
        *FEED_KEY, "received_at", "line_text as message_text"
    )
    pace.follow(messages, _get_topic(topic).publish, folder, parses=False)


def subscribe(
    spark: SparkSession, topic: str, folder: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Copy the topic's messages to ``folder/messages``. Each subscriber tracks its own offset."""
    messages = _get_topic(topic).follow(spark, _MESSAGE_SCHEMA)
    pace.run(
        messages.writeStream.format("parquet").option("path", f"{folder}/messages"),
        folder,
    )


def log_topic_relay(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    topic: str = "logs",
) -> DataFrame:
    """Publish each log entry as one message, and return the messages consumed by a subscriber."""
    target = resolve_output_folder(spark, target, "log-relay")
    lines = pace.feed(spark, data_dir, "log_lines")
    topic_folder = f"{target}/topics/{topic}"
    pace.chain(
        spark,
        lambda: publish_entries(lines, topic_folder, f"{target}/publisher", pace),
        lambda: subscribe(spark, topic_folder, f"{target}/subscriber", pace),
    )
    return read_table_or_empty(spark, f"{target}/subscriber/messages", _MESSAGE_SCHEMA)


JOBS = (log_file_routing, log_topic_relay)
