"""Inactivity alerts for serial instruments that stop sending data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.text import has_content
from airledger.functions.times import slot_number
from airledger.operators.sequences import collapse_runs, position_block_id
from airledger.session import cached, resolve_output_folder, run_concurrently
from airledger.sinks.journal import AppendOnlyTable
from airledger.streaming.batches import AVAILABLE_NOW, BatchStateTable, Pace

_SOURCE_KEY = ["station_id", "instrument"]
_STATE_SCHEMA = (
    "station_id bigint, instrument string, last_heard_at timestamp, clock timestamp"
)
_ALERT_SCHEMA = "station_id bigint, instrument string, last_heard_at timestamp, resumed_at timestamp"


def _is_timed_out(last_seen: Column | str, now: Column, limit_minutes: int) -> Column:
    return now > F.timestamp_add("MINUTE", F.lit(limit_minutes), last_seen)


def find_session_ends(arrivals: DataFrame, limit_minutes: int) -> DataFrame:
    """Split arrivals into sessions at gaps longer than ``limit_minutes``, and return one row per session.

    ``last_heard_at`` is the end of the session, and ``resumed_at`` is the start of the next one, or null if none.
    """

    def is_session_boundary(previous: Column, current: Column) -> Column:
        return _is_timed_out(previous["latest"], current["earliest"], limit_minutes)

    # A gap longer than the timeout cannot fit in a bucket of that width, so its min and max timestamps suffice.
    buckets = arrivals.groupBy(
        *_SOURCE_KEY, slot_number("received_at", limit_minutes).alias("slot")
    ).agg(F.min("received_at").alias("earliest"), F.max("received_at").alias("latest"))
    sessions = collapse_runs(
        buckets,
        _SOURCE_KEY,
        ["earliest", "latest"],
        is_session_boundary,
        block=position_block_id("slot"),
    )
    return sessions.selectExpr(
        *_SOURCE_KEY, "last.latest as last_heard_at", "next.earliest as resumed_at"
    )


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    limit_minutes: int = 10,
) -> DataFrame:
    """Raise an alert when an instrument is inactive for more than ``limit_minutes``, and resolve it when data resumes.

    ``target/alerts`` gets a row with a null ``resumed_at`` as soon as the timeout is exceeded, and a row with it set
    when data resumes. The current time is the latest arrival time across all stations, so a replay produces the same
    alerts. Batches are expected in arrival order: an out-of-order row does not retract an alert.
    """
    if limit_minutes < 1:
        raise ValueError("The limit must be at least one minute.")
    target = resolve_output_folder(spark, target, "silence")
    state_table = BatchStateTable(f"{target}/last_heard", _STATE_SCHEMA)
    alerts_table = AppendOnlyTable(f"{target}/alerts", time="last_heard_at")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = state_table.before(batch.sparkSession, batch_id)
        timestamps = batch.select("received_at").union(previous_state.select("clock"))
        (latest_micros,) = timestamps.agg(F.unix_micros(F.max("received_at"))).first()
        clock = F.timestamp_micros(F.lit(latest_micros).cast("bigint"))
        activity = (
            batch.filter("is_heard")
            .join(previous_state, _SOURCE_KEY, "left")
            .filter("last_heard_at is null or received_at > last_heard_at")
            .select(*_SOURCE_KEY, "received_at")
            .union(previous_state.select(*_SOURCE_KEY, "last_heard_at"))
        )
        with cached(find_session_ends(activity, limit_minutes)) as session_ends:
            gaps = session_ends.filter(
                F.isnotnull("resumed_at")
                | _is_timed_out("last_heard_at", clock, limit_minutes)
            )
            new_state = session_ends.filter("resumed_at is null").select(
                *_SOURCE_KEY, "last_heard_at", clock.alias("clock")
            )
            run_concurrently(
                batch.sparkSession,
                lambda: alerts_table.add(gaps),
                lambda: state_table.leave(new_state, batch_id),
            )

    feed = pace.feed(spark, data_dir, "serial_lines")
    arrivals = feed.select(
        *_SOURCE_KEY, "received_at", has_content("line_text").alias("is_heard")
    )
    pace.follow(arrivals, process_batch, target, parses=False)
    events = alerts_table.read(spark, _ALERT_SCHEMA)
    return events.groupBy(*_SOURCE_KEY, "last_heard_at").agg(
        F.max("resumed_at").alias("resumed_at")
    )


JOBS = (stream_silence_alerts,)
