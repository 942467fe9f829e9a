"""One-minute window aggregates that are emitted once, based on each station's own progress.

These jobs suit consumers that cannot handle updates. A window closes and is written to ``target/minutes`` when a row
from the same station arrives after the window's first row, with a timestamp at least ``delay_minutes`` past the window's
end. A lagging station therefore loses no data, and a row with a far-future timestamp closes only the windows that were
already open. Rows that arrive after their window has closed go to ``target/late``. The acquisition jobs merge such
late rows into their output instead.

One stream stores the rows and summarises each micro-batch as one event per station and minute. A second stream tracks
each station's open windows in Spark's keyed state, and writes them as they close.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airledger import folders
from airledger.functions.times import slot_number, slot_start
from airledger.instruments import aurora, fidas
from airledger.operators.columns import prevent_static_broadcast
from airledger.session import cut_lineage, resolve_output_folder, run_concurrently
from airledger.sinks.files import append_batch
from airledger.sinks.journal import AppendOnlyTable
from airledger.sinks.tables import empty, read_table_or_empty
from airledger.sources.tables import read_parquet_stream
from airledger.streaming.batches import AVAILABLE_NOW, Pace
from airledger.streaming.frames import CHANGE_SCHEMA, follow_frames, standing

_EVENT_SCHEMA = "station_id bigint, minute bigint, first_seq bigint, last_seq bigint, batch_no bigint"
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class _MinuteWindowAggregator:
    """Buffers rows of ``schema`` in one-minute windows on ``time``, and appends each window's aggregate when it closes."""

    target: str
    schema: str
    time: str
    delay_minutes: int
    summarise: Callable[[DataFrame], DataFrame]

    @property
    def journal(self) -> AppendOnlyTable:
        return AppendOnlyTable(f"{self.target}/rows", self.time, "hour")

    def announce(self, new_rows: DataFrame, batch_id: int) -> None:
        """Publish events to the window-closing stream for the rows that a micro-batch added to the journal."""
        by_minute = new_rows.groupBy(
            "station_id", slot_number(self.time, 1).alias("minute")
        )
        events = by_minute.agg(
            F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
        )
        batch_events = events.withColumn("batch_no", F.lit(batch_id).cast("bigint"))
        append_batch(
            batch_events, f"{self.target}/closing/events", batch_id, ["station_id"]
        )

    def run(
        self, spark: SparkSession, run_ingestion: Callable[[], None], pace: Pace
    ) -> DataFrame:
        """Run the ingestion and window-closing streams, and return the aggregates written."""

        def close_windows() -> None:
            folders.create(spark, f"{self.target}/closing/events")
            events = read_parquet_stream(
                spark, f"{self.target}/closing/events", _EVENT_SCHEMA
            )
            window_updates = events.groupBy("station_id").applyInPandasWithState(
                partial(_update_window_state, self.delay_minutes),
                "station_id bigint, minute bigint, closed_by bigint",
                "minutes array<bigint>, first_seqs array<bigint>",
                "append",
                GroupStateTimeout.NoTimeout,
            )
            pace.follow(
                window_updates, self._write, f"{self.target}/closing", parses=False
            )

        pace.chain(spark, run_ingestion, close_windows)
        return read_table_or_empty(
            spark,
            f"{self.target}/minutes",
            self.summarise(empty(spark, self.schema)).schema,
        )

    def _write(self, window_updates: DataFrame, batch_id: int) -> None:
        """Append aggregates for windows closing for the first time, and route rows that arrived later to ``late``."""
        spark = window_updates.sparkSession
        window_key = ["station_id", "minute"]
        close_marker = F.expr(f"struct(closed_by, {batch_id}L as step) as closing")
        affected_windows = cut_lineage(
            window_updates.select(
                *window_key,
                slot_start(F.col("minute"), 1).alias(self.time),
                close_marker,
            )
        )
        buffered_rows = self.journal.read(
            spark, f"{self.schema}, batch_no bigint", affected_windows
        )
        with AppendOnlyTable(f"{self.target}/closed", self.time).revising(
            affected_windows, least="closing"
        ) as affected_days:
            closed_windows = (
                prevent_static_broadcast(affected_days)
                .drop(self.time)
                .where(F.col("closing.closed_by") < _MAX_LONG)
            )
            rows = cut_lineage(
                buffered_rows.withColumn("minute", slot_number(self.time, 1)).join(
                    closed_windows, window_key
                )
            )
        on_time_rows = rows.where(
            f"closing.step = {batch_id} and batch_no <= closing.closed_by"
        ).select(buffered_rows.columns)
        late_rows = rows.where("batch_no > closing.closed_by").select(
            buffered_rows.columns
        )
        run_concurrently(
            spark,
            lambda: append_batch(
                self.summarise(on_time_rows),
                f"{self.target}/minutes",
                batch_id,
                ["minute_start"],
            ),
            lambda: AppendOnlyTable(f"{self.target}/late", self.time).add(late_rows),
        )


def _update_window_state(
    delay: int, key: tuple[int], events: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a station's open windows, yielding the windows that each batch of events closes or adds rows to."""
    minutes, first_seqs = state.get if state.exists else ([], [])
    open_windows = pd.Series(first_seqs, pd.Index(minutes, np.int64), np.int64)
    for batch_id, batch in pd.concat(events).sort_values("minute").groupby("batch_no"):
        open_windows = (
            pd.concat([open_windows, batch.set_index("minute")["first_seq"]])
            .groupby(level=0)
            .min()
        )
        suffix_max_seq = np.append(
            batch["last_seq"][::-1].cummax()[::-1], -_MAX_LONG - 1
        )
        should_close = (
            suffix_max_seq[
                batch["minute"].searchsorted(open_windows.index + delay, "right")
            ]
            > open_windows
        )
        for affected_minutes, closed_by in (
            (open_windows.index[should_close], batch_id),
            (batch["minute"], _MAX_LONG),
        ):
            yield pd.DataFrame(
                {
                    "station_id": key[0],
                    "minute": affected_minutes.to_numpy(),
                    "closed_by": closed_by,
                }
            )
        open_windows = open_windows[~should_close]
    state.update((open_windows.index.tolist(), open_windows.tolist()))


def stream_aurora_closed_minutes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    delay_minutes: int = 10,
) -> DataFrame:
    """Append the mean nephelometer readings for each one-minute window of arrival time once it closes."""
    target = resolve_output_folder(spark, target, "aurora-closed")

    def compute_means(readings: DataFrame) -> DataFrame:
        return aurora.compute_minute_means(
            aurora.compute_minute_sums(readings, "station_id", time="received_at"),
            "station_id",
        )

    aggregator = _MinuteWindowAggregator(
        target, aurora.READING_SCHEMA, "received_at", delay_minutes, compute_means
    )

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        with aggregator.journal.first_seen(
            aurora.readings(aurora.validate_readings(lines)), batch_id
        ) as new_readings:
            inserted_rows = cut_lineage(
                new_readings.select("station_id", "seq", "received_at")
            )
        aggregator.announce(inserted_rows, batch_id)

    return aggregator.run(
        spark,
        partial(
            pace.follow,
            pace.feed(spark, data_dir, "serial_lines"),
            ingest_batch,
            target,
        ),
        pace,
    )


def stream_fidas_closed_minutes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    delay_minutes: int = 10,
) -> DataFrame:
    """Append the medians of the particle fields for each one-minute window once it closes."""
    target = resolve_output_folder(spark, target, "fidas-closed")

    def compute_medians(changes: DataFrame) -> DataFrame:
        return fidas.compute_minute_medians(standing(changes))

    aggregator = _MinuteWindowAggregator(
        target, CHANGE_SCHEMA, "dtm", delay_minutes, compute_medians
    )

    def ingest_batch(changes: DataFrame, _: DataFrame, batch_id: int) -> None:
        valid_changes = changes.where("reason is null").drop("reason")
        aggregator.journal.add(valid_changes)
        aggregator.announce(valid_changes, batch_id)

    datagrams = pace.feed(spark, data_dir, "fidas_datagrams")
    return aggregator.run(
        spark, partial(follow_frames, datagrams, target, pace, ingest_batch), pace
    )


JOBS = (stream_aurora_closed_minutes, stream_fidas_closed_minutes)
