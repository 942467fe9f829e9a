"""Run streaming queries in micro-batches and persist state between batches."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from airledger.operators.columns import spread
from airledger.session import run_concurrently
from airledger.sinks.tables import (
    get_current_version,
    empty,
    publish,
    read_table_or_empty,
)
from airledger.sources.tables import read_table_stream

FEED_KEY = ("station_id", "seq")

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """Stream trigger settings: run indefinitely at the ``every`` interval, or use ``availableNow`` if it is unset."""

    every: str | None = None
    files_per_batch: int | None = None
    restart_seconds: float = 30

    def feed(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        return read_table_stream(spark, data_dir, name, self.files_per_batch)

    def run(self, writer: DataStreamWriter, folder: str) -> None:
        """Start a streaming query with its checkpoint in ``folder`` and await termination.

        With a processing-time trigger, failures are logged immediately and the query restarts from its checkpoint.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        while True:
            query = (
                writer.option("checkpointLocation", f"{folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )
            try:
                query.awaitTermination()
                return
            except StreamingQueryException:
                if not self.every:
                    raise
                _LOG.exception(
                    "The stream into %s failed, and restarts in %g seconds.",
                    folder,
                    self.restart_seconds,
                )
            finally:
                query.stop()
            time.sleep(self.restart_seconds)

    def repeat(
        self, spark: SparkSession, action: Callable[[], None], folder: str
    ) -> None:
        """Call ``action`` on every trigger, or once if no trigger interval is set."""
        if self.every:
            rate_stream = (
                spark.readStream.format("rate-micro-batch")
                .options(rowsPerBatch=1, numPartitions=1)
                .load()
            )
            self.run(rate_stream.writeStream.foreachBatch(lambda *_: action()), folder)
        else:
            action()

    def follow(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        folder: str,
        parses: bool = True,
    ) -> None:
        """Call ``handler(batch_df, batch_id)`` per micro-batch, distributed across all cores if ``parses`` is true."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(spread(batch_df) if parses else batch_df, batch_id)

        self.run(stream.writeStream.foreachBatch(process_batch), folder)

    def chain(self, spark: SparkSession, *stages: Callable[[], None]) -> None:
        """Run a pipeline of streaming stages, each reading the previous stage's output."""
        if self.every:
            run_concurrently(spark, *stages)
        else:
            for stage in stages:
                stage()


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class BatchStateTable:
    """A small state table written by each micro-batch and read by the next.

    Keyed state would route all of a station's rows through one task. Storing state as a regular
    DataFrame lets the whole cluster process a batch. A replayed batch reads
    the same state as its first attempt.
    """

    path: str
    schema: StructType | str

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return empty(spark, self.schema)
        return read_table_or_empty(
            spark,
            get_current_version(spark, f"{self.path}/{batch_id - 1}"),
            self.schema,
        )

    def leave(self, state_df: DataFrame, batch_id: int) -> None:
        publish(state_df.hint("rebalance"), f"{self.path}/{batch_id}")
