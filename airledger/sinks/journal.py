"""Journals of input rows, used to detect duplicates and recompute changed periods.

Watermarks bound streaming state by dropping late rows and evicting old ones. A journal does
neither: it is a Parquet table with one file per station and period. A load opens the affected files
by name, so its cost does not depend on the age of those periods or the number of previous loads.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger import folders
from airledger.functions.paths import encode_file_name
from airledger.sinks.files import (
    append_batch,
    merge_parquet_files,
    merging,
    read_named_files,
    replace_parquet_files,
)
from airledger.sinks.tables import read_table_or_empty
from airledger.sources.tables import read_parquet_stream


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table of distinct rows at ``path``, with one file per ``owner`` key and ``period`` of the ``time`` column.

    ``period`` is ``hour``, ``day``, ``month`` or ``year``, or a column that evaluates to one of these.
    """

    path: str
    time: str
    period: Column | str = "day"
    owner: tuple[str, ...] = ("station_id",)

    def add(self, df: DataFrame) -> None:
        """Insert the rows that are not already in the table."""
        merge_parquet_files(self._filed(df), self.path, [self.time])

    def replace(self, df: DataFrame, periods_of: DataFrame) -> None:
        """Overwrite the periods present in ``df``, and truncate any other periods present in ``periods_of``."""
        replace_parquet_files(
            self._filed(df), self._filed(periods_of), self.path, [self.time]
        )

    @contextmanager
    def revising(self, df: DataFrame, least: str | None = None) -> Iterator[DataFrame]:
        """Merge ``df`` into the table, and yield all rows for each affected ``owner`` key and period.

        Already stored rows also mark their period as affected, so rerunning a load completes any unfinished work.
        Rows that differ only in the column named by ``least`` are deduplicated, keeping the smallest value.
        """
        with merging(self._filed(df), self.path, [self.time], least) as merged_df:
            yield merged_df.select(*df.columns)

    @contextmanager
    def first_seen(self, df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Merge a micro-batch, and yield the rows not seen in any earlier batch. A retry yields the same rows."""
        batch_df = self._filed(df).withColumn(
            "batch_no", F.lit(batch_id).cast("bigint")
        )
        with merging(batch_df, self.path, [self.time], least="batch_no") as merged_df:
            yield merged_df.filter(F.col("batch_no") == batch_id).select(*df.columns)

    def read(
        self, spark: SparkSession, schema: str, periods_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the whole table, or only the files for each ``owner`` key and period present in ``periods_of``."""
        if periods_of is None:
            return read_table_or_empty(spark, self.path, schema)
        schema_with_file = StructType.fromDDL(f"{schema}, file string")
        return read_named_files(
            self._filed(periods_of), self.path, schema_with_file
        ).drop("file")

    def period_start(self) -> Column:
        return F.call_function("date_trunc", F.lit(self.period), self.time)

    def _filed(self, df: DataFrame) -> DataFrame:
        day, hour = (
            F.date_format(self.period_start(), fmt) for fmt in ("yyyy-MM-dd", "HH")
        )
        encoded_keys = (
            encode_file_name(F.col(name).cast("string")) for name in self.owner
        )
        file_stem = F.concat_ws("-", *encoded_keys, F.lit(self.period), hour)
        return df.withColumn(
            "file",
            F.concat(F.lit("since="), day, F.lit("/"), file_stem, F.lit(".parquet")),
        )


@dataclass(frozen=True)
class Topic:
    """An append-only, file-based topic that delivers each row from one stream to downstream streams exactly once."""

    path: str
    time: str

    def publish(self, df: DataFrame, batch_id: int) -> None:
        with AppendOnlyTable(f"{self.path}/seen", self.time).first_seen(
            df, batch_id
        ) as new_df:
            append_batch(new_df, f"{self.path}/messages", batch_id, [self.time])

    def follow(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        folders.create(spark, f"{self.path}/messages")
        return read_parquet_stream(spark, f"{self.path}/messages", schema)
