"""Corpus table schemas and helpers for materializing intermediate results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.session import configure, cut_lineage, resolve_output_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Default batch sizes are measured in rows, so large text rows would produce oversized batches.
_TEXT_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def tune_for_texts(spark: SparkSession) -> None:
    """Reduce the session's batch sizes for text rows, without overriding user settings."""
    for key, value in _TEXT_BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    configure(spark)
    tune_for_texts(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table in the shared folder, and read it back.

    Unlike a checkpoint, a table gives the planner accurate size statistics and supports column pruning.
    """
    path = resolve_output_folder(df.sparkSession, None, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_small_table(df: DataFrame) -> DataFrame:
    """Checkpoint a table much smaller than the corpus, with one file per core rather than per shuffle partition."""
    return cut_lineage(repartition_per_core(df))


def repartition_per_core(df: DataFrame) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Checkpoint a join input and mark it for broadcast if it has at most ``max_rows``. Assumes bounded row width."""
    df = checkpoint_small_table(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def columns_except(names: Iterable[str], excluded: Iterable[str]) -> list[Column]:
    """Return the named columns that are not in ``excluded`` (case-insensitive), escaping special characters."""
    excluded_lower = {name.lower() for name in excluded}
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in names
        if name.lower() not in excluded_lower
    ]
