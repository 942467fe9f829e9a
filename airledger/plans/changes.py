"""Change data capture for compiled datasets, so downstream copies and aggregates need no full reload.

Each run publishes one *delta* as the next version of the ``changes`` table, with its checkpoint in the table metadata.
An interrupted run therefore commits nothing, and the committed deltas always add up to a version of the compiled data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.session import configure, resolve_output_folder
from airledger.sinks.editions import TableSnapshot
from airledger.sinks.tables import (
    list_committed_versions,
    get_current_version,
    publish,
    read_table_metadata,
    read_version_schema,
)


def compiled_changes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Return the rows inserted into or deleted from a compiled table since this job last ran.

    ``data_dir`` is the target of an incremental folder compile. ``change`` is positive for an insert and negative
    for a delete, so an update produces two rows. A row that only moved to another file produces none.
    The first run returns all rows, or the changes ``since`` a version the consumer already has, such as ``v000007``.
    """
    configure(spark)
    path = f"{resolve_output_folder(spark, target, 'changes')}/changes"
    snapshot = TableSnapshot.current(spark, f"{data_dir}/compiled")
    last_version = read_table_metadata(spark, path).get("until", since)
    delta = snapshot.changes_since(
        TableSnapshot.open(spark, snapshot.path, last_version)
    ).drop("month")
    if last_version == snapshot.version:
        return delta
    return publish(
        delta.hint("rebalance"),
        path,
        note={"since": last_version, "until": snapshot.version},
    )


def read_changes(spark: SparkSession, target: str) -> DataFrame:
    """Read all committed deltas, adding each row's version number as the ``delta`` column."""
    path = f"{target}/changes"
    reader = spark.read.schema(
        read_version_schema(spark, get_current_version(spark, path))
    )
    version_number = F.regexp_extract(
        "_metadata.file_path", r"/v(\d+)/[^/]*\z", 1
    ).cast("int")
    return reader.parquet(*list_committed_versions(spark, path)).withColumn(
        "delta", version_number
    )


JOBS = (compiled_changes,)
