"""Read and write Parquet tables that are either appended to or replaced by a new version."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger import folders
from airledger.functions.times import month_key
from airledger.session import cached

# A load that affects more partitions than this skips partition pruning and is compared against the whole table.
MAX_PRUNED_PARTITIONS = 2000

# A set of partitions, each a tuple with one folder name per partition level.
Partitions = set[tuple[str, ...]]

# Partition manifest. A version with this file stores no data itself and only references the folders that do.
PARTITION_LIST = "_partitions.json"

_COMPLETE = "_COMPLETE"
_SCHEMA_FILE = "_schema.json"
_METADATA_FILE = "_note.json"


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return (
        spark.range(0)
        .select(F.inline(F.array(F.lit(None).cast(_as_struct(schema).toNullable()))))
        .limit(0)
    )


def read_table_or_empty(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    only: Partitions | None = None,
) -> DataFrame:
    """Read a table with columns in ``schema`` order, or return an empty DataFrame if nothing has been written.

    Pass the result of :func:`touched_partitions` as ``only`` to read those partitions without listing the others.
    """
    paths = (
        list(_partition_folders(spark, path, {()} if only is None else only))
        if folders.exists(spark, path)
        else []
    )
    return read_folders(spark, path, schema, paths)


def read_folders(
    spark: SparkSession, path: str, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read the given folders of the table at ``path``, or return an empty DataFrame if ``paths`` is empty."""
    schema = _as_struct(schema)
    if not paths:
        return empty(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*paths)
        .to(schema.toNullable())
    )


def touched_partitions(df: DataFrame, *columns: str) -> Partitions | None:
    """Return the partitions present in ``df``, or None if there are too many or a partition value is null or empty."""
    partition_values_df = df.select(
        *(F.col(column).cast("string") for column in columns)
    )
    distinct_values = (
        partition_values_df.distinct().coalesce(1).take(MAX_PRUNED_PARTITIONS + 1)
    )
    if len(distinct_values) > MAX_PRUNED_PARTITIONS or not all(
        map(all, distinct_values)
    ):
        return None
    return {
        tuple(f"{column}={value}" for column, value in zip(columns, values))
        for values in distinct_values
    }


def _partition_folders(
    spark: SparkSession, path: str, wanted: Partitions
) -> Iterator[str]:
    if () in wanted:
        yield path
    elif wanted:
        for name in folders.list_directory(spark, path):
            subpartitions = {
                levels[1:] for levels in wanted if levels[0] == unquote(name)
            }
            yield from _partition_folders(spark, f"{path}/{name}", subpartitions)


def anti_join(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows whose ``key`` (all columns by default) is not in ``existing_df``, using null-safe equality."""
    join_key = F.struct(*(key or df.columns))
    return df.join(
        existing_df.select(join_key.alias("_stored")),
        join_key == F.col("_stored"),
        "left_anti",
    )


def append(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    in_ranges: bool = False,
) -> None:
    """Append sorted files to a table. Large partitions are split across tasks.

    With ``in_ranges``, rows are range-partitioned so that the sort order also holds across a partition's
    new files. This costs an extra pass to sample the rows.
    """
    sort_cols = [*partition_by, *sort_by]
    if in_ranges:
        df = df.repartitionByRange(*sort_cols)
    elif partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = (
        (df.sortWithinPartitions(*sort_cols) if sort_cols else df)
        .write.mode("append")
        .partitionBy(*partition_by)
    )
    # With committer algorithm v1, the next job would also commit the output left behind by a killed job.
    writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)


def append_new(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    key: Sequence[str] | None = None,
    in_ranges: bool = False,
) -> None:
    """Append the rows that are not yet in the table. ``df`` must already be deduplicated.

    Existing files are never modified, so an interrupted load loses no data and reruns are
    idempotent. Rows are compared only against the affected partitions, so ``key`` must
    determine the partition.
    """
    spark = df.sparkSession
    if not folders.list_directory(spark, path):
        append(df, path, partition_by, sort_by, in_ranges)
        return
    with cached(df):
        existing_df = read_table_or_empty(
            spark, path, df.schema, touched_partitions(df, *partition_by)
        )
        append(anti_join(df, existing_df, key), path, partition_by, sort_by, in_ranges)


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version folder under ``path``, and commit it as the current version when the ``with`` block exits.

    Until then, or if the block fails, readers continue to see the previous version.
    """
    version = (
        max((int(name[1:]) for name in _list_versions(spark, path)), default=0) + 1
    )
    folder = f"{path}/v{version:06d}"
    folders.create(spark, folder)
    yield folder
    folders.write_text(spark, f"{folder}/{_COMPLETE}", "")


def get_current_version(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest committed version."""
    if (folder := find_current_version(spark, path)) is None:
        raise FileNotFoundError(f"Nothing has been published at {path}.")
    return folder


def find_current_version(spark: SparkSession, path: str) -> str | None:
    """Like :func:`get_current_version`, but return None if no version has been committed."""
    return next(list_committed_versions(spark, path), None)


def list_committed_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Return the folders of all committed versions, newest first."""
    versions = (f"{path}/{name}" for name in reversed(_list_versions(spark, path)))
    return (
        folder for folder in versions if folders.exists(spark, f"{folder}/{_COMPLETE}")
    )


def describe_version(
    spark: SparkSession, folder: str, schema: StructType, note: dict | None = None
) -> None:
    """Write a new version's schema and optional lineage metadata (``note``) for the job's next run."""
    folders.write_text(spark, f"{folder}/{_SCHEMA_FILE}", schema.json())
    if note:
        folders.write_text(spark, f"{folder}/{_METADATA_FILE}", json.dumps(note))


def read_version_schema(spark: SparkSession, folder: str) -> StructType:
    return StructType.fromJson(
        json.loads(folders.read_text(spark, f"{folder}/{_SCHEMA_FILE}"))
    )


def read_table_metadata(spark: SparkSession, path: str) -> dict:
    """Return the metadata of a table's current version, or an empty dict if there is none."""
    folder = find_current_version(spark, path)
    return read_version_metadata(spark, folder) if folder else {}


def read_version_metadata(spark: SparkSession, folder: str) -> dict:
    has_metadata = folders.exists(spark, f"{folder}/{_METADATA_FILE}")
    return (
        json.loads(folders.read_text(spark, f"{folder}/{_METADATA_FILE}"))
        if has_metadata
        else {}
    )


def publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    note: dict | None = None,
) -> DataFrame:
    """Replace the whole table by writing a new version, and return that version read back from storage."""
    spark = df.sparkSession
    with new_version(spark, path) as folder:
        append(df, folder, partition_by, sort_by, in_ranges=bool(sort_by))
        describe_version(spark, folder, df.schema, note)
    return read_table_or_empty(spark, folder, df.schema)


def publish_validation_errors(
    errors_df: DataFrame, path: str, loaded_files_df: DataFrame | None = None
) -> DataFrame:
    """Publish file validation errors, replacing the previous ones so that corrected files drop out.

    For a partial load, ``loaded_files_df`` has the columns identifying the loaded files; other files' errors are kept.
    """
    spark = errors_df.sparkSession
    if loaded_files_df is not None and find_current_version(spark, path):
        existing_df = read_published(spark, path)
        errors_df = anti_join(
            existing_df, loaded_files_df.distinct(), loaded_files_df.columns
        ).unionByName(errors_df)
        if (
            existing_df.exceptAll(errors_df)
            .union(errors_df.exceptAll(existing_df))
            .isEmpty()
        ):
            return existing_df
    return publish(errors_df.hint("rebalance"), path)


def publish_by_month(
    df: DataFrame,
    path: str,
    owner: Sequence[str],
    sort_by: Sequence[str] = ("dtm",),
    incremental: bool = False,
    period: Column | str = "month",
) -> DataFrame:
    """Write compiled rows partitioned by the ``owner`` columns and the month of ``dtm``, and return the table.

    The default is a full refresh, which picks up corrected and removed source files. An ``incremental`` load takes
    deduplicated rows, appends those missing from the current version, and reads only the affected partitions.
    Sparse series can use a longer ``period``, which is stored in the partition of its first month.
    """
    spark = df.sparkSession
    partition_by = [*owner, "month"]
    with_month_df = df.withColumn("month", month_key("dtm", period))
    if incremental and (folder := find_current_version(spark, path)):
        if folders.exists(spark, f"{folder}/{PARTITION_LIST}"):
            raise ValueError(
                f"{path} follows a folder of files, and takes no other loads."
            )
        append_new(with_month_df, folder, partition_by, sort_by, in_ranges=True)
        return read_table_or_empty(spark, folder, df.schema)
    return publish(with_month_df, path, partition_by, sort_by).drop("month")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read a table's current version. If it has no stored schema, merge the file schemas and sort columns by name."""
    folder = get_current_version(spark, path)
    if not folders.exists(spark, f"{folder}/{_SCHEMA_FILE}"):
        merged_df = spark.read.parquet(folder, mergeSchema=True)
        return merged_df.to(
            StructType(sorted(merged_df.schema, key=lambda field: field.name))
        )
    if not folders.exists(spark, f"{folder}/{PARTITION_LIST}"):
        return read_table_or_empty(spark, folder, read_version_schema(spark, folder))
    manifest = json.loads(folders.read_text(spark, f"{folder}/{PARTITION_LIST}"))
    return read_folders(
        spark,
        path,
        read_version_schema(spark, folder),
        [f"{path}/{partition}" for partition in manifest],
    )


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    names = [
        name
        for name in folders.list_directory(spark, path)
        if re.fullmatch(r"v\d+", name)
    ]
    return sorted(names, key=lambda name: int(name[1:]))


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
