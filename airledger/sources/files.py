"""Readers that load raw instrument files from nested folders using the schema of the matching input table.

A file's station ID is parsed from the ``station_id=<number>`` folder in its path. For a single station's
folder, pass ``station_id`` instead. Folder listing and file reads run on the executors.
Every file with a matching extension (case-insensitive) is processed, including empty files.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger import folders
from airledger.functions.flatten import LEAVES_TYPE
from airledger.functions.paths import base_name, percent_decode
from airledger.functions.text import split_lines
from airledger.instruments import avo_files
from airledger.instruments.avo import RAW_VALUES
from airledger.instruments.fidas_files import (
    CELLS_TYPE,
    TIMESTAMP_TYPE,
    from_file_layout,
)
from airledger.session import cut_lineage
from airledger.sources.listing import list_files
from airledger.sources.zips import unzip

# Text files are read in splits of this size so that large files can be processed in parallel.
PART_BYTES = 16 * 2**20
ZIP = r"\.zip"
PARQUET = r"\.parquet"
TEXT_OR_ZIP = r"\.(dat|csv|zip)"
# Either a folder to scan recursively or an existing file listing.
Source = str | DataFrame

_AVO_ARROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "ts_text": pa.string(),
        "ts_time": TIMESTAMP_TYPE,
        "dtm": TIMESTAMP_TYPE,
    }
    | dict.fromkeys(RAW_VALUES, pa.float64())
)
_AVO_TYPES = dict(zip(_AVO_ARROW_SCHEMA.names, _AVO_ARROW_SCHEMA.types))
_FIDAS_ARROW_SCHEMA = pa.schema({"dtm": TIMESTAMP_TYPE, "cells": CELLS_TYPE})
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"file_name": pa.string(), "dtm": TIMESTAMP_TYPE, "leaves": LEAVES_TYPE}
)
# Keep batches small: each is copied several times in transit, and a Python worker retains its peak memory.
_BYTES_PER_BATCH = 2**19


def find_files(spark: SparkSession, source: Source, ending: str = "") -> DataFrame:
    """Return a snapshot listing of the files whose name ends with the regular expression ``ending``."""
    if isinstance(source, DataFrame):
        return source.where(_ends_with(ending))
    return cut_lineage(list_files(spark, source).where(_ends_with(ending)))


def read_csv_lines(
    spark: SparkSession, source: Source, station_id: int | None = None
) -> DataFrame:
    """Read CSV files as numbered lines with the ``ae31_lines`` schema."""
    return read_lines(spark, source, r"\.csv", station_id)


def read_lines(
    spark: SparkSession,
    source: Source,
    ending: str,
    station_id: int | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read text files as ``station_id``, ``file_path``, ``line_no`` and ``line_text``. Invalid UTF-8 becomes U+FFFD.

    A line belongs to the split it starts in. Line offsets are computed by first counting the lines in every split
    except a file's last, so a typical single-split file is opened only once.
    """
    split_starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(part_bytes)
    )
    splits = find_files(spark, source, ending).select(
        "path", "length", F.explode(split_starts).alias("start")
    )
    split_keys = ["path", "start"]
    num_partitions = spark.sparkContext.defaultParallelism
    lines = split_lines(
        _decode_utf8(
            _read_bytes_with_udf(partial(_read_part, part_bytes), F.struct(*split_keys))
        )
    ).alias("lines")
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("path").orderBy("start")
    )
    line_offsets = (
        splits.where(F.col("start") + part_bytes < F.col("length"))
        .repartition(num_partitions, *split_keys)
        .select(*split_keys, lines)
        .select(*split_keys, F.array_size("lines").alias("n_lines"))
        .select(
            "path",
            (F.col("start") + part_bytes).alias("start"),
            cumulative_lines.alias("earlier"),
        )
    )
    return (
        splits.join(line_offsets, split_keys, "left")
        .repartition(num_partitions, *split_keys)
        .select(
            _resolve_station_id("path", station_id),
            "path",
            F.coalesce("earlier", F.lit(0)).alias("earlier"),
            lines,
        )
        .selectExpr(
            "station_id",
            "path",
            "earlier",
            "posexplode_outer(lines) as (position, line_text)",
        )
        .selectExpr(
            "station_id",
            "path as file_path",
            "int(earlier + position + 1) as line_no",
            "line_text",
        )
        .where("line_text is not null")
    )


def read_members(
    spark: SparkSession, source: Source, station_id: int | None = None
) -> DataFrame:
    """Read plain and zipped instrument text files with the output schema of :func:`airledger.sources.zips.unzip`."""
    listing = find_files(spark, source, TEXT_OR_ZIP)
    text_files = listing.where(~_ends_with(ZIP)).select(
        _resolve_station_id("path", station_id),
        F.col("path").alias("file_path"),
        F.lit(True).alias("readable"),
        F.lit(1).alias("member_no"),
        base_name("path").alias("member_name"),
        _decode_utf8(_read_file_content(F.col("path"))).alias("text"),
    )
    return text_files.unionByName(
        unzip(
            to_staged_files(listing.where(_ends_with(ZIP)), station_id), from_paths=True
        )
    )


def read_server_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under the receiving server's root as ``remote_files``; ``listed_at`` is the modification time."""
    relative_path = F.substr("path", F.lit(len(folders.qualified(spark, folder)) + 1))
    return find_files(spark, folder).select(
        relative_path.alias("remote_path"),
        F.col("length").alias("size_bytes"),
        F.col("modified_at").alias("listed_at"),
    )


def read_staging(
    spark: SparkSession, source: Source, station_id: int | None = None, ending: str = ""
) -> DataFrame:
    """List a staging folder with the ``staged_files`` schema."""
    return to_staged_files(find_files(spark, source, ending), station_id)


def to_staged_files(listing: DataFrame, station_id: int | None = None) -> DataFrame:
    """Convert a file listing to the ``staged_files`` schema. Zip files are read only if ``zip_bytes`` is used."""
    return listing.select(
        _resolve_station_id("path", station_id),
        F.col("path").alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modified_at").alias("staged_at"),
        _read_file_content(F.when(_ends_with(ZIP), F.col("path"))).alias("zip_bytes"),
    )


def read_pull_files(
    spark: SparkSession, source: Source, station_id: int | None = None
) -> DataFrame:
    """Read saved sensor portal responses with the ``avo_pulls`` schema; ``seq`` is a hash of the content."""
    pulls = find_files(spark, source, r"\.json").withColumn(
        "body", _decode_utf8(_read_file_content(F.col("path")))
    )
    return pulls.select(
        _resolve_station_id("path", station_id),
        F.xxhash64("body").alias("seq"),
        F.col("modified_at").alias("received_at"),
        "body",
    )


def read_fidas_files(
    spark: SparkSession, source: Source, station_id: int | None = None
) -> DataFrame:
    """Read minute files with one numeric column per field code into the ``fidas_archive`` schema plus ``readable``.

    A row's cells match the columns of its source file, however many there are. An unreadable file yields one empty row.
    """
    df = _decode_parquet_files(
        spark,
        source,
        _FIDAS_ARROW_SCHEMA,
        lambda file: from_file_layout(file.read(use_threads=False)),
    )
    return df.select(_resolve_station_id("file_path", station_id), "*")


def read_avo_files(spark: SparkSession, source: Source) -> DataFrame:
    """Read outdoor sensor files of any schema version as ``avo_archive`` plus ``path``, ``file_name`` and ``readable``.

    ``ts`` is a string in some files and a timestamp in others. An unreadable file yields one empty row. ``path`` is
    the path as listed, and ``file_name`` is resolved as in :func:`decode_file_name`.
    """
    df = _decode_parquet_files(
        spark, source, _AVO_ARROW_SCHEMA, _decode_sensor_file
    ).withColumn("path", F.col("file_path"))
    stored_name = F.when(base_name("path").startswith("~"), F.col("file_name"))
    file_name = F.coalesce(stored_name, percent_decode(base_name("path")))
    return df.withColumns({"file_path": percent_decode("path"), "file_name": file_name})


def read_entry_files(
    spark: SparkSession, source: Source, station_id: int | None = None
) -> DataFrame:
    """Read sensor files with one column per key as ``file_name``, ``dtm`` and each entry's populated ``leaves``.

    An unreadable file yields one empty row with ``readable`` set to false.
    """

    def decode(file: pq.ParquetFile) -> pa.Table:
        table = file.read(use_threads=False)
        entries, _ = avo_files.from_file_layout(table)
        return pa.table(
            [table["file_name"], table["dtm"], [entry.leaves for entry in entries]],
            schema=_ENTRY_ARROW_SCHEMA,
        )

    return _decode_parquet_files(spark, source, _ENTRY_ARROW_SCHEMA, decode).select(
        _resolve_station_id("file_path", station_id), "*"
    )


def decode_file_name(path: Column) -> Column:
    """Return the original file name by percent-decoding it, or by reading it from the file if the name was hashed."""

    def read_stored_name(file_path: str | None) -> bytes | None:
        content = file_path and folders.read_in_task(file_path)
        return (
            content
            and pq.ParquetFile(pa.BufferReader(content))
            .read(["file_name"])[0][0]
            .as_py()
            .encode()
        )

    hashed_path = F.when(base_name(path).startswith("~"), path)
    return F.coalesce(
        _decode_utf8(_read_bytes_with_udf(read_stored_name, hashed_path)),
        percent_decode(base_name(path)),
    )


def sha256_of(path: Column) -> Column:
    """Return the lowercase hex SHA-256 of a file of any size, or null if the path is null or the file is missing."""

    def compute_digest(file_path: str | None) -> bytes | None:
        if file_path is None:
            return None
        file_system, location = folders.get_arrow_filesystem(file_path)
        try:
            with file_system.open_input_file(location) as file:
                return hashlib.file_digest(file, "sha256").digest()
        except FileNotFoundError:
            return None

    return F.lower(F.hex(_read_bytes_with_udf(compute_digest, path)))


def _ends_with(ending: str) -> Column:
    return F.col("path").rlike(rf"(?i){ending}\z")


def _decode_utf8(content: Column) -> Column:
    return F.make_valid_utf8(content.cast("string"))


def _resolve_station_id(path_col: str, station_id: int | None) -> Column:
    if station_id is not None:
        return F.lit(station_id).cast("bigint").alias("station_id")
    parsed_id = F.regexp_extract(path_col, r"/station_id=(-?\d+)/", 1).try_cast(
        "bigint"
    )
    missing_id_error = F.raise_error(
        F.concat(F.lit("No station_id was given, and none is in the path "), path_col)
    )
    return F.coalesce(parsed_id, missing_id_error).alias("station_id")


def _read_file_content(path: Column) -> Column:
    """Return a file's bytes, or null if the path is null or the file was deleted after listing."""
    return _read_bytes_with_udf(
        lambda file_path: file_path and folders.read_in_task(file_path), path
    )


def _read_bytes_with_udf(
    read_fn: Callable[[object], bytes | None], input_col: Column
) -> Column:
    @F.arrow_udf("binary")
    def read_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _read_content_batches(read_fn, batches)

    # Files can change, so mark the UDF nondeterministic to stop a filter on the content from reading them again.
    return read_bytes.asNondeterministic()(input_col)


def _read_content_batches(
    read_fn: Callable[[object], bytes | None], batches: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    """Apply ``read_fn`` to each value lazily, without materializing a whole batch of inputs or file contents."""
    for batch in batches:
        for contents in _batch_by_size(
            (read_fn(value.as_py()) for value in batch),
            lambda content: len(content or b""),
        ):
            yield pa.array(contents, pa.binary())


def _read_part(size: int, part: dict) -> bytes:
    """Read the complete lines that start within a file split."""
    file_system, location = folders.get_arrow_filesystem(part["path"])
    with io.BufferedReader(file_system.open_input_file(location)) as source:
        if part["start"]:
            source.seek(part["start"] - 1)
            source.readline()
        content = source.read(
            max(min(part["start"] + size, source.raw.size()) - source.tell(), 0)
        )
        return (
            content + source.readline()
            if content and not content.endswith(b"\n")
            else content
        )


def _decode_parquet_files(
    spark: SparkSession, source: Source, schema: pa.Schema, decode_fn: Callable
) -> DataFrame:
    """Decode Parquet files one at a time on the executors, for schemas that Spark's built-in reader cannot merge."""
    output_schema = schema.insert(0, pa.field("file_path", pa.string())).append(
        pa.field("readable", pa.bool_())
    )

    def decode_file(path: str) -> pa.Table:
        content = folders.read_in_task(path) or b""
        try:
            table = decode_fn(pq.ParquetFile(pa.BufferReader(content)))
        except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
            return pa.Table.from_pylist(
                [{"file_path": path, "readable": False}], output_schema
            )
        return pa.table(
            [pa.repeat(path, len(table)), *table.columns, pa.repeat(True, len(table))],
            schema=output_schema,
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for tables in _batch_by_size(
            map(decode_file, paths), lambda table: table.nbytes
        ):
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    return find_files(spark, source, PARQUET).mapInArrow(
        decode_batches, from_arrow_schema(output_schema)
    )


def _batch_by_size(items: Iterable, size_fn: Callable[[object], int]) -> Iterator[list]:
    buffer, size = [], 0
    for item in items:
        buffer.append(item)
        size += size_fn(item)
        if size >= _BYTES_PER_BATCH:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _decode_sensor_file(file: pq.ParquetFile) -> pa.Table:
    table = file.read(use_threads=False)
    columns_by_name = dict(zip(table.column_names, table.columns))
    if "ts" in columns_by_name:
        columns_by_name[
            (
                "ts_time"
                if pa.types.is_timestamp(columns_by_name["ts"].type)
                else "ts_text"
            )
        ] = columns_by_name["ts"]
    # Fields that the sensor sometimes sends as text are stored as JSON. Keep only their numeric values.
    for name in (
        field.name
        for field in table.schema
        if field.name in RAW_VALUES and avo_files.is_json_field(field)
    ):
        columns_by_name[name] = pc.if_else(
            pc.match_substring_regex(columns_by_name[name], "^[-0-9I]"),
            columns_by_name[name],
            None,
        )
    columns = [
        _cast_if_needed(columns_by_name.get(name), arrow_type, len(table))
        for name, arrow_type in _AVO_TYPES.items()
    ]
    return pa.Table.from_arrays(columns, schema=_AVO_ARROW_SCHEMA)


def _cast_if_needed(
    column: pa.ChunkedArray | None, arrow_type: pa.DataType, num_rows: int
) -> pa.Array | pa.ChunkedArray:
    """Cast a column, or null-fill a missing one. Skip no-op casts, which cost as much as the read on small files."""
    if column is None:
        return pa.nulls(num_rows, arrow_type)
    return column if column.type == arrow_type else column.cast(arrow_type, safe=False)
