"""Write files with exact names, such as ``ae31-2024082510.csv``, from the executors.

The ``file`` column holds each row's target path, relative to the output folder. Rows are partitioned
by file and sorted; a task then streams them to a hidden temporary file and renames it. Writes are
therefore atomic for readers and idempotent when a task or batch is retried.
"""

from __future__ import annotations

import io
import posixpath
import re
import shutil
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger import folders
from airledger.functions.paths import partitioned_parquet_path
from airledger.functions.runs import find_run_boundaries
from airledger.operators.columns import prevent_static_broadcast
from airledger.session import cached, meanwhile, resolve_shared_path
from airledger.sources.listing import list_files

_ROWS_PER_BATCH_FILE = 1_000_000
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_text_files(
    lines: DataFrame,
    folder: str,
    order: Sequence[str],
    header: str | None = None,
    staging: str | None = None,
) -> None:
    """Write the ``line`` column to each target ``file``, with a zipped copy under ``staging`` if given."""
    roots = _resolve_shared_paths(lines, folder, staging)

    def write_file(file: str, chunks: Iterable[pa.RecordBatch]) -> None:
        with ExitStack() as stack:
            outputs = [stack.enter_context(replacing(roots[0], file))]
            for root in roots[1:]:
                zip_stream = stack.enter_context(
                    replacing(root, posixpath.splitext(file)[0] + ".zip")
                )
                archive = stack.enter_context(
                    zipfile.ZipFile(zip_stream, "w", zipfile.ZIP_DEFLATED)
                )
                outputs.append(
                    stack.enter_context(
                        archive.open(posixpath.basename(file), "w", force_zip64=True)
                    )
                )
            pending_header = [] if header is None else [header]
            for chunk in chunks:
                data = "\n".join(
                    [*pending_header, *chunk["line"].to_pylist(), ""]
                ).encode()
                pending_header = []
                for output in outputs:
                    output.write(data)

    for_each_file(lines, order, write_file, columns=["line"])


def write_parquet_files(
    rows: DataFrame, folder: str, order: Sequence[str], staging: str | None = None
) -> None:
    """Overwrite each target ``file`` with its rows, with a copy under ``staging`` if given."""
    for_each_file(
        rows,
        order,
        partial(_write_parquet, _resolve_shared_paths(rows, folder, staging)),
    )


def _write_parquet(
    roots: Sequence[str], file: str, chunks: Iterable[pa.RecordBatch]
) -> None:
    # ExitStack unwinds in reverse order, so the staging copy is committed before the main file.
    with ExitStack() as stack:
        outputs = [stack.enter_context(replacing(root, file)) for root in roots]
        writers = None
        for chunk in chunks:
            writers = writers or [
                stack.enter_context(pq.ParquetWriter(out, chunk.schema))
                for out in outputs
            ]
            for writer in writers:
                writer.write_batch(chunk)


def write_period_files(
    rows: DataFrame,
    folder: str,
    prefix: str,
    time_col: str,
    period: str,
    staging: str | None = None,
) -> None:
    """Overwrite one Parquet file per station and hour, day or month present in ``rows``, sorted by ``time_col``."""
    write_parquet_files(
        rows.withColumn("file", partitioned_parquet_path(prefix, time_col, period)),
        folder,
        [time_col],
        staging,
    )


def write_empty_files(files_df: DataFrame, folder: str, schema: StructType) -> None:
    """Write each ``file`` as an empty Parquet file, for periods that no longer have any rows."""
    (root,), empty_table = (
        _resolve_shared_paths(files_df, folder),
        to_arrow_schema(schema).empty_table(),
    )

    def write_file(file: str, _: Iterable[pa.RecordBatch]) -> None:
        with replacing(root, file) as output:
            pq.write_table(empty_table, output)

    for_each_file(files_df, [], write_file)


def replace_parquet_files(
    rows: DataFrame, stale_df: DataFrame, folder: str, order: Sequence[str]
) -> None:
    """Overwrite each target ``file`` with its rows, and truncate any other files listed in ``stale_df``."""
    write_parquet_files(rows, folder, order)
    write_empty_files(
        stale_df.select("file").subtract(rows.select("file")),
        folder,
        rows.drop("file").schema,
    )


def merge_parquet_files(
    rows: DataFrame, folder: str, order: Sequence[str], staging: str | None = None
) -> None:
    """Insert missing rows into each target ``file``. Files with no new rows are not rewritten.

    Existing files are opened by name at task run time. Retries are idempotent: a file that was
    already replaced only has extra rows that the retry would have inserted anyway.
    """
    with _merged(rows, folder) as merged_df:
        write_parquet_files(_filter_changed_files(merged_df), folder, order, staging)


@contextmanager
def merging(
    rows: DataFrame, folder: str, order: Sequence[str], least: str | None = None
) -> Iterator[DataFrame]:
    """Merge like :func:`merge_parquet_files`, and yield all rows of the target files, changed or not.

    The files are written concurrently with the ``with`` block and are complete when it exits.
    Rows that differ only in the column named by ``least`` are deduplicated, keeping the smallest value.
    """
    with _merged(rows, folder, least) as merged_df, cached(merged_df):
        with meanwhile(
            rows.sparkSession,
            lambda: write_parquet_files(
                _filter_changed_files(merged_df), folder, order
            ),
        ):
            yield merged_df.drop("_gains")


def _filter_changed_files(merged_df: DataFrame) -> DataFrame:
    return merged_df.where("_gains").drop("_gains")


@contextmanager
def _merged(
    rows: DataFrame, folder: str, least: str | None = None
) -> Iterator[DataFrame]:
    """Yield the target files' incoming and existing rows, deduplicated. ``_gains`` flags files with new rows."""
    tiebreak_cols = [least] if least else []
    key_cols = rows.drop(*tiebreak_cols).columns
    if not folders.exists(rows.sparkSession, folder):
        grouped = rows.repartition("file").groupBy(*key_cols)
        yield grouped.agg(
            *(F.min(name).alias(name) for name in tiebreak_cols),
            F.lit(True).alias("_gains"),
        )
        return
    with cached(rows):
        existing_df = read_named_files(rows, folder, rows.schema).withColumn(
            "_is_new", F.lit(False)
        )
        combined_df = existing_df.unionByName(
            rows.withColumn("_is_new", F.lit(True))
        ).repartition("file")
        deduplicated_df = combined_df.groupBy(*key_cols).agg(
            F.min(F.struct(*tiebreak_cols, "_is_new")).alias("_winner")
        )
        has_new_rows = F.max("_winner._is_new").over(Window.partitionBy("file"))
        yield deduplicated_df.select(
            *key_cols,
            *(f"_winner.{name}" for name in tiebreak_cols),
            has_new_rows.alias("_gains"),
        )


def append_batch(
    rows: DataFrame,
    folder: str,
    batch_id: int,
    key_cols: Sequence[str],
    below: Column | None = None,
) -> None:
    """Append a micro-batch as new files, hash-partitioned and sorted by ``key_cols``, in optional subfolder ``below``.

    A retry writes only the missing files, so a file never changes while it is being read.
    """
    (root,) = _resolve_shared_paths(rows, folder)

    def write_if_missing(file: str, chunks: Iterable[pa.RecordBatch]) -> None:
        if get_file_size_in_task(root, file) is None:
            _write_parquet([root], file, chunks)

    with cached(rows):
        if row_count := rows.count():
            bucket = F.pmod(
                F.xxhash64(*key_cols), F.lit(row_count // _ROWS_PER_BATCH_FILE + 1)
            )
            file_name = F.concat(
                F.lit(f"batch-{batch_id:09d}-"), bucket, F.lit(".parquet")
            )
            for_each_file(
                rows.withColumn("file", F.concat_ws("/", F.lit(below), file_name)),
                key_cols,
                write_if_missing,
            )


def write_partitions(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    is_range_partitioned: bool = False,
) -> set[str]:
    """Write a partitioned Parquet table to a new folder, and return the relative partition paths.

    Large partitions are split across tasks, with their files ordered by ``sort_by``. Unlike Spark's built-in
    writer, this creates no per-partition temporary folders and needs no file listing afterwards.
    Set ``is_range_partitioned`` to skip the shuffle if rows are range-partitioned by ``partition_by`` and ``sort_by``.
    """
    (root,), keys = _resolve_shared_paths(rows, folder), list(partition_by)

    def split_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            data = batch.drop_columns(keys)
            for start, end in pairwise(
                find_run_boundaries(batch.select(keys)).tolist()
            ):
                yield "/".join(
                    _partition_folder(key, batch[key][start].as_py()) for key in keys
                ), data[start:end]

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05d}.parquet"
        for partition, chunks in groupby(
            split_by_partition(batches), key=itemgetter(0)
        ):
            _write_parquet(
                [root], f"{partition}/{file_name}", map(itemgetter(1), chunks)
            )
            yield pa.record_batch({"partition": [partition]})

    if not is_range_partitioned:
        rows = (
            rows.repartitionByRange(*keys, *sort_by)
            if sort_by
            else rows.hint("rebalance", *keys)
        )
    sorted_df = rows.sortWithinPartitions(*keys, *sort_by).withColumns(
        {key: F.col(key).cast("string") for key in keys}
    )
    return {
        partition
        for (partition,) in sorted_df.mapInArrow(
            write_batches, "partition string"
        ).collect()
    }


def _partition_folder(column: str, value: str | None) -> str:
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or "__HIVE_DEFAULT_PARTITION__"
    )
    return f"{column}={escaped}"


def copy_changed_files(spark: SparkSession, source: str, folder: str) -> None:
    """Copy files from ``source`` to the same paths under ``folder``, unless a newer copy of the same size exists."""
    source_root = folders.qualified(spark, source)
    target_root = resolve_shared_path(spark, folder)

    def list_relative_files(path: str) -> DataFrame:
        folders.create(spark, path)
        return list_files(spark, path).selectExpr(
            f"substr(path, {len(path) + 2}) as file", "length", "modified_at"
        )

    def copy_file(file: str, _: Iterable[pa.RecordBatch]) -> None:
        file_system, path = _resolve(source_root, file)
        with file_system.open_input_file(path) as input_file, replacing(
            target_root, file
        ) as output:
            shutil.copyfileobj(input_file, output)

    target_df = list_relative_files(target_root).withColumnRenamed(
        "modified_at", "copied_at"
    )
    changed_df = (
        list_relative_files(source_root)
        .join(target_df, ["file", "length"], "left")
        .where("copied_at is null or copied_at <= modified_at")
    )
    for_each_file(changed_df, [], copy_file)


def for_each_file(
    rows: DataFrame,
    order: Sequence[str],
    write_file: Callable[[str, Iterable[pa.RecordBatch]], None],
    columns: Sequence[str] | None = None,
) -> None:
    """Call ``write_file(file, chunks)`` once per file on the executors, without buffering whole files in memory."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, chunks in groupby(_split_batches_by_file(batches), key=itemgetter(0)):
            write_file(file, map(itemgetter(1), chunks))
        yield from ()

    sorted_df = rows.repartition("file").sortWithinPartitions("file", *order)
    if columns:
        sorted_df = sorted_df.select("file", *columns)
    sorted_df.mapInArrow(write_batches, "file string").write.format("noop").mode(
        "append"
    ).save()


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        data = batch.drop_columns("file")
        start = 0
        for file, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield file, data.slice(start, end - start)
            start = end


def read_named_files(rows: DataFrame, folder: str, schema: StructType) -> DataFrame:
    """Read each ``file`` referenced in ``rows`` without listing the folder. ``schema`` must include ``file``."""
    (root,), schema = _resolve_shared_paths(rows, folder), schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            file_system, path = _resolve(root, file)
            if file_system.get_file_info(path).is_file:
                with file_system.open_input_file(path) as input_file:
                    for chunk in pq.ParquetFile(input_file).iter_batches(
                        use_threads=False
                    ):
                        chunk_with_file = chunk.append_column(
                            "file", pa.repeat(file, len(chunk))
                        )
                        yield chunk_with_file.select(arrow_schema.names).cast(
                            arrow_schema
                        )

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return prevent_static_broadcast(
        rows.select("file")
        .distinct()
        .repartition(parallelism, "file")
        .mapInArrow(read_files, schema)
    )


def _resolve_shared_paths(rows: DataFrame, *paths: str | None) -> list[str]:
    return [resolve_shared_path(rows.sparkSession, path) for path in paths if path]


def _resolve(root: str, file: str) -> tuple[fs.FileSystem, str]:
    if not set(file.split("/")).isdisjoint({"", ".", ".."}):
        raise ValueError(f"{file!r} is no plain relative path.")
    file_system, base_path = folders.get_arrow_filesystem(root)
    return file_system, f"{base_path}/{file}"


def zip_lines(member: str, lines: Iterable[str]) -> bytes:
    """Build a ZIP archive with one text file. The write time is not stored, so the output is deterministic."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            zipfile.ZipInfo(member), "\n".join([*lines, ""]), zipfile.ZIP_DEFLATED
        )
    return buffer.getvalue()


def to_parquet_bytes(table: pa.Table) -> pa.Buffer:
    """Serialize a small, wide table to Parquet, with statistics only for ``dtm``."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, use_dictionary=False, write_statistics=["dtm"])
    return buffer.getvalue()


def get_file_size_in_task(root: str, file: str) -> int | None:
    """Return the file size in bytes, or None if the file does not exist."""
    file_system, path = _resolve(root, file)
    file_info = file_system.get_file_info(path)
    return file_info.size if file_info.is_file else None


def write_in_task(root: str, file: str, content: bytes | pa.Buffer) -> None:
    with replacing(root, file) as output:
        output.write(content)


@contextmanager
def replacing(root: str, file: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream whose content atomically replaces ``file`` when the ``with`` block succeeds."""
    file_system, path = _resolve(root, file)
    parent = posixpath.dirname(path)
    file_system.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
    output = file_system.open_output_stream(temp_path, compression=None)
    try:
        with output:
            yield output
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)
