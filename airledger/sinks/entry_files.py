"""Write flattened sensor entries with one column per key, for any number of keys.

Keys are never collected to the driver, and no query plan has per-key expressions. Each task builds its files' schemas.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial
from operator import attrgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger import folders
from airledger.functions.names import column_name
from airledger.functions.paths import encode_file_name
from airledger.instruments import avo
from airledger.instruments.avo_files import (
    JSON,
    NON_VALUE_COLUMNS,
    Entry,
    ColumnSpec,
    extract_entries,
    from_file_layout,
    infer_column_specs,
    to_file_layout,
)
from airledger.session import resolve_shared_path
from airledger.sinks.files import for_each_file, to_parquet_bytes, write_in_task
from airledger.sinks.tables import (
    append,
    get_current_version,
    describe_version,
    new_version,
    read_table_or_empty,
)

# Roll over to a new file at this many cells, nulls included, so that sparse keys cost no more than their leaves.
CELLS_PER_FILE = 2**21
KEYS_SCHEMA = """site string, flat_name string, column_name string, stored_as string, kinds string, n_values bigint,
    first_dtm timestamp, last_dtm timestamp"""

# File metadata key listing the merged pulls as (received_at, seq), for modes where the data alone cannot identify them.
_PULLS_METADATA_KEY = b"airledger.pulls"


def build_key_catalog(entries: DataFrame) -> DataFrame:
    """Return one row per site and flattened key, with its ``kinds``, value count, time range and output column."""

    @F.arrow_udf("string")
    def to_column_names(flat_names: pa.Array, has_case_collision: pa.Array) -> pa.Array:
        pairs = zip(flat_names.to_pylist(), has_case_collision.to_pylist())
        return pa.array(
            [
                column_name(name, NON_VALUE_COLUMNS, collides)
                for name, collides in pairs
            ],
            pa.string(),
        )

    case_variant_count = F.count("*").over(
        Window.partitionBy("site", F.lower("flat_name"))
    )
    stored_as = f"if(size(kinds) > 1 or array_contains(kinds, 'list'), '{JSON}', coalesce(get(kinds, 0), 'number'))"
    return (
        entries.select("site", "dtm", F.inline("leaves"))
        .groupBy("site", "flat_name", F.nullif("kind", F.lit("null")).alias("kind"))
        .agg(
            F.count("*").alias("n_values"),
            F.min("dtm").alias("first_dtm"),
            F.max("dtm").alias("last_dtm"),
        )
        .groupBy("site", "flat_name")
        .agg(
            F.sort_array(F.collect_list("kind")).alias("kinds"),
            F.expr("sum(if(kind is null, 0, n_values)) as n_values"),
            F.min("first_dtm").alias("first_dtm"),
            F.max("last_dtm").alias("last_dtm"),
        )
        .withColumn("has_twin", case_variant_count > 1)
        .withColumns(
            {
                "column_name": to_column_names("flat_name", "has_twin"),
                "stored_as": F.expr(stored_as),
            }
        )
        .withColumn("kinds", F.array_join("kinds", ","))
        .select(
            "site",
            "flat_name",
            "column_name",
            "stored_as",
            "kinds",
            "n_values",
            "first_dtm",
            "last_dtm",
        )
    )


def publish_by_site(entries: DataFrame, path: str) -> None:
    """Publish rows of ``site``, ``granularity``, ``dtm`` and ``leaves`` as time-sorted files, plus their key catalog.

    Each file has columns only for the keys it contains. The catalog assigns each key the same name and type across a
    site's files, so :func:`read_site` can read them as one table, with nulls where a key did not exist yet.
    """
    spark = entries.sparkSession
    period = F.when(F.col("granularity") == "instant", "day").otherwise(
        avo.storage_period()
    )
    period_start = F.date_format(
        F.call_function("date_trunc", period, "dtm"), "yyyyMMdd"
    )
    series = F.format_string(
        "site_key=%s/granularity=%s/%s",
        encode_file_name("site"),
        "granularity",
        period_start,
    )
    entries_with_file = entries.select(series.alias("file"), "site", "dtm", "leaves")
    with new_version(spark, path) as folder:
        append(
            build_key_catalog(entries),
            f"{folder}/_catalog/keys",
            sort_by=["site", "flat_name"],
        )
        file_keys = entries_with_file.select(
            "file", "site", F.explode("leaves.flat_name").alias("flat_name")
        ).distinct()
        column_specs = file_keys.join(
            _read_version_catalog(spark, folder).select(
                "site", "flat_name", *ColumnSpec._fields
            ),
            ["site", "flat_name"],
        )
        # Column spec rows have a null dtm, so they sort before the file's entries.
        rows = entries_with_file.unionByName(column_specs, allowMissingColumns=True)
        for_each_file(
            rows,
            ["dtm", "leaves"],
            partial(_write_series, resolve_shared_path(spark, folder)),
        )
        describe_version(spark, folder, entries.drop("leaves").schema)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the key catalog written by :func:`publish_by_site`. See :func:`build_key_catalog` for its contents."""
    return _read_version_catalog(spark, get_current_version(spark, path))


def read_site(spark: SparkSession, path: str, site: str) -> DataFrame:
    """Read a site's published entries, with one column per key."""
    folder = get_current_version(spark, path)
    catalog_rows = (
        _read_version_catalog(spark, folder)
        .where(F.col("site") == site)
        .select("flat_name", *ColumnSpec._fields)
        .collect()
    )
    layout = to_file_layout(
        [],
        {
            flat_name: ColumnSpec(*spec_fields)
            for flat_name, *spec_fields in catalog_rows
        },
    )
    (site_key,) = spark.range(1).select(encode_file_name(F.lit(site))).first()
    reader = spark.read.schema(
        from_arrow_schema(layout.schema).add("granularity", "string")
    )
    return reader.parquet(f"{folder}/site_key={site_key}")


def _read_version_catalog(spark: SparkSession, version_folder: str) -> DataFrame:
    return read_table_or_empty(spark, f"{version_folder}/_catalog/keys", KEYS_SCHEMA)


def _write_series(root: str, series: str, chunks: Iterable[pa.RecordBatch]) -> None:
    column_specs, sites = {}, set()

    def iter_entries() -> Iterator[Entry]:
        for chunk in chunks:
            n_keys = chunk["dtm"].null_count
            for row in (
                chunk[:n_keys]
                .select(["site", "flat_name", *ColumnSpec._fields])
                .to_pylist()
            ):
                sites.add(row["site"])
                column_specs[row["flat_name"]] = ColumnSpec(
                    row["column_name"], row["stored_as"]
                )
            yield from extract_entries(chunk[n_keys:])

    for part_no, (part, flat_names) in enumerate(_split_into_parts(iter_entries())):
        table = to_file_layout(part, {name: column_specs[name] for name in flat_names})
        content = to_parquet_bytes(
            table.append_column("site", pa.repeat(*sites, len(table)))
        )
        write_in_task(root, f"{series}-{part_no:04d}.parquet", content)


def _split_into_parts(
    entries: Iterable[Entry],
) -> Iterator[tuple[list[Entry], set[str]]]:
    part, flat_names = [], set()
    for entry in entries:
        part.append(entry)
        flat_names.update(leaf.flat_name for leaf in entry.leaves)
        if len(part) * len(flat_names) >= CELLS_PER_FILE:
            yield part, flat_names
            part, flat_names = [], set()
    if part:
        yield part, flat_names


def merge_pulls(
    entries: DataFrame,
    folder: str,
    staging: str,
    append_mode: bool = True,
    deduplicate: bool = True,
) -> None:
    """Merge flattened entries into their target ``file``, and copy files whose entries changed to ``staging``.

    If ``append_mode`` is false, each file keeps only its latest pull. Replaying a pull is idempotent in every mode.
    """
    archive_root, staging_root = (
        resolve_shared_path(entries.sparkSession, path) for path in (folder, staging)
    )

    def merge_file(file: str, chunks: Iterable[pa.RecordBatch]) -> None:
        existing_entries, flat_names, existing_pulls = _read(f"{archive_root}/{file}")
        pulls, flat_names = set(existing_pulls), set(flat_names)
        entries_by_key = {
            entry if deduplicate else index: entry
            for index, entry in enumerate(existing_entries)
        }
        for chunk in chunks:
            pull_ids = zip(
                *(
                    chunk[name].cast(pa.int64()).to_pylist()
                    for name in ("received_at", "seq")
                )
            )
            for pull, entry_no, entry in zip(
                pull_ids, chunk["entry_no"].to_pylist(), extract_entries(chunk)
            ):
                if not append_mode and all(pull > other for other in pulls):
                    pulls, flat_names, entries_by_key = {pull}, set(), {}
                if pull not in existing_pulls and (append_mode or pull in pulls):
                    pulls.add(pull)
                    flat_names.update(leaf.flat_name for leaf in entry.leaves)
                    entries_by_key.setdefault(
                        entry.content() if deduplicate else (pull, entry_no),
                        entry.content(),
                    )
        merged_entries = sorted(entries_by_key.values(), key=attrgetter("dtm"))
        tracked_pulls = set() if append_mode and deduplicate else pulls
        if merged_entries != existing_entries or tracked_pulls != existing_pulls:
            table = to_file_layout(
                merged_entries, infer_column_specs(merged_entries, flat_names)
            )
            output_table = table.append_column(
                "file_name", pa.repeat(chunk["file_name"][0], len(table))
            )
            content = to_parquet_bytes(
                output_table.replace_schema_metadata(
                    {_PULLS_METADATA_KEY: json.dumps(sorted(tracked_pulls))}
                )
            )
            # Write the staging copy first, so that a retry still detects the change until both files are written.
            for root in (
                (staging_root, archive_root)
                if merged_entries != existing_entries
                else (archive_root,)
            ):
                write_in_task(root, file, content)

    order = ["received_at", "seq", "entry_no"]
    for_each_file(
        entries.select("file", "file_name", *order, "dtm", "leaves"), order, merge_file
    )


def _read(path: str) -> tuple[list[Entry], list[str], set[tuple[int, int]]]:
    if (content := folders.read_in_task(path)) is None:
        return [], [], set()
    table = pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
    return *from_file_layout(table), set(
        map(tuple, json.loads(table.schema.metadata[_PULLS_METADATA_KEY]))
    )
