"""Incrementally sync a compiled dataset with a folder of raw files, at a cost proportional to the changes.

Each run diffs the folder listing against the previous one. It reads only new or modified files, and retracts the old
rows of deleted or modified files. A compiled row is retained as long as at least one file contains it. The following
tables are published under the target:

* ``compiled``: the rows, each with a count of its occurrences in the source files. The count is hidden from readers.
* ``holders``: file-to-row lineage, by sort key and row hash. Used to retract rows whose file can no longer be read.
* ``files``: the file manifest, with the partitions that each file contributes to.
* any reject tables defined by the source format, such as ``quarantine``.

``files`` is committed last and records the matching versions of the other tables, so an interrupted run cannot cause
the next one to double-count rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.columns import union_by_name, without_negative_zeros
from airledger.session import cut_lineage, run_concurrently
from airledger.sinks.editions import TableSnapshot, Partition, partition_of
from airledger.sinks.tables import (
    append,
    describe_version,
    empty,
    new_version,
    read_table_metadata,
    read_published,
)
from airledger.sources.files import find_files
from airledger.sources.listing import LISTING_SCHEMA, keep_latest_revisions
from airledger.sources.station_files import FolderListing

_LEDGER_SCHEMA = f"{LISTING_SCHEMA}, partitions array<array<string>>"
_FILE_STATE_COLUMNS = ["path", "length", "modified_at"]
_COPIES_PER_TASK = 50_000


@dataclass(frozen=True)
class SourceFormat:
    """Defines how raw files are parsed into compiled rows. Every DataFrame carries the ``file_path`` from the listing.

    ``read`` loads the listed files whose suffix matches ``ending``. From its output, ``rows`` extracts the typed rows,
    including duplicates, and each function in ``set_aside`` extracts the invalid records for one reject table.
    Changing ``settings`` between runs triggers a full refresh.
    """

    ending: str
    read: Callable[[DataFrame], DataFrame]
    rows: Callable[[DataFrame], DataFrame]
    set_aside: Mapping[str, Callable[[DataFrame], DataFrame]]
    settings: object
    partition_by: Sequence[str] = ("station_id", "month")
    sort_by: Sequence[str] = ("dtm",)

    @property
    def order(self) -> list[str]:
        """The compiled table's full sort key: the partition columns followed by the sort columns."""
        return [*self.partition_by, *self.sort_by]


def sync_from_listing(
    listing: FolderListing,
    kind: SourceFormat,
    target: str,
    incremental: bool = True,
    distinct: bool = True,
) -> TableSnapshot:
    """Sync ``target/compiled`` with the listed files and return its snapshot.

    A file counts as modified if its size or modification time differs. Nothing is written if no files have changed.
    Set ``incremental=False`` to reread all files and ``distinct=False`` to keep duplicate rows. A staged file is
    treated as deleted while a later revision of it is listed.

    Folders pruned from the listing are assumed unchanged. A full refresh lists them regardless.
    """
    spark = listing.spark
    settings = repr((kind.settings, kind.order, distinct))
    last_commit = read_table_metadata(spark, f"{target}/files")
    last_commit = (
        last_commit if incremental and last_commit.get("settings") == settings else {}
    )
    table_names = ["compiled", "holders", *kind.set_aside]
    tables = {
        name: TableSnapshot.open(spark, f"{target}/{name}", last_commit.get(name))
        for name in table_names
    }
    ingested_files = (
        read_published(spark, f"{target}/files")
        if last_commit
        else empty(spark, _LEDGER_SCHEMA)
    )
    listed_files = keep_latest_revisions(
        find_files(
            spark, (listing if last_commit else listing.whole()).files, kind.ending
        )
    )
    added_files, removed_files = (
        _diff_listing(listed_files, listing.within_reach(ingested_files))
        if last_commit
        else (listed_files, ingested_files)
    )
    if (
        last_commit
        and all(table.is_current for table in tables.values())
        and union_by_name([added_files, removed_files]).isEmpty()
    ):
        return tables["compiled"]

    # Source files can change mid-run, so build all tables from one materialised read, even after an executor loss.
    content = cut_lineage(kind.read(added_files))
    change_set = _ChangeSet(
        kind, content, kind.rows(content), added_files, removed_files
    )
    affected = (
        change_set.touched_partitions(ingested_files)
        if last_commit
        else _AffectedPartitions(set(), set(), set())
    )
    with new_version(spark, f"{target}/files") as version_dir:
        manifest = change_set.ledger(ingested_files)
        *snapshots, _ = run_concurrently(
            spark,
            lambda: change_set.compile(
                tables["compiled"], tables["holders"], affected, distinct
            ),
            lambda: change_set.update_holders(tables["holders"], affected),
            *(
                partial(
                    change_set.set_aside, tables[name], affected.touched, reject_filter
                )
                for name, reject_filter in kind.set_aside.items()
            ),
            lambda: append(manifest.hint("rebalance"), version_dir),
        )
        versions = {
            name: snapshot.version for name, snapshot in zip(table_names, snapshots)
        }
        describe_version(
            spark, version_dir, manifest.schema, {"settings": settings} | versions
        )
    return snapshots[0]


def _diff_listing(
    listing: DataFrame, ingested_files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the entries of added files and of removed files. A modified file appears in both."""
    joined = listing.withColumn("is_listed", F.lit(True)).join(
        ingested_files, _FILE_STATE_COLUMNS, "full"
    )
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    changes = cut_lineage(
        joined.filter("is_listed is null or partitions is null").repartition(
            parallelism, "path"
        )
    )
    return changes.filter("is_listed").select(_FILE_STATE_COLUMNS), changes.filter(
        "is_listed is null"
    ).select(ingested_files.columns)


@dataclass(frozen=True)
class _AffectedPartitions:
    """The partitions ``touched`` by a change set, and the subsets whose existing rows are still needed.

    A partition is ``held`` if an unchanged file contributes to it, and also ``shared`` if a removed file did too. Only
    shared partitions need their existing rows filtered by source file. Elsewhere they are all kept or all dropped.
    """

    touched: set[Partition]
    held: set[Partition]
    shared: set[Partition]


@dataclass(frozen=True)
class _ChangeSet:
    """One run's added files (``arrived``), their ``content`` and ``added`` rows, and its removed files (``gone``)."""

    kind: SourceFormat
    content: DataFrame
    added: DataFrame
    arrived: DataFrame
    gone: DataFrame

    def touched_partitions(self, ingested_files: DataFrame) -> _AffectedPartitions:
        """Find the partitions of the compiled and reject tables that gain or lose rows."""
        partition_refs = [
            self.added.select(
                partition_of(self.kind.partition_by).alias("key"),
                F.lit(1).alias("changes"),
            ),
            union_by_name([self.arrived, self.gone]).select(
                F.array(_delivery_month()).alias("key"), F.lit(1).alias("changes")
            ),
            self.gone.selectExpr(
                "explode(partitions) as key", "1 as changes", "1 as gone"
            ),
            ingested_files.selectExpr("explode(partitions) as key", "1 as taken"),
        ]
        counts = (F.count(name).alias(name) for name in ("changes", "gone", "taken"))
        partition_stats = (
            union_by_name(partition_refs)
            .groupBy("key")
            .agg(*counts)
            .filter("changes > 0")
            .collect()
        )
        return _AffectedPartitions(
            touched={tuple(row.key) for row in partition_stats},
            held={tuple(row.key) for row in partition_stats if row.taken > row.gone},
            shared={
                tuple(row.key) for row in partition_stats if row.taken > row.gone > 0
            },
        )

    def compile(
        self,
        compiled: TableSnapshot,
        lineage_table: TableSnapshot,
        affected: _AffectedPartitions,
        distinct: bool,
    ) -> TableSnapshot:
        """Apply additions and retractions to each row's reference count, and drop rows whose count reaches zero."""
        kind = self.kind
        added = self.added.drop("file_path")
        touched = affected.touched
        rows = added.withColumn("_copies", F.lit(1).cast("bigint"))
        if distinct or touched:
            existing = compiled.read(affected.held, rows.schema)
            retracted = self._of_gone_files(
                lineage_table.read(affected.shared, self._holdings().schema),
                "left_semi",
            )
            rows = _totals(
                _range_partition_deltas(existing, rows, retracted, kind.order),
                added.columns,
                kind.order,
            )
            rows = rows if distinct else _explode_copies(rows)
        return compiled.replace(
            touched,
            rows,
            kind.partition_by,
            kind.sort_by,
            hidden=["_copies"],
            is_dealt=distinct,
        )

    def update_holders(
        self, lineage_table: TableSnapshot, affected: _AffectedPartitions
    ) -> TableSnapshot:
        lineage = self._beside_staying(self._holdings(), lineage_table, affected.shared)
        unchanged = lineage_table.read(affected.held - affected.shared, lineage.schema)
        return lineage_table.replace(
            affected.touched, lineage.unionByName(unchanged), self.kind.partition_by
        )

    def set_aside(
        self,
        table: TableSnapshot,
        touched: set[Partition],
        reject_filter: Callable[[DataFrame], DataFrame],
    ) -> TableSnapshot:
        """Update a reject table, partitioned by file modification month because invalid records have no event time."""
        file_months = self.arrived.select(
            F.col("path").alias("file_path"), _delivery_month()
        )
        rejected = reject_filter(self.content)
        with_month = rejected.join(file_months, "file_path").select(
            *rejected.columns, "delivered"
        )
        return table.replace(
            touched,
            self._beside_staying(with_month, table, touched),
            ["delivered"],
            hidden=["delivered"],
        )

    def ledger(self, ingested_files: DataFrame) -> DataFrame:
        partition_list = F.collect_list(partition_of(self.kind.partition_by)).alias(
            "partitions"
        )
        # The collect_list aggregation sorts its input, so deduplicate to one row per file and partition first.
        file_partition_pairs = self.added.select(
            F.col("file_path").alias("path"), *self.kind.partition_by
        ).distinct()
        partitions_by_file = file_partition_pairs.groupBy("path").agg(partition_list)
        new_entries = self.arrived.join(partitions_by_file, "path", "left").withColumn(
            "partitions", F.nvl("partitions", F.array())
        )
        return ingested_files.join(
            self.gone.select("path"), "path", "left_anti"
        ).unionByName(new_entries)

    def _holdings(self) -> DataFrame:
        row_id = _row_id(self.added.drop("file_path").columns).alias("row_id")
        return self.added.select("file_path", row_id, *self.kind.order)

    def _of_gone_files(self, df: DataFrame, join_type: str) -> DataFrame:
        return df.join(
            self.gone.select(F.col("path").alias("file_path")), "file_path", join_type
        )

    def _beside_staying(
        self, df: DataFrame, table: TableSnapshot, touched: set[Partition]
    ) -> DataFrame:
        return df.unionByName(
            self._of_gone_files(table.read(touched, df.schema), "left_anti")
        )


def _range_partition_deltas(
    existing: DataFrame,
    added: DataFrame,
    retracted: DataFrame,
    sort_cols: Sequence[str],
) -> DataFrame:
    """Union all ``_copies`` deltas and range-partition by ``sort_cols``. Retractions carry a ``row_id``, not values.

    All deltas for a row share a sort key, so one shuffle serves both the aggregation and the write.
    """
    deltas = union_by_name(
        [
            existing,
            added,
            retracted.select(*sort_cols, "row_id", F.lit(-1).alias("_copies")),
        ]
    )
    copy_counts = union_by_name(
        [
            existing.select("_copies"),
            added.groupBy(*sort_cols).agg(F.count("*").alias("_copies")),
        ]
    )
    total_copies, max_copies = (
        copy_counts.agg(F.sum("_copies"), F.max("_copies")).fillna(0).first()
    )
    if max_copies > _COPIES_PER_TASK:
        # Range partitioning cannot split a skewed key, so pre-aggregate duplicate rows map-side.
        deltas = deltas.groupBy(deltas.drop("_copies").columns).agg(
            F.sum("_copies").alias("_copies")
        )
    n_tasks = total_copies // _COPIES_PER_TASK + 1
    if n_tasks > int(deltas.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return deltas.repartitionByRange(n_tasks, *sort_cols)
    # Omit the partition count so that AQE coalesces small partitions and a small load writes few files.
    return deltas.repartitionByRange(*sort_cols)


def _totals(
    deltas: DataFrame, row_cols: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Sum the ``_copies`` deltas per row and keep the rows with a positive total."""
    values = F.when(
        F.isnull("row_id"),
        F.struct(*(name for name in row_cols if name not in sort_cols)),
    ).alias("_values")
    return (
        deltas.select(
            *sort_cols,
            F.coalesce("row_id", _row_id(row_cols)).alias("row_id"),
            values,
            "_copies",
        )
        .groupBy(*sort_cols, "row_id")
        .agg(
            F.first("_values", ignorenulls=True).alias("_values"),
            F.sum("_copies").alias("_copies"),
        )
        .filter("_copies > 0")
        .select(*sort_cols, "_values.*", "_copies")
        .select(*row_cols, "_copies")
        .transform(without_negative_zeros)
    )


def _explode_copies(totals: DataFrame, step: int = 4096) -> DataFrame:
    """Repeat each row ``_copies`` times, first spreading large counts over tasks in chunks to avoid skew."""
    chunks = totals.withColumn(
        "_first", F.expr(f"explode(sequence(0L, _copies - 1, {step}))")
    )
    exploded_copies = F.expr(
        f"explode(array_repeat(1L, int(least(_copies - _first, {step}))))"
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("_copies", exploded_copies)
        .drop("_first")
    )


def _delivery_month() -> Column:
    return F.date_format("modified_at", "yyyy-MM").alias("delivered")


def _row_id(columns: Sequence[str]) -> Column:
    """Build a 128-bit row hash. ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    fields = ", ".join(f"`{name}`, `{name}` is null" for name in columns)
    return F.expr(
        f"struct(xxhash64(1, {fields}) as high, xxhash64(2, {fields}) as low)"
    )
