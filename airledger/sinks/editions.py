"""Versioned table snapshots in which each run writes only the changed partitions.

A version writes its partitions to ``written=<version>`` under the table, and its manifest lists them along with the
inherited ones. Readers therefore switch atomically, and existing files are never modified. The manifest has one entry
per partition, like the index Spark keeps for any table it reads.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger import folders
from airledger.sinks.files import write_partitions
from airledger.sinks.tables import (
    PARTITION_LIST,
    get_current_version,
    describe_version,
    find_current_version,
    new_version,
    read_folders,
    read_version_schema,
)

# A partition's column values, as strings.
Partition = tuple[str, ...]


def partition_of(columns: Sequence[str]) -> Column:
    return F.array(*(F.col(name).cast("string") for name in columns))


@dataclass(frozen=True)
class TableSnapshot:
    """One ``version`` of the table at ``path``, mapping each partition to its folder relative to that path."""

    spark: SparkSession
    path: str
    version: str | None
    partitions: Mapping[Partition, str]

    @classmethod
    def open(cls, spark: SparkSession, path: str, version: str | None) -> TableSnapshot:
        """Load a stored version, or return an empty snapshot if ``version`` is None."""
        manifest = (
            json.loads(folders.read_text(spark, f"{path}/{version}/{PARTITION_LIST}"))
            if version
            else []
        )
        return cls(
            spark,
            path,
            version,
            {_parse_partition(folder): folder for folder in manifest},
        )

    @classmethod
    def current(cls, spark: SparkSession, path: str) -> TableSnapshot:
        """Load the currently published version."""
        folder = get_current_version(spark, path)
        if not folders.exists(spark, f"{folder}/{PARTITION_LIST}"):
            raise ValueError(
                f"{path} is replaced as a whole, and does not follow a folder of files."
            )
        return cls.open(spark, path, posixpath.basename(folder))

    @property
    def schema(self) -> StructType:
        """The published schema."""
        return read_version_schema(self.spark, f"{self.path}/{self.version}")

    @property
    def is_current(self) -> bool:
        return (
            find_current_version(self.spark, self.path) == f"{self.path}/{self.version}"
        )

    def read(
        self, partition_keys: Iterable[Partition], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given partitions without listing any others. Defaults to the published schema."""
        schema = schema or self.schema
        existing_keys = sorted(self.partitions.keys() & partition_keys)
        return read_folders(
            self.spark,
            self.path,
            schema,
            [f"{self.path}/{self.partitions[key]}" for key in existing_keys],
        )

    def changes_since(self, previous: TableSnapshot) -> DataFrame:
        """Return the rows added or removed since ``previous``, with the net ``change`` in each row's count.

        Partitions shared by both versions are not read. Versions with different columns cannot be compared.
        """
        changed_partitions = {
            key for key, _ in self.partitions.items() ^ previous.partitions.items()
        }
        new_rows = self.read(changed_partitions)
        if previous.version and previous.schema.names != new_rows.columns:
            raise ValueError(
                f"{self.path} has had other columns in {previous.version}. Start again from no version."
            )
        old_rows = previous.read(changed_partitions, new_rows.schema)
        deltas = new_rows.withColumn("change", F.lit(1)).unionByName(
            old_rows.withColumn("change", F.lit(-1))
        )
        return (
            deltas.groupBy(new_rows.columns)
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
        )

    def replace(
        self,
        stale_partitions: Collection[Partition],
        rows: DataFrame,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
        hidden: Sequence[str] = (),
        note: dict | None = None,
        is_dealt: bool = False,
    ) -> TableSnapshot:
        """Publish a version that replaces ``stale_partitions`` with ``rows``, dropping any partitions left empty.

        The ``hidden`` columns are stored but excluded from the published schema. For ``is_dealt``, see
        :func:`airledger.sinks.files.write_partitions`.
        """
        with new_version(self.spark, self.path) as version_folder:
            version = posixpath.basename(version_folder)
            data_folder = f"written={version}"
            written_partitions = write_partitions(
                rows, f"{self.path}/{data_folder}", partition_by, sort_by, is_dealt
            )
            new_folders = {
                f"{data_folder}/{partition}" for partition in written_partitions
            }
            partitions = {
                key: folder
                for key, folder in self.partitions.items()
                if key not in stale_partitions
            }
            partitions |= {_parse_partition(folder): folder for folder in new_folders}
            folders.write_text(
                self.spark,
                f"{version_folder}/{PARTITION_LIST}",
                json.dumps(sorted(partitions.values())),
            )
            describe_version(
                self.spark, version_folder, rows.drop(*hidden).schema, note
            )
        return TableSnapshot(self.spark, self.path, version, partitions)


def _parse_partition(folder: str) -> Partition:
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )
