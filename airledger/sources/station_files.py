"""A Spark data source that lists station folders, using filter pushdown to prune folders that cannot match.

In addition to ``path``, ``length`` and ``modified_at``, each file has a ``station_id``, parsed from an enclosing
``station_id=<number>`` folder, and a ``folder_date``, the first day of its date partition (``2024/01/05`` or
``year=2024/month=01/day=05``, with day and month optional). Each is null if it cannot be inferred from the path.
As in :mod:`listing`, empty files and unusual file names are included.
"""

from __future__ import annotations

import calendar
import re
import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta
from functools import cache, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from airledger import folders
from airledger.session import configure, cut_lineage
from airledger.sources.listing import (
    LISTING_ARROW_SCHEMA,
    ENTRIES_PER_BATCH,
    folder_entries,
    list_files,
)

_STATION_FILES_SCHEMA = LISTING_ARROW_SCHEMA.append(
    pa.field("station_id", pa.int64())
).append(pa.field("folder_date", pa.date32()))
_STATION_PATTERN = re.compile(r"station_id=(-?[0-9]{1,19})")
_DATE_PART_PATTERNS = tuple(
    map(
        re.compile,
        (r"(?:year=)?([0-9]{4})", r"(?:month=)?([0-9]{2})", r"(?:day=)?([0-9]{2})"),
    )
)
# Planning expands folders until there are enough per task, up to this maximum depth.
_PLANNED_LEVELS, _FOLDERS_PER_TASK = 3, 4


def list_station_files(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Return a snapshot listing of the files under a folder that match a predicate.

    Comparisons on ``station_id`` and ``folder_date`` are pushed down, so non-matching folders are never listed.
    """
    source = (
        spark.read.format(StationFilesDataSource.name())
        .options(**_prepare_data_source(spark, folder))
        .load()
    )
    # Spark 4.1 leaks pushed filters into other queries on the same DataFrame, so use the source for this query only.
    return cut_lineage(source.where(where))


def list_folder(
    spark: SparkSession, folder: str, since: str | None = None
) -> FolderListing:
    """Return a snapshot listing of a folder, pruning date partitions that end before ``since`` (``yyyy-mm-dd``)."""
    root = folders.qualified(spark, folder)
    if since is None:
        return FolderListing(spark, root, cut_lineage(list_files(spark, root)))
    first_day = date.fromisoformat(since).toordinal()
    source = (
        spark.read.format(StationFilesDataSource.name())
        .options(**_prepare_data_source(spark, root), first_day=first_day)
        .load()
    )
    return FolderListing(
        spark, root, cut_lineage(source.select(LISTING_ARROW_SCHEMA.names)), first_day
    )


@dataclass(frozen=True)
class FolderListing:
    """The ``files`` under a ``folder``, excluding date partitions that end before the ordinal ``first_day``."""

    spark: SparkSession
    folder: str
    files: DataFrame
    first_day: int | None = None

    def whole(self) -> FolderListing:
        """Return the full, unpruned listing of the same folder."""
        return self if self.first_day is None else list_folder(self.spark, self.folder)

    def within_reach(self, known_files: DataFrame) -> DataFrame:
        """Keep rows whose ``path`` is outside the pruned folders, where absence from the listing implies deletion."""
        if self.first_day is None:
            return known_files
        root = self.folder
        listing_filter = ListingFilter(first_day=self.first_day)

        @F.arrow_udf("boolean")
        def is_in_scope(paths: pa.Array) -> pa.Array:
            is_pruned = cache(listing_filter.skips)
            return pa.array(
                [
                    not is_pruned(root, path.rpartition("/")[0])
                    for path in paths.to_pylist()
                ],
                pa.bool_(),
            )

        return known_files.where(is_in_scope("path"))


def watch_station_files(
    spark: SparkSession, folder: str, recent_days: int = 2, sweep_minutes: float = 360
) -> DataFrame:
    """Return a stream of the files under a folder. A file may be emitted more than once.

    Each trigger emits the files modified within the last ``recent_days`` and prunes older date partitions.
    A full scan runs on the first trigger of a run and every ``sweep_minutes`` to pick up late-arriving files.
    """
    options = _prepare_data_source(spark, folder) | {
        "recent_days": recent_days,
        "sweep_minutes": sweep_minutes,
    }
    return (
        spark.readStream.format(StationFilesDataSource.name()).options(**options).load()
    )


def _prepare_data_source(spark: SparkSession, folder: str) -> dict:
    configure(spark)
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(StationFilesDataSource)
    return {
        "folder": folders.qualify_path_for_arrow(spark, folder),
        "tasks": spark.sparkContext.defaultParallelism,
    }


@dataclass(frozen=True)
class Folder:
    """A qualified ``path`` and the partition values (station, year, month and day) parsed from it."""

    path: str
    station_id: int | None = None
    dated: tuple[int, ...] = ()

    @classmethod
    def root(cls, path: str) -> Folder:
        """Create the listing root. Its path may contain the station ID, but is not parsed for date partitions."""
        folder = cls("")
        for name in path.split("/"):
            folder = folder.inner(name)
        return cls(path, folder.station_id)

    def inner(self, name: str) -> Folder:
        child = replace(self, path=f"{self.path}/{name}")
        if (
            self.station_id is None
            and (name_match := _STATION_PATTERN.fullmatch(name))
            and -(2**63) <= int(name_match[1]) < 2**63
        ):
            return replace(child, station_id=int(name_match[1]))
        if len(self.dated) < len(_DATE_PART_PATTERNS) and (
            name_match := _DATE_PART_PATTERNS[len(self.dated)].fullmatch(name)
        ):
            if 1 <= int(name_match[1]) <= self.days()[1].timetuple()[len(self.dated)]:
                return replace(child, dated=(*self.dated, int(name_match[1])))
        return child

    def days(self) -> tuple[date, date]:
        """Return the minimum and maximum possible ``folder_date`` for files under this folder."""
        match self.dated:
            case (year,):
                return date(year, 1, 1), date(year, 12, 31)
            case (year, month):
                return date(year, month, 1), date(
                    year, month, calendar.monthrange(year, month)[1]
                )
            case (year, month, day):
                return date(year, month, day), date(year, month, day)
        return date.min, date.max


@dataclass(frozen=True)
class ListingFilter:
    """Restricts a listing by ``stations`` (``None`` for all), folder date range and minimum modification time."""

    stations: frozenset[int] | None = None
    first_day: int = date.min.toordinal()
    last_day: int = date.max.toordinal()
    changed_since: float = -float("inf")

    def narrowed(self, predicate: ds.Filter) -> ListingFilter:
        match predicate:
            case ds.EqualTo(attribute=column, value=value):
                return self.narrowed(ds.In(column, (value,)))
            case ds.In(attribute=("station_id",), value=values):
                return replace(
                    self,
                    stations=frozenset(
                        values if self.stations is None else self.stations & {*values}
                    ),
                )
            case ds.In(attribute=("folder_date",), value=values) if all(values):
                return self._between(min(values).toordinal(), max(values).toordinal())
            case ds.GreaterThan(("folder_date",), day) | ds.GreaterThanOrEqual(
                ("folder_date",), day
            ):
                return self._between(
                    day.toordinal() + isinstance(predicate, ds.GreaterThan),
                    self.last_day,
                )
            case ds.LessThan(("folder_date",), day) | ds.LessThanOrEqual(
                ("folder_date",), day
            ):
                return self._between(
                    self.first_day, day.toordinal() - isinstance(predicate, ds.LessThan)
                )
        return self

    def open(self, folder: Folder) -> tuple[list[tuple], list[Folder]]:
        """Return rows for the files directly in a folder, and the subfolders that may contain matching files."""
        file_system, location = folders.get_arrow_filesystem(folder.path)
        partition_values = (
            folder.station_id,
            folder.days()[0] if folder.dated else None,
        )
        files = []
        subfolders = []
        for entry in folder_entries(file_system, location):
            if entry.type == fs.FileType.Directory:
                subfolders.append(folder.inner(entry.base_name))
            elif entry.is_file and entry.mtime_ns >= self.changed_since * 1e9:
                files.append(
                    (
                        f"{folder.path}/{entry.base_name}",
                        entry.size,
                        entry.mtime_ns // 1000,
                        *partition_values,
                    )
                )
        return files, list(filter(self._admits, subfolders))

    def walk(self, folder: Folder, recursive: bool = True) -> Iterator[tuple]:
        files, subfolders = self.open(folder)
        yield from files
        for subfolder in subfolders if recursive else ():
            yield from self.walk(subfolder)

    def skips(self, root: str, path: str) -> bool:
        """Return whether the folder at ``path`` is under ``root`` and would be pruned when listing from there."""
        if not path.startswith(f"{root}/"):
            return False
        return not self._admits(
            reduce(Folder.inner, path[len(root) + 1 :].split("/"), Folder.root(root))
        )

    def _between(self, first_day: int, last_day: int) -> ListingFilter:
        return replace(
            self,
            first_day=max(self.first_day, first_day),
            last_day=min(self.last_day, last_day),
        )

    def _admits(self, folder: Folder) -> bool:
        min_day, max_day = map(date.toordinal, folder.days())
        matches_station = (
            None in (self.stations, folder.station_id)
            or folder.station_id in self.stations
        )
        return (
            matches_station and min_day <= self.last_day and max_day >= self.first_day
        )


@dataclass
class _ListingPartition(ds.InputPartition):
    """The folders assigned to one task, each with a flag for whether to list it recursively."""

    selection: ListingFilter
    folders: Sequence[tuple[Folder, bool]]

    def rows(self) -> Iterator[pa.RecordBatch]:
        files = (file for scan in self.folders for file in self.selection.walk(*scan))
        return (
            pa.record_batch(list(zip(*batch)), schema=_STATION_FILES_SCHEMA)
            for batch in batched(files, ENTRIES_PER_BATCH)
        )


def _plan_partitions(
    options: dict[str, str], listing_filter: ListingFilter
) -> list[_ListingPartition]:
    num_tasks, expanded, frontier = (
        int(options["tasks"]),
        [],
        [Folder.root(options["folder"])],
    )
    for _ in range(_PLANNED_LEVELS):
        if len(frontier) < num_tasks * _FOLDERS_PER_TASK:
            expanded, frontier = expanded + frontier, [
                subfolder
                for folder in frontier
                for subfolder in listing_filter.open(folder)[1]
            ]
    scans = [(folder, False) for folder in expanded] + [
        (folder, True) for folder in frontier
    ]
    return [
        _ListingPartition(listing_filter, scans[task::num_tasks])
        for task in range(min(num_tasks, len(scans)))
    ]


class StationFilesDataSource(ds.DataSource):
    """The data source behind :func:`list_station_files` and :func:`watch_station_files`."""

    @classmethod
    def name(cls) -> str:
        return "station_files"

    def schema(self) -> StructType:
        return from_arrow_schema(_STATION_FILES_SCHEMA)

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        return _StationFilesReader(self.options)

    def streamReader(self, schema: StructType) -> ds.DataSourceStreamReader:
        return _StationFilesStreamReader(self.options)


class _StationFilesReader(ds.DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self._options = options
        self._selection = ListingFilter(
            first_day=int(options.get("first_day", ListingFilter.first_day))
        )

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Use the filters for pruning, but return them all: Spark must still filter files above the partition folders."""
        for predicate in filters:
            self._selection = self._selection.narrowed(predicate)
        return filters

    def partitions(self) -> list[_ListingPartition]:
        return _plan_partitions(self._options, self._selection)

    def read(self, partition: _ListingPartition) -> Iterator[pa.RecordBatch]:
        return partition.rows()


class _StationFilesStreamReader(ds.DataSourceStreamReader):
    """Stream reader whose offsets store the trigger time and the time of the latest full scan."""

    def __init__(self, options: dict[str, str]):
        self._options, self._swept_at = options, 0.0

    def initialOffset(self) -> dict:
        return {"at": 0.0, "swept_at": 0.0}

    def latestOffset(self) -> dict:
        if (now := time.time()) >= self._swept_at + 60 * float(
            self._options["sweep_minutes"]
        ):
            self._swept_at = now
        return {"at": now, "swept_at": self._swept_at}

    def partitions(self, start: dict, end: dict) -> list[_ListingPartition]:
        if start["swept_at"] != end["swept_at"]:
            return _plan_partitions(self._options, ListingFilter())
        # Transfers preserve modification times, so a newly arrived file may be older than the last trigger.
        since = datetime.fromtimestamp(start["at"], UTC) - timedelta(
            days=int(self._options["recent_days"])
        )
        return _plan_partitions(
            self._options,
            ListingFilter(first_day=since.toordinal(), changed_since=since.timestamp()),
        )

    def read(self, partition: _ListingPartition) -> Iterator[pa.RecordBatch]:
        return partition.rows()
