"""Fixity audit of replicated WARC files using Merkle trees.

Each file has its own tree. Level 0 holds the records, level 1 groups them by the 64 KiB range they start in, and
each higher level merges 64 adjacent ranges, up to the root. Node positions depend only on byte offsets, so the
trees of two replicas align, and a previously saved tree can be compared in place of a replica.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.llm.tables import checkpoint_small_table
from airledger.llm.warc import iter_extents, list_replica_files
from airledger.session import cut_lineage, resolve_output_folder

# Number of low-order offset bits covered by a single node at each level.
_LEVEL_RANGE_BITS = (0, 16, 22, 28, 63)
ROOT_LEVEL = len(_LEVEL_RANGE_BITS) - 1

_NODE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "level": pa.int32(),
        "node": pa.int64(),
        "digest": pa.binary(),
        "length": pa.int64(),
        "n_records": pa.int64(),
        "n_damaged": pa.int64(),
        "page_id": pa.int64(),
    }
)
_NODES_PER_BATCH = 10_000


def merkle_trees(
    spark: SparkSession, replica: str, output_path: str | None = None
) -> DataFrame:
    """Build a Merkle tree per replica file in one pass and write the nodes to a new table partitioned by level.

    Non-WARC files, such as indexes, are hashed by offset range only.
    """

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = chain.from_iterable(batch.to_pylist() for batch in batches)
        nodes = (
            (file_info["file"], *node)
            for file_info in files
            for node in _iter_merkle_nodes(file_info["path"])
        )
        for node_batch in batched(nodes, _NODES_PER_BATCH):
            yield pa.record_batch(list(zip(*node_batch)), schema=_NODE_SCHEMA)

    folder = resolve_output_folder(spark, output_path, "merkle_trees")
    schema = from_arrow_schema(_NODE_SCHEMA)
    list_replica_files(spark, replica).mapInArrow(hash_files, schema).write.partitionBy(
        "level"
    ).parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compare the :func:`merkle_trees` of two replicas, returning one row per intact file and one per finding.

    Only the children of mismatched or damaged nodes are compared. The output columns are ``file``, ``status``,
    ``faulty`` (``first``, ``second``, ``both``, or null if no fault can be attributed), ``offset``, ``length``,
    ``n_records``, ``page_id`` and ``shift``. The status is one of:

    - ``intact`` or ``missing_file``: applies to a whole file.
    - ``damaged``: a record is missing or unreadable in a replica, or a byte range is not a valid record.
    - ``different``: both replicas have a readable record at the same offset, but the contents differ.
    - ``moved``: intact records are shifted by ``shift`` bytes in the second replica, e.g. after bytes were inserted
      or lost. They are aggregated into one row per file and shift, with the offset and page of the first record.

    Duplicate records must occur the same number of times in both replicas. Empty replicas produce no rows.
    """
    all_nodes = first.withColumn("side", F.lit("first")).unionByName(
        second.withColumn("side", F.lit("second"))
    )
    roots = cut_lineage(_compare_nodes(all_nodes.where(F.col("level") == ROOT_LEVEL)))
    suspect_nodes = roots.where(
        "is_suspect and first is not null and second is not null"
    )
    for level in reversed(range(ROOT_LEVEL)):
        parent = F.shiftright(
            "node", _LEVEL_RANGE_BITS[level + 1] - _LEVEL_RANGE_BITS[level]
        )
        level_nodes = all_nodes.where(F.col("level") == level).withColumn(
            "parent", parent
        )
        children = level_nodes.join(
            suspect_nodes.selectExpr("file", "node as parent"),
            ["file", "parent"],
            "left_semi",
        )
        suspect_nodes = _compare_nodes(children).where("is_suspect")
    leaves = checkpoint_small_table(_with_shifts(suspect_nodes))

    file_fault_sql = (
        "case when first is null then 'first' when second is null then 'second' end"
    )
    record_fault_sql = """case when first.n_records = 1 and second.n_records = 1 then null
        when first.n_records = 1 then 'second' when second.n_records = 1 then 'first'
        when first is null then 'second' when second is null then 'first' else 'both' end"""
    files = roots.withColumn("faulty", F.expr(file_fault_sql)).where(
        "not is_suspect or faulty is not null"
    )
    files = files.withColumn(
        "status", F.expr("if(faulty is null, 'intact', 'missing_file')")
    )
    records = _compare_nodes(leaves.where("shift is null")).withColumn(
        "faulty", F.expr(record_fault_sql)
    )
    records = records.withColumn(
        "status", F.expr("if(faulty is null, 'different', 'damaged')")
    )
    return (
        files.unionByName(records)
        .withColumn(
            "best",
            F.expr(
                "if(faulty = 'first', coalesce(second, first), coalesce(first, second))"
            ),
        )
        .selectExpr(
            "file",
            "status",
            "faulty",
            "node as offset",
            "best.length",
            "best.n_records",
            "best.page_id",
        )
        .unionByName(_summarise_moved_ranges(leaves), allowMissingColumns=True)
    )


def _with_shifts(suspect_nodes: DataFrame) -> DataFrame:
    """Unpivot suspect leaves by side and add ``shift`` for records found at another offset in the other replica."""
    unpivoted = suspect_nodes.selectExpr(
        "file", "node", "stack(2, 'first', first, 'second', second) as (side, leaf)"
    )
    leaves = (
        unpivoted.where("leaf is not null")
        .select("file", "node", "side", "leaf.*")
        .repartition("file", "digest")
    )
    occurrence = F.row_number().over(
        Window.partitionBy("file", "digest", "side").orderBy("node")
    )
    pair_window = Window.partitionBy("file", "digest", "turn")
    shift = F.sum(F.expr("if(side = 'second', node, -node)")).over(pair_window)
    return leaves.withColumn("turn", occurrence).withColumn(
        "shift", F.when(F.sum("n_records").over(pair_window) == 2, shift)
    )


def _summarise_moved_ranges(leaves: DataFrame) -> DataFrame:
    moved_groups = leaves.where("side = 'first' and shift is not null").groupBy(
        "file", "shift"
    )
    return moved_groups.agg(
        F.lit("moved").alias("status"),
        F.min("node").alias("offset"),
        F.sum("length").alias("length"),
        F.count("*").alias("n_records"),
        F.min_by("page_id", "node").alias("page_id"),
    )


def _compare_nodes(nodes: DataFrame) -> DataFrame:
    content = F.struct("digest", "length", "n_records", "n_damaged", "page_id")
    side_columns = [
        F.max(F.when(F.col("side") == side, content)).alias(side)
        for side in ("first", "second")
    ]
    is_suspect = F.expr("not (first.digest <=> second.digest) or first.n_damaged > 0")
    return (
        nodes.groupBy("file", "node")
        .agg(*side_columns)
        .withColumn("is_suspect", is_suspect)
    )


class _OpenNode:
    """A Merkle node that is built incrementally by adding its children in order."""

    def __init__(self, level: int, number: int):
        self.level, self.number = level, number
        self._digest = hashlib.sha256(bytes([level]))
        self._totals = [0, 0, 0]

    def add(self, child: tuple) -> None:
        _, number, digest, *child_totals, _ = child
        self._digest.update(struct.pack("<q", number) + digest)
        self._totals = [
            total + child_total
            for total, child_total in zip(self._totals, child_totals)
        ]

    def closed(self) -> tuple:
        return self.level, self.number, self._digest.digest(), *self._totals, None


def _iter_merkle_nodes(path: str) -> Iterator[tuple]:
    """Yield a file's Merkle nodes in post-order, keeping at most one node open per level."""
    stack = [_OpenNode(ROOT_LEVEL, 0)]

    def pop_and_close() -> tuple:
        node = stack.pop().closed()
        if stack:
            stack[-1].add(node)
        return node

    for extent in iter_extents(path):
        while stack[-1].number != extent.offset >> _LEVEL_RANGE_BITS[stack[-1].level]:
            yield pop_and_close()
        for level in reversed(range(1, stack[-1].level)):
            stack.append(_OpenNode(level, extent.offset >> _LEVEL_RANGE_BITS[level]))
        is_damaged = int(extent.record is None)
        leaf = (
            0,
            extent.offset,
            extent.digest,
            extent.length,
            1 - is_damaged,
            is_damaged,
            extent.page_id,
        )
        stack[-1].add(leaf)
        yield leaf
    while stack:
        yield pop_and_close()
