"""Distributed connected components, computed without loading the whole graph into a single task."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.tables import repartition_per_core, materialize_table

_EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Given edges as two id columns, label each ``node`` with its smallest reachable id as ``component``.

    That smallest id has no row of its own. Self-loops and edges with a null endpoint are ignored.

    Each task contracts its partition of the edges into star graphs. While stars from different tasks overlap, each
    edge is redirected to its grandparent (pointer jumping) and the edges are repartitioned by their larger endpoint
    to avoid skew from high-degree nodes. Each iteration is materialized in the shared folder.
    """
    valid_edges = input_edges.toDF("a", "b").filter("a != b")
    edges = materialize_table(
        repartition_per_core(
            valid_edges.selectExpr("greatest(a, b) as node", "least(a, b) as parent")
        ),
        "links",
    )
    num_partitions = max(-(-edges.count() // edges_per_task), 1)
    contract_partition = partial(_contract_edges, 2 * edges_per_task)
    star_edges = materialize_table(
        edges.coalesce(num_partitions).mapInArrow(contract_partition, _EDGE_SCHEMA),
        "stars",
    )
    while _count_star_violations(star_edges):
        grandparents = star_edges.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        edges = star_edges.join(grandparents, "parent", "left").selectExpr(
            "node", "coalesce(grandparent, parent) as parent"
        )
        star_edges = materialize_table(
            edges.repartition(num_partitions, "node").mapInArrow(
                contract_partition, _EDGE_SCHEMA
            ),
            "stars",
        )
    return star_edges.withColumnRenamed("parent", "component")


def with_component(
    df: DataFrame, components: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add the component of ``id_col`` as ``output_col``, defaulting to the id itself if no smaller id is reachable."""
    return df.join(components.toDF(id_col, output_col), id_col, "left").withColumn(
        output_col, F.coalesce(output_col, id_col)
    )


def _count_star_violations(star_edges: DataFrame) -> int:
    """Count the nodes that have multiple parents, or both a parent and a child."""
    node_roles = star_edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) as (id, parents, is_parent)"
    )
    return (
        node_roles.groupBy("id")
        .agg(F.expr("sum(parents) + max(is_parent) as roles"))
        .filter("roles > 1")
        .count()
    )


def _contract_edges(
    most_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        num_edges += len(batch)
        if num_edges >= most_edges:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node reachable through the given edges."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    is_child = ids != ids[parents]
    return pa.record_batch({"node": ids[is_child], "parent": ids[parents][is_child]})
