"""Order-dependent operators that avoid sorting all of a key's rows in one task.

A window over ``partitionBy(station)`` would send a high-volume station's entire history to one task.
These operators split each key's ordered rows into *blocks* and process the blocks in parallel.
Only one or two rows per block pass through the per-key window that combines the results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 16


class Measure(NamedTuple):
    """A per-row expression and its aggregate function. ``merge`` is applied in stages, so use sum, min or max."""

    value: Column
    merge: Callable[[str], Column]


def position_block_id(position: Column | str, bits: int = BLOCK_BITS) -> Column:
    """Return the block ID of an integer position. Each block holds at most ``2 ** bits`` distinct positions."""
    return F.shiftright(position, bits)


def with_nearest_non_null(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: Column,
    output_col: str,
    *,
    backwards: bool = False,
    bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add the nearest non-null ``value`` from the key's preceding rows, or following rows if ``backwards``.

    ``position`` must be an integer column that is unique within a key.
    """
    sort_order, boundary_agg = (F.desc, F.min_by) if backwards else (F.asc, F.max_by)
    block_keys = [*keys, "_block"]
    df = df.withColumns({"_block": position_block_id(position, bits), "_value": value})

    def last_non_null(partition_cols: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_order(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last("_value", ignorenulls=True).over(window)

    block_fill_values = (
        df.groupBy(*block_keys)
        .agg(
            boundary_agg(
                "_value", F.when(F.isnotnull("_value"), F.col(position))
            ).alias("_value")
        )
        .select(*block_keys, last_non_null(keys, "_block").alias("_entering"))
    )
    return (
        df.join(block_fill_values, block_keys, "left")
        .withColumn(
            output_col, F.coalesce(last_non_null(block_keys, position), "_entering")
        )
        .drop("_block", "_value", "_entering")
    )


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    condition: Column,
    output_col: str,
    *,
    bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add a per-key running count of rows matching ``condition``, including the current row.

    ``position`` must be an integer column that is unique within a key.
    """
    block_keys = [*keys, "_block"]
    df = df.withColumns(
        {
            "_block": position_block_id(position, bits),
            "_hits": F.when(condition, 1).otherwise(0),
        }
    )

    def running_total(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("_hits").over(
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    block_offsets = (
        df.groupBy(*block_keys)
        .agg(F.sum("_hits").alias("_hits"))
        .select(
            *block_keys,
            (running_total(keys, "_block") - F.col("_hits")).alias("_entering"),
        )
    )
    return (
        df.join(block_offsets, block_keys, "left")
        .withColumn(
            output_col, running_total(block_keys, position) + F.col("_entering")
        )
        .drop("_block", "_hits", "_entering")
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    point_cols: Sequence[str],
    is_boundary: Callable[[Column, Column], Column],
    measures: Mapping[str, Measure] | None = None,
    *,
    block: Column | None = None,
) -> DataFrame:
    """Aggregate each key's rows into maximal runs of consecutive rows (gaps and islands).

    ``point_cols`` lists the columns that uniquely order the rows, followed by any others that
    ``is_boundary`` needs. ``is_boundary(prev, curr)`` takes two adjacent points as structs and returns
    whether ``curr`` starts a new run. ``block`` must be non-decreasing in sort order. If it is omitted,
    range partitioning creates evenly sized blocks at the cost of an extra shuffle.

    Returns the keys, the point structs ``first``, ``last`` and ``next`` (the start of the following
    run, null for the last run), and the measures.
    """
    measures = measures or {}
    measure_cols = [measure.value.alias(name) for name, measure in measures.items()]
    if block is None:
        partitioned = df.select(*keys, *point_cols, *measure_cols).repartitionByRange(
            *keys, *point_cols
        )
        blocks = partitioned.withColumn("_block", F.spark_partition_id())
    else:
        blocks = df.select(*keys, *point_cols, *measure_cols, block.alias("_block"))
    single_row_runs = blocks.withColumns(
        {"first": F.struct(*point_cols), "last": F.struct(*point_cols)}
    ).withColumns(
        {"next": F.when(F.lit(False), F.col("first")), "_starts": F.lit(False)}
    )
    partial_runs = _merge_adjacent_runs(
        single_row_runs, [*keys, "_block"], is_boundary, measures
    )
    # Only a block's first and last runs can cross a block boundary, so only those are merged across blocks.
    is_interior = F.col("_starts") & F.isnotnull("next")
    regrouped = partial_runs.withColumn("_block", F.when(is_interior, F.col("_block")))
    return _merge_adjacent_runs(
        regrouped, [*keys, "_block"], is_boundary, measures
    ).drop("_block", "_starts")


def _merge_adjacent_runs(
    runs: DataFrame,
    keys: Sequence[str],
    is_boundary: Callable[[Column, Column], Column],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Merge adjacent partial runs. ``_starts`` flags those already known to start a new run."""
    window = Window.partitionBy(*keys).orderBy("first")
    prev_end = F.col("_before")
    is_run_start = F.col("_starts") | (
        prev_end.isNotNull() & is_boundary(prev_end, F.col("first"))
    )
    next_start = F.coalesce("next", F.lead("first").over(window))
    return (
        runs.withColumns({"_before": F.lag("last").over(window), "next": next_start})
        .withColumn("_starts", is_run_start)
        .withColumn(
            "_run",
            F.count_if("_starts").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("next", "last").alias("next"),
            F.max("_starts").alias("_starts"),
            *(measure.merge(name).alias(name) for name, measure in measures.items()),
        )
        .drop("_run")
    )
