"""Operators for DataFrame columns and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType


def compute_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Catalyst copies a regular column's expression into every filter that references it. Generator
    output is never copied, so the columns are produced by a single-element ``inline``.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select("*", F.inline(F.array(record)))


def with_non_null_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply an explicit not-null filter to the key columns at the source.

    Otherwise Catalyst infers the filter from joins for only some branches of the plan. The branches
    then differ, and each repeats a scan and a shuffle that could have been reused.
    """
    return (
        frame.filter(" and ".join(f"{key} is not null" for key in keys))
        if keys
        else frame
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a batch input with few partitions across all cores before expensive parsing; otherwise a no-op."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores)


def prevent_static_broadcast(frame: DataFrame) -> DataFrame:
    """Prevent Spark from broadcasting the DataFrame unless runtime shuffle statistics show that it is small.

    Spark estimates a Python function's output size from its input, even when the input is only a list of file names.
    It has no size estimate for an RDD, so a union with an empty RDD discards the estimate without changing the rows.
    """
    spark = frame.sparkSession
    return frame.union(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), frame.schema)
    )


def without_negative_zeros(frame: DataFrame) -> DataFrame:
    """Normalise -0.0 to 0.0, including in arrays and structs, so that deduplicating equal rows is deterministic."""

    def normalise_zeros(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, ArrayType):
            return F.transform(
                value, lambda element: normalise_zeros(element, data_type.elementType)
            )
        if isinstance(data_type, StructType):
            fields = (
                normalise_zeros(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        return (
            value + F.lit(0).cast(data_type)
            if isinstance(data_type, FloatType | DoubleType)
            else value
        )

    return frame.withColumns(
        {
            field.name: normalise_zeros(frame[field.name], field.dataType)
            for field in frame.schema
        }
    )


def melt(frame: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Unpivot ``value_cols`` into ``variable`` and ``val`` (a nullable double), one row per input row and column."""
    structs_sql = ", ".join(
        f"struct('{name}' as variable, double(`{name}`) as val)" for name in value_cols
    )
    return frame.select(*keys, F.expr(f"inline(array({structs_sql}))"))


def full_outer_join(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join the DataFrames on ``keys``.

    Join keys must be unique within each DataFrame, so aggregate first.
    """
    return reduce(lambda left, right: left.join(right, list(keys), "full"), dfs)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fingerprint(df: DataFrame) -> int:
    """Return an order-independent hash of the distinct rows of a small table, such as a manually maintained one."""
    json_rows = F.sort_array(F.collect_set(F.to_json(F.struct("*"))))
    return df.coalesce(1).agg(F.xxhash64(json_rows)).first()[0]
