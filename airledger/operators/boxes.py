"""Box-plot statistics, outlier detection and iterative trimming for a finite ``val`` column."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.columns import union_by_name, with_non_null_keys
from airledger.operators.quantiles import exact_quantiles, count_values
from airledger.session import cut_lineage

IQR_MULTIPLIER = 1.5
# Values within this distance of a fence count as inliers, to allow for floating-point error in the fence.
TOLERANCE = 1e-9
# Groups with more values than this are trimmed by distributed jobs instead of as an array in a single row.
MAX_VALUES_IN_ROW = 10_000


def compute_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences, beyond which a value is an outlier."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def with_fences(df: DataFrame, counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group's quartiles and fences to each row, along with its outlier ``side``: low, high or null."""
    low, high = compute_fences(F.col("q1"), F.col("q3"))
    value = F.col("val")
    side = F.when(value < low - TOLERANCE, "low").when(value > high + TOLERANCE, "high")
    joined_df = df.join(exact_quantiles(counts_df, keys), list(keys), "left")
    return joined_df.withColumns({"fence_low": low, "fence_high": high, "side": side})


def compute_box_statistics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count for each group."""
    counts_df = count_values(with_non_null_keys(df, keys), keys)
    inlier_value = F.when(F.isnull("side"), F.col("val"))
    return (
        with_fences(counts_df, counts_df, keys)
        .groupBy(*keys, "n_values", "q1", "median_value", "q3")
        .agg(
            F.least("q1", F.min(inlier_value)).alias("whisker_low"),
            F.greatest("q3", F.max(inlier_value)).alias("whisker_high"),
            F.sum(F.when(F.isnull("side"), 0).otherwise(F.col("copies"))).alias(
                "n_outliers"
            ),
        )
    )


def find_outliers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows outside their group's fences, with ``fence_low``, ``fence_high`` and ``side``."""
    flagged_df = with_fences(df, count_values(df, keys), keys)
    return flagged_df.filter(F.isnotnull("side")).select(
        *df.columns, "fence_low", "fence_high", "side"
    )


def despike(
    df: DataFrame, keys: Sequence[str], max_array_size: int = MAX_VALUES_IN_ROW
) -> DataFrame:
    """Iteratively remove each group's outliers until none remain.

    Returns ``n_values``, ``n_removed`` and ``n_rounds`` (the iterations that removed values) per group,
    with the ``mean_value``, ``min_value`` and ``max_value`` of the remaining values.
    """
    df = with_non_null_keys(df, keys)
    group_sizes_df = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    with_size_df = cut_lineage(
        df.select(*keys, "val").join(group_sizes_df, list(keys), "left")
    )
    group_cols = [*keys, "_size"]
    result_dfs = [
        _trim_small_groups(
            with_size_df.filter(F.col("_size") <= max_array_size), group_cols
        )
    ]
    large_groups_df = with_size_df.filter(F.col("_size") > max_array_size)
    if not large_groups_df.isEmpty():
        result_dfs += _trim_large_groups(
            count_values(large_groups_df, group_cols), group_cols
        )
    return union_by_name(result_dfs).selectExpr(
        *keys,
        "_size as n_values",
        "_size - n_kept as n_removed",
        "n_rounds",
        "mean_value",
        "min_value",
        "max_value",
    )


def _trim_small_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim small groups as sorted arrays. Each iteration removes at least one value, so n steps always suffice."""

    def compute_quantile(sorted_values: Column, probability: float) -> Column:
        position = probability * (F.size(sorted_values) - 1)
        lower, upper = (
            F.get(sorted_values, round_fn(position).cast("int"))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (position % 1) * (upper - lower)

    def trim_once(state: Column, _: Column) -> Column:
        values = state["kept"]
        low, high = compute_fences(
            compute_quantile(values, 0.25), compute_quantile(values, 0.75)
        )
        low, high = low - TOLERANCE, high + TOLERANCE
        inliers = F.filter(values, lambda value: value.between(low, high))
        has_outliers = (F.element_at(values, 1) < low) | (
            F.element_at(values, -1) > high
        )
        return (
            F.when(state["done"], state)
            .when(has_outliers, _trim_state(inliers, state["passes"] + 1, done=False))
            .otherwise(_trim_state(values, state["passes"], done=True))
        )

    initial_state = _trim_state(F.col("_values"), F.lit(0), done=False)
    return (
        df.groupBy(*keys)
        .agg(F.sort_array(F.collect_list("val")).alias("_values"))
        .select(
            *keys, F.inline(F.array(F.aggregate("_values", initial_state, trim_once)))
        )
        .selectExpr(
            *keys,
            "passes as n_rounds",
            "size(kept) as n_kept",
            "aggregate(kept, 0d, (total, value) -> total + value) / size(kept) as mean_value",
            "array_min(kept) as min_value",
            "array_max(kept) as max_value",
        )
    )


def _trim_state(values: Column, iterations: Column, done: bool) -> Column:
    return F.struct(
        values.alias("kept"), iterations.alias("passes"), F.lit(done).alias("done")
    )


def _trim_large_groups(counts_df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Trim large groups in distributed iterations. Groups with no outliers left are excluded from later ones."""
    converged_dfs = []
    for iteration in count():
        flagged_df = cut_lineage(
            with_fences(counts_df, counts_df, keys).select(
                *keys, "val", "copies", "side"
            )
        )
        stats_df = flagged_df.groupBy(*keys).agg(
            (F.count("side") == 0).alias("_clean"),
            F.lit(iteration).alias("n_rounds"),
            F.sum("copies").alias("n_kept"),
            F.expr("sum(val * copies) / sum(copies)").alias("mean_value"),
            F.min("val").alias("min_value"),
            F.max("val").alias("max_value"),
        )
        converged_dfs.append(stats_df.filter("_clean").drop("_clean"))
        pending_keys_df = stats_df.filter("not _clean").select(*keys)
        if pending_keys_df.isEmpty():
            break
        counts_df = (
            flagged_df.filter(F.isnull("side"))
            .drop("side")
            .join(pending_keys_df, list(keys), "left_semi")
        )
    return converged_dfs
