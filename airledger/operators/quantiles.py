"""Exact quantiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
BUCKETS_PER_DOUBLING = 1024


def count_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each distinct ``val`` per group, as ``copies``."""
    return df.groupBy(*keys, "val").agg(F.count("*").alias("copies"))


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute ``n_values`` and the named quantiles per group from :func:`count_values` output.

    Values must be finite. Quantile p is linearly interpolated at position p * (n - 1) of the sorted
    values. Spark's ``percentile`` would hold all of a group's distinct values in one task's memory.
    Instead, this counts values in narrow buckets and sorts only the few buckets that contain a
    target rank.
    """
    bucketed = counts.withColumn("_band", _band(F.col("val")))
    group_window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum("copies").alias("copies"))
        .withColumns(
            {
                "n_values": F.sum("copies").over(group_window),
                "_rank": _preceding_count(group_window.orderBy("_band")),
            }
        )
        .filter(
            " or ".join(
                _contains_rank(rounding, q)
                for q in quantiles.values()
                for rounding in ("floor", "ceil")
            )
        )
        .drop("copies")
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy("val")
    return (
        bucketed.join(target_buckets, [*keys, "_band"])
        .withColumn("_rank", F.col("_rank") + _preceding_count(bucket_window))
        .groupBy(*keys, "n_values")
        .agg(*(_interpolate(q).alias(name) for name, q in quantiles.items()))
    )


def _band(value: Column) -> Column:
    """Return a log-scale bucket ID that is non-decreasing in ``value``. No positive double is below 2 ** -1100."""
    magnitude = F.floor((F.log2(F.abs(value)) + 1100) * BUCKETS_PER_DOUBLING)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _preceding_count(window) -> Column:
    return F.sum("copies").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("copies")


def _quantile_position(quantile: float) -> str:
    return f"({quantile}d * (n_values - 1))"


def _contains_rank(rounding: str, quantile: float) -> str:
    """Build a SQL predicate for whether a row's rank range contains the floor or ceiling of the quantile position."""
    return f"{rounding}({_quantile_position(quantile)}) between _rank and _rank + copies - 1"


def _interpolate(quantile: float) -> Column:
    lower, upper = (
        f"max(if({_contains_rank(rounding, quantile)}, val, null))"
        for rounding in ("floor", "ceil")
    )
    return F.expr(
        f"{lower} + ({_quantile_position(quantile)} % 1) * ({upper} - {lower})"
    )
