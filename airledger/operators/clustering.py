"""Deterministic k-means that is independent of partitioning and never returns an empty cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decimal sums are exact, so they do not depend on task completion order.
_EXACT_DECIMAL_TYPE = "decimal(38, 12)"

Centres = list[list[float]]


def k_means(
    points_df: DataFrame, k: int, tolerance: float = 0.01
) -> tuple[DataFrame, Centres]:
    """Cluster the array column ``vector``; return the rows with ``cluster_no`` and ``distance``, and the centres.

    Produces ``k`` clusters, or one per distinct vector if there are fewer. Each centre is the mean of
    its rows, and no row is more than ``tolerance`` closer to another centre. Each iteration runs one
    aggregation that returns ``k`` rows, so ``points_df`` should be cheap to rescan.
    """
    centres = _init_centres(points_df, k)
    if not centres:
        return (
            points_df.withColumns({"cluster_no": F.lit(0), "distance": F.lit(0.0)}),
            [],
        )
    exact_sums = ", ".join(
        f"try_sum(try_cast(vector[{i}] as {_EXACT_DECIMAL_TYPE}))"
        for i in range(len(centres[0]))
    )
    float_sums = ", ".join(f"sum(vector[{i}])" for i in range(len(centres[0])))
    total = F.expr(
        f"zip_with(array({exact_sums}), array({float_sums}), (exact, rough) -> coalesce(double(exact), rough))"
    )

    # When `prev_centres` is set, `centres` holds the means of the clusters assigned using `prev_centres`.
    prev_centres = None
    while True:
        assigned_df = _assign_clusters(points_df, prev_centres or centres, centres)
        clusters = (
            assigned_df.groupBy(_nearest_centre_index("_distances").alias("nearest"))
            .agg(
                F.count("*").alias("size"),
                total.alias("total"),
                F.expr("max(distance - array_min(_distances)) as regret"),
            )
            .collect()
        )
        if (
            prev_centres
            and max(cluster.regret for cluster in clusters) <= tolerance / 2
        ):
            return assigned_df.drop("_distances"), centres
        means = {
            cluster.nearest: (np.array(cluster.total) / cluster.size).tolist()
            for cluster in clusters
        }
        if len(means) == len(centres):
            prev_centres, centres = centres, [means[i] for i in sorted(means)]
        else:
            prev_centres, centres = None, _init_centres(
                points_df, len(centres), [means[i] for i in sorted(means)]
            )


def _init_centres(
    points_df: DataFrame, k: int, centres: Centres | None = None
) -> Centres:
    """Sample centres, weighted by squared distance to the nearest existing centre (k-means++).

    Each vector's random draw is derived from its hash, so the result is independent of row order and partitioning.
    """
    centres = list(centres or [])
    while len(centres) < k:
        weight = F.pow(F.array_min(_distances(centres)), 2) if centres else F.lit(1.0)
        uniform = (
            F.shiftrightunsigned(F.xxhash64("vector", F.lit(len(centres))), 12) + 0.5
        ) / 2**52
        candidates_df = points_df.withColumn("_weight", weight).filter("_weight > 0")
        (sampled,) = candidates_df.agg(
            F.max(F.struct(F.col("_weight") / -F.log(uniform), "vector"))["vector"]
        ).first()
        if sampled is None:
            break
        centres.append(sampled)
    return centres


def _assign_clusters(
    points_df: DataFrame, prev_centres: Centres, centres: Centres
) -> DataFrame:
    return (
        points_df.withColumns(
            {"_earlier": _distances(prev_centres), "_distances": _distances(centres)}
        )
        .withColumn("cluster_no", _nearest_centre_index("_earlier"))
        .withColumn("distance", F.get("_distances", "cluster_no"))
        .drop("_earlier")
    )


def _nearest_centre_index(distances_col: str) -> Column:
    return F.expr(
        f"int(array_position({distances_col}, array_min({distances_col})) - 1)"
    )


def _distances(centres: Centres) -> Column:
    centres_sql = ", ".join(
        f"array({', '.join(f'{value!r}d' for value in centre)})" for centre in centres
    )
    distance_sql = "sqrt(aggregate(zip_with(vector, centre, (a, b) -> a - b), 0d, (sum, gap) -> sum + gap * gap))"
    return F.expr(f"transform(array({centres_sql}), centre -> {distance_sql})")
