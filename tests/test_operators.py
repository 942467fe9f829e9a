"""Compare distributed operators with brute-force results, using small blocks to cover every boundary case."""

import random
from datetime import date, timedelta
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from airledger.operators.boxes import compute_box_statistics, despike
from airledger.operators.clustering import k_means
from airledger.operators.columns import full_outer_join, union_by_name
from airledger.operators.intervals import fill_days, join_intervals
from airledger.operators.quantiles import exact_quantiles, count_values
from airledger.operators.ranking import top_n_per_key
from airledger.operators.sequences import (
    Measure,
    with_nearest_non_null,
    collapse_runs,
    position_block_id,
    with_running_count,
)
from tests import brute_force
from tests.compare import assert_rows, sorted_rows


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def series(rng) -> dict[int, list[tuple]]:
    """Return sorted (position, value) pairs per key. Key 0 has only nulls; higher keys have lower null rates."""
    return {
        key: [
            (p, rng.randrange(2) if rng.random() < key / 5 else None)
            for p in sorted(rng.sample(range(-99, 99), 90))
        ]
        for key in range(6)
    }


@pytest.fixture
def series_frame(spark, series, rng):
    rows = [(key, *point) for key, points in series.items() for point in points]
    return spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, position bigint, value int"
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_nearest_non_null(series, series_frame, backwards):
    expected = []
    for key, points in series.items():
        nearest = None
        for position, value in points[::-1] if backwards else points:
            expected.append((key, position, nearest))
            nearest = nearest if value is None else position
    valid_pos = F.when(F.isnotnull("value"), F.col("position"))
    result = with_nearest_non_null(
        series_frame,
        ["key"],
        "position",
        valid_pos,
        "nearest",
        backwards=backwards,
        bits=2,
    )
    assert_rows(result.select("key", "position", "nearest"), expected)


def test_running_count(series, series_frame):
    expected = [
        (key, position, count)
        for key, points in series.items()
        for (position, _), count in zip(
            points, accumulate(int(value == 1) for _, value in points)
        )
    ]
    result = with_running_count(
        series_frame, ["key"], "position", F.col("value") == 1, "count", bits=2
    )
    assert_rows(result.select("key", "position", "count"), expected)


@pytest.mark.parametrize("bits", [0, 3, 16, None])
def test_collapse_runs(series, series_frame, bits):
    expected = []
    for key, points in series.items():
        runs = [
            [position for position, _ in run]
            for _, run in groupby(points, key=lambda point: point[1])
        ]
        next_starts = [run[0] for run in runs[1:]] + [None]
        expected += [
            (key, run[0], run[-1], next_start, len(run))
            for run, next_start in zip(runs, next_starts)
        ]
    result = collapse_runs(
        series_frame,
        ["key"],
        ["position", "value"],
        lambda previous, current: ~previous["value"].eqNullSafe(current["value"]),
        {"n": Measure(F.lit(1), F.sum)},
        block=None if bits is None else position_block_id("position", bits),
    )
    assert_rows(
        result.selectExpr(
            "key", "first.position a", "last.position b", "next.position c", "n"
        ),
        expected,
    )


def test_interval_join_with_varying_lengths(spark, rng):
    def random_int() -> int:
        return rng.choice([-1, 1]) * rng.randrange(2 ** rng.randrange(1, 33))

    intervals = [
        (n % 2, low, low + random_int()) for n in range(200) for low in [random_int()]
    ]
    points = [(n % 3, random_int()) for n in range(200)] + [
        (key, end) for key, *ends in intervals[:50] for end in ends
    ]
    result = join_intervals(
        spark.createDataFrame(intervals, "key int, low bigint, high bigint"),
        spark.createDataFrame(points, "key int, position bigint"),
        ["key"],
        "low",
        "high",
        "position",
    )
    assert_rows(
        result,
        [
            (*i, p)
            for i in intervals
            for key, p in points
            if key == i[0] and i[1] <= p <= i[2]
        ],
    )


def test_fill_days(spark):
    days = [date(2024, 2, 27) + timedelta(n) for n in range(4)]
    daily_df = spark.createDataFrame(
        [(1, days[0], 5), (1, days[3], 6), (2, days[1], 7)], "key int, day date, n int"
    )
    assert sorted_rows(fill_days(daily_df, ["key"], "day")) == [
        (1, days[0], 5, True, False),
        (1, days[1], None, False, False),
        (1, days[2], None, False, False),
        (1, days[3], 6, False, True),
        (2, days[1], 7, True, True),
    ]


def _values(spark, groups: list[list[float]]):
    rows = [(key, float(value)) for key, group in enumerate(groups) for value in group]
    return spark.createDataFrame(rows, "key int, val double")


def test_exact_quantiles(spark, rng):
    groups = [[rng.gauss(0, 1) for _ in range(n)] for n in (1, 2, 3, 4, 5, 3000)]
    groups += [
        [rng.choice([-1, -0.0, 0, 2]) for _ in range(99)],
        [1 + rng.random() * 1e-5 for _ in range(500)],
    ]
    groups += [[-1e300, -5e-324, 5e-324, 1e-300, 1, 1e300]]
    probs = {"low": 0.0, "q1": 0.25, "middle": 0.5, "p90": 0.9, "high": 1.0}
    expected = [
        (n, len(group), *np.quantile(group, list(probs.values())).tolist())
        for n, group in enumerate(groups)
    ]
    assert_rows(
        exact_quantiles(count_values(_values(spark, groups), ["key"]), ["key"], probs),
        expected,
    )


def test_box_statistics(spark):
    stats_df = compute_box_statistics(
        _values(spark, [[1, 2, 3, 4, 100], [0, 0, 0, 8], [0, 2, 3, 4, 7]]), ["key"]
    )
    assert sorted_rows(stats_df) == [
        (0, 5, 2, 3, 4, 1, 4, 1),
        (1, 4, 0, 0, 2, 0, 2, 1),
        (2, 5, 2, 3, 4, 0, 7, 0),
    ]


@pytest.mark.parametrize("max_in_row", [10_000, 20])
def test_in_row_and_distributed_despiking_match_brute_force(spark, rng, max_in_row):
    groups = [
        [round(rng.gauss(30, 2) + rng.paretovariate(2), 1) for _ in range(n)]
        for n in (1, 2, 5, 20, 21, 60, 300)
    ]
    groups += [[1, 2, 3, 4, 9, 100], [5] * 30, [2**n for n in range(25)]]
    expected = [
        (n, *brute_force.compute_despiked_stats(group))
        for n, group in enumerate(groups)
    ]
    assert max(passes for _, size, _, passes, *_ in expected if size > 20) > 1
    assert_rows(despike(_values(spark, groups), ["key"], max_in_row), expected)


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_key(spark, count):
    df = spark.range(5000).withColumn("key", F.col("id") < 2)
    expected = [(n, n < 2) for n in [0, 1, *range(5000 - count, 5000)]]
    assert sorted_rows(top_n_per_key(df, ["key"], [F.desc("id")], count)) == expected


def test_full_outer_join_and_union_by_name(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "key int, left string")
    right = spark.createDataFrame([(2, "c"), (3, "d")], "key int, right string")
    assert sorted_rows(full_outer_join([left, right], ["key"])) == [
        (1, "a", None),
        (2, "b", "c"),
        (3, None, "d"),
    ]
    assert sorted_rows(union_by_name([left, right])) == [
        (1, "a", None),
        (2, None, "c"),
        (2, "b", None),
        (3, None, "d"),
    ]


def test_k_means_is_independent_of_order_and_partitioning(spark, rng):
    points = [(n, [rng.gauss(n % 3, 0.6), rng.random()]) for n in range(200)]
    first, second = (
        k_means(
            spark.createDataFrame(rows, "n int, vector array<double>").repartition(
                n_partitions
            ),
            4,
        )
        for rows, n_partitions in ((points, 1), (points[::-1], 5))
    )
    assert first[1] == second[1]
    assert sorted_rows(first[0]) == sorted_rows(second[0])


def test_k_means_with_fewer_distinct_vectors_than_clusters(spark):
    points_df = spark.createDataFrame(
        [([0.1, 0.2],)] * 5 + [([3.0, 0.0],)], "vector array<double>"
    )
    assignments_df, centroids = k_means(points_df, 4)
    assert_rows([tuple(centroid) for centroid in centroids], [(0.1, 0.2), (3.0, 0.0)])
    assert_rows(
        assignments_df.select("cluster_no", "distance").distinct(), [(0, 0.0), (1, 0.0)]
    )
