"""Tests for the error bounds of sketches and samples, and for model accuracy on held-out data."""

import math
import random
from datetime import date, timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.instruments.ae31 import CHANNELS
from airledger.plans import charts, diurnal, fidas_analysis, models
from airledger.sinks.tables import read_published
from tests.brute_force import assert_within_ranks, truncate_to_hour, group_by_key
from tests.builders import ae31_line, at, sensor_row, write_tables
from tests.compare import to_arrow_table, assert_rows, sorted_rows, run_sql
from tests.statements import SQL


def _check_summaries(rows: list[tuple], groups: dict, rank_error: float) -> None:
    assert sorted(row[:3] for row in rows) == sorted(groups)
    for *key, n_values, min_value, q1, q2, q3, max_value in rows:
        values = groups[tuple(key[:3])]
        assert (n_values, min_value, max_value) == (
            len(values),
            min(values),
            max(values),
        )
        assert q1 <= q2 <= q3
        for estimate, probability in ((q1, 0.25), (q2, 0.5), (q3, 0.75)):
            assert_within_ranks(estimate, values, probability, rank_error)


def test_approximate_box_statistics_within_rank_error(spark, data_dir):
    scenarios = {
        "all": range(7),
        "weekdays": range(5),
        "weekend": (5, 6),
        "sunday": (6,),
    }
    groups = group_by_key(
        ((scenario, channel, dtm.hour), value / 1000)
        for dtm, *values in sorted_rows(
            run_sql(SQL["ae31_compile"], data_dir), "dtm", *CHANNELS
        )
        for channel, value in zip(CHANNELS, values)
        if value is not None and math.isfinite(value)
        for scenario, weekdays in scenarios.items()
        if dtm.weekday() in weekdays
    )
    _check_summaries(
        sorted_rows(diurnal.diurnal_box_approx(spark, data_dir)), groups, 0.01
    )


def test_monthly_quartiles_within_rank_error(spark, data_dir):
    values = [
        row
        for row in sorted_rows(run_sql(SQL["fidas_compile"], data_dir))
        if math.isfinite(row[3])
    ]
    months = [
        ((station, date(dtm.year, dtm.month, 1), code), (dtm.day, val))
        for station, dtm, code, val in values
    ]
    rows = sorted_rows(fidas_analysis.fidas_monthly_quartiles_approx(spark, data_dir))
    _check_summaries(
        rows, group_by_key((month, val) for month, (_, val) in months), 0.02
    )
    days = group_by_key((month, day) for month, (day, _) in months)
    assert all(row[3] == len(set(days[row[:3]])) for row in rows)


def test_daily_sketches_stay_small_and_merge_with_skewed_data(spark):
    day = F.least(F.floor(F.log2(F.col("id") + 1)), F.lit(15))
    values_df = spark.range(500_000).select(
        F.lit(1).alias("station_id"),
        F.lit("60").alias("code"),
        F.timestamp_seconds(day * 86_400).alias("dtm"),
        F.col("id").cast("double").alias("val"),
    )
    sketches_df = fidas_analysis.build_daily_sketches(values_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 25_000
    rows = sorted_rows(fidas_analysis.compute_monthly_quartiles(sketches_df))
    _check_summaries(rows, {(1, date(1970, 1, 1), "60"): list(range(500_000))}, 0.02)


def test_sample_is_deterministic_and_uniform(spark, data_dir):
    report = group_by_key(
        (row[0], row) for row in sorted_rows(run_sql(SQL["hourly_report"], data_dir))
    )
    sample = sorted_rows(charts.scatter_sample(spark, data_dir))
    assert sample == sorted_rows(charts.scatter_sample(spark, data_dir))
    sampled = group_by_key(row[:2] for row in sample)
    assert {s: len(set(ts)) for s, ts in sampled.items()} == {
        s: min(len(rows), 100) for s, rows in report.items()
    }
    assert_rows(
        sample,
        [
            row
            for station, rows in report.items()
            for row in rows
            if row[1] in sampled[station]
        ],
    )
    is_early = [
        time < rows[len(rows) // 2][1]
        for s, rows in report.items()
        if len(rows) > 100
        for time in sampled[s]
    ]
    assert abs(np.mean(is_early) - 0.5) <= 0.01 + 2.5 / math.sqrt(len(is_early))


def test_gap_fill_outperforms_linear_baseline_on_held_out_days(
    spark, sample_dir, target
):
    hours = (
        to_arrow_table(run_sql(SQL["hourly_report"], sample_dir))
        .to_pandas()
        .dropna(subset=["pm1", "pm25", "pm10"])
    )
    result = to_arrow_table(
        models.black_carbon_gap_fill(spark, sample_dir, target)
    ).to_pandas()
    joined = result.merge(
        hours, on=["station_id", "dtm"], suffixes=("", "_report"), validate="1:1"
    )
    assert len(joined) == len(result) == len(hours)
    np.testing.assert_allclose(joined.ir880, joined.ir880_report)
    is_test_day = joined.dtm.to_numpy().astype("datetime64[D]").astype(int) % 5 == 0
    assert list(joined.row_role) == list(
        np.where(joined.ir880.isna(), "fill", np.where(is_test_day, "test", "train"))
    )
    assert np.isfinite(joined.predicted).all()

    train = joined[joined.row_role == "train"]
    test = joined[joined.row_role == "test"]
    baseline = np.polyval(np.polyfit(train.pm25, train.ir880, 1), test.pm25)
    mae = (test.predicted - test.ir880).abs().mean()
    assert len(test) >= 50 and mae < (baseline - test.ir880).abs().mean()
    assert_rows(
        read_published(spark, f"{target}/test_errors").where("station_id is null"),
        [(None, len(test), mae)],
    )

    features_df = spark.createDataFrame(test[["station_id", "pm25"]])
    scored_df = models.predict_black_carbon(
        features_df, read_published(spark, f"{target}/model")
    )
    assert_rows(
        scored_df,
        list(
            test[["station_id", "pm25", "predicted"]].itertuples(index=False, name=None)
        ),
    )


def _run_predictions(spark, folder, pm25_fn, bc_fn) -> list[tuple]:
    """Return predictions for ten days of PM2.5 and black carbon values generated from the hour index."""
    hours = [at("00:00:00") + timedelta(hours=n) for n in range(240)]
    data_dir = write_tables(
        folder,
        stations=[(1, "A", None, "a", None, None, None, None)],
        ae31_lines=[
            (1, "f", n, ae31_line(hour + timedelta(minutes=30), bc_fn(n)))
            for n, hour in enumerate(hours)
        ],
        avo_archive=[
            sensor_row("a_avo_hourly-1.parquet", time=hour, pm25=pm25_fn(n))
            for n, hour in enumerate(hours)
        ],
    )
    return sorted_rows(
        models.black_carbon_gap_fill(spark, data_dir), "dtm", "row_role", "predicted"
    )


def test_gap_fill_excludes_test_days_from_training(spark, tmp_path):
    def bc_fn(n: int) -> float:
        return 100 * (n % 17) + random.Random(n).random()

    first = _run_predictions(spark, tmp_path / "a", lambda n: n % 17, bc_fn)
    held_out = {n for n, (_, role, _) in enumerate(first) if role == "test"}
    assert len(held_out) == 48
    second = _run_predictions(
        spark,
        tmp_path / "b",
        lambda n: n % 17,
        lambda n: 1e6 if n in held_out else bc_fn(n),
    )
    assert_rows(second, first)


def test_gap_fill_predicts_null_for_constant_pm25(spark, tmp_path):
    assert {
        predicted
        for *_, predicted in _run_predictions(spark, tmp_path, lambda _: 0.1, float)
    } == {None}


def test_daily_profile_clusters(spark, data_dir, target):
    readings = sorted_rows(
        run_sql(SQL["avo_compile"], data_dir), "site", "dtm", "granularity", "pm25"
    )
    valid_rows = [
        row
        for row in readings
        if row[2] == "hourly" and row[3] is not None and math.isfinite(row[3])
    ]
    hours = group_by_key(
        ((site, truncate_to_hour(dtm)), pm25) for site, dtm, _, pm25 in valid_rows
    )
    days = group_by_key(
        ((site, hour.date()), median(values)) for (site, hour), values in hours.items()
    )
    days = {
        day: np.array(values)
        for day, values in days.items()
        if len(values) == 24 and sum(values) > 0
    }

    rows = sorted_rows(models.daily_profile_clusters(spark, data_dir, target))
    assert_rows(
        [row[:3] for row in rows],
        [(*day, float(values.mean())) for day, values in days.items()],
    )
    members = group_by_key(
        (cluster_no, days[site, day] / mean) for site, day, mean, cluster_no, _ in rows
    )
    assert sorted(members) == [0, 1, 2, 3]
    centroids = np.array(
        [np.mean(members[cluster_no], axis=0) for cluster_no in range(4)]
    )
    assert_rows(
        read_published(spark, f"{target}/centres"), list(enumerate(centroids.tolist()))
    )
    for site, day, mean, cluster_no, distance in rows:
        distances = np.linalg.norm(centroids - days[site, day] / mean, axis=1)
        assert distance == pytest.approx(distances[cluster_no], abs=1e-9)
        assert distance <= distances.min() + 0.01
