"""Tests for optimizations that keep per-pull and per-hour overhead low, since a report processes many of each."""

from math import inf, nan

from pyspark.sql import functions as F

from airledger.functions.numbers import finite_or_null, finite_median
from airledger.instruments import avo
from airledger.plans import report
from tests.builders import at, entry, avo_response
from tests.compare import sorted_rows
from tests.watched_plans import find_plan_nodes


def test_finite_median_matches_spark_median_for_small_groups(spark):
    groups = [
        [None],
        [nan, inf, -inf],
        [0.1],
        [0.7, 0.1],
        [3.0, nan, -1.0, 2.0],
        [5.0, 1.0, 1.0, None, 8.0],
    ]
    groups += [[3e38, 3.4e38], [1e-45], [1e-45, 3e-45], [-1e30, 1e-30]]
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    grouped = spark.createDataFrame(rows, "n int, x float").groupBy("n")
    assert dict(grouped.agg(finite_median("x")).collect()) == dict(
        grouped.agg(F.median(finite_or_null("x"))).collect()
    )


def test_report_aggregates_with_single_collect_list_per_variable(spark):
    value_exprs = ", ".join(f"float(id * 1000) as {name}" for name in report.VARIABLES)
    key_exprs = "1L as station_id, 'a' as site, 'hourly' as granularity"
    df = spark.sql(f"select {key_exprs}, {value_exprs} from range(4)").withColumn(
        "dtm", F.lit(at("10:00:00"))
    )
    report_df = report.build_report(
        df, df, spark.sql("select 1L as station_id, 'a' as avo_site")
    )
    assert [row[1:] for row in sorted_rows(report_df, "dtm", "ir880", "pm25")] == [
        (1.5, None),
        (None, 1500.0),
    ]
    assert find_plan_nodes(report_df, r"partial_(\w+)\(") == ["collect_list"] * len(
        report.VARIABLES
    )


def test_well_formed_pulls_skip_expensive_json_object_check(spark, monkeypatch):
    monkeypatch.setattr(
        avo,
        "is_object",
        lambda *_: F.raise_error(F.lit("The pull was copied.")).isNull(),
    )
    bodies = [
        (avo_response(**{granularity: [entry(at("10:00:00"))]}),)
        for granularity in avo.GRANULARITIES
    ]
    validated_df = avo.validate_pulls(spark.createDataFrame(bodies, "body string"))
    assert sorted_rows(validated_df, "status", "site") == [("ok", "north_yard")] * len(
        bodies
    )
