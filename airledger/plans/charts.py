"""Build the datasets for the report's time series chart and scatter matrix."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import power_of_ten_ratio
from airledger.instruments.ae31 import CHANNELS
from airledger.instruments.avo import DUST
from airledger.operators.columns import melt
from airledger.operators.ranking import top_n_per_key
from airledger.plans.report import (
    KEY,
    VARIABLES,
    summarise_periods,
    read_or_build_report,
)
from airledger.session import cut_lineage

MIN_PAIRS_FOR_FIT = 3


def scaled_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report with each station's dust scaled by a power of ten to share an axis with black carbon."""
    report = cut_lineage(read_or_build_report(spark, data_dir))
    scale_factor = power_of_ten_ratio(F.col("max_black_carbon"), F.col("max_dust"))
    station_factors = summarise_periods(report).select(
        "station_id", scale_factor.alias("scale_factor")
    )
    return report.join(station_factors, "station_id", "left").selectExpr(
        *KEY,
        "scale_factor",
        *CHANNELS,
        *(f"{name} * scale_factor as {name}_scaled" for name in DUST),
    )


def scatter_matrix_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each report row into points for the 45 scatter matrix panels, dropping pairs with a null value."""
    panel_structs = ", ".join(
        f"struct('{x}' as x_variable, '{y}' as y_variable, {i} as x, {j} as y)"
        for (i, x), (j, y) in combinations(enumerate(VARIABLES), 2)
    )
    return (
        read_or_build_report(spark, data_dir)
        .select(*KEY, F.array(*VARIABLES).alias("vals"))
        .selectExpr("*", f"inline(array({panel_structs}))")
        .selectExpr(
            *KEY, "x_variable", "y_variable", "vals[x] as x_value", "vals[y] as y_value"
        )
        .filter("x_value is not null and y_value is not null")
    )


def report_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and least-squares fit for every panel of each station's scatter matrix."""
    fit_condition = f"count(*) >= {MIN_PAIRS_FOR_FIT} and min(x_value) < max(x_value) and min(y_value) < max(y_value)"
    fit_exprs = {
        "correlation": "try_divide(covar_pop(y_value, x_value), stddev_pop(x_value) * stddev_pop(y_value))",
        "slope": "regr_slope(y_value, x_value)",
        "intercept": "regr_intercept(y_value, x_value)",
    }
    return (
        scatter_matrix_points(spark, data_dir)
        .groupBy("station_id", "x_variable", "y_variable")
        .agg(
            F.count("*").alias("n_pairs"),
            *(
                F.expr(f"if({fit_condition}, {expr}, null) as {name}")
                for name, expr in fit_exprs.items()
            ),
        )
    )


def scatter_matrix_histograms(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute the histograms on the diagonal of each station's scatter matrix."""
    series_key = ["station_id", "variable"]
    values = melt(
        cut_lineage(read_or_build_report(spark, data_dir)), ["station_id"], VARIABLES
    ).filter("val is not null")
    ranges = values.groupBy(*series_key).agg(
        F.min("val").alias("low"), (F.max("val") - F.min("val")).alias("span")
    )
    # The epsilon keeps a value on a bin edge in the upper bin despite floating-point error.
    bin_index_expr = f"if(span = 0, 0, int(least(floor({bins} * (val - low) / span + 1e-9), {bins - 1})))"
    return (
        values.join(ranges, series_key, "left")
        .groupBy(*series_key, "low", "span", F.expr(bin_index_expr).alias("bin_no"))
        .agg(F.count("*").alias("n_values"))
        .selectExpr(
            *series_key,
            "bin_no",
            f"low + bin_no * span / {bins} as bin_low",
            f"low + (bin_no + 1) * span / {bins} as bin_high",
            "n_values",
        )
    )


def scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a deterministic, uniform sample of up to ``size`` report rows per station for plotting."""
    sample_hash = F.xxhash64(*KEY, F.lit(seed))
    return top_n_per_key(
        read_or_build_report(spark, data_dir),
        ["station_id"],
        [sample_hash, F.col("dtm")],
        size,
    )


JOBS = (
    scaled_time_series,
    scatter_matrix_points,
    report_correlations,
    scatter_matrix_histograms,
    scatter_sample,
)
