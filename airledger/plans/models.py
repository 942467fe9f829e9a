"""Models trained on the archives: sensor calibration, gap filling and daily profile clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import finite_or_null, is_finite
from airledger.instruments import avo, fidas
from airledger.operators.clustering import k_means
from airledger.plans import avo_archive, fidas_archive
from airledger.plans.report import read_or_build_report
from airledger.session import cut_lineage, resolve_output_folder
from airledger.sinks.tables import publish
from airledger.sources.tables import read_table

MIN_CALIBRATION_HOURS = 10
MAX_PREDICTOR_CORRELATION = 0.9999
# Hold out every fifth day in full: adjacent hours are too correlated to split between train and test sets.
TEST_DAY_CYCLE = 5
# A per-station fit needs a day's worth of hours. The network-wide fit is blended in, weighted as a few extra hours.
MIN_STATION_HOURS = 24
NETWORK_WEIGHT_HOURS = 4
HOURS_PER_DAY = 24


def _read_sensor_hourly_medians(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return outdoor sensor medians per site and ``hour_start``, dropping hours that lack any of ``columns``."""
    archive = read_table(spark, data_dir, "avo_archive")
    stations = read_table(spark, data_dir, "stations")
    rows = avo_archive.filter_hourly_rows(archive, stations).distinct()
    hourly_groups = rows.groupBy(
        "site", F.date_trunc("hour", "dtm").alias("hour_start")
    )
    return hourly_groups.agg(
        *(F.median(finite_or_null(name)).alias(name) for name in columns)
    ).dropna()


def fit_calibration(hourly_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` and ``u`` per station, solved from their covariances."""
    moments = hourly_df.groupBy("station_id").agg(
        F.count("*").alias("n_hours"),
        F.expr("min(x) < max(x) and min(u) < max(u) as varies"),
        *(F.avg(name).alias(f"mean_{name}") for name in "xuy"),
        *(F.covar_pop(*pair).alias(pair) for pair in ("xx", "uu", "xu", "xy", "uy")),
    )
    is_solvable = f"n_hours >= {MIN_CALIBRATION_HOURS} and varies and abs(xu) <= {MAX_PREDICTOR_CORRELATION} * sqrt(xx * uu)"
    coefficients = moments.selectExpr(
        "station_id",
        "n_hours",
        f"if({is_solvable}, xx * uu - xu * xu, null) as determinant",
        "try_divide(xy * uu - uy * xu, determinant) as slope_pm25",
        "try_divide(uy * xx - xy * xu, determinant) as slope_humidity",
        "mean_y - slope_pm25 * mean_x - slope_humidity * mean_u as intercept",
    )
    # Compute RMSE from the residuals: using the covariances would cause catastrophic cancellation for a close fit.
    return (
        hourly_df.join(coefficients, "station_id", "left")
        .groupBy("station_id", "n_hours", "intercept", "slope_pm25", "slope_humidity")
        .agg(
            F.expr("sqrt(avg(pow(y - x, 2))) as rmse_before"),
            F.expr(
                "sqrt(avg(pow(y - intercept - slope_pm25 * x - slope_humidity * u, 2))) as rmse_after"
            ),
        )
    )


def avo_calibration_fit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit a humidity-aware PM2.5 calibration for each outdoor sensor against its co-located particle counter."""
    reference_df = (
        fidas_archive.extract_field_values(
            fidas_archive.read_archive_rows(spark, data_dir), fidas.MAIN_FIELDS["pm25"]
        )
        .filter(is_finite("val"))
        .groupBy("station_id", F.date_trunc("hour", "dtm").alias("hour_start"))
        .agg((F.median("val") * fidas.MICROGRAMS_PER_MILLIGRAM).alias("y"))
    )
    sites = read_table(spark, data_dir, "stations").selectExpr(
        "station_id", "avo_site as site"
    )
    sensor_df = _read_sensor_hourly_medians(spark, data_dir, "pm25", "hm").join(
        sites, "site"
    )
    hourly_df = reference_df.join(sensor_df, ["station_id", "hour_start"]).selectExpr(
        "station_id", "pm25 as x", "hm as u", "y"
    )
    return publish(
        fit_calibration(cut_lineage(hourly_df)),
        f"{resolve_output_folder(spark, target, 'calibration')}/coefficients",
    )


def fit_black_carbon(train_df: DataFrame) -> DataFrame:
    """Regress ``ir880`` on ``pm25`` for each station with enough hours, and network-wide (null ``station_id``).

    Stations are fitted separately because the black carbon fraction of PM2.5 varies several-fold between sites.
    The model is empty if the input has fewer than two distinct PM2.5 values.
    """
    regressions = cut_lineage(
        train_df.rollup("station_id").agg(
            F.count("*").alias("n_hours"),
            F.expr("min(pm25) < max(pm25) as varies"),
            F.regr_intercept("ir880", "pm25").alias("intercept"),
            F.regr_slope("ir880", "pm25").alias("slope"),
        )
    ).filter(f"varies and (station_id is null or n_hours >= {MIN_STATION_HOURS})")
    network_coefficients = _get_network_coefficients(regressions)
    station_weight = F.col("n_hours") / (F.col("n_hours") + NETWORK_WEIGHT_HOURS)
    blended = {
        name: value + station_weight * (F.col(name) - value)
        for name, value in network_coefficients.items()
    }
    return regressions.withColumns(blended).drop("varies")


def predict_black_carbon(hourly_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted`` to rows with ``station_id`` and ``pm25``, using a model from :func:`fit_black_carbon`."""
    coefficients = {
        name: F.coalesce(name, value)
        for name, value in _get_network_coefficients(model).items()
    }
    predicted = coefficients["intercept"] + coefficients["slope"] * F.col("pm25")
    return hourly_df.join(model, "station_id", "left").select(
        *hourly_df.columns, predicted.alias("predicted")
    )


def _get_network_coefficients(model: DataFrame) -> dict:
    network_row = model.filter("station_id is null").first()
    return {
        name: F.lit(network_row and network_row[name]).cast("double")
        for name in ("intercept", "slope")
    }


def black_carbon_gap_fill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Impute black carbon from PM2.5 for hours without aethalometer readings.

    The model is published as ``target/model``, and its errors on held-out days as ``target/test_errors``.
    """
    target = resolve_output_folder(spark, target, "gap-fill")
    role_expr = f"""case when ir880 is null then 'fill'
                    when unix_date(date(dtm)) % {TEST_DAY_CYCLE} = 0 then 'test'
                    else 'train' end as row_role"""
    report_df = read_or_build_report(spark, data_dir).dropna(subset=list(avo.DUST))
    hourly_df = cut_lineage(
        report_df.selectExpr("station_id", "dtm", role_expr, "ir880", "pm25")
    )
    model = publish(
        fit_black_carbon(hourly_df.filter("row_role = 'train'")), f"{target}/model"
    )
    predictions = predict_black_carbon(hourly_df, model).drop("pm25")
    test_errors = (
        predictions.filter("row_role = 'test'")
        .rollup("station_id")
        .agg(
            F.count("*").alias("n_hours"),
            F.expr("avg(abs(predicted - ir880)) as mean_absolute_error"),
        )
    )
    publish(test_errors, f"{target}/test_errors")
    return predictions


def build_daily_profiles(hourly_df: DataFrame) -> DataFrame:
    """Build a mean-normalized ``vector`` of hourly ``pm25`` per site for each complete day with a positive mean."""
    return (
        hourly_df.groupBy("site", F.to_date("hour_start").alias("obs_date"))
        .agg(
            F.sort_array(F.collect_list(F.struct("hour_start", "pm25")))["pm25"].alias(
                "hours"
            )
        )
        .filter(F.size("hours") == HOURS_PER_DAY)
        .withColumn(
            "mean_pm25",
            F.expr(
                f"aggregate(hours, 0d, (sum, value) -> sum + value) / {HOURS_PER_DAY}"
            ),
        )
        .filter("mean_pm25 > 0")
        .selectExpr(
            "site",
            "obs_date",
            "mean_pm25",
            "transform(hours, value -> value / mean_pm25) as vector",
        )
    )


def daily_profile_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None, k: int = 4
) -> DataFrame:
    """Cluster the daily PM2.5 profiles of all sites with k-means and publish the centroids."""
    clustered_df, centroids = k_means(
        cut_lineage(
            build_daily_profiles(_read_sensor_hourly_medians(spark, data_dir, "pm25"))
        ),
        k,
    )
    centroid_columns = F.posexplode(
        F.lit(centroids).cast("array<array<double>>")
    ).alias("cluster_no", "profile")
    publish(
        spark.range(1, numPartitions=1).select(centroid_columns),
        f"{resolve_output_folder(spark, target, 'profiles')}/centres",
    )
    return clustered_df.drop("vector")


JOBS = (avo_calibration_fit, black_carbon_gap_fill, daily_profile_clusters)
