"""Aerosol optical properties derived from nephelometer scattering and aethalometer absorption."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import finite_or_null
from airledger.functions.times import right_closed_hour
from airledger.plans import ae31, staged

_SCATTERING = ("ssp1", "ssp2", "ssp3", "sbsp2")


def aerosol_optics_hourly(
    spark: SparkSession,
    data_dir: str,
    red_nm: float = 635,
    blue_nm: float = 450,
    absorption_per_ng: float = 0.008,
) -> DataFrame:
    """Compute hourly ambient scattering, its Angstrom exponent, backscatter fraction and single-scattering albedo.

    Zero and span checks are excluded. ``ssp1`` is measured at ``red_nm`` and ``ssp3`` at ``blue_nm``; a large exponent
    indicates small particles. Scattering and absorption refer to green light, for which ``absorption_per_ng`` converts
    black carbon in ng/m^3 to absorption in Mm^-1. The albedo is ``scattering / (scattering + absorption)``.
    """
    if min(red_nm, blue_nm) <= 0 or red_nm == blue_nm:
        raise ValueError("The exponent needs two different positive wavelengths.")
    group_keys = ["station_id", right_closed_hour("dtm").alias("hour_start")]
    scattering = (
        staged.compiled(staged.read_staged_members(spark, data_dir), "aurora")
        .filter("major_state = 0")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_rows"),
            *(F.median(finite_or_null(name)).alias(name) for name in _SCATTERING),
        )
    )
    absorption = (
        ae31.compile_channels(ae31.read_checked_lines(spark, data_dir))
        .groupBy(*group_keys)
        .agg((F.median(finite_or_null("g520")) * absorption_per_ng).alias("absorption"))
    )
    return scattering.join(absorption, ["station_id", "hour_start"], "left").selectExpr(
        "station_id",
        "hour_start",
        "n_rows",
        "ssp2 as scattering",
        f"if(ssp1 > 0 and ssp3 > 0, ln(ssp3 / ssp1) / {math.log(red_nm / blue_nm)}d, null) as scattering_exponent",
        "if(ssp2 > 0, sbsp2 / ssp2, null) as backscatter_fraction",
        "absorption",
        "if(ssp2 > 0 and absorption > 0, ssp2 / (ssp2 + absorption), null) as albedo",
    )


JOBS = (aerosol_optics_hourly,)
