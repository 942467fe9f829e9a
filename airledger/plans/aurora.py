"""Jobs that process the Aurora nephelometer's raw five-second readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import finite_or_null
from airledger.instruments import aurora
from airledger.operators.sequences import Measure, collapse_runs
from airledger.session import resolve_output_folder
from airledger.sinks.tables import publish
from airledger.sources.tables import read_for_parsing

MAX_STEP_SECONDS = 60
_TOTAL_SCATTERING = ("ssp1", "ssp2", "ssp3")


def _read_checked_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return aurora.validate_readings(read_for_parsing(spark, data_dir, "serial_lines"))


def aurora_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the nephelometer's lines into typed, deduplicated readings."""
    return aurora.readings(_read_checked_readings(spark, data_dir)).distinct()


def aurora_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return lines that would corrupt a one-minute mean, with the rejection reason."""
    rejected = aurora.get_rejected_lines(
        _read_checked_readings(spark, data_dir)
    ).distinct()
    return publish(
        rejected, f"{resolve_output_folder(spark, target, 'aurora')}/quarantine"
    )


def compute_state_runs(readings: DataFrame) -> DataFrame:
    """Split deduplicated readings into runs at state changes and time gaps, and compute mean scattering per run."""

    def is_boundary(prev: Column, curr: Column) -> Column:
        has_gap = (
            F.unix_seconds(curr["dtm"]) - F.unix_seconds(prev["dtm"]) > MAX_STEP_SECONDS
        )
        return (
            has_gap
            | (prev["major_state"] != curr["major_state"])
            | (prev["dio_state"] != curr["dio_state"])
        )

    measures = {"n_readings": Measure(F.lit(1), F.sum)}
    for name in _TOTAL_SCATTERING:
        measures[f"sum_{name}"] = Measure(finite_or_null(name), F.sum)
        measures[f"n_{name}"] = Measure(
            finite_or_null(name).isNotNull().cast("int"), F.sum
        )
    # A stuck or repeatedly reset clock gives many rows the same timestamp, which would skew time-based blocks.
    runs = collapse_runs(
        readings,
        ["station_id"],
        ["dtm", "seq", "major_state", "dio_state"],
        is_boundary,
        measures,
    )
    return runs.selectExpr(
        "station_id",
        "first.seq as first_seq",
        "first.dtm as first_dtm",
        "last.dtm as last_dtm",
        "first.major_state",
        "first.dio_state",
        "n_readings",
        *(f"try_divide(sum_{name}, n_{name}) as {name}" for name in _TOTAL_SCATTERING),
    )


def aurora_state_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group readings into runs of constant state to separate zero and span checks from ambient measurements."""
    return compute_state_runs(aurora_readings(spark, data_dir))


JOBS = (aurora_readings, aurora_quarantine, aurora_state_runs)
