"""Compare aerosol optical properties with a pure Python reference and a hand-calculated example."""

import math
from datetime import timedelta
from statistics import median

from airledger.instruments.aurora import VALUES
from airledger.plans.optics import aerosol_optics_hourly
from tests.brute_force import compiled, truncate_to_hour, group_by_key
from tests.builders import ae31_line, at, write_tables, make_zip
from tests.compare import assert_rows, sorted_rows, run_sql
from tests.statements import SQL


def test_optics_match_python_reference(spark, data_dir):
    g520_medians = run_sql(
        f"FROM ({SQL['ae31_hourly_medians']}) WHERE variable = 'g520' AND n_values > 0",
        data_dir,
    )
    absorptions = {
        row[:2]: 0.008 * row[2]
        for row in sorted_rows(g520_medians, "station_id", "hour_start", "median_value")
    }
    minutes = (
        (station, dtm, dict(zip(VALUES, values)))
        for station, dtm, *values in compiled(data_dir, "aurora")
    )
    ambient = (row for row in minutes if row[2]["major_state"] == 0)
    hours = group_by_key(
        ((station, truncate_to_hour(dtm - timedelta(seconds=1))), values)
        for station, dtm, values in ambient
    )
    expected = []
    for key, rows in hours.items():
        red, green, blue, backscatter = (
            median(
                [
                    row[name]
                    for row in rows
                    if row[name] is not None and math.isfinite(row[name])
                ]
                or [math.nan]
            )
            for name in ("ssp1", "ssp2", "ssp3", "sbsp2")
        )
        absorption = absorptions.get(key, math.nan)
        exponent = math.log(blue / red, 635 / 450) if red > 0 and blue > 0 else math.nan
        albedo = (
            green / (green + absorption) if green > 0 and absorption > 0 else math.nan
        )
        values = (
            green,
            exponent,
            backscatter / green if green > 0 else math.nan,
            absorption,
            albedo,
        )
        expected.append(
            (
                *key,
                len(rows),
                *(None if math.isnan(value) else value for value in values),
            )
        )
    assert_rows(aerosol_optics_hourly(spark, data_dir), expected)


def test_excludes_calibration_checks_and_accepts_custom_wavelengths(spark, tmp_path):
    minutes = [
        ("10:30", "10,30,40,0,3", 0),
        ("11:00", "10,30,40,0,nan", 0),
        ("10:40", "9,9,9,9,9", 1),
    ]
    minutes.append(("11:01", "-1,0,5,0,3", 0))
    text = "\n".join(
        f"{at(time).isoformat()},{values},0,0,0,0,0,{state},7"
        for time, values, state in minutes
    )
    staged = [
        (1, name, 1, at("12:00"), make_zip({"aurora3000-1.csv": text}))
        for name in ("a.zip", "copy.zip")
    ]
    data_dir = write_tables(
        tmp_path,
        staged_files=staged,
        ae31_lines=[(1, "a.csv", 1, ae31_line(at("10:30:00")))],
    )
    assert_rows(
        aerosol_optics_hourly(
            spark, data_dir, red_nm=800, blue_nm=400, absorption_per_ng=0.01
        ),
        [
            (1, at("10:00"), 2, 30.0, 2.0, 0.1, 10.0, 0.75),
            (1, at("11:00"), 1, 0.0, None, None, None, None),
        ],
    )
