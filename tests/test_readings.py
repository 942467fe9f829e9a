"""Test the long-format readings table and its downstream jobs against pure Python reference implementations."""

from datetime import datetime, timedelta
from functools import cache
from statistics import median

from airledger.plans import readings
from airledger.sinks.tables import read_published
from tests import brute_force
from tests.brute_force import truncate_to_hour, group_by_key
from tests.compare import assert_rows, sorted_rows, run_sql
from tests.statements import SQL

expected_readings = cache(brute_force.readings)


def test_readings_long_is_idempotent(spark, data_dir, target):
    readings.readings_long(spark, data_dir, target)
    assert_rows(
        readings.readings_long(spark, data_dir, target), expected_readings(data_dir)
    )
    published_df = read_published(spark, f"{target}/readings")
    assert published_df.filter("src_file is null").isEmpty()
    assert published_df.select("ingest_ts").distinct().count() == 1


def test_latest_readings(spark, data_dir):
    latest = {
        key: max(rows)
        for key, rows in group_by_key(
            (r[:3], r[3:]) for r in expected_readings(data_dir)
        ).items()
    }
    times_by_station = group_by_key((key[0], dtm) for key, (dtm, _) in latest.items())
    expected = [
        (*key, dtm, val, (max(times_by_station[key[0]]) - dtm) // timedelta(seconds=1))
        for key, (dtm, val) in latest.items()
    ]
    assert_rows(readings.latest_readings(spark, data_dir), expected)


def test_daily_completeness(spark, data_dir):
    expected = []
    for (station, instrument), times in group_by_key(
        (r[:2], r[3]) for r in expected_readings(data_dir)
    ).items():
        interval = timedelta(minutes={"ae31": 5, "avo": 60}.get(instrument, 1))
        slots = group_by_key((t.date(), (t - datetime.min) // interval) for t in times)
        slots_per_day = timedelta(1) // interval
        for n in range((max(times).date() - min(times).date()).days + 1):
            day = min(times).date() + timedelta(n)
            expected.append(
                (
                    station,
                    instrument,
                    day,
                    slots_per_day,
                    len(set(slots[day])),
                    len(set(slots[day])) / slots_per_day,
                )
            )
    assert_rows(readings.daily_completeness(spark, data_dir), expected)


def test_hourly_alignment(spark, data_dir):
    factors = {("ae31", "ir880"): 1e-3, ("aurora", "ssp2"): 1, ("ozone", "o3"): 1}
    factors |= {("fidas", "62"): 1e3, ("avo", "pm25"): 1}
    readings_by_hour = group_by_key(
        (
            (
                station,
                truncate_to_hour(dtm - timedelta(microseconds=instrument != "avo")),
            ),
            ((instrument, variable), val),
        )
        for station, instrument, variable, dtm, val in expected_readings(data_dir)
        if (instrument, variable) in factors
    )
    expected = [
        (
            *key,
            *(
                median(values[series]) * factor if series in values else None
                for series, factor in factors.items()
            ),
        )
        for key, values in (
            (key, group_by_key(rows)) for key, rows in readings_by_hour.items()
        )
    ]
    assert_rows(readings.all_instruments_hourly(spark, data_dir), expected)


def test_clock_drift(spark, data_dir):
    rows_by_instrument = {
        "ae31": sorted_rows(
            run_sql(SQL["ae31_compile"], data_dir), "station_id", "dtm", "dtm_ae31"
        ),
        "ozone": brute_force.compiled(data_dir, "ozone"),
    }
    offsets_by_day = group_by_key(
        (
            (station, instrument, dtm.date()),
            (instrument_dtm - dtm) // timedelta(seconds=1),
        )
        for instrument, rows in rows_by_instrument.items()
        for station, dtm, instrument_dtm, *_ in rows
    )
    expected = [
        (*key, len(offsets), min(offsets), float(median(offsets)), max(offsets))
        for key, offsets in offsets_by_day.items()
    ]
    assert_rows(readings.instrument_clock_drift(spark, data_dir), expected)
