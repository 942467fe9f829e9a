"""Tests for the Fidas checksum audit and the wide per-minute table."""

import zlib

import pytest
from airledger.instruments import fidas
from airledger.instruments.fidas_files import NON_VALUE_COLUMNS
from airledger.plans import fidas_records
from airledger.sinks.tables import read_published
from tests.compare import sorted_rows


def test_sample_checksum_failure_rate_is_low(spark, sample_dir):
    frames_df = fidas.well_formed(fidas_records.read_checked_frames(spark, sample_dir))
    assert (
        0
        < fidas_records.fidas_checksum_audit(spark, sample_dir).count()
        < 0.03 * frames_df.count()
    )


def test_wide_table_has_one_column_per_code_at_high_cardinality(spark, target):
    text = f"1<{';'.join(f'{code}=1' for code in range(2100))}>00"
    frames_df = spark.sql(
        f"select 1L as station_id, now() as dtm, '{text}' as frame_text"
    )
    fidas_records.publish_wide_minutes(fidas.aggregate_by_minute(frames_df), target)
    assert read_published(spark, target).columns == sorted(
        [*map(str, range(2100)), *NON_VALUE_COLUMNS]
    )


@pytest.mark.parametrize(
    ("rule", "checksum"), [("crc32", "26"), ("sum", "DD"), ("xor", "31")]
)
def test_checksum_is_computed_over_trimmed_payload(spark, rule, checksum):
    frames_df = spark.createDataFrame(
        [("1<sendVal\t 123456789\r\n>00",), ("1<sendVal>00",)], "frame_text string"
    )
    assert sorted_rows(frames_df.select(fidas.expected_checksum(rule=rule))) == [
        ("00",),
        (checksum,),
    ]
