"""Check that tables that grow with the archive are joined on executors, never collected to the driver for a broadcast."""

from airledger.sources.tables import read_table
from tests.builders import at, aurora_reading, append_input_file, feed
from tests.compare import sorted_rows
from tests.statements import JOBS
from tests.watched_plans import capture_join_strategies


def test_aurora_closed_minutes_does_not_broadcast_readings(
    spark, tmp_path, target, monkeypatch
):
    join_strategies = capture_join_strategies(
        monkeypatch, "airledger.streaming.windows"
    )
    lines = [
        (at(time_str), "aurora", aurora_reading(at(time_str)))
        for time_str in ("10:00:00", "10:00:05", "10:30:00")
    ]
    append_input_file(tmp_path, "serial_lines", feed(1, lines))
    assert sorted_rows(
        JOBS["stream_aurora_closed_minutes"](spark, str(tmp_path), target), "n_readings"
    ) == [(2,)]
    assert join_strategies == {"SortMergeJoin"}


def test_fidas_closed_minutes_does_not_broadcast_frames(
    spark, tmp_path, target, monkeypatch
):
    join_strategies = capture_join_strategies(
        monkeypatch, "airledger.streaming.windows"
    )
    append_input_file(
        tmp_path,
        "fidas_datagrams",
        feed(
            1, [(at(time_str), "1<60=2.5>AA") for time_str in ("10:00:00", "10:30:00")]
        ),
    )
    assert sorted_rows(
        JOBS["stream_fidas_closed_minutes"](spark, str(tmp_path), target),
        "median_value",
    ) == [(2.5,)]
    assert join_strategies == {"SortMergeJoin"}
