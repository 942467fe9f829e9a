"""Check that query plans for compiling a directory avoid recomputation and collect no data that grows with the input."""

import pytest

from airledger.plans import ae31, intake
from tests.builders import ae31_line, at, write_raw_file, make_zip
from tests.compare import sorted_rows
from tests.watched_plans import find_plan_nodes


@pytest.fixture(scope="module")
def frames(spark, tmp_path_factory) -> dict:
    """Run a compile job and capture its input ``content``, ``added`` rows and ``ledger`` DataFrames."""
    base_dir = tmp_path_factory.mktemp("compile")
    captured = {}
    write_raw_file(base_dir / "raw/station_id=1/a.csv", ae31_line(at("10:00:00"), 1))
    write_raw_file(
        base_dir / "raw/station_id=1/b.zip",
        make_zip({"ae31-1.csv": ae31_line(at("10:05:00"), 2)}),
    )
    original_cut_lineage = intake.cut_lineage
    original_ledger = intake._ChangeSet.ledger

    def spy_ledger(change_set, ingested):
        captured.update(
            added=change_set.added, ledger=original_ledger(change_set, ingested)
        )
        return captured["ledger"]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            intake,
            "cut_lineage",
            lambda df: original_cut_lineage(captured.setdefault("content", df)),
        )
        patch.setattr(intake._ChangeSet, "ledger", spy_ledger)
        assert sorted_rows(
            ae31.ae31_compile_files(spark, f"{base_dir}/raw", f"{base_dir}/target"),
            "ir880",
        ) == [(1,), (2,)]
    return captured


def test_lines_are_parsed_once_for_all_tables(frames):
    assert not find_plan_nodes(frames["added"], "from_csv")


def test_per_file_tables_of_unknown_size_are_not_broadcast(frames):
    assert find_plan_nodes(frames["ledger"], r"\w+Join\b") == ["SortMergeJoin"]


def test_rows_are_preaggregated_before_collecting_partitions_per_file(frames):
    assert find_plan_nodes(frames["ledger"], r"\w+Aggregate\b")[-1] == "HashAggregate"


def test_zips_are_read_and_unpacked_by_one_python_process(frames):
    nodes = find_plan_nodes(frames["content"], "ArrowEvalPython|MapInArrow")
    assert nodes[nodes.index("MapInArrow") :] == ["MapInArrow"]
