"""Tests for sensor files with one column per key: the live archive, per-site history and key catalog."""

import json
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from airledger.instruments.forms_sql import PULL_ELEMENTS_SQL
from airledger.sinks import entry_files
from tests.builders import at, entry, feed, avo_response, write_tables
from tests.compare import sorted_rows, run_sql
from tests.statements import JOBS

TIMESTAMP = "2024-01-05T10:00:00Z"


def _flatten_leaves(value: object, path: tuple = ()) -> dict[str, tuple]:
    if isinstance(value, dict):
        return {
            name: leaf
            for key, child in value.items()
            for name, leaf in _flatten_leaves(child, (*path, key)).items()
        }
    encoders = {
        bool: lambda: ("boolean", None, json.dumps(value), None),
        float: lambda: ("number", float(np.float32(value)), None, None),
        str: lambda: ("string", None, value, None),
        list: lambda: ("list", None, json.dumps(value, sort_keys=True), len(value)),
    }
    return {"_".join(path): encoders.get(type(value), tuple)()}


def _reference_entries(data_dir: str) -> list[tuple]:
    """Return the station, site, granularity, file key, timestamp and leaves of each entry in the deduplicated pulls."""
    sql = f"""SELECT DISTINCT station_id, site, granularity, e.received_at, dtm, seq, n, body
        FROM ({PULL_ELEMENTS_SQL}) e JOIN avo_pulls USING (station_id, seq) WHERE dtm IS NOT NULL"""
    entries = []
    for (
        station_id,
        site,
        granularity,
        received_at,
        dtm,
        _,
        element_no,
        body,
    ) in sorted_rows(run_sql(sql, data_dir)):
        leaves = _flatten_leaves(
            json.loads(body, parse_int=float)["historical"][granularity][element_no - 1]
        )
        file_key = received_at.strftime(
            "%Y%m" if granularity == "monthly" else "%Y%m%d"
        )
        entries.append((station_id, site, granularity, file_key, dtm, leaves))
    return entries


def _make_pulls(*entries_per_pull: list[dict]) -> list[tuple]:
    bodies = (
        avo_response(hourly=[{"ts": TIMESTAMP} | values for values in entries])
        for entries in entries_per_pull
    )
    return feed(1, [(at(f"1{hour}:00"), body) for hour, body in enumerate(bodies)])


def _stored(target: str, subdir: str = "archive") -> dict[str, list]:
    (file,) = Path(target, subdir).rglob("*.parquet")
    return pq.ParquetFile(file).read().drop(["dtm", "ts", "file_name"]).to_pydict()


def test_each_site_has_own_schema_with_consistent_types_across_files(
    spark, tmp_path, target
):
    old = {"ts": "2023-01-05T10:00:00Z", "a": 1}
    new = {"ts": TIMESTAMP, "a": "x", "b": True}
    pulls = feed(
        1,
        [
            (at("10:00"), avo_response("A/1", hourly=[new, old])),
            (at("10:00"), avo_response("B", daily=[old])),
        ],
    )
    JOBS["avo_history_flatten"](spark, write_tables(tmp_path, avo_pulls=pulls), target)
    site_a_df, site_b_df = (
        entry_files.read_site(spark, f"{target}/entries", site).drop("dtm", "ts")
        for site in ("a/1", "b")
    )
    assert sorted_rows(site_a_df) == [
        ('"x"', True, "hourly"),
        ("1.0", None, "hourly"),
    ] and sorted_rows(site_b_df) == [(1.0, "daily")]
    catalog_df = entry_files.read_catalog(spark, f"{target}/entries").filter(
        "flat_name = 'a'"
    )
    assert sorted_rows(catalog_df, "site", "kinds", "stored_as") == [
        ("a/1", "number,string", "json"),
        ("b", *["number"] * 2),
    ]


def test_many_sparse_keys_respect_cells_per_file_limit(spark, tmp_path, target):
    pulls = _make_pulls([{f"key{n}": n} for n in range(5000)])
    JOBS["avo_history_flatten"](spark, write_tables(tmp_path, avo_pulls=pulls), target)
    tables = [
        pq.ParquetFile(file).read()
        for file in Path(target, "entries").rglob("granularity=*/*.parquet")
    ]
    assert all(
        table.num_rows * table.num_columns < 1.01 * entry_files.CELLS_PER_FILE
        for table in tables
    )
    columns = {
        name: table[name]
        for table in tables
        for name in table.column_names
        if name.startswith("key")
    }
    values = {name: column.drop_null().to_pylist() for name, column in columns.items()}
    assert values == {f"key{n}": [n] for n in range(5000)}
