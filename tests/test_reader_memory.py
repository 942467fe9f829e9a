"""Tests that memory usage stays bounded when a task reads many files."""

import tracemalloc
from collections.abc import Callable, Iterator

import pyarrow as pa

from airledger import folders
from airledger.sources import files, zips
from tests.builders import write_raw_file, make_zip

TEXT = "x" * 50_000
N_FILES = 400
MOST_BYTES = 2 * 2**20


def _measure_peak_bytes(read_batches: Callable[[int], Iterator[pa.Array]]) -> int:
    """Return the peak Python memory usage, in bytes, while ``read_batches`` reads ``N_FILES`` files."""
    list(read_batches(1))
    tracemalloc.start()
    try:
        assert (
            sum(
                text.as_py() == TEXT
                for batch in read_batches(N_FILES)
                for text in batch.view(pa.string())
            )
            == N_FILES
        )
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_uncompressed_files_are_read_with_bounded_memory(tmp_path):
    write_raw_file(tmp_path / "a.csv", TEXT)
    paths = pa.array([f"file:{tmp_path}/a.csv"] * N_FILES)
    assert (
        _measure_peak_bytes(
            lambda count: files._read_content_batches(
                folders.read_in_task, [paths[:count]]
            )
        )
        < MOST_BYTES
    )


def test_zipped_files_are_read_with_bounded_memory(tmp_path):
    write_raw_file(tmp_path / "a.zip", make_zip({"a.csv": TEXT}))
    listing = pa.record_batch(
        {"station_id": [1] * N_FILES, "file_path": [f"file:{tmp_path}/a.zip"] * N_FILES}
    )
    assert (
        _measure_peak_bytes(
            lambda count: (
                batch["text"] for batch in zips._unzip_batches([listing[:count]])
            )
        )
        < MOST_BYTES
    )
