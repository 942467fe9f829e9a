"""Tests for WARC round trips and fixity audits of deliberately corrupted replicas."""

import gzip
import random
import shutil
from itertools import accumulate
from pathlib import Path

import pytest

from airledger.llm.fixity import ROOT_LEVEL, audit_replicas, merkle_trees
from airledger.llm.queries import archive_and_audit, warc_audit
from airledger.llm.warc import iter_extents, read_warc, write_warc
from tests.compare import sorted_rows
from tests.llm.corpus import prose, with_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"


def test_pages_round_trip_through_valid_gzip_files(spark, target):
    header_like_html = "é\r\n\r\nWARC/1.1\r\nPage-ID: 5\r\n\r\n"
    pages = [
        (1, "http://a/é", header_like_html),
        (1, "http://a/é", header_like_html),
        (-2, "", prose(0, 700_000)),
        (None, None, ""),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([*pages, (3, "a b\r\nPage-ID: 9", None)], SCHEMA),
        "body",
        "file",
    )
    write_warc(pages_df.coalesce(1), [target], bytes_per_file=1000)
    actual = sorted_rows(read_warc(spark, target), "page_id", "url", "html")
    assert sorted(actual, key=str) == sorted(
        [*pages, (3, "a%20b%0D%0APage-ID:%209", "")], key=str
    )
    assert [
        gzip.decompress(file.read_bytes())[:10] for file in Path(target).iterdir()
    ] == [b"WARC/1.1\r\n"] * 2
    with pytest.raises(FileExistsError):
        write_warc(pages_df, [target])


def test_audit_reports_exactly_the_damaged_records(spark, tmp_path):
    first = tmp_path / "first"
    second = tmp_path / "second"
    pages_df = spark.createDataFrame(
        [(n, f"http://a/{n}", prose(n, 300)) for n in range(200)], SCHEMA
    )
    write_warc(pages_df.coalesce(1), [str(first), str(second)])
    (original,) = first.iterdir()
    content = original.read_bytes()
    records = list(iter_extents(f"file:{original}"))

    def flip_bits(*offsets: int) -> bytes:
        return bytes(byte ^ (offset in offsets) for offset, byte in enumerate(content))

    gzip_mtime_offset = 5
    variants = {
        "bits": (
            flip_bits(records[3].offset + 50),
            flip_bits(records[150].offset, records[151].offset + 90),
        ),
        "both": (flip_bits(records[70].offset + 40),) * 2,
        "silent": (content, flip_bits(records[9].offset + gzip_mtime_offset)),
        "cut": (content, content[: records[198].offset + 20]),
        "emptied": (content[: records[1].offset], b""),
    }
    for name, contents in variants.items():
        for replica, data in zip((first, second), contents):
            (replica / f"{name}.warc.gz").write_bytes(data)
    shutil.copy(original, second / "extra.warc.gz")

    trees = merkle_trees(spark, str(first)), merkle_trees(spark, str(second))
    assert trees[0].filter(f"level = {ROOT_LEVEL}").count() == 6
    findings = [
        ("bits", "damaged", "first", 3),
        ("both", "damaged", "both", 70),
        ("silent", "different", None, 9),
    ]
    findings += [
        (name, "damaged", "second", n)
        for name, n in [("bits", 150), ("bits", 151), ("emptied", 0)]
    ]
    findings += [("cut", "damaged", "second", n) for n in (198, 199)]
    assert set(
        sorted_rows(
            audit_replicas(*trees),
            "file",
            "status",
            "faulty",
            "offset",
            "length",
            "page_id",
        )
    ) == {
        (original.name, "intact", None, 0, len(content), None),
        ("extra.warc.gz", "missing_file", "first", 0, len(content), None),
        *(
            (
                f"{name}.warc.gz",
                status,
                faulty,
                records[n].offset,
                records[n].length,
                None if faulty == "both" else n,
            )
            for name, status, faulty, n in findings
        ),
    }
    readable_counts_df = (
        read_warc(spark, str(second))
        .filter("file = 'bits.warc.gz'")
        .groupBy("readable")
        .count()
    )
    assert dict(sorted_rows(readable_counts_df)) == {True: 198, False: 1}


def test_audit_reports_shifted_records_as_moved_not_damaged(spark, tmp_path):
    first = tmp_path / "first"
    second = tmp_path / "second"
    pages_df = spark.createDataFrame(
        [(n, f"http://a/{n}", prose(n, 300)) for n in (*range(99), 98)], SCHEMA
    )
    write_warc(pages_df.coalesce(1), [str(first), str(second)])
    (original,) = first.iterdir()
    content = original.read_bytes()
    offsets = [
        *(record.offset for record in iter_extents(f"file:{original}")),
        len(content),
    ]
    variants = {
        "lost": content[: offsets[10] + 40] + content[offsets[10] + 47 :],
        "dropped": content[: offsets[20]] + content[offsets[21] :],
        "swapped": content[offsets[1] : offsets[2]]
        + content[: offsets[1]]
        + content[offsets[2] :],
        "inserted": content[: offsets[30] + 40]
        + b"xyz"
        + content[offsets[30] + 40 : offsets[99]],
    }
    for name, data in variants.items():
        (first / f"{name}.warc.gz").write_bytes(content)
        (second / f"{name}.warc.gz").write_bytes(data)

    def make_finding(
        name: str, start: int, end: int, shift: int | None = None
    ) -> tuple:
        status_fields = ("moved", None) if shift else ("damaged", "second")
        return (
            f"{name}.warc.gz",
            *status_fields,
            offsets[start],
            offsets[end] - offsets[start],
            end - start,
            min(start, 98),
            shift,
        )

    findings_df = audit_replicas(
        merkle_trees(spark, str(first)), merkle_trees(spark, str(second))
    ).filter("status != 'intact'")
    assert set(sorted_rows(findings_df)) == {
        make_finding("lost", 10, 11),
        make_finding("lost", 11, 100, -7),
        make_finding("dropped", 20, 21),
        make_finding("dropped", 21, 100, offsets[20] - offsets[21]),
        make_finding("swapped", 0, 1, offsets[2] - offsets[1]),
        make_finding("swapped", 1, 2, -offsets[1]),
        make_finding("inserted", 30, 31),
        make_finding("inserted", 31, 99, 3),
        make_finding("inserted", 99, 100),
    }


@pytest.mark.parametrize("name", ["a.warc", "a.WARC.gz", "index.cdx"])
def test_audit_matches_bytewise_comparison(spark, tmp_path, name):
    rng = random.Random(0)
    bodies = [prose(n, 400).encode() for n in range(600)]
    records = [
        b"WARC/1.0\r\nContent-Length: %d\r\nA: b\r\n\r\n%b\r\n\r\n" % (len(body), body)
        for body in bodies
    ]
    records = list(map(gzip.compress, records)) if name.endswith("gz") else records
    content = b"".join(records)
    boundaries = (
        [*range(0, len(content), 2**16)]
        if name.endswith("cdx")
        else [0, *accumulate(map(len, records[:-1]))]
    )
    damaged = bytearray(content)
    for offset in [
        0,
        boundaries[3] + 27,
        len(content) - 1,
        *rng.sample(range(len(content)), 12),
    ]:
        damaged[offset] ^= 1
    for replica, data in (("first", content), ("second", damaged)):
        (tmp_path / replica).mkdir()
        (tmp_path / replica / name).write_bytes(data)
    spans = zip(boundaries, [*boundaries[1:], len(content)])
    expected = [
        (start, end - start)
        for start, end in spans
        if content[start:end] != damaged[start:end]
    ]
    findings_df = warc_audit(spark, f"{tmp_path}/first", replica=f"{tmp_path}/second")
    assert sorted_rows(findings_df, "offset", "length") == expected


def test_uncompressed_and_compressed_files_yield_same_rows(spark, target):
    write_warc(
        spark.createDataFrame(
            [(n, "http://a", prose(n)) for n in range(3)], SCHEMA
        ).coalesce(1),
        [target],
    )
    (compressed,) = Path(target).iterdir()
    compressed.with_suffix("").write_bytes(gzip.decompress(compressed.read_bytes()))
    assert sorted_rows(read_warc(spark, target), "page_id", "html") == [
        (n // 2, prose(n // 2)) for n in range(6)
    ]


def test_archive_and_audit_reports_individual_records_only_for_damaged_file(spark):
    def copy_and_truncate(source: str, replica: str) -> None:
        replica_dir = shutil.copytree(
            source.removeprefix("file:"), replica.removeprefix("file:")
        )
        last_file = max(Path(replica_dir).iterdir())
        last_file.write_bytes(last_file.read_bytes()[:-1])

    pages_df = spark.range(30, numPartitions=3).selectExpr(
        "id as page_id", "'http://a' as url", "'<p>' || id as html"
    )
    findings = sorted_rows(
        archive_and_audit(pages_df, copy_and_truncate),
        "status",
        "faulty",
        "n_records",
        "page_id",
    )
    assert findings == [("damaged", "second", 1, 29), *[("intact", None, 10, None)] * 2]


def test_empty_replicas_have_no_findings(spark, target):
    write_warc(spark.createDataFrame([], SCHEMA), [target])
    trees = merkle_trees(spark, target)
    assert audit_replicas(trees, trees).collect() == []
