"""Tests for product quantisation against a pure Python Lloyd's algorithm, and for its shuffle behaviour."""

import hashlib
import math
import random
from collections import Counter

import pytest

from airledger.llm import queries
from airledger.llm.tables import SCHEMAS, read_corpus
from airledger.llm.vector_codes import SaltedPartitioner, train_quantiser
from airledger.llm.vector_files import read_compressed, read_quantiser, write_compressed
from tests.compare import assert_rows
from tests.llm.corpus import with_conflicting_columns


def reference_codes(
    rows: list[tuple], positions: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[list, list]:
    """Return the (id, label, code, error) tuple for each finite vector, along with the codebooks."""
    rows = [
        row
        for row in rows
        if row[1] and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = len(rows[0][1]) // positions
    subspaces = [
        [
            [math.floor(256 * x) for x in row[1][position * width :][:width]]
            for row in rows
        ]
        for position in range(positions)
    ]
    codebooks = [subvectors[:entries] for subvectors in subspaces]

    def find_nearest_centroid(subvector: list[int], codebook: list) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), centroid_id)
            for centroid_id, centroid in enumerate(codebook)
        )

    for subvectors, codebook in zip(subspaces, codebooks):
        for _ in range(rounds):
            assignments = [
                find_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            for centroid_id in set(assignments):
                members = [
                    subvector
                    for subvector, assigned_id in zip(subvectors, assignments)
                    if assigned_id == centroid_id
                ]
                codebook[centroid_id] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
    matches_by_row = zip(
        *(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
            for subvectors, codebook in zip(subspaces, codebooks)
        )
    )
    encoded_rows = [
        (row[0], row[2], bytes(n for _, n in matches), sum(d for d, _ in matches))
        for row, matches in zip(rows, matches_by_row)
    ]
    return encoded_rows, codebooks


def random_rows(count: int, dimension: int) -> list[tuple]:
    """Generate embedding rows with components on a coarse grid to produce many distance ties."""
    rng = random.Random(count)
    vectors = (
        [rng.randint(-6, 6) / 512 for _ in range(dimension)] for _ in range(count)
    )
    return [
        (7 * i % count, vector, rng.choice([0, 0, 1, None]))
        for i, vector in enumerate(vectors)
    ]


def assert_report_matches_reference(spark, data_dir: str) -> None:
    encoded_rows, codebooks = reference_codes(
        list(map(tuple, read_corpus(spark, data_dir, "embeddings").collect()))
    )
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    error_by_label = Counter()
    for _, label, _, error in encoded_rows:
        error_by_label[label] += error
    expected = [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, label, code, error in encoded_rows
    ]
    assert_rows(queries.vector_codes(spark, data_dir), expected)


def test_sample_codes_match_lloyd_reference(spark, sample_dir):
    assert_report_matches_reference(spark, sample_dir)


@pytest.mark.parametrize("count", [3, 100])
def test_edge_case_vectors_match_lloyd_reference(spark, tmp_path, count):
    rows = random_rows(count, 32)
    rows += [
        rows[0],
        rows[0],
        (None, rows[1][1], None),
        (1, rows[2][1], 5),
        (-1, None, 0),
        (-2, [], 0),
    ]
    rows += [
        (-3, [invalid_value, *[0.0] * 31], 1)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    spark.createDataFrame(rows, SCHEMAS["embeddings"]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_report_matches_reference(spark, str(tmp_path))


def test_multi_round_partitioned_training_handles_mismatched_dimensions_and_conflicting_columns(
    spark,
):
    rows = random_rows(200, 6)
    wrong_dimension_rows = [(-1, [0.5] * 4, 0), (-2, [0.5] * 7, 0)]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows + wrong_dimension_rows, SCHEMAS["embeddings"]),
        "code",
        "Error",
        "salt",
    )
    quantiser = train_quantiser(
        vectors_df, positions=2, entries=5, rounds=4, values_per_partition=100
    )
    encoded_rows, codebooks = reference_codes(rows, positions=2, entries=5, rounds=4)
    assert quantiser.entries.tolist() == codebooks
    assert_rows(
        quantiser.encode(vectors_df).select("vec_id", "label", "code", "error"),
        encoded_rows,
    )
    for row in quantiser.decode(
        quantiser.encode(vectors_df), into="restored"
    ).collect():
        assert (
            sum(
                (math.floor(256 * a) - math.floor(256 * b)) ** 2
                for a, b in zip(row[1], row.restored)
            )
            == row.error
        )


def test_compressed_round_trip_restores_all_rows_and_codebooks(spark, target):
    rows = random_rows(40, 4) * 2
    invalid_rows = [
        (-4, None, 0),
        (-3, [0.5], 1),
        (-2, [None, 0.0, 0.0, 0.0], 1),
        (-1, [math.inf] * 4, None),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows + invalid_rows, SCHEMAS["embeddings"]),
        "code",
        "Error",
    )
    write_compressed(
        vectors_df, train_quantiser(vectors_df, positions=2, entries=3), target
    )
    encoded_rows, codebooks = reference_codes(rows, positions=2, entries=3)
    assert read_quantiser(spark, target).entries.tolist() == codebooks
    expected_decoded_rows = [
        (
            vec_id,
            [
                (x + 0.5) / 256
                for codebook, centroid_id in zip(codebooks, code)
                for x in codebook[centroid_id]
            ],
            label,
        )
        for vec_id, label, code, _ in encoded_rows
    ]
    restored_rows = read_compressed(spark, target).orderBy("vec_id").collect()
    assert [
        (row.vec_id, row.embedding, row.label) for row in restored_rows
    ] == invalid_rows + expected_decoded_rows
    assert all(
        row["odd.name"] == "clash" and (row.code is None) == (row.vec_id < 0)
        for row in restored_rows
    )


def test_only_reassigned_subvectors_are_reshuffled(spark, monkeypatch):
    vectors_df = spark.createDataFrame(random_rows(300, 6), SCHEMAS["embeddings"])
    initial_quantiser = train_quantiser(vectors_df, positions=2, entries=8, rounds=0)
    partitioner = SaltedPartitioner(partitions=5, width=3)
    partitioned_rdd = partitioner.settle(vectors_df, initial_quantiser)
    updated_quantiser = partitioner.update(partitioned_rdd, initial_quantiser)
    shuffled_batches = []
    original_partition_by = type(partitioned_rdd).partitionBy

    def spy_partition_by(rdd, *args):
        shuffled_batches.extend(rdd.collect())
        return original_partition_by(rdd, *args)

    monkeypatch.setattr("pyspark.RDD.partitionBy", spy_partition_by)
    migrated_rdd = partitioner.migrate(partitioned_rdd, updated_quantiser)
    initial_members = partitioner.members(partitioned_rdd.collect())
    reassigned_count = sum(
        updated_quantiser.nearest(member["position"], member["part"][None])[0]
        != member["entry"]
        for member in initial_members
    )
    assert (
        0
        < len(partitioner.members(shuffled_batches))
        == reassigned_count
        < len(initial_members) / 2
    )
    partitions = [
        partitioner.members(batches) for batches in migrated_rdd.glom().collect()
    ]
    assert [set(partitioner.homes(members)) for members in partitions] == [
        {partition_id} for partition_id in range(5)
    ]
    assert (
        sum(map(len, partitions)) == len(initial_members)
        and b"ReliableCheckpointRDD" in migrated_rdd.toDebugString()
    )


def test_salting_spreads_identical_vectors_across_partitions(spark):
    vectors_df = spark.range(4000).selectExpr(
        "id as vec_id", "array(0.5f, 0.25f) as embedding"
    )
    partitioner = SaltedPartitioner(partitions=8, width=2)
    partitioned_rdd = partitioner.settle(
        vectors_df, train_quantiser(vectors_df, positions=1, rounds=0)
    )
    assert (
        max(
            partitioner.members(batches)["copies"].sum()
            for batches in partitioned_rdd.glom().collect()
        )
        < 650
    )


def test_duplicate_rows_are_shuffled_once_per_batch_and_keep_full_weight(spark):
    rows = random_rows(60, 4) + [(None, [0.25, -0.125, 0.0, 0.5], 0)] * 3000
    vectors_df = spark.createDataFrame(rows, SCHEMAS["embeddings"]).coalesce(1)
    partitioner = SaltedPartitioner(partitions=8, width=2)
    quantiser = train_quantiser(vectors_df, positions=2, entries=2, rounds=3)
    assert (
        quantiser.entries.tolist()
        == reference_codes(rows, positions=2, entries=2, rounds=3)[1]
    )
    members = partitioner.members(partitioner.settle(vectors_df, quantiser).collect())
    assert len(members) <= 2 * 61 and members["copies"].sum() == 2 * len(rows)


def test_rejects_components_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="Lower the scale"):
        train_quantiser(
            spark.createDataFrame([(1, [1e30] * 16, 0)], SCHEMAS["embeddings"])
        )


@pytest.mark.parametrize("rows", [[], [(1, None, 0), (2, [], 0)]])
def test_input_without_valid_vectors_returns_no_codes(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMAS["embeddings"]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.vector_codes(spark, str(tmp_path)).count() == 0
    assert [
        row.code for row in queries.vector_export(spark, str(tmp_path)).collect()
    ] == [None] * len(rows)
