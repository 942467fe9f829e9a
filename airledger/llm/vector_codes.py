"""Product quantisation of vectors, with codebooks trained by a partition-local variant of Lloyd's algorithm.

Each subvector is keyed by its position in the vector, the nearest entry in that position's codebook, and a salt. It
stays in its partition between iterations unless its key changes. This is the only operator that uses RDDs, because
only they can co-locate shuffled rows with rows that stay in their partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import add, index

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.tables import columns_except
from airledger.session import get_shared_folder

_DISTANCES_PER_BATCH = 2**16

# A partition ID and subvector records for that partition, serialised as the bytes of a record array.
ShuffleRecord = tuple[int, bytes]


@dataclass(frozen=True)
class Quantiser:
    """Codebooks stored as integer ``entries[position, entry, component]``, for vectors multiplied by ``scale``."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def parts(self, vectors: pa.ListArray) -> np.ndarray:
        """Split valid vectors into integer subvectors, indexed as ``[position, row, component]``."""
        return _to_integer_subvectors(
            vectors, len(self.entries), self.entries.shape[2], self.scale
        )

    def nearest(self, position: int, subvectors: np.ndarray) -> np.ndarray:
        """Return the index of each subvector's nearest entry by squared distance. Ties go to the lowest index."""
        entries = self.entries[position]
        norms = (entries**2).sum(axis=1)
        step = _DISTANCES_PER_BATCH // len(entries)
        codes = np.empty(len(subvectors), np.uint8)
        for start in range(0, len(subvectors), step):
            codes[start : start + step] = (
                norms + subvectors[start : start + step] @ (-2 * entries.T)
            ).argmin(axis=1)
        return codes

    def encode(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Return the rows with a valid vector, adding its ``code`` (one byte per subvector) and squared ``error``.

        A vector is valid if it matches the codebooks' dimension and all its components are finite. Does not shuffle.
        """

        @F.arrow_udf("code binary, error bigint")
        def encode_batch(vectors: pa.Array) -> pa.Array:
            subvectors = self.parts(vectors)
            codes = np.array(
                [
                    self.nearest(position, batch)
                    for position, batch in enumerate(subvectors)
                ]
            )
            errors = (
                (
                    subvectors
                    - np.take_along_axis(self.entries, codes[:, :, None], axis=1)
                )
                ** 2
            ).sum(axis=(0, 2))
            columns = [pa.array(map(bytes, codes.T), pa.binary()), pa.array(errors)]
            return pa.StructArray.from_arrays(columns, ["code", "error"])

        valid_df = df.filter(self._is_usable(vector_col))
        return valid_df.select(
            *columns_except(df.columns, ["code", "error"]),
            F.inline(F.array(encode_batch(vector_col))),
        )

    def unusable(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Return the rows that :meth:`encode` filters out."""
        return df.filter(~self._is_usable(vector_col).eqNullSafe(True))

    def decode(self, df: DataFrame, into: str = "embedding") -> DataFrame:
        """Add the vector reconstructed from ``code``, with each component at the midpoint of its quantisation step."""

        @F.arrow_udf("array<float>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            filled_codes = codes.fill_null(bytes(len(self.entries))).to_pylist()
            entry_indices = np.frombuffer(b"".join(filled_codes), np.uint8).reshape(
                len(codes), len(self.entries)
            )
            values = (
                self.entries[np.arange(len(self.entries)), entry_indices] + 0.5
            ) / self.scale
            offsets = pa.array(np.arange(len(codes) + 1) * self.dimension, pa.int32())
            return pa.ListArray.from_arrays(
                offsets, values.astype(np.float32).ravel(), mask=codes.is_null()
            )

        return df.select(
            *columns_except(df.columns, [into]), decode_batch("code").alias(into)
        )

    def _is_usable(self, vector_col: str) -> Column:
        return (
            _is_finite(vector_col)
            & (F.size(vector_col) == self.dimension)
            & F.lit(self.dimension > 0)
        )


def train_quantiser(
    vectors_df: DataFrame,
    positions: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    values_per_partition: int = 2**23,
) -> Quantiser:
    """Train one codebook for each equal-width subvector of ``embedding``, using all valid vectors.

    Each component x is quantised to ``floor(scale * x)``. Codebooks are initialised from the vectors with the lowest
    ``vec_id`` (nulls last, ties broken by vector), and have fewer entries if there are too few vectors. Each iteration
    assigns every subvector to its nearest entry, then sets each non-empty cluster's entry to the floor of its mean.

    Null vectors and vectors with a null or non-finite component are ignored. So are vectors whose length is not the
    most common one divisible by ``positions`` (the shorter on a tie). Duplicate rows are each counted. With no valid
    vectors, the codebooks are empty and encode nothing. Components too large for exact distances raise an error.
    """
    if not 1 <= entries <= 256:
        raise ValueError(
            "A code has one byte per part, so a codebook takes 1 to 256 entries."
        )
    finite_df = vectors_df.select("vec_id", "embedding").filter(_is_finite("embedding"))
    sizes_df = (
        finite_df.groupBy(F.size("embedding").alias("size"))
        .count()
        .filter(f"size > 0 and size % {positions} = 0")
    )
    dimension, count = sizes_df.orderBy(F.desc("count"), "size").first() or (0, 0)
    if not count:
        return Quantiser(np.zeros((positions, 0, 0), np.int64), scale)
    valid_df = finite_df.filter(F.size("embedding") == dimension)
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()["embedding"]
    )
    quantiser = Quantiser(
        _to_integer_subvectors(
            seeds.combine_chunks(), positions, dimension // positions, scale
        ),
        scale,
    )

    cores = vectors_df.sparkSession.sparkContext.defaultParallelism
    partitioner = SaltedPartitioner(
        max(cores, -(-count * dimension // values_per_partition)),
        dimension // positions,
    )
    get_shared_folder(vectors_df.sparkSession)
    assignments_rdd = partitioner.settle(valid_df, quantiser)
    for iteration in range(rounds):
        if iteration:
            assignments_rdd = partitioner.migrate(assignments_rdd, quantiser)
        quantiser = partitioner.update(assignments_rdd, quantiser)
    return quantiser


@dataclass(frozen=True)
class SaltedPartitioner:
    """Distributes subvectors of ``width`` components across ``partitions`` by position, entry and salt.

    There are as many salts as partitions, and each of an entry's salts maps to a different one. This avoids skew even
    if all subvectors are assigned to one entry. Salting cannot split duplicate rows, so they are combined per batch.
    """

    partitions: int
    width: int

    def settle(self, vectors_df: DataFrame, quantiser: Quantiser) -> RDD[ShuffleRecord]:
        """Assign each subvector to its nearest entry and partition by the salted key. This is the only full shuffle."""

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                subvectors, salts, counts = _deduplicate_subvectors(
                    quantiser.parts(batch["embedding"]), batch["salt"].to_numpy()
                )
                members = np.empty(subvectors.shape[:2], self._member)
                members["position"], members["salt"], members["copies"] = (
                    np.arange(len(subvectors))[:, None],
                    salts,
                    counts,
                )
                members["entry"] = [
                    quantiser.nearest(position, values)
                    for position, values in enumerate(subvectors)
                ]
                members["part"] = subvectors
                partition_ids, payloads = zip(*self._parcels(members.ravel()))
                yield pa.record_batch({"home": partition_ids, "members": payloads})

        salt = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(self.partitions)).alias(
            "salt"
        )
        records_df = vectors_df.select("embedding", salt).mapInArrow(
            assign_batches, "home bigint, members binary"
        )
        return records_df.rdd.map(tuple).partitionBy(self.partitions, index)

    def migrate(
        self, assignments_rdd: RDD[ShuffleRecord], quantiser: Quantiser
    ) -> RDD[ShuffleRecord]:
        """Reassign subvectors to their nearest entries, shuffling only those whose entry changed."""

        def reassign_partition(
            records: Iterable[ShuffleRecord],
        ) -> Iterator[tuple[bool, ShuffleRecord]]:
            members = self.members(records).copy()
            previous = members["entry"].copy()
            for position in range(len(quantiser.entries)):
                indices = np.flatnonzero(members["position"] == position)
                members["entry"][indices] = quantiser.nearest(
                    position, members["part"][indices]
                )
            for changed in (False, True):
                yield from (
                    (changed, record)
                    for record in self._parcels(
                        members[(members["entry"] != previous) == changed]
                    )
                )

        reassigned_rdd = assignments_rdd.mapPartitions(
            reassign_partition, preservesPartitioning=True
        )
        # Spark writes checkpoints at the end of any job, so trigger it with a job that computes no partitions itself.
        reassigned_rdd.checkpoint()
        reassigned_rdd.context.runJob(reassigned_rdd, list, partitions=[])
        unchanged_rdd = reassigned_rdd.mapPartitions(
            partial(_filter_by_move_flag, False), preservesPartitioning=True
        )
        changed_rdd = reassigned_rdd.mapPartitions(partial(_filter_by_move_flag, True))
        # Both RDDs have the same partitioner, so the union merges them partition by partition.
        return unchanged_rdd.union(changed_rdd.partitionBy(self.partitions, index))

    def update(
        self, assignments_rdd: RDD[ShuffleRecord], quantiser: Quantiser
    ) -> Quantiser:
        """Update each entry to its cluster mean. Only per-partition partial sums are merged across salts."""
        positions, entries, width = quantiser.entries.shape

        def compute_partial_sums(
            records: Iterable[ShuffleRecord],
        ) -> Iterator[np.ndarray]:
            members = self.members(records)
            totals = np.zeros((width + 1, positions * entries), np.int64)
            cluster_ids = (
                members["position"].astype(np.int64) * entries + members["entry"]
            )
            weights = members["copies"].astype(np.int64)
            for total, values in zip(totals, [*members["part"].T.astype(np.int64), 1]):
                np.add.at(total, cluster_ids, values * weights)
            yield totals.T.reshape(positions, entries, width + 1)

        totals = assignments_rdd.mapPartitions(compute_partial_sums).treeReduce(add)
        counts = totals[:, :, -1:]
        means = totals[:, :, :-1] // np.maximum(counts, 1)
        return Quantiser(
            np.where(counts > 0, means, quantiser.entries), quantiser.scale
        )

    def members(self, records: Iterable[ShuffleRecord]) -> np.ndarray:
        """Deserialise shuffle records into an array of ``position``, ``entry``, ``salt``, ``copies`` and ``part``."""
        return np.frombuffer(b"".join(payload for _, payload in records), self._member)

    def homes(self, members: np.ndarray) -> np.ndarray:
        """Return the target partition ID of each cluster member."""
        return (
            members["position"].astype(np.int64) * 257
            + members["entry"]
            + members["salt"]
        ) % self.partitions

    @property
    def _member(self) -> np.dtype:
        key_fields = [("position", "<u2"), ("entry", "u1"), ("salt", "<u4")]
        return np.dtype(
            [*key_fields, ("copies", "<u4"), ("part", "<i4", (self.width,))]
        )

    def _parcels(self, members: np.ndarray) -> Iterator[ShuffleRecord]:
        partition_ids = self.homes(members)
        order = np.argsort(partition_ids, kind="stable")
        unique_ids, starts = np.unique(partition_ids[order], return_index=True)
        return zip(
            unique_ids.tolist(),
            (group.tobytes() for group in np.split(members.take(order), starts[1:])),
        )


def _deduplicate_subvectors(
    subvectors: np.ndarray, salts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the subvectors, salts and occurrence counts of the distinct rows.

    Only rows with the same salt are combined, so per-key sums do not depend on a retried task's batch boundaries.
    """
    rows = np.ascontiguousarray(np.column_stack([salts, *subvectors]))
    _, indices, counts = np.unique(
        rows.view(f"V{rows[0].nbytes}").ravel(), return_index=True, return_counts=True
    )
    return subvectors[:, indices], salts[indices], counts


def _filter_by_move_flag(
    moving: bool, sorted_out: Iterable[tuple[bool, ShuffleRecord]]
) -> Iterator[ShuffleRecord]:
    return (record for changed, record in sorted_out if changed == moving)


def _is_finite(vector_col: str) -> Column:
    """Check that all components are finite. Spark orders NaN above infinity; a null component evaluates to null."""
    return F.forall(vector_col, lambda component: F.abs(component) < math.inf)


def _to_integer_subvectors(
    vectors: pa.ListArray, positions: int, width: int, scale: int
) -> np.ndarray:
    values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    if np.abs(values).max(initial=0) > (
        limit := math.isqrt((2**61 - 1) // (positions * width))
    ):
        raise ValueError(
            f"Components beyond {limit / scale:g} have no exact distances in 64 bits. Lower the scale."
        )
    return (
        values.astype(np.int64)
        .reshape(len(vectors), positions, width)
        .transpose(1, 0, 2)
    )
