"""Exact word shingle sets and similarity sketches for a batch of texts."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airledger.llm.texts import RaggedArray, ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SENTINEL = np.iinfo(np.uint64).max


class Shingles:
    """Sliding windows of ``size`` words over each text, after ASCII lowercasing and splitting on ASCII whitespace.

    A text with fewer than ``size`` words yields one shingle, and a text with no words yields none.
    """

    def __init__(self, texts: pa.StringArray, size: int):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        words = tokens.values.filter(is_word).dictionary_encode()
        cumulative_counts = np.append(
            0, np.cumsum(is_word.to_numpy(zero_copy_only=False))
        )
        self._size = size
        self._vocabulary = words.dictionary
        self._n_words = np.diff(cumulative_counts[tokens.offsets.to_numpy()])
        # Word ids start at 1. Each text is right-padded with zeros so that short texts still fill a window.
        padded_lengths = self._n_words + size - 1
        self._starts = np.cumsum(padded_lengths) - padded_lengths
        self._words = np.zeros(padded_lengths.sum(), np.int32)
        self._words[ranges(self._starts, self._n_words)] = words.indices.to_numpy() + 1
        self._n_windows = np.maximum(self._n_words - size + 1, self._n_words > 0)

    def hashed(self) -> tuple[RaggedArray, list[bytes]]:
        """Return each text's set of 64-bit shingle hashes and a digest of its words. Both are stable across batches."""
        vocabulary_bytes = self._vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.array(
            [0, *map(xxhash.xxh3_64_intdigest, vocabulary_bytes)], "<u8"
        )[self._words]
        shingle_hashes = word_hashes.copy()
        for shift in range(1, self._size):
            shingle_hashes *= _HASH_MULTIPLIER
            shingle_hashes[:-shift] ^= word_hashes[shift:]
        spans = zip(self._starts.tolist(), (self._starts + self._n_words).tolist())
        digests = [
            hashlib.sha256(word_hashes[start:end]).digest()[:16] for start, end in spans
        ]
        return (
            self._as_sets(shingle_hashes[ranges(self._starts, self._n_windows)]),
            digests,
        )

    def numbered(self) -> RaggedArray:
        """Return each text's set of shingle ids. The ids are collision-free but only comparable within this batch."""
        offsets = ranges(self._starts, self._n_windows)
        windows = np.stack(
            [self._words[offsets + shift] for shift in range(self._size)], axis=1
        )
        window_bytes = pa.Array.from_buffers(
            pa.binary(4 * self._size), len(windows), [None, pa.py_buffer(windows)]
        )
        return self._as_sets(
            window_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
        )

    def _as_sets(self, shingles: np.ndarray) -> RaggedArray:
        rows = RaggedArray.of_lengths(shingles, self._n_windows)
        for row in rows.rows():
            row.sort()
        is_first_occurrence = np.ones(len(shingles) + 1, bool)
        is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
        is_first_occurrence[rows.bounds] = True
        return RaggedArray(
            shingles[is_first_occurrence[:-1]],
            np.cumsum(is_first_occurrence)[rows.bounds] - 1,
        )


def sketch(sets: RaggedArray, n_bins: int) -> np.ndarray:
    """Compute the fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) of each set, one per row.

    Each round hashes every element into one of ``n_bins`` bins with a new seed, and a bin keeps the minimum
    value from the earliest round that filled it. From round ``n_bins`` on, each round assigns all elements to
    one fixed bin, so no bin of a non-empty set stays empty. A set becomes inactive once its bins are full, which
    takes one round for large sets. Two sketches match in a bin with probability equal to the sets' Jaccard
    similarity, and the fraction of matching bins satisfies Chernoff bounds.
    """
    bins = np.full((len(sets.lengths), n_bins), _EMPTY_SENTINEL)
    elements = sets.values
    active = np.flatnonzero(sets.lengths)
    lengths = sets.lengths[active]
    for round_idx, seed in enumerate(
        _splitmix64(np.arange(1, 2 * n_bins + 1, dtype=np.uint64))
    ):
        if not len(active):
            break
        hashes = _splitmix64(elements + seed)
        bin_ids = (
            ((hashes >> 40) * n_bins >> 24).view(np.int64)
            if round_idx < n_bins
            else round_idx - n_bins
        )
        np.minimum.at(
            bins.ravel(),
            np.repeat(active * n_bins, lengths) + bin_ids,
            hashes & 2**40 - 1 | round_idx << 40,
        )
        has_empty = bins[active].max(axis=1) == _EMPTY_SENTINEL
        elements = elements[np.repeat(has_empty, lengths)]
        active = active[has_empty]
        lengths = lengths[has_empty]
    return bins


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each sketch to a 64-bit key, salted with the band index."""
    keys = np.arange(n_bands, dtype=np.uint64) * _HASH_MULTIPLIER
    for row in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = _splitmix64(keys + row)
    return keys.view(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
