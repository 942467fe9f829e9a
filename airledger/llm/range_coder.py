"""An adaptive context-mixing range coder for one block of token ids.

A block is split into lanes of contiguous ids. Each lane has its own range coder, and all lanes advance
in lockstep, so one vectorised operation encodes one id per lane. The lanes share a model that is reset
for each block and updated after each step. All arithmetic is in integers, so decoding is deterministic
across platforms.
"""

from __future__ import annotations

import numpy as np

MAX_VOCABULARY = 2**19

_IDS_PER_LANE = 1024
_COUNT_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _COUNT_BITS + _WEIGHT_BITS
_DIGIT_BITS, _LOW_BITS = 32, 30
_SLOT_BITS = 17
_REFRESH_STEPS, _WEIGHT_STEPS = 64, 4

# Deltas for a prediction's confidence (0-15): indices 0-15 apply after a miss, 16-31 after a hit.
_CONFIDENCE_STEPS = np.array(
    [0, *[-1] * 15, *(min(6, 15 - confidence) for confidence in range(16))], np.int32
)


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """Encode ids in ``[0, vocabulary)`` as a header of per-lane digit counts followed by the 32-bit digits."""
    if not len(ids):
        return b""
    if not 0 <= ids.min() <= ids.max() < vocabulary <= MAX_VOCABULARY:
        raise ValueError(f"Ids must lie in a vocabulary of at most {MAX_VOCABULARY}.")
    n_lanes, n_steps = _lane_layout(len(ids))
    model = _MixtureModel(vocabulary, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, 1 << _DIGIT_BITS + _LOW_BITS)
    emitted = []
    for step_ids in _blocked_transpose(
        np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps)
    ):
        step_ids = step_ids.astype(np.int64)
        model.predict()
        start, size = model.learn(step_ids)
        width >>= _TOTAL_BITS
        low += width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < 1 << _LOW_BITS)
        renorm_low = low[renorm_lanes]
        emitted.append((renorm_lanes, renorm_low >> _LOW_BITS))
        low[renorm_lanes] = (renorm_low & (1 << _LOW_BITS) - 1) << _DIGIT_BITS
        width[renorm_lanes] <<= _DIGIT_BITS
    all_lanes = np.arange(n_lanes)
    emitted += [
        (all_lanes, low >> _LOW_BITS),
        (all_lanes, (low & (1 << _LOW_BITS) - 1) << _DIGIT_BITS - _LOW_BITS),
    ]
    return _join_lanes(emitted, n_lanes)


def decode(encoded: bytes, count: int, vocabulary: int) -> np.ndarray:
    """Decode ``count`` token ids from the output of :func:`encode`."""
    if not count:
        return np.empty(0, np.int32)
    n_lanes, n_steps = _lane_layout(count)
    lane_sizes = np.frombuffer(encoded, "<u2", n_lanes).astype(np.int64)
    digits = np.frombuffer(encoded, "<u4", offset=2 * n_lanes).astype(np.int64)
    cursor = np.cumsum(lane_sizes) - lane_sizes + 1
    # The coder's window is two bits short of two digits, so each subsequent read crosses a digit boundary.
    spare_bits = _DIGIT_BITS - _LOW_BITS
    aligned_digits = (digits[:-1] & (1 << spare_bits) - 1) << _LOW_BITS | digits[
        1:
    ] >> spare_bits
    value = digits[cursor - 1] << _LOW_BITS | digits[cursor] >> spare_bits
    width = np.full(n_lanes, 1 << _DIGIT_BITS + _LOW_BITS)
    model = _MixtureModel(vocabulary, n_lanes)
    ids = np.empty((n_steps, n_lanes), np.int32)
    for step in range(n_steps):
        model.predict()
        width >>= _TOTAL_BITS
        ids[step] = step_ids = model.find(value // width)
        start, size = model.learn(step_ids)
        value -= width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < 1 << _LOW_BITS)
        offsets = cursor[renorm_lanes]
        value[renorm_lanes] = (
            value[renorm_lanes] << _DIGIT_BITS | aligned_digits[offsets]
        )
        width[renorm_lanes] <<= _DIGIT_BITS
        cursor[renorm_lanes] = offsets + 1
    return _blocked_transpose(ids).ravel()[:count]


def _lane_layout(count: int) -> tuple[int, int]:
    n_lanes = -(-count // _IDS_PER_LANE)
    return n_lanes, -(-count // n_lanes)


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in blocks that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 16):
        result[:, start : start + 16] = matrix[start : start + 16].T
    return result


def _join_lanes(emitted: list[tuple[np.ndarray, np.ndarray]], n_lanes: int) -> bytes:
    """Serialise the emitted digits in lane order, propagating each carry to the preceding digit."""
    lane_sizes = np.bincount(
        np.concatenate([lane_ids for lane_ids, _ in emitted]), minlength=n_lanes
    )
    digits = np.empty(lane_sizes.sum(), np.int64)
    cursor = np.cumsum(lane_sizes) - lane_sizes
    for lane_ids, values in emitted:
        offsets = cursor[lane_ids]
        digits[offsets] = values
        cursor[lane_ids] = offsets + 1
    while len(carry_indices := np.flatnonzero(digits >= 1 << _DIGIT_BITS)):
        digits[carry_indices] -= 1 << _DIGIT_BITS
        digits[carry_indices - 1] += 1
    return lane_sizes.astype("<u2").tobytes() + digits.astype("<u4").tobytes()


class _MixtureModel:
    """Models the probability of each lane's next id as a weighted mixture of three context orders.

    Order 0 is the running frequency of each id. Orders 1 and 2 each predict the id that usually follows
    the lane's last one or two ids, with a confidence that rises on hits and falls on misses. The mixture
    weights are indexed by the two confidences and track each order's contribution to predicting earlier ids.
    """

    def __init__(self, vocabulary: int, n_lanes: int):
        self._vocabulary, self._step = vocabulary, 0
        self._counts = np.zeros(vocabulary, np.int64)
        self._uncounted = []
        # One cell per context stores predicted id * 16 + confidence: order 1 first, then hashed order 2.
        self._cells = np.zeros(vocabulary + 2**_SLOT_BITS, np.int32)
        self._slots = np.repeat([[0], [vocabulary]], n_lanes, axis=1)
        self._visits = np.full(256, 8)
        self._credit = np.full((2, 256), 1 << _WEIGHT_BITS)
        self._refresh()

    def predict(self) -> None:
        """Look up each lane's predicted ids and mixture weights."""
        self._current = self._cells.take(self._slots)
        self._guesses, self._confidence = self._current >> 4, self._current & 15
        self._state = (self._confidence[0] << 4 | self._confidence[1]).astype(np.int64)
        self._bets = self._bet_table.take(self._state, axis=1)
        self._weight = (1 << _WEIGHT_BITS) - (
            self._bets[0] + self._bets[1] >> _COUNT_BITS
        )

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the targets.

        Subtracting the probability mass of orders 1 and 2 reduces the search to an order-0 lookup.
        """
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(self._vocabulary, dtype=np.int32), self._sizes
            )
        targets = targets.astype(np.int32)
        starts = self._weight * self._starts.take(self._guesses)
        in_order = self._guesses[0] <= self._guesses[1]
        starts[0] += self._bets[1] * ~in_order
        starts[1] += self._bets[0] * in_order
        context_mass = np.minimum(np.maximum(targets, starts) - starts, self._bets)
        return self._owners.take(
            (targets - context_mass[0] - context_mass[1]) // self._weight
        ).astype(np.int64)

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed ids and return the start and size of their pre-update intervals."""
        ids_int32 = ids.astype(np.int32)
        hits = self._guesses == ids_int32
        preceding_mass = self._bets * (self._guesses < ids_int32)
        hit_mass = self._bets * hits
        start = (
            self._weight * self._starts.take(ids)
            + preceding_mass[0]
            + preceding_mass[1]
        )
        size = self._weight * self._sizes.take(ids) + hit_mass[0] + hit_mass[1]

        outcome = self._confidence | hits.view(np.uint8) << 4
        replacement_delta = (outcome == 0) * ((ids_int32 << 4) - self._current)
        self._cells[self._slots.ravel()] = (
            self._current + _CONFIDENCE_STEPS.take(outcome) + replacement_delta
        ).ravel()
        bigram_hash = self._slots[0] * 0x9E3779B1 + ids * 0x85EBCA6B
        self._slots[1] = (bigram_hash >> 15 & 2**_SLOT_BITS - 1) + self._vocabulary
        self._slots[0] = ids

        self._uncounted.append(ids)
        if self._step % _WEIGHT_STEPS == 0:
            self._visits += np.bincount(self._state, minlength=256)
            for credit, contribution in zip(
                self._credit, hit_mass // ((size >> _WEIGHT_BITS) + 1)
            ):
                credit += np.bincount(self._state, contribution, 256).astype(np.int64)
        self._step += 1
        if self._step % _REFRESH_STEPS == 0 or self._step.bit_count() == 1:
            self._refresh()
        return start, size

    def _refresh(self) -> None:
        """Rescale the counts to non-empty intervals and each order's accumulated contribution to mixture weights."""
        if self._uncounted:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=self._vocabulary
            )
        # Good-Turing estimate: unseen ids share about as much probability mass as the ids seen exactly once.
        total = self._counts.sum() + np.count_nonzero(self._counts == 1) + 1
        sizes = self._counts * (2**_COUNT_BITS - self._vocabulary) // total
        self._sizes = (
            sizes + (2**_COUNT_BITS - sizes.sum()) // self._vocabulary
        ).astype(np.int32)
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        weights = 1 + self._credit * (2**_WEIGHT_BITS - 3) // (
            self._visits << _WEIGHT_BITS
        )
        self._bet_table = (weights << _COUNT_BITS).astype(np.int32)
        self._uncounted, self._owners = [], None
