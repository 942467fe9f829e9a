"""Group consecutive rows with equal keys in a task's sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_run_boundaries(keys: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the row count. Nulls compare equal."""
    columns = pa.table(keys).flatten().columns
    return np.unique(
        np.concatenate(
            [
                [0],
                *(pc.run_end_encode(col.combine_chunks()).run_ends for col in columns),
            ]
        )
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_cols: list[str]
) -> Iterator[pa.Table]:
    """Regroup sorted batches so no key spans two tables. Only the trailing run is buffered between batches."""
    buffer = []
    for batch in filter(len, batches):
        first_batch = buffer[0] if buffer else batch
        if not first_batch.select(key_cols)[:1].equals(batch.select(key_cols)[-1:]):
            last_run_start = int(find_run_boundaries(batch.select(key_cols))[-2])
            yield pa.Table.from_batches([*buffer, batch[:last_run_start]])
            buffer, batch = [], batch[last_run_start:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
