"""Helpers for running vectorized code over a text column in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.llm.tables import columns_except, tune_for_texts

SLICE_BYTES = 4 * 2**20

Kernel = Callable[[pa.StringArray], Sequence]


class RaggedArray(NamedTuple):
    """Variable-length rows in one flat array: row ``i`` is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> Iterator[np.ndarray]:
        bounds = self.bounds.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def utf8_bytes(texts: pa.StringArray) -> RaggedArray:
    """Return a zero-copy view of the UTF-8 bytes of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def slices(texts: pa.StringArray) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` each. A text is never split, even if it exceeds that size."""
    bounds, start = utf8_bytes(texts).bounds, 0
    while start < len(texts):
        end = min(
            max(int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES)), start + 1),
            len(texts),
        )
        yield slice(start, end)
        start = end


def with_text_columns(
    df: DataFrame, schema: str, make_kernel: Callable[[], Kernel], of: str = "text"
) -> DataFrame:
    """Add the columns in ``schema``, computed from the text column ``of`` without a shuffle.

    ``make_kernel`` is called once per non-empty task. The kernel takes a slice of texts and returns
    one sequence per column. Only the text column is serialized to the Python worker.
    """
    tune_for_texts(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_schema))

    @F.arrow_udf(result_schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in batches:
            for row_slice in slices(texts):
                kernel = kernel or make_kernel()
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(kernel(texts[row_slice]), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Wrap the UDF in a generator (inline) so it is evaluated once, however many filters reference its columns.
    return df.select(
        *columns_except(df.columns, result_schema.names),
        F.inline(F.array(apply_kernel(sanitize_text(of)))),
    )
