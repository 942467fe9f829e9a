"""Layout of the particle counter's hourly files, shared by all jobs that read or write them.

A file has one row per minute with ``dtm``, ``id`` ("median"), an empty ``checksum`` and one numeric column per field
code seen in that hour. Columns are sorted lexicographically. Because the schema varies between files, Spark represents
rows as ``dtm`` and an array of ``cells``, and tasks convert between the two layouts one file at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from airledger.functions.names import column_name, column_names, column_text

TAGS = {"id": "median", "checksum": ""}
NON_VALUE_COLUMNS = ("dtm", "station_id", *TAGS)

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
CELLS_TYPE = pa.list_(pa.struct({"code": pa.string(), "val": pa.float64()}))


def to_file_layout(table: pa.Table, mergeable: bool = False) -> pa.Table:
    """Pivot rows of ``dtm`` and ``cells`` to one column per code, with nulls for missing values.

    Spark's schema merging is case-insensitive, so ``mergeable`` encodes all uppercase letters in column names.
    """
    cells = table["cells"].combine_chunks()
    num_rows = len(table)
    codes = cells.flatten().field("code").dictionary_encode()
    cell_indices = np.full((len(codes.dictionary), num_rows), -1)
    cell_indices[codes.indices.to_numpy(), cells.value_parent_indices().to_numpy()] = (
        np.arange(len(codes))
    )
    values = (
        cells.flatten()
        .field("val")
        .take(pa.array(cell_indices.ravel(), mask=cell_indices.ravel() < 0))
    )
    unique_codes = codes.dictionary.to_pylist()
    if mergeable:
        names = [
            column_name(code, NON_VALUE_COLUMNS, has_twin=code != code.lower())
            for code in unique_codes
        ]
    else:
        names = column_names(unique_codes, NON_VALUE_COLUMNS)
    columns = {
        name: values.slice(index * num_rows, num_rows)
        for index, name in enumerate(names)
    }
    columns |= {"dtm": table["dtm"].cast(TIMESTAMP_TYPE)} | {
        name: pa.repeat(tag, num_rows) for name, tag in TAGS.items()
    }
    return pa.table(dict(sorted(columns.items())))


def from_file_layout(table: pa.Table) -> pa.Table:
    """Unpivot a file's rows to ``dtm`` and one cell per numeric column, casting all values to float64."""
    type_checks = (pa.types.is_floating, pa.types.is_integer, pa.types.is_null)
    num_rows = len(table)
    fields = {
        column_text(name, NON_VALUE_COLUMNS): column.cast(
            pa.float64(), safe=False
        ).combine_chunks()
        for name, column in zip(table.column_names, table.columns)
        if name not in NON_VALUE_COLUMNS
        and any(is_type(column.type) for is_type in type_checks)
    }
    row_indices, column_indices = np.indices((num_rows, len(fields))).reshape(2, -1)
    values = pa.concat_arrays([pa.nulls(0, pa.float64()), *fields.values()]).take(
        column_indices * num_rows + row_indices
    )
    cells = pa.StructArray.from_arrays(
        [pa.array(list(fields), pa.string()).take(column_indices), values],
        ["code", "val"],
    )
    dtm = table["dtm"] if "dtm" in table.column_names else pa.nulls(num_rows)
    offsets = pa.array(np.arange(num_rows + 1) * len(fields), pa.int32())
    return pa.table(
        {
            "dtm": dtm.cast(TIMESTAMP_TYPE, safe=False),
            "cells": pa.ListArray.from_arrays(offsets, cells),
        }
    )
