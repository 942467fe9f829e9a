"""Wide-format sensor files that preserve every key: one row per entry, with ``dtm`` and a column per flattened key.

A column uses a native type if its values are all numbers, all strings or all booleans. Lists and mixed-type keys are
stored as JSON strings so no value is lost. Because each file has its own schema, Spark represents an entry as an array
of leaves, and tasks convert between the two formats one file at a time.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airledger.functions.flatten import Leaf, to_leaf
from airledger.functions.names import column_names, column_text
from airledger.instruments.fidas_files import TIMESTAMP_TYPE

NON_VALUE_COLUMNS = (
    "dtm",
    "station_id",
    "site",
    "site_key",
    "granularity",
    "file_name",
)
JSON = "json"

_ARROW_TYPES = {
    "number": pa.float32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    JSON: pa.string(),
}
_JSON_FIELD_METADATA = {b"airledger.encoding": JSON.encode()}


class Entry(NamedTuple):
    """A sensor entry: its timestamp in microseconds and its leaves sorted by name."""

    dtm: int
    leaves: tuple[Leaf, ...]

    def content(self) -> Entry:
        """Return the entry without null leaves, so null values and missing keys compare equal."""
        return Entry(
            self.dtm, tuple(leaf for leaf in self.leaves if leaf.kind != "null")
        )


class ColumnSpec(NamedTuple):
    """A flattened key's column name and storage type: the common type of its values, or ``JSON``."""

    column_name: str
    stored_as: str


def extract_entries(batch: pa.RecordBatch) -> list[Entry]:
    """Extract entries from the ``dtm`` and ``leaves`` columns of an Arrow batch from Spark."""
    fields = (field.to_pylist() for field in batch["leaves"].flatten().flatten())
    leaves = list(map(Leaf, *fields))
    offsets = [0, *np.cumsum(batch["leaves"].value_lengths()).tolist()]
    timestamps = batch["dtm"].cast(pa.int64()).to_pylist()
    return [
        Entry(ts, tuple(leaves[start:end]))
        for ts, (start, end) in zip(timestamps, pairwise(offsets))
    ]


def infer_column_specs(
    entries: Iterable[Entry], flat_names: Iterable[str] = ()
) -> dict[str, ColumnSpec]:
    """Infer one file's column specs from its entries and any extra ``flat_names``, independently of other files."""
    kinds_by_name = defaultdict(set, {name: set() for name in flat_names})
    for name, kind in {leaf[:2] for entry in entries for leaf in entry.leaves}:
        kinds_by_name[name] |= {JSON if kind == "list" else kind} - {"null"}
    storage_types = (
        JSON if len(kinds) > 1 else next(iter(kinds), "number")
        for kinds in kinds_by_name.values()
    )
    return dict(
        zip(
            kinds_by_name,
            map(
                ColumnSpec,
                column_names(list(kinds_by_name), NON_VALUE_COLUMNS),
                storage_types,
            ),
        )
    )


def to_file_layout(
    entries: Sequence[Entry], column_specs: Mapping[str, ColumnSpec]
) -> pa.Table:
    """Pivot entries into a wide table with one column per spec, filling missing keys with null."""
    values_by_name = defaultdict(dict)
    for row_index, entry in enumerate(entries):
        for leaf in entry.leaves:
            values_by_name[leaf.flat_name][row_index] = _stored(
                leaf, column_specs[leaf.flat_name].stored_as
            )
    fields = [pa.field("dtm", TIMESTAMP_TYPE)]
    columns = [pa.array([entry.dtm for entry in entries], TIMESTAMP_TYPE)]
    for flat_name, (column_name, storage_type) in sorted(column_specs.items()):
        values_by_row = values_by_name[flat_name]
        take_indices = np.full(len(entries), len(values_by_row), np.int32)
        take_indices[list(values_by_row)] = np.arange(len(values_by_row))
        fields.append(
            pa.field(
                column_name,
                _ARROW_TYPES[storage_type],
                metadata=_JSON_FIELD_METADATA if storage_type == JSON else None,
            )
        )
        columns.append(
            pa.array([*values_by_row.values(), None], _ARROW_TYPES[storage_type]).take(
                take_indices
            )
        )
    return pa.table(columns, pa.schema(fields))


def from_file_layout(table: pa.Table) -> tuple[list[Entry], list[str]]:
    """Unpivot a wide table, returning each row's :meth:`Entry.content` and the flattened keys of its value columns."""
    fields = {
        column_text(field.name, NON_VALUE_COLUMNS): field
        for field in table.schema
        if field.name not in NON_VALUE_COLUMNS
    }
    leaves_by_row = [[] for _ in range(len(table))]
    for flat_name, field in sorted(fields.items()):
        row_indices = np.flatnonzero(table[field.name].is_valid())
        values = table[field.name].drop_null().to_pylist()
        for row_index, value in zip(
            row_indices, map(json.loads, values) if is_json_field(field) else values
        ):
            leaves_by_row[row_index].append(to_leaf(flat_name, value))
    return list(
        map(Entry, table["dtm"].cast(pa.int64()).to_pylist(), map(tuple, leaves_by_row))
    ), list(fields)


def is_json_field(field: pa.Field) -> bool:
    return field.metadata == _JSON_FIELD_METADATA


def _stored(leaf: Leaf, storage_type: str) -> object:
    if leaf.kind in ("list", "null"):
        return leaf.text_value
    value = {"number": leaf.number_value, "boolean": leaf.text_value == "true"}.get(
        leaf.kind, leaf.text_value
    )
    return json.dumps(value, ensure_ascii=False) if storage_type == JSON else value
