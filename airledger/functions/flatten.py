"""Flatten JSON objects with arbitrary keys and nesting depth.

This uses Python UDFs because column expressions cannot recurse and variants do not preserve key order,
which is needed to resolve collisions between flattened names.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_PARSE_BATCH_SIZE = 64
LEAVES_TYPE = pa.list_(
    pa.struct(
        {
            "flat_name": pa.string(),
            "kind": pa.string(),
            "number_value": pa.float64(),
            "text_value": pa.string(),
            "list_length": pa.int32(),
        }
    )
)


class Leaf(NamedTuple):
    """A non-object JSON value. Lists are not flattened; they are stored as canonical JSON in ``text_value``."""

    flat_name: str
    kind: str
    number_value: float | None = None
    text_value: str | None = None
    list_length: int | None = None


def flatten_json(json_object: Column) -> Column:
    """Flatten a JSON object string into an array of :class:`Leaf`, joining nested keys with ``_``.

    Lists retain only their length. If two flattened names collide, the last leaf in document order is kept.
    """

    def extract_leaves(obj: dict) -> list[Leaf]:
        return [
            leaf._replace(text_value=None) if leaf.kind == "list" else leaf
            for leaf in _flatten_object(obj)
        ]

    @F.arrow_udf(from_arrow_type(LEAVES_TYPE))
    def flatten(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_leaves(_parse_json(text)) if text else None
                for text in texts.to_pylist()
            ],
            LEAVES_TYPE,
        )

    return flatten(json_object)


def flatten_json_lists(
    json_object: Column, parent_key: str, list_names: Sequence[str]
) -> Column:
    """Flatten each object in the named lists under ``parent_key``.

    Returns an array of structs with ``list_name``, a 1-based ``position`` and ``leaves``.
    Unlike in :func:`flatten_json`, list-valued leaves retain their JSON text.
    """
    result_type = pa.list_(
        pa.struct(
            {"list_name": pa.string(), "position": pa.int32(), "leaves": LEAVES_TYPE}
        )
    )

    def extract_items(parent: dict) -> list[tuple]:
        present_lists = [
            name for name in list_names if isinstance(parent.get(name), list)
        ]
        indexed_items = (
            (name, *item)
            for name in present_lists
            for item in enumerate(parent[name], 1)
        )
        return [
            (name, pos, _flatten_object(item))
            for name, pos, item in indexed_items
            if type(item) is dict
        ]

    @F.arrow_udf(from_arrow_type(result_type))
    def flatten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in batched(texts.to_pylist(), _PARSE_BATCH_SIZE):
                yield pa.array(
                    [
                        extract_items(_parse_json(text)[parent_key]) if text else None
                        for text in chunk
                    ],
                    result_type,
                )

    return flatten(json_object)


def scalar_text() -> Column:
    """Return a leaf's ``text_value``, or null if the leaf is a list."""
    return F.expr("if(kind = 'list', null, text_value) as text_value")


def to_leaf(flat_name: str, value: object) -> Leaf:
    match value:
        case bool():
            return Leaf(flat_name, "boolean", None, json.dumps(value))
        case float() | int():
            return Leaf(flat_name, "number", float(value))
        case str():
            return Leaf(flat_name, "string", None, _sanitize_surrogates(value))
        case list():
            return Leaf(
                flat_name, "list", None, json.dumps(value, sort_keys=True), len(value)
            )
    return Leaf(flat_name, "null")


def _parse_json(text: str) -> dict:
    return json.loads(
        text,
        object_pairs_hook=_deduplicate_keys,
        parse_int=_parse_int,
        parse_float=_parse_float,
    )


def _parse_int(text: str) -> int | float:
    return int(text) if math.isfinite(number := float(text)) else number


def _parse_float(text: str) -> int | float:
    """Parse a float, converting whole numbers to int so equal values serialize identically."""
    return int(number) if (number := float(text)).is_integer() else number


def _flatten_object(obj: dict) -> list[Leaf]:
    values, stack = {}, list(reversed(obj.items()))
    while stack:
        name, value = stack.pop()
        if isinstance(value, dict):
            stack += [
                (f"{name}_{key}", child) for key, child in reversed(value.items())
            ]
        else:
            values[_sanitize_surrogates(name)] = value
    return [to_leaf(name, value) for name, value in values.items()]


def _deduplicate_keys(pairs: list[tuple[str, object]]) -> dict:
    """Build a dict in which each duplicate key takes the value and position of its last occurrence."""
    obj = {}
    for key, value in pairs:
        obj.pop(key, None)
        obj[key] = value
    return obj


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON can escape but UTF-8 cannot encode."""
    return text.encode("utf-8", "replace").decode()
