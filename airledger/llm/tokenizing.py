"""Batch tokenization, with a cache so that each distinct word is encoded once per task."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from airledger.llm.texts import RaggedArray, utf8_bytes

# A task clears its word cache once it exceeds this size. This bounds memory without affecting results.
MAX_CACHE_BYTES = 64 * 2**20
_WORDS_PER_CALL, _WORDS_PER_STRING = 256, 16
# A word made of these letters is a single pre-token, is already NFC-normalized, and has a simple lowercase mapping.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]+$"

# Normalizer and pre-tokenizer configs for which no token crosses a boundary from `_find_word_boundaries`.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_CACHEABLE_CONFIGS = [
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": _WORD_SPLIT},
                    "behavior": "Removed",
                    "invert": True,
                },
                _BYTE_LEVEL | {"use_regex": False},
            ],
        },
    ),
]


class TokenizerFile:
    """A ``tokenizers`` JSON file, read on the driver and serialized with the tasks.

    A bare file name is resolved against the directory in the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str):
        folder = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
        self.content = Path(folder, path).read_text(encoding="utf-8")
        config = json.loads(self.content)
        bpe_options = map(
            config["model"].get,
            ("dropout", "continuing_subword_prefix", "ignore_merges"),
        )
        is_plain_bpe = config["model"]["type"] == "BPE" and not any(bpe_options)
        is_cacheable = (
            is_plain_bpe
            and (config["normalizer"], config["pre_tokenizer"])
            in _WORD_CACHEABLE_CONFIGS
        )
        self.is_wordwise = is_cacheable and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s,.]", token["content"])
            for token in config["added_tokens"]
        )
        self._bare_model = _BatchedBpeModel(config) if self.is_wordwise else None

    def load(self) -> Tokenizer:
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # The library's cache outlives the tokenizer and would leak memory in a worker that runs many tasks.
        if isinstance(tokenizer.model, BPE):
            tokenizer.model._resize_cache(0)
        return tokenizer

    def encoder(self) -> Callable[[pa.StringArray], RaggedArray]:
        """Return a function that encodes texts to the same ids as the library, without adding special tokens."""
        tokenizer = self.load()

        def encode(texts: pa.StringArray) -> RaggedArray:
            return _encode_texts(tokenizer, texts.to_numpy(zero_copy_only=False))

        return (
            WordCachingEncoder(_FastPathEncoder(self._bare_model, encode))
            if self._bare_model
            else encode
        )


class _BatchedBpeModel:
    """A standalone BPE model with a separator token for batching many pre-tokens into one string.

    For short words, the library spends more time on per-input overhead than on merging. The separator is never merged,
    so each word gets the same ids as if encoded alone. A byte with an end-of-word suffix maps to its own character.
    """

    _SEPARATOR, _WORD_END = 0x400, 0x200

    def __init__(self, config: dict):
        model = config["model"]
        self._folds_case = config["normalizer"] is not None
        self._suffix = model.get("end_of_word_suffix")
        self.separator_id = max(model["vocab"].values()) + 1
        self._vocabulary = {
            self._respelled(token): token_id
            for token, token_id in model["vocab"].items()
        }
        self._vocabulary[chr(self._SEPARATOR)] = self.separator_id
        self._merges = [
            (left, self._respelled(right)) for left, right in parse_bpe_merges(model)
        ]

    def load(self) -> Tokenizer:
        return Tokenizer(BPE(self._vocabulary, self._merges, cache_capacity=0))

    def _respelled(self, token: str) -> str:
        stem = token.removesuffix(self._suffix or "")
        return (
            token if stem == token else stem[:-1] + chr(ord(stem[-1]) + self._WORD_END)
        )

    def strings(self, words: pa.StringArray) -> list[str]:
        """Map plain words to the model's byte-level alphabet and join them into separator-delimited strings.

        Visible bytes keep their code points, and the rest are assigned code points from 256 upward.
        """
        word_bytes = utf8_bytes(
            pc.utf8_lower(pc.ascii_ltrim(words, " ")) if self._folds_case else words
        )
        is_visible = np.array(
            [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
        )
        code_points = np.where(
            is_visible, np.arange(256), 255 + np.cumsum(~is_visible)
        ).astype("<u2")[word_bytes.values]
        code_points[word_bytes.bounds[1:] - 1] += self._WORD_END if self._suffix else 0
        joined = (
            np.insert(code_points, word_bytes.bounds[1:], self._SEPARATOR)
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (word_bytes.bounds[:-1] + np.arange(len(words)))[
            ::_WORDS_PER_STRING
        ].tolist()
        return [joined[start:end] for start, end in zip(starts, [*starts[1:], None])]


class _FastPathEncoder:
    """Encodes plain words with a :class:`_BatchedBpeModel`, falling back to the full tokenizer for the rest."""

    def __init__(
        self,
        model: _BatchedBpeModel,
        fallback_encoder: Callable[[pa.StringArray], RaggedArray],
    ):
        self._model = model
        self._tokenizer = model.load()
        self._encode_others = fallback_encoder

    def __call__(self, words: pa.StringArray) -> RaggedArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        ids = _encode_texts(
            self._tokenizer, self._model.strings(words.filter(is_plain))
        ).values
        ends = np.flatnonzero(ids == self._model.separator_id)
        plain_ids = RaggedArray(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )
        combined = pa.concat_arrays(
            [
                plain_ids.to_arrow(),
                self._encode_others(words.filter(~is_plain)).to_arrow(),
            ]
        )
        reordered = combined.take(
            np.where(is_plain, np.cumsum(is_plain), len(ends) + np.cumsum(~is_plain))
            - 1
        )
        return RaggedArray(reordered.values.to_numpy(), reordered.offsets.to_numpy())


def _encode_texts(tokenizer: Tokenizer, texts: Iterable[str]) -> RaggedArray:
    ids, lengths = [np.empty(0, np.int32)], []
    for batch in batched(texts, _WORDS_PER_CALL):
        batch_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        lengths.extend(map(len, batch_ids))
        ids.append(np.fromiter(chain.from_iterable(batch_ids), np.int32))
    return RaggedArray.of_lengths(np.concatenate(ids), lengths)


class WordCachingEncoder:
    """Wraps a text encoder with a word-level cache, so that only cache misses are encoded."""

    def __init__(self, encode: Callable[[pa.StringArray], RaggedArray]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def __call__(self, texts: pa.StringArray) -> RaggedArray:
        text_bytes = utf8_bytes(texts)
        word_bounds = _find_word_boundaries(text_bytes)
        buffers = pa.py_buffer(word_bounds.astype(np.int32)), pa.py_buffer(
            text_bytes.values
        )
        words = pa.StringArray.from_buffers(
            len(word_bounds) - 1, *buffers
        ).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        bounds = ids.offsets.to_numpy()[np.searchsorted(word_bounds, text_bytes.bounds)]
        return RaggedArray(ids.values.to_numpy(), bounds.astype(np.int64))

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(words.take(misses)).to_arrow()]
        )
        return self._ids.take(cache_idx)


def _find_word_boundaries(text_bytes: RaggedArray) -> np.ndarray:
    """Return the byte offsets at which texts can be split without changing their tokens.

    These are the text boundaries and the start of: a space or line feed after a visible ASCII character, a space
    before an ASCII letter, a comma or period after an ASCII letter, and an ASCII letter after such a line feed.
    """
    data = text_bytes.values
    is_space = data == ord(" ")
    is_letter = (data | 32) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bytes.bounds] = True
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:] & ~is_boundary[1:-1]
    is_visible = data - ord("!") < 94
    is_line_end = (data[1:] == ord("\n")) & is_visible[:-1]
    is_boundary[1:-1] |= is_space[1:] & is_visible[:-1] | is_line_end
    is_boundary[2:-1] |= is_line_end[:-1] & is_letter[2:]
    is_boundary[1:-1] |= ((data == ord(",")) | (data == ord(".")))[1:] & is_letter[:-1]
    return np.flatnonzero(is_boundary)


def parse_bpe_merges(model: dict) -> list[list[str]]:
    """Return a BPE model's merge pairs in rank order, accepting both the string and list formats."""
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def append_end_id(ids: RaggedArray, end_id: int) -> RaggedArray:
    """Append ``end_id`` to each row."""
    return RaggedArray(
        np.insert(ids.values, ids.bounds[1:], end_id),
        ids.bounds + np.arange(len(ids.bounds)),
    )


def ids_crc32(ids: np.ndarray) -> int:
    """Compute the CRC-32 of token ids encoded as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))
