"""Count tokens by applying vectorized BPE merges to ragged arrays in rank order."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airledger.llm.texts import Kernel, RaggedArray, utf8_bytes, with_text_columns
from airledger.llm.tokenizing import TokenizerFile, WordCachingEncoder, parse_bpe_merges

_NO_MERGE = np.iinfo(np.int32).max
_SHORT_SEQUENCE = 32


def with_token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, using a byte-level BPE tokenizer file.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token that appears
    in the text counts as one token. Both counts are 0 for null or empty text. Each row is counted
    independently and keeps its other columns, including nulls. No shuffle is needed.
    """
    file = TokenizerFile(tokenizer)
    merges = MergeTable(file)

    def make_kernel() -> Kernel:
        pre_tokenize = _PreTokenizer(file)

        def encode(texts: pa.StringArray) -> RaggedArray:
            pre_tokens, text_bounds = pre_tokenize(texts)
            merged = merges.apply(pre_tokens)
            return RaggedArray(merged.values, merged.bounds[text_bounds])

        encoder = WordCachingEncoder(encode) if file.is_wordwise else encode
        return lambda texts: (utf8_bytes(texts).lengths, encoder(texts).lengths)

    return with_text_columns(documents, "n_bytes bigint, n_tokens bigint", make_kernel)


class MergeTable:
    """BPE merge rules stored as sorted arrays, so they can be applied to many sequences at once."""

    def __init__(self, file: TokenizerFile):
        config = json.loads(file.content)
        model = config["model"]
        if (
            not file.is_wordwise
            or config["normalizer"]
            or model.get("end_of_word_suffix")
        ):
            raise ValueError(
                "Token counts need a plain byte-level BPE tokenizer without a normaliser."
            )
        pairs = parse_bpe_merges(model)
        vocab = model["vocab"]
        left, right, self._results = (
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
            .reshape(-1, 3)
            .T
        )
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]
        # Lookup table of adjacent bytes that some merge can join. The last row and column cover all higher ids.
        boundary_pairs = np.array(
            [(vocab[a[-1]], vocab[b[0]]) for a, b in pairs], np.int64
        ).reshape(-1, 2)
        self._can_join = np.zeros((boundary_pairs.max(initial=0) + 2,) * 2, bool)
        self._can_join[boundary_pairs[:, 0], boundary_pairs[:, 1]] = True

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        positions = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[positions] == keys, self._ranks[positions], _NO_MERGE
        )

    def apply(self, sequences: RaggedArray) -> RaggedArray:
        """Apply BPE merges to each non-empty sequence of single-byte token ids.

        Long sequences are first split wherever no merge can join two bytes. This does not affect the result, but the
        segments merge in parallel, so text without spaces takes a few rounds instead of thousands.
        """
        clipped_ids = np.minimum(sequences.values, len(self._can_join) - 1)
        is_long = np.repeat(sequences.lengths > _SHORT_SEQUENCE, sequences.lengths)
        split_points = (
            np.flatnonzero(
                is_long[1:] & ~self._can_join[clipped_ids[:-1], clipped_ids[1:]]
            )
            + 1
        )
        bounds = (
            np.union1d(sequences.bounds, split_points)
            if len(split_points)
            else sequences.bounds
        )
        merged = self._merged(RaggedArray(sequences.values, bounds))
        return RaggedArray(
            merged.values, merged.bounds[np.searchsorted(bounds, sequences.bounds)]
        )

    def _merged(self, sequences: RaggedArray) -> RaggedArray:
        """Repeatedly merge all occurrences of the lowest-ranked pair in each sequence.

        Sequences with no mergeable pair leave the active set, and only pairs adjacent to a merge are re-ranked.
        """
        symbols = sequences.values.astype(np.int32)
        seq_ids = np.repeat(
            np.arange(len(sequences.lengths), dtype=np.int32), sequences.lengths
        )
        ranks = np.empty_like(symbols)
        changed = np.ones(len(symbols), bool)
        finished = [(symbols[:0], seq_ids[:0])]
        while len(symbols):
            is_last = np.append(seq_ids[1:] != seq_ids[:-1], True)
            stale_idx = np.flatnonzero((changed[:-1] | changed[1:]) & ~is_last[:-1])
            ranks[stale_idx] = self._rank(symbols[stale_idx], symbols[stale_idx + 1])
            ranks[is_last] = _NO_MERGE
            bounds = np.append(0, np.flatnonzero(is_last) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], seq_ids[~is_active]))
            merge_idx = _drop_overlapping_positions(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[merge_idx] = self._results[ranks[merge_idx]]
            changed = np.zeros(len(symbols), bool)
            changed[merge_idx] = True
            is_active[merge_idx + 1] = False
            keep_idx = np.flatnonzero(is_active)
            symbols = symbols[keep_idx]
            seq_ids = seq_ids[keep_idx]
            ranks = ranks[keep_idx]
            changed = changed[keep_idx]
        symbols, seq_ids = map(np.concatenate, zip(*finished))
        counts = np.bincount(seq_ids, minlength=len(sequences.lengths))
        return RaggedArray.of_lengths(
            symbols[np.argsort(seq_ids, kind="stable")], counts
        )


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. of each run of consecutive positions, so merges in ``aaaa`` do not overlap."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


class _PreTokenizer:
    """Splits texts into sequences of single-byte token ids, using the tokenizer file's pre-tokenizer."""

    def __init__(self, file: TokenizerFile):
        tokenizer = file.load()
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Each byte maps to one character. Special tokens get characters outside that alphabet, so they never merge.
        char_ids = {
            ord(char): tokenizer.token_to_id(char)
            for char in tokenizer.pre_tokenizer.alphabet()
        }
        self._letters = {
            content: chr(code)
            for code, content in enumerate(special_tokens, max(char_ids) + 1)
        }
        char_ids |= {
            ord(char): special_tokens[content]
            for content, char in self._letters.items()
        }
        self._ids = np.zeros(max(char_ids) + 1, np.int32)
        self._ids[list(char_ids)] = list(char_ids.values())

    def __call__(self, texts: pa.StringArray) -> tuple[RaggedArray, list[int]]:
        """Return the pre-tokens of all texts, and the offsets that delimit each text's pre-tokens."""
        pre_tokens, bounds = [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            for part in self._special.split(text):
                pre_tokens += (
                    [self._letters[part]]
                    if part in self._letters
                    else [token for token, _ in self._split(part)]
                )
            bounds.append(len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        return (
            RaggedArray.of_lengths(self._ids[code_points], list(map(len, pre_tokens))),
            bounds,
        )
