"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from strayfinder.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    rechunk,
    to_binary,
)
from strayfinder.llm.corpus import map_batches
from strayfinder.llm.words import hash_spans

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_BYTES = 4 << 20
_WORD_CACHE_BYTES = 56 << 20
_SLOT_BITS = 23
_WORDS_PER_RUN = 200


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length``, ``ids``.

    Each document is encoded without special tokens, then ``eos_token_id`` is appended; a null or
    empty text yields only that id. Documents longer than ``max_tokens`` are split so that only the
    first piece may be partial. ``ids`` holds little-endian uint32 values. Each input row gets its
    own pieces, even if its id is null or duplicated. Other columns are dropped.

    The tokenizer file is read once, on the driver. It defaults to ``TOKENIZER_FILE`` in the
    directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_json = path.read_text(encoding="utf-8")
    use_word_cache = _is_plain_byte_level(json.loads(tokenizer_json))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
        state = broadcast_state.value
        if "encode" not in state:
            worker_tokenizer = state["tokenizer"]
            state["encode"] = (
                CachedWordEncoder(worker_tokenizer)
                if use_word_cache
                else partial(_encode_uncached, worker_tokenizer)
            )
        for batch in rechunk(batches, _CHUNK_BYTES):
            ids, offsets = state["encode"](batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // max_tokens)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            ends = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
            lengths = np.minimum(ends, max_tokens)
            packed_ids = to_binary(ids, sizes_to_offsets(lengths))
            yield batch["doc_id"].take(
                doc_idx
            ), piece_idx, ends - lengths, lengths, packed_ids

    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    return map_batches(
        texts,
        "doc_id long, piece int, start long, length long, ids binary",
        tokenize_batches,
    )


class CachedWordEncoder:
    """A byte-level tokenizer wrapper that caches token ids per word and encodes only misses."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        is_split = _find_safe_split_points(data)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        words = to_binary(data, splits).dictionary_encode()
        ids, offsets = flatten_bytes(self._recall(words.dictionary).take(words.indices))
        return (
            ids.view(_TOKEN_ID_DTYPE),
            offsets[np.searchsorted(splits, text_offsets)] // _TOKEN_ID_DTYPE.itemsize,
        )

    def _forget(self) -> None:
        self._entry_in_slot = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = self._ids = pa.array([b""])

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return packed ids for distinct words from a direct-mapped cache, filling any misses."""
        if self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        data, offsets = flatten_bytes(words)
        slots = (hash_spans(data, offsets[:-1], offsets[1:]) >> (64 - _SLOT_BITS)).view(
            np.int64
        )
        entries = self._entry_in_slot[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        entries[misses] = self._entry_in_slot[slots[misses]] = len(
            self._words
        ) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, self._encode(words.take(misses))])
        return self._ids.take(entries)

    def _encode(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids, encoding words in runs where no token can span two words."""
        data, offsets = flatten_bytes(words)
        is_run_start = ~_find_safe_split_points(data)[offsets]
        is_run_start[::_WORDS_PER_RUN] = True
        runs = to_binary(data, offsets[is_run_start]).view(pa.string())
        ids, _ = _encode_uncached(self._tokenizer, runs)
        return to_binary(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where a space or newline follows a visible character.

    Only printable ASCII and two-byte characters from U+00C0 up are known to be visible.
    """
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    current_byte = data[2:]
    is_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[2:-1] = is_visible & ((current_byte == 0x20) | (current_byte == 0x0A))
    return is_split


def _encode_uncached(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and per-text offsets, calling the tokenizer directly."""
    encoded = [
        np.array(
            tokenizer.encode_batch_fast([text or ""], add_special_tokens=False)[0].ids,
            _TOKEN_ID_DTYPE,
        )
        for text in texts.to_pylist()
    ]
    return np.concatenate([np.empty(0, _TOKEN_ID_DTYPE), *encoded]), sizes_to_offsets(
        list(map(len, encoded))
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, which encodes words independently."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or not re.fullmatch("[!-~]+", token["content"])
            for token in config.get("added_tokens", [])
        )
    )
