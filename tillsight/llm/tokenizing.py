"""Tokenization with the ``tokenizers`` library and a per-worker cache of frequent words.

A byte-level BPE first splits a text into pre-tokens and never merges across them. Some of those
boundaries can be detected from the two adjacent characters alone. Splitting there gives *segments*
whose token ids are context-independent, so they can be cached and counted separately.
"""

import json
import os
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillsight.llm.ragged import (
    binary_array,
    unpack_binary_array,
    distinct,
    lengths_to_offsets,
    slices_by_size,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = "<u4"

# Larger slices deduplicate better, but a worker retains about 20x the slice size in freed buffers.
ENCODING_SLICE_BYTES = 2 * 2**20

# Each worker caches at most 2 * REMEMBERED_SEGMENTS segments of up to MAX_CACHED_LENGTH bytes each.
REMEMBERED_SEGMENTS = 350_000
MAX_CACHED_LENGTH = 64

# The library uses about 100x a text's size in memory while encoding it.
BYTES_PER_ENCODE_CALL = 4096

WHITESPACE = b" \t\n\r"
PUNCTUATION = b".,;:!?)"
_VISIBLE, _LETTER = 1, 2


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file's contents. Defaults to the byte-level BPE in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the encoder for a JSON tokenizer definition, cached per process."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Unless the tokenizer is a plain byte-level BPE, each text is treated as a single segment.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = self._packed = pa.array([], pa.binary())
        self._last_used = np.empty(0, np.int64)
        self._calls = 0

        self._byte_level = _is_plain_byte_level(json.loads(definition))
        self._ending = _build_last_char_table()
        self._needs = np.zeros(256, np.uint8)
        if self._byte_level:
            self._needs[list(WHITESPACE)] = _VISIBLE
            self._needs[list(PUNCTUATION)] = _LETTER
            self._token_bytes = _token_bytes(self._tokenizer)

    def segment(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the segment offsets for the texts at ``offsets`` in the UTF-8 buffer ``data``."""
        candidates = np.flatnonzero(self._needs.take(data) != 0)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates[self._is_cut(data, candidates)]] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        data, offsets = unpack_binary_array(texts)
        segment_offsets = self.segment(data, offsets)
        ids, id_offsets = self.encode_segments(data, segment_offsets)
        return ids, id_offsets[np.searchsorted(segment_offsets, offsets)]

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, but append ``end_id`` to each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def encode_segments(
        self, data: np.ndarray, segment_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each segment."""
        segments = binary_array(data, segment_offsets).dictionary_encode()
        return unpack_binary_array(
            self._recall(segments.dictionary).take(segments.indices), ID_TYPE
        )

    def _is_cut(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Flag segment boundaries: whitespace after a visible character, or punctuation after a letter."""
        prev = data.take(positions - 2, mode="clip").astype(np.uint16) << 8 | data.take(
            positions - 1, mode="clip"
        )
        return self._needs[data[positions]] & self._ending[prev] != 0

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct segments, encoding any cache misses.

        The lookup is vectorized in Arrow to avoid creating a Python object per segment.
        """
        self._calls += 1
        matches = pc.index_in(self._spellings, value_set=segments)
        cache_indices = pc.indices_nonzero(matches.is_valid()).to_numpy()
        hits = matches.drop_null().to_numpy()
        self._last_used[cache_indices] = self._calls
        order = np.full(len(segments), -1)
        order[hits] = np.arange(len(hits))
        misses = np.flatnonzero(order < 0)
        order[misses] = np.arange(len(hits), len(segments))

        packed_ids = [self._packed.take(cache_indices)]
        if len(misses):
            new_segments = segments.take(misses)
            packed_ids.append(self._run_tokenizer(new_segments))
            self._remember(new_segments, packed_ids[-1])
        return pa.concat_arrays(packed_ids).take(order)

    def _remember(self, segments: pa.Array, packed_ids: pa.Array) -> None:
        """Cache short segments, evicting the least recently used entries when the cache is full."""
        cacheable = np.flatnonzero(
            pc.binary_length(segments).to_numpy() <= MAX_CACHED_LENGTH
        )
        keys = pa.concat_arrays([self._spellings, segments.take(cacheable)])
        packed_ids = pa.concat_arrays([self._packed, packed_ids.take(cacheable)])
        last_used = np.append(self._last_used, np.full(len(cacheable), self._calls))
        if len(last_used) > 2 * REMEMBERED_SEGMENTS:
            most_recent = np.argsort(-last_used, kind="stable")[
                : REMEMBERED_SEGMENTS * 3 // 2
            ]
            keys = keys.take(most_recent)
            packed_ids = packed_ids.take(most_recent)
            last_used = last_used[most_recent]
        self._spellings, self._packed, self._last_used = keys, packed_ids, last_used

    def _run_tokenizer(self, segments: pa.Array) -> pa.Array:
        """Encode segments. Adjacent ones with a valid boundary are batched into one call, halving the runtime."""
        data, offsets = unpack_binary_array(segments)
        starts = offsets[:-1]
        batch_starts = [
            starts[batch.start]
            for batch in slices_by_size(np.diff(offsets), BYTES_PER_ENCODE_CALL)
        ]
        call_offsets = distinct(
            np.concatenate(
                [starts[~self._is_cut(data, starts)], batch_starts, offsets[-1:]]
            )
        )
        text = data.tobytes()
        encoded = [
            self._tokenizer.encode_batch_fast(
                [text[start:end].decode()], add_special_tokens=False
            )[0].ids
            for start, end in pairwise(call_offsets.tolist())
        ]
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        if not self._byte_level:
            return binary_array(ids, lengths_to_offsets(list(map(len, encoded))))
        return binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    boundary_chars = set((WHITESPACE + PUNCTUATION).decode())
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            definition["model"].get(affix)
            for affix in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or boundary_chars & set(token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary uses one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    table = np.zeros(max(sizes) + 1, np.int64)
    table[list(sizes)] = list(sizes.values())
    return table


def _build_last_char_table() -> np.ndarray:
    """Map a text's last two bytes to flags for its last character: definitely visible, definitely a letter."""
    table = np.full((256, 256), _VISIBLE, np.uint8)
    letters = filter(str.isalpha, map(chr, range(0x500)))
    spaces = filter(str.isspace, map(chr, range(0x10000)))
    for characters, flags in ((letters, _VISIBLE | _LETTER), (spaces, 0)):
        for character in characters:
            *leading_bytes, last_byte = character.encode()
            table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = (
                flags
            )
    return table.ravel()
