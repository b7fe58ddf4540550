"""Batch text encoding with a `tokenizers` vocabulary inside a task.

A byte-level tokenizer pre-tokenizes on spaces and punctuation before applying merges, so the resulting pieces can be
encoded independently. Most pieces repeat, so caching their token ids is several times faster than encoding every
text from scratch and produces the same ids. Other tokenizers fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelflife.llm.batches import get_byte_buffers, slice_batches

# The cache is cleared when its pieces exceed this size.
MAX_KNOWN_BYTES = 24 << 20

# The `tokenizers` library is fastest on chunks of this size.
_ENCODE_CHUNK_BYTES = 1 << 13

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_PUNCTUATION = string.punctuation.encode()
# In UTF-8, every whitespace character starts with a control byte, a space or one of these four lead bytes.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


def _is_standard_byte_level(config: dict) -> bool:
    """Check for a plain byte-level tokenizer with standard pre-tokenization and one character per token byte."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _find_safe_split_offsets(content: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return offsets where a standard byte-level tokenizer always splits, regardless of the wider context.

    Splits are safe at text boundaries, before a space followed by a visible character, before punctuation that
    follows an ASCII letter or digit, and before a newline that follows an ASCII letter, digit or punctuation mark.
    """

    def match_bytes(values: bytes) -> np.ndarray:
        return np.frombuffer(
            content.translate(bytes(value in values for value in range(256))), bool
        )

    is_start = np.zeros(len(content) + 1, bool)
    is_alphanumeric = match_bytes(_ALPHANUMERIC)
    is_punctuation = match_bytes(_PUNCTUATION)
    is_start[:-2] = match_bytes(b" ")[:-1] & ~match_bytes(_WHITESPACE_LEAD_BYTES)[1:]
    is_start[offsets[offsets > 0] - 1] = False
    is_start[1:-1] |= is_punctuation[1:] & is_alphanumeric[:-1]
    is_start[1:-1] |= match_bytes(b"\n")[1:] & (is_alphanumeric | is_punctuation)[:-1]
    is_start[offsets] = True
    return np.flatnonzero(is_start)


class TextEncoder:
    """Encodes whole texts without adding special tokens. Special token strings in the input are plain text."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _is_standard_byte_level(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._end_id = end_id
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text with `end_id` appended. Texts must be non-null."""
        if not self._by_pieces:
            encoded = (
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            )
            return pa.array(
                [np.array([*ids, self._end_id], np.int32) for ids in encoded],
                pa.list_(pa.int32()),
            )
        data, offsets = get_byte_buffers(texts)
        starts = _find_safe_split_offsets(data.tobytes(), offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        pieces = pieces.dictionary_encode()
        piece_ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        token_offsets = piece_ids.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        ids = np.insert(piece_ids.flatten().to_numpy(), token_offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(
            token_offsets + np.arange(len(token_offsets), dtype=np.int32), ids
        )

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces, encoding and caching any cache misses."""
        if self._known.nbytes > MAX_KNOWN_BYTES:
            self._forget()
        # Look up cached entries in `pieces` so that the hash table is built from the smaller array.
        piece_indices = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        cache_misses = pieces.filter(pa.array(cache_indices < 0))
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )

        chunks = slice_batches(
            [pa.record_batch({"piece": cache_misses})], "piece", _ENCODE_CHUNK_BYTES
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays(
            [
                self._known_ids,
                *(self._encode_pieces(chunk["piece"]) for chunk in chunks),
            ]
        )
        return self._known_ids.take(cache_indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode the pieces as one pre-tokenized sequence, then recover piece boundaries from token byte lengths."""
        [encoded] = self._tokenizer.encode_batch_fast(
            [pieces.to_numpy(zero_copy_only=False).tolist()],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoded.ids, np.int32)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), get_byte_buffers(pieces)[1], "right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)
