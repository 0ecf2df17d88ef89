"""Batch encoding of texts to token ids using a Hugging Face ``tokenizers`` JSON file."""

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from skilltide.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    decode_strings,
    iter_text_slices,
    unpack_binary,
)

BYTES_PER_CALL = 256 << 10
WORDS_PER_STRING = 256
MEMO_BYTES = 48 << 20


class Encoder:
    """Encodes whole texts with the tokenizer defined by ``tokenizer_json``. Create one instance per task."""

    def __init__(self, tokenizer_json: str) -> None:
        # A task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Texts must be valid UTF-8; no special tokens are added."""
        ids = [
            np.array(encoding.ids, np.uint32)
            for chunk in iter_text_slices(texts, BYTES_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                decode_strings(chunk), add_special_tokens=False
            )
        ]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )


class WordEncoder(Encoder):
    """Caching encoder for byte-level tokenizers that returns the same ids as ``Encoder`` several times faster.

    These tokenizers always split between a visible character and a space, and between a letter or digit and
    punctuation. Texts are split at those boundaries, and each distinct word's ids are cached, up to ``MEMO_BYTES``.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        added_tokens = {
            token_id: token.content
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        # Vocabulary entries use one character per byte; added tokens are plain text.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(content.encode())
            for token_id, content in added_tokens.items()
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)
        self._is_sign = _build_byte_mask(
            set(string.punctuation).difference(*added_tokens.values())
        )
        self._is_alphanumeric = _build_byte_mask(string.ascii_letters + string.digits)
        self._words = self._ids = pa.array([], pa.binary())

    @staticmethod
    def suits(tokenizer_json: str) -> bool:
        """Return whether the JSON defines a plain byte-level tokenizer that this class supports."""
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        return (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                map(
                    model.get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and all(
                byte in model["vocab"] for byte in pre_tokenizers.ByteLevel.alphabet()
            )
            and not any(
                " " in token["content"] or token["rstrip"] or token["single_word"]
                for token in config["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        data, offsets = unpack_binary(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_binary(data, word_offsets).dictionary_encode()
        cache_indices = (
            pc.index_in(words.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.dictionary.take(cache_misses))
        ids, id_offsets = unpack_binary(
            self._ids.take(cache_indices).take(words.indices), np.uint32
        )
        return ids, id_offsets[np.searchsorted(word_offsets, offsets)]

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words, concatenating them where safe and splitting the ids by token byte length."""
        data, offsets = unpack_binary(words)
        is_string_start = ~self._safe_cuts(data)[offsets]
        is_string_start[::WORDS_PER_STRING] = True
        ids, _ = super().encode(pack_binary(data, offsets[is_string_start]))
        ids_by_word = pack_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, ids_by_word])

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries over byte offsets 0 through ``len(data)``."""
        ends_visible_char = (data > 0x20) & (data < 0x7F)
        # Two-byte characters from U+00C0 onward are never whitespace.
        ends_visible_char[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ends_visible_char[:-1] & (data[1:] == ord(" "))
        before_punctuation = np.flatnonzero(self._is_sign.take(data[1:]))
        is_boundary[before_punctuation + 1] = self._is_alphanumeric[
            data[before_punctuation]
        ]
        return is_boundary


def _build_byte_mask(characters: set[str] | str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(character) for character in characters])
