"""Vectorized word tokenization and 64-bit hashing of words and word n-grams."""

import functools
import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skilltide.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    row_sums,
    unpack_binary,
)

SEPARATOR, LETTER, IDEOGRAPH = range(3)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """A tokenized batch. Positions index the concatenated texts; ``bounds`` holds each text's word offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def tokenize_whitespace(texts: pa.Array, fold_ascii: bool = False) -> Words:
    """Split texts on ASCII whitespace (space and 0x09 to 0x0D), lowercasing A-Z if ``fold_ascii`` is set."""
    data, offsets = unpack_binary(texts)
    if fold_ascii:
        data = data + (data - ord("A") < 26) * np.uint8(32)
    in_word = (data != ord(" ")) & (data - 9 > 4)
    starts, ends = _find_word_spans(in_word, in_word, offsets)
    return Words(
        span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)
    )


def tokenize_alphanumeric(texts: list[str], char_class_table: np.ndarray) -> Words:
    """Split texts into case-folded alphanumeric words, using the lookup table from ``character_kinds()``.

    Each ideograph is a separate word, since scripts that use them put no spaces between words.
    """
    casefolded = [text.casefold() for text in texts]
    offsets = lengths_to_offsets([len(text) for text in casefolded])
    characters = code_points("".join(casefolded))
    char_classes = char_class_table.take(characters)
    starts, ends = _find_word_spans(
        char_classes != SEPARATOR, char_classes == LETTER, offsets
    )
    hashes = span_hashes(characters.view(np.uint8), 4 * starts, 4 * ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


@functools.cache
def character_kinds() -> np.ndarray:
    """Map each code point to ``SEPARATOR``, ``LETTER`` or ``IDEOGRAPH``. Build once and pass to the tasks."""
    char_class_table = np.full(sys.maxunicode + 1, SEPARATOR, np.uint8)
    # Only the first four Unicode planes contain letters.
    for character in map(chr, range(0x40000)):
        if unicodedata.category(character)[0] in "LMN":
            char_class_table[ord(character)] = (
                IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else LETTER
            )
    return char_class_table


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Combine each sliding window of ``length`` hashes into one n-gram hash."""
    count = max(len(hashes) - length + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, length):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    return mix64(combined)


def build_shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ordered n-gram hashes and per-text offsets. A text with 1 to ``length`` words has one shingle."""
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - length + 1, word_counts > 0)
    text_starts = words.bounds[:-1] + length * np.arange(len(shingle_counts))
    padded = np.zeros(len(words.hashes) + length * len(shingle_counts), np.uint64)
    padded[concat_ranges(text_starts, word_counts)] = words.hashes
    return ngram_hashes(padded, length)[
        concat_ranges(text_starts, shingle_counts)
    ], lengths_to_offsets(shingle_counts)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span in eight-byte blocks."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    block_offsets = 8 * concat_ranges(
        np.ones_like(extra_block_counts), extra_block_counts
    )
    block_lengths = np.minimum(
        np.repeat(lengths[long_spans], extra_block_counts) - block_offsets, 8
    )
    blocks = (
        uint64_view[np.repeat(starts[long_spans], extra_block_counts) + block_offsets]
        & _LOW_BYTE_MASKS[block_lengths]
    )
    hashes[long_spans] += row_sums(
        mix64(blocks ^ mix64(block_offsets)),
        lengths_to_offsets(extra_block_counts),
        np.uint64,
    )
    return mix64(hashes)


def _find_word_spans(
    in_word: np.ndarray, is_joinable: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end positions. Adjacent characters in a text share a word if both are joinable."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = is_joinable[1:] & is_joinable[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )
