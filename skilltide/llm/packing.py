"""Padding-free training sequences, built by splitting each document into pieces with power-of-two lengths.

See Pouransari et al., "Dataset Decomposition", NeurIPS 2024. Each piece is a separate sequence, so no
sequence crosses a document boundary, and each training batch is sampled from a single length bucket.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.llm.arrays import (
    Batches,
    lengths_to_offsets,
    pack_binary,
    iter_text_batches,
)
from skilltide.llm.frames import get_texts_by_id, assign_row_numbers, unpack_row_struct
from skilltide.llm.tokenizing import Encoder, WordEncoder
from skilltide.sources.scratch import materialize_table

ENCODE_BYTES = 4 << 20


def pack_documents(
    documents: DataFrame, tokenizer_file: str, max_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Build training sequences with their token ids by running ``split_documents``, then ``bucket_pieces``."""
    return bucket_pieces(split_documents(documents, tokenizer_file, max_length, end_id))


def split_documents(
    documents: DataFrame, tokenizer_file: str, max_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize and split documents into pieces: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``token_ids``.

    ``end_id`` is appended to each document's token ids. These are split into as many ``max_length`` pieces as fit,
    then one piece per set bit of the remainder, longest first. ``token_ids`` holds little-endian unsigned
    32-bit integers. ``tokenizer_file`` is the path to a ``tokenizers`` library file on the driver.

    A null or empty text yields one piece containing only ``end_id``, and texts are never truncated. Rows with a
    null id are dropped, and duplicate ids keep the greatest text. Other columns are ignored. Empty input
    produces empty output.
    """
    if max_length < 1 or max_length.bit_count() > 1:
        raise ValueError("max_length must be a power of two")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_cls = WordEncoder if WordEncoder.suits(tokenizer_json) else Encoder

    def tokenize_and_split(batches: Batches) -> Batches:
        encoder = encoder_cls(tokenizer_json)
        for batch in iter_text_batches(batches, ENCODE_BYTES):
            token_ids, doc_offsets = encoder.encode(batch["text"])
            doc_tokens = np.diff(doc_offsets) + 1
            doc_indices, lengths = _split_power_of_two_pieces(doc_tokens, max_length)
            piece_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": piece_offsets[:-1]
                    - lengths_to_offsets(doc_tokens)[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "token_ids": pack_binary(
                        np.insert(token_ids, doc_offsets[1:], end_id).astype(
                            "<u4", copy=False
                        ),
                        piece_offsets,
                    ),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, token_ids binary"
    return (
        get_texts_by_id(documents)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(tokenize_and_split, schema)
    )


def bucket_pieces(pieces: DataFrame) -> DataFrame:
    """Add a consecutive, 0-based ``sequence_id`` to ``pieces``, ordered by length bucket from longest to shortest.

    Each bucket is shuffled deterministically, so any id range within it can serve as a training batch.
    The pieces are materialized first so that counting the buckets doesn't rerun tokenization.
    """
    key_columns = [F.col("doc_id"), F.col("start")]
    numbered = assign_row_numbers(
        materialize_table(pieces),
        F.xxhash64(*key_columns),
        key_columns,
        section=-F.col("length"),
    )
    return unpack_row_struct(numbered, {"sequence_id": F.col("number")})


def _split_power_of_two_pieces(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece, in text order."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_tokens[:, None] // lengths
    counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(counts)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(lengths, len(counts)), counts.ravel())
